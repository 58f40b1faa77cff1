"""Language-model scores of documents by a Katz backoff model over word pairs.

Seen pairs have Good-Turing discounted relative counts.  What the discounts free goes to the
words not seen after a word, in proportion to their own discounted probability, with a weight
per word that makes its distribution sum to one exactly.  Words never seen share one
probability.

Counts cover all training documents, which hold far too many different pairs for one row each.
So documents are kept in chunks of some million tokens, and each chunk has one packed row per
part of the count tables: it sends its distinct words, later its distinct pairs, with their counts to
the parts, each part adds up what it gets, and answers every chunk with the totals in the
order asked.  At last each chunk scores its documents token by token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.arrays import whole_groups
from wattline.llm.storage import stored
from wattline.llm.toxicity import held_out

#: Counts up to this one are discounted by Good and Turing's estimate, larger ones by KEPT.
SMALL = 5
KEPT = 0.999
#: Follows every document as a token, and stands before it as context.  No word holds white space.
END = b"\n"
ROW = "chunk long, part int, body array<binary>"
SCHEMA = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("body", pa.list_(pa.binary()))])
#: The chunk number of rows that hold sums over all chunks, and the part of a chunk's own row.
TOTALS, OWN = -1, -1


def pack(array: np.ndarray) -> bytes:
    """An integer or float array, compressed by byte position."""
    array = np.ascontiguousarray(array)
    planes = array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes()
    return f"{array.dtype.str}{len(array)};".encode() + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpack(raw: bytes) -> np.ndarray:
    """The array that ``pack`` was given."""
    head, _, rest = raw.partition(b";")
    kind, size = np.dtype(head[:3].decode()), int(head[3:])
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(rest, size * kind.itemsize, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, size).T).view(kind).ravel()


def _row(chunk: int, part: int, *arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"chunk": chunk, "part": part, "body": [pack(a) for a in arrays]}], SCHEMA)


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[pa.RecordBatch]:
    """Rows of (doc ids, whether null, whether held out, tokens per document, word hashes, word number per token)."""
    from pyspark import TaskContext

    chunk = TaskContext.get().partitionId() << 32
    words, docs, texts, size = _Numbers({END: 0}), [], [], 0

    def row() -> pa.RecordBatch:
        ids, held = zip(*docs, strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        missing = np.array([i is None for i in ids])
        return _row(chunk, OWN, np.array([i or 0 for i in ids], np.int64), missing, np.array(held, bool), np.array([len(t) for t in texts], np.int64), hashes, np.concatenate(texts))

    for batch in batches:
        for doc, held, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "held_out", "text")), strict=True):
            split = (text or "").encode().lower().split()
            docs.append((doc, bool(held)))
            texts.append(np.fromiter(map(words.__getitem__, [*split, END]), np.uint32, len(split) + 1))
            size += len(split) + 1
            if size >= tokens:
                yield row()
                words, docs, texts, size, chunk = _Numbers({END: 0}), [], [], 0, chunk + 1
    if docs:
        yield row()


@dataclass(frozen=True)
class Counts:
    """Sums over all training documents: tokens, kinds, and kinds per count from 1 to SMALL + 1."""

    tokens: int
    kinds: int
    of_count: tuple[int, ...]

    def discounts(self) -> np.ndarray:
        """Share that a count keeps, by count from 0 to SMALL + 1, the last for all above."""
        n = np.array(self.of_count, float)
        r = np.arange(1, SMALL + 1)
        common = (SMALL + 1) * n[SMALL] / max(n[0], 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            kept = ((r + 1) * n[1:] / (r * n[:SMALL]) - common) / (1 - common)
        # Where a small corpus gives no usable estimate, half a count is taken off.
        kept = np.where(np.isfinite(kept) & (kept > 0.01) & (kept < KEPT), kept, 1 - 0.5 / r)
        return np.concatenate([[0.0], kept, [KEPT]])

    def word_probability(self, count: np.ndarray) -> np.ndarray:
        """Discounted probability of words by count; a count of 0 stands for all unseen words together."""
        kept = self.discounts()
        small = np.array(self.of_count[:SMALL]) * np.arange(1, SMALL + 1)
        unseen = ((small * (1 - kept[1 : SMALL + 1])).sum() + (self.tokens - small.sum()) * (1 - KEPT)) / self.tokens if self.tokens else 1.0
        return np.where(count > 0, kept[np.minimum(count, SMALL + 1)] * count / max(self.tokens, 1), unseen)


def _sums(counts: np.ndarray) -> np.ndarray:
    return np.array([counts.sum(), (counts > 0).sum(), *((counts == r).sum() for r in range(1, SMALL + 2))], np.int64)


def _gathered(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[int, list[tuple[int, int, list[np.ndarray]]]]]:
    """Rows of each ``key`` in a stream sorted by it, in order of chunk and part."""
    for table in whole_groups(batches, key):
        rows = sorted(table.to_pylist(), key=lambda r: (r[key], r["chunk"], r["part"], len(r["body"])))
        start = 0
        for end in range(1, len(rows) + 1):
            if end == len(rows) or rows[end][key] != rows[start][key]:
                yield rows[start][key], [(r["chunk"], r["part"], [unpack(b) for b in r["body"]]) for r in rows[start:end]]
                start = end


def _ask_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for row in (r for b in batches for r in b.to_pylist()):
        _, _, held, lengths, hashes, tokens = map(unpack, row["body"])
        counts = np.bincount(tokens[np.repeat(~held, lengths)], minlength=len(hashes)).astype(np.uint32)
        home = (hashes % np.uint64(parts)).astype(int)
        for part in np.unique(home):
            yield _row(row["chunk"], int(part), hashes[home == part], counts[home == part])


def _add_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Answer each chunk with the number and the total count of its words; numbers are unique over all parts."""
    for part, rows in _gathered(batches, "part"):
        kinds, place = np.unique(np.concatenate([r[2][0] for r in rows]), return_inverse=True)
        if len(kinds) * parts > 1 << 32:
            raise OverflowError("more distinct words than 32-bit numbers can tell apart")
        totals = np.bincount(place, np.concatenate([r[2][1] for r in rows]), len(kinds)).astype(np.int64)
        yield _row(TOTALS, part, _sums(totals))
        start = 0
        for chunk, _, (asked, _) in rows:
            found = place[start : start + len(asked)]
            yield _row(chunk, part, (found * parts + part).astype(np.uint32), totals[found].astype(np.uint64))
            start += len(asked)


def _spread(context_count: np.ndarray, total: int, parts: int) -> np.ndarray:
    """Number of parts that hold the pairs after a word: more than one for words with a large share of all tokens."""
    return np.clip(np.ceil(context_count * (2.0 * parts / max(total, 1))), 1, parts).astype(np.int64)


def _pairs(own: list[np.ndarray], words: list[tuple[int, int, list[np.ndarray]]], total: int, parts: int) -> tuple:
    """Distinct pairs of a chunk: (numbers and counts of its words, context and word per pair, home part, pair per token, training mask)."""
    _, _, held, lengths, hashes, tokens = own
    number, count, home = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64), (hashes % np.uint64(parts)).astype(np.int64)
    for _, part, (numbers, totals) in words:
        number[home == part], count[home == part] = numbers, totals
    # In order of the words' numbers, so that pairs sorted by chunk-local place are sorted by number too.
    order = np.argsort(number)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    number, count, token = number[order], count[order], place[tokens]
    context = np.concatenate([[place[0]], token[:-1]])
    kinds, pair = np.unique(context * len(number) + token, return_inverse=True)
    before, word = np.divmod(kinds, len(number))
    wide = _spread(count[before], total, parts)
    mix = (number[word].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
    start = (number[before].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)).astype(np.int64)
    return number, count, before, word, (start + mix % wide) % parts, pair, np.repeat(~held, lengths)


def _ask_pairs(batches: Iterator[pa.RecordBatch], words: Counts, parts: int) -> Iterator[pa.RecordBatch]:
    for chunk, rows in _gathered(batches, "chunk"):
        number, count, before, word, home, pair, training = _pairs(rows[0][2], rows[1:], words.tokens, parts)
        counts = np.bincount(pair[training], minlength=len(before)).astype(np.uint32)
        order = np.argsort(home, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
            after = number[before[own]] << 32 | number[word[own]]
            yield _row(chunk, int(home[own[0]]), np.diff(after, prepend=0), counts[own], count[word[own]].astype(np.uint64), count[before[own]].astype(np.uint64))


def _add_pairs(batches: Iterator[pa.RecordBatch], words: Counts, parts: int) -> Iterator[pa.RecordBatch]:
    """Answer each chunk with the totals of its pairs, and with what backoff needs for contexts with unseen pairs."""
    for part, rows in _gathered(batches, "part"):
        asked = [np.cumsum(r[2][0]) for r in rows]
        kinds, first, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
        totals = np.bincount(place, np.concatenate([r[2][1] for r in rows]), len(kinds)).astype(np.int64)
        word_count, context_count = (np.concatenate([r[2][i] for r in rows])[first].astype(np.int64) for i in (2, 3))
        contexts, of = np.unique(kinds >> 32, return_inverse=True)
        seen = totals > 0
        facts = [np.bincount(of[totals == r], minlength=len(contexts)).astype(np.uint32) for r in range(1, SMALL + 1)]
        taken = np.bincount(of[seen], words.word_probability(word_count[seen]), len(contexts))
        shared = np.zeros(len(contexts), bool)
        shared[of] = _spread(context_count, words.tokens, parts) > 1
        yield _row(TOTALS, part, _sums(totals), contexts[shared], taken[shared], *(f[shared] for f in facts))
        start = 0
        for (chunk, _, _), keys in zip(rows, asked, strict=True):
            found = place[start : start + len(keys)]
            start += len(keys)
            open_ = np.unique(of[found[~seen[found]]])
            yield _row(chunk, part, totals[found].astype(np.uint64), contexts[open_], taken[open_], *(f[open_] for f in facts))


def _score(batches: Iterator[pa.RecordBatch], words: Counts, pairs: Counts, common: dict[int, np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    kept = pairs.discounts()
    freed = np.arange(1, SMALL + 1) * (1 - kept[1 : SMALL + 1])
    for _, rows in _gathered(batches, "chunk"):
        own, answers = rows[0][2], rows[1:]
        number, count, before, word, home, pair, _ = _pairs(own, [r for r in answers if len(r[2]) == 2], words.tokens, parts)
        seen, facts = np.zeros(len(before), np.int64), np.zeros((len(number), SMALL + 1))
        order = np.argsort(home, kind="stable")
        bounds = np.searchsorted(home[order], np.arange(parts + 1))
        for _, part, (totals, contexts, *values) in (r for r in answers if len(r[2]) > 2):
            seen[order[bounds[part] : bounds[part + 1]]] = totals
            facts[np.searchsorted(number, contexts)] = np.array(values, float).T
        for context, values in common.items():
            at = np.searchsorted(number, context)
            if at < len(number) and number[at] == context:
                facts[at] = values
        # Freed share of each context over the share of words not seen after it.
        small = facts[:, 1:] @ np.arange(1, SMALL + 1)
        free = facts[:, 1:] @ freed + (count - small) * (1 - KEPT)
        weight = np.where(count > 0, free / np.maximum(count, 1) / np.maximum(1 - facts[:, 0], 1e-300), 1.0)
        single = words.word_probability(count)
        chance = np.where(seen > 0, kept[np.minimum(seen, SMALL + 1)] * seen / np.maximum(count[before], 1), weight[before] * single[word])
        base = np.log10((count + 1) / (words.tokens + words.kinds + 1))
        ids, missing, held, lengths = own[:4]
        start = np.cumsum(lengths) - lengths
        token = word[pair]
        sums = [np.add.reduceat(x, start) for x in ((count[token] > 0).astype(np.int64), base[token], np.log10(chance)[pair])]
        columns = [pa.array(ids, mask=missing.astype(bool)), pa.array(held.astype(bool)), pa.array(lengths), pa.array(sums[0]), pa.array(np.full(len(ids), words.tokens)), pa.array(sums[1]), pa.array(sums[2])]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def _totals(answers: DataFrame) -> tuple[Counts, list[list[np.ndarray]]]:
    """Sums over the parts, of which there is one row each."""
    rows = [[unpack(b) for b in r.body] for r in answers.where(F.col("chunk") == TOTALS).orderBy("part").collect()]
    tokens, kinds, *of_count = np.sum([r[0] for r in rows], axis=0).tolist() if rows else [0] * (SMALL + 3)
    return Counts(tokens, kinds, tuple(of_count)), rows


def score_documents(docs: DataFrame, chunk_tokens: int = 1_500_000) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, held_out boolean, any others), learning from rows not held out.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by add-one word counts) and score (that of the Katz model).
    Words are lower-cased in A-Z and end at ASCII white space; one end token follows each
    document.  A null text counts as empty: one end token.  A null held_out counts as false.
    Repeated rows count each time; an empty table gives an empty table.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long"), "held_out", "text")
    chunks = stored(rows.mapInArrow(partial(_chunks, tokens=chunk_tokens), ROW), "katz-chunks")

    def by(df: DataFrame, key: str) -> DataFrame:
        return df.repartition(parts, key).sortWithinPartitions(key)

    def add(asked: DataFrame, run) -> DataFrame:
        return by(asked, "part").mapInArrow(run, ROW)

    word_table = stored(add(chunks.mapInArrow(partial(_ask_words, parts=parts), ROW), partial(_add_words, parts=parts)), "katz-words")
    words, _ = _totals(word_table)
    with_words = chunks.unionByName(word_table.where(F.col("chunk") != TOTALS))
    asked = by(with_words, "chunk").mapInArrow(partial(_ask_pairs, words=words, parts=parts), ROW)
    pair_table = stored(add(asked, partial(_add_pairs, words=words, parts=parts)), "katz-pairs")
    pairs, sums = _totals(pair_table)
    # Words spread over several parts: at most two for each part.
    common: dict[int, np.ndarray] = {}
    for _, contexts, *values in sums:
        for context, value in zip(contexts.tolist(), np.array(values, float).T, strict=True):
            common[context] = common.get(context, 0) + value
    everything = with_words.unionByName(pair_table.where(F.col("chunk") != TOTALS))
    kind = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return by(everything, "chunk").mapInArrow(partial(_score, words=words, pairs=pairs, common=common, parts=parts), kind)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``, learning from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(docs.withColumn("held_out", held_out(F.col("doc_id"), 7, 2)))
