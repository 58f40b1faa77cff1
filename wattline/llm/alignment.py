"""Alignment of two tokenizers' ids for the same texts, by lockstep merging.

Both tokenizers cut a text's bytes into tokens.  One pointer per tokenizer walks over them: each
step links the two tokens under the pointers and moves the one whose token ends first, or both
where they end together, which also closes a group.  All texts of a batch walk at the same
time as lanes of one NumPy state, and finished lanes are taken out.  Long texts have several
lanes, which start at spaces, where both tokenizers always cut.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.arrays import WordTable
from wattline.llm.joins import join_by_frequency
from wattline.llm.sentencepiece_rounds import MARK, PieceEncoder
from wattline.llm.storage import stored
from wattline.llm.token_files import SPACE

#: Words of a text that one lane covers.
LANE = 64
#: Stands for a word whose tokens do not add up to its bytes.
UNFIT = -1


class PairedWords(WordTable):
    """Ids of both tokenizers for each word, with the white space before it.

    A word's entry holds its ids of A, then those of B raised by ``base``.  As in other word
    tables, a word after a single space is held without it, and an unusual one as a tuple.
    """

    def __init__(self, byte_file: str, piece_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = PieceEncoder(piece_file)
        pieces = [self.b.library.id_to_piece(i) for i in range(self.b.chars)]
        if not self.b.by_word or any("\n" in p for p in pieces):
            raise ValueError(f"{piece_file}: pieces that go on over a space or line end are not supported")
        self.base = self.a.get_vocab_size()
        # Byte-level tokens have one character per byte.
        a_bytes = [len(self.a.id_to_token(i)) for i in range(self.base)]
        b_bytes = [1 if self.b.library.is_byte(i) else len(p.replace(MARK, " ").encode()) for i, p in enumerate(pieces)]
        self.bytes = np.array(a_bytes + b_bytes)
        #: Written form of each id inside a group, then at the end of its side of the group.
        self.written = [f"{i}," for i in range(self.base)] + [f"{i}," for i in range(self.b.chars)]
        self.written += [f"{i}|" for i in range(self.base)] + [f"{i};" for i in range(self.b.chars)]
        self.wide = re.compile(f"[{SPACE}][{SPACE}]|^[{SPACE}]|[{SPACE}]$").search
        self.cuts = re.compile(f"(?<=[^{SPACE}])(?=[ \n])").split
        super().__init__(self.encode_words)

    def split(self, text: str) -> list:
        if not text:
            return []
        if self.wide(text):
            return [(w,) for w in self.cuts(" " + text)]
        return text.replace("\n", " \n").split(" ")

    def encode_words(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        texts = [w[0] if type(w) is tuple else w if w[0] == "\n" else " " + w for w in words]
        found = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        a_count = np.fromiter(map(len, found), np.int64, len(found))
        a = np.fromiter(chain.from_iterable(found), np.int64, int(a_count.sum()))
        b, b_count = self.b.encode_words([t.replace(" ", MARK) for t in texts])
        order = np.argsort(np.concatenate([np.repeat(np.arange(len(texts)), c) for c in (a_count, b_count)]), kind="stable")
        ids = np.concatenate([a, b + self.base])[order]
        size = np.array([len(t.encode()) for t in texts])
        sums = [np.add.reduceat(self.bytes[i], np.cumsum(c) - c) for i, c in ((a, a_count), (b + self.base, b_count))]
        unfit = (sums[0] != size) | (sums[1] != size)
        ids[np.repeat(unfit, a_count + b_count)] = UNFIT
        return ids, a_count + b_count


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (place in A, place in B, whether both tokens end there), in no special order.

    ``a`` and ``b`` are the places where the lanes start, ``stop`` is where they end in A.
    """
    found = []
    while len(a):
        x, y = a_ends[a], b_ends[b]
        found.append((a, b, x == y))
        a, b = a + (x <= y), b + (y <= x)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _align(batches: Iterator[pa.RecordBatch], byte_file: str, piece_file: str, digests: bool) -> Iterator[pa.RecordBatch]:
    words = paired_words(byte_file, piece_file)
    for batch in batches:
        for cut in range(0, batch.num_rows, 500):
            rows = batch.slice(cut, 500)
            count = rows.num_rows
            ids, lengths = words.of_texts((t or "" for t in rows["text"].to_pylist()), words.split)
            text = np.repeat(np.arange(count), lengths)
            fits = np.bincount(text[ids == UNFIT], minlength=count)[text] == 0
            ids, text = ids[fits].astype(np.int64), text[fits]
            in_b = ids >= words.base
            # A lane starts at the first and then at every LANE-th word of a text.
            word = np.flatnonzero(~in_b & np.append(True, in_b[:-1] | (text[1:] != text[:-1]))[: len(ids)])
            first = np.searchsorted(text[word], text[word])
            starts = word[(np.arange(len(word)) - first) % LANE == 0]
            a_before = np.cumsum(~in_b) - ~in_b
            a_ids, b_ids, a_text, b_text = ids[~in_b], ids[in_b], text[~in_b], text[in_b]
            a_start = a_before[starts]
            a, b, both = lockstep(np.cumsum(words.bytes[a_ids]), np.cumsum(words.bytes[b_ids]), a_start, starts - a_start, np.append(a_start[1:], len(a_ids)))
            a_last, b_last = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
            a_last[a[both]] = b_last[b[both]] = True
            # Groups are written one after the other, each with its tokens of A, then those of B.
            b_done = np.append(0, np.flatnonzero(b_last) + 1)[np.cumsum(a_last) - a_last]
            a_done = (np.flatnonzero(a_last) + 1)[np.cumsum(b_last) - b_last]
            form = np.empty(len(ids), np.int64)
            half = len(words.bytes)
            form[np.arange(len(a_ids)) + b_done] = a_ids + half * a_last
            form[np.arange(len(b_ids)) + a_done] = b_ids + half * b_last
            written = list(map(words.written.__getitem__, form.tolist()))
            bounds = np.append(0, np.cumsum(np.bincount(text, minlength=count))).tolist()
            groups = ["".join(written[i:j])[:-1] for i, j in pairwise(bounds)]
            pairs, links = np.unique((a_text[a] * words.base + a_ids[a]) * half + b_ids[b], return_counts=True)
            pair_text, pair_a, pair_b = pairs // half // words.base, pairs // half % words.base, pairs % half - words.base
            entries = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (pair_a, pair_b, links)], ["a", "b", "links"])
            out = {
                "doc_id": rows["doc_id"],
                "n_a": pa.array(np.bincount(a_text, minlength=count)),
                "n_b": pa.array(np.bincount(b_text, minlength=count)),
                "n_groups": pa.array(np.bincount(a_text[a_last], minlength=count)),
                "n_links": pa.array(np.bincount(a_text[a], minlength=count)),
                "groups": pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups] if digests else groups, pa.string()),
                "pairs": pa.ListArray.from_arrays(pa.array(np.searchsorted(pair_text, np.arange(count + 1)), pa.int32()), entries),
            }
            yield pa.RecordBatch.from_pydict(out)


@lru_cache(maxsize=1)
def paired_words(byte_file: str, piece_file: str) -> PairedWords:
    """The worker's own table of words encoded by both tokenizers."""
    return PairedWords(byte_file, piece_file)


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, digests: bool = False) -> DataFrame:
    """Align the ids of two tokenizers for every row of ``docs`` (doc_id, text, any others).

    A is a byte-level tokenizer file, which encodes the text after one space; B is a SentencePiece
    model, which adds that space itself.  Returns doc_id, the numbers of tokens n_a and n_b,
    n_groups and n_links, groups and pairs.  A group is a shortest stretch that both tokenizers
    cut out; ``groups`` lists them like ``5,6|7;8|9,10``, ids of A before those of B, or with
    ``digests`` its SHA-256.  ``pairs`` holds each linked pair of ids once, with the number of its
    links.  A text that is null or empty, or that B changes (it holds a ``▁``), has no tokens: all
    numbers are 0 and groups is empty.  Repeated rows and rows without doc_id are aligned
    like any other; an empty table gives an empty table.
    """
    kind = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<a: int, b: int, links: int>>"
    run = partial(_align, byte_file=byte_file, piece_file=piece_file, digests=digests)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, kind)


def pair_documents(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, best) for every linked pair: in how many texts it is linked, and whether no other b has more with its a."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def add_pair_support(aligned: DataFrame, common: int = 100_000) -> DataFrame:
    """Replace ``pairs`` by how well other texts support the links of each text.

    n_best counts the links whose pair is in the most texts among all pairs with its id of A;
    count_sum adds up, over all links, the number of texts that hold their pair.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    counts = stored(pair_documents(aligned), "pair-documents")
    links = aligned.select("row", F.inline("pairs"))
    joined = join_by_frequency(links, counts, ["a", "b"], "documents", common)
    best = F.when(F.col("best"), F.col("links")).otherwise(0)
    sums = joined.groupBy("row").agg(F.sum(best).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    return aligned.drop("pairs").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level and the piece tokenizer on all ``documents``, with digests of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_texts(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), digests=True)
    return add_pair_support(aligned).withColumnRenamed("groups", "groups_sha256")
