"""SentencePiece encoding by vectorised merge rounds, and decoding.

The words of many texts are encoded together.  All their symbols lie in one flat array.  In
each round, every word looks up its adjacent pairs, takes its best-ranked one and merges it
where it occurs, from the left; words without a pair left drop out.  The result equals that of
the library, which merges one pair at a time.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattline.llm.arrays import WordTable, spans

MARK = "▁"  # stands for a space inside pieces
NO_RANK = np.iinfo(np.int32).max
PART = 100  # characters of a long word that are merged together at first


class PieceEncoder:
    """Merge table of a BPE model with byte fallback and without text normalisation."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = sp.get_piece_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i) for i in range(size)]
        pieces = {sp.id_to_piece(i): i for i in range(size) if not special[i]}
        self.bytes = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        #: Whether words can be encoded apart: no piece goes on over the start of a space.
        self.by_word = not any(MARK in p.lstrip(MARK) for p in pieces)
        # Symbols below ``chars`` are pieces; a character that is no piece is chars + its code point.
        self.chars, self.base = size, size + 0x110000
        self.symbol = np.arange(size, self.base, dtype=np.int64)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbol[ord(piece)] = i
        order = {p: r for r, p in enumerate(sorted(pieces, key=lambda p: -sp.get_score(pieces[p])))}
        table, early = {}, np.zeros(len(order), bool)
        for piece, rank in order.items():
            for cut in range(1, len(piece)):
                ends = [pieces.get(x, self.chars + ord(x) if len(x) == 1 else None) for x in (piece[:cut], piece[cut:])]
                if None not in ends:
                    table[ends[0] * self.base + ends[1]] = (rank, pieces[piece])
                    for part in (piece[:cut], piece[cut:]):
                        # A merge into ``part`` can make a better-ranked pair: one such merge per round.
                        if len(part) > 1 and order[part] > rank:
                            early[order[part]] = True
        self.pairs = np.array(sorted(table), np.int64)
        self.ranks, self.merged = np.array([table[k] for k in self.pairs.tolist()], np.int64).T.copy()
        self.early = np.append(early, False)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids per word)."""
        long = [i for i, w in enumerate(words) if len(w) > 2 * PART]
        if not long:
            return self._to_bytes(*self.merge(words), len(words))
        whole = {i: self.merge_long(words[i]) for i in long}
        sym, word = self.merge(["" if i in whole else w for i, w in enumerate(words)])
        word = np.concatenate([word, *(np.full(len(found), i) for i, found in whole.items())])
        sym = np.concatenate([sym, *whole.values()])
        order = np.argsort(word, kind="stable")
        return self._to_bytes(sym[order], word[order], len(words))

    def merge_long(self, text: str) -> np.ndarray:
        """Symbols of one long word, in time proportional to its length.

        The word is cut into parts that are merged apart and then joined two by two.  Only the
        symbols around a joint can change: they are merged again with more and more neighbours
        until the outermost ones stay as they were.  This is exact, as a row of symbols is the
        merged form of its text if every two neighbours are.
        """
        sym, part = self.merge([text[i : i + PART] for i in range(0, len(text), PART)])
        parts = np.split(sym, np.flatnonzero(np.diff(part)) + 1)
        while len(parts) > 1:
            pairs = list(zip(parts[::2], parts[1::2], strict=False))
            joined: list = [None] * len(pairs)
            open_joints, reach = list(range(len(pairs))), 4
            while open_joints:
                near = [np.concatenate([pairs[i][0][-reach:], pairs[i][1][:reach]]) for i in open_joints]
                sym, word = self.merge(["".join(map(self.text_of, n.tolist())) for n in near])
                still = []
                for i, old, new in zip(open_joints, near, np.split(sym, np.flatnonzero(np.diff(word)) + 1), strict=True):
                    a, b = pairs[i]
                    if (reach >= len(a) or new[0] == old[0]) and (reach >= len(b) or new[-1] == old[-1]):
                        joined[i] = np.concatenate([a[:-reach], new, b[reach:]])
                    else:
                        still.append(i)
                open_joints, reach = still, 2 * reach
            parts = joined + parts[2 * len(pairs) :]
        return parts[0]

    def text_of(self, symbol: int) -> str:
        return self.library.id_to_piece(symbol) if symbol < self.chars else chr(symbol - self.chars)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols that no merge is left for, in order, and the number of each one's word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        sym = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        while len(sym):
            key = sym[:-1] * self.base + sym[1:]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            fits = (self.pairs[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(fits, self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            left = best == NO_RANK
            done_symbols.append(sym[left])
            done_words.append(word[left])
            hit = np.flatnonzero((rank == best) & ~left)
            if len(hit):
                # Of touching occurrences (aaa), every second one is merged, from the left.
                start = np.append(True, (np.diff(hit) > 1) | (word[hit[1:]] != word[hit[:-1]]))
                run = np.maximum.accumulate(np.where(start, np.arange(len(hit)), 0))
                keep = (np.arange(len(hit)) - run) % 2 == 0
                alone = self.early[np.minimum(rank[hit], len(self.early) - 1)]
                leftmost = np.append(True, word[hit[1:]] != word[hit[:-1]])
                hit = hit[np.where(alone, leftmost, keep)]
                sym[hit] = self.merged[at[hit]]
                left[hit + 1] = True
            sym, word = sym[~left], word[~left]
        sym, word = np.concatenate([*done_symbols, sym]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        return sym[order], word[order]

    def _to_bytes(self, sym: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the pieces of their UTF-8 bytes."""
        odd = sym >= self.chars
        if odd.any():
            codes, which = np.unique(sym[odd] - self.chars, return_inverse=True)
            raw = [chr(c).encode() for c in codes.tolist()]
            sizes = np.array([len(b) for b in raw])
            repeat = np.ones(len(sym), np.int64)
            repeat[odd] = sizes[which]
            flat = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
            filled = flat[spans((np.cumsum(sizes) - sizes)[which], sizes[which])]
            sym, word, odd = np.repeat(sym, repeat), np.repeat(word, repeat), np.repeat(odd, repeat)
            sym[odd] = filled
        return sym, np.bincount(word, minlength=words)

    def split(self, text: str) -> list[str]:
        """Words of a text as the model sees it, spaces as marks, each without the mark that begins it."""
        if not text:
            return []
        parts = text.replace(" ", MARK).split(MARK)
        if not self.by_word:
            return [MARK.join(parts)]
        if "" not in parts:
            return parts
        words, marks = [], 0
        for part in parts[:-1]:
            if part:
                words.append(MARK * marks + part)
            marks = 0 if part else marks + 1
        return [*words, MARK * marks + parts[-1]]


@lru_cache(maxsize=1)
def piece_words(model_file: str) -> tuple[PieceEncoder, WordTable]:
    """The worker's own encoder, and its table of encoded words."""
    encoder = PieceEncoder(model_file)
    return encoder, WordTable(lambda words: encoder.encode_words([MARK + w for w in words]))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _encode(batches: Iterator[pa.RecordBatch], model_file: str, end_id: bool, output: str) -> Iterator[pa.RecordBatch]:
    encoder, words = piece_words(model_file)
    library = encoder.library
    numbers = [str(i) for i in range(library.get_piece_size())]
    for batch in batches:
        for cut in range(0, batch.num_rows, 500):
            rows = batch.slice(cut, 500)
            ids, lengths = words.of_texts((t or "" for t in rows["text"].to_pylist()), encoder.split)
            ends = np.cumsum(lengths)
            if end_id:
                ids, ends = np.insert(ids, ends, library.eos_id()), ends + np.arange(1, len(ends) + 1)
            bounds = [0, *ends.tolist()]
            out = {"doc_id": rows["doc_id"]}
            if output != "ids":
                flat = ids.tolist()
                decoded = library.decode([flat[a:b] for a, b in pairwise(bounds)])
            if output == "digests":
                names = [numbers[i] for i in flat]
                out["n_tokens"] = pa.array(np.diff(bounds))
                out["ids_sha256"] = pa.array([_sha256(" ".join(names[a:b])) for a, b in pairwise(bounds)], pa.string())
                out["decoded_sha256"] = pa.array(map(_sha256, decoded), pa.string())
            else:
                out["ids"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                if output == "decoded":
                    out["decoded"] = pa.array(decoded, pa.string())
            yield pa.RecordBatch.from_pydict(out)


#: Columns that ``encode_texts`` can return beside doc_id.
OUTPUTS = {
    "ids": "ids array<int>",
    "decoded": "ids array<int>, decoded string",
    "digests": "n_tokens long, ids_sha256 string, decoded_sha256 string",
}


def encode_texts(docs: DataFrame, model_file: str, end_id: bool = True, output: str = "ids") -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text, any others) and decode the ids again if asked for.

    ``output`` names the columns after doc_id: "ids" gives the ids of the whole text, as the
    sentencepiece library encodes it, then the end id if asked for; "decoded" adds the
    library's text for these ids; "digests" gives the number of ids, the SHA-256 of the ids as
    decimals joined by spaces and that of the decoded text, which compare two runs without
    moving the ids.  A null text counts as empty: no ids but the end id, decoded to an empty
    text.  Repeated rows and rows without doc_id are encoded like any other; an empty table
    gives an empty table.
    """
    run = partial(_encode, model_file=model_file, end_id=end_id, output=output)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, f"doc_id long, {OUTPUTS[output]}")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all ``documents``, and give the digests of both."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), model, output="digests")
