"""BPE encoding by dynamic programming over the prefixes of a word, and decoding.

An automaton finds every token that ends at each position of a word.  Exactly one of them is
the last token of that prefix's encoding: the one that can follow the last token of the prefix
before it.  Two tokens can follow each other if merging their joined text gives them back.
The stored last tokens, followed from the end of the word, are its encoding.  The time is
proportional to the length of the word, also where a text has no spaces.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from wattline.llm.arrays import WordTable

#: Added to the code of a word's last character, so that it differs from the same one inside a word.
LAST = 0x10000
NEVER = 1 << 60


#: Characters that stand for bytes outside printable ASCII: Latin-1 signs for themselves, the others from U+0100 on.
_SHIFTED = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
BYTES = "".join(chr(0x100 + _SHIFTED.index(b) if b in _SHIFTED else b) for b in range(256))


class _Follows(dict):
    """Remembered answers to whether one token can follow another, for keys made of both ids."""

    def __init__(self, test: Callable[[int, int], bool], limit: int = 1 << 20) -> None:
        super().__init__()
        self.test, self.limit = test, limit

    def __missing__(self, pair: int) -> bool:
        if len(self) >= self.limit:
            self.clear()
        self[pair] = answer = self.test(pair >> 32, pair & 0xFFFFFFFF)
        return answer


class PrefixEncoder:
    """Tokens and merges of a BPE tokenizer file that drops white space and may mark the ends of words."""

    def __init__(self, tokenizer_file: str) -> None:
        from ahocorasick import Automaton
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            parts = json.load(file)
        model = parts["model"]
        if parts["decoder"] or any(" " in word for word, _ in self.library.pre_tokenizer.pre_tokenize_str("a b")):
            raise ValueError(f"{tokenizer_file}: only tokenizers that drop white space and have no decoder are supported")
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.names = {i: name for name, i in ids.items()}
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.names |= {i: name for name, i in special.items()}
        self.special = special
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")").split if special else lambda text: [text]
        self.suffix = suffix
        #: Rank of the merge of two tokens, and for each merged token its rank and two parts.
        self.ranks, self.made, self.parts = {}, dict.fromkeys(ids.values(), -1), {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b, whole = ids[left], ids[right], ids[left + right]
            if max(self.made[a], self.made[b]) > rank or whole in self.parts:
                raise ValueError(f"{tokenizer_file}: merge {rank} comes before its parts or repeats a token")
            self.ranks[a, b], self.made[whole], self.parts[whole] = rank, rank, (a, b)
        self.follows = _Follows(self.can_follow)
        self.encoded = lru_cache(maxsize=1 << 17)(lambda word: self.encode_word(word if word.isascii() else word.encode().decode("latin-1").translate(BYTES)))
        splits = [p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0]).findall
        self.plain = re.compile("[!-~¡-ɏ]+").fullmatch
        self.automaton, reached = Automaton(), set()
        for token in sorted(ids.values(), key=self.made.get):
            parts = self.parts.get(token)
            # A token that merging never leaves whole is the end of no encoding.
            if parts is None or (reached.issuperset(parts) and self.can_follow(*parts, self.made[token])):
                reached.add(token)
                text = self.names[token]
                text = self.marked(text.removesuffix(suffix)) if suffix and text.endswith(suffix) else text
                self.automaton.add_word(text, (token, len(text)))
        self.automaton.make_automaton()

    def marked(self, word: str) -> str:
        """The word with its last character told apart, if the tokenizer marks the ends of words."""
        return word[:-1] + chr(ord(word[-1]) + LAST) if self.suffix else word

    def can_follow(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether merging the joined text of two tokens, with merges below rank ``until``, keeps them apart.

        Takes the merges that made both tokens back, latest first.  At each stage the two parts that
        touch exist until ``a_end`` and ``b_end``.  If they have a merge of their own before that,
        it joins them; of equal merges, the leftmost comes first.
        """
        a_end = b_end = until
        while True:
            rank = self.ranks.get((a, b), NEVER)
            if rank < a_end and rank <= b_end and rank != NEVER:
                return False
            if self.made[a] > self.made[b]:
                a_end, a = self.made[a], self.parts[a][1]
            elif self.made[b] >= 0:
                b_end, b = self.made[b], self.parts[b][0]
            else:
                return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word, given in the tokenizer's own alphabet."""
        start = (-1, 0)
        last: list = [None] * len(word)
        last.append(start)  # also reached as last[-1], the place before the first character
        follows = self.follows
        for end, found in self.automaton.iter(self.marked(word)):
            if last[end] is None:
                before = last[end - found[1]]
                if before is start or follows[before[0] << 32 | found[0]]:
                    last[end] = found
        ids, end = [], len(word) - 1
        while end >= 0:
            token, length = last[end]
            ids.append(token)
            end -= length
        return tuple(ids[::-1])

    def encode_odd(self, chunk: str) -> list[int]:
        """Ids of any text, split into words by the library."""
        ids = []
        for part in self.split_special(chunk):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                text = self.library.normalizer.normalize_str(part) if self.library.normalizer else part
                for word, _ in self.library.pre_tokenizer.pre_tokenize_str(text):
                    ids += self.encode_word(word)
        return ids

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all chunks, number of ids per chunk), for stretches of text between spaces.

        The library splits each text into words slowly.  So chunks of plain Latin characters,
        which every version of Unicode classes alike, are normalised together and split here.
        """
        plain = [self.plain(c) is not None and len(self.split_special(c)) == 1 for c in chunks]
        text = " ".join(compress(chunks, plain))
        text = self.library.normalizer.normalize_str(text) if self.library.normalizer and text else text
        words = map(self.words, text.split(" "))
        found = [[i for word in next(words) for i in self.encoded(word)] if p else self.encode_odd(c) for c, p in zip(chunks, plain, strict=True)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum())), lengths


def _chunks(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


@lru_cache(maxsize=1)
def chunk_table(tokenizer_file: str) -> tuple[PrefixEncoder, WordTable]:
    """The worker's own encoder, and its table of encoded chunks."""
    encoder = PrefixEncoder(tokenizer_file)
    return encoder, WordTable(encoder.encode_chunks)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_file: str, output: str) -> Iterator[pa.RecordBatch]:
    encoder, chunks = chunk_table(tokenizer_file)
    for batch in batches:
        for cut in range(0, batch.num_rows, 500):
            rows = batch.slice(cut, 500)
            ids, lengths = chunks.of_texts((t or "" for t in rows["text"].to_pylist()), _chunks)
            bounds = [0, *np.cumsum(lengths).tolist()]
            out = {"doc_id": rows["doc_id"]}
            if output != "ids":
                names = list(map(encoder.names.__getitem__, ids.tolist()))
                decoded = [" ".join(names[a:b]) for a, b in pairwise(bounds)]
            if output == "digests":
                raw = memoryview(ids.astype("<u4").tobytes())
                out["n_tokens"] = pa.array(lengths)
                out["ids_sha256"] = pa.array([hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in pairwise(bounds)], pa.string())
                out["decoded_sha256"] = pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded], pa.string())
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


def encode_texts(docs: DataFrame, tokenizer_file: str, output: str = "ids") -> DataFrame:
    """Encode every row of ``docs`` (doc_id, text, any others) and decode the ids again if asked for.

    ``output`` names the columns after doc_id: "ids" gives the ids of the whole text, as the
    tokenizers library encodes it without adding special tokens; "decoded" adds the text of these
    ids, tokens with their end marks joined by spaces; "digests" gives the number of ids, the
    SHA-256 of the ids as little-endian 32-bit integers and that of the decoded text.  The
    strings of special tokens inside a text become those tokens.  A null text counts as empty and
    has no ids.  Repeated rows and rows without doc_id are encoded like any other; an empty table
    gives an empty table.
    """
    run = partial(_encode, tokenizer_file=tokenizer_file, output=output)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, f"doc_id long, {OUTPUTS[output]}")


def document_word_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all ``documents`` with the lower-case word tokenizer, and give the digests of both."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, output="digests")
