"""Near-copies of documents by SimHash, linked through the codewords of a covering code.

A fingerprint has one bit per position, set when more than half of the text's shingle
hashes set it.  To find all fingerprints within ``max_bits`` of each other without comparing
all pairs, the 64 bits are cut into two blocks of 31 bits (one bit of each half is left
out).  Two fingerprints at most ``max_bits`` apart differ by at most ``max_bits // 2`` in
one of the blocks.  The codewords of the perfect Hamming code of length 31 serve as anchors
of a block: every block lies within 1 bit of exactly one anchor, its covering radius.  Each
fingerprint is copied to all anchors within 1 + ``max_bits // 2``, so any pair to be found
meets at an anchor, where the full 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.arrays import spans, unite, whole_groups
from wattline.llm.components import connected_components
from wattline.llm.storage import stored

BLOCK = 31
BLOCK_STARTS = (0, 32)
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles; A-Z are lower-cased, words end at ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), SEED) for p in parts], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Bytes are summed as bytes within runs of 255 rows, which cannot overflow, then as long integers.
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every row of ``docs``; a null text counts as empty and gets 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _errors_by_syndrome(radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bit patterns of up to ``radius`` bits, grouped by Hamming syndrome: (patterns, starts, lengths)."""
    groups: list[list[int]] = [[] for _ in range(BLOCK + 1)]
    for weight in range(radius + 1):
        for places in combinations(range(BLOCK), weight):
            syndrome = pattern = 0
            for place in places:
                syndrome ^= place + 1
                pattern |= 1 << place
            groups[syndrome].append(pattern)
    lengths = np.array([len(g) for g in groups])
    return np.array([p for g in groups for p in g], np.int64), np.cumsum(lengths) - lengths, lengths


def _to_anchors(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    patterns, starts, lengths = _errors_by_syndrome(1 + max_bits // len(BLOCK_STARTS))
    masks = [sum(1 << p for p in range(BLOCK) if (p + 1) >> k & 1) for k in range(5)]
    for batch in batches:
        node, prints = batch["node"].to_numpy(), batch["fingerprint"].to_numpy()
        for number, start in enumerate(BLOCK_STARTS):
            block = (prints.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << BLOCK) - 1)
            syndrome = sum((np.bitwise_count(block & m).astype(np.int64) & 1) << k for k, m in enumerate(masks))
            row = np.repeat(np.arange(len(block)), lengths[syndrome])
            anchor = block[row] ^ patterns[spans(starts[syndrome], lengths[syndrome])]
            for cut in range(0, len(row), 100_000):
                part = slice(cut, cut + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[part] | number << BLOCK), pa.array(prints[row[part]]), pa.array(node[row[part]])],
                    ["anchor", "fingerprint", "node"],
                )


def _links_at_anchors(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprints that meet at an anchor; each set of linked ones gives a star of links."""
    for table in whole_groups(batches, "anchor"):
        anchor, prints, node = (table[c].to_numpy() for c in ("anchor", "fingerprint", "node"))
        labels, first, step = np.arange(len(node)), np.arange(len(node)), 1
        while len(first := first[first + step < len(node)]) and len(first := first[anchor[first] == anchor[first + step]]):
            near = first[np.bitwise_count((prints[first] ^ prints[first + step]).view(np.uint64)) <= max_bits]
            unite(labels, near, near + step)
            step += 1
        linked = np.flatnonzero(labels != np.arange(len(node)))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[labels[linked]])], ["a", "b"])


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint long, component_id) of every row of ``docs`` (doc_id, text, any others).

    component_id is the smallest doc_id reachable over fingerprints at most ``max_bits`` apart.
    Exact copies share a fingerprint and are compared once, whatever their number.  Rows that
    repeat a doc_id count as one document.  A row without doc_id gets its fingerprint, links
    nothing, and has the component of its fingerprint, or null if no other row has it.  An
    empty table gives an empty table.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = (
        classes.where("node IS NOT NULL")
        .mapInArrow(partial(_to_anchors, max_bits=max_bits), "anchor long, fingerprint long, node long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_links_at_anchors, max_bits=max_bits), "a long, b long")
    )
    component = classes.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(component, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without all but the smallest doc_id of each component; rows without doc_id stay."""
    copies = near_copies(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document of ``documents``, with its fingerprint as 16 hex digits."""
    found = near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
