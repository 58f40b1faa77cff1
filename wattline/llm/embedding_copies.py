"""Near-copies among embeddings: sign hashing, exact cosine, connected components.

The signs of a vector's products with random hyperplanes give it one short code per table.
Vectors with one label and one code in a table form a bucket, inside which all cosines are
computed.  A pair at cosine 0.93 shares a 12-bit code in a table with a chance of 0.21, so 24
tables miss 0.3 % of the pairs just at the threshold and fewer above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.arrays import spans, unite, whole_groups
from wattline.llm.components import connected_components
from wattline.llm.storage import stored
from wattline.llm.vectors import matrix, usable

#: Rows of a bucket that are compared with each other, or with as many others, in one piece.
BLOCK = 1000


def _codes(batches: Iterator[pa.RecordBatch], bits: int, tables: int, seed: int) -> Iterator[pa.RecordBatch]:
    planes = None
    for batch in batches:
        vectors = matrix(batch["embedding"])
        if planes is None:
            planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * bits))
        signs = (vectors @ planes > 0).reshape(-1, tables, bits)
        codes = (signs * (1 << np.arange(bits))).sum(axis=2).astype(np.int32)
        column = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * tables, pa.int32()), pa.array(codes.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "codes"])


def _to_buckets(batches: Iterator[pa.RecordBatch], tables: int) -> Iterator[pa.RecordBatch]:
    """Copy each vector to its bucket in every table, and to all pairs of blocks with its own where a bucket is split."""
    for batch in batches:
        for cut in range(0, batch.num_rows, 200):
            rows = batch.slice(cut, 200)
            codes = rows["codes"].flatten().to_numpy().reshape(-1, tables).astype(np.int64)
            label = rows["label"].to_numpy().astype(np.int64)
            blocks = np.ones_like(codes)
            for i, split in enumerate(rows["split"].to_pylist()):
                for part in split or ():
                    blocks[i, part["table"]] = part["blocks"]
            row, table = np.divmod(np.repeat(np.arange(codes.size), blocks.ravel()), tables)
            count = blocks[row, table]
            other = spans(np.zeros(codes.size, np.int64), blocks.ravel())
            own = (rows["node"].to_numpy()[row].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % count
            bucket = (label[row] << 32 | table << 24 | codes[row, table]).astype(np.uint64)
            pair = (np.minimum(own, other) * count + np.maximum(own, other)).astype(np.uint64)
            # A mixed key deals buckets out evenly; label, table and code are compared again inside it.
            cell = ((bucket ^ pair * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9E3779B97F4A7C15)).astype(np.int64)
            named = {c: rows[c].take(pa.array(row)) for c in ("node", "label", "copies", "embedding", "codes")}
            side = pa.array(np.where(own == other, -1, own > other), pa.int32())
            yield pa.RecordBatch.from_pydict({"cell": pa.array(cell), "side": side, "table": pa.array(table, pa.int32())} | named)


def _compare(batches: Iterator[pa.RecordBatch], tables: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Links per vector, and a star of links for each set of linked vectors, for every bucket.

    A pair counts in the first table where it shares a code, so sums over tables are exact.
    """
    for group in whole_groups(batches, "cell"):
        cell, node, side, table, label, copies = (group[c].to_numpy() for c in ("cell", "node", "side", "table", "label", "copies"))
        vectors = matrix(group["embedding"])
        vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        codes = group["codes"].combine_chunks().flatten().to_numpy().reshape(-1, tables)
        labels, links = np.arange(len(node)), np.zeros(len(node), np.int64)
        first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        size = np.diff(np.append(first, len(cell)))
        for start, end in zip(first[size > 1], (first + size)[size > 1], strict=True):
            part = slice(start, end)
            a, b = np.nonzero(np.triu(vectors[part] @ vectors[part].T >= threshold, 1))
            a, b = a + start, b + start
            t = table[start]
            fits = (label[a] == label[b]) & (table[a] == table[b]) & (codes[a, t] == codes[b, t]) & ((side[a] != side[b]) | (side[a] < 0))
            a, b = a[fits], b[fits]
            unite(labels, a, b)
            new = ~(codes[a, :t] == codes[b, :t]).any(axis=1)
            np.add.at(links, a[new], copies[b[new]])
            np.add.at(links, b[new], copies[a[new]])
        found = np.flatnonzero((links > 0) | (labels != np.arange(len(node))))
        yield pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(node[labels[found]]), pa.array(links[found])], ["a", "b", "links"])


def near_copies(vectors: DataFrame, threshold: float = 0.93, bits: int = 12, tables: int = 24, seed: int = 7) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label int, any others).

    Vectors of equal length and label link if their cosine is at least ``threshold``.  n_links
    counts the other vectors linked directly, component_id is the smallest vec_id reachable,
    and kept marks that one.  Equal vectors are compared once, whatever their number.  A row
    whose label, vec_id or vector is null, or whose vector is zero or holds a null or
    non-finite component, links with nothing.  Rows that repeat a vec_id count as vectors of
    their own.  An empty table gives an empty table.
    """
    same = ["label", "hash", "check"]
    ok = usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), "embedding", ok.alias("ok"))
    rows = rows.withColumns({"hash": F.xxhash64("embedding"), "check": F.xxhash64(F.lit(1), "embedding")})
    classes = rows.where("ok").groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    classes = stored(classes, "vector-classes")
    parts = []
    for (length,) in classes.select(F.size("embedding")).distinct().collect():
        coded = classes.where(F.size("embedding") == length).select("node", "label", "copies", "embedding")
        coded = stored(coded.mapInArrow(partial(_codes, bits=bits, tables=tables, seed=seed), "node long, label int, copies long, embedding array<float>, codes array<int>"), "vector-codes")
        narrow = coded.select("node", "label", F.posexplode("codes").alias("table", "code"))
        blocks = F.ceil(F.col("rows") / BLOCK).cast("int")
        large = narrow.groupBy("label", "table", "code").agg(F.count("*").alias("rows")).where(F.col("rows") > BLOCK).withColumn("blocks", blocks)
        split = narrow.join(large, ["label", "table", "code"]).groupBy("node").agg(F.collect_list(F.struct("table", "blocks")).alias("split"))
        kind = "cell long, side int, table int, node long, label int, copies long, embedding array<float>, codes array<int>"
        cells = coded.join(split, "node", "left").mapInArrow(partial(_to_buckets, tables=tables), kind)
        compare = partial(_compare, tables=tables, threshold=threshold)
        parts.append(cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long, links long"))
    found = parts[0] if parts else classes.selectExpr("node a", "node b", "copies links")
    for part in parts[1:]:
        found = found.unionByName(part)
    found = stored(found, "vector-links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = classes.select(*same, "node", "copies").join(links, "node", "left").join(connected_components(found.select("a", "b")), "node", "left")
    joined = joined.select(*(F.col(c).alias(f"_{c}") for c in same), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    match = F.col("ok") & (F.col("label") == F.col("_label")) & (F.col("hash") == F.col("_hash")) & (F.col("check") == F.col("_check"))
    component = F.coalesce("component", "vec_id")
    return rows.drop("embedding").join(joined, match, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector of ``embeddings``."""
    return near_copies(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
