"""Nearest neighbours by largest inner product, through stable projections and a kd-tree.

An extra component brings all vectors to the length of the longest one; the largest inner
product with a query is then the smallest distance to it.  Gaussian projections to a few
dimensions turn a distance d into d² times a chi-square variable.  A kd-tree over the
projected points, fitted on a sample, cuts them into leaves.  A query first searches its own
leaf.  Then it visits leaves and points in order of projected distance, and stops when the
chi-square test says that a point beyond would beat its k-th neighbour with a chance below 1 - ``confidence``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.storage import stored
from wattline.llm.vectors import matrix, usable

#: Most points of a leaf that are searched in one piece; larger leaves are cut by hash.
PIECE = 50_000


def chi_square_quantile(share: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation, within 1 % for the values used here."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


def fit_tree(points: np.ndarray, leaves: int) -> list[tuple[int, float]]:
    """A complete kd-tree as (dimension, cut) per inner node, children of node i at 2i + 1 and 2i + 2."""
    tree, level = [], [points]
    while len(level) < leaves:
        below = []
        for part in level:
            dimension = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            cut = float(np.median(part[:, dimension])) if len(part) else 0.0
            tree.append((dimension, cut))
            below += [part[part[:, dimension] <= cut], part[part[:, dimension] > cut]]
        level = below
    return tree


def leaf_of(tree: list[tuple[int, float]], points: np.ndarray) -> np.ndarray:
    """Number of the leaf that each point falls in."""
    node, table = np.zeros(len(points), np.int64), np.array(tree or [(0, 0.0)])
    while tree and node.min(initial=len(tree)) < len(tree):
        dimension, cut = table[node].T
        node = 2 * node + 1 + (points[np.arange(len(points)), dimension.astype(int)] > cut)
    return node - len(tree)


def _project(vectors: np.ndarray, longest: float, planes: np.ndarray, as_query: bool) -> np.ndarray:
    extra = 0 if as_query else np.sqrt(np.clip(longest**2 - (vectors**2).sum(axis=1), 0, None))
    return vectors @ planes[:-1] + np.multiply.outer(extra * np.ones(len(vectors)), planes[-1])


def _leaves(batches: Iterator[pa.RecordBatch], tree: list, longest: float, planes: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _project(matrix(batch["embedding"]), longest, planes, as_query=False)
        flat = pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1) * points.shape[1], pa.int32()), pa.array(points.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, flat, pa.array(leaf_of(tree, points), pa.int32())], [*batch.schema.names, "point", "leaf"])


def _visits(batches: Iterator[pa.RecordBatch], tree: list, longest: float, planes: np.ndarray, limit: float, boxes: dict | None) -> Iterator[pa.RecordBatch]:
    """Copy queries to the pieces to search: without ``boxes`` those of the own leaf, else all within reach."""
    for batch in batches:
        for cut in range(0, batch.num_rows, 500):
            rows = batch.slice(cut, 500)
            vectors = matrix(rows["embedding"])
            points, bound = _project(vectors, longest, planes, as_query=True), rows["bound"].to_numpy()
            if boxes is None:
                row, piece = np.arange(len(points)), leaf_of(tree, points) << 32
            else:
                off = np.maximum(np.maximum(boxes["low"] - points[:, None], points[:, None] - boxes["high"]), 0)
                reach = limit * np.clip((vectors**2).sum(axis=1) + longest**2 - 2 * bound, 0, None)
                row, box = np.nonzero((off**2).sum(axis=2) <= reach[:, None] * (1 + 1e-9))
                piece = boxes["piece"][box]
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1) * points.shape[1], pa.int32()), pa.array(points.ravel()))
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(np.ones(len(row), np.int32)), *(x.take(take) for x in (rows["vec_id"], rows["embedding"], flat, rows["bound"]))],
                ["piece", "query", "vec_id", "embedding", "point", "bound"],
            )


def _search(batches: Iterator[pa.RecordBatch], k: int, longest: float, limit: float) -> Iterator[pa.RecordBatch]:
    """Search each piece for the queries that follow it in the sorted stream, some at a time."""
    piece, held, data = None, [], None
    for batch in batches:
        pieces, query = batch["piece"].to_numpy(), batch["query"].to_numpy()
        edges = np.flatnonzero((np.diff(pieces) != 0) | (np.diff(query) != 0)) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(pieces)], strict=True):
            if start == end:
                continue
            if pieces[start] != piece:
                piece, held, data = pieces[start], [], None
            if not query[start]:
                held.append(batch.slice(start, end - start))
                continue
            if held:
                table = pa.Table.from_batches(held)
                data, held = (table["vec_id"].to_numpy(), matrix(table["embedding"]), matrix(table["point"])), []
            for cut in range(start, end, 100) if data else ():
                yield _best(batch.slice(cut, min(100, end - cut)), *data, k, longest, limit)


def _best(rows: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, k: int, longest: float, limit: float) -> pa.RecordBatch:
    own, query, at = rows["vec_id"].to_numpy(), matrix(rows["embedding"]), matrix(rows["point"])
    bound = rows["bound"].to_numpy().copy()
    away = (at**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * at @ points.T
    norms = (query**2).sum(axis=1) + longest**2
    scores = np.full(away.shape, -np.inf)
    inner, done = 0.0, np.zeros(len(own), bool)
    while not done.all():
        # Verify the next ring of projected neighbours, then test whether one beyond could still count.
        reach = limit * np.clip(norms - 2 * bound, 0, None) * (1 + 1e-9)
        outer = np.inf if inner > 4 * longest**2 * limit else max(inner * 2, float(np.median(reach[np.isfinite(reach)])) / 4 if np.isfinite(reach).any() else np.inf, 1e-9)
        ring = (away <= np.minimum(outer, reach)[:, None]) & (away > inner if inner else True) & ~done[:, None]
        active = np.flatnonzero(ring.any(axis=1))
        if len(active):
            exact = query[active] @ vectors.T
            scores[active] = np.where(ring[active] & (own[active, None] != ids), exact, scores[active])
            if len(ids) > k:
                bound = np.maximum(bound, np.partition(scores, -k, axis=1)[:, -k] - 1e-9)
        inner = outer
        done |= limit * np.clip(norms - 2 * bound, 0, None) <= inner
        done |= np.isinf(outer)
    if len(ids) > k:
        bound = np.maximum(bound, np.partition(scores, -k, axis=1)[:, -k] - 1e-9)
    row, found = np.nonzero((scores >= bound[:, None] - 1e-9) & np.isfinite(scores))
    # One fixed order of summation, so that equal vectors have equal scores.
    exact = (query[row] * vectors[found]).sum(axis=1)
    order = np.lexsort([ids[found], -exact, row])
    place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
    order = order[place < k]
    return pa.RecordBatch.from_arrays([pa.array(own[row[order]]), pa.array(ids[found[order]]), pa.array(exact[order])], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, dimensions: int = 8, confidence: float = 0.98, leaves: int = 64, sample: int = 20_000, seed: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both have vec_id and embedding; others are ignored.  A query is not its own neighbour.
    Ties go to the smaller vec_id.  Null vectors or ids, zero vectors and those with null or
    non-finite components take no part.  Vectors of different lengths have no inner product, so each
    length is searched by itself.  A query without any candidate has no rows.  The tree is fitted on ``sample`` points
    of each length; all points are indexed.
    """
    clean = lambda df: df.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    vectors, queries = clean(vectors), clean(queries).withColumn("bound", F.lit(float("-inf")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    lengths = vectors.groupBy(F.size("embedding").alias("n")).agg(F.max(norm).alias("longest")).collect()
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for top in lengths:
        same = F.size("embedding") == top.n
        part = _nearest_of_length(vectors.where(same), queries.where(same), top, k, dimensions, confidence, leaves, sample, seed)
        found = part if len(lengths) == 1 else found.unionByName(part)
    return found


def _nearest_of_length(vectors: DataFrame, queries: DataFrame, top: Row, k: int, dimensions: int, confidence: float, leaves: int, sample: int, seed: int) -> DataFrame:
    """Search among vectors with ``top.n`` components, the largest of length ``top.longest``."""
    planes = np.random.default_rng(seed).standard_normal((top.n + 1, dimensions))
    chosen = vectors.orderBy(F.xxhash64("vec_id")).limit(sample).select("embedding").toArrow()
    tree = fit_tree(_project(matrix(chosen["embedding"]), top.longest, planes, as_query=False), leaves)
    shared = {"tree": tree, "longest": top.longest, "planes": planes}
    index = vectors.mapInArrow(partial(_leaves, **shared), "vec_id long, embedding array<double>, point array<double>, leaf int")
    index = stored(index, "neighbour-index")
    corner = [f(F.col("point")[i]).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max)) for i in range(dimensions)]
    # One row per leaf, so the boxes are small at any number of vectors.
    found = index.groupBy("leaf").agg(F.count("*").alias("rows"), *corner).orderBy("leaf").collect()
    cuts = {r.leaf: -(-r.rows // PIECE) for r in found}
    pieces = [(r, part) for r in found for part in range(cuts[r.leaf])]
    boxes = {n: np.array([[r[f"{n}{i}"] for i in range(dimensions)] for r, _ in pieces]) for n in ("low", "high")}
    boxes["piece"] = np.array([r.leaf << 32 | part for r, part in pieces], np.int64)
    parts = F.element_at(F.create_map(*(F.lit(x) for pair in cuts.items() for x in pair)), F.col("leaf"))
    piece = F.shiftleft(F.col("leaf").cast("long"), 32).bitwiseOR(F.pmod(F.xxhash64("vec_id"), parts).cast("long"))
    data = index.select(piece.alias("piece"), F.lit(0).alias("query"), "vec_id", "embedding", "point", F.lit(0.0).alias("bound"))
    limit = chi_square_quantile(confidence, dimensions)

    def search(asked: DataFrame, within: dict | None) -> DataFrame:
        kind = "piece long, query int, vec_id long, embedding array<double>, point array<double>, bound double"
        visits = asked.mapInArrow(partial(_visits, **shared, limit=limit, boxes=within), kind)
        both = data.unionByName(visits).repartition("piece").sortWithinPartitions("piece", "query")
        return both.mapInArrow(partial(_search, k=k, longest=top.longest, limit=limit), "query_id long, vec_id long, score double")

    # The k-th score of the own leaf is a first bound for the search of all leaves.
    first = search(queries, None).groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    bound = F.when(F.col("n") >= k, F.col("least") - 1e-9).otherwise(F.col("bound"))
    bounded = queries.join(first, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "embedding", bound.alias("bound"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = search(bounded, boxes).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours in ``embeddings`` of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
