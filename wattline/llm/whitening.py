"""Whitening of embeddings: uncorrelated components of variance one.

Components are rounded down to whole steps, so that equal vectors are recognised.  Each distinct
vector is kept once with its number of copies, which weighs it in the means and covariances.
It is whitened once, and the result is joined back to all its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.joins import join_by_frequency
from wattline.llm.storage import stored

#: Share of the largest variance below which a component counts as constant.
NO_VARIANCE = 1e-12
LARGEST = 1 << 62


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _products(batches: Iterator[pa.RecordBatch], column: str, centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Weighted sums of the products of centred components over one partition, by place in the matrix."""
    total = np.zeros((len(centre), len(centre)))
    for batch in batches:
        x = _rows(batch[column]) - centre
        total += x.T @ (x * batch["weight"].to_numpy()[:, None])
    yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(total.size)), "product": pa.array(total.ravel())})


def covariance(vectors: DataFrame, column: str, centre: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors (``column``, weight) about their mean ``centre``, divisor ``n``."""
    sums = vectors.select(column, "weight").mapInArrow(partial(_products, column=column, centre=centre), "place long, product double")
    found = sums.groupBy("place").agg(F.sum("product").alias("product")).toPandas()
    matrix = np.zeros(len(centre) ** 2)
    matrix[found["place"]] = found["product"] / n
    matrix = matrix.reshape(len(centre), -1)
    return (matrix + matrix.T) / 2


def _whiten(batches: Iterator[pa.RecordBatch], n: int, sums: list[int], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add each vector's whitened components and its exact squared distance from the mean, times n squared."""
    for batch in batches:
        for cut in range(0, batch.num_rows, 5000):
            rows = batch.slice(cut, 5000)
            x = _rows(rows["x"])
            reach = n * max(abs(int(x.max())), abs(int(x.min()))) + max(map(abs, sums))
            apart = n * x - np.array(sums) if reach < LARGEST else n * x.astype(object) - np.array(sums, object)
            if len(sums) * int(np.abs(apart).max()) ** 2 < LARGEST:
                squares = (apart * apart).sum(axis=1)
            else:
                squares = (apart.astype(object) ** 2).sum(axis=1)
            white = (apart / n).astype(np.float64) @ axes
            columns = [pa.array(squares.tolist(), pa.decimal128(38, 0)), pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), white.shape[1]).cast(pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, "deviation", "whitened"])


def whiten(vectors: DataFrame, components: int = 32, steps: int = 64, offset: int = 1_000_000, every_copy: bool = True, common: int = 1000) -> DataFrame:
    """Whitened components of every row of ``vectors`` (vec_id, embedding, any others).

    Each entry c becomes x = floor(steps * c) + offset.  The mean and covariance are those of all
    rows, or with ``every_copy`` false of the distinct vectors.  Returns one row per vector and
    component: vec_id, component (from 1, by falling variance), n (vectors that the fit counts),
    deviation (sum over the dimensions of (n * x - sum of x)^2, exact), whitened, explained (the component's
    share of the whole variance) and identity_error (largest difference of the whitened
    components' covariance from the identity).

    Rows whose vector is null, empty or holds a null or non-finite entry are left out.  Vectors of
    different lengths are whitened apart.  A component without variance has null as whitened.
    Equal vectors and repeated rows each get their rows.  An empty table gives an empty table.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps) + offset)
    rows = vectors.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False))).select(F.col("vec_id").cast("long"), whole.alias("x"))
    keys = ["length", "hash", "check"]
    rows = rows.withColumns({"length": F.size("x"), "hash": F.xxhash64("x"), "check": F.xxhash64(F.lit(1), "x")})
    distinct = stored(rows.groupBy("x", *keys).agg(F.count("*").alias("copies")), "distinct-vectors")
    lengths = [r.length for r in distinct.select("length").distinct().collect()]
    parts = [_whiten_equal_lengths(distinct.where(F.col("length") == size), size, components, every_copy) for size in lengths]
    if not parts:
        return vectors.limit(0).selectExpr("cast(vec_id as long) vec_id", "0 component", "0L n", "cast(0 as decimal(38, 0)) deviation", "0D whitened", "0D explained", "0D identity_error")
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    joined = join_by_frequency(rows.drop("x"), table, keys, "copies", common)
    return joined.select("vec_id", "n", "deviation", "identity_error", F.inline("components")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    )


def _whiten_equal_lengths(distinct: DataFrame, size: int, components: int, every_copy: bool) -> DataFrame:
    """Fit on distinct vectors of one length, and whiten each of them once."""
    weighted = distinct.withColumn("weight", F.col("copies") if every_copy else F.lit(1).cast("long"))
    exact = lambda i: F.sum(F.col("weight").cast("decimal(19, 0)") * F.col("x")[i].cast("decimal(19, 0)"))
    n, *sums = map(int, weighted.agg(F.sum("weight"), *map(exact, range(size))).first())
    centre = np.array([s / n for s in sums])
    variances, axes = np.linalg.eigh(covariance(weighted, "x", centre, n))
    kept = np.argsort(-variances)[:components]
    varied = variances[kept] > NO_VARIANCE * variances.max()
    scales = np.where(varied, 1 / np.sqrt(np.where(varied, variances[kept], 1)), 0)
    run = partial(_whiten, n=n, sums=sums, axes=axes[:, kept] * scales)
    kind = "x array<long>, length int, hash long, check long, copies long, weight long, deviation decimal(38, 0), whitened array<double>"
    white = stored(weighted.mapInArrow(run, kind), "whitened-vectors")
    spread = covariance(white, "whitened", _mean(white, len(kept), n), n)
    error = np.abs(spread - np.eye(len(kept)))[np.ix_(varied, varied)].max(initial=0)
    shares = np.maximum(variances[kept], 0) / (variances.sum() or 1)
    entry = lambda i: F.struct(
        F.lit(i + 1).alias("component"),
        (F.col("whitened")[i] if varied[i] else F.lit(None).cast("double")).alias("whitened"),
        F.lit(float(shares[i])).alias("explained"),
    )
    named = F.array(*map(entry, range(len(kept)))).alias("components")
    return white.select("length", "hash", "check", "copies", F.lit(n).cast("long").alias("n"), "deviation", F.lit(float(error)).alias("identity_error"), named)


def _mean(vectors: DataFrame, size: int, n: int) -> np.ndarray:
    means = vectors.agg(*(F.sum(F.col("whitened")[i] * F.col("weight")) / n for i in range(size))).first()
    return np.array(means, np.float64)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of all ``embeddings``."""
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
