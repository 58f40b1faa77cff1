"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node passes its smallest neighbour on
    to its larger neighbours, then to its smaller ones.  Each step is a minimum with map-side
    partial results and a join that Spark can split, so a node with very many links does not
    end up in one task.  Every pass is checkpointed to the shared folder.  Null ends and
    links of a node with itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        links = smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == state:
            roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now
