"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words.  Among all rates (expected copies of a document,
between 0 and ``max_copies``) that give a source its target, the ones of highest entropy are
rate = max_copies * logistic(tilt * size): a document's odds are tilted exponentially by its size.
The tilt of each source is the solution of a convex dual problem in one variable, found by
Newton steps for all sources at once.  Documents of one source and size have one rate, so the
steps run over the counts of (source, size), not over documents.  At last the rates are
rounded to whole copies along each source's documents in order of size, so that rounding errors cancel and
the words taken miss the target by about the size of one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators.sequence import consecutive_ids
from wattline.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``sources`` (source, any others) with a weight: the given ones in turn, by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float, max_copies: float) -> DataFrame:
    """Add target to ``sources`` (source, source_size, weight): ``share`` of all words, split by weight.

    No target exceeds ``max_copies`` times its source's size; what is over goes to the other sources by weight.
    """
    # In order of size per weight, sources fill up one after the other.  The level (words per
    # unit of weight) rises as long as the next source is full, so the largest level is the final one.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_copies
    levels = sources.withColumn("level", left / F.sum("weight").over(rest))
    target = F.least(F.col("source_size") * F.lit(float(max_copies)), F.max("level").over(everything) * F.col("weight"))
    return levels.withColumn("target", target).drop("level")


def _same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def balance(classes: DataFrame, targets: DataFrame, max_copies: float, tolerance: float = 1e-9, rounds: int = 60) -> DataFrame:
    """Rate of each class (source, size, documents), so that every source's expected words equal its target.

    Newton steps are kept inside the interval known to hold the solution, and halve it where they would leave it.
    """
    known = targets.where("source_size > 0").select(
        F.col("source").alias("of"), "source_size", "target", (F.col("target") / F.col("source_size")).alias("ratio"),
        F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(0.0).alias("tilt"),
    )
    mean = F.col("source_size") / F.col("source_documents")
    counts = classes.groupBy(F.col("source").alias("_s")).agg(F.sum("documents").alias("source_documents"))
    duals = known.join(counts, _same(F.col("of"), F.col("_s"))).withColumn("mean", mean).drop("_s", "source_documents").checkpoint()
    # A source that must give all its words ``max_copies`` times has its solution at infinity.
    full = F.col("ratio") >= max_copies * (1 - 1e-12)
    chance = 1 / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean")))
    rate = F.when(full, F.lit(float(max_copies))).otherwise(max_copies * chance)
    for _ in range(rounds):
        words = F.col("documents") * F.col("size")
        slope = words * F.col("size") / F.col("mean") * max_copies * chance * (1 - chance)
        sums = (
            classes.join(duals, _same(F.col("source"), F.col("of")))
            .groupBy(F.col("source").alias("_s")).agg((F.sum(words * rate) - F.first("target")).alias("over"), F.sum(slope).alias("slope"))
        )
        low = F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide("over", "slope")
        inside = (step > F.col("low")) & (step < F.col("high"))
        # Far from the solution the interval is halved on a scale of powers, as a tilt can be very large.
        middle = F.when(F.col("low") > 0, F.sqrt(F.col("low") * F.col("high"))).when(F.col("high") < 0, -F.sqrt(F.col("low") * F.col("high")))
        middle = F.coalesce(middle, F.when(F.col("over") < 0, F.greatest(F.lit(1.0), F.abs("tilt") * 2)).otherwise(-F.greatest(F.lit(1.0), F.abs("tilt") * 2)))
        moved = duals.join(sums, _same(F.col("of"), F.col("_s"))).withColumn("low", low).withColumn("high", high)
        close = full | (F.abs("over") <= tolerance * F.col("source_size"))
        moved = moved.withColumn("close", close).withColumn("tilt", F.when(close, F.col("tilt")).when(inside, step).otherwise(middle))
        moved = moved.drop("_s", "over", "slope").checkpoint()
        duals = moved.drop("close")
        if moved.where("NOT close").isEmpty():
            break
    rates = classes.join(duals.drop("source_size", "target"), _same(F.col("source"), F.col("of")), "left")
    return rates.select(*classes.columns, F.coalesce(rate, F.lit(1.0)).alias("rate"))


def mix_sources(docs: DataFrame, weigh=cyclic_weights, share: float = 1.5, max_copies: int = 2) -> DataFrame:
    """Copies of each document of ``docs`` (doc_id, text, source, any others) in a mix of sources.

    Returns doc_id, source, size, source_size, target, copies.  size is the number of words; a
    null text has none.  ``weigh`` adds a weight to the table of sources.  A null source is a
    source of its own.  Documents without words take up no share and get one copy.  Rows that repeat doc_id,
    source and size count as one document.  Equal input gives equal copies.  An empty table
    gives an empty table.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).distinct()
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("doc_id"), F.col("doc_id")]
    numbered = consecutive_ids(sized, order, F.lit(-1), "place")
    # One row for each source and size: as many as there are different sizes, however many documents.
    classes = numbered.groupBy("source", "size").agg(F.count("*").alias("documents"), F.min("place").alias("first")).checkpoint()
    sources = classes.groupBy("source").agg(F.sum(F.col("documents") * F.col("size")).alias("source_size"))
    targets = source_targets(weigh(sources), share, max_copies).drop("weight").checkpoint()
    rates = balance(classes, targets, float(max_copies))
    earlier = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rates = rates.withColumn("before", F.coalesce(F.sum(F.col("documents") * F.col("rate")).over(earlier), F.lit(0.0)))
    rates = rates.join(targets.withColumnRenamed("source", "_t"), _same(F.col("source"), F.col("_t")))
    rates = rates.select(F.col("source").alias("_s"), F.col("size").alias("_n"), "first", "before", "rate", "source_size", "target")
    # Copies are the whole numbers passed as the rates of a source's documents add up.
    start = F.col("before") + (F.col("place") - F.col("first")) * F.col("rate") + 0.5
    copies = F.floor(start + F.col("rate") + 1e-9) - F.floor(start + 1e-9)
    mixed = numbered.join(rates, _same(F.col("source"), F.col("_s")) & (F.col("size") == F.col("_n")))
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.least(copies, F.lit(max_copies)))
    return mixed.select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as ``mix`` says; rows with no copy go."""
    copies = mix.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "copies")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    # Each row travels whole in one column, so that its own columns may have any names.
    rows = docs.select(F.struct("*").alias("_row"), size.alias("_words"))
    same = _same(F.col("_row.doc_id"), F.col("_id")) & _same(F.col("_row.source"), F.col("_source")) & (F.col("_words") == F.col("_size"))
    repeated = rows.join(copies.where("copies > 0"), same)
    return repeated.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each of all ``documents`` in a mix with 150 % of their words."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
