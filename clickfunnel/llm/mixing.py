"""Mix documents from several sources to target weights, by hash thresholds.

Every document has a fixed random position, a hash of its key. A source gives whole copies of itself as
often as they fit its target, then the documents whose position lies below a threshold. The threshold is
found with histograms of words per source and hash bucket: the bucket in which the running sum crosses
the rest of the budget is the only one that the next, finer histogram looks at. Nothing is sorted, the
histograms combine before they are shuffled, and a larger budget always keeps what a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfunnel.plans.storage import stage_table

BUCKET_BITS = 12
LEVELS = 4  # the last histogram tells apart positions of 48 bits
POSITIONS = 1 << (BUCKET_BITS * LEVELS)


def word_count(text: str) -> Column:
    """Number of words, runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))).cast("long")


def position(key: str, seed: int = 11) -> Column:
    """The document's random position, from 0 to ``POSITIONS`` - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - BUCKET_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Per source its size and target: ``source, source_size, target``.

    Sources in order of name, null last, take ``weights`` in turn and share the total size in proportion. A target
    stops at ``max_copies`` times its source's size, and the excess goes to the others by weight. That is one common
    level: target = least(limit, level * weight), where the level is the highest that any set of full
    sources, taken in order of limit over weight, leaves for the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
    limit, everything = F.col("source_size") * F.lit(float(max_copies)), Window.partitionBy()
    filled = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda x: F.coalesce(F.sum(x).over(filled), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before(limit)) / (F.sum("weight").over(everything) - before(F.col("weight")))
    leveled = sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return leveled.select("source", "source_size", F.least(limit, F.col("level") * F.col("weight")).alias("target"))


def plan_mix(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """Per source ``source_size, target, copies`` and ``threshold``, from rows ``source, size, position``.

    Each document is taken ``copies`` times, and once more where its position lies below ``threshold``. The source's
    sum misses its target by half the size of one document at most, plus those that share its position. Plans are stored
    tables, whose size Spark knows: a small one is broadcast, so documents stay where they are; for a large one the join
    splits sources that hold many documents.
    """
    plan = source_targets(sizes, weights, max_copies)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("copies", copies.cast("int")).withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    plan = stage_table(plan.withColumn("prefix", F.lit(0).cast("long")), "mix-plan")
    for level in range(1, LEVELS + 1):
        shift = BUCKET_BITS * (LEVELS - level)
        bounds = plan.select(F.col("source").alias("of"), "prefix", "rest")
        within = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("position", shift + BUCKET_BITS) == F.col("prefix"))
        histogram = sizes.join(bounds, within).groupBy("of", "rest", F.shiftright("position", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        crossed = histogram.withColumn("over", running - F.col("rest")).where("over >= 0").groupBy("of").agg(F.min_by(F.struct("bucket", "over", "words"), "bucket").alias("at"))
        refined = plan.join(crossed, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "copies",
            F.coalesce(F.col("at.words") - F.col("at.over"), F.lit(0.0)).alias("rest"),
            F.coalesce("at.bucket", F.lit(0)).alias("prefix"), F.col("at.words").alias("words"),
        )
        plan = stage_table(refined, "mix-plan")
    nearer = F.coalesce(F.col("rest") * 2 > F.col("words"), F.lit(False))  # the last bucket is taken whole or left
    return plan.select("source", "source_size", "target", "copies", (F.col("prefix") + nearer.cast("long")).alias("threshold"))


def _sizes(docs: DataFrame, key: str) -> DataFrame:
    return stage_table(docs.select(key, "source", word_count("text").alias("size"), position(key).alias("position")), "mix-sizes")


def _taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "of")
    times = F.col("copies") + (F.col("position") < F.col("threshold")).cast("int")
    return docs.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("times", times)


def mix(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, and left out where it takes none.

    Needs columns ``key, source, text``. Rows that share a key share their fate. A null source is a source of its own. A
    document without words costs nothing and follows its position like any other.
    """
    plan = plan_mix(_sizes(docs, key), weights, max_copies)
    placed = _taken(docs.select(F.struct(*docs.columns).alias("row"), "source", position(key).alias("position")), plan)
    return placed.select(F.explode(F.array_repeat("row", F.col("times"))).alias("row")).select("row.*")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    sizes = _sizes(spark.read.parquet(f"{tables_dir}/documents.parquet"), "doc_id")
    placed = _taken(sizes, plan_mix(sizes))
    return placed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
