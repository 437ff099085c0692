"""Distribution reports over the visitor feature table.

Reports are small aggregates: Spark combines map-side, so each one shuffles at
most one partial row per (group, partition). Histogram bounds are a one-row
aggregate joined back as a broadcast (its size is one row per feature by
construction), which keeps the operator lazy and avoids a driver round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfunnel.functions.codes import page_kind
from clickfunnel.profile import PAID_BASE

FREQUENCY_FEATURES = ["countView", "maxViewCount", "maxCatCnt"]
HISTOGRAM_FEATURES = ["maxTos", "avgTos", "maxTor", "avgTor"]
PROFILE_FEATURES = [
    "countView", "avgCountItemViewBeforePaid", "avgCountItemViewTotal", "avgCountCatViewBeforePaid",
    "avgCountCatViewTotal", "maxViewCount", "maxCatCnt", "maxTos", "maxTor", "avgTos", "avgTor",
]
PAGEVIEW_PROFILE_FEATURES = PROFILE_FEATURES[:7]  # those that need no dwell times
QUANTILE_FEATURES = ["countView", "maxTos", "avgTos", "maxTor", "avgTor"]


def frequency_by_label(features: DataFrame, column: str = "countView") -> DataFrame:
    """Visitor-days per (label, value of ``column``); counts rows with a non-null guid."""
    return features.groupBy("label", F.col(column).cast("bigint").alias("value")).agg(
        F.count("guid").alias("count")
    )


def frequency(features: DataFrame, column: str = "countView") -> DataFrame:
    """Visitor-days per value of ``column``, without the label."""
    return features.groupBy(F.col(column).cast("bigint").alias("value")).agg(F.count("guid").alias("count"))


def _bin(value: Column, lo: Column, hi: Column, resolution: int) -> Column:
    """Bin of ``value`` in ``resolution`` steps between ``lo`` and ``hi``; the end bins are half wide."""
    unit = (hi.cast("double") - lo.cast("double")) / F.lit(float(resolution))
    return F.when(unit > 0, F.floor((value.cast("double") - lo) / unit + 0.5)).otherwise(F.lit(0)).cast("int")


def histogram_by_label(features: DataFrame, column: str = "avgTos", resolution: int = 100) -> DataFrame:
    """Fixed-width histogram of ``column`` by label; bounds are taken over all rows (both labels)."""
    bounds = features.agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
    binned = features.crossJoin(F.broadcast(bounds)).select(
        "label", "guid", _bin(F.col(column), F.col("_lo"), F.col("_hi"), resolution).alias("bin")
    )
    return binned.groupBy("label", "bin").agg(F.count("guid").alias("count"))


def histogram(features: DataFrame, column: str = "avgTos", resolution: int = 100) -> DataFrame:
    """``histogram_by_label`` summed over labels."""
    return (
        histogram_by_label(features, column, resolution)
        .groupBy("bin")
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


def report_head(report: DataFrame, n: int = 200, value_col: str = "value") -> DataFrame:
    """The first ``n`` rows of a report by ascending value, then label: what the report displays."""
    return report.orderBy(F.col(value_col).asc(), F.col("label").asc()).limit(n)


def feature_distributions(
    features: DataFrame,
    frequency_features: Sequence[str] = FREQUENCY_FEATURES,
    histogram_features: Sequence[str] = HISTOGRAM_FEATURES,
    resolution: int = 100,
) -> DataFrame:
    """All distribution reports in one pass: ``feature, label, value, count``.

    The features are unpivoted to long form, per-feature bounds are one small
    aggregate (a row per histogram feature) broadcast back, and one grouping by
    (feature, label, value) produces every report. Frequency features report
    their value, histogram features their bin.
    """
    names = [*frequency_features, *histogram_features]
    long = features.select(
        "guid",
        "label",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in names])
        ).alias("kv"),
    ).select("guid", "label", "kv.feature", "kv.v")
    is_hist = F.col("feature").isin(*histogram_features) if histogram_features else F.lit(False)
    bounds = (
        long.where(is_hist)
        .groupBy("feature")
        .agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    )
    with_bounds = long.join(F.broadcast(bounds), "feature", "left")
    value = F.when(is_hist, _bin(F.col("v"), F.col("_lo"), F.col("_hi"), resolution).cast("double")).otherwise(
        F.col("v")
    )
    return with_bounds.groupBy("feature", "label", value.alias("value")).agg(F.count("guid").alias("count"))


def label_profile(features: DataFrame, columns: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """Mean of each feature per label: how buyers differ from non-buyers."""
    return features.groupBy("label").agg(*[F.avg(c).alias(f"avg_{c}") for c in columns])


def label_profile_by_day(features: DataFrame, columns: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    return features.groupBy("day", "label").agg(*[F.avg(c).alias(f"avg_{c}") for c in columns])


def favourite_crosstab(features: DataFrame) -> DataFrame:
    """Buyer visitor-days by whether they bought their most viewed category and item."""
    return (
        features.where(F.col("label") == 1.0)
        .groupBy("isMaxCat", "isMaxView")
        .agg(F.count("guid").alias("visitors"))
    )


def daily_conversion(features: DataFrame) -> DataFrame:
    """Visitor-days, buying visitor-days and their share, per day."""
    return (
        features.groupBy("day")
        .agg(F.count(F.lit(1)).alias("visitorDays"), F.count_if(F.col("label") == 1.0).alias("buyers"))
        .withColumn("buyerShare", F.col("buyers") / F.col("visitorDays"))
    )


def top_purchased_items(events: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the items with the most checkout events, ties at the cut kept.

    ``events`` needs ``day, guid, code``. Checkouts are counted per (day, item,
    guid) first, so a hot item or visitor is combined map-side; the rank window
    is per day over one row per purchased item.
    """
    per_buyer = (
        events.where(F.col("code") > PAID_BASE)
        .groupBy("day", (F.col("code") - PAID_BASE).cast("int").alias("item"), "guid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_item = per_buyer.groupBy("day", "item").agg(
        F.sum("n").alias("purchases"), F.count(F.lit(1)).alias("buyers")
    )
    ranked = per_item.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("purchases"))))
    return ranked.where(F.col("rank") <= k).select("day", "item", "purchases", "buyers", F.col("rank").cast("int"))


def page_kind_counts(events: DataFrame, visitor_col: str = "guid", count_name: str = "events") -> DataFrame:
    """Events and distinct visitors per (day, page kind); null visitors are not counted as visitors.

    Distinct visitors are counted in two steps, (day, kind, visitor) and then
    (day, kind), so a hot visitor is combined before the shuffle.
    """
    per_visitor = events.groupBy("day", page_kind(F.col("code")).alias("kind"), visitor_col).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_visitor.groupBy("day", "kind").agg(
        F.sum("n").alias(count_name), F.count(visitor_col).alias("visitors")
    )


def approx_daily_visitors(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per day (1% standard error by default)."""
    return events.groupBy("day").agg(F.approx_count_distinct("guid", rsd=relative_sd).alias("visitors"))


def approx_feature_quantiles(
    features: DataFrame,
    columns: Sequence[str] = QUANTILE_FEATURES,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per (label, feature) with rank error at most 1/``accuracy``."""
    long = features.select(
        "label",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("kv"),
    ).select("label", "kv.feature", "kv.v")
    qs = [float(q) for q in quantiles]
    per_group = long.groupBy("label", "feature").agg(
        F.percentile_approx("v", qs, accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))
    return per_group.select("label", "feature", F.explode(pairs).alias("p")).select(
        "label", "feature", F.col("p.q").alias("q"), F.col("p.value").alias("value")
    )



def log_coverage(dwell_keys: DataFrame, pageview_keys: DataFrame) -> DataFrame:
    """Per day, visitor-days seen only in the dwell log, only in the page-view log, and in both.

    Both inputs are distinct (day, guid) keys; a full outer join on the key
    (a shuffle of keys only) tags each visitor-day with the logs it appears in.
    """
    tagged = dwell_keys.withColumn("_dwell", F.lit(True)).join(
        pageview_keys.withColumn("_view", F.lit(True)), ["day", "guid"], "full_outer"
    )
    dwell, view = F.col("_dwell").isNotNull(), F.col("_view").isNotNull()
    return tagged.groupBy("day").agg(
        F.count_if(dwell & ~view).alias("dwellOnly"),
        F.count_if(view & ~dwell).alias("pageviewOnly"),
        F.count_if(dwell & view).alias("both"),
    )


def busiest_visitor_share(events: DataFrame) -> DataFrame:
    """Per day, the events of the busiest visitor-day and their share of the day's events.

    Watches the skew a crawler cookie puts on per-visitor work. Two aggregations
    with map-side combine; no per-day list of visitors is ever built.
    """
    per_visitor = events.groupBy("day", "guid").agg(F.count(F.lit(1)).alias("n"))
    return per_visitor.groupBy("day").agg(
        F.max("n").alias("busiestEvents"),
        F.sum("n").alias("events"),
    ).withColumn("busiestShare", F.col("busiestEvents") / F.col("events"))
