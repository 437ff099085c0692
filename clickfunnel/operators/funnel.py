"""Purchase-funnel features: how a visitor-day's views relate to its purchases.

Definitions, per visitor-day and purchased item ``p`` (checkout code
10,000,000 + p):

* a *view of p* is a non-checkout event with ``code % 1,000,000 = p``;
* ``first(p)`` is the journey position of the earliest checkout of ``p``;
* ``before(p)`` / ``total(p)``: views of ``p`` before ``first(p)`` / all day;
* ``category(p)``: ``code div 1,000,000`` of the earliest view of ``p`` (even one
  after the purchase), -1 when ``p`` was never viewed;
* ``catBefore(p)`` / ``catTotal(p)``: events whose ``view_cat`` is
  ``category(p)`` before ``first(p)`` / all day (0 for category -1);
* ``since(p)``: events with any ``view_cat`` after the last checkout that
  precedes ``first(p)`` (or from the day's start) and before ``first(p)``.

Visitor-day features average these over purchase *events*, so an item bought
twice weighs twice; non-buyers get 0.

Journey order is (t, code). Views have codes at or below 10,000,000 and
checkouts above, so a view in the same second as a checkout precedes it, and
"before first(p)" reduces to ``t <= t_first(p)``. That lets every feature be
computed from counts instead of from the ordered list itself:

* item counts use a window over ``(visitor-day, item)`` on the event-seconds
  table, at most one row per (second, code) per item;
* category counts use a window over ``(visitor-day, category)`` on counts per
  second, with each purchase inserted as a probe row;
* ``since`` and journey positions use windows over short stretches of a buying
  visitor-day, on counts per second plus the (rare) checkout rows, and the totals
  of earlier stretches.

No window ever holds more than one row per distinct second and code, however
many events a single visitor produces, and no partition depends on the
journey array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfunnel.functions.codes import item_key, view_cat, view_item
from clickfunnel.operators.journeys import KEY
from clickfunnel.plans.storage import stage_table
from clickfunnel.profile import ITEM_BASE, PAID_BASE

_UNBOUNDED = Window.unboundedPreceding
# Distinct times that one window puts in order at most: a minute of milliseconds, or most of a day of seconds.
TICKS_PER_STRETCH = 60_000


def _paid(code: Column) -> Column:
    return code > PAID_BASE


def item_stats(seconds: DataFrame) -> DataFrame:
    """Per ``(visitor-day, item_key)``: checkouts, views, views before the first checkout,
    item-page views and the category of the earliest view."""
    code, n = F.col("code"), F.col("n")
    rows = seconds.select(*KEY, "t", "code", "n", item_key(code).alias("item_key"))
    by_item = Window.partitionBy(*KEY, "item_key")
    rows = rows.withColumn("t_first", F.min(F.when(_paid(code), F.col("t"))).over(by_item))
    not_paid = ~_paid(code)
    return rows.groupBy(*KEY, "item_key").agg(
        F.sum(F.when(_paid(code), n).otherwise(0)).alias("purchases"),
        F.sum(F.when(not_paid, n).otherwise(0)).alias("views_total"),
        F.sum(F.when(not_paid & (F.col("t") <= F.col("t_first")), n).otherwise(0)).alias("views_before"),
        F.sum(F.when(view_item(code).isNotNull(), n).otherwise(0)).alias("item_views"),
        F.min(F.when(not_paid, F.struct("t", "code"))).alias("first_view"),
        F.min("t_first").alias("t_first"),
    )


def purchased_item_stats(items: DataFrame) -> DataFrame:
    """Rows of ``item_stats`` for purchased items, with ``category`` (-1 if never viewed)."""
    category = F.coalesce((F.col("first_view.code") / F.lit(ITEM_BASE)).cast("int"), F.lit(-1))
    return items.where(F.col("purchases") > 0).select(
        *KEY,
        F.col("item_key").alias("item"),
        "purchases",
        "t_first",
        "views_before",
        "views_total",
        category.alias("category"),
    )


def category_seconds(seconds: DataFrame) -> DataFrame:
    """Item and listing views per ``(visitor-day, view_cat, t)``."""
    return (
        seconds.select(*KEY, "t", "n", view_cat(F.col("code")).alias("view_cat"))
        .where(F.col("view_cat").isNotNull())
        .groupBy(*KEY, "view_cat", "t")
        .agg(F.sum("n").alias("n"))
    )


def category_counts(cat_seconds: DataFrame, purchased: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Category views before / over the day for each purchased item, and the top category count.

    Returns ``(per_item, per_visitor)``: ``per_item`` has ``cat_before`` and
    ``cat_total`` per purchased item with a known category; ``per_visitor`` has
    ``maxCatCnt`` per visitor-day with at least one category view.
    """
    views = cat_seconds.select(
        *KEY, "view_cat", "t", "n",
        F.lit(0).alias("probe"), F.lit(None).cast("int").alias("item"),
    )
    probes = purchased.where(F.col("category") >= 0).select(
        *KEY,
        F.col("category").alias("view_cat"),
        F.col("t_first").alias("t"),
        F.lit(0).cast("bigint").alias("n"),
        F.lit(1).alias("probe"),
        F.col("item"),
    )
    by_cat = Window.partitionBy(*KEY, "view_cat")
    # A probe sorts after the views of its own second, which precede the checkout.
    running = by_cat.orderBy("t", "probe").rowsBetween(_UNBOUNDED, Window.currentRow)
    rows = (
        views.unionByName(probes)
        .withColumn("cat_before", F.sum("n").over(running))
        .withColumn("cat_total", F.sum("n").over(by_cat))
    )
    per_item = rows.where(F.col("probe") == 1).select(*KEY, "item", "cat_before", "cat_total")
    per_visitor = (
        rows.where(F.col("probe") == 0)
        .groupBy(*KEY)
        .agg(F.max("cat_total").cast("int").alias("maxCatCnt"))
    )
    return per_item, per_visitor


def purchase_timeline(seconds: DataFrame) -> DataFrame:
    """One row per distinct checkout ``(visitor-day, t, code)`` with its copies ``n``,
    the 1-based journey position ``seq`` of its first copy and ``since_row``, the
    category views since the previous checkout."""
    code, n = F.col("code"), F.col("n")
    checkouts = seconds.where(_paid(code)).select(*KEY, "t", "code", "n")
    # Only buying visitor-days are put in order; a crawler that never checks out stays outside.
    seconds = seconds.join(checkouts.select(*KEY).distinct(), KEY, "left_semi")
    per_second = seconds.groupBy(*KEY, "t").agg(
        F.sum(F.when(~_paid(code), n).otherwise(0)).alias("n_other"),
        F.sum(F.when(view_cat(code).isNotNull(), n).otherwise(0)).alias("n_cat"),
    ).where(F.col("n_other") > 0)
    # The event-seconds table holds one row per (visitor-day, t, code), so its
    # checkout rows are the distinct checkouts already.
    rows = per_second.select(
        *KEY, "t", F.lit(0).alias("kind"), F.lit(None).cast("int").alias("code"),
        F.col("n_other").alias("n_all"), "n_cat",
    ).unionByName(
        checkouts.select(
            *KEY, "t", F.lit(1).alias("kind"), "code",
            F.col("n").alias("n_all"), F.lit(0).cast("bigint").alias("n_cat"),
        )
    )
    # Running sums over a visitor-day are those within a stretch of time plus the totals of the earlier stretches.
    rows = rows.withColumn("stretch", F.floor(F.col("t") / TICKS_PER_STRETCH))
    totals = rows.groupBy(*KEY, "stretch").agg(F.sum("n_all").alias("all_earlier"), F.sum("n_cat").alias("cat_earlier"))
    earlier = Window.partitionBy(*KEY).orderBy("stretch").rowsBetween(_UNBOUNDED, -1)
    totals = totals.select(
        *KEY, "stretch", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("all_earlier", "cat_earlier")]
    )
    ordered = Window.partitionBy(*KEY, "stretch").orderBy("t", "kind", "code")
    before = ordered.rowsBetween(_UNBOUNDED, -1)
    running = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n_all", "n_cat")]
    found = rows.select("*", *running).where(F.col("kind") == 1).join(totals, [*KEY, "stretch"])
    found = found.withColumn("cum_cat", F.col("cat_earlier") + F.col("n_cat_before"))
    previous = F.lag("cum_cat", 1, 0).over(Window.partitionBy(*KEY).orderBy("t", "code"))
    return found.select(
        *KEY,
        "t",
        "code",
        F.col("n_all").alias("n"),
        (F.col("all_earlier") + F.col("n_all_before") + 1).alias("seq"),
        (F.col("cum_cat") - previous).alias("since_row"),
    )


def since_per_item(timeline: DataFrame) -> DataFrame:
    """``since(p)``: the value of the earliest checkout row of each purchased item."""
    return timeline.groupBy(*KEY, (F.col("code") - PAID_BASE).cast("int").alias("item")).agg(
        F.min_by("since_row", "t").alias("since")
    )


def funnel_features(seconds: DataFrame) -> DataFrame:
    """Per visitor-day funnel columns (only visitor-days with a code row appear).

    ``avgCountItemViewBeforePaid``, ``avgCountItemViewTotal``,
    ``avgCountCatViewBeforePaid``, ``avgCountCatViewTotal``,
    ``avgCountAllViewBeforePaid``, ``maxViewCount``, ``maxCatCnt``,
    ``isMaxView``, ``isMaxCat``.

    The per-item rows keep the (visitor-day, item) partitioning of
    ``item_stats``; the purchase measures are joined onto them, and a single
    grouping by visitor-day yields the top item count and the purchase means.
    """
    items = item_stats(seconds)
    purchased = purchased_item_stats(items)
    cat_per_item, cat_per_visitor = category_counts(category_seconds(seconds), purchased)
    since = since_per_item(purchase_timeline(seconds))
    rows = (
        items.select(
            *KEY, F.col("item_key").alias("item"), "item_views", "purchases", "views_before", "views_total"
        )
        .join(cat_per_item, [*KEY, "item"], "left")
        .join(since, [*KEY, "item"], "left")
    )
    w = F.col("purchases")
    bought_item = w > 0
    cat_total = F.coalesce(F.col("cat_total"), F.lit(0))
    per_visitor = rows.groupBy(*KEY).agg(
        F.max("item_views").cast("int").alias("maxViewCount"),
        F.sum(w).alias("n_paid"),
        F.sum(w * F.col("views_before")).alias("s_before"),
        F.sum(w * F.col("views_total")).alias("s_total"),
        F.sum(w * F.coalesce(F.col("cat_before"), F.lit(0))).alias("s_cat_before"),
        F.sum(w * cat_total).alias("s_cat_total"),
        F.sum(w * F.coalesce(F.col("since"), F.lit(0))).alias("s_since"),
        # Distinct values only: at most one per category, and O(sqrt(n)) for item totals.
        F.collect_set(F.when(bought_item, F.col("views_total"))).alias("item_totals"),
        F.collect_set(F.when(bought_item, cat_total)).alias("cat_totals"),
    )

    def mean(total: str) -> Column:
        return F.when(F.col("n_paid") > 0, F.col(total) / F.col("n_paid")).otherwise(F.lit(0.0))

    bought = F.col("n_paid") > 0
    max_cat = F.coalesce(F.col("maxCatCnt"), F.lit(0))
    return per_visitor.join(cat_per_visitor, KEY, "left").select(
        *KEY,
        mean("s_before").alias("avgCountItemViewBeforePaid"),
        mean("s_total").alias("avgCountItemViewTotal"),
        mean("s_cat_before").alias("avgCountCatViewBeforePaid"),
        mean("s_cat_total").alias("avgCountCatViewTotal"),
        mean("s_since").alias("avgCountAllViewBeforePaid"),
        F.col("maxViewCount"),
        max_cat.alias("maxCatCnt"),
        (bought & F.array_contains("item_totals", F.col("maxViewCount"))).alias("isMaxView"),
        (bought & F.array_contains("cat_totals", max_cat)).alias("isMaxCat"),
    )


def purchase_events(seconds: DataFrame) -> DataFrame:
    """One row per checkout event: its journey position ``seq``, ``item``, ``category`` and
    the view counts of its item (a repeat purchase repeats the first purchase's values)."""
    purchased = purchased_item_stats(item_stats(seconds))
    categories, _ = category_counts(category_seconds(seconds), purchased)
    checkouts = stage_table(purchase_timeline(seconds), "checkouts")
    per_item = purchased.join(categories, [*KEY, "item"], "left").join(since_per_item(checkouts), [*KEY, "item"], "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("cat_before", "cat_total", "since")]
    per_item = per_item.select(*KEY, "item", "category", "views_before", "views_total", *counts)
    timeline = checkouts.select(
        *KEY,
        (F.col("code") - PAID_BASE).cast("int").alias("item"),
        "seq",
        "n",
    )
    copies = F.explode(F.sequence(F.col("seq"), F.col("seq") + F.col("n") - 1)).alias("seq")
    return (
        timeline.select(*KEY, "item", copies)
        .join(per_item, [*KEY, "item"])
        .select(
            *KEY,
            F.col("seq").cast("int").alias("seq"),
            "item",
            "category",
            F.col("views_before").cast("int").alias("viewsBefore"),
            F.col("views_total").cast("int").alias("viewsTotal"),
            F.col("cat_before").cast("int").alias("catViewsBefore"),
            F.col("cat_total").cast("int").alias("catViewsTotal"),
            F.col("since").cast("int").alias("allViewsBefore"),
        )
    )
