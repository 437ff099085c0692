"""What visitors do one after another: steps between pages, purchases after views, campaigns before purchases.

All of these need the order of a visitor's events, and one crawler can hold a tenth of a log. So order is
only ever made within an hour of one visitor; the hours of a visitor are then connected by one row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfunnel.functions.codes import is_paid, page_kind, view_item
from clickfunnel.operators.journeys import KEY
from clickfunnel.profile import PAID_BASE

START, END = "start", "end"
CAMPAIGN = ["utm_source", "utm_medium", "utm_campaign"]


def journey_transitions(seconds: DataFrame) -> DataFrame:
    """Steps between page kinds along all journeys: ``label, fromKind, toKind, steps, visitorDays``.

    Every journey begins with a step from ``start`` and closes with one to ``end``. ``visitorDays`` counts the
    visitor-days that take a step at least once. ``seconds`` is an event-seconds table.
    """
    hour, kind = F.floor(F.col("t") / 3600), page_kind(F.col("code"))
    events = seconds.select(*KEY, hour.alias("hour"), "t", "code", "n", kind.alias("kind"))
    before = F.lag("kind").over(Window.partitionBy(*KEY, "hour").orderBy("t", "code"))
    within = events.withColumn("before", before)
    hours = events.groupBy(*KEY, "hour").agg(
        F.min_by("kind", F.struct("t", "code")).alias("first"), F.max_by("kind", F.struct("t", "code")).alias("last")
    )
    by_hour = Window.partitionBy(*KEY).orderBy("hour")
    between = hours.select(
        *KEY, "first", "last", F.lag("last", 1, START).over(by_hour).alias("before"), F.lead("hour").over(by_hour).isNull().alias("closes")
    )
    steps = (
        within.where("before IS NOT NULL").select(*KEY, F.col("before").alias("fromKind"), F.col("kind").alias("toKind"), F.lit(1).alias("steps"))
        .union(within.where("n > 1").select(*KEY, "kind", "kind", F.col("n") - 1))
        .union(between.select(*KEY, "before", "first", F.lit(1)))
        .union(between.where("closes").select(*KEY, "last", F.lit(END), F.lit(1)))
    )
    steps = steps.groupBy(*KEY, "fromKind", "toKind").agg(F.sum("steps").alias("steps"))
    bought = F.max(F.col("toKind") == "checkout").over(Window.partitionBy(*KEY))  # a few dozen rows a visitor-day
    return steps.withColumn("label", bought.cast("double")).groupBy("label", "fromKind", "toKind").agg(
        F.sum("steps").alias("steps"), F.count("*").alias("visitorDays")
    )


def bought_after_viewing(seconds: DataFrame, k: int = 10) -> DataFrame:
    """For each viewed item the ``k`` items that most visitor-days bought after viewing it.

    Columns: ``viewed, bought, buyerDays, viewerDays, rank``; ties go to the smaller item. Only the first view of an item
    and its last purchase matter for a visitor-day, so its repeats never multiply. A view precedes a purchase of
    the same second. The empty guid stands for many visitors and is left out.
    """
    code, known = F.col("code"), seconds.where("guid <> ''")
    views = known.withColumn("viewed", view_item(code)).where("viewed IS NOT NULL").groupBy(*KEY, "viewed").agg(F.min("t").alias("t_view"))
    buys = known.where(is_paid(code)).groupBy(*KEY, (code - PAID_BASE).alias("bought")).agg(F.max("t").alias("t_buy"))
    pairs = views.join(buys, KEY).where("t_view <= t_buy").groupBy("viewed", "bought").agg(F.count("*").alias("buyerDays"))
    order = Window.partitionBy("viewed").orderBy(F.desc("buyerDays"), "bought")
    top = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    viewers = views.groupBy("viewed").agg(F.count("*").alias("viewerDays"))
    return top.join(viewers, "viewed").select("viewed", "bought", "buyerDays", "viewerDays", "rank")


def campaign_attribution(views: DataFrame) -> DataFrame:
    """Views and purchases of each campaign: ``utm_source, utm_medium, utm_campaign, views, visitors, purchases, buyers``.

    ``views`` has ``guid, t, code`` and the three campaign tags, ``t`` in milliseconds. A purchase is credited to the
    latest campaign that brought its visitor at or before it; of several at one time, to the largest. Purchases without
    one count for the campaign whose tags are all null.
    """
    tagged, bought = F.coalesce(*CAMPAIGN).isNotNull(), is_paid(F.col("code"))
    moments = views.where(tagged | bought).groupBy("guid", "t").agg(
        F.max(F.when(tagged, F.struct(*CAMPAIGN))).alias("campaign"), F.count_if(bought).alias("purchases")
    )
    moments = moments.withColumn("hour", F.floor(F.col("t") / 3_600_000))
    upto = Window.partitionBy("guid", "hour").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = moments.withColumn("campaign", F.last("campaign", ignorenulls=True).over(upto)).where("purchases > 0")
    hours = moments.groupBy("guid", "hour").agg(F.max_by("campaign", F.when(F.col("campaign").isNotNull(), F.col("t"))).alias("latest"))
    earlier = Window.partitionBy("guid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("guid", "hour", F.last("latest", ignorenulls=True).over(earlier).alias("earlier"))
    credited = within.join(hours, ["guid", "hour"]).withColumn("campaign", F.coalesce("campaign", "earlier"))

    counts = views.select(*CAMPAIGN, "guid", F.lit(1).alias("views"), F.lit(0).cast("long").alias("purchases"))
    counts = counts.union(credited.select(*[F.col("campaign")[tag] for tag in CAMPAIGN], "guid", F.lit(0), "purchases"))
    by_visitor = counts.groupBy(*CAMPAIGN, "guid").agg(F.sum("views").alias("views"), F.sum("purchases").alias("purchases"))
    return by_visitor.groupBy(*CAMPAIGN).agg(
        F.sum("views").alias("views"), F.count_if(F.col("views") > 0).alias("visitors"),
        F.sum("purchases").alias("purchases"), F.count_if(F.col("purchases") > 0).alias("buyers"),
    )
