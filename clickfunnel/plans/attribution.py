"""What each campaign contributes along whole visitor paths: the purchases that would be lost without it.

A visitor's campaigns up to a purchase, or up to the end of the log, form a path. All paths together give the
probability of each next step, and so a Markov chain from ``start`` to ``purchase`` or ``lost``. Without a campaign,
paths that reach it are lost. Their share among purchases is the chance to reach the campaign times the chance to buy
from there, so one table of expected visits between campaigns answers the question for all campaigns at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfunnel.functions.codes import is_paid
from clickfunnel.operators.sequences import CAMPAIGN, START
from clickfunnel.plans.storage import stage_table

BOUGHT, LOST = "purchase", "lost"
NEGLIGIBLE = 1e-15  # chance of still being on the way at which the sum of visits is complete


def campaign_touches(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Campaign views and purchases with the state before them, and each path that ends without a purchase.

    The first table has ``guid, path, before, campaign, bought, n``: ``n`` equal rows, ``campaign`` null for purchases
    without one. The second has ``before``. Order is made within an hour of a visitor; the hours are then connected.
    """
    tagged, order = F.coalesce(*CAMPAIGN).isNotNull(), ["t", "code", *CAMPAIGN]
    rows = views.where(tagged | is_paid(F.col("code"))).groupBy("guid", *order).agg(F.count("*").alias("n"))
    rows = rows.select(
        "guid", F.floor(F.col("t") / 3_600_000).alias("hour"), F.struct(*order).alias("place"), "n",
        is_paid(F.col("code")).alias("bought"), F.when(tagged, F.to_json(F.struct(*CAMPAIGN))).alias("campaign"),
    )
    rows = rows.withColumn("after", F.when(F.col("bought"), START).otherwise(F.col("campaign")))
    purchases = F.sum(F.when(F.col("bought"), F.col("n")).otherwise(0))
    in_hour = Window.partitionBy("guid", "hour").orderBy("place")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("previous", F.lag("after").over(in_hour)).withColumn("paths", F.coalesce(purchases.over(earlier(in_hour)), F.lit(0)))

    by_hour = Window.partitionBy("guid").orderBy("hour")
    hours = rows.groupBy("guid", "hour").agg(F.max_by("after", "place").alias("last"), purchases.alias("purchases")).select(
        "guid", "hour", "last", F.lag("last", 1, START).over(by_hour).alias("entry"), F.lead("hour").over(by_hour).isNull().alias("closes"),
        F.coalesce(F.sum("purchases").over(earlier(by_hour)), F.lit(0)).alias("paths_before"),
    )
    touches = within.join(hours, ["guid", "hour"]).select(
        "guid", (F.col("paths") + F.col("paths_before")).alias("path"), F.coalesce("previous", "entry").alias("before"), "campaign", "bought", "n"
    )
    return touches, hours.where(F.col("closes") & (F.col("last") != START)).select(F.col("last").alias("before"))


def path_steps(touches: DataFrame, lost: DataFrame) -> DataFrame:
    """Steps between states over all paths: ``origin, target, steps``. Equal purchases each close a path of their own."""
    campaign, bought, n = F.col("campaign"), F.col("bought"), F.col("n")
    step = lambda origin, target, steps: F.struct(origin.alias("origin"), target.alias("target"), steps.cast("long").alias("steps"))
    taken = F.array(
        step(F.col("before"), F.coalesce(campaign, F.lit(BOUGHT)), F.when(campaign.isNotNull() | (F.col("before") != START), 1).otherwise(0)),
        step(F.when(bought, F.lit(START)).otherwise(campaign), campaign, F.when(campaign.isNotNull(), n - 1).otherwise(0)),
        step(campaign, F.lit(BOUGHT), F.when(campaign.isNotNull() & bought, n).otherwise(0)),
    )
    steps = touches.select(F.inline(taken)).where("steps > 0").union(lost.select("before", F.lit(LOST), F.lit(1).cast("long")))
    return steps.groupBy("origin", "target").agg(F.sum("steps").alias("steps"))


def expected_visits(moves: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Expected visits to ``target`` of a visitor at ``origin``, the present one included: ``origin, target, value``.

    ``moves`` has the chance ``value`` of each step between campaigns. Every round doubles the length of the paths that
    are summed, so a few rounds are enough for long ones.
    """
    none = campaigns.select(F.lit("visits").alias("part"), F.col("campaign").alias("origin"), F.col("campaign").alias("target"), F.lit(1.0).alias("value"))
    sums = stage_table(none.union(moves.select(F.lit("power"), "origin", "target", "value")), "campaign-visits")
    while (sums.where("part = 'power'").groupBy("origin").agg(F.sum("value").alias("left")).agg(F.max("left")).first()[0] or 0) > NEGLIGIBLE:
        power = sums.where("part = 'power'").select(F.col("origin").alias("target"), F.col("target").alias("next"), F.col("value").alias("chance"))
        longer = sums.join(power, "target").select("part", "origin", F.col("next").alias("target"), (F.col("value") * F.col("chance")).alias("value"))
        longer = longer.union(sums.where("part = 'visits'").select(longer.columns))
        sums = stage_table(longer.groupBy("part", "origin", "target").agg(F.sum("value").alias("value")), "campaign-visits")
    return sums.where("part = 'visits'").drop("part")


def campaign_removal_effect(views: DataFrame) -> DataFrame:
    """For each campaign the share of purchases lost without it: ``utm_source, utm_medium, utm_campaign, paths, removalEffect, credit``.

    ``views`` has ``guid, t, code`` and the three campaign tags, ``t`` in milliseconds. ``paths`` counts the paths with the
    campaign. ``credit`` shares the purchases that followed a campaign out in proportion to the effects. Both are 0
    if there is no such purchase.
    """
    touches, lost = campaign_touches(views)
    touches = stage_table(touches, "campaign-touches")
    steps = stage_table(path_steps(touches, lost), "campaign-steps")
    repeats = F.sum(F.when(F.col("bought"), F.col("n") - 1).otherwise(0))
    paths = touches.where("campaign IS NOT NULL").groupBy("guid", "path", "campaign").agg((repeats + 1).alias("paths"))
    paths = stage_table(paths.groupBy("campaign").agg(F.sum("paths").alias("paths")), "campaign-paths")

    leaving = steps.groupBy("origin").agg(F.sum("steps").alias("leaving"))
    chances = steps.where(F.col("origin") != START).join(leaving, "origin").select("origin", "target", (F.col("steps") / F.col("leaving")).alias("value"))
    visits = expected_visits(chances.where(~F.col("target").isin(BOUGHT, LOST)), paths.select("campaign"))
    buying = chances.where(F.col("target") == BOUGHT).select(F.col("origin").alias("target"), F.col("value").alias("buys"))
    from_each = visits.join(buying, "target", "left").groupBy(F.col("origin").alias("campaign")).agg(
        F.sum(F.col("value") * F.coalesce("buys", F.lit(0.0))).alias("buys"), F.max(F.when(F.col("target") == F.col("origin"), F.col("value"))).alias("stays")
    )
    arrivals = steps.groupBy(F.col("target").alias("campaign")).agg(F.sum("steps").alias("arrivals"))
    purchases = steps.where(F.col("target") == BOUGHT).agg(F.sum("steps")).first()[0] or 0
    effect = F.col("arrivals") / F.col("stays") * F.col("buys") / purchases if purchases else F.lit(0.0)
    effects = stage_table(paths.join(from_each, "campaign").join(arrivals, "campaign").select("campaign", "paths", effect.alias("removalEffect")), "campaign-effects")
    total = effects.agg(F.sum("removalEffect")).first()[0] or 1.0
    tags = F.from_json("campaign", ", ".join(f"{tag} string" for tag in CAMPAIGN))
    return effects.select(*[tags[tag].alias(tag) for tag in CAMPAIGN], "paths", "removalEffect", (F.col("removalEffect") * (purchases / total)).alias("credit"))
