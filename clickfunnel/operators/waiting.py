"""How long visitors take until they buy, with those counted fairly who haven't bought by the end of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfunnel.functions.codes import is_paid


def first_purchases(views: DataFrame) -> DataFrame:
    """Per visitor of ``views (guid, t, code)`` the times of its first and last view and of its first purchase: ``guid, first, last, bought``."""
    return views.groupBy("guid").agg(F.min("t").alias("first"), F.max("t").alias("last"), F.min(F.when(is_paid(F.col("code")), F.col("t"))).alias("bought"))


def time_to_purchase(visitors: DataFrame) -> DataFrame:
    """The estimated share of visitors who haven't bought after so many minutes: ``minutes, atRisk, buyers, notBought``.

    ``visitors`` is a stored table of ``first_purchases``, in milliseconds. A visitor without a purchase is watched until the last view of the whole
    log and leaves the estimate then (Kaplan and Meier's). There is a row for each number of minutes after which someone bought.
    """
    end = visitors.agg(F.max("last")).first()[0]
    waited = F.call_function("div", F.coalesce("bought", F.lit(end).cast("long")) - F.col("first"), F.lit(60_000))
    counts = visitors.groupBy(waited.alias("minutes")).agg(F.count("*").alias("visitors"), F.count("bought").alias("buyers"))
    # One row a minute at most, so these two windows grow with the length of the log and not with its visitors.
    longer = Window.orderBy(F.desc("minutes")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("atRisk", F.sum("visitors").over(longer)).where("buyers > 0")
    return counts.select("minutes", "atRisk", "buyers", F.product(1 - F.col("buyers") / F.col("atRisk")).over(shorter).alias("notBought"))
