"""Per visitor-day activity, label and ordered journey.

Everything here starts from the *event-seconds* table: events grouped by
visitor-day, order time and page code, with the number of events ``n`` and
dwell partial sums. Grouping first lets Spark combine map-side, so a very
active visitor (a crawler cookie may hold a tenth of a day's lines) shrinks to
at most one row per (second, code) before any shuffle, and repeated lines
collapse into counts instead of travelling separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfunnel.profile import ITEM_BASE, PAID_BASE, SMALL_ITEM_LIMIT

KEY = ["day", "guid"]


def event_seconds(events: DataFrame, time_col: str = "sec", dwell: bool = True, others: Sequence[str] = ()) -> DataFrame:
    """Events grouped by ``(day, guid, t, code)``: ``n`` and, for dwell logs, tos/tor sums and maxima.

    The result has one row per (day, guid, t, code), which every consumer of
    an event-seconds table relies on. Columns named in ``others`` are grouped by too.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if dwell:
        aggs += [
            F.sum("tos").alias("sum_tos"),
            F.max("tos").alias("max_tos"),
            F.sum("tor").alias("sum_tor"),
            F.max("tor").alias("max_tor"),
        ]
    return events.groupBy(*KEY, F.col(time_col).cast("bigint").alias("t"), "code", *others).agg(*aggs)


def visitor_activity(seconds: DataFrame, dwell: bool = True, journey: bool = False) -> DataFrame:
    """Per visitor-day: ``countView`` (every event, checkouts and code 0 included),
    dwell maxima and means, and the purchase ``label``; with ``journey`` also
    ``idList`` from the same grouping (see ``visitor_journey``)."""
    aggs = _activity_aggs(dwell)
    if journey:
        aggs.append(_journey_agg())
    return seconds.groupBy(*KEY).agg(*aggs)


def _activity_aggs(dwell: bool) -> list:
    aggs = [F.sum("n").alias("countView")]
    if dwell:
        aggs += [
            F.max("max_tos").cast("int").alias("maxTos"),
            (F.sum("sum_tos") / F.sum("n")).alias("avgTos"),
            F.max("max_tor").cast("int").alias("maxTor"),
            (F.sum("sum_tor") / F.sum("n")).alias("avgTor"),
        ]
    aggs.append(F.max(F.col("code") > PAID_BASE).cast("double").alias("label"))
    return aggs


def dwell_stats(rows: DataFrame) -> DataFrame:
    """Per visitor-day maximum and mean of ``tos`` and ``tor`` over raw dwell rows (no URL handling)."""
    return rows.groupBy(*KEY).agg(
        F.max("tos").alias("maxTos"),
        F.avg("tos").alias("avgTos"),
        F.max("tor").alias("maxTor"),
        F.avg("tor").alias("avgTor"),
    )


def purchase_label(seconds: DataFrame) -> DataFrame:
    """1.0 for a visitor-day that reached checkout at least once, else 0.0."""
    return seconds.groupBy(*KEY).agg(F.max(F.col("code") > PAID_BASE).cast("double").alias("label"))


def visitor_journey(seconds: DataFrame) -> DataFrame:
    """Per visitor-day ``idList``: all codes ordered by (t, code), repeats kept.

    The list is built from ``(t, code, n)`` triples, so repeated events travel
    as one counted entry and are expanded only in the final row.
    """
    return seconds.groupBy(*KEY).agg(_journey_agg())


def _journey_agg():
    triples = F.sort_array(F.collect_list(F.struct("t", "code", "n")))
    expanded = F.flatten(F.transform(triples, lambda x: F.array_repeat(x["code"], x["n"].cast("int"))))
    return expanded.alias("idList")


def paid_list(id_list):
    """Purchased item ids of a journey, in order, repeats kept (empty when none)."""
    return F.transform(F.filter(id_list, lambda v: v > PAID_BASE), lambda v: v - PAID_BASE)


def category_list(id_list):
    """Category of each item or listing view of a journey, in order."""
    views = F.filter(id_list, lambda v: (v > SMALL_ITEM_LIMIT) & (v <= PAID_BASE))
    return F.transform(views, lambda v: ((v - 1) / F.lit(ITEM_BASE)).cast("int"))


def purchased_items(journey: DataFrame) -> DataFrame:
    return journey.select(*KEY, paid_list(F.col("idList")).alias("paidList"))


def category_journey(journey: DataFrame) -> DataFrame:
    return journey.select(*KEY, category_list(F.col("idList")).alias("catList"))
