"""Daily feature jobs: raw logs to one row per visitor-day.

``visitor_features`` is the flagship: dwell lines are parsed with a fixed
schema, kept for the shop's domain, timed, classified, grouped once into the
event-seconds table and turned into dwell statistics, the ordered journey, the
purchase label and the funnel features. The only full-volume shuffle is the
(map-side combined) grouping into event-seconds; everything after it works on
that much smaller table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfunnel.operators.events import classify_pages, normalize_event_time, site_events
from clickfunnel.operators.funnel import funnel_features
from clickfunnel.operators.journeys import (
    KEY,
    event_seconds,
    paid_list,
    visitor_activity,
)
from clickfunnel.plans.storage import stage_table
from clickfunnel.profile import DEFAULT_PROFILE, SiteProfile
from clickfunnel.sources.dwell import judged_dwell_lines, parse_dwell_lines, select_days
from clickfunnel.sources.pageviews import scan_pageviews

FEATURE_COLUMNS = [
    "day", "guid", "countView", "maxTos", "avgTos", "maxTor", "avgTor", "idList", "paidList",
    "label", "avgCountItemViewBeforePaid", "avgCountItemViewTotal", "avgCountCatViewBeforePaid",
    "avgCountCatViewTotal", "maxViewCount", "maxCatCnt", "isMaxView", "isMaxCat",
]

# Stored schema of the feature table; ``day`` stays text when read back from day folders.
FEATURE_SCHEMA = (
    "guid string, countView bigint, maxTos int, avgTos double, maxTor int, avgTor double, "
    "idList array<int>, paidList array<int>, label double, avgCountItemViewBeforePaid double, "
    "avgCountItemViewTotal double, avgCountCatViewBeforePaid double, avgCountCatViewTotal double, "
    "maxViewCount int, maxCatCnt int, isMaxView boolean, isMaxCat boolean, day string"
)

PAGEVIEW_FEATURE_COLUMNS = [c for c in FEATURE_COLUMNS if c not in ("maxTos", "avgTos", "maxTor", "avgTor")]


def features_from_seconds(seconds: DataFrame, dwell: bool = True, journey: bool = True) -> DataFrame:
    """The visitor feature table from an event-seconds table.

    With ``journey=False`` the ``idList`` / ``paidList`` arrays are left out; the
    scalar features never depend on them, so this variant has no per-visitor
    buffer at all.
    """
    activity = visitor_activity(seconds, dwell=dwell, journey=journey)
    funnel = funnel_features(seconds).drop("avgCountAllViewBeforePaid")
    # Both sides have the same visitor-days. A left join lets Spark drop the funnel where no column of it is used.
    table = activity.join(funnel, KEY, "left")
    columns = FEATURE_COLUMNS if dwell else PAGEVIEW_FEATURE_COLUMNS
    if journey:
        table = table.withColumn("paidList", paid_list(F.col("idList")))
    else:
        columns = [c for c in columns if c not in ("idList", "paidList")]
    return table.select(*columns)


def dwell_event_seconds(
    lines: DataFrame,
    categories: Mapping[str, int],
    profile: SiteProfile = DEFAULT_PROFILE,
    days: Iterable[str] | None = None,
) -> DataFrame:
    """Raw ``(log_day, line)`` rows to the event-seconds table of the shop."""
    parsed = parse_dwell_lines(select_days(lines, days))
    return event_seconds(site_events(parsed, categories, profile), time_col="sec", dwell=True)


def counted_event_seconds(
    lines: DataFrame, categories: Mapping[str, int], profile: SiteProfile = DEFAULT_PROFILE, days: Iterable[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """The shop's event-seconds table, and all lines counted by ``day, reason, n``, from one reading of the log.

    Rejected lines and those of other sites enter the first grouping without a visitor, where they shrink to a few rows.
    The grouped table is stored, and both results read it.
    """
    rows = judged_dwell_lines(select_days(lines, days))
    of_shop = F.col("domain").like(profile.domain_pattern)
    seen = rows.select("day", "reason", *[F.when(of_shop, F.col(name)).alias(name) for name in ("guid", "path", "tos", "tor", "dt")])
    events = classify_pages(normalize_event_time(seen), categories, profile)
    table = stage_table(event_seconds(events, others=["reason"]), "event-seconds")
    return table.where(F.col("guid").isNotNull()).drop("reason"), table.select("day", "reason", "n")


def visitor_features(
    lines: DataFrame,
    categories: Mapping[str, int],
    profile: SiteProfile = DEFAULT_PROFILE,
    days: Iterable[str] | None = None,
    journey: bool = True,
    stage: bool = True,
) -> DataFrame:
    """One row per visitor-day (delivery day, guid) with at least one shop event.

    With ``stage=True`` the event-seconds table is written once to the work
    folder (see ``clickfunnel.plans.storage``) and every feature branch reads it.
    """
    seconds = dwell_event_seconds(lines, categories, profile, days)
    if stage:
        seconds = stage_table(seconds, "event-seconds")
    return features_from_seconds(seconds, dwell=True, journey=journey)


def pageview_events(
    pageviews: DataFrame,
    categories: Mapping[str, int],
    profile: SiteProfile = DEFAULT_PROFILE,
    days: Iterable[str] | None = None,
    others: Sequence[str] = (),
) -> DataFrame:
    """Site page views with a visitor as events ``day, guid, t, code`` and the columns named in ``others``; ``t`` is
    epoch milliseconds (null reads as 0), so views in one second keep their order."""
    rows = scan_pageviews(pageviews, days, profile.domain_pattern, others).where(F.col("guid").isNotNull())
    rows = classify_pages(rows, categories, profile)
    return rows.select("day", "guid", F.coalesce(F.col("milis"), F.lit(0)).alias("t"), "code", *others)


def pageview_visitor_features(
    pageviews: DataFrame,
    categories: Mapping[str, int],
    profile: SiteProfile = DEFAULT_PROFILE,
    days: Iterable[str] | None = None,
    journey: bool = True,
    stage: bool = True,
) -> DataFrame:
    """Journey and funnel features per visitor-day from the page-view log (no dwell columns)."""
    seconds = event_seconds(pageview_events(pageviews, categories, profile, days), time_col="t", dwell=False)
    if stage:
        seconds = stage_table(seconds, "pageview-seconds")
    return features_from_seconds(seconds, dwell=False, journey=journey)


def join_dwell_features(pageview_features: DataFrame, dwell: DataFrame) -> DataFrame:
    """Page-view features with dwell statistics, for visitor-days present in both logs.

    Both sides grow with the number of visitor-days, so this is a shuffle join on
    the key; each side is already hash-partitioned by (day, guid) from its own
    grouping, so Spark adds no extra exchange.
    """
    return pageview_features.join(dwell.select(*KEY, "maxTos", "avgTos", "maxTor", "avgTor"), KEY, "inner")
