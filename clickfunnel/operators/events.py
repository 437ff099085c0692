"""Row-level operators that turn parsed dwell rows into typed shop events.

All of them are narrow (no shuffle): they run inside the scan's codegen stage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfunnel.functions.codes import is_paid, item_key, view_cat, view_item
from clickfunnel.functions.paths import with_page_code
from clickfunnel.functions.time import epoch_millis_from_seconds, with_epoch_seconds
from clickfunnel.profile import DEFAULT_PROFILE, SiteProfile


def filter_site(rows: DataFrame, pattern: str = DEFAULT_PROFILE.domain_pattern) -> DataFrame:
    """Rows whose whole domain matches the SQL LIKE ``pattern`` (case-sensitive).

    With a pattern free of '%' and '_' this is exact equality, so sub-domains,
    other letter cases and a trailing dot are excluded.
    """
    return rows.where(F.col("domain").like(pattern))


def normalize_event_time(rows: DataFrame, text_col: str = "dt") -> DataFrame:
    """Adds ``ms``, ``sec`` and ``minute`` (epoch, UTC) read leniently from ``dt``; 0 when unreadable."""
    return (
        with_epoch_seconds(rows, text_col, "sec")
        .withColumn("ms", epoch_millis_from_seconds(F.col("sec")))
        .withColumn("minute", F.call_function("div", F.col("sec"), F.lit(60)))
        .select(*rows.columns, "ms", "sec", "minute")
    )


def classify_pages(
    rows: DataFrame,
    categories: Mapping[str, int],
    profile: SiteProfile = DEFAULT_PROFILE,
    path_col: str = "path",
) -> DataFrame:
    """Adds the integer page ``code`` of each row's path (never null)."""
    return with_page_code(rows, path_col, categories, profile)


def enrich_events(events: DataFrame) -> DataFrame:
    """Adds the four code decodings: ``is_paid``, ``item_key``, ``view_item``, ``view_cat``."""
    code = F.col("code")
    return events.withColumns(
        {
            "is_paid": is_paid(code),
            "item_key": item_key(code),
            "view_item": view_item(code),
            "view_cat": view_cat(code),
        }
    )


def site_events(
    parsed: DataFrame,
    categories: Mapping[str, int],
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Parsed dwell rows of the shop as events ``day, guid, sec, tos, tor, path, code``."""
    timed = normalize_event_time(filter_site(parsed, profile.domain_pattern))
    return classify_pages(timed, categories, profile).select(
        "day", "guid", "sec", "tos", "tor", "path", "code"
    )
