"""Readers for the shop's logs and dictionaries, and report sinks."""

from clickfunnel.sources.categories import category_lookup, read_categories
from clickfunnel.sources.dwell import (
    line_summary,
    DWELL_COLUMNS,
    parse_dwell_lines,
    read_dwell_table,
    read_dwell_text,
    rejected_dwell_lines,
    select_days,
    write_dwell_text,
)
from clickfunnel.sources.pageviews import read_pageviews, scan_pageviews
from clickfunnel.sources.tables import Tables

__all__ = [
    "line_summary",
    "DWELL_COLUMNS",
    "Tables",
    "category_lookup",
    "parse_dwell_lines",
    "read_categories",
    "read_dwell_table",
    "read_dwell_text",
    "read_pageviews",
    "rejected_dwell_lines",
    "scan_pageviews",
    "select_days",
    "write_dwell_text",
]
