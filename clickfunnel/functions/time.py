"""Lenient event-time parsing as column expressions.

Log times are ``Y-M-D h:m:s`` text. The shop's logger parses them leniently:
fields need no zero padding, text after the seconds is ignored, and out-of-range
fields carry into the next unit (month 13 is January of the next year, day 0 is
the previous month's last day, second 60 is the next minute). Anything else, and a
time whose milliseconds exceed a BIGINT, reads as epoch 0, so the row is kept and
sorts first in a journey.

Spark's own parsers reject unpadded or overflowing fields, so the epoch is
computed here with integer arithmetic on the extracted fields (UTC, proleptic
Gregorian calendar). Everything stays a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Y-M-D h:m:s at the start of the text, each field a run of ASCII digits.
LENIENT_DATETIME_REGEX = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"
# The last second whose milliseconds fit a BIGINT.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1000
# Each field and the value beyond which it alone puts the milliseconds out of BIGINT range. Fields never
# count negatively, so such a time has no BIGINT value, and below these values no sum of seconds overflows.
FIELD_LIMITS = {
    "_ts_year": 300_000_000,
    "_ts_month": 4_000_000_000,
    "_ts_day": 200_000_000_000,
    "_ts_hour": 3_000_000_000_000,
    "_ts_minute": 200_000_000_000_000,
    "_ts_second": 10_000_000_000_000_000,
}


def _floor_div(a: Column, b: int) -> Column:
    """Whole-number division rounding down, exact over the BIGINT range."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def _days_from_civil(y: Column, m: Column, d: Column) -> Column:
    """Days since 1970-01-01 of the proleptic Gregorian date (y, m, d), m in 1..12."""
    y_adj = y - F.when(m <= 2, 1).otherwise(0)
    era = _floor_div(y_adj, 400)
    yoe = y_adj - era * 400
    mp = F.when(m > 2, m - 3).otherwise(m + 9)
    doy = _floor_div(153 * mp + 2, 5) + d - 1
    doe = yoe * 365 + _floor_div(yoe, 4) - _floor_div(yoe, 100) + doy
    return era * 146097 + doe - 719468


def with_epoch_seconds(rows: DataFrame, text_col: str, out_col: str = "sec") -> DataFrame:
    """Adds epoch seconds (UTC) of a lenient ``Y-M-D h:m:s`` text as ``out_col``; 0 when unreadable.

    One anchored match finds the date-time prefix; its six digit runs are then
    cut apart with a single-character split, and the calendar arithmetic runs
    on columns staged in their own projections to keep the generated code small.
    """
    prefix = F.regexp_extract(F.col(text_col), LENIENT_DATETIME_REGEX, 0)
    parts = F.split(F.translate(prefix, "- ", "::"), ":")
    staged = rows.withColumn("_ts_parts", F.when(prefix != "", parts))
    for i, (name, limit) in enumerate(FIELD_LIMITS.items()):
        number = F.get(F.col("_ts_parts"), i).try_cast("bigint")
        staged = staged.withColumn(name, F.when(number <= limit, number))
    year, month, day, hour, minute, second = (F.col(n) for n in FIELD_LIMITS)
    # Carry months into years first, then let days, hours, minutes and seconds
    # overflow linearly from the first of that month.
    staged = staged.withColumn("_ts_y", year + _floor_div(month - 1, 12)).withColumn(
        "_ts_m", F.pmod(month - 1, F.lit(12)) + 1
    )
    days = _days_from_civil(F.col("_ts_y"), F.col("_ts_m"), F.lit(1)) + (day - 1)
    staged = staged.withColumn("_ts_days", days)
    seconds = F.col("_ts_days") * 86400 + hour * 3600 + minute * 60 + second
    in_range = seconds <= F.lit(MAX_EPOCH_SECONDS)
    result = F.when(in_range, seconds).otherwise(F.lit(0)).cast("bigint")
    return staged.withColumn(out_col, result).drop("_ts_parts", *FIELD_LIMITS, "_ts_y", "_ts_m", "_ts_days")


def epoch_millis_from_seconds(seconds: Column) -> Column:
    return (seconds * F.lit(1000)).cast("bigint")
