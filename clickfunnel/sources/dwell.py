"""Dwell ("time on site") log: raw tab-separated lines to typed rows.

A line holds, tab-separated and unquoted: 0 guid, 1 unused, 2 domain, 3 path,
4 tos, 5 tor (integer dwell measures), 6 dt (event time text). Later fields
mean nothing. Trailing empty fields are dropped before counting, as Java's
``String.split`` does; a line needs seven fields and integer ``tos`` and
``tor`` (optional sign, ASCII digits, within INT range). Everything else is
rejected with a reason and can be quarantined unchanged.

Lines arrive either as a table of ``(log_day, line)`` rows or as text files in
one folder per day (``yyyyMMdd``). ``day`` is always the delivery folder, so a
late line counts for the day it was delivered.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DWELL_COLUMNS = ["day", "guid", "domain", "path", "tos", "tor", "dt"]

REASON_ACCEPTED = "accepted"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_NUMBER = "bad_number"

# Seven fields once trailing empty fields are dropped: six tabs, and some
# non-tab character after the sixth.
_SEVEN_FIELDS = r"^(?:[^\t]*\t){6}\t*[^\t]"
# Fields 4 (tos) and 5 (tor): an optional sign and ASCII digits.
_NUMBER_FIELDS = r"^(?:[^\t]*\t){4}([+-]?[0-9]+)\t([+-]?[0-9]+)\t"
# The common accepted line in one match: seven fields, and both numbers of at
# most nine significant digits, which always fit an INT.
_SHORT_NUMBERS_LINE = r"^(?:[^\t]*\t){4}[+-]?0*[0-9]{1,9}\t[+-]?0*[0-9]{1,9}\t\t*[^\t]"


def folder_day_to_iso(log_day: Column) -> Column:
    """``yyyyMMdd`` folder name to ``yyyy-MM-dd``."""
    return F.concat_ws("-", F.substring(log_day, 1, 4), F.substring(log_day, 5, 2), F.substring(log_day, 7, 2))


def iso_day_to_folder(day: str) -> str:
    return day.replace("-", "")


def _number_field(line: Column, group: int) -> Column:
    """INT value of field 4 or 5 when it is a signed run of digits within INT range, else null."""
    text = F.regexp_extract(line, _NUMBER_FIELDS, group)
    return F.when(text != "", text.try_cast("int"))


def _reason(line: Column) -> Column:
    return (
        F.when(line.rlike(_SHORT_NUMBERS_LINE), F.lit(REASON_ACCEPTED))
        .when(~line.rlike(_SEVEN_FIELDS), F.lit(REASON_TOO_FEW_FIELDS))
        .when(_number_field(line, 1).isNull() | _number_field(line, 2).isNull(), F.lit(REASON_BAD_NUMBER))
        .otherwise(F.lit(REASON_ACCEPTED))
    )


def _typed_fields(lines: DataFrame, *others: str) -> DataFrame:
    """Typed fields of lines already known to be accepted, all null for a null line, and the ``others``.

    For such a line the first seven tab-separated pieces are the fields whether
    or not trailing empty fields are dropped, so one plain split suffices, and
    the number fields are valid INT text.
    """
    fields = F.split(F.col("line"), "\t")
    return lines.select(
        folder_day_to_iso(F.col("log_day")).alias("day"),
        F.get(fields, 0).alias("guid"),
        F.get(fields, 2).alias("domain"),
        F.get(fields, 3).alias("path"),
        F.get(fields, 4).cast("int").alias("tos"),
        F.get(fields, 5).cast("int").alias("tor"),
        F.get(fields, 6).alias("dt"),
        *others,
    )


def line_summary(lines: DataFrame) -> DataFrame:
    """Line counts ``n`` per ``day, log_day, reason`` and, for rejected lines only, ``line``.

    Counts and the quarantine both follow from this one small table, so the log is read once.
    """
    reason = _reason(F.col("line"))
    judged = lines.select(
        folder_day_to_iso(F.col("log_day")).alias("day"), "log_day", reason.alias("reason"),
        F.when(reason != REASON_ACCEPTED, F.col("line")).alias("line"),
    )
    return judged.groupBy("day", "log_day", "reason", "line").agg(F.count(F.lit(1)).alias("n"))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """The lines that parse: seven fields and integer ``tos`` and ``tor``.

    Nearly every good line is recognised by one anchored regular expression;
    only lines with a ten-digit or longer number go on to the exact INT range
    check, so the test stays cheap inside the scan's filter.
    """
    line = F.col("line")
    exact = line.rlike(_SEVEN_FIELDS) & _number_field(line, 1).isNotNull() & _number_field(line, 2).isNotNull()
    return lines.where(line.rlike(_SHORT_NUMBERS_LINE) | exact)


def parse_dwell_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed rows ``day, guid, domain, path, tos, tor, dt``.

    One row per accepted line; repeated lines give repeated rows. Text fields
    are kept exactly as written (no trimming, empty allowed).
    """
    return _typed_fields(accepted_lines(lines))


def judged_dwell_lines(lines: DataFrame) -> DataFrame:
    """Every line as one typed row with its ``reason``; a rejected line has nothing but its ``day`` and reason.

    From such a table both the accepted rows and the line counts can be read, so the log itself is read once.
    """
    judged = lines.select("log_day", "line", _reason(F.col("line")).alias("reason"))
    accepted = F.when(F.col("reason") == REASON_ACCEPTED, F.col("line"))
    return _typed_fields(judged.select("log_day", "reason", accepted.alias("line")), "reason")


def rejected_dwell_lines(summary: DataFrame) -> DataFrame:
    """The rejected lines of a ``line_summary``, unchanged and as often as delivered, with ``day`` and ``reason``."""
    rejected = summary.where(F.col("reason") != REASON_ACCEPTED)
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n")))
    return rejected.select("day", "log_day", "line", "reason", copies.alias("copy")).drop("copy")


def read_dwell_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of raw lines with columns ``log_day`` (yyyyMMdd) and ``line``."""
    return spark.read.parquet(path).select("log_day", "line")


def select_days(lines: DataFrame, days: Iterable[str] | None) -> DataFrame:
    """Restricts a line table to delivery days given as ``yyyy-MM-dd``.

    The predicate is on the stored ``log_day`` column, so it reaches the Parquet
    scan as a pushed filter (and prunes ``log_day`` partitions of a partitioned
    table). A day without lines simply contributes nothing.
    """
    if days is None:
        return lines
    folders = sorted({iso_day_to_folder(d) for d in days})
    return lines.where(F.col("log_day").isin(folders))


def read_dwell_text(spark: SparkSession, root: str) -> DataFrame:
    """Raw text files stored one ``log_day=yyyyMMdd`` folder per day, as a ``(log_day, line)`` table.

    ``log_day`` is a partition column, so ``select_days`` on the result prunes
    folders before any file is opened. Lines are split on the newline only: a
    carriage return stays part of the line, as it is in the delivered logs.
    """
    text = (
        spark.read.schema("value string, log_day string")
        .option("lineSep", "\n")
        .text(root)
    )
    return text.select(F.col("log_day"), F.col("value").alias("line"))


def write_dwell_text(lines: DataFrame, root: str) -> None:
    """Writes a ``(log_day, line)`` table as text files, one ``log_day=...`` folder per day."""
    lines.select("log_day", "line").write.mode("overwrite").partitionBy("log_day").text(root)
