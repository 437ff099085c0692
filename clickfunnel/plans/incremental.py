"""Restartable writers of the day-partitioned feature table.

* ``backfill_features`` reads the log once, computes each day for itself, overwrites only
  that day's partition and records the day as complete; a stopped run resumes with the
  days not yet recorded, and re-running a day replaces it, so no visitor-day is
  ever missing or duplicated.
* ``merge_late_lines`` folds late or re-sent lines into an existing table: it
  recomputes only the visitor-days the new lines touch, from all lines of
  their days, and rewrites only the affected day partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.operators.events import site_events
from clickfunnel.operators.journeys import KEY, event_seconds
from clickfunnel.plans.features import FEATURE_COLUMNS, FEATURE_SCHEMA, dwell_event_seconds, features_from_seconds
from clickfunnel.plans.storage import stage_table
from clickfunnel.profile import DEFAULT_PROFILE, SiteProfile
from clickfunnel.session import new_work_dir
from clickfunnel.sources.dwell import parse_dwell_lines, select_days
from clickfunnel.sources.sinks import overwrite_partitions, read_feature_table, replace_day

PROGRESS_FOLDER = "_completed_days"
RUNS_AT_ONCE = 4  # so that one day's last tasks don't leave the cluster idle


def _read_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_feature_table(spark, table_path, FEATURE_SCHEMA, FEATURE_COLUMNS)


def completed_days(spark: SparkSession, table_path: str) -> set[str]:
    """Days recorded as complete for a feature table (one small row per day)."""
    try:
        records = spark.read.schema("complete boolean, day string").parquet(f"{table_path}/{PROGRESS_FOLDER}")
    except AnalysisException:
        return set()
    return {r["day"] for r in records.where("complete").collect()}


def _record_day(spark: SparkSession, table_path: str, day: str, complete: bool) -> None:
    record = spark.createDataFrame([(complete,)], "complete boolean")
    record.write.mode("overwrite").parquet(f"{table_path}/{PROGRESS_FOLDER}/day={day}")


def backfill_features(
    lines: DataFrame,
    categories: Mapping[str, int],
    table_path: str,
    days: Iterable[str],
    profile: SiteProfile = DEFAULT_PROFILE,
    redo: bool = False,
    days_per_run: int = 1,
) -> DataFrame:
    """Writes ``visitor_features`` day by day into ``table_path`` (partitioned by day).

    Days already recorded as complete are skipped unless ``redo``. With
    ``days_per_run`` above 1, that many pending days share one Spark job; each
    still gets its own partition, replaced alone, and is recorded as complete
    only after its run has written. The events of all pending days are stored first,
    so the log is read once, and a few runs go on at the same time. Returns the
    table's rows for the requested days.
    """
    if days_per_run < 1:
        raise ValueError("days_per_run must be at least 1")
    spark = lines.sparkSession
    wanted = sorted(set(days))
    done = set() if redo else completed_days(spark, table_path)
    pending = [d for d in wanted if d not in done]
    if pending:
        seconds = stage_table(dwell_event_seconds(lines, categories, profile, pending), "event-seconds", ["day"])

    def write(run: Sequence[str]) -> None:
        features = features_from_seconds(seconds.where(F.col("day").isin(run)))
        if len(run) > 1:
            features = stage_table(features, "backfill-days", ["day"])
        for day in run:
            if redo:  # a redo that stops halfway must not count as complete
                _record_day(spark, table_path, day, complete=False)
            replace_day(features, table_path, day)
            _record_day(spark, table_path, day, complete=True)

    with ThreadPoolExecutor(RUNS_AT_ONCE) as runs:
        list(runs.map(write, [pending[start:start + days_per_run] for start in range(0, len(pending), days_per_run)]))
    return _read_table(spark, table_path).where(F.col("day").isin(wanted))


def touched_keys(new_lines: DataFrame, categories: Mapping[str, int], profile: SiteProfile) -> DataFrame:
    """Distinct (day, guid) of the accepted shop lines among ``new_lines``."""
    return site_events(parse_dwell_lines(new_lines), categories, profile).select(*KEY).distinct()


def merge_late_lines(
    table_path: str,
    all_lines: DataFrame,
    new_lines: DataFrame,
    categories: Mapping[str, int],
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Recomputes the visitor-days touched by ``new_lines`` and upserts them by (day, guid).

    ``all_lines`` must already contain ``new_lines``. Only the touched days are
    read (day filter on the line table), the touched keys select the events to
    recompute with a semi join, and the merged rows of those days are staged and
    then written over exactly those day partitions. Rows of untouched
    visitor-days are copied unchanged.
    """
    spark = all_lines.sparkSession
    keys = stage_table(touched_keys(new_lines, categories, profile), "touched-keys")
    days = [r["day"] for r in keys.select("day").distinct().collect()]
    if not days:
        return _read_table(spark, table_path)
    events = site_events(parse_dwell_lines(select_days(all_lines, days)), categories, profile)
    # Keys are distinct, so an inner join selects like a semi join, but Spark doesn't move it below the grouping:
    # only counted seconds are shuffled, not one visitor's raw events to one task.
    seconds = stage_table(event_seconds(events).join(keys, KEY), "touched-seconds")
    recomputed = features_from_seconds(seconds)
    existing = _read_table(spark, table_path).where(F.col("day").isin(days))
    kept = existing.join(keys, KEY, "left_anti")
    merged = kept.unionByName(recomputed.select(*existing.columns))
    staging = new_work_dir(spark, "upsert-staging")
    merged.write.parquet(staging)
    overwrite_partitions(spark.read.parquet(staging), table_path, "day")
    return _read_table(spark, table_path)


def initial_and_late_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits a line table into the on-time delivery (the time field starts with the
    folder's day) and everything else (late, malformed or badly timed lines)."""
    iso_day = F.concat_ws("-", F.substring("log_day", 1, 4), F.substring("log_day", 5, 2), F.substring("log_day", 7, 2))
    time_field = F.get(F.split(F.col("line"), "\t"), 6)
    on_time = F.coalesce(F.substring(time_field, 1, 10) == iso_day, F.lit(False))
    return lines.where(on_time), lines.where(~on_time)
