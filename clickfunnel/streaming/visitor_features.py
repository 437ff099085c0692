"""The visitor feature table, maintained while dwell lines arrive as a stream.

Per micro-batch:

1. the new lines are parsed, kept for the shop, coded and reduced to
   event-seconds rows, written under ``seconds/batch_id=<id>/day=<day>``;
2. the visitor-days present in the batch are recomputed from all stored
   event-seconds of their days (partition pruning on ``day``), so late lines
   for a day already seen update that day's rows;
3. the recomputed rows go to ``updates/batch_id=<id>``.

The current table keeps, per visitor-day, the row of the latest batch that
touched it, which equals the batch feature job over every line read so far.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.operators.events import site_events
from clickfunnel.operators.journeys import KEY, event_seconds
from clickfunnel.plans.features import FEATURE_COLUMNS, FEATURE_SCHEMA, features_from_seconds
from clickfunnel.profile import DEFAULT_PROFILE, SiteProfile
from clickfunnel.sources.dwell import parse_dwell_lines
from clickfunnel.streaming.source import read_written, table_stream

SECONDS_SCHEMA = (
    "guid string, t bigint, code int, n bigint, sum_tos bigint, max_tos int, sum_tor bigint, "
    "max_tor int, batch_id bigint, day string"
)


def _merged_seconds(seconds: DataFrame) -> DataFrame:
    """Event-seconds rows of several batches merged into one row per (day, guid, t, code)."""
    return seconds.groupBy(*KEY, "t", "code").agg(
        F.sum("n").alias("n"),
        F.sum("sum_tos").alias("sum_tos"),
        F.max("max_tos").alias("max_tos"),
        F.sum("sum_tor").alias("sum_tor"),
        F.max("max_tor").alias("max_tor"),
    )


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    categories: Mapping[str, int],
    work_dir: str,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> None:
    seconds_root = f"{work_dir}/seconds"
    batch_dir = f"{seconds_root}/batch_id={batch_id}"
    new_seconds = event_seconds(site_events(parse_dwell_lines(batch), categories, profile))
    new_seconds.write.mode("overwrite").partitionBy("day").parquet(batch_dir)

    written = spark.read.schema(SECONDS_SCHEMA.replace(", batch_id bigint", "")).parquet(batch_dir)
    keys = written.select(*KEY).distinct()
    days = [r["day"] for r in written.select("day").distinct().collect()]
    if not days:
        return
    stored = (
        spark.read.schema(SECONDS_SCHEMA)
        .parquet(seconds_root)
        .where(F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
        .join(keys, KEY, "left_semi")
    )
    updated = features_from_seconds(_merged_seconds(stored))
    updated.write.mode("overwrite").parquet(f"{work_dir}/updates/batch_id={batch_id}")


def start(
    spark: SparkSession,
    source_path: str,
    categories: Mapping[str, int],
    work_dir: str,
    profile: SiteProfile = DEFAULT_PROFILE,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    stream = table_stream(spark, source_path, max_files_per_trigger).select("log_day", "line")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, categories, work_dir, profile)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_features(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per visitor-day, the row written by the latest batch that touched it."""
    updates = read_written(spark, f"{work_dir}/updates", f"{FEATURE_SCHEMA}, batch_id bigint")
    latest = updates.groupBy(*KEY).agg(
        F.max_by(F.struct(*[c for c in FEATURE_COLUMNS if c not in KEY]), "batch_id").alias("row")
    )
    return latest.select(*KEY, "row.*").select(*FEATURE_COLUMNS)


def run_to_completion(
    spark: SparkSession,
    source_path: str,
    categories: Mapping[str, int],
    work_dir: str,
    profile: SiteProfile = DEFAULT_PROFILE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    query = start(spark, source_path, categories, work_dir, profile, True, max_files_per_trigger)
    query.awaitTermination()
    return current_features(spark, work_dir)
