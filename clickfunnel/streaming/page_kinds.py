"""Page views per day and page kind, maintained from the page-view log read as a stream.

Each micro-batch is reduced to partial counts per (day, kind, visitor) and
written under its batch id. The current result combines the partials: views
are summed and visitors counted once per (day, kind), which equals the same
counts computed in one batch over everything read so far.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.functions.codes import page_kind
from clickfunnel.operators.events import classify_pages
from clickfunnel.profile import DEFAULT_PROFILE, SiteProfile
from clickfunnel.streaming.source import read_written, table_stream


def partial_counts(pageviews: DataFrame, categories: Mapping[str, int], profile: SiteProfile) -> DataFrame:
    rows = pageviews.where(F.col("domain").like(profile.domain_pattern)).select(
        F.col("log_date").alias("day"), "guid", "path"
    )
    coded = classify_pages(rows, categories, profile)
    return coded.groupBy("day", page_kind(F.col("code")).alias("kind"), "guid").agg(F.count(F.lit(1)).alias("n"))


def start(
    spark: SparkSession,
    source_path: str,
    categories: Mapping[str, int],
    work_dir: str,
    profile: SiteProfile = DEFAULT_PROFILE,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Starts the stream; progress goes to ``work_dir/checkpoint``, partials to ``work_dir/partials``."""
    stream = table_stream(spark, source_path, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial_counts(batch, categories, profile).write.mode("overwrite").parquet(
            f"{work_dir}/partials/batch_id={batch_id}"
        )

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """``day, kind, views, visitors`` over every batch written so far."""
    partials = read_written(spark, f"{work_dir}/partials", "day string, kind string, guid string, n bigint, batch_id bigint")
    per_visitor = partials.groupBy("day", "kind", "guid").agg(F.sum("n").alias("n"))
    return per_visitor.groupBy("day", "kind").agg(
        F.sum("n").cast("bigint").alias("views"), F.count("guid").alias("visitors")
    )


def run_to_completion(
    spark: SparkSession,
    source_path: str,
    categories: Mapping[str, int],
    work_dir: str,
    profile: SiteProfile = DEFAULT_PROFILE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Processes everything available, stops, and returns the counts."""
    query = start(spark, source_path, categories, work_dir, profile, True, max_files_per_trigger)
    query.awaitTermination()
    return current_counts(spark, work_dir)
