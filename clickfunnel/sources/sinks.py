"""Distributed sinks: day-partitioned feature tables and per-feature report folders.

Writes use dynamic partition overwrite, so a run replaces exactly the
partitions present in its output and leaves every other partition untouched.
Re-running a write therefore gives the same table, which makes the jobs that
use these sinks safe to restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "label double, value double, count bigint, feature string"


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet") -> None:
    """Writes ``df`` partitioned by ``partition_col``, replacing only the partitions it contains."""
    (
        df.hint("rebalance", F.col(partition_col))  # a few files for each partition, however many tasks there are
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )


def write_feature_table(features: DataFrame, path: str) -> None:
    """The visitor feature table, one ``day=...`` folder per day."""
    overwrite_partitions(features, path, "day")


def replace_day(features: DataFrame, path: str, day: str) -> None:
    """Writes the rows of ``day`` as that day's folder of the table. Without rows the folder becomes empty, so a
    redo never leaves rows of an earlier run behind."""
    features.where(F.col("day") == day).drop("day").write.mode("overwrite").parquet(f"{path}/day={day}")


def read_feature_table(spark: SparkSession, path: str, schema: str, columns: list[str]) -> DataFrame:
    """Reads a day-partitioned table back with its stored schema (``day`` stays text),
    ``columns`` in their original order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def export_report(report: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes a ``feature, label, value, count`` report, one ``feature=...`` folder per feature.

    A re-run replaces the whole report, so a feature that has no rows any more has no folder either.
    Parquet keeps the numbers exact; ``fmt="csv"`` gives text files readable by
    other tools (read back with ``read_report(..., fmt="csv")``).
    """
    rows = report.select("feature", "label", "value", "count")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("feature").format(fmt).save(path)


def read_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads an exported report back; the feature comes from the folder name."""
    rows = spark.read.schema(REPORT_SCHEMA).format(fmt).load(path)
    return rows.select("feature", "label", "value", "count")
