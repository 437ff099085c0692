"""Intermediate tables written to the shared work folder.

A job whose plan reads one intermediate result from several branches writes it
once as Parquet and reads it back: the raw log is scanned and parsed only once,
branches get column pruning on a compact table, and lineage is cut, so a lost
executor costs a re-read of that table instead of a re-parse of the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickfunnel.session import new_work_dir


def stage_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` to a fresh folder under the session's work root and returns it read back."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # without rows there are no partition folders to tell the columns, and folder names don't tell their types
    return spark.read.schema(df.schema).parquet(path) if partition_by else spark.read.parquet(path)
