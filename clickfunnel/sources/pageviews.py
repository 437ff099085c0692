"""Page-view beacon log: the site's 24-column schema plus the folder date ``log_date``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.profile import DEFAULT_PROFILE


def read_pageviews(spark: SparkSession, path: str) -> DataFrame:
    """The stored page-view table, read with its stored schema (columns by name)."""
    return spark.read.parquet(path)


def scan_pageviews(
    pageviews: DataFrame,
    days: Iterable[str] | None = None,
    domain_pattern: str = DEFAULT_PROFILE.domain_pattern,
    others: Iterable[str] = (),
) -> DataFrame:
    """Site page views of the requested days: ``day, guid, path, milis`` and the columns named in ``others``.

    ``days`` are ``yyyy-MM-dd`` values of ``log_date`` (all days when None). The
    domain must match the SQL LIKE pattern; a null domain never matches. Both
    predicates reach the Parquet scan as pushed filters, and only the columns used are read.
    """
    rows = pageviews
    if days is not None:
        rows = rows.where(F.col("log_date").isin(sorted(set(days))))
    rows = rows.where(F.col("domain").like(domain_pattern))
    return rows.select(
        F.col("log_date").alias("day"),
        F.col("guid"),
        F.col("path"),
        F.col("milis"),
        *others,
    )
