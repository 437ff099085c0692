"""A folder of the shop's stored tables, one ``<name>.parquet`` each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickfunnel.sources.categories import category_lookup, read_categories
from clickfunnel.sources.dwell import read_dwell_table
from clickfunnel.sources.pageviews import read_pageviews


@dataclass
class Tables:
    """Names the tables of one folder: ``dwell_lines``, ``pageviews``, ``predictions``, ``categories``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def dwell_lines(self) -> DataFrame:
        return read_dwell_table(self.spark, self.path("dwell_lines"))

    def pageviews(self) -> DataFrame:
        return read_pageviews(self.spark, self.path("pageviews"))

    def predictions(self) -> DataFrame:
        return self.spark.read.parquet(self.path("predictions"))

    def categories(self) -> DataFrame:
        return read_categories(self.spark, self.path("categories"))

    def category_lookup(self) -> dict[str, int]:
        return category_lookup(self.categories())
