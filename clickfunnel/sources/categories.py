"""The shop's category dictionary: slug to category id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfunnel.profile import DEFAULT_CATEGORY_SLUGS, MAX_CATEGORIES


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("category_id", "slug")


def category_lookup(categories: DataFrame | None) -> dict[str, int]:
    """Slug -> id from the category table, checked to fit the page-code space.

    Page codes leave room for ten categories, so the table is bounded by design;
    at most ``MAX_CATEGORIES + 1`` rows are fetched and more is an error. The
    lookup then travels inside the plan as a literal map.
    """
    if categories is None:
        return {slug: i for i, slug in enumerate(DEFAULT_CATEGORY_SLUGS)}
    rows = categories.select("slug", "category_id").limit(MAX_CATEGORIES + 1).collect()
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"the category table has more than {MAX_CATEGORIES} rows")
    lookup = {r["slug"]: int(r["category_id"]) for r in rows}
    if len(lookup) != len(rows):
        raise ValueError("category slugs must be unique")
    return lookup
