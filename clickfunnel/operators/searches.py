"""What visitors search for, and whether they then view an item or buy."""

from __future__ import annotations

import unicodedata
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickfunnel.functions.codes import is_paid, view_item
from clickfunnel.operators.journeys import KEY
from clickfunnel.plans.storage import stage_table
from clickfunnel.profile import DEFAULT_PROFILE

HOUR = 3_600_000


def readable_term(value: str) -> str:
    """A query value as the visitor meant it: decoded, in lower case, composed, with single spaces. What can't be decoded stays as written."""
    try:
        value = unquote_to_bytes(value.replace("+", " ")).decode()
    except UnicodeDecodeError:
        pass
    return " ".join(unicodedata.normalize("NFC", value.lower()).split())


@F.pandas_udf(StringType())
def _readable_terms(values: pd.Series) -> pd.Series:
    terms = {value: readable_term(value) for value in values.dropna().unique()}
    return values.map(terms).astype(object)  # a batch without terms too


def search_term(path: Column, search_slug: str = DEFAULT_PROFILE.search_slug) -> Column:
    """The term that a search page's path asks for, empty if it has none; null for other pages."""
    query = F.substr(path, F.nullif(F.instr(path, "?"), F.lit(0)) + 1)
    values = F.filter(F.split(query, "&"), lambda part: part.startswith("q="))
    is_search = F.get(F.split(F.substring_index(path, "?", 1), "/"), 1) == search_slug
    return _readable_terms(F.when(is_search, F.coalesce(F.substring(F.get(values, 0), 3, 1 << 30), F.lit(""))))


def _latest(rows: DataFrame, value: str, name: str, last: int) -> DataFrame:
    """Adds as ``name`` the last ``value`` that isn't null in a visitor's day, up to this row (``last`` 0) or before it (-1).

    Order is only made within an hour; one row an hour connects these, so a busy visitor doesn't end up in one task.
    """
    order = ["t", "code", "term"]
    upto = Window.partitionBy(*KEY, "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    hours = rows.groupBy(*KEY, "hour").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
    earlier = Window.partitionBy(*KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*KEY, "hour", F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"))
    within = rows.withColumn("_within", F.last(value, ignorenulls=True).over(upto))
    return within.join(hours, [*KEY, "hour"]).withColumn(name, F.coalesce("_within", "_earlier")).drop("_within", "_earlier")


def search_term_outcomes(views: DataFrame) -> DataFrame:
    """Per term ``searches, visitors, withItemView, withPurchase``.

    ``views`` has ``day, guid, t, code, path``, ``t`` in milliseconds. Search pages with one term that follow each other in a visitor's day, other pages between them or not, are
    one search. It lasts until the next one or the end of the day, and what is viewed or bought meanwhile counts for it.
    """
    code = F.col("code")
    # an item number may equal the code of a search page, so the path decides
    events = views.select(*KEY, "t", "code", search_term(F.col("path")).alias("term"), view_item(code).isNotNull().alias("viewed"), is_paid(code).alias("paid"))
    events = events.where("term IS NOT NULL OR viewed OR paid").distinct().withColumn("hour", F.floor(F.col("t") / HOUR))
    events = stage_table(events, "search-events")  # several steps read it
    pages = _latest(events.where("term IS NOT NULL"), "term", "before", -1)
    begun = pages.where(~F.col("term").eqNullSafe(F.col("before"))).select(*events.columns, F.struct("t", "term").alias("begun"))
    outcomes = events.where("term IS NULL")
    events = _latest(begun.unionByName(outcomes, allowMissingColumns=True), "begun", "search", 0)
    searches = events.where("search IS NOT NULL").groupBy(*KEY, "search").agg(F.max("viewed").alias("viewed"), F.max("paid").alias("paid"))
    return searches.groupBy(F.col("search.term").alias("term")).agg(
        F.count("*").alias("searches"), F.countDistinct("guid").alias("visitors"), F.count_if("viewed").alias("withItemView"), F.count_if("paid").alias("withPurchase")
    )
