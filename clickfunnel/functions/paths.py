"""Page classification: a URL path to an integer page code, as one column expression.

Code layout (see ``clickfunnel.profile``):

=====================  ==============================
page                   code
=====================  ==============================
other / home / search  0 / 1 / 2
item i of category c   c * 1,000,000 + i
listing of category c  (c + 1) * 1,000,000
checkout of item i     10,000,000 + i
=====================  ==============================

``real`` is the path before its first '?', and ``seg`` is ``real`` split on '/'
with trailing empty pieces dropped. Matching is case-sensitive with no URL
decoding, and the first rule that holds wins:

1. ``real`` is one or more slashes: home.
2. exactly three segments, ``seg[1]`` a category slug, and the second-to-last
   token of ``seg[2]`` split on '-' or '.' is all digits below 1,000,000: item.
3. ``seg[1]`` is a city page: home.
4. ``seg[1]`` is the search page: search.
5. ``seg[1]`` is the listing prefix, at least four segments, and ``seg[3]``
   before its first '.' is a category slug: listing.
6. ``seg[1]`` is the checkout page and the text between the first and second
   '?' contains the item-id pattern: checkout.
7. anything else, a null path included: other.

The category lookup is a ``map`` literal built from the (at most ten) slugs of
the site's category table, so the whole rule stays a native, codegen-friendly
expression with no join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfunnel.profile import (
    CODE_HOME,
    CODE_OTHER,
    CODE_SEARCH,
    DEFAULT_PROFILE,
    ITEM_BASE,
    MAX_CATEGORIES,
    PAID_BASE,
    SiteProfile,
)


def category_map_column(categories: Mapping[str, int]) -> Column:
    """A ``map<string,int>`` literal from slug to category id, validated."""
    ids = list(categories.values())
    if len(ids) > MAX_CATEGORIES or len(set(ids)) != len(ids):
        raise ValueError(f"page codes hold at most {MAX_CATEGORIES} distinct category ids")
    if any(not (0 <= i < MAX_CATEGORIES) for i in ids):
        raise ValueError(f"category ids must lie in 0..{MAX_CATEGORIES - 1}")
    if not categories:
        return F.create_map().cast("map<string,int>")
    pairs = []
    for slug, cid in sorted(categories.items(), key=lambda kv: kv[1]):
        pairs += [F.lit(slug), F.lit(int(cid))]
    return F.create_map(*pairs)


def _split_dropping_trailing_empties(text: Column, delimiter: str) -> Column:
    """``split`` on one character that drops trailing empty pieces, as Java's String.split does."""
    return F.split(F.rtrim(text, F.lit(delimiter)), "\\" + delimiter if delimiter in ".|" else delimiter)


def _page_code_parts(path: Column) -> dict[str, Column]:
    """The intermediate pieces of the rule, each referring to earlier pieces by name.

    The title segment of an item page is split on '-' or '.'; mapping '.' to '-'
    first turns that into a single-character split, and its second-to-last
    token is cut out with ``substring_index``.
    """
    title = F.rtrim(F.translate(F.get(F.col("_pc_seg"), 2), ".", "-"), F.lit("-"))
    return {
        "_pc_real": F.substring_index(path, "?", 1),
        "_pc_seg": _split_dropping_trailing_empties(F.col("_pc_real"), "/"),
        "_pc_title": title,
        "_pc_query": F.when(
            F.instr(path, "?") > 0, F.substring_index(F.substring_index(path, "?", 2), "?", -1)
        ),
    }


def _page_code_rule(cats: Column, profile: SiteProfile) -> Column:
    real, seg, title, query = F.col("_pc_real"), F.col("_pc_seg"), F.col("_pc_title"), F.col("_pc_query")
    n_seg = F.size(seg)
    first = F.get(seg, 1)

    # Rule 2: /<category>/<title words>-<item id>.html
    item_cat = F.element_at(cats, first)
    id_token = F.substring_index(F.substring_index(title, "-", -2), "-", 1)
    # All digits and below 1,000,000: at most six digits once leading zeros are dropped.
    id_digits = F.ltrim(id_token, F.lit("0"))
    all_digits = (F.length(id_token) > 0) & (F.length(F.translate(id_token, "0123456789", "")) == 0)
    id_value = F.when(
        all_digits & (F.length(id_digits) <= 6),
        F.when(id_digits == "", F.lit(0)).otherwise(id_digits.cast("int")),
    )
    is_item = (
        (n_seg == 3)
        & item_cat.isNotNull()
        & (F.instr(title, "-") > 0)
        & id_value.isNotNull()
    )
    item_code = item_cat * ITEM_BASE + id_value

    # Rule 5: /<listing prefix>/<anything>/<category>.html
    listing_cat = F.element_at(cats, F.substring_index(F.get(seg, 3), ".", 1))
    is_listing = (first == profile.listing_slug) & (n_seg >= 4) & listing_cat.isNotNull()
    listing_code = (listing_cat + 1) * ITEM_BASE

    # Rule 6: /<checkout page>?...item_id=<3..6 digits>...
    paid_id = F.regexp_extract(query, profile.checkout_item_regex, 1)
    is_checkout = (first == profile.checkout_slug) & query.isNotNull() & (paid_id != "")
    checkout_code = PAID_BASE + paid_id.cast("int")

    code = (
        F.when((F.length(real) > 0) & (F.rtrim(real, F.lit("/")) == ""), F.lit(CODE_HOME))
        .when(is_item, item_code)
        .when(first.isin(*profile.city_slugs), F.lit(CODE_HOME))
        .when(first == profile.search_slug, F.lit(CODE_SEARCH))
        .when(is_listing, listing_code)
        .when(is_checkout, checkout_code)
        .otherwise(F.lit(CODE_OTHER))
    )
    return F.coalesce(code, F.lit(CODE_OTHER)).cast("int")


def with_page_code(
    rows: DataFrame,
    path_col: str,
    categories: Mapping[str, int],
    profile: SiteProfile = DEFAULT_PROFILE,
    out_col: str = "code",
) -> DataFrame:
    """Adds the integer page code of ``path_col`` (never null) as ``out_col``.

    The split path is computed once per row in its own projection; Catalyst keeps
    that projection because its result is used many times, so the generated code
    stays small and each split runs once.
    """
    cats = category_map_column(categories)
    parts = _page_code_parts(F.col(path_col))
    staged = rows
    for name, expr in parts.items():
        staged = staged.withColumn(name, expr)
    return staged.withColumn(out_col, _page_code_rule(cats, profile)).drop(*parts)
