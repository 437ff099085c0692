"""Decodings of the integer page code that purchase features rely on.

* ``is_paid``   code > 10,000,000 (a checkout; code 10,000,000 itself is listing 9)
* ``item_key``  code % 1,000,000: for a checkout the purchased item; a non-checkout
                row with ``item_key = p`` counts as a view of item ``p``
* ``view_item`` item_key for item pages above code 1000, else null
* ``view_cat``  category of an item or listing page above code 1000, else null;
                listing 9 (code 10,000,000) gives 9
* ``page_kind`` readable kind: other, home, search, listing, item or checkout
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickfunnel.profile import ITEM_BASE, PAID_BASE, SMALL_ITEM_LIMIT


def is_paid(code: Column) -> Column:
    return code > F.lit(PAID_BASE)


def item_key(code: Column) -> Column:
    return (code % F.lit(ITEM_BASE)).cast("int")


def view_item(code: Column) -> Column:
    key = item_key(code)
    return F.when((code > SMALL_ITEM_LIMIT) & (code < PAID_BASE) & (key != 0), key)


def view_cat(code: Column) -> Column:
    # Codes are positive here, so the cast truncates exactly like integer division.
    return F.when(
        (code > SMALL_ITEM_LIMIT) & (code <= PAID_BASE),
        ((code - 1) / F.lit(ITEM_BASE)).cast("int"),
    )


def code_category(code: Column) -> Column:
    """code div 1,000,000: the category of an item page."""
    return (code / F.lit(ITEM_BASE)).cast("int")


def page_kind(code: Column) -> Column:
    is_listing = (code >= ITEM_BASE) & (code <= PAID_BASE) & (code % F.lit(ITEM_BASE) == 0)
    return (
        F.when(code == 0, "other")
        .when(code == 1, "home")
        .when(code == 2, "search")
        .when(code > PAID_BASE, "checkout")
        .when(is_listing, "listing")
        .otherwise("item")
    )
