"""Column expressions: lenient time parsing, page codes and their decodings."""

from clickfunnel.functions.codes import (
    code_category,
    is_paid,
    item_key,
    page_kind,
    view_cat,
    view_item,
)
from clickfunnel.functions.paths import category_map_column, with_page_code
from clickfunnel.functions.time import epoch_millis_from_seconds, with_epoch_seconds

__all__ = [
    "category_map_column",
    "code_category",
    "epoch_millis_from_seconds",
    "is_paid",
    "item_key",
    "page_kind",
    "view_cat",
    "view_item",
    "with_epoch_seconds",
    "with_page_code",
]
