"""Site profile: the URL vocabulary and constants that define one shop.

Page codes pack the page kind, category and item into one int, so the values
below must stay exactly as the shop's URLs use them.
"""

from __future__ import annotations

from dataclasses import dataclass

# Page-code layout.
ITEM_BASE = 1_000_000          # category c, item i  -> c * ITEM_BASE + i
PAID_BASE = 10_000_000         # checkout of item i  -> PAID_BASE + i
SMALL_ITEM_LIMIT = 1000        # codes at or below this are never item or listing views
CODE_OTHER, CODE_HOME, CODE_SEARCH = 0, 1, 2
MAX_CATEGORIES = 10            # codes leave room for category ids 0..9 only

# Category slugs of the shop, in category-id order (0..9). The categories table
# carries the same mapping; this list is the fallback when no table is given.
DEFAULT_CATEGORY_SLUGS = (
    "am-thuc-nha-hang",
    "spa-lam-dep",
    "gia-dung-noi-that",
    "thoi-trang-nu",
    "thoi-trang-nam",
    "phu-kien-my-pham",
    "dien-tu-cong-nghe",
    "thuc-pham",
    "me-be",
    "dao-tao-giai-tri",
)


@dataclass(frozen=True)
class SiteProfile:
    """URL vocabulary of one shop.

    domain_pattern  SQL LIKE pattern a row's domain must match.
    city_slugs      first path segments that are city home pages (code 1).
                    'da-nang' is deliberately absent: the shop treats it as "other".
    search_slug     first segment of the search page (code 2).
    listing_slug    first segment of category listings.
    checkout_slug   first segment of the checkout page.
    checkout_item_regex  item-id pattern searched in the checkout query string;
                    it is unanchored, so 'old_item_id=' matches too, and it keeps
                    at most six digits.
    """

    domain_pattern: str = "shop.example"
    city_slugs: tuple[str, ...] = ("hai-phong", "ha-noi", "tp-ho-chi-minh")
    search_slug: str = "tim-kiem.html"
    listing_slug: str = "danh-muc"
    checkout_slug: str = "thanh-toan.html"
    checkout_item_regex: str = "item_id=([0-9]{3,6})"


DEFAULT_PROFILE = SiteProfile()
