"""Page classification: one path per rule, boundary and collision.

The paths are made up for the test.
"""

import pytest

from clickfunnel.operators.events import classify_pages
from clickfunnel.profile import DEFAULT_CATEGORY_SLUGS

CATEGORIES = {slug: i for i, slug in enumerate(DEFAULT_CATEGORY_SLUGS)}

CASES = [
    ("/", 1), ("/?utm=x", 1), ("//", 1),
    ("", 0),
    ("/ha-noi", 1), ("/hai-phong/a/b", 1), ("/tp-ho-chi-minh/", 1),
    ("/da-nang", 0),
    ("/tim-kiem.html?q=a", 2),
    ("/am-thuc-nha-hang/buffet-138543.html", 138543),
    ("/spa-lam-dep/x-200001.html?ref=a", 1200001),
    ("/spa-lam-dep/x-200001.html/", 1200001),
    ("/spa-lam-dep/x-200001", 0),
    ("/spa-lam-dep/x-12-200001", 1000012),
    ("/spa-lam-dep/x-1000000.html", 0),
    ("/spa-lam-dep/x-0.html", 1000000),
    ("/am-thuc-nha-hang/x-2.html", 2),
    ("/unknown/x-200001.html", 0),
    ("/danh-muc/c-1/spa-lam-dep.html", 2000000),
    ("/danh-muc/c-9/dao-tao-giai-tri.html", 10000000),
    ("/danh-muc/spa-lam-dep.html", 0),
    ("/thanh-toan.html?item_id=138543", 10138543),
    ("/thanh-toan.html?a=1&item_id=1234567", 10123456),
    ("/thanh-toan.html?old_item_id=555", 10000555),
    ("/thanh-toan.html?item_id=12", 0),
    ("/thanh-toan.html?item_id=000", 10000000),
    ("/thanh-toan.html?a=1?item_id=555", 0),
    ("/ca-nhan/orders", 0), ("/thong-bao", 0),
    ("/thanh-toan.html", 0), ("?", 0), ("/danh-muc/x/.", 0), ("/me-be/x-99999999999.html", 0),
    (None, 0),
    ("/Spa-lam-dep/x-200001.html", 0),
    (" /spa-lam-dep/x-200001.html", 1200001),
    ("/spa-lam-dep/x-200001.html\r", 1200001),
]


@pytest.fixture(scope="module")
def coded(spark):
    rows = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "i int, path string")
    return {r["i"]: r["code"] for r in classify_pages(rows, CATEGORIES).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_page_code(coded, index):
    path, expected = CASES[index]
    assert coded[index] == expected, path


def test_category_table_is_bounded(spark):
    from clickfunnel.functions.paths import category_map_column

    with pytest.raises(ValueError):
        category_map_column({f"c{i}": i for i in range(11)})
    with pytest.raises(ValueError):
        category_map_column({"a": 0, "b": 0})
