"""Waiting times, dwell per page view and searches on small hand-built logs."""

import pytest

from clickfunnel.operators import nearest, searches, waiting

HOME, SEARCH, ITEM, BUY = 1, 2, 1_200_005, 10_200_005
MINUTE, HOUR = 60_000, 3_600_000


def test_visitors_without_purchase_leave_the_estimate_at_the_end(spark):
    rows = [("a", 0, HOME), ("a", 2 * MINUTE, BUY), ("a", 3 * MINUTE, BUY), ("b", 5 * MINUTE, BUY), ("c", 9 * MINUTE, HOME), ("d", 0, HOME), ("d", 4 * MINUTE + 1, BUY), ("e", MINUTE, HOME), ("e", 10 * MINUTE, HOME)]
    views = spark.createDataFrame(rows, "guid string, t long, code int")
    found = [tuple(row) for row in waiting.time_to_purchase(waiting.first_purchases(views)).orderBy("minutes").collect()]
    assert found == [(0, 5, 1, pytest.approx(0.8)), (2, 3, 1, pytest.approx(0.8 * 2 / 3)), (4, 2, 1, pytest.approx(0.8 / 3))]
    assert waiting.time_to_purchase(waiting.first_purchases(views.limit(0))).count() == 0


def test_the_nearest_dwell_row_wins(spark):
    views = [("d", "a", "/", 100_500), ("d", "a", "/", 100_500), ("d", "a", "/x", 100_500), ("d", "", "/", 100_500), ("d", None, "/", 1), ("d", "a", None, 100_500), ("d", "a", "/", None), ("d", "a", "/", 119_999), ("d", "a", "/", 5_000)]
    dwell = [("a", "/", 98, 3, 1), ("a", "/", 102, 9, 9), ("a", "/", 98, 2, 8), ("a", "/", 98, 2, 7), ("a", "/", 109, 5, 5), ("", "/", 100, 1, 1), ("a", "/", 0, 4, 4)]
    found = nearest.pageview_dwell(spark.createDataFrame(views, "day string, guid string, path string, milis long"), spark.createDataFrame(dwell, "guid string, path string, sec long, tos int, tor int"))
    none = (None, None, None)
    expected = [("a", "/", 100_500, 98, 2, 7)] * 2 + [("a", "/", 119_999, 109, 5, 5)] + [(*view[1:], *none) for view in [*views[2:7], views[8]]]
    assert sorted([tuple(row)[1:] for row in found.collect()], key=repr) == sorted(expected, key=repr)


def test_dwell_rows_are_found_across_spans_of_time(spark):
    """Every second around a border of the spans, with repeated rows and rows that lack something, against a direct search."""
    views = [("d", guid, path, second * 1000 + 999) for second in range(570, 630) for guid, path in (("a", "/"), ("a", "/"), ("b", "/"), ("", "/"), (None, "/"), ("a", None))] + [("d", "a", "/", None)] * 2
    dwell = [(guid, path, second, tos, 1) for second in (585, 590, 599, 600, 604, 619) for tos in (3, 2, 2) for guid, path in (("a", "/"), ("", "/"), (None, "/"), ("a", None))]

    def nearest_to(view):
        near = [(abs(sec - view[3] // 1000), sec, tos, tor) for guid, path, sec, tos, tor in dwell if view[3] and guid and path and (guid, path) == view[1:3]]
        return min((row for row in near if row[0] <= 10), default=(None,) * 4)[1:]

    views_schema, dwell_schema = "day string, guid string, path string, milis long", "guid string, path string, sec long, tos int, tor int"
    found = nearest.pageview_dwell(spark.createDataFrame(views, views_schema), spark.createDataFrame(dwell, dwell_schema))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([(*view, *nearest_to(view)) for view in views], key=repr)
    assert nearest.pageview_dwell(spark.createDataFrame([], views_schema), spark.createDataFrame(dwell, dwell_schema)).count() == 0
    unmatched = nearest.pageview_dwell(spark.createDataFrame(views, views_schema), spark.createDataFrame([], dwell_schema))
    assert unmatched.where("dwellSec IS NULL AND tos IS NULL AND tor IS NULL").count() == len(views)


def test_search_terms_are_read_as_meant():
    assert searches.readable_term("%C3%81o++Da%CC%81i") == searches.readable_term("  áo  DÁI ") == "áo dái"
    assert searches.readable_term("%FF+x") == "%ff+x" and searches.readable_term("100%") == "100%"


def test_a_search_lasts_until_the_next_one(spark):
    ask = "/tim-kiem.html?"
    rows = [
        ("d", "a", 0, SEARCH, f"{ask}p=1&q=Tea&q=no"), ("d", "a", 5, HOME, "/"), ("d", "a", 6, SEARCH, f"{ask}q=tea"), ("d", "a", 3 * HOUR, ITEM, "/i"),
        ("d", "a", 4 * HOUR, SEARCH, f"{ask}q=%74ea"), ("d", "a", 4 * HOUR + 1, SEARCH, f"{ask}q=cup"), ("d", "a", 9 * HOUR, BUY, "/b"), ("d", "a", 10 * HOUR, SEARCH, f"{ask}q=tea"),
        ("d", "b", 0, ITEM, "/i"), ("d", "b", 1, SEARCH, "/tim-kiem.html"), ("d", "b", 2, SEARCH, "/food/a-2.html?q=tea"), ("d", "b", 3, HOME, None), ("e", "a", 0, BUY, "/b"),
    ]
    found = searches.search_term_outcomes(spark.createDataFrame(rows, "day string, guid string, t long, code int, path string"))
    assert sorted(map(tuple, found.collect())) == [("", 1, 1, 0, 0), ("cup", 1, 1, 0, 1), ("tea", 2, 1, 1, 0)]


def test_search_outcomes_read_the_views_once(spark):
    rows = [("d", "a", 0, SEARCH, "/tim-kiem.html?q=tea"), ("d", "a", 5, ITEM, "/i"), ("d", "b", 5, BUY, "/b")]
    schema, read = "day string, guid string, t long, code int, path string", spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    found = searches.search_term_outcomes(spark.createDataFrame(rows, schema).mapInPandas(counted, schema))
    assert [tuple(row) for row in found.collect()] == [("tea", 1, 1, 1, 0)]
    assert read.value == len(rows)
