"""Journey and funnel features on hand-built visitor-days with known answers.

Each visitor's j-th event (from 1) has tos = 10j and tor = j; events are one
second apart, except u8 whose checkout is logged first in the same second as
the view.
"""

import pytest
from pyspark.sql import functions as F

from clickfunnel.operators.funnel import purchase_events
from clickfunnel.operators.journeys import category_journey, event_seconds, visitor_journey
from clickfunnel.plans.features import features_from_seconds

JOURNEYS = {
    "u1": [1, 2, 2000000, 1200001, 1200001],
    "u2": [2000000, 1200001, 1200002, 1200001, 10200001, 1200001],
    "u3": [10138543],
    "u4": [138543, 10138543, 138543, 1200001, 1200001, 1200001, 10200001, 10138543],
    "u5": [1200002, 10200001, 1200001, 138543, 138543, 138543],
    "u6": [500, 500, 10000500],
    "u7": [10000000],
    "u8": [138543, 10138543],
}

# label, before, total, cat before, cat total, since, maxView, maxCat, isMaxView, isMaxCat
EXPECTED = {
    "u1": (0.0, 0, 0, 0, 0, 0, 2, 3, False, False),
    "u2": (1.0, 2, 3, 4, 5, 4, 3, 5, True, True),
    "u3": (1.0, 0, 0, 0, 0, 0, 0, 0, True, True),
    "u4": (1.0, 5 / 3, 7 / 3, 5 / 3, 7 / 3, 2, 3, 3, True, True),
    "u5": (1.0, 0, 1, 1, 2, 1, 3, 3, False, False),
    "u6": (1.0, 2, 2, 0, 0, 0, 0, 0, False, True),
    "u7": (0.0, 0, 0, 0, 0, 0, 0, 1, False, False),
    "u8": (1.0, 1, 1, 1, 1, 1, 1, 1, True, True),
}


def _events(spark, shuffle=False):
    rows = []
    for guid, codes in JOURNEYS.items():
        for j, code in enumerate(codes, start=1):
            sec = 1000 + j
            if guid == "u8":
                sec = 1000
            rows.append(("2026-03-02", guid, sec, code, 10 * j, j))
    if shuffle:
        rows = list(reversed(rows))
    return spark.createDataFrame(rows, "day string, guid string, sec bigint, code int, tos int, tor int")


@pytest.fixture(scope="module")
def features(spark):
    seconds = event_seconds(_events(spark))
    return {r["guid"]: r for r in features_from_seconds(seconds).collect()}


def test_journey_and_paid_list(features):
    for guid, codes in JOURNEYS.items():
        expected = sorted(codes) if guid == "u8" else codes
        assert features[guid]["idList"] == expected, guid
        assert features[guid]["paidList"] == [c - 10000000 for c in expected if c > 10000000], guid


def test_activity(features):
    for guid, codes in JOURNEYS.items():
        n = len(codes)
        row = features[guid]
        assert row["countView"] == n
        assert row["maxTos"] == 10 * n and row["maxTor"] == n
        assert row["avgTos"] == pytest.approx(5 * (n + 1))
        assert row["avgTor"] == pytest.approx((n + 1) / 2)


def test_funnel_features(features):
    for guid, exp in EXPECTED.items():
        row = features[guid]
        got = (
            row["label"], row["avgCountItemViewBeforePaid"], row["avgCountItemViewTotal"],
            row["avgCountCatViewBeforePaid"], row["avgCountCatViewTotal"], None,
            row["maxViewCount"], row["maxCatCnt"], row["isMaxView"], row["isMaxCat"],
        )
        for i, (g, e) in enumerate(zip(got, exp)):
            if g is None:
                continue
            assert g == pytest.approx(e), (guid, i)


def test_views_since_last_purchase(spark):
    from clickfunnel.operators.funnel import funnel_features

    rows = {r["guid"]: r for r in funnel_features(event_seconds(_events(spark))).collect()}
    for guid, exp in EXPECTED.items():
        assert rows[guid]["avgCountAllViewBeforePaid"] == pytest.approx(exp[5]), guid


def test_category_journey_and_purchase_category(spark):
    seconds = event_seconds(_events(spark))
    cats = {r["guid"]: r["catList"] for r in category_journey(visitor_journey(seconds)).collect()}
    assert cats["u5"] == [1, 1, 0, 0, 0]
    assert cats["u6"] == []
    purchases = purchase_events(seconds).collect()
    by = {(r["guid"], r["seq"]): r for r in purchases}
    assert by[("u5", 2)]["category"] == 1
    assert by[("u6", 3)]["category"] == 0
    assert by[("u3", 1)]["category"] == -1
    # u4 buys item 138543 twice: the repeat repeats the first purchase's counts.
    assert by[("u4", 2)]["viewsBefore"] == by[("u4", 8)]["viewsBefore"] == 1
    assert by[("u4", 7)]["allViewsBefore"] == 4
    assert len(purchases) == sum(1 for codes in JOURNEYS.values() for c in codes if c > 10000000)


def test_order_and_partitioning_do_not_matter(spark, features):
    seconds = event_seconds(_events(spark, shuffle=True).repartition(7))
    again = {r["guid"]: r for r in features_from_seconds(seconds).collect()}
    assert again == features


def test_non_buyers_are_zero_and_before_never_exceeds_total(features):
    for row in features.values():
        assert row["avgCountItemViewBeforePaid"] <= row["avgCountItemViewTotal"]
        assert row["avgCountCatViewBeforePaid"] <= row["avgCountCatViewTotal"]
        if row["label"] == 0.0:
            assert row["avgCountItemViewTotal"] == 0 and row["avgCountCatViewTotal"] == 0
            assert not row["isMaxView"] and not row["isMaxCat"]
