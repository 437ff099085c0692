"""Steps, purchases after views, campaigns and forecasts on small hand-built journeys."""

import pytest

from clickfunnel.operators import models, sequences
from clickfunnel.plans import daily

HOME, ITEM_5, ITEM_6, BUY_5, BUY_6 = 1, 1_200_005, 1_200_006, 10_200_005, 10_200_006


def _seconds(spark, rows):
    return spark.createDataFrame(rows, "day string, guid string, t long, code int, n long")


def test_steps_cross_hours_and_count_repeats(spark):
    rows = [("d", "a", 10, HOME, 3), ("d", "a", 3599, ITEM_5, 1), ("d", "a", 7300, BUY_5, 1), ("d", "", 0, HOME, 1)]
    found = {tuple(r) for r in sequences.journey_transitions(_seconds(spark, rows)).collect()}
    assert found == {
        (1.0, "start", "home", 1, 1), (1.0, "home", "home", 2, 1), (1.0, "home", "item", 1, 1),
        (1.0, "item", "checkout", 1, 1), (1.0, "checkout", "end", 1, 1),
        (0.0, "start", "home", 1, 1), (0.0, "home", "end", 1, 1),
    }


def test_recommendations_need_the_view_first(spark):
    rows = [
        ("d", "a", 5, ITEM_5, 4), ("d", "a", 5, BUY_6, 2), ("d", "a", 9, ITEM_6, 1),  # 6 is viewed too late
        ("d", "b", 1, ITEM_5, 1), ("d", "b", 2, BUY_5, 1), ("d", "b", 3, BUY_6, 1),
        ("d", "c", 1, ITEM_5, 1), ("d", "", 1, ITEM_5, 1), ("d", "", 2, BUY_5, 1),
    ]
    found = [tuple(r) for r in sequences.bought_after_viewing(_seconds(spark, rows)).orderBy("rank").collect()]
    assert found == [(200_005, 200_006, 2, 3, 1), (200_005, 200_005, 1, 3, 2)]
    assert sequences.bought_after_viewing(_seconds(spark, rows), k=1).count() == 1


def test_purchases_go_to_the_latest_campaign(spark):
    hour = 3_600_000
    rows = [
        ("a", 0, HOME, "mail", None, None), ("a", 5, HOME, "ads", "cpc", None), ("a", 5, HOME, "ads", None, "x"),
        ("a", 3 * hour, BUY_5, None, None, None), ("a", 3 * hour, BUY_5, None, None, None),
        ("a", 4 * hour, BUY_6, "mail", None, None), ("b", 1, BUY_5, None, None, None), ("b", 2, HOME, "mail", None, None),
    ]
    views = spark.createDataFrame(rows, "guid string, t long, code int, utm_source string, utm_medium string, utm_campaign string")
    found = {tuple(r) for r in sequences.campaign_attribution(views).collect()}
    assert found == {
        ("mail", None, None, 3, 2, 1, 1), ("ads", "cpc", None, 1, 1, 2, 1), ("ads", None, "x", 1, 1, 0, 0), (None, None, None, 3, 2, 1, 1),
    }


def _features(spark, rows):
    names = ", ".join(f"{name} double" for name in models.MODEL_INPUTS)
    rows = [(day, guid, label, views, *[1.0] * 6) for day, guid, label, views in rows]
    return spark.createDataFrame(rows, f"day string, guid string, label double, {names}")


def test_next_label_is_that_of_the_following_calendar_day(spark):
    rows = [("2026-02-28", "a", 0.0, 9.0), ("2026-02-28", "b", 1.0, 1.0), ("2026-03-01", "a", 1.0, 1.0), ("2026-03-03", "a", 1.0, 1.0)]
    found = {(r["day"], r["guid"]): r["nextLabel"] for r in daily.with_next_label(_features(spark, rows)).collect()}
    assert found == {("2026-02-28", "a"): 1.0, ("2026-02-28", "b"): 0.0, ("2026-03-01", "a"): None, ("2026-03-03", "a"): None}


def test_forecast_ranks_likely_buyers_first_and_allows_a_missing_class(spark):
    first = [("2026-03-01", f"g{i}", 0.0, 90.0 if i < 5 else 1.0) for i in range(10)]
    second = [("2026-03-02", f"g{i}", float(i < 5), 90.0 if i % 2 else 1.0) for i in range(10)] + [("2026-03-02", "odd", 1.0, -1.0)]
    features = _features(spark, first + second)
    found = daily.next_day_forecast(features, ["2026-03-01"], ["2026-03-02"]).collect()
    assert len(found) == 10 and all(r["nextLabel"] is None for r in found)
    assert {r["guid"] for r in found if r["predictedLabel"] == 1.0} == {f"g{i}" for i in range(1, 10, 2)}
    assert [r["score"] for r in daily.next_day_forecast(features, [], ["2026-03-01"]).collect()] == pytest.approx([0.0] * 10)
