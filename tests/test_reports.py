"""Reports, sampling and confusion counts on small hand-built tables."""

import math

import pytest
from pyspark.sql import functions as F

from clickfunnel.operators import metrics, reports, sampling


def test_histogram_bins(spark):
    values = [0, 1, 2, 3, 100, 199, 200]
    rows = spark.createDataFrame(
        [(f"g{i}", 0.0, float(v)) for i, v in enumerate(values)], "guid string, label double, v double"
    )
    out = sorted((r["bin"], r["count"]) for r in reports.histogram_by_label(rows, "v", 100).collect())
    assert out == [(0, 1), (1, 2), (2, 1), (50, 1), (100, 2)]


def test_constant_column_falls_in_bin_zero(spark):
    rows = spark.createDataFrame([("a", 1.0, 5.0), ("b", 0.0, 5.0)], "guid string, label double, v double")
    assert {(r["bin"], r["count"]) for r in reports.histogram(rows, "v").collect()} == {(0, 2)}


def test_confusion_counts_and_ratios(spark):
    pairs = [(1.0, 1.0)] * 3 + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4 + [(1.0, 0.0), (None, 1.0), (1.0, None)]
    rows = spark.createDataFrame(pairs, "predictedLabel double, label double")
    r = metrics.precision_recall(rows).collect()[0]
    assert (r["tp"], r["fn"], r["tn"], r["fp"]) == (3, 2, 4, 1)
    assert r["recall"] == pytest.approx(0.6) and r["precision"] == pytest.approx(0.75)


def test_empty_input_gives_zero_counts_and_null_ratios(spark):
    rows = spark.createDataFrame([], "predictedLabel double, label double")
    r = metrics.precision_recall(rows).collect()[0]
    assert (r["tp"], r["fn"], r["tn"], r["fp"]) == (0, 0, 0, 0)
    assert r["recall"] is None and r["precision"] is None


def _visitors(spark, n=4000, buyers_every=3):
    return spark.createDataFrame(
        [("2026-03-02", f"g{i}", 1.0 if i % buyers_every == 0 else 0.0) for i in range(n)],
        "day string, guid string, label double",
    )


@pytest.mark.parametrize("fraction", [0.0, 0.5, 1.0, 2.5])
def test_sample_with_replacement_bounds(spark, fraction):
    rows = _visitors(spark)
    sample = sampling.sample_with_replacement(rows, fraction).collect()
    for label in (0.0, 1.0):
        n = sum(1 for i in range(4000) if (1.0 if i % 3 == 0 else 0.0) == label)
        got = sum(1 for r in sample if r["label"] == label)
        assert abs(got - fraction * n) <= 4 * math.sqrt(fraction * n) + 1e-9


def test_sample_does_not_depend_on_partitioning(spark):
    rows = _visitors(spark)
    a = sorted(tuple(r) for r in sampling.sample_with_replacement(rows.repartition(1), 0.7).collect())
    b = sorted(tuple(r) for r in sampling.sample_with_replacement(rows.repartition(13), 0.7).collect())
    assert a == b


def test_rebalance_keeps_every_buyer(spark):
    rows = _visitors(spark, n=300)
    buyers = {r["guid"] for r in rows.where(F.col("label") == 1.0).collect()}
    zero = sampling.rebalance_classes(rows, 0.0).collect()
    assert sorted(r["guid"] for r in zero) == sorted(buyers)
    half = sampling.rebalance_classes(rows, 0.5).collect()
    assert buyers <= {r["guid"] for r in half}


def test_poisson_thresholds_reach_one():
    t = sampling.poisson_cdf_thresholds(3.0)
    assert t[0] == pytest.approx(math.exp(-3.0)) and t[-1] > 1 - 1e-12
    assert sampling.poisson_cdf_thresholds(0.0) == [1.0]


def test_top_items_keep_ties(spark):
    events = spark.createDataFrame(
        [("d", "a", 10000005), ("d", "b", 10000005), ("d", "a", 10000006), ("d", "b", 10000006),
         ("d", "a", 10000007), ("d", "a", 10000007), ("d", "a", 1200005)],
        "day string, guid string, code int",
    )
    out = {r["item"]: (r["purchases"], r["buyers"], r["rank"]) for r in reports.top_purchased_items(events, 1).collect()}
    assert out == {5: (2, 2, 1), 6: (2, 2, 1), 7: (2, 1, 1)}


def test_approx_quantiles_within_rank_bounds(spark):
    rows = spark.createDataFrame(
        [(float(i % 2), f"g{i}", i, i, float(i), i, float(i)) for i in range(2000)],
        "label double, guid string, countView bigint, maxTos int, avgTos double, maxTor int, avgTor double",
    )
    for r in reports.approx_feature_quantiles(rows).collect():
        values = sorted(i for i in range(2000) if float(i % 2) == r["label"])
        n = len(values)
        rank = values.index(int(r["value"])) + 1
        assert (r["q"] - 0.01) * n <= rank <= (r["q"] + 0.01) * n
