"""Purchase classifiers on the stored tables: completeness, quality and the closed-form naive Bayes."""

import math

import pytest
from pyspark.sql import functions as F

from clickfunnel.operators import models
from clickfunnel.plans import jobs


# Models whose accuracy must come within 0.02 of always predicting the
# training set's more common label (naive Bayes is fixed by its formula instead).
QUALITY_CHECKED = {"decision_tree", "random_forest", "multilayer_perceptron"}


@pytest.fixture(scope="module")
def split(spark, small_tables):
    return jobs._split(spark, small_tables)


@pytest.mark.parametrize("kind", models.MODEL_NAMES)
def test_model_predicts_every_test_row(split, kind):
    features, train, test = split
    out = models.train_and_score(kind, train, test)
    rows = out.collect()
    expected = models.non_negative(test).count() if kind == "naive_bayes" else test.count()
    assert len(rows) == expected
    assert {r["predictedLabel"] for r in rows} <= {0.0, 1.0}
    if kind not in QUALITY_CHECKED:
        return
    n_train = train.count()
    buyers = train.where(F.col("label") == 1.0).count()
    majority = 1.0 if buyers * 2 > n_train else 0.0
    baseline = sum(1 for r in rows if r["label"] == majority) / len(rows)
    accuracy = sum(1 for r in rows if r["label"] == r["predictedLabel"]) / len(rows)
    assert accuracy >= baseline - 0.02


def test_naive_bayes_matches_closed_form(split):
    _, train, test = split
    train_rows = models.non_negative(train).collect()
    n = len(train_rows)
    stats = {}
    for k in (0.0, 1.0):
        rows = [r for r in train_rows if r["label"] == k]
        sums = [sum(float(r[c]) for r in rows) for c in models.MODEL_INPUTS]
        stats[k] = (math.log((len(rows) + 1) / (n + 2)), [math.log((s + 1) / (sum(sums) + 7)) for s in sums])
    predicted = {(r["day"], r["guid"]): r["predictedLabel"] for r in models.train_and_score("naive_bayes", train, test).collect()}
    mismatches = 0
    for r in models.non_negative(test).collect():
        score = {k: p + sum(float(r[c]) * w for c, w in zip(models.MODEL_INPUTS, ws)) for k, (p, ws) in stats.items()}
        expected = 1.0 if score[1.0] > score[0.0] else 0.0
        mismatches += predicted[(r["day"], r["guid"])] != expected
    assert mismatches == 0


def test_label_indices_round_trip(spark, split):
    features, train, _ = split
    rows = models.restore_labels(train, features).collect()
    assert all(r["restoredLabel"] == r["label"] for r in rows)
    flipped = train.where(F.col("label") == 1.0).unionByName(train.where(F.col("label") == 1.0)).unionByName(train)
    idx = {r["label"]: r["indexedLabel"] for r in models.index_labels(flipped, features).collect()}
    buyers_major = flipped.where(F.col("label") == 1.0).count() * 2 > flipped.count()
    assert idx[1.0] == (0.0 if buyers_major else 1.0)


def test_index_features_keeps_unseen_values(spark):
    rows = spark.createDataFrame(
        [("d1", f"g{i}", 0.0, float(i % 3), 10.0 + i, 1.0, 2.0, 3.0, 4.0, 5.0) for i in range(30)],
        "day string, guid string, label double, countView double, maxTos double, maxTor double, "
        "avgTos double, avgTor double, maxViewCount double, maxCatCnt double",
    )
    test = spark.createDataFrame(
        [("d2", "new", 0.0, 7.0, 10.0, 1.0, 2.0, 3.0, 4.0, 5.0)], rows.schema
    )
    out = models.index_features(rows, test).collect()[0]
    assert out["countView"] == 3.0
    assert out["maxTos"] == 10.0


def test_threshold_sweep_is_monotone(split):
    _, train, test = split
    from clickfunnel.plans import daily

    rows = sorted(daily.threshold_sweep(train, test, jobs.SWEEP_THRESHOLDS).collect(), key=lambda r: r["threshold"])
    assert len({r["tp"] + r["fn"] for r in rows}) == 1
    for a, b in zip(rows, rows[1:]):
        assert b["tp"] <= a["tp"] and b["fp"] <= a["fp"]


def _exact_logistic(x, y, reg):
    """Minimiser of mean log-loss + reg/2 * |w|^2 on inputs scaled by their sample
    standard deviation (intercept not penalised), by Newton's method."""
    import numpy as np

    std = x.std(axis=0, ddof=1)
    std[std == 0] = 1.0
    xs = np.hstack([x / std, np.ones((len(x), 1))])
    w = np.zeros(xs.shape[1])
    penalty = np.full(xs.shape[1], reg)
    penalty[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xs @ w))
        grad = xs.T @ (p - y) / len(y) + penalty * w
        hess = (xs.T * (p * (1 - p))) @ xs / len(y) + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w, std


def test_logistic_regression_matches_exact_minimiser(split):
    import numpy as np

    _, train, test = split
    cols = models.MODEL_INPUTS
    tr = train.select(*cols, "label").toPandas().astype(float)
    w, std = _exact_logistic(tr[cols].to_numpy(), tr["label"].to_numpy(), 0.1)
    got = models.train_and_score("logistic_regression", train, test).toPandas()
    te = test.select("day", "guid", *cols).toPandas()
    xs = np.hstack([te[cols].to_numpy(dtype=float) / std, np.ones((len(te), 1))])
    te["exact"] = (1 / (1 + np.exp(-xs @ w)) > 0.5).astype(float)
    merged = got.merge(te[["day", "guid", "exact"]], on=["day", "guid"])
    assert len(merged) == len(got)
    assert (merged["predictedLabel"] == merged["exact"]).mean() >= 0.99
