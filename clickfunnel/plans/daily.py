"""Daily entry jobs: the distribution report, the training set, model evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfunnel.operators import metrics, models, reports, sampling
from clickfunnel.plans.features import visitor_features
from clickfunnel.plans.storage import stage_table
from clickfunnel.profile import DEFAULT_PROFILE, SiteProfile
from clickfunnel.sources.dwell import folder_day_to_iso


def delivery_days(lines: DataFrame) -> list[str]:
    """The delivery days present in a line table, as ``yyyy-MM-dd`` (one small row per day)."""
    rows = lines.select(folder_day_to_iso(F.col("log_day")).alias("day")).distinct().collect()
    return sorted(r["day"] for r in rows)


def validation_counts(summary: DataFrame) -> DataFrame:
    """Lines per (day, reason): ``accepted``, ``too_few_fields`` or ``bad_number``."""
    return summary.groupBy("day", "reason").agg(F.sum("n").alias("lines"))


@dataclass
class DistributionReport:
    """The label means of the day before sampling, and the distributions after it, both as stored."""

    profile: DataFrame
    report: DataFrame


def distribution_report(
    lines: DataFrame,
    categories: Mapping[str, int],
    day: str,
    fraction: float,
    seed: int = sampling.DEFAULT_SEED,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DistributionReport:
    """The daily entry job: one day's features, their label means, and distributions after rebalancing.

    Only ``day``'s lines are read. The unsampled feature rows are staged once,
    since both the label means and the rebalanced report read them.
    """
    features = stage_table(visitor_features(lines, categories, profile, days=[day], journey=False), "day-features")
    rebalanced = sampling.rebalance_classes(features, fraction, seed)
    return DistributionReport(
        profile=stage_table(reports.label_profile(features), "label-means"),
        report=stage_table(reports.feature_distributions(rebalanced), "distribution-report"),
    )


def training_set(
    lines: DataFrame,
    categories: Mapping[str, int],
    days: Sequence[str],
    fraction: float,
    seed: int = sampling.DEFAULT_SEED,
    profile: SiteProfile = DEFAULT_PROFILE,
    journey: bool = True,
) -> DataFrame:
    """The rebalanced multi-day training set, written to the work folder before any fit reads it."""
    stacked = visitor_features(lines, categories, profile, days=days, journey=journey)
    return stage_table(sampling.rebalance_classes(stacked, fraction, seed), "training-set")


def train_and_evaluate(
    lines: DataFrame,
    categories: Mapping[str, int],
    train_days: Sequence[str],
    test_day: str,
    fraction: float,
    seed: int = sampling.DEFAULT_SEED,
    profile: SiteProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Naive Bayes fitted on rebalanced training days, confusion counts on an unsampled later day.

    The counts add up to all visitors of that day: where one has a negative input, which the model doesn't know, it counts as 0.
    """
    train = training_set(lines, categories, train_days, fraction, seed, profile, journey=False)
    test = visitor_features(lines, categories, profile, days=[test_day], journey=False)
    test = test.withColumns({name: F.greatest(name, F.lit(0)) for name in models.MODEL_INPUTS})
    predictions = models.score(models.fit_naive_bayes(train), test, "naive_bayes")
    return metrics.confusion_counts(predictions)


def compare_models(train: DataFrame, test: DataFrame, kinds: Sequence[str] = models.MODEL_NAMES) -> DataFrame:
    """Confusion counts of each classifier, fitted on ``train`` and applied to ``test``."""
    rows = None
    for kind in kinds:
        predictions = models.train_and_score(kind, train, test)
        counts = metrics.confusion_counts(predictions).select(F.lit(kind).alias("model"), "*")
        rows = counts if rows is None else rows.unionByName(counts)
    return rows


def threshold_sweep(train: DataFrame, test: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Logistic regression fitted once, evaluated at each decision threshold."""
    model = models.fit_logistic_regression(train)
    predictions = models.threshold_predictions(models.buyer_probability(model, test), thresholds)
    return metrics.confusion_by(predictions, ["threshold"])


def with_next_label(features: DataFrame) -> DataFrame:
    """Adds ``nextLabel``: whether the visitor buys on the following calendar day.

    1.0 or 0.0 is that day's label, 0.0 too for a visitor without a row there, and null where the day has no rows at all.
    """
    after = F.date_add(F.try_to_date("day"), 1).cast("string")
    buyers = features.where("label = 1.0").select(F.col("day").alias("after"), "guid", F.lit(1.0).alias("buys"))
    days = features.select(F.col("day").alias("after"), F.lit(0.0).alias("known")).distinct()
    rows = features.withColumn("after", after).join(days, "after", "left").join(buyers, ["after", "guid"], "left")
    return rows.select(*features.columns, F.coalesce("buys", "known").alias("nextLabel"))


def next_day_forecast(features: DataFrame, train_days: Sequence[str], days: Sequence[str]) -> DataFrame:
    """Which visitors of ``days`` will buy on the following day: ``day, guid, nextLabel, score, predictedLabel``.

    Naive Bayes, fitted on the visitor-days of ``train_days`` whose following day is known. The higher the score, the
    likelier the purchase. Visitor-days with a negative input are neither learned from nor scored.
    """
    rows = models.non_negative(with_next_label(features))
    lead = models.buyer_lead(rows.where(F.col("day").isin(list(train_days)) & F.col("nextLabel").isNotNull()), "nextLabel")
    scored = rows.where(F.col("day").isin(list(days))).withColumn("score", lead)
    return scored.select("day", "guid", "nextLabel", "score", (F.col("score") > 0).cast("double").alias("predictedLabel"))
