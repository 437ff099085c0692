"""Confusion counts, recall and precision of purchase predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cells(prediction: str, label: str) -> list:
    pred, lab = F.col(prediction), F.col(label)
    valid = pred.isNotNull() & lab.isNotNull()
    positive = pred == 1.0
    return [
        F.count_if(valid & positive & (lab == 1.0)).alias("tp"),
        F.count_if(valid & ~positive & (lab != 0.0)).alias("fn"),
        F.count_if(valid & ~positive & (lab == 0.0)).alias("tn"),
        F.count_if(valid & positive & (lab != 1.0)).alias("fp"),
    ]


def confusion_counts(predictions: DataFrame, prediction: str = "predictedLabel", label: str = "label") -> DataFrame:
    """One row ``tp, fn, tn, fp``; rows with a null prediction or label are skipped.

    Prediction 1.0 is a positive; any other prediction is a negative. A global
    aggregate always returns one row, so empty input gives four zeros.
    """
    return predictions.agg(*_cells(prediction, label))


def with_ratios(counts: DataFrame) -> DataFrame:
    """Adds ``recall = tp / (tp + fn)`` and ``precision = tp / (tp + fp)``, null on a zero denominator."""
    return counts.withColumns(
        {
            "recall": F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")),
            "precision": F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")),
        }
    )


def precision_recall(predictions: DataFrame, prediction: str = "predictedLabel", label: str = "label") -> DataFrame:
    return with_ratios(confusion_counts(predictions, prediction, label))


def confusion_by(
    predictions: DataFrame,
    groups: Sequence[str],
    prediction: str = "predictedLabel",
    label: str = "label",
) -> DataFrame:
    """Confusion counts, recall and precision per group (e.g. per stored model)."""
    return with_ratios(predictions.groupBy(*groups).agg(*_cells(prediction, label)))
