"""Purchase classifiers on the visitor feature table (Spark MLlib).

Every model takes the seven activity and dwell inputs ``countView, maxTos,
maxTor, avgTos, avgTor, maxViewCount, maxCatCnt``. The purchase-funnel columns
are deliberately not inputs: they are zero for every non-buyer and would leak
the label.

Fitting runs as distributed MLlib jobs over the training rows; the fitted
models are small (a few coefficients or trees) and scoring is a narrow
projection over any number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_INPUTS = ["countView", "maxTos", "maxTor", "avgTos", "avgTor", "maxViewCount", "maxCatCnt"]
MODEL_NAMES = ["logistic_regression", "decision_tree", "random_forest", "multilayer_perceptron", "naive_bayes"]
FOREST_SEED = 1234
PERCEPTRON_SEED = 1234


def with_double_inputs(features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    return features.withColumns({c: F.col(c).cast("double") for c in inputs})


def assembler(inputs: Sequence[str] = MODEL_INPUTS, output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid="error")


def assemble_features(features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """``features`` as an array of doubles, in input order, unscaled; key and label copied."""
    vec = assembler(inputs).transform(with_double_inputs(features, inputs))
    return vec.select("day", "guid", "label", vector_to_array("features").alias("features"))


def label_indexer() -> StringIndexer:
    """Labels as text, indexed by descending training frequency (ties by ascending text)."""
    return StringIndexer(inputCol="label_text", outputCol="indexedLabel", stringOrderType="frequencyDesc")


def with_label_text(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label_text", F.col("label").cast("string"))


def feature_indexer(max_categories: int = 4) -> VectorIndexer:
    """Inputs with at most ``max_categories`` training values become categorical; unseen values
    get an extra index instead of failing."""
    return VectorIndexer(
        inputCol="features", outputCol="indexedFeatures", maxCategories=max_categories, handleInvalid="keep"
    )


def _tree_pipeline(classifier) -> Pipeline:
    return Pipeline(
        stages=[
            assembler(),
            label_indexer(),
            feature_indexer(),
            classifier,
        ]
    )


def _restore(model: PipelineModel, scored: DataFrame) -> DataFrame:
    """Maps predicted indices back to label values (text, then double)."""
    labels = model.stages[1].labels
    restored = IndexToString(inputCol="prediction", outputCol="predictedLabelText", labels=labels).transform(scored)
    return restored.withColumn("predictedLabel", F.col("predictedLabelText").cast("double"))


def _prepare(rows: DataFrame) -> DataFrame:
    return with_label_text(with_double_inputs(rows))


def fit_decision_tree(train: DataFrame) -> PipelineModel:
    tree = DecisionTreeClassifier(
        labelCol="indexedLabel", featuresCol="indexedFeatures", maxDepth=5, maxBins=32, impurity="gini"
    )
    return _tree_pipeline(tree).fit(_prepare(train))


def fit_random_forest(train: DataFrame, seed: int = FOREST_SEED) -> PipelineModel:
    forest = RandomForestClassifier(
        labelCol="indexedLabel",
        featuresCol="indexedFeatures",
        numTrees=8,
        maxDepth=5,
        maxBins=32,
        impurity="gini",
        seed=seed,
    )
    return _tree_pipeline(forest).fit(_prepare(train))


def fit_logistic_regression(train: DataFrame, threshold: float = 0.5) -> PipelineModel:
    """Binomial logistic regression with intercept, L2 penalty 0.1 on standardised inputs, 25 iterations."""
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=25,
        regParam=0.1,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        threshold=threshold,
        family="binomial",
    )
    return Pipeline(stages=[assembler(), lr]).fit(with_double_inputs(train))


def fit_multilayer_perceptron(train: DataFrame, seed: int = PERCEPTRON_SEED) -> PipelineModel:
    mlp = MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="label", layers=[len(MODEL_INPUTS), 5, 4, 2],
        blockSize=128, seed=seed, maxIter=100,
    )
    return Pipeline(stages=[assembler(), mlp]).fit(with_double_inputs(train))


def non_negative(rows: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Rows whose inputs are all non-negative (multinomial naive Bayes needs counts)."""
    cond = F.lit(True)
    for c in inputs:
        cond = cond & (F.col(c) >= 0)
    return rows.where(cond)


def fit_naive_bayes(train: DataFrame) -> PipelineModel:
    """Multinomial naive Bayes, additive smoothing 1.0 (also on class priors)."""
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[assembler(), nb]).fit(with_double_inputs(non_negative(train)))


def buyer_lead(train: DataFrame, label: str = "label", inputs: Sequence[str] = MODEL_INPUTS) -> Column:
    """By how much the naive Bayes score of class 1 exceeds that of class 0, as a column over ``inputs``.

    The same model as ``fit_naive_bayes``, but a class without training rows is allowed: smoothing alone speaks for it.
    ``train`` has non-negative inputs. Sixteen sums over it reach the driver.
    """
    columns = [F.lit(1), *map(F.col, inputs)]
    sums = [F.array(*[F.sum(F.when(F.col(label) == k, x.cast("double"))) for x in columns]) for k in (0.0, 1.0)]
    (n_0, *of_0), (n_1, *of_1) = ([x or 0.0 for x in row] for row in train.agg(*sums).first())
    lead = F.lit(math.log((n_1 + 1) / (n_0 + 1)))
    for name, x_0, x_1 in zip(inputs, of_0, of_1, strict=True):
        weight = math.log((x_1 + 1) / (sum(of_1) + len(inputs))) - math.log((x_0 + 1) / (sum(of_0) + len(inputs)))
        lead = lead + F.col(name).cast("double") * weight
    return lead


def score(model: PipelineModel, rows: DataFrame, kind: str) -> DataFrame:
    """Applies a fitted model: ``day, guid, label, predictedLabel``."""
    if kind == "naive_bayes":
        rows = non_negative(rows)
    if kind in ("decision_tree", "random_forest"):
        scored = _restore(model, model.transform(_prepare(rows)))
    else:
        scored = model.transform(with_double_inputs(rows)).withColumn("predictedLabel", F.col("prediction"))
    return scored.select("day", "guid", "label", F.col("predictedLabel").cast("double"))


FITTERS = {
    "logistic_regression": fit_logistic_regression,
    "decision_tree": fit_decision_tree,
    "random_forest": fit_random_forest,
    "multilayer_perceptron": fit_multilayer_perceptron,
    "naive_bayes": fit_naive_bayes,
}


def train_and_score(kind: str, train: DataFrame, test: DataFrame) -> DataFrame:
    return score(FITTERS[kind](train), test, kind)


def index_labels(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``indexedLabel`` of every row, from an indexer fitted on ``train``."""
    model = label_indexer().fit(with_label_text(train))
    return model.transform(with_label_text(rows)).select("day", "guid", "label", "indexedLabel")


def restore_labels(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Index labels with the ``train`` fit, then map the indices back to label values."""
    model = label_indexer().fit(with_label_text(train))
    indexed = model.transform(with_label_text(rows))
    restored = IndexToString(inputCol="indexedLabel", outputCol="restored_text", labels=model.labels).transform(
        indexed
    )
    return restored.select(
        "day", "guid", "label", "indexedLabel", F.col("restored_text").cast("double").alias("restoredLabel")
    )


def index_features(train: DataFrame, rows: DataFrame, max_categories: int = 4) -> DataFrame:
    """The seven inputs after ``VectorIndexer``: categorical ones replaced by category indices."""
    assemble = assembler()
    model = feature_indexer(max_categories).fit(assemble.transform(with_double_inputs(train)))
    indexed = model.transform(assemble.transform(with_double_inputs(rows)))
    arr = vector_to_array("indexedFeatures")
    return indexed.select(
        "day", "guid", *[arr[i].alias(name) for i, name in enumerate(MODEL_INPUTS)]
    )


def buyer_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``day, guid, label, p`` with ``p`` the buyer probability of a fitted logistic regression."""
    scored = model.transform(with_double_inputs(rows))
    return scored.select("day", "guid", "label", vector_to_array("probability")[1].alias("p"))


def threshold_predictions(probabilities: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """One row per (threshold, visitor-day): buyer when ``p`` exceeds the threshold."""
    ts = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    return probabilities.select("label", "p", ts).withColumn(
        "predictedLabel", F.when(F.col("p") > F.col("threshold"), 1.0).otherwise(0.0)
    )
