"""Language identification with a string kernel.

A text is the set of its character n-grams of one to four characters (a blended spectrum, presence
only). The kernel of two texts is their shared n-grams over the geometric mean of their set sizes.
Kernel ridge regression, one language against the rest, is fitted on a bounded sample with Nystroem
landmarks. The kernel is linear in the n-gram sets, so landmarks and regression weights collapse into
one matrix, and a batch of texts is scored with one matrix product.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 16  # n-grams are hashed to so many columns
LONGEST_GRAM = 4
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages, and for each n-gram bucket its weight for each language plus a last column of ones."""

    languages: list[str]
    weights: np.ndarray


def gram_buckets(text: str) -> np.ndarray:
    """Buckets of all n-grams of the whole text, repeats kept."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    found, grams = [], np.full(len(codes), 17, np.uint64)
    for n in range(1, min(LONGEST_GRAM, len(codes)) + 1):
        grams = grams[: len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1 :]
        found.append((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
    return np.concatenate(found).astype(np.int64)


def has_letter(text: str) -> bool:
    """Numbers such as fractions and exponents, which word patterns take for letters, are none."""
    return any(map(str.isalpha, text))


def _presence(texts: list[str]) -> np.ndarray:
    """Rows of n-gram presence, each of length one."""
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        row[gram_buckets(text)] = 1
    return rows / np.sqrt(rows.sum(axis=1, keepdims=True))


def fit(texts: list[str], languages: list[str], landmarks: int = 128, ridge: float = 1e-3, seed: int = 1) -> LanguageModel:
    """Fits the model on texts that hold a letter each. Landmarks are one text of each language, then any texts."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32))
    drawn = np.random.default_rng(seed).permutation(len(texts))
    firsts = np.unique(np.array(languages)[drawn], return_index=True)[1]
    chosen = np.concatenate([drawn[firsts], np.delete(drawn, firsts)])[: max(landmarks, len(names))]
    anchors = _presence([texts[i] for i in chosen])
    values, vectors = np.linalg.eigh((anchors @ anchors.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    maps = np.concatenate([_presence(texts[i : i + 64]) @ anchors.T for i in range(0, len(texts), 64)]) @ whiten
    maps = np.hstack([maps, np.ones((len(maps), 1))])
    target = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    sizes = Counter(languages)
    balance = 1 / (len(names) * np.array([sizes[x] for x in languages]))
    penalty = ridge * np.eye(maps.shape[1])
    penalty[-1, -1] = 0
    solved = np.linalg.solve((maps * balance[:, None]).T @ maps + penalty, (maps * balance[:, None]).T @ target)
    weights = np.ones((BUCKETS + 1, len(names) + 1), np.float32)
    weights[:-1, :-1] = anchors.T @ (whiten @ solved[:-1])
    weights[-1, :-1] = solved[-1]
    return LanguageModel(names, weights)


def train(docs: DataFrame, usable: Column, per_language: int = 250, most: int = 50_000) -> LanguageModel:
    """Fits on ``per_language`` different texts of each language among the ``usable`` rows of ``docs``.

    The sample is the one thing that is bounded: with so many languages that it would exceed ``most`` texts, each
    gives fewer, but at least one. Copies of a text count once. The texts with the lowest hashes are taken, so a
    rerun fits the same model. Rows without text, letter or language are not learned from.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull())
    count = labelled.select("lang").distinct().count()
    if not count:
        return fit([], [])
    known = labelled.where(F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("draw"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    drawn = known.select("lang", "draw").distinct().withColumn("place", place).where(F.col("place") <= max(1, min(per_language, most // count)))
    rows = known.join(F.broadcast(drawn.drop("place")), ["lang", "draw"]).groupBy("lang", "draw").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda row: (row["lang"], row["text"]))
    return fit([row["text"] for row in rows], [row["lang"] for row in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from the whole ``text`` alone.

    A null text, one without a letter, and any text under a model without languages get ``und`` and 0.
    Equal scores go to the language that comes first by name. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # A filter on the result must not evaluate it a second time, as Spark may do with a deterministic function.
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, weights = shared.value.languages, shared.value.weights
        present = np.zeros((64, BUCKETS), np.float32)
        for batch in batches:
            names, scores = np.full(len(batch), UNDETERMINED, object), np.zeros(len(batch))
            texts = batch.to_list()
            rows = [i for i, text in enumerate(texts) if languages and text and has_letter(text)]
            for at in range(0, len(rows), len(present)):
                part = rows[at : at + len(present)]
                for row, i in zip(present, part, strict=False):
                    row[:] = 0
                    row[gram_buckets(texts[i])] = 1
                sums = present[: len(part)] @ weights[:-1]
                fitted = sums[:, :-1] / np.sqrt(sums[:, -1:]) + weights[-1, :-1]
                names[part] = np.array(languages, object)[fitted.argmax(axis=1)]
                scores[part] = np.clip((1 + fitted.max(axis=1)) / 2, 0, 1)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    others = [name for name in docs.columns if name not in ("lang_pred", "score")]
    return docs.select(*others, predict.asNondeterministic()("text").alias("_found")).select(*others, "_found.lang_pred", "_found.score")


def held_out(key: str) -> Column:
    """True for the fifth of all rows that is never learned from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), train(docs, ~held_out("doc_id")))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
