"""Turns a table of raw documents into packed training sequences.

Documents whose language can't be told are dropped, one document of each group of near duplicates stays,
secrets are masked, sources are mixed to target weights, and the rest is packed into token sequences. Each stage
is stored before the next one reads it, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel.llm import language, mixing, near_duplicates, packing, secrets
from clickfunnel.plans.storage import stage_table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a letter, whose language is undetermined, and fills in languages that are missing.

    Where no document is labelled there is nothing to learn from, and languages stay missing.
    """
    model = language.train(docs, F.lit(True))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model)
    kept = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each near-duplicate class."""
    classes = near_duplicates.near_duplicates(docs)
    return docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces every secret by a mask; all documents stay."""
    masked = secrets.redact(docs, secrets.calibrate(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes each source to its target weight; a document may be taken up to three times or not at all."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in pieces, each with its place in a sequence of 2048 tokens."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack(stage_table(packing.tokenize(docs, tokenizer_path), "pieces"), group_size=1024)


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the stored documents and returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
