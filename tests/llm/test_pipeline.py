"""The corpus pipeline on small made-up documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_keeps_the_columns(spark, tmp_path):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    text = lambda i: " ".join(words[(i * 37 + j * (i + 3)) % 400] for j in range(60))
    rows = [(i, text(i), "aa" if i % 3 else None, f"s{i % 2}", 0) for i in range(40)]
    rows += [(50, text(1), "aa", "s0", 0), (51, "12 34", "aa", "s1", 0), (52, None, None, None, None), (53, text(41) + " password=abcdefghijklmnop", "aa", "s0", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(os.path.join(tmp_path, name))
        docs = spark.read.parquet(os.path.join(tmp_path, name))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = docs
    ids = lambda name: {row["doc_id"] for row in kept[name].select("doc_id").collect()}
    assert ids("language identification") == {*range(40), 50, 53} and kept["language identification"].where("lang is null").count() == 0
    assert ids("near duplicates") == ids("secrets") == {*range(40), 53}
    assert kept["secrets"].where("doc_id = 53").first()["text"] == text(41) + " [secret]"
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").agg(F.countDistinct("doc_id")).first()[0] == len(ids("source mix"))


def test_unlabelled_documents_stay(spark):
    rows = [(0, "some words", None, "s0", 10), (1, "12 34", None, "s0", 5), (2, None, None, None, None), (3, "漢字", None, "s1", 2)]
    kept = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(tuple(row) for row in kept.collect()) == [rows[0], rows[3]]
