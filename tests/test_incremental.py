"""Restartable writers and streaming jobs end with the batch feature table."""

import os
import shutil

from pyspark.sql import functions as F

from clickfunnel.plans import incremental
from clickfunnel.plans.features import visitor_features
from clickfunnel.sources.tables import Tables
from clickfunnel.streaming import page_kinds
from clickfunnel.streaming import visitor_features as streaming_features
from tests.sqlcheck import normalized


def _same(a, b):
    assert normalized(a.collect()) == normalized(b.select(*a.columns).collect())


def test_backfill_resumes_without_duplicates(spark, small_tables, scratch):
    t = Tables(spark, small_tables)
    lines, cats = t.dwell_lines(), t.category_lookup()
    days = ["2026-03-09", "2026-03-10", "2026-03-11"]
    table = os.path.join(scratch, "features")
    incremental.backfill_features(lines, cats, table, days[:2], days_per_run=2)
    assert incremental.completed_days(spark, table) == set(days[:2])
    expected = visitor_features(lines, cats, days=days)
    _same(incremental.backfill_features(lines, cats, table, days), expected)
    incremental.backfill_features(lines, cats, table, days[1:2], redo=True)
    out = incremental.backfill_features(lines, cats, table, days)
    _same(out, expected)
    assert out.groupBy("day", "guid").count().where(F.col("count") > 1).count() == 0


def test_backfill_reads_the_log_once(spark, scratch):
    """Lines made up for the test, one a day."""
    days = [f"2026-03-0{n}" for n in range(1, 4)]
    rows = [(day.replace("-", ""), f"7\t-\tshop.example\t/\t3\t4\t{day} 10:00:00") for day in days]
    schema, read = "log_day string, line string", spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    lines = spark.createDataFrame(rows, schema).mapInPandas(counted, schema)
    out = incremental.backfill_features(lines, {}, os.path.join(scratch, "features"), days)
    assert sorted((row["day"], row["guid"], row["countView"]) for row in out.collect()) == [(day, "7", 1) for day in days]
    assert incremental.completed_days(spark, os.path.join(scratch, "features")) == set(days)
    assert read.value == len(rows)


def test_upsert_equals_full_recompute(spark, small_tables, scratch):
    t = Tables(spark, small_tables)
    lines, cats = t.dwell_lines(), t.category_lookup()
    first, late = incremental.initial_and_late_lines(lines)
    table = os.path.join(scratch, "upsert")
    from clickfunnel.sources.sinks import write_feature_table

    write_feature_table(visitor_features(first, cats), table)
    merged = incremental.merge_late_lines(table, lines, late, cats)
    _same(merged, visitor_features(lines, cats))


def _split_source(spark, table_path, folder, parts):
    """The stored table cut into ``parts`` files, in arrival order, for a file stream."""
    rows = spark.read.parquet(table_path)
    rows.repartition(parts).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_streaming_features_survive_a_restart(spark, small_tables, scratch):
    t = Tables(spark, small_tables)
    staged = os.path.join(scratch, "staged")
    files = _split_source(spark, t.path("dwell_lines"), staged, 4)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    work = os.path.join(scratch, "stream")
    cats = t.category_lookup()
    for name in files[:2]:
        shutil.copy(os.path.join(staged, name), source)
    streaming_features.run_to_completion(spark, source, cats, work, max_files_per_trigger=1)
    for name in files[2:]:
        shutil.copy(os.path.join(staged, name), source)
    out = streaming_features.run_to_completion(spark, source, cats, work, max_files_per_trigger=1)
    _same(out, visitor_features(t.dwell_lines(), cats))


def test_streaming_page_kinds_equal_batch(spark, small_tables, scratch):
    t = Tables(spark, small_tables)
    staged = os.path.join(scratch, "staged")
    files = _split_source(spark, t.path("pageviews"), staged, 3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    work = os.path.join(scratch, "stream")
    cats = t.category_lookup()
    shutil.copy(os.path.join(staged, files[0]), source)
    page_kinds.run_to_completion(spark, source, cats, work)
    for name in files[1:]:
        shutil.copy(os.path.join(staged, name), source)
    out = page_kinds.run_to_completion(spark, source, cats, work, max_files_per_trigger=1)
    batch = page_kinds.partial_counts(t.pageviews(), cats, page_kinds.DEFAULT_PROFILE)
    expected = batch.groupBy("day", "kind").agg(F.sum("n").alias("views"), F.count("guid").alias("visitors"))
    _same(out, expected)


def test_redo_replaces_a_day_that_has_become_empty(spark, small_tables, scratch):
    t = Tables(spark, small_tables)
    lines, cats = t.dwell_lines(), t.category_lookup()
    days = ["2026-03-09", "2026-03-10"]
    table = os.path.join(scratch, "features")
    incremental.backfill_features(lines, cats, table, days)
    left = lines.where(F.col("log_day") != "20260309")
    out = incremental.backfill_features(left, cats, table, days[:1], redo=True)
    assert out.count() == 0
    _same(incremental.backfill_features(left, cats, table, days), visitor_features(lines, cats, days=days[1:]))


def test_streams_read_tables_stored_as_folders(spark, small_tables, scratch):
    t = Tables(spark, small_tables)
    cats = t.category_lookup()
    for name in ("dwell_lines", "pageviews"):
        spark.read.parquet(t.path(name)).repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    features = streaming_features.run_to_completion(spark, os.path.join(scratch, "dwell_lines.parquet"), cats, os.path.join(scratch, "a"))
    _same(features, visitor_features(t.dwell_lines(), cats))
    kinds = page_kinds.run_to_completion(spark, os.path.join(scratch, "pageviews.parquet"), cats, os.path.join(scratch, "b"))
    assert kinds.agg(F.sum("views")).first()[0] == t.pageviews().where("domain = 'shop.example'").count()


def test_streams_that_have_read_nothing_are_empty(spark, scratch):
    assert streaming_features.current_features(spark, scratch).count() == 0
    assert page_kinds.current_counts(spark, scratch).columns == ["day", "kind", "views", "visitors"]
