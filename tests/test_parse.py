"""Fixed-schema parsing of raw dwell lines, with reject reasons."""

import os

import pytest
from pyspark.sql import functions as F

from clickfunnel.plans import daily, jobs
from clickfunnel.sources.dwell import line_summary, parse_dwell_lines, rejected_dwell_lines
from clickfunnel.sources.tables import Tables

TAB = "\t"


def line(*fields):
    return TAB.join(fields)


LINES = [
    ("ok", line("u1", "-", "shop.example", "/", "30", "3", "2016-07-07 10:00:00"), "accepted"),
    ("extra", line("u1", "-", "shop.example", "/", "30", "3", "2016-07-07 10:00:00", "x", "y"), "accepted"),
    ("extra_empty", line("u1", "-", "shop.example", "/", "30", "3", "dt", "x", ""), "accepted"),
    ("cr", line("u1", "-", "shop.example", "/", "30", "3", "2016-07-07 10:00:00\r"), "accepted"),
    ("empty_path", line("u1", "-", "shop.example", "", "30", "3", "dt"), "accepted"),
    ("quote", line("u1", "-", "shop.example", '"', "30", "3", "dt"), "accepted"),
    ("empty_guid", line("", "-", "shop.example", "/", "30", "3", "dt"), "accepted"),
    ("signed", line("u1", "-", "shop.example", "/", "+5", "-3", "dt"), "accepted"),
    ("short", line("u1", "-", "shop.example", "/", "30", "3"), "too_few_fields"),
    ("short_trailing", line("u1", "-", "shop.example", "/", "30", "3", ""), "too_few_fields"),
    ("empty_tos", line("u1", "-", "shop.example", "/", "", "3", "dt"), "bad_number"),
    ("nan", line("u1", "-", "shop.example", "/", "NaN", "3", "dt"), "bad_number"),
    ("decimal", line("u1", "-", "shop.example", "/", "12.5", "3", "dt"), "bad_number"),
    ("overflow", line("u1", "-", "shop.example", "/", "30", "4294967296", "dt"), "bad_number"),
    ("dash", line("u1", "-", "shop.example", "/", "-", "3", "dt"), "bad_number"),
    ("space", line("u1", "-", "shop.example", "/", " 7", "3", "dt"), "bad_number"),
]


def test_reasons(spark):
    lines = spark.createDataFrame([("20160707", text) for _, text, _ in LINES], "log_day string, line string")
    reasons = [line_summary(lines.where(F.col("line") == text)).first()["reason"] for _, text, _ in LINES]
    assert reasons == [reason for _, _, reason in LINES]


def test_accepted_rows_keep_text_as_written(spark):
    lines = spark.createDataFrame([("20160707", text) for _, text, _ in LINES], "log_day string, line string")
    rows = parse_dwell_lines(lines).collect()
    assert len(rows) == sum(1 for *_, r in LINES if r == "accepted")
    by_dt = {r["dt"] for r in rows}
    assert "2016-07-07 10:00:00\r" in by_dt
    assert {r["day"] for r in rows} == {"2016-07-07"}
    signed = [r for r in rows if r["tos"] == 5]
    assert signed and signed[0]["tor"] == -3
    assert any(r["guid"] == "" for r in rows) and any(r["path"] == '"' for r in rows)


def test_rejected_lines_are_unchanged(spark):
    lines = spark.createDataFrame([("20160707", text) for _, text, _ in LINES], "log_day string, line string")
    rejected = rejected_dwell_lines(line_summary(lines.union(lines))).collect()
    assert sorted(r["line"] for r in rejected) == sorted(2 * [t for _, t, r in LINES if r != "accepted"])


@pytest.mark.parametrize("job", [jobs.scan_dwell_log_job, jobs.visitor_features_job])
def test_line_counts_come_with_the_rows(spark, small_tables, monkeypatch, job):
    """Both jobs take every line of the log once, which an accumulator counts, and write how many lines had which reason."""
    lines, read = Tables(spark, small_tables).dwell_lines(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(Tables, "dwell_lines", lambda self: lines.mapInArrow(counted, lines.schema))
    found = job(spark, small_tables)
    found.write.format("noop").mode("overwrite").save()
    assert read.value == lines.count()
    folder = os.path.dirname(found.inputFiles()[0]).split("/day=")[0]
    counts = {(row["day"], row["reason"]): row["lines"] for row in spark.read.parquet(f"{folder}/_line_counts").collect()}
    assert counts == {(row["day"], row["reason"]): row["lines"] for row in daily.validation_counts(line_summary(lines)).collect()}


def test_text_folders_round_trip(spark, small_tables, scratch):
    """Lines written as one text folder per day read back unchanged, and day selection prunes folders."""
    from clickfunnel.sources.dwell import read_dwell_text, select_days, write_dwell_text

    lines = Tables(spark, small_tables).dwell_lines()
    root = os.path.join(scratch, "text")
    write_dwell_text(lines, root)
    back = read_dwell_text(spark, root)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, lines.collect()))
    one_day = select_days(back, ["2026-03-09"])
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_day" in plan
    assert one_day.count() == lines.where(F.col("log_day") == "20260309").count()
    assert parse_dwell_lines(back).count() == parse_dwell_lines(lines).count()
