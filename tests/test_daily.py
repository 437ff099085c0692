"""Jobs without check SQL, by the laws their results obey."""

from pyspark.sql import functions as F

from clickfunnel.operators import reports
from clickfunnel.operators.events import site_events
from clickfunnel.plans import daily, jobs
from clickfunnel.plans.features import join_dwell_features, visitor_features
from clickfunnel.sources.dwell import parse_dwell_lines
from clickfunnel.sources.tables import Tables


def test_distribution_report_keeps_the_label_means(spark, small_tables):
    t = Tables(spark, small_tables)
    lines, cats = t.dwell_lines(), t.category_lookup()
    result = daily.distribution_report(lines, cats, jobs.REPORT_DAY, 0.5)
    expected = reports.label_profile(visitor_features(lines, cats, days=[jobs.REPORT_DAY], journey=False))
    rounded = lambda df: sorted([round(x, 6) for x in row] for row in df.collect())
    assert rounded(result.profile) == rounded(expected)
    totals = {row["feature"]: row["n"] for row in result.report.groupBy("feature").agg(F.sum("count").alias("n")).collect()}
    assert len(totals) == 7 and len(set(totals.values())) == 1
    bins = result.report.where(F.col("feature").isin("maxTos", "avgTos", "maxTor", "avgTor")).agg(F.min("value"), F.max("value")).first()
    assert 0 <= bins[0] and bins[1] <= 100


def test_dwell_join_keeps_visitor_days_of_both_logs(spark):
    views = spark.createDataFrame([("d1", "a", 3), ("d1", "b", 1), ("d2", "a", 2)], "day string, guid string, countView int")
    dwell = spark.createDataFrame([("d1", "a", 9, 4.5, 2, 1.0), ("d2", "c", 1, 1.0, 1, 1.0)], "day string, guid string, maxTos int, avgTos double, maxTor int, avgTor double")
    assert [tuple(row) for row in join_dwell_features(views, dwell).collect()] == [("d1", "a", 3, 9, 4.5, 2, 1.0)]


def test_evaluation_counts_every_visitor_of_the_test_day(spark, small_tables):
    t = Tables(spark, small_tables)
    visitors = visitor_features(t.dwell_lines(), t.category_lookup(), days=[jobs.REPORT_DAY], journey=False).count()
    assert sum(jobs.train_and_evaluate_job(spark, small_tables).select("tp", "fn", "tn", "fp").first()) == visitors


def test_evaluation_counts_visitors_with_negative_dwell_times(spark):
    line = lambda guid, path, tos: ("20260301", f"{guid}\t-\tshop.example\t{path}\t{tos}\t3\t2026-03-01 10:00:00")
    rows = [line(f"g{i}", "/", -5 if i < 3 else i) for i in range(9)] + [line("g1", "/thanh-toan.html?item_id=1234", 7), line("g5", "/thanh-toan.html?item_id=1234", 7)]
    lines = spark.createDataFrame(rows, "log_day string, line string")
    tp, fn, tn, fp = daily.train_and_evaluate(lines, {"food": 1}, ["2026-03-01"], "2026-03-01", 1.0).select("tp", "fn", "tn", "fp").first()
    assert (tp + fn, tn + fp) == (2, 7)


def test_training_set_holds_only_its_days_and_every_buyer(spark, small_tables):
    rows = jobs.multi_day_training_set_job(spark, small_tables)
    assert {row["day"] for row in rows.select("day").distinct().collect()} == set(jobs.STACKED_DAYS)
    features = jobs.multi_day_features_job(spark, small_tables).where("label = 1.0").select("day", "guid")
    assert features.join(rows, ["day", "guid"], "left_anti").count() == 0


def test_models_are_compared_on_the_same_visitors(spark, small_tables):
    rows = jobs.model_comparison_job(spark, small_tables).collect()
    assert len(rows) == 5 and len({row["tp"] + row["fn"] + row["tn"] + row["fp"] for row in rows}) == 1


def test_estimated_visitors_are_near_the_exact_number(spark, small_tables):
    t = Tables(spark, small_tables)
    exact = site_events(parse_dwell_lines(t.dwell_lines()), t.category_lookup()).groupBy("day").agg(F.countDistinct("guid"))
    exact = dict(map(tuple, exact.collect()))
    estimated = {row[0]: row[1] for row in jobs.approx_daily_visitors_job(spark, small_tables).collect()}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[day] - n) <= 0.05 * n + 1 for day, n in exact.items())
