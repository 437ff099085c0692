"""Physical plans: pushed filters, pruned columns, no Python evaluation."""

from clickfunnel.operators.events import site_events
from clickfunnel.operators.journeys import KEY, event_seconds
from clickfunnel.plans import jobs
from clickfunnel.plans.features import pageview_events, visitor_features
from clickfunnel.sources.dwell import parse_dwell_lines, select_days
from clickfunnel.sources.pageviews import scan_pageviews
from clickfunnel.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, small_tables):
    t = Tables(spark, small_tables)
    plan = _plan(parse_dwell_lines(select_days(t.dwell_lines(), ["2026-03-09"])))
    pushed = plan[plan.index("PushedFilters: ["):].split("]")[0]
    assert "EqualTo(log_day,20260309)" in pushed or "In(log_day" in pushed


def test_pageview_scan_reads_only_needed_columns(spark, small_tables):
    t = Tables(spark, small_tables)
    plan = _plan(scan_pageviews(t.pageviews(), ["2026-03-09"]))
    assert "ReadSchema: struct<domain:string,path:string,guid:string,milis:bigint,log_date:string>" in plan
    assert "Like" in plan or "StartsWith" in plan or "EqualTo(domain" in plan


def test_feature_job_has_no_python_evaluation(spark, small_tables):
    t = Tables(spark, small_tables)
    df = visitor_features(t.dwell_lines(), t.category_lookup(), stage=False)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_shuffle_before_the_first_grouping(spark, small_tables):
    """Lines and views stay where they are read until they are grouped, however few splits their table has."""
    t = Tables(spark, small_tables)
    for df in (visitor_features(t.dwell_lines(), t.category_lookup(), stage=False), pageview_events(t.pageviews(), t.category_lookup())):
        assert "RoundRobinPartitioning" not in _plan(df)


def test_models_read_only_their_days(spark, small_tables):
    t = Tables(spark, small_tables)
    plan = _plan(visitor_features(t.dwell_lines(), t.category_lookup(), days=jobs.days_between("2026-03-09", "2026-03-11"), stage=False))
    assert "In(log_day, [20260309,20260310,20260311])" in plan


def test_late_lines_are_grouped_before_they_are_joined(spark, small_tables):
    """With broadcasts off, the visitor's raw events combine below the first shuffle."""
    t = Tables(spark, small_tables)
    events = site_events(parse_dwell_lines(t.dwell_lines()), t.category_lookup())
    keys = events.select(*KEY).distinct()
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = event_seconds(events).join(keys, KEY)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.index("Join Inner") < plan.index("Aggregate")


def test_views_and_dwell_rows_are_shuffled_once(spark, small_tables):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _plan(jobs.pageview_dwell_job(spark, small_tables)).count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
