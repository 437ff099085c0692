"""Every job with check SQL returns exactly what DuckDB computes over the same tables."""

import pytest

from clickfunnel.plans import jobs
from tests.sqlcheck import assert_same

ORDERED = {"report_head"}

# Jobs also checked on the odd tables (nulls, repeated rows and keys).
ODD = ["visitor_features", "classify_pages", "normalize_event_time", "dwell_log_validation",
       "purchase_view_counts", "page_kind_counts", "streaming_page_kind_counts",
       "pageview_visitor_features", "model_confusion_report", "top_purchased_items",
       "log_coverage", "busiest_visitor_share", "journey_transitions", "bought_after_viewing",
       "campaign_attribution", "next_day_purchase_forecast", "time_to_purchase",
       "streaming_sessions", "pageview_dwell", "search_term_outcomes"]


@pytest.mark.parametrize("name", sorted(jobs.CHECK_SQL))
def test_job_matches_check_sql(spark, small_tables, name):
    job = getattr(jobs, f"{name}_job")
    assert_same(job(spark, small_tables), small_tables, jobs.CHECK_SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", ODD)
def test_job_matches_check_sql_on_odd_rows(spark, odd_tables, name):
    job = getattr(jobs, f"{name}_job")
    assert_same(job(spark, odd_tables), odd_tables, jobs.CHECK_SQL[name])
