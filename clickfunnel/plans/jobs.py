"""Ready-to-run jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the shop's
tables as ``<name>.parquet`` (``dwell_lines``, ``pageviews``, ``predictions``,
``categories``), and returns a DataFrame. Jobs that write (feature tables,
reports, training sets, stream checkpoints) put their output in a fresh folder
under the session's ``spark.checkpoint.dir``.

The days of the shop's log used as defaults below are parameters of the jobs;
every job also exists as a library function taking the days explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfunnel import checksql
from clickfunnel.operators import metrics, models, nearest, reports, sampling, searches, sequences, waiting
from clickfunnel.operators.events import (
    enrich_events,
    filter_site,
    normalize_event_time,
    site_events,
)
from clickfunnel.operators.funnel import funnel_features, purchase_events
from clickfunnel.operators.journeys import (
    KEY,
    category_journey,
    dwell_stats,
    purchase_label,
    purchased_items,
    visitor_activity,
    visitor_journey,
)
from clickfunnel.plans import attribution, daily, incremental
from clickfunnel.plans.features import (
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    counted_event_seconds,
    dwell_event_seconds,
    features_from_seconds,
    join_dwell_features,
    pageview_events,
    pageview_visitor_features,
    visitor_features,
)
from clickfunnel.plans.storage import stage_table
from clickfunnel.session import new_work_dir
from clickfunnel.sources.dwell import DWELL_COLUMNS, REASON_ACCEPTED, judged_dwell_lines, line_summary, parse_dwell_lines, rejected_dwell_lines, select_days
from clickfunnel.sources.pageviews import scan_pageviews
from clickfunnel.sources.sinks import export_report, read_feature_table, read_report, write_feature_table
from clickfunnel.sources.tables import Tables

# Default days of the stored log: the daily report day, three stacked training
# days, and the split between earlier (training) and later (test) days.
REPORT_DAY = "2026-03-12"
STACKED_DAYS = ["2026-03-09", "2026-03-10", "2026-03-11"]
TRAIN_FIRST, TRAIN_LAST = "2026-03-02", "2026-03-11"
TEST_FIRST, TEST_LAST = "2026-03-12", "2026-03-15"
SAMPLE_FRACTION = 0.5
SWEEP_THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


# ---------------------------------------------------------------- inputs


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_dwell_lines(_tables(spark, tables_dir).dwell_lines())


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return site_events(parse_dwell_lines(t.dwell_lines()), t.category_lookup())


def _seconds(spark: SparkSession, tables_dir: str, stage: bool) -> DataFrame:
    t = _tables(spark, tables_dir)
    seconds = dwell_event_seconds(t.dwell_lines(), t.category_lookup())
    return stage_table(seconds, "event-seconds") if stage else seconds


def _features(spark: SparkSession, tables_dir: str, journey: bool = False, days=None) -> DataFrame:
    t = _tables(spark, tables_dir)
    return visitor_features(t.dwell_lines(), t.category_lookup(), days=days, journey=journey)


def _staged_features(spark: SparkSession, tables_dir: str, days: Sequence[str] | None = None) -> DataFrame:
    """The scalar feature table written once, for jobs that read it many times."""
    return stage_table(_features(spark, tables_dir, days=days), "features")


def days_between(first: str, last: str) -> list[str]:
    """Every day from ``first`` to ``last``, both included."""
    start = date.fromisoformat(first)
    return [str(start + timedelta(days=i)) for i in range((date.fromisoformat(last) - start).days + 1)]


def _between(rows: DataFrame, first: str, last: str) -> DataFrame:
    return rows.where(F.col("day").between(first, last))


# ---------------------------------------------------------------- scans and events


def scan_dwell_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the accepted lines, as stored in the work folder, with the per-day counts of accepted and rejected lines beside them."""
    path = new_work_dir(spark, "dwell-rows")
    judged_dwell_lines(_tables(spark, tables_dir).dwell_lines()).write.parquet(path)
    rows = spark.read.parquet(path)
    daily.validation_counts(rows.select("day", "reason", F.lit(1).alias("n"))).write.parquet(f"{path}/_line_counts")
    return rows.where(F.col("reason") == REASON_ACCEPTED).select(DWELL_COLUMNS)


def scan_days_job(spark: SparkSession, tables_dir: str, days: Sequence[str] = STACKED_DAYS) -> DataFrame:
    return parse_dwell_lines(select_days(_tables(spark, tables_dir).dwell_lines(), days))


def scan_pageviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_pageviews(_tables(spark, tables_dir).pageviews())


def filter_site_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_site(_parsed(spark, tables_dir))


def normalize_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_event_time(_parsed(spark, tables_dir))


def classify_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _events(spark, tables_dir)


def enrich_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_events(_events(spark, tables_dir)).select(
        "day", "guid", "sec", "code", "is_paid", "item_key", "view_item", "view_cat"
    )


def dwell_log_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (day, reason) line counts; rejected lines are written unchanged to a quarantine table."""
    summary = stage_table(line_summary(_tables(spark, tables_dir).dwell_lines()), "line-summary")
    quarantine = new_work_dir(spark, "dwell-quarantine")
    rejected_dwell_lines(summary).write.partitionBy("day").parquet(quarantine)
    return daily.validation_counts(summary)


def page_kind_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.page_kind_counts(_events(spark, tables_dir))


def approx_daily_visitors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_visitors(_events(spark, tables_dir))


def dwell_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dwell_stats(filter_site(_parsed(spark, tables_dir)))


# ---------------------------------------------------------------- per visitor-day columns


def visitor_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_activity(_seconds(spark, tables_dir, stage=False)).drop("label")


def visitor_journey_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitor_journey(_seconds(spark, tables_dir, stage=False))


def purchased_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchased_items(visitor_journey(_seconds(spark, tables_dir, stage=False)))


def category_journey_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_journey(visitor_journey(_seconds(spark, tables_dir, stage=False)))


def purchase_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_label(_seconds(spark, tables_dir, stage=False))


def _funnel_column(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return funnel_features(_seconds(spark, tables_dir, stage=True)).select(*KEY, column)


def item_views_before_purchase_job(spark, tables_dir):
    return _funnel_column(spark, tables_dir, "avgCountItemViewBeforePaid")


def item_views_total_job(spark, tables_dir):
    return _funnel_column(spark, tables_dir, "avgCountItemViewTotal")


def category_views_before_purchase_job(spark, tables_dir):
    return _funnel_column(spark, tables_dir, "avgCountCatViewBeforePaid")


def category_views_total_job(spark, tables_dir):
    return _funnel_column(spark, tables_dir, "avgCountCatViewTotal")


def views_since_last_purchase_job(spark, tables_dir):
    return _funnel_column(spark, tables_dir, "avgCountAllViewBeforePaid")


def max_item_views_job(spark, tables_dir):
    return _funnel_column(spark, tables_dir, "maxViewCount")


def max_category_views_job(spark, tables_dir):
    return _funnel_column(spark, tables_dir, "maxCatCnt")


def bought_top_item_job(spark, tables_dir):
    return _funnel_column(spark, tables_dir, "isMaxView")


def bought_top_category_job(spark, tables_dir):
    return _funnel_column(spark, tables_dir, "isMaxCat")


def purchase_view_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_events(_seconds(spark, tables_dir, stage=True))


def purchase_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_events(_seconds(spark, tables_dir, stage=True)).select(*KEY, "seq", "item", "category")


def visitor_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship table, written partitioned by day and returned as stored.

    The per-day counts of accepted and rejected lines go beside it, in
    ``_line_counts`` (a folder readers of the table skip).
    """
    t = _tables(spark, tables_dir)
    path = new_work_dir(spark, "visitor-features")
    seconds, counted = counted_event_seconds(t.dwell_lines(), t.category_lookup())
    write_feature_table(features_from_seconds(seconds), path)
    daily.validation_counts(counted).write.parquet(f"{path}/_line_counts")
    return read_feature_table(spark, path, FEATURE_SCHEMA, FEATURE_COLUMNS)


def pageview_label_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers compared with non-buyers by the journey features of the page-view log."""
    t = _tables(spark, tables_dir)
    features = pageview_visitor_features(t.pageviews(), t.category_lookup(), journey=False)
    return reports.label_profile(features, reports.PAGEVIEW_PROFILE_FEATURES)


def pageview_visitor_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return pageview_visitor_features(t.pageviews(), t.category_lookup())


def join_dwell_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    pv = pageview_visitor_features(t.pageviews(), t.category_lookup())
    dwell = dwell_stats(filter_site(parse_dwell_lines(t.dwell_lines())))
    return join_dwell_features(pv, dwell)


def multi_day_features_job(spark: SparkSession, tables_dir: str, days: Sequence[str] = STACKED_DAYS) -> DataFrame:
    return _features(spark, tables_dir, journey=True, days=days)


def daily_features_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    lines = t.dwell_lines()
    days = daily.delivery_days(lines)
    table = new_work_dir(spark, "features-backfill")
    return incremental.backfill_features(lines, t.category_lookup(), table, days)


def upsert_day_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    cats = t.category_lookup()
    lines = t.dwell_lines()
    first, late = incremental.initial_and_late_lines(lines)
    table = new_work_dir(spark, "features-upsert")
    write_feature_table(visitor_features(first, cats), table)
    return incremental.merge_late_lines(table, lines, late, cats)


# ---------------------------------------------------------------- reports


def filter_buyers_job(spark, tables_dir):
    return sampling.filter_buyers(_features(spark, tables_dir, journey=True))


def label_profile_job(spark, tables_dir):
    return reports.label_profile(_features(spark, tables_dir))


def label_profile_by_day_job(spark, tables_dir):
    return reports.label_profile_by_day(_features(spark, tables_dir))


def frequency_by_label_job(spark, tables_dir):
    return reports.frequency_by_label(_features(spark, tables_dir), "countView")


def frequency_job(spark, tables_dir):
    return reports.frequency(_features(spark, tables_dir), "countView")


def histogram_by_label_job(spark, tables_dir):
    return reports.histogram_by_label(_staged_features(spark, tables_dir), "avgTos", 100)


def histogram_job(spark, tables_dir):
    return reports.histogram(_staged_features(spark, tables_dir), "avgTos", 100)


def report_head_job(spark, tables_dir):
    return reports.report_head(reports.frequency_by_label(_features(spark, tables_dir), "countView"), 200)


def daily_feature_distributions_job(spark, tables_dir):
    return reports.feature_distributions(_staged_features(spark, tables_dir))


def favourite_crosstab_job(spark, tables_dir):
    return reports.favourite_crosstab(_features(spark, tables_dir))


def daily_conversion_job(spark, tables_dir):
    return reports.daily_conversion(_features(spark, tables_dir))


def top_purchased_items_job(spark, tables_dir):
    return reports.top_purchased_items(_events(spark, tables_dir), 10)


def approx_feature_quantiles_job(spark, tables_dir):
    return reports.approx_feature_quantiles(_features(spark, tables_dir))


def export_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "distribution-report")
    export_report(reports.feature_distributions(_staged_features(spark, tables_dir)), path)
    return read_report(spark, path)


def distribution_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    result = daily.distribution_report(t.dwell_lines(), t.category_lookup(), REPORT_DAY, SAMPLE_FRACTION)
    return result.report


def log_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor-days per day found only in the dwell log, only in the page-view log, or in both."""
    t = _tables(spark, tables_dir)
    cats = t.category_lookup()
    dwell_keys = site_events(parse_dwell_lines(t.dwell_lines()), cats).select(*KEY).distinct()
    view_keys = pageview_events(t.pageviews(), cats).select(*KEY).distinct()
    return reports.log_coverage(dwell_keys, view_keys)


def busiest_visitor_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_visitor_share(_events(spark, tables_dir))


def journey_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where buyers and non-buyers go next, and where they leave."""
    return sequences.journey_transitions(_seconds(spark, tables_dir, stage=True))


def bought_after_viewing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten recommendations for the page of each viewed item."""
    return sequences.bought_after_viewing(_seconds(spark, tables_dir, stage=True))


def campaign_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, visitors, purchases and buyers that each campaign brought."""
    t = _tables(spark, tables_dir)
    views = pageview_events(t.pageviews(), t.category_lookup(), others=sequences.CAMPAIGN)
    return sequences.campaign_attribution(views.where("guid <> ''"))


def campaign_removal_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchases that would be lost without each campaign, judged by visitors' whole paths."""
    t = _tables(spark, tables_dir)
    views = pageview_events(t.pageviews(), t.category_lookup(), others=sequences.CAMPAIGN)
    return attribution.campaign_removal_effect(views.where("guid <> ''"))


def _dated_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views of named visitors at known times."""
    t = _tables(spark, tables_dir)
    return pageview_events(t.pageviews(), t.category_lookup(), others=["milis"]).where("guid <> '' AND milis IS NOT NULL").drop("milis")


def time_to_purchase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the share of visitors who haven't bought yet falls with the time since their first view."""
    return waiting.time_to_purchase(stage_table(waiting.first_purchases(_dated_views(spark, tables_dir)), "first-purchases"))


def pageview_dwell_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views with the time-on-site measures logged nearest to them."""
    dwell = normalize_event_time(filter_site(_parsed(spark, tables_dir)))
    return nearest.pageview_dwell(scan_pageviews(_tables(spark, tables_dir).pageviews()), dwell)


def search_term_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is searched for, and how often an item view or a purchase follows."""
    t = _tables(spark, tables_dir)
    return searches.search_term_outcomes(pageview_events(t.pageviews(), t.category_lookup(), others=["path"]).where("guid <> ''"))


# ---------------------------------------------------------------- sampling


def sample_with_replacement_job(spark, tables_dir):
    return sampling.sample_with_replacement(_features(spark, tables_dir, journey=True), SAMPLE_FRACTION)


def rebalance_classes_job(spark, tables_dir):
    return sampling.rebalance_classes(_features(spark, tables_dir, journey=True), SAMPLE_FRACTION)


def multi_day_training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return daily.training_set(t.dwell_lines(), t.category_lookup(), STACKED_DAYS, SAMPLE_FRACTION)


# ---------------------------------------------------------------- stored predictions


def confusion_counts_job(spark, tables_dir):
    return metrics.confusion_counts(_tables(spark, tables_dir).predictions())


def precision_recall_job(spark, tables_dir):
    return metrics.precision_recall(_tables(spark, tables_dir).predictions())


def model_confusion_report_job(spark, tables_dir):
    return metrics.confusion_by(_tables(spark, tables_dir).predictions(), ["model"])


# ---------------------------------------------------------------- models


def _split(spark: SparkSession, tables_dir: str, every_day: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All features read, those of the training days and those of the test days; other days aren't read unless asked for."""
    features = _staged_features(spark, tables_dir, None if every_day else days_between(TRAIN_FIRST, TEST_LAST))
    return features, _between(features, TRAIN_FIRST, TRAIN_LAST), _between(features, TEST_FIRST, TEST_LAST)


def assemble_features_job(spark, tables_dir):
    return models.assemble_features(_features(spark, tables_dir))


def index_labels_job(spark, tables_dir):
    features, train, _ = _split(spark, tables_dir, every_day=True)
    return models.index_labels(train, features)


def restore_labels_job(spark, tables_dir):
    features, train, _ = _split(spark, tables_dir, every_day=True)
    return models.restore_labels(train, features)


def index_features_job(spark, tables_dir):
    features, train, _ = _split(spark, tables_dir, every_day=True)
    return models.index_features(train, features)


def _model_job(kind: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        _, train, test = _split(spark, tables_dir)
        return models.train_and_score(kind, train, test)

    job.__name__ = f"{kind}_job"
    job.__doc__ = f"Fit {kind.replace('_', ' ')} on the earlier days and predict the later days."
    return job


logistic_regression_job = _model_job("logistic_regression")
decision_tree_job = _model_job("decision_tree")
random_forest_job = _model_job("random_forest")
multilayer_perceptron_job = _model_job("multilayer_perceptron")
naive_bayes_job = _model_job("naive_bayes")


def score_visitors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, train, _ = _split(spark, tables_dir, every_day=True)
    return models.score(models.fit_naive_bayes(train), features, "naive_bayes")


def model_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, train, test = _split(spark, tables_dir)
    return daily.compare_models(train, test)


def threshold_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, train, test = _split(spark, tables_dir)
    return daily.threshold_sweep(train, test, SWEEP_THRESHOLDS)


def next_day_purchase_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely buyers of the following day among the visitors of each later day."""
    train, days = days_between(TRAIN_FIRST, TRAIN_LAST), days_between(TEST_FIRST, TEST_LAST)
    day_after = str(date.fromisoformat(TEST_LAST) + timedelta(days=1))
    return daily.next_day_forecast(_staged_features(spark, tables_dir, [*train, *days, day_after]), train, days)


def train_and_evaluate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return daily.train_and_evaluate(
        t.dwell_lines(), t.category_lookup(), STACKED_DAYS, REPORT_DAY, SAMPLE_FRACTION
    )


# ---------------------------------------------------------------- streaming


def streaming_page_kind_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clickfunnel.streaming import page_kinds

    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "stream-page-kinds")
    return page_kinds.run_to_completion(spark, t.path("pageviews"), t.category_lookup(), work)


def streaming_visitor_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from clickfunnel.streaming import visitor_features as streaming_features

    t = _tables(spark, tables_dir)
    work = new_work_dir(spark, "stream-features")
    return streaming_features.run_to_completion(spark, t.path("dwell_lines"), t.category_lookup(), work)


def streaming_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor sessions, split while the page-view log is read as a stream."""
    from clickfunnel.streaming import sessions

    t = _tables(spark, tables_dir)
    return sessions.run_to_completion(spark, t.path("pageviews"), t.category_lookup(), new_work_dir(spark, "stream-sessions"))


# ---------------------------------------------------------------- check SQL
#
# DuckDB statements over the stored tables (registered as views under their
# names) that state what a job returns, written independently of the Spark
# operators: codes come from string functions, funnel features from journey
# positions and correlated counts. Jobs whose result depends on a random draw
# or a fitted iterative model have none.

_DAYS_3 = "('2026-03-09', '2026-03-10', '2026-03-11')"
_FEATURES = (
    "day, guid, countView, maxTos, avgTos, maxTor, avgTor, idList, paidList, label, "
    "avgCountItemViewBeforePaid, avgCountItemViewTotal, avgCountCatViewBeforePaid, avgCountCatViewTotal, "
    "maxViewCount, maxCatCnt, isMaxView, isMaxCat"
)
_PROFILE = ", ".join(f"avg({c}) AS avg_{c}" for c in reports.PROFILE_FEATURES)
_KIND = (
    "CASE WHEN code = 0 THEN 'other' WHEN code = 1 THEN 'home' WHEN code = 2 THEN 'search' "
    "WHEN code > 10000000 THEN 'checkout' "
    "WHEN code >= 1000000 AND code <= 10000000 AND code % 1000000 = 0 THEN 'listing' ELSE 'item' END"
)
_BIN = (
    "CAST(CASE WHEN (b.hi - b.lo) / 100.0 > 0 THEN floor((CAST(f.{c} AS DOUBLE) - b.lo) / ((b.hi - b.lo) / 100.0) "
    "+ 0.5) ELSE 0 END AS INTEGER)"
)
_HIST = (
    ", b AS (SELECT CAST(min(avgTos) AS DOUBLE) AS lo, CAST(max(avgTos) AS DOUBLE) AS hi FROM features) "
    "SELECT f.label, " + _BIN.format(c="avgTos") + " AS bin, count(f.guid) AS count FROM features f, b GROUP BY ALL"
)
_DISTRIBUTIONS = (
    ", long AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, guid, label, CAST({c} AS DOUBLE) AS v FROM features"
        for c in reports.FREQUENCY_FEATURES + reports.HISTOGRAM_FEATURES
    )
    + "), b AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM long GROUP BY ALL) "
    "SELECT l.feature, l.label, CASE WHEN l.feature IN ('maxTos', 'avgTos', 'maxTor', 'avgTor') THEN "
    "CAST(CASE WHEN (b.hi - b.lo) / 100.0 > 0 THEN floor((l.v - b.lo) / ((b.hi - b.lo) / 100.0) + 0.5) ELSE 0 END "
    "AS DOUBLE) ELSE l.v END AS value, count(l.guid) AS count FROM long l JOIN b USING (feature) GROUP BY ALL"
)
_CELLS = (
    "count(*) FILTER (WHERE predictedLabel = 1.0 AND label = 1.0) AS tp, "
    "count(*) FILTER (WHERE predictedLabel <> 1.0 AND label <> 0.0) AS fn, "
    "count(*) FILTER (WHERE predictedLabel <> 1.0 AND label = 0.0) AS tn, "
    "count(*) FILTER (WHERE predictedLabel = 1.0 AND label <> 1.0) AS fp"
)
_RATIOS = (
    "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall, "
    "CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision"
)
_NAIVE_BAYES_OF = (
    ", nb_rows AS (SELECT day, guid, label, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS x{i}" for i, c in enumerate(models.MODEL_INPUTS))
    + " FROM {rows} WHERE "
    + " AND ".join(f"{c} >= 0" for c in models.MODEL_INPUTS)
    + "), nb_train AS (SELECT * FROM nb_rows WHERE day BETWEEN '2026-03-02' AND '2026-03-11' AND label IS NOT NULL), "
    "nb_class AS (SELECT label AS k, count(*) AS n_k, "
    + ", ".join(f"sum(x{i}) AS s{i}" for i in range(7))
    + " FROM nb_train GROUP BY label), "
    "nb_model AS (SELECT k, ln((n_k + 1.0) / ((SELECT count(*) FROM nb_train) + 2.0)) AS prior, "
    + ", ".join(f"ln((s{i} + 1.0) / (" + " + ".join(f"s{j}" for j in range(7)) + f" + 7.0)) AS w{i}" for i in range(7))
    + " FROM nb_class), "
    "nb_scores AS (SELECT r.day, r.guid, r.label, m.k, m.prior + "
    + " + ".join(f"r.x{i} * m.w{i}" for i in range(7))
    + " AS score FROM nb_rows r CROSS JOIN nb_model m), "
    "nb_pred AS (SELECT day, guid, label, max(score) FILTER (WHERE k = 1.0) - max(score) FILTER (WHERE k = 0.0) AS score, "
    "CASE WHEN max(score) FILTER (WHERE k = 1.0) > max(score) FILTER (WHERE k = 0.0) THEN 1.0 ELSE 0.0 END "
    "AS predictedLabel FROM nb_scores GROUP BY day, guid, label) "
)
_NAIVE_BAYES = _NAIVE_BAYES_OF.format(rows="features")

SCAN_DWELL_LOG_SQL = checksql.on_dwell("SELECT day, guid, domain, path, tos, tor, dt FROM dwell")

SCAN_DAYS_SQL = checksql.on_dwell(f"SELECT day, guid, domain, path, tos, tor, dt FROM dwell WHERE day IN {_DAYS_3}")

FILTER_SITE_SQL = checksql.on_dwell(
        "SELECT day, guid, domain, path, tos, tor, dt FROM dwell WHERE domain LIKE 'shop.example'"
    )

NORMALIZE_EVENT_TIME_SQL = checksql.on_dwell(
        "SELECT day, guid, domain, path, tos, tor, dt, sec * 1000 AS ms, sec, CAST(sec // 60 AS BIGINT) AS minute "
        "FROM timed"
    )

DWELL_LOG_VALIDATION_SQL = checksql.on_dwell("SELECT day, reason, count(*) AS lines FROM validated GROUP BY ALL")

DWELL_STATS_SQL = checksql.on_dwell(
        "SELECT day, guid, max(tos) AS maxTos, CAST(avg(tos) AS DOUBLE) AS avgTos, max(tor) AS maxTor, "
        "CAST(avg(tor) AS DOUBLE) AS avgTor FROM dwell WHERE domain LIKE 'shop.example' GROUP BY ALL"
    )

SCAN_PAGEVIEWS_SQL = "SELECT log_date AS day, guid, path, milis FROM pageviews WHERE domain LIKE 'shop.example'"

CLASSIFY_PAGES_SQL = checksql.on_events("SELECT day, guid, sec, tos, tor, path, code FROM site_events")

ENRICH_EVENTS_SQL = checksql.on_events(
        "SELECT day, guid, sec, code, code > 10000000 AS is_paid, CAST(code % 1000000 AS INTEGER) AS item_key, "
        "CAST(CASE WHEN code > 1000 AND code < 10000000 AND code % 1000000 <> 0 THEN code % 1000000 END AS INTEGER) "
        "AS view_item, CAST(CASE WHEN code > 1000 AND code <= 10000000 THEN (code - 1) // 1000000 END AS INTEGER) "
        "AS view_cat FROM site_events"
    )

PAGE_KIND_COUNTS_SQL = checksql.on_events(
        f"SELECT day, {_KIND} AS kind, count(*) AS events, count(DISTINCT guid) AS visitors FROM site_events "
        "GROUP BY ALL"
    )

STREAMING_PAGE_KIND_COUNTS_SQL = checksql.on_pageview_events(
        f"SELECT day, {_KIND} AS kind, count(*) AS views, count(DISTINCT guid) AS visitors FROM site_events "
        "GROUP BY ALL"
    )

VISITOR_FEATURES_SQL = checksql.on_features(f"SELECT {_FEATURES} FROM features")

DAILY_FEATURES_BACKFILL_SQL = checksql.on_features(f"SELECT {_FEATURES} FROM features")

UPSERT_DAY_FEATURES_SQL = checksql.on_features(f"SELECT {_FEATURES} FROM features")

STREAMING_VISITOR_FEATURES_SQL = checksql.on_features(f"SELECT {_FEATURES} FROM features")

MULTI_DAY_FEATURES_SQL = checksql.on_features(f"SELECT {_FEATURES} FROM features WHERE day IN {_DAYS_3}")

FILTER_BUYERS_SQL = checksql.on_features(f"SELECT {_FEATURES} FROM features WHERE label = 1.0")

VISITOR_ACTIVITY_SQL = checksql.on_features(
        "SELECT day, guid, countView, maxTos, avgTos, maxTor, avgTor FROM features"
    )

VISITOR_JOURNEY_SQL = checksql.on_features("SELECT day, guid, idList FROM features")

PURCHASED_ITEMS_SQL = checksql.on_features("SELECT day, guid, paidList FROM features")

PURCHASE_LABEL_SQL = checksql.on_features("SELECT day, guid, label FROM features")

CATEGORY_JOURNEY_SQL = checksql.on_features(
        "SELECT day, guid, COALESCE(list(vcat ORDER BY pos) FILTER (WHERE vcat IS NOT NULL), []) AS catList "
        "FROM ev GROUP BY ALL"
    )

ITEM_VIEWS_BEFORE_PURCHASE_SQL = checksql.on_features("SELECT day, guid, avgCountItemViewBeforePaid FROM features")

ITEM_VIEWS_TOTAL_SQL = checksql.on_features("SELECT day, guid, avgCountItemViewTotal FROM features")

CATEGORY_VIEWS_BEFORE_PURCHASE_SQL = checksql.on_features(
        "SELECT day, guid, avgCountCatViewBeforePaid FROM features"
    )

CATEGORY_VIEWS_TOTAL_SQL = checksql.on_features("SELECT day, guid, avgCountCatViewTotal FROM features")

VIEWS_SINCE_LAST_PURCHASE_SQL = checksql.on_features("SELECT day, guid, avgCountAllViewBeforePaid FROM features")

MAX_ITEM_VIEWS_SQL = checksql.on_features("SELECT day, guid, maxViewCount FROM features")

MAX_CATEGORY_VIEWS_SQL = checksql.on_features("SELECT day, guid, maxCatCnt FROM features")

BOUGHT_TOP_ITEM_SQL = checksql.on_features("SELECT day, guid, isMaxView FROM features")

BOUGHT_TOP_CATEGORY_SQL = checksql.on_features("SELECT day, guid, isMaxCat FROM features")

PURCHASE_CATEGORY_SQL = checksql.on_features(
        "SELECT day, guid, CAST(seq AS INTEGER) AS seq, CAST(item AS INTEGER) AS item, "
        "CAST(category AS INTEGER) AS category FROM per_purchase"
    )

PURCHASE_VIEW_COUNTS_SQL = checksql.on_features(
        "SELECT day, guid, CAST(seq AS INTEGER) AS seq, CAST(item AS INTEGER) AS item, "
        "CAST(category AS INTEGER) AS category, CAST(views_before AS INTEGER) AS viewsBefore, "
        "CAST(views_total AS INTEGER) AS viewsTotal, CAST(cat_before AS INTEGER) AS catViewsBefore, "
        "CAST(cat_total AS INTEGER) AS catViewsTotal, CAST(since AS INTEGER) AS allViewsBefore FROM per_purchase"
    )

PAGEVIEW_LABEL_PROFILE_SQL = checksql.on_pageview_features(
    "SELECT label, " + ", ".join(f"avg({c}) AS avg_{c}" for c in reports.PAGEVIEW_PROFILE_FEATURES) + " FROM features GROUP BY label"
)
PAGEVIEW_VISITOR_FEATURES_SQL = checksql.on_pageview_features(
        "SELECT day, guid, countView, idList, paidList, label, avgCountItemViewBeforePaid, avgCountItemViewTotal, "
        "avgCountCatViewBeforePaid, avgCountCatViewTotal, maxViewCount, maxCatCnt, isMaxView, isMaxCat "
        "FROM features"
    )

LABEL_PROFILE_SQL = checksql.on_features(f"SELECT label, {_PROFILE} FROM features GROUP BY label")

LABEL_PROFILE_BY_DAY_SQL = checksql.on_features(f"SELECT day, label, {_PROFILE} FROM features GROUP BY day, label")

FREQUENCY_BY_LABEL_SQL = checksql.on_features(
        "SELECT label, CAST(countView AS BIGINT) AS value, count(guid) AS count FROM features GROUP BY ALL"
    )

FREQUENCY_SQL = checksql.on_features(
        "SELECT CAST(countView AS BIGINT) AS value, count(guid) AS count FROM features GROUP BY ALL"
    )

REPORT_HEAD_SQL = checksql.on_features(
        "SELECT label, CAST(countView AS BIGINT) AS value, count(guid) AS count FROM features GROUP BY ALL "
        "ORDER BY value, label LIMIT 200"
    )

HISTOGRAM_BY_LABEL_SQL = checksql.on_features(_HIST)

HISTOGRAM_SQL = checksql.on_features(
        _HIST.replace("SELECT f.label, ", "SELECT ").replace("GROUP BY ALL", "GROUP BY ALL")
    )

DAILY_FEATURE_DISTRIBUTIONS_SQL = checksql.on_features(_DISTRIBUTIONS)

EXPORT_REPORT_SQL = checksql.on_features(_DISTRIBUTIONS)

FAVOURITE_CROSSTAB_SQL = checksql.on_features(
        "SELECT isMaxCat, isMaxView, count(guid) AS visitors FROM features WHERE label = 1.0 GROUP BY ALL"
    )

DAILY_CONVERSION_SQL = checksql.on_features(
        "SELECT day, count(*) AS visitorDays, count(*) FILTER (WHERE label = 1.0) AS buyers, "
        "CAST(count(*) FILTER (WHERE label = 1.0) AS DOUBLE) / count(*) AS buyerShare FROM features GROUP BY day"
    )

TOP_PURCHASED_ITEMS_SQL = checksql.on_features(
        ", item_buys AS (SELECT day, CAST(item AS INTEGER) AS item, count(*) AS purchases, "
        "count(DISTINCT guid) AS buyers FROM buys GROUP BY ALL), "
        "ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY purchases DESC) AS INTEGER) AS rank "
        "FROM item_buys) SELECT day, item, purchases, buyers, rank FROM ranked WHERE rank <= 10"
    )

BUSIEST_VISITOR_SHARE_SQL = checksql.on_events(
        ", per_visitor AS (SELECT day, guid, count(*) AS n FROM site_events GROUP BY ALL) "
        "SELECT day, max(n) AS busiestEvents, sum(n)::BIGINT AS events, max(n) / sum(n) AS busiestShare "
        "FROM per_visitor GROUP BY day"
    )

LOG_COVERAGE_SQL = checksql.compose(
        ", dwell_keys AS (SELECT DISTINCT day, guid FROM site_events), "
        "view_keys AS (SELECT DISTINCT log_date AS day, guid FROM pageviews "
        "WHERE domain LIKE 'shop.example' AND guid IS NOT NULL) "
        "SELECT COALESCE(d.day, v.day) AS day, "
        "count(*) FILTER (WHERE v.guid IS NULL) AS dwellOnly, "
        "count(*) FILTER (WHERE d.guid IS NULL) AS pageviewOnly, "
        "count(*) FILTER (WHERE d.guid IS NOT NULL AND v.guid IS NOT NULL) AS both "
        "FROM dwell_keys d FULL OUTER JOIN view_keys v ON d.day = v.day AND d.guid = v.guid "
        "GROUP BY ALL",
        checksql.DWELL_ROWS,
        checksql.PAGE_CODES,
    )

CONFUSION_COUNTS_SQL = f"SELECT {_CELLS} FROM predictions"

PRECISION_RECALL_SQL = f"SELECT *, {_RATIOS} FROM (SELECT {_CELLS} FROM predictions)"

MODEL_CONFUSION_REPORT_SQL = f"SELECT *, {_RATIOS} FROM (SELECT model, {_CELLS} FROM predictions GROUP BY model)"

ASSEMBLE_FEATURES_SQL = checksql.on_features(
        "SELECT day, guid, label, ["
        + ", ".join(f"CAST({c} AS DOUBLE)" for c in models.MODEL_INPUTS)
        + "] AS features FROM features"
    )

INDEX_LABELS_SQL = checksql.on_features(
        ", lc AS (SELECT CAST(label AS VARCHAR) AS txt, count(*) AS n FROM features "
        "WHERE day BETWEEN '2026-03-02' AND '2026-03-11' GROUP BY ALL), "
        "li AS (SELECT txt, CAST(row_number() OVER (ORDER BY n DESC, txt) - 1 AS DOUBLE) AS idx FROM lc) "
        "SELECT f.day, f.guid, f.label, li.idx AS indexedLabel FROM features f "
        "JOIN li ON li.txt = CAST(f.label AS VARCHAR)"
    )

RESTORE_LABELS_SQL = checksql.on_features(
        ", lc AS (SELECT CAST(label AS VARCHAR) AS txt, count(*) AS n FROM features "
        "WHERE day BETWEEN '2026-03-02' AND '2026-03-11' GROUP BY ALL), "
        "li AS (SELECT txt, CAST(row_number() OVER (ORDER BY n DESC, txt) - 1 AS DOUBLE) AS idx FROM lc) "
        "SELECT f.day, f.guid, f.label, li.idx AS indexedLabel, f.label AS restoredLabel FROM features f "
        "JOIN li ON li.txt = CAST(f.label AS VARCHAR)"
    )

NAIVE_BAYES_SQL = checksql.on_features(
        _NAIVE_BAYES + "SELECT day, guid, label, predictedLabel FROM nb_pred WHERE day BETWEEN '2026-03-12' AND '2026-03-15'"
    )

SCORE_VISITORS_SQL = checksql.on_features(_NAIVE_BAYES + "SELECT day, guid, label, predictedLabel FROM nb_pred")

NEXT_DAY_PURCHASE_FORECAST_SQL = checksql.on_features(
    ", labelled AS (SELECT * EXCLUDE (label), CASE WHEN CAST(CAST(day AS DATE) + 1 AS VARCHAR) IN (SELECT day FROM features) THEN "
    "CAST((CAST(CAST(day AS DATE) + 1 AS VARCHAR), guid) IN (SELECT (day, guid) FROM features WHERE label = 1.0) AS INTEGER)::DOUBLE "
    "END AS label FROM features)"
    + _NAIVE_BAYES_OF.format(rows="labelled")
    + "SELECT day, guid, label AS nextLabel, score, predictedLabel FROM nb_pred WHERE day BETWEEN '2026-03-12' AND '2026-03-15'"
)

JOURNEY_TRANSITIONS_SQL = checksql.on_features(
    f", kinds AS (SELECT day, guid, pos, {_KIND} AS kind FROM ev), "
    "steps AS (SELECT day, guid, COALESCE(lag(kind) OVER (PARTITION BY day, guid ORDER BY pos), 'start') AS fromKind, "
    "kind AS toKind FROM kinds UNION ALL SELECT day, guid, arg_max(kind, pos), 'end' FROM kinds GROUP BY day, guid) "
    "SELECT v.label, s.fromKind, s.toKind, count(*) AS steps, count(DISTINCT (s.day, s.guid)) AS visitorDays "
    "FROM steps s JOIN visitor v USING (day, guid) GROUP BY ALL"
)

BOUGHT_AFTER_VIEWING_SQL = checksql.on_features(
    ", views AS (SELECT day, guid, pos, vitem AS viewed FROM ev WHERE vitem IS NOT NULL AND guid <> ''), "
    "pairs AS (SELECT DISTINCT v.day, v.guid, v.viewed, b.item AS bought FROM views v "
    "JOIN buys b ON v.day = b.day AND v.guid = b.guid AND v.pos < b.pos), "
    "viewers AS (SELECT viewed, count(DISTINCT (day, guid)) AS viewerDays FROM views GROUP BY viewed), "
    "counted AS (SELECT viewed, bought, count(*) AS buyerDays FROM pairs GROUP BY ALL), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY viewed ORDER BY buyerDays DESC, bought) AS rank FROM counted) "
    "SELECT viewed, bought, buyerDays, viewerDays, rank FROM ranked JOIN viewers USING (viewed) WHERE rank <= 10"
)

CAMPAIGN_ATTRIBUTION_SQL = checksql.on_pageview_events(
    ", path_codes AS (SELECT DISTINCT path, code FROM site_events), "
    "views AS (SELECT row_number() OVER () AS id, p.guid, COALESCE(p.milis, 0) AS t, utm_source, utm_medium, utm_campaign, c.code "
    "FROM pageviews p JOIN path_codes c ON p.path IS NOT DISTINCT FROM c.path WHERE p.domain LIKE 'shop.example' AND p.guid <> ''), "
    "credited AS (SELECT b.guid, m.utm_source, m.utm_medium, m.utm_campaign FROM views b LEFT JOIN views m "
    "ON m.guid = b.guid AND m.t <= b.t AND COALESCE(m.utm_source, m.utm_medium, m.utm_campaign) IS NOT NULL WHERE b.code > 10000000 "
    "QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY m.t DESC NULLS LAST, m.utm_source DESC NULLS LAST, "
    "m.utm_medium DESC NULLS LAST, m.utm_campaign DESC NULLS LAST) = 1), "
    "counted AS (SELECT utm_source, utm_medium, utm_campaign, guid, false AS bought FROM views "
    "UNION ALL SELECT utm_source, utm_medium, utm_campaign, guid, true FROM credited) "
    "SELECT utm_source, utm_medium, utm_campaign, count(*) FILTER (WHERE NOT bought) AS views, "
    "count(DISTINCT guid) FILTER (WHERE NOT bought) AS visitors, count(*) FILTER (WHERE bought) AS purchases, "
    "count(DISTINCT guid) FILTER (WHERE bought) AS buyers FROM counted GROUP BY ALL"
)

STREAMING_SESSIONS_SQL = checksql.on_pageview_events(
    ", path_codes AS (SELECT DISTINCT path, code FROM site_events), "
    f"views AS (SELECT guid, milis, code, {_KIND} AS kind FROM pageviews p JOIN path_codes c ON p.path IS NOT DISTINCT FROM c.path "
    "WHERE p.domain LIKE 'shop.example' AND p.guid <> '' AND p.milis IS NOT NULL), "
    "begun AS (SELECT *, COALESCE(milis - lag(milis) OVER w > 1800000, true) AS begins FROM views WINDOW w AS (PARTITION BY guid ORDER BY milis, code)), "
    "numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY guid ORDER BY milis, code ROWS UNBOUNDED PRECEDING) AS nr FROM begun) "
    "SELECT guid, min(milis) AS startMilis, max(milis) AS endMilis, count(*) AS views, count(*) FILTER (WHERE code > 10000000) AS purchases, "
    "arg_min(kind, (milis, code)) AS entryKind, arg_max(kind, (milis, code)) AS exitKind FROM numbered GROUP BY guid, nr"
)

TIME_TO_PURCHASE_SQL = checksql.on_pageview_events(
    ", path_codes AS (SELECT DISTINCT path, code FROM site_events), "
    "views AS (SELECT guid, milis, code FROM pageviews p JOIN path_codes c ON p.path IS NOT DISTINCT FROM c.path "
    "WHERE p.domain LIKE 'shop.example' AND p.guid <> '' AND p.milis IS NOT NULL), "
    "visitor AS (SELECT guid, min(milis) AS first, min(milis) FILTER (WHERE code > 10000000) AS bought FROM views GROUP BY guid), "
    "waits AS (SELECT (COALESCE(bought, (SELECT max(milis) FROM views)) - first) // 60000 AS minutes, bought FROM visitor), "
    "steps AS (SELECT minutes, count(bought) AS buyers, (SELECT count(*) FROM waits o WHERE o.minutes >= w.minutes) AS atRisk "
    "FROM waits w GROUP BY minutes HAVING count(bought) > 0) "
    "SELECT minutes, atRisk, buyers, product(1 - buyers / atRisk) OVER (ORDER BY minutes) AS notBought FROM steps"
)

PAGEVIEW_DWELL_SQL = checksql.on_dwell(
    ", views AS (SELECT row_number() OVER () AS id, log_date AS day, guid, path, milis FROM pageviews WHERE domain LIKE 'shop.example'), "
    "near AS (SELECT v.id, t.sec, t.tos, t.tor FROM views v JOIN timed t ON t.guid = v.guid AND t.path = v.path AND v.guid <> '' "
    "AND t.domain LIKE 'shop.example' AND t.sec <> 0 AND abs(t.sec - v.milis // 1000) <= 10 "
    "QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY abs(t.sec - v.milis // 1000), t.sec, t.tos, t.tor) = 1) "
    "SELECT day, guid, path, milis, sec AS dwellSec, tos, tor FROM views LEFT JOIN near USING (id)"
)

SEARCH_TERM_OUTCOMES_SQL = checksql.on_pageview_events(
    ", asked AS (SELECT day, guid, sec AS t, code, path, split_part(split_part(path, '?', 1), '/', 2) = 'tim-kiem.html' AS search, "
    "list_filter(string_split(substr(path, strpos(path, '?') + 1), '&'), lambda x: starts_with(x, 'q=') AND strpos(path, '?') > 0)[1] AS part "
    "FROM site_events WHERE guid <> ''), "
    "events AS (SELECT day, guid, t, code, CASE WHEN search THEN trim(regexp_replace(nfc_normalize(lower("
    "url_decode(replace(COALESCE(substr(part, 3), ''), '+', ' ')))), '\\s+', ' ', 'g')) END AS term FROM asked), "
    "marked AS (SELECT *, last_value(term IGNORE NULLS) OVER (PARTITION BY day, guid ORDER BY t, code, term "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM events), "
    "numbered AS (SELECT *, sum(CAST(term IS NOT NULL AND term IS DISTINCT FROM before AS INTEGER)) OVER "
    "(PARTITION BY day, guid ORDER BY t, code, term ROWS UNBOUNDED PRECEDING) AS nr FROM marked), "
    "searched AS (SELECT day, guid, nr, max(term) AS term, bool_or(code > 1000 AND code < 10000000 AND code % 1000000 <> 0) AS viewed, "
    "bool_or(code > 10000000) AS paid FROM numbered WHERE nr > 0 GROUP BY ALL) "
    "SELECT term, count(*) AS searches, count(DISTINCT guid) AS visitors, count(*) FILTER (WHERE viewed) AS withItemView, "
    "count(*) FILTER (WHERE paid) AS withPurchase FROM searched GROUP BY term"
)

CHECK_SQL = {
    "streaming_sessions": STREAMING_SESSIONS_SQL,
    "time_to_purchase": TIME_TO_PURCHASE_SQL,
    "pageview_dwell": PAGEVIEW_DWELL_SQL,
    "search_term_outcomes": SEARCH_TERM_OUTCOMES_SQL,
    "journey_transitions": JOURNEY_TRANSITIONS_SQL,
    "bought_after_viewing": BOUGHT_AFTER_VIEWING_SQL,
    "campaign_attribution": CAMPAIGN_ATTRIBUTION_SQL,
    "next_day_purchase_forecast": NEXT_DAY_PURCHASE_FORECAST_SQL,
    "scan_dwell_log": SCAN_DWELL_LOG_SQL,
    "scan_days": SCAN_DAYS_SQL,
    "filter_site": FILTER_SITE_SQL,
    "normalize_event_time": NORMALIZE_EVENT_TIME_SQL,
    "dwell_log_validation": DWELL_LOG_VALIDATION_SQL,
    "dwell_stats": DWELL_STATS_SQL,
    "scan_pageviews": SCAN_PAGEVIEWS_SQL,
    "classify_pages": CLASSIFY_PAGES_SQL,
    "enrich_events": ENRICH_EVENTS_SQL,
    "page_kind_counts": PAGE_KIND_COUNTS_SQL,
    "streaming_page_kind_counts": STREAMING_PAGE_KIND_COUNTS_SQL,
    "visitor_features": VISITOR_FEATURES_SQL,
    "daily_features_backfill": DAILY_FEATURES_BACKFILL_SQL,
    "upsert_day_features": UPSERT_DAY_FEATURES_SQL,
    "streaming_visitor_features": STREAMING_VISITOR_FEATURES_SQL,
    "multi_day_features": MULTI_DAY_FEATURES_SQL,
    "filter_buyers": FILTER_BUYERS_SQL,
    "visitor_activity": VISITOR_ACTIVITY_SQL,
    "visitor_journey": VISITOR_JOURNEY_SQL,
    "purchased_items": PURCHASED_ITEMS_SQL,
    "purchase_label": PURCHASE_LABEL_SQL,
    "category_journey": CATEGORY_JOURNEY_SQL,
    "item_views_before_purchase": ITEM_VIEWS_BEFORE_PURCHASE_SQL,
    "item_views_total": ITEM_VIEWS_TOTAL_SQL,
    "category_views_before_purchase": CATEGORY_VIEWS_BEFORE_PURCHASE_SQL,
    "category_views_total": CATEGORY_VIEWS_TOTAL_SQL,
    "views_since_last_purchase": VIEWS_SINCE_LAST_PURCHASE_SQL,
    "max_item_views": MAX_ITEM_VIEWS_SQL,
    "max_category_views": MAX_CATEGORY_VIEWS_SQL,
    "bought_top_item": BOUGHT_TOP_ITEM_SQL,
    "bought_top_category": BOUGHT_TOP_CATEGORY_SQL,
    "purchase_category": PURCHASE_CATEGORY_SQL,
    "purchase_view_counts": PURCHASE_VIEW_COUNTS_SQL,
    "pageview_label_profile": PAGEVIEW_LABEL_PROFILE_SQL,
    "pageview_visitor_features": PAGEVIEW_VISITOR_FEATURES_SQL,
    "label_profile": LABEL_PROFILE_SQL,
    "label_profile_by_day": LABEL_PROFILE_BY_DAY_SQL,
    "frequency_by_label": FREQUENCY_BY_LABEL_SQL,
    "frequency": FREQUENCY_SQL,
    "report_head": REPORT_HEAD_SQL,
    "histogram_by_label": HISTOGRAM_BY_LABEL_SQL,
    "histogram": HISTOGRAM_SQL,
    "daily_feature_distributions": DAILY_FEATURE_DISTRIBUTIONS_SQL,
    "export_report": EXPORT_REPORT_SQL,
    "favourite_crosstab": FAVOURITE_CROSSTAB_SQL,
    "daily_conversion": DAILY_CONVERSION_SQL,
    "top_purchased_items": TOP_PURCHASED_ITEMS_SQL,
    "busiest_visitor_share": BUSIEST_VISITOR_SHARE_SQL,
    "log_coverage": LOG_COVERAGE_SQL,
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "precision_recall": PRECISION_RECALL_SQL,
    "model_confusion_report": MODEL_CONFUSION_REPORT_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "index_labels": INDEX_LABELS_SQL,
    "restore_labels": RESTORE_LABELS_SQL,
    "naive_bayes": NAIVE_BAYES_SQL,
    "score_visitors": SCORE_VISITORS_SQL,
}
