"""Plan shape checks and invariants of the standing reports on real tables."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from clickpath.operators import sampling
from clickpath.plans import reports
from tests.conftest import data_dir

ROOT_SCALE = "sf0.01"
PLAN_REPORTS = [
    "session_aggr_stat", "category_counts", "top_sessions_per_category", "stratified_session_sample",
    "page_conversion_rates", "sampled_session_details", "filter_sessions", "top_session_details",
]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", PLAN_REPORTS)
def test_plans_push_dates_and_avoid_python_and_cartesian_products(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_dir(ROOT_SCALE)))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in text
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_user_filters_reach_the_user_scan(spark):
    text = plan_text(reports.filter_age_range(spark, data_dir(ROOT_SCALE)))
    assert "GreaterThanOrEqual(age,10)" in text and "LessThanOrEqual(age,50)" in text


def test_top_k_keeps_k_rows_per_group_before_the_shuffle(spark):
    for name in ("top_sessions_per_category", "stratified_session_sample"):
        assert "WindowGroupLimit" in plan_text(getattr(reports, name)(spark, data_dir(ROOT_SCALE)))


def test_bucket_counts_add_up_to_the_cohort(spark):
    root = data_dir(ROOT_SCALE)
    cohort = reports.cohort_between(spark, root, reports.MONTH)
    total = cohort.count()
    steps = sum(r["session_count"] for r in reports.step_length_histogram(spark, root).collect())
    visits = sum(r["session_count"] for r in reports.visit_length_histogram(spark, root).collect())
    zero = cohort.where(F.col("visit_length") == 0).count()
    assert steps == total
    assert visits + zero == total


def test_each_stratum_yields_its_quota(spark):
    root = data_dir(ROOT_SCALE)
    quotas = {(r["start_date"], r["start_hour"]): r["quota"] for r in reports.hourly_sample_quota(spark, root).collect()}
    sample = reports.stratified_session_sample(spark, root)
    drawn = {(r["start_date"], r["start_hour"]): r["n"] for r in sample.groupBy("start_date", "start_hour").agg(F.count("*").alias("n")).collect()}
    assert {k: v for k, v in quotas.items() if v} == drawn
    assert sum(quotas.values()) <= 100


def test_rows_of_normalize_and_rejects_add_up(spark):
    root = data_dir("odd")
    raw = reports.scan_catalog_table(spark, root).count()
    assert reports.normalize_actions(spark, root).count() + reports.action_log_rejects(spark, root).count() == raw


def test_sample_is_repeatable_and_seed_dependent(spark):
    cohort = reports.cohort_between(spark, data_dir(ROOT_SCALE), reports.TWO_DAYS)
    quotas = sampling.hourly_sample_quota(sampling.sessions_per_hour(cohort))

    def draw(seed):
        return sorted(r["session_id"] for r in sampling.stratified_session_sample(cohort, quotas, seed).collect())

    assert draw(42) == draw(42)
    assert draw(42) != draw(7)


def test_detail_rows_filter_the_log_with_a_broadcast(spark):
    for name in ("sampled_session_details", "top_session_details"):
        text = plan_text(getattr(reports, name)(spark, data_dir(ROOT_SCALE)))
        assert "BroadcastHashJoin LeftSemi" in text


def test_mentions_pre_aggregate_equals_direct_counts(spark):
    from clickpath.operators import categories
    from tests.compare import spark_rows

    actions = reports.cohort_actions(spark, data_dir("odd"))
    mentions = categories.session_category_mentions(actions)
    assert spark_rows(categories.category_totals(mentions)) == spark_rows(categories.category_counts(actions))
    assert spark_rows(categories.session_clicks(mentions)) == spark_rows(categories.session_category_clicks(actions))
