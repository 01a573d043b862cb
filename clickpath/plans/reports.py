"""Standing reports over a data folder: each takes ``(spark, root)``, returns a DataFrame.

``root`` is a folder holding ``user_visit_action``, ``user_info``, ``product_info`` and
``task`` as Parquet. The reports fix the analysis window and the request parameters
of the November 2026 reporting month; every other function of the library takes
them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

import uuid

from clickpath.operators import categories, journeys, normalize, pages, paths, products, sampling, sessions, stats, traffic
from clickpath.operators.sessions import CohortFilter
from clickpath.plans import ingest, jobs, sinks, warehouse
from clickpath.plans.tasks import decode_task_params as _decode
from clickpath.plans.tasks import load_task, task_id_by_name
from clickpath.session import fresh_folder
from clickpath.sources import jdbc, tables
from clickpath.streaming import jobs as streaming
from clickpath.streaming.source import read_action_stream

# The reporting month, by log date (inclusive).
MONTH = (dt.date(2026, 11, 1), dt.date(2026, 11, 30))
# The two-day window of the sampling request (inclusive).
TWO_DAYS = (dt.date(2026, 11, 2), dt.date(2026, 11, 3))
# The standard cohort: users aged 10 to 50.
AGED_10_TO_50 = CohortFilter(start_age=10, end_age=50)
# Single-filter parameters of the month's filter reports.
PROFESSIONALS = ("engineer", "teacher", "designer")
CITIES = ("Anou", "Ninganmei", "Jinkaida")
SEX = "female"
KEYWORDS = ("sushi", "堡火电", "coffee")
CATEGORY_IDS = tuple(range(1, 11))
# The request whose dates the product report covers.
PRODUCT_TASK = "month products"
# Files of the action log that a stream takes up at once.
FILES_PER_BATCH = 32
# The first day of the month's second half.
MID_MONTH = dt.date(2026, 11, 16)
# The target page flow of the checkout report.
CHECKOUT_FLOW = (1, 2, 3, 4, 5)
# The task whose parameters the combined-filter report applies.
ALL_FILTERS_TASK = "all filters"


# --- shared building blocks -----------------------------------------------------------


def actions_between(spark: SparkSession, root: str, window, observation: Observation | None = None) -> DataFrame:
    """Usable typed actions whose log date lies in ``window`` (pushed into the scan)."""
    raw = tables.scan_actions_by_date(tables.read_raw_actions(spark, root), *window)
    return normalize.normalize_actions(raw, observation)


def sessions_with_users_between(spark: SparkSession, root: str, window) -> DataFrame:
    profiles = sessions.session_profiles(actions_between(spark, root, window))
    return sessions.sessions_with_users(profiles, tables.read_users(spark, root))


def cohort_between(spark: SparkSession, root: str, window, cohort: CohortFilter = AGED_10_TO_50) -> DataFrame:
    return sessions.filter_sessions(sessions_with_users_between(spark, root, window), cohort)


def cohort_actions_between(spark: SparkSession, root: str, window, cohort: CohortFilter = AGED_10_TO_50) -> DataFrame:
    return sessions.cohort_actions(actions_between(spark, root, window), cohort_between(spark, root, window, cohort))


def _month_cohort_actions(spark: SparkSession, root: str) -> DataFrame:
    return cohort_actions_between(spark, root, MONTH)


def _month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counted per session before the cohort is joined, so a crawler session arrives there as one row per category."""
    mentions = categories.session_category_mentions(actions_between(spark, root, MONTH))
    return categories.category_totals(sessions.of_cohort(mentions, cohort_between(spark, root, MONTH)))


def _month_top(spark: SparkSession, root: str) -> DataFrame:
    return categories.top_categories(_month_counts(spark, root))


def _month_top_clicks(spark: SparkSession, root: str) -> DataFrame:
    clicks = session_category_clicks(spark, root)
    return categories.top_category_session_clicks(clicks, _month_top(spark, root))


def _two_day_sample(spark: SparkSession, root: str) -> DataFrame:
    cohort = cohort_between(spark, root, TWO_DAYS)
    quotas = sampling.hourly_sample_quota(sampling.sessions_per_hour(cohort))
    return sampling.stratified_session_sample(cohort, quotas)


def _month_transitions(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_transitions(actions_between(spark, root, MONTH))


def _checkout_split_counts(spark: SparkSession, root: str) -> DataFrame:
    pairs = pages.flow_pairs(spark, CHECKOUT_FLOW)
    return pages.page_split_counts(pages.page_flow_matches(_month_transitions(spark, root), pairs), pairs)


# --- sources and normalising ----------------------------------------------------------


def scan_actions_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Raw action rows logged on 2026-11-02 or 2026-11-03, unchanged."""
    return tables.scan_actions_by_date(tables.read_raw_actions(spark, root), *TWO_DAYS)


def scan_users(spark: SparkSession, root: str) -> DataFrame:
    """The analysed user attributes."""
    return tables.scan_users(tables.read_users(spark, root))


def scan_catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """The action log read through its catalog name ``user_visit_action``."""
    tables.register_tables(spark, root, [tables.ACTION_TABLE])
    return tables.scan_catalog_table(spark, tables.ACTION_TABLE)


DROPPED_ROWS_METRIC = "normalize_actions"


def normalize_actions(spark: SparkSession, root: str) -> DataFrame:
    """The whole action log as typed actions; the dropped-row count is published to
    Spark's listeners as the observed metric ``normalize_actions``."""
    return normalize.normalize_actions(tables.read_raw_actions(spark, root), DROPPED_ROWS_METRIC)


def action_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows that cannot be used, with the reason."""
    return normalize.action_log_rejects(tables.read_raw_actions(spark, root))


def decode_task_params(spark: SparkSession, root: str) -> DataFrame:
    """Every request with its decoded parameters."""
    return _decode(tables.read_tasks(spark, root))


# --- sessions and cohorts -------------------------------------------------------------


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_summary(actions_between(spark, root, MONTH))


def session_interest_sets(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_interest_sets(actions_between(spark, root, MONTH))


def sessions_with_users(spark: SparkSession, root: str) -> DataFrame:
    return sessions_with_users_between(spark, root, MONTH)


def filter_age_range(spark: SparkSession, root: str) -> DataFrame:
    return sessions.filter_age_range(sessions_with_users(spark, root), 10, 50)


def filter_professionals(spark: SparkSession, root: str) -> DataFrame:
    return sessions.filter_professionals(sessions_with_users(spark, root), PROFESSIONALS)


def filter_cities(spark: SparkSession, root: str) -> DataFrame:
    return sessions.filter_cities(sessions_with_users(spark, root), CITIES)


def filter_sex(spark: SparkSession, root: str) -> DataFrame:
    return sessions.filter_sex(sessions_with_users(spark, root), SEX)


def filter_keywords(spark: SparkSession, root: str) -> DataFrame:
    return sessions.filter_keywords(sessions_with_users(spark, root), KEYWORDS)


def filter_click_categories(spark: SparkSession, root: str) -> DataFrame:
    return sessions.filter_click_categories(sessions_with_users(spark, root), CATEGORY_IDS)


def filter_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The cohort of the request named 'all filters', every supplied condition applied."""

    tasks = tables.read_tasks(spark, root)
    params = load_task(tasks, task_id_by_name(tasks, ALL_FILTERS_TASK))
    window = (params.start_date, params.end_date)
    return cohort_between(spark, root, window, params.cohort)


def cohort_actions(spark: SparkSession, root: str) -> DataFrame:
    return _month_cohort_actions(spark, root)


# --- statistics -----------------------------------------------------------------------


def visit_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.visit_length_histogram(cohort_between(spark, root, MONTH))


def step_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    return stats.step_length_histogram(cohort_between(spark, root, MONTH))


def session_aggr_stat(spark: SparkSession, root: str) -> DataFrame:
    return stats.session_aggr_stat(cohort_between(spark, root, MONTH))


# --- categories -----------------------------------------------------------------------


def category_events(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_events(_month_cohort_actions(spark, root))


def category_click_counts(spark: SparkSession, root: str) -> DataFrame:
    return _month_counts(spark, root).where("click_count > 0").select("category_id", "click_count")


def category_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return _month_counts(spark, root).where("order_count > 0").select("category_id", "order_count")


def category_pay_counts(spark: SparkSession, root: str) -> DataFrame:
    return _month_counts(spark, root).where("pay_count > 0").select("category_id", "pay_count")


def visited_categories(spark: SparkSession, root: str) -> DataFrame:
    return _month_counts(spark, root).select("category_id")


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return _month_counts(spark, root)


def category_ranking(spark: SparkSession, root: str) -> DataFrame:
    return categories.category_ranking(_month_counts(spark, root))


def top10_categories(spark: SparkSession, root: str) -> DataFrame:
    return _month_top(spark, root)


def session_category_clicks(spark: SparkSession, root: str) -> DataFrame:
    clicks = categories.session_category_clicks(actions_between(spark, root, MONTH))
    return sessions.of_cohort(clicks, cohort_between(spark, root, MONTH)).select("category_id", "session_id", "click_count")


def top_category_session_clicks(spark: SparkSession, root: str) -> DataFrame:
    return _month_top_clicks(spark, root)


def top_sessions_per_category(spark: SparkSession, root: str) -> DataFrame:
    return categories.top_sessions_per_category(_month_top_clicks(spark, root))


def top_session_details(spark: SparkSession, root: str) -> DataFrame:
    """Every month action of the sessions leading any top category, each row once."""
    leaders = categories.top_sessions_per_category(_month_top_clicks(spark, root))
    return sessions.actions_of_chosen_sessions(actions_between(spark, root, MONTH), leaders)


# --- sampling -------------------------------------------------------------------------


def sessions_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return sampling.sessions_per_hour(cohort_between(spark, root, TWO_DAYS))


def hourly_sample_quota(spark: SparkSession, root: str) -> DataFrame:
    return sampling.hourly_sample_quota(sessions_per_hour(spark, root))


def stratified_session_sample(spark: SparkSession, root: str) -> DataFrame:
    return _two_day_sample(spark, root)


def sampled_session_details(spark: SparkSession, root: str) -> DataFrame:
    """Every two-day action of the sampled sessions."""
    sample = _two_day_sample(spark, root).select("session_id")
    return sessions.actions_of_chosen_sessions(actions_between(spark, root, TWO_DAYS), sample)


# --- page flow ------------------------------------------------------------------------


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return _month_transitions(spark, root)


def page_flow_matches(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_flow_matches(_month_transitions(spark, root), pages.flow_pairs(spark, CHECKOUT_FLOW))


def page_split_counts(spark: SparkSession, root: str) -> DataFrame:
    return _checkout_split_counts(spark, root)


def page_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_action_counts(actions_between(spark, root, MONTH))


def page_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_flow_rates(actions_between(spark, root, MONTH), pages.flow_pairs(spark, CHECKOUT_FLOW))


# --- jobs, sinks and connectors -------------------------------------------------------

# Requests named in the task table that the job reports run.
MONTH_COHORT_TASK = "month cohort aged 10-50"
TWO_DAY_SAMPLE_TASK = "two-day sample aged 10-50"
CHECKOUT_FLOW_TASK = "checkout flow"


def _session_analysis(spark: SparkSession, root: str, task_name: str, output_root: str | None = None):

    task_table = tables.read_tasks(spark, root)
    return jobs.SessionAnalysis(
        spark,
        tables.read_raw_actions(spark, root),
        tables.read_users(spark, root),
        task_table,
        task_id_by_name(task_table, task_name),
        output_root or fresh_folder(spark, "results"),
    )


def session_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    """The two-day sampling request run end to end: row counts of its five tables."""
    return _session_analysis(spark, root, TWO_DAY_SAMPLE_TASK).run()


def sink_session_aggr_stat(spark: SparkSession, root: str) -> DataFrame:
    return _session_analysis(spark, root, MONTH_COHORT_TASK).write_session_aggr_stat()


def sink_session_random_extract(spark: SparkSession, root: str) -> DataFrame:
    return _session_analysis(spark, root, TWO_DAY_SAMPLE_TASK).write_session_random_extract()


def sink_session_detail(spark: SparkSession, root: str) -> DataFrame:
    return _session_analysis(spark, root, TWO_DAY_SAMPLE_TASK).write_session_detail()


def sink_top10_category(spark: SparkSession, root: str) -> DataFrame:
    return _session_analysis(spark, root, MONTH_COHORT_TASK).write_top10_category()


def sink_top10_category_session(spark: SparkSession, root: str) -> DataFrame:
    return _session_analysis(spark, root, MONTH_COHORT_TASK).write_top10_category_session()


def page_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """The checkout-flow request run end to end: its conversion rows as written."""

    task_table = tables.read_tasks(spark, root)
    task_id = task_id_by_name(task_table, CHECKOUT_FLOW_TASK)
    return jobs.run_page_flow(spark, tables.read_raw_actions(spark, root), task_table, task_id,
                         fresh_folder(spark, "results"))


def session_analysis_all_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Every session request of the task table run; invalid ones rejected."""

    return jobs.run_all_session_tasks(spark, tables.read_raw_actions(spark, root), tables.read_users(spark, root),
                                 tables.read_tasks(spark, root), fresh_folder(spark, "results"))


def page_flow_all_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Every valid page-flow request of the task table run; their rows together."""

    return jobs.run_all_page_tasks(spark, tables.read_raw_actions(spark, root), tables.read_tasks(spark, root),
                              fresh_folder(spark, "results"))


def warehouse_request_run(spark: SparkSession, root: str) -> DataFrame:
    """The log loaded into the catalog, then every request of every type run on catalog tables."""
    tables.register_tables(spark, root)
    folder = fresh_folder(spark, "warehouse")
    run = uuid.uuid4().hex
    catalog = warehouse.Catalog(actions=f"actions_{run}", quarantine=f"actions_quarantine_{run}")
    warehouse.load_actions(spark, catalog, folder)
    return warehouse.run_requests(spark, catalog, f"{folder}/results")


def ingest_action_log(spark: SparkSession, root: str) -> DataFrame:
    """The action log loaded into a date-partitioned table, read back."""

    target = fresh_folder(spark, "actions")
    ingest.ingest_action_log(tables.read_raw_actions(spark, root), f"{target}/actions", f"{target}/quarantine")
    return ingest.read_action_table(spark, f"{target}/actions")


def _derby_url(label: str) -> str:
    """An in-process database for the connector reports (visible in local mode only)."""

    return f"jdbc:derby:memory:{label}_{uuid.uuid4().hex};create=true"


_DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def jdbc_append(spark: SparkSession, root: str) -> DataFrame:
    """The product table appended to an empty database table, read back."""

    url = _derby_url("products")
    sinks.jdbc_append(tables.read_products(spark, root), url, "product_info", _DERBY)
    return jdbc.read_jdbc_table(spark, url, "product_info", _DERBY).select("product_id", "product_name", "extend_info")


def jdbc_read_task(spark: SparkSession, root: str) -> DataFrame:
    """The checkout-flow request fetched by id from a database copy of the task table."""

    task_table = tables.read_tasks(spark, root)
    url = _derby_url("tasks")
    sinks.jdbc_append(task_table, url, "task", _DERBY)
    return jdbc.jdbc_read_task(spark, url, task_id_by_name(task_table, CHECKOUT_FLOW_TASK), _DERBY)


# --- streaming ------------------------------------------------------------------------


def _stream_folder(spark: SparkSession, root: str, label: str):

    folder = fresh_folder(spark, label)
    stream = read_action_stream(spark, f"{root}/{{{tables.ACTION_TABLE}.parquet}}", FILES_PER_BATCH)
    return folder, stream


def streaming_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running category counts once the whole action log has streamed in."""

    folder, stream = _stream_folder(spark, root, "stream-categories")
    streaming.run_to_end(streaming.start_category_counts(stream, f"{folder}/result", f"{folder}/checkpoint",
                                                         available_now=True))
    return streaming.read_category_counts(spark, f"{folder}/result")


def streaming_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Session summaries once the whole action log has streamed in."""

    folder, stream = _stream_folder(spark, root, "stream-sessions")
    streaming.run_to_end(streaming.start_session_summaries(stream, f"{folder}/changelog", f"{folder}/checkpoint",
                                                           available_now=True))
    return streaming.read_session_summaries(spark, f"{folder}/changelog")


def streaming_page_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Checkout-flow match counts once the whole action log has streamed in."""

    folder, stream = _stream_folder(spark, root, "stream-pages")
    streaming.run_to_end(streaming.start_page_split_counts(stream, CHECKOUT_FLOW, f"{folder}/state",
                                                           f"{folder}/checkpoint", available_now=True))
    return streaming.read_page_split_counts(spark, CHECKOUT_FLOW, f"{folder}/state")


def streaming_unpaid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Ordered products not paid for within half an hour, once the whole action log has streamed in."""

    folder, stream = _stream_folder(spark, root, "stream-unpaid")
    streaming.run_to_end(streaming.start_unpaid_orders(stream, f"{folder}/state", f"{folder}/checkpoint", available_now=True))
    return streaming.read_unpaid_orders(spark, f"{folder}/state")


def streaming_ingest_action_log(spark: SparkSession, root: str) -> DataFrame:
    """The canonical action table once the whole action log has streamed in."""

    folder, stream = _stream_folder(spark, root, "stream-ingest")
    streaming.run_to_end(streaming.start_action_ingest(stream, f"{folder}/actions", f"{folder}/quarantine",
                                                       f"{folder}/checkpoint", available_now=True))
    return streaming.read_ingested_actions(spark, f"{folder}/actions")


# --- products -------------------------------------------------------------------------


def product_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    """The three most clicked products of each city over the reporting month.

    The month comes from a request of the product task table;
    :func:`clickpath.plans.jobs.run_product_analysis` writes any request's result.
    """

    requests = tables.read_tasks(spark, root, tables.PRODUCT_TASK_TABLE)
    params = load_task(requests, task_id_by_name(requests, PRODUCT_TASK), "product")
    clicks = products.city_product_clicks(actions_between(spark, root, (params.start_date, params.end_date)))
    return products.top_products_per_city(clicks, tables.read_products(spark, root))


# --- journeys -------------------------------------------------------------------------


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users come back on each later day, over the whole log."""
    return journeys.user_retention(normalize.normalize_actions(tables.read_raw_actions(spark, root)))


def category_purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that clicked, then ordered, then paid for each category, over the whole log."""
    return journeys.category_purchase_funnel(normalize.normalize_actions(tables.read_raw_actions(spark, root)))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products paid for in the same session, over the whole log."""
    return journeys.products_bought_together(normalize.normalize_actions(tables.read_raw_actions(spark, root)))


def search_keyword_report(spark: SparkSession, root: str) -> DataFrame:
    """Searches of each keyword and what their sessions did next, over the whole log."""
    return journeys.search_keyword_report(normalize.normalize_actions(tables.read_raw_actions(spark, root)))


def search_payment_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Payments of each category by the keyword of the user's last search before them, over the whole log."""
    return journeys.search_payment_attribution(normalize.normalize_actions(tables.read_raw_actions(spark, root)))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each buyer, by what buyers of the same products also bought, over the whole log."""
    return journeys.product_recommendations(normalize.normalize_actions(tables.read_raw_actions(spark, root)))


# --- paths ----------------------------------------------------------------------------


def ordered_page_funnel(spark: SparkSession, root: str) -> DataFrame:
    """For every readable page-flow request, how many sessions walk its pages in order within half an hour."""
    requests = _decode(tables.read_tasks(spark, root)).where("valid and task_type = 'page'")
    return paths.ordered_page_funnel(normalize.normalize_actions(tables.read_raw_actions(spark, root)), requests)


def frequent_page_paths(spark: SparkSession, root: str) -> DataFrame:
    """Page paths of any length that at least one session in a hundred takes, over the whole log."""
    return paths.frequent_page_paths(normalize.normalize_actions(tables.read_raw_actions(spark, root)))


def page_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much each page matters to the ways that visitors take through the site, over the whole log."""
    return pages.page_importance(pages.page_transitions(normalize.normalize_actions(tables.read_raw_actions(spark, root))))


# --- traffic --------------------------------------------------------------------------


def user_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every user's visits, split at pauses of more than half an hour, over the whole log."""
    return traffic.user_visits(normalize.normalize_actions(tables.read_raw_actions(spark, root)))


def open_sessions(spark: SparkSession, root: str) -> DataFrame:
    """How many sessions are open in each minute of the whole log."""
    return traffic.open_sessions(sessions.session_profiles(normalize.normalize_actions(tables.read_raw_actions(spark, root))))


def returning_visitors(spark: SparkSession, root: str) -> DataFrame:
    """For each category, about how many users clicked it in either half of the month and in both."""
    sketches = traffic.visitor_sketches(normalize.normalize_actions(tables.read_raw_actions(spark, root)))
    return traffic.returning_visitors(sketches, MID_MONTH)


def visit_length_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """How long the sessions of each week last, from mergeable daily sketches of the whole log."""
    profiles = sessions.session_profiles(normalize.normalize_actions(tables.read_raw_actions(spark, root)))
    return traffic.visit_length_percentiles(traffic.visit_length_sketches(profiles))
