"""Strict parsing, tables stored as folders, large samples, retention and purchase funnel, on hand-written rows."""

import datetime as dt

import pytest

from clickpath.operators import normalize, sampling, sessions
from clickpath.plans import reports
from tests.builders import raw_actions, session_rows
from tests.conftest import data_dir


def typed(spark, rows):
    return normalize.normalize_actions(raw_actions(spark, rows))


def test_line_breaks_after_times_and_items_are_not_accepted(spark):
    rows = [
        {"session_id": "a", "action_time": "2026-11-05 10:00:00\n", "date": "2026-11-05"},
        {"session_id": "b", "action_time": "2026-11-05 10:00:00", "order_category_ids": "5\u0085,6"},
    ]
    kept = typed(spark, rows).collect()
    assert [(r.session_id, r.order_category_ids) for r in kept] == [("b", [6])]
    assert normalize.action_log_rejects(raw_actions(spark, rows)).count() == 1


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path):
    given = spark.read.parquet(f"{data_dir('sf0.001')}/user_visit_action.parquet")
    given.repartition(3).write.parquet(f"{tmp_path}/user_visit_action.parquet")
    from_file, from_folder = (sorted(map(tuple, reports.streaming_page_split_counts(spark, root).collect())) for root in (data_dir("sf0.001"), str(tmp_path)))
    assert from_file == from_folder
    assert sum(row[-1] for row in from_folder) > 0


def test_a_sample_of_more_than_a_hundred_sessions_from_one_hour(spark):
    rows = [r for i in range(300) for r in session_rows(f"s{i:03d}", seconds=[0])]
    summary = sessions.session_profiles(typed(spark, rows))
    quotas = sampling.hourly_sample_quota(sampling.sessions_per_hour(summary), 250)
    assert sampling.stratified_session_sample(summary, quotas).count() == 250
