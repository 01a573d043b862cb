"""Streaming jobs: files arrive in steps, the query restarts from its checkpoint
between steps, and the final tables equal the batch operators over all rows."""

import tempfile

import pytest

from clickpath.llm.membership import probably_within
from tests.builders import raw_actions

STEPS = [
    [  # first arrival
        {"session_id": "a", "page_id": 1, "action_time": "2026-11-05 10:00:00", "click_category_id": 4},
        {"session_id": "a", "page_id": 3, "action_time": "2026-11-05 10:00:20", "order_category_ids": "4,5"},
        {"session_id": "b", "page_id": 2, "action_time": "2026-11-05 10:00:00", "user_id": 9},
        {"session_id": "", "page_id": 2, "action_time": "2026-11-05 10:00:00"},
    ],
    [  # a late row between a's two actions, a repeat, and junk
        {"session_id": "a", "page_id": 2, "action_time": "2026-11-05 10:00:10", "pay_category_ids": "4"},
        {"session_id": "b", "page_id": 3, "action_time": "2026-11-05 10:00:30", "user_id": 9},
        {"session_id": "b", "page_id": 3, "action_time": "2026-11-05 10:00:30", "user_id": 9},
        {"session_id": "c", "page_id": 1, "action_time": "N/A"},
    ],
    [  # a row of a later day for an old session
        {"session_id": "a", "page_id": 4, "action_time": "2026-11-06 00:00:05", "date": "2026-11-06", "user_id": 3},
    ],
    [  # days arriving out of order around untouched days, and a repeated row
        {"session_id": "d", "page_id": 1, "action_time": "2026-11-01 09:00:00"},
        {"session_id": "d", "page_id": 2, "action_time": "2026-11-03 09:00:00"},
        {"session_id": "d", "page_id": 2, "action_time": "2026-11-03 09:00:00"},
        {"session_id": "d", "page_id": 3, "action_time": "2026-11-05 09:00:00"},
    ],
    [  # fills days 2 and 4 of session d; day 3 (untouched) lies between them
        {"session_id": "d", "page_id": 4, "action_time": "2026-11-02 09:00:00"},
        {"session_id": "d", "page_id": 1, "action_time": "2026-11-04 09:00:00"},
        {"session_id": "d", "page_id": 2, "action_time": "2026-11-04 09:00:01"},
    ],
    [  # a row before everything of session a, and one that ties an earlier row
        {"session_id": "a", "page_id": 1, "action_time": "2026-11-04 23:00:00"},
        {"session_id": "a", "page_id": 2, "action_time": "2026-11-05 10:00:10"},
    ],
]
FLOW = [1, 2, 3, 4]


def test_stored_rows_of_other_sessions_are_left_out_before_any_shuffle(spark):
    stored = spark.range(20_000).selectExpr("concat('session ', id) as session_id", "id")
    touched = stored.where("id < 50").select("session_id")
    kept = probably_within(stored, touched, "session_id")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # that of the listed sessions
    found = {row["id"] for row in kept.collect()}
    assert found >= set(range(50)) and len(found) < 100
    assert kept.columns == stored.columns and probably_within(stored, touched.limit(0), "session_id").isEmpty()
