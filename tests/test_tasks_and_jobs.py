"""Request decoding, the end-to-end jobs, result tables, ingest and JDBC."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from clickpath.plans import jobs
from clickpath.plans.ingest import ingest_action_log, read_action_table, read_quarantine
from tests.builders import raw_actions, session_rows, tasks, users

PARAMS = [
    (1, "month", "session", '{"startDate": ["2026-11-01"], "endDate": ["2026-11-30"], "startAge": ["10"], "endAge": ["50"]}'),
    (2, "empty", "session", '{"startDate": ["2026-11-01"], "professionals": [], "sex": [""], "keywords": []}'),
    (3, "extra", "session", '{"startDate": ["2026-11-03", "2026-11-20"], "endAge": [null], "cities": ["A,,B "]}'),
    (4, "broken", "session", '{"startDate": ["2026-11-01"], "endAge": '),
    (5, "array", "page", '["1,2,3"]'),
    (6, "none", "session", None),
    (7, "flow", "page", '{"targetPageFlow": [" 1, 2,x,2 ,3"], "categoryIds": ["1,1,junk"], "startAge": ["ten"]}'),
    (8, "nobody", "session", '{"sex": ["nobody"]}'),
]


def _log(spark):
    rows = (session_rows("s1", seconds=[0, 10, 20], user_id=1, click_category_id=5, start="2026-11-02 10:00:00")
            + session_rows("s2", seconds=[0, 5], user_id=2, click_category_id=6, start="2026-11-02 11:00:00")
            + session_rows("s3", seconds=[0], user_id=3, start="2026-11-03 09:00:00", order_category_ids="5,7")
            + [{"session_id": "s1", "action_time": "junk", "date": "2026-11-02"}])
    return raw_actions(spark, rows), users(spark, [(1, 20, "engineer", "A", "male"), (2, 30, "teacher", "B", "female"),
                                                   (3, 70, "teacher", "B", "female")])


def test_all_session_tasks_reject_unreadable_requests(spark):
    raw, people = _log(spark)
    out = tempfile.mkdtemp(prefix="results-")
    result = {r["task_id"]: r["status"] for r in jobs.run_all_session_tasks(spark, raw, people, tasks(spark, PARAMS), out).collect()}
    assert result == {1: "done", 2: "done", 3: "done", 4: "rejected", 6: "rejected", 8: "done"}


def test_ingest_rerun_replaces_partitions(spark):
    raw, _ = _log(spark)
    root = tempfile.mkdtemp(prefix="ingest-")
    for _ in range(2):
        ingest_action_log(raw, f"{root}/actions", f"{root}/quarantine")
    table = read_action_table(spark, f"{root}/actions")
    assert table.count() == 6
    assert table.where(F.col("date") == dt.date(2026, 11, 3)).count() == 1
    assert [r["reason"] for r in read_quarantine(spark, f"{root}/quarantine").collect()] == ["bad_time"]


def test_product_job_ranks_products_per_city(spark):
    from clickpath.schemas import PRODUCT_SCHEMA

    rows = [
        {"session_id": "a", "action_time": "2026-11-05 10:00:00", "city_id": 1, "click_product_id": 10},
        {"session_id": "a", "action_time": "2026-11-05 10:00:01", "city_id": 1, "click_product_id": 10},
        {"session_id": "b", "action_time": "2026-11-05 10:00:02", "city_id": 1, "click_product_id": 11},
        {"session_id": "b", "action_time": "2026-11-05 10:00:03", "city_id": 1, "click_product_id": 12},
        {"session_id": "b", "action_time": "2026-11-05 10:00:04", "city_id": 1, "click_product_id": 13},
        {"session_id": "c", "action_time": "2026-11-05 10:00:05", "city_id": 2, "click_product_id": 13},
        {"session_id": "c", "action_time": "2026-11-05 10:00:06", "city_id": None, "click_product_id": 13},
    ]
    # product rows invented for the test, including unreadable status text
    products = spark.createDataFrame(
        [(10, "kettle", '{"product_status": 0}'), (11, "lamp", '{"product_status": "1"}'), (12, "mug", "not json"),
         (13, "pan", "{}")], PRODUCT_SCHEMA)
    requests = tasks(spark, [(20, "products", "product", '{"startDate": ["2026-11-05"], "endDate": ["2026-11-05"]}')])
    out = tempfile.mkdtemp(prefix="results-")
    got = jobs.run_product_analysis(spark, raw_actions(spark, rows), products, requests, 20, out).collect()
    assert sorted((r["city_id"], r["rank"], r["product_id"], r["product_status"], r["click_count"]) for r in got) == [
        (1, 1, 10, 0, 2), (1, 2, 11, 1, 1), (1, 3, 12, None, 1), (2, 1, 13, None, 1)]


def test_requests_take_their_sessions_from_the_summary_without_a_shuffle(spark, tmp_path):
    log = raw_actions(spark, [
        {"session_id": session, "user_id": user, "page_id": 1, "action_time": f"2026-11-0{day} 10:00:0{second}",
         "search_keyword": f"word {day}", "click_category_id": category, "pay_category_ids": "4,5"}
        for session, user, day, second, category in [
            ("a", 2, 5, 0, 3), ("a", 1, 6, 1, 3), ("a", 1, 6, 2, None), ("a", 2, 7, 3, 9), ("b", None, 5, 4, 3), ("b", 2, 6, 5, 4), ("c", None, 6, 6, 4), ("d", 8, 6, 7, 4)
        ]
    ])
    people = users(spark, [(1, 30, "engineer", "Anou", "female"), (2, 40, None, "Anou", None)])
    requests = tasks(spark, [
        (1, "all", "session", "{}"), (2, "two days", "session", '{"startDate":["2026-11-06"],"endDate":["2026-11-07"]}'),
        (3, "first", "session", '{"endDate":["2026-11-05"],"categoryIds":["3"]}'), (4, "young", "session", '{"startAge":["20"],"endAge":["35"]}'),
    ])
    by_day = jobs.summarise_log(spark, log, people)
    for task_id in (1, 2, 3, 4):
        shared, alone = (jobs.SessionAnalysis(spark, log, people, requests, task_id, str(tmp_path / name), by_day=given) for name, given in (("shared", by_day), ("alone", None)))
        assert "Exchange" not in shared.cohort._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, shared.cohort.drop("mentions").collect())) == sorted(map(str, alone.cohort.collect()))
        found = shared.write_summaries()
        for table, rows in alone.write_summaries().items():
            assert sorted(map(str, found[table].collect())) == sorted(map(str, rows.collect())), table
