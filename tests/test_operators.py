"""Hand-built edge cases for the operators."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from clickpath.operators import categories, normalize, sampling, sessions, stats
from clickpath.operators.sessions import CohortFilter
from tests.builders import raw_actions, session_rows, users


def typed(spark, rows):
    return normalize.normalize_actions(raw_actions(spark, rows))


def by_label(df, label_col="bucket", value_col="session_count"):
    return {r[label_col]: r[value_col] for r in df.collect()}


def test_visit_length_bucket_edges(spark):
    lengths = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    rows = [r for i, n in enumerate(lengths) for r in session_rows(f"s{i}", seconds=[0, n] if n else [0])]
    summary = sessions.session_summary(typed(spark, rows))
    hist = by_label(stats.visit_length_histogram(summary))
    assert hist == {"1s_3s": 2, "4s_6s": 2, "7s_9s": 2, "10s_30s": 2, "30s_60s": 2, "1m_3m": 2,
                    "3m_10m": 2, "10m_30m": 2, "30m": 1}
    stat = stats.session_aggr_stat(summary).collect()[0]
    assert stat["session_count"] == 18
    assert stat["visit_length_30m_ratio"] == 0.06  # 1/18 = 0.0555... rounds half-up to 0.06


def test_step_length_bucket_edges(spark):
    counts = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    rows = [r for i, n in enumerate(counts) for r in session_rows(f"s{i}", steps=n)]
    hist = stats.step_length_histogram(sessions.session_summary(typed(spark, rows)))
    got = {r["bucket"]: (r["min_steps"], r["max_steps"], r["session_count"]) for r in hist.collect()}
    assert got == {"1_3": (1, 3, 2), "4_6": (4, 6, 2), "7_9": (7, 9, 2), "10_30": (10, 30, 2),
                   "30_60": (31, 60, 2), "60": (61, None, 1)}


def test_empty_cohort_gives_zero_count_and_null_ratios(spark):
    summary = sessions.session_summary(typed(spark, session_rows("a", seconds=[0, 5]))).where("false")
    row = stats.session_aggr_stat(summary).collect()[0]
    assert row["session_count"] == 0
    assert all(row[c] is None for c in stats.visit_ratio_columns() + stats.step_ratio_columns())
    assert sum(by_label(stats.visit_length_histogram(summary)).values()) == 0


def test_half_up_ratio_is_exact(spark):
    from clickpath.functions.ratios import half_up_ratio

    df = spark.createDataFrame([(29, 200), (3, 40), (1, 3), (2, 3), (0, 5), (5, 0)], "n long, t long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("t"))).collect()]
    assert got == [0.15, 0.08, 0.33, 0.67, 0.0, None]


def test_times_and_sessions_are_validated(spark):
    rows = [
        {"session_id": "a", "action_time": "2020-05-25 7:03:09", "date": "2020-05-25"},
        {"session_id": "a", "action_time": "2020-05-25 07:03:10", "date": "2020-05-25"},
        {"session_id": "b", "action_time": "junk", "date": "2020-05-25"},
        {"session_id": "b", "action_time": "2026-11-31 10:00:00", "date": "2026-11-30"},
        {"session_id": "b", "action_time": "2026-11-05 25:10:00", "date": "2026-11-05"},
        {"session_id": "b", "action_time": "2026-11-05T10:12:13", "date": "2026-11-05"},
        {"session_id": "b", "action_time": "1762300800", "date": "2026-11-05"},
        {"session_id": "b", "action_time": None, "date": "2026-11-05"},
        {"session_id": "", "action_time": "2026-11-05 10:12:13", "date": "2026-11-05"},
        {"session_id": None, "action_time": "junk", "date": "2026-11-05"},
    ]
    raw = raw_actions(spark, rows)
    observation = Observation("normalize")
    kept = normalize.normalize_actions(raw, observation).collect()
    assert [r["action_time"] for r in kept] == [dt.datetime(2020, 5, 25, 7, 3, 9), dt.datetime(2020, 5, 25, 7, 3, 10)]
    assert observation.get == {"rows": 10, "dropped": 8}
    reasons = sorted(r["reason"] for r in normalize.action_log_rejects(raw).collect())
    assert reasons == ["bad_time"] * 6 + ["no_session"] * 2


def test_id_lists_keep_order_and_repeats_and_skip_junk(spark):
    rows = [{"session_id": "a", "action_time": "2026-11-05 10:00:00", "order_category_ids": text}
            for text in ["1,2", "2,2", "1,,x", "", " 5 , 6,", None, "99999999999999999999,7"]]
    got = [r["order_category_ids"] for r in typed(spark, rows).collect()]
    assert got == [[1, 2], [2, 2], [1], [], [5, 6], None, [7]]
    counts = {r["category_id"]: r["order_count"] for r in categories.category_order_counts(typed(spark, rows)).collect()}
    assert counts == {1: 2, 2: 3, 5: 1, 6: 1, 7: 1}


def test_interest_sets_are_real_sorted_sets(spark):
    rows = [
        {"session_id": "a", "action_time": "2026-11-05 10:00:00", "search_keyword": "hotpot"},
        {"session_id": "a", "action_time": "2026-11-05 10:00:01", "search_keyword": "pot"},
        {"session_id": "a", "action_time": "2026-11-05 10:00:02", "search_keyword": "pot"},
        {"session_id": "a", "action_time": "2026-11-05 10:00:03", "search_keyword": ""},
        {"session_id": "a", "action_time": "2026-11-05 10:00:04", "click_category_id": 11},
        {"session_id": "a", "action_time": "2026-11-05 10:00:05", "click_category_id": 0},
        {"session_id": "a", "action_time": "2026-11-05 10:00:06", "click_category_id": 1},
        {"session_id": "b", "action_time": "2026-11-05 10:00:06"},
    ]
    sets = {r["session_id"]: r for r in sessions.session_interest_sets(typed(spark, rows)).collect()}
    assert sets["a"]["search_keywords"] == ["hotpot", "pot"]
    assert sets["a"]["click_category_ids"] == [0, 1, 11]
    assert sets["b"]["search_keywords"] == [] and sets["b"]["click_category_ids"] == []
    profiles = sessions.session_profiles(typed(spark, rows))
    assert sessions.filter_keywords(profiles, ["pot"]).count() == 1
    assert sessions.filter_keywords(profiles, ["ho"]).count() == 0
    assert sessions.filter_click_categories(profiles, [0]).count() == 1
    clicks = {r["category_id"]: r["click_count"] for r in categories.category_click_counts(typed(spark, rows)).collect()}
    assert clicks == {0: 1, 1: 1, 11: 1}


def test_unknown_user_leaves_cohort_and_one_bound_means_no_age_filter(spark):
    rows = session_rows("known", seconds=[0], user_id=1) + session_rows("unknown", seconds=[0], user_id=99)
    profiles = sessions.session_profiles(typed(spark, rows))
    people = users(spark, [(1, 30, "engineer", "Anou", "female")])
    joined = sessions.sessions_with_users(profiles, people)
    assert [r["session_id"] for r in joined.collect()] == ["known"]
    assert sessions.filter_sessions(joined, CohortFilter(start_age=40)).count() == 1
    assert sessions.filter_sessions(joined, CohortFilter(start_age=40, end_age=50)).count() == 0
    assert sessions.filter_sessions(joined, CohortFilter(sex="Female")).count() == 0
    assert sessions.filter_sessions(joined, CohortFilter(cities=("Anou",), professionals=("engineer",))).count() == 1


def test_session_crossing_midnight(spark):
    rows = [
        {"session_id": "m", "action_time": "2026-11-05 23:59:50", "date": "2026-11-05"},
        {"session_id": "m", "action_time": "2026-11-06 00:00:10", "date": "2026-11-06"},
    ]
    actions = typed(spark, rows)
    both = sessions.session_summary(sessions.in_date_range(actions, "2026-11-05", "2026-11-06")).collect()[0]
    assert (both["visit_length"], both["step_length"]) == (20, 2)
    strata = sampling.sessions_per_hour(sessions.session_summary(actions)).collect()
    assert [(r["start_date"], r["start_hour"]) for r in strata] == [(dt.date(2026, 11, 5), 23)]
    one = sessions.session_summary(sessions.in_date_range(actions, "2026-11-06", "2026-11-06")).collect()[0]
    assert one["step_length"] == 1


def test_top_sessions_return_fewer_when_fewer_clicked(spark):
    rows = (session_rows("s1", seconds=[0, 1, 2], click_category_id=7)
            + session_rows("s2", seconds=[0], click_category_id=7))
    clicks = categories.session_category_clicks(typed(spark, rows))
    top = categories.top_sessions_per_category(clicks, k=5).collect()
    assert [(r["rank"], r["session_id"], r["click_count"]) for r in top] == [(1, "s1", 3), (2, "s2", 1)]


def test_quota_floors_in_integers(spark):
    per_hour = spark.createDataFrame(
        [(dt.date(2026, 11, 5), 1, 29), (dt.date(2026, 11, 5), 2, 71)], "start_date date, start_hour int, session_count long"
    )
    got = {r["start_hour"]: r["quota"] for r in sampling.hourly_sample_quota(per_hour, 100).collect()}
    assert got == {1: 29, 2: 71}


def test_sample_takes_exactly_the_quota_in_hash_order(spark):
    rows = [r for i in range(30) for r in session_rows(f"s{i:02d}", seconds=[0], start="2026-11-05 10:00:00")]
    rows += [r for i in range(10) for r in session_rows(f"t{i:02d}", seconds=[0], start="2026-11-05 11:00:00")]
    summary = sessions.session_profiles(typed(spark, rows))
    quotas = sampling.hourly_sample_quota(sampling.sessions_per_hour(summary), 8)
    sample = sampling.stratified_session_sample(summary, quotas, 42).collect()
    hours = sorted(r["start_hour"] for r in sample)
    assert hours == [10] * 6 + [11] * 2
    import hashlib

    expected = sorted((f"s{i:02d}" for i in range(30)), key=lambda s: (hashlib.md5(f"42:{s}".encode()).hexdigest(), s))[:6]
    assert sorted(r["session_id"] for r in sample if r["start_hour"] == 10) == sorted(expected)


def test_category_events_and_counts(spark):
    rows = [
        {"session_id": "a", "action_time": "2026-11-05 10:00:00", "click_category_id": 3},
        {"session_id": "a", "action_time": "2026-11-05 10:00:01", "order_category_ids": "3,3,4"},
        {"session_id": "a", "action_time": "2026-11-05 10:00:02", "pay_category_ids": "4"},
        {"session_id": "a", "action_time": "2026-11-05 10:00:03", "click_category_id": None},
    ]
    actions = typed(spark, rows)
    kinds = sorted((r["category_id"], r["kind"]) for r in categories.category_events(actions).collect())
    assert kinds == [(3, "click"), (3, "order"), (3, "order"), (4, "order"), (4, "pay")]
    counts = {r["category_id"]: tuple(r)[1:] for r in categories.category_counts(actions).collect()}
    assert counts == {3: (1, 2, 0), 4: (0, 1, 1)}
    ranking = [r["category_id"] for r in categories.category_ranking(categories.category_counts(actions)).orderBy("rank").collect()]
    assert ranking == [3, 4]


@pytest.mark.parametrize("partitions", [1, 8])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    rows = [r for i in range(40) for r in session_rows(f"s{i}", seconds=range(0, 7 * (i % 9) + 1, 7), click_category_id=i % 4)]
    actions = typed(spark, rows).repartition(partitions)
    stat = stats.session_aggr_stat(sessions.session_summary(actions)).collect()[0]
    ranking = categories.category_ranking(categories.category_counts(actions)).orderBy("rank").collect()
    clicks = {}
    for i in range(40):
        clicks[i % 4] = clicks.get(i % 4, 0) + len(range(0, 7 * (i % 9) + 1, 7))
    expected = sorted(clicks, key=lambda c: (-clicks[c], c))
    assert stat["session_count"] == 40
    assert [(r["category_id"], r["click_count"]) for r in ranking] == [(c, clicks[c]) for c in expected]
