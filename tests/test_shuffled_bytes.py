"""Steps that move less than all their rows or bytes between tasks, with the same results."""

import datetime
import re

from pyspark.sql import functions as F

from clickpath.functions.keys import key_text, short_key
from clickpath.operators import categories, sampling


def test_short_keys_give_back_any_text(spark):
    digest = "0123456789abcdef" * 2
    texts = ["", "abc", "0abc", "00", "AB", "zz", "naïve id", "\x01", digest, None]
    keys = spark.createDataFrame([(text,) for text in texts], "text string").select("text", short_key(F.col("text")).alias("key"))
    rows = keys.select("text", "key", key_text(F.col("key")).alias("back")).collect()
    assert [row.back for row in rows] == texts
    assert len({bytes(row.key) for row in rows if row.key is not None}) == len(texts) - 1
    assert {row.text: len(row.key) for row in rows if row.key is not None}[digest] == 17


def test_hours_without_a_quota_are_not_shuffled(spark, tmp_path):
    start = datetime.datetime(2026, 11, 1)
    rows = [(f"s{i}", start + datetime.timedelta(hours=i % 48), [], []) for i in range(480)]
    sessions = spark.createDataFrame(rows, "session_id string, start_time timestamp_ntz, search_keywords array<string>, click_category_ids array<bigint>")
    quotas = sampling.hourly_sample_quota(sampling.sessions_per_hour(sessions), 30)
    assert quotas.where("quota > 0").count() == 0  # 15 a day, over 24 equal hours
    quotas.write.parquet(str(tmp_path / "quotas"))
    sample = sampling.stratified_session_sample(sessions, spark.read.schema(quotas.schema).parquet(str(tmp_path / "quotas")))
    assert sample.count() == 0
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"quota#\d+L? > 0", plan[plan.index("Window"):])


def test_leading_clicks_are_added_up_without_a_shuffle(spark):
    mentions = "array<struct<date:date,category_id:bigint,click_count:bigint,order_count:bigint,pay_count:bigint>>"
    first, second = datetime.date(2026, 11, 1), datetime.date(2026, 11, 2)
    sessions = spark.createDataFrame([
        ("a", [(first, 1, 2, 0, 0), (second, 1, 3, 1, 0), (second, 2, 1, 0, 0)]),
        ("b", [(first, 2, 0, 4, 0), (first, 3, 9, 0, 0)]),
        ("c", []),
    ], f"session_id string, mentions {mentions}")
    top = spark.createDataFrame([(1,), (2,)], "category_id bigint")
    found = categories.leading_clicks(sessions, top)
    assert sorted(map(tuple, found.select("category_id", "session_id", "click_count").collect())) == [(1, "a", 5), (2, "a", 1)]
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    none = categories.leading_clicks(sessions, top.where("category_id > 5"))
    assert none.count() == 0


def test_a_session_given_twice_takes_one_rank(spark):
    clicks = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (1, "b", 4), (1, "c", 3)], "category_id bigint, session_id string, click_count bigint")
    found = categories.top_sessions_per_category(clicks, 2).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(1, 1, "a", 5), (1, 2, "b", 4)]
