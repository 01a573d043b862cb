"""Walks, frequent paths, attributed payments and recommendations on hand-written rows; hot sessions; intermediate tables."""

import subprocess
import sys
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clickpath.operators import categories, normalize, paths, sessions
from clickpath.plans import warehouse
from tests.builders import raw_actions, session_rows, users


def typed(spark, rows):
    return normalize.normalize_actions(raw_actions(spark, rows))


def visits(session, *pages, **extra):
    """Visits of one session from (minutes and seconds after ten, page)."""
    return [{"session_id": session, "action_time": f"2026-11-05 {10 + int(at[:2]) // 60}:{int(at[:2]) % 60:02d}:{at[3:]}", "page_id": page, **extra} for at, page in pages]


def test_paths_grow_as_long_as_sessions_share_them(spark):
    log = typed(spark, [
        *visits("a", ("00:00", 1), ("00:01", 2), ("00:02", 1), ("00:03", 2), ("00:04", 5)),
        *visits("b", ("00:00", 1), ("00:01", 2), ("00:02", 1), ("00:03", 2)),
        *visits("c", ("00:00", 7), ("00:01", None), ("00:02", 2)),
        *visits("d", ("00:00", None)),
    ])
    found = {tuple(row) for row in paths.frequent_page_paths(log).collect()}
    assert found == {("1_2", 2, 2, 3), ("2_1", 2, 2, 3), ("1_2_1", 3, 2, 3), ("2_1_2", 3, 2, 3), ("1_2_1_2", 4, 2, 3)}
    assert paths.frequent_page_paths(log.limit(0)).isEmpty()


@pytest.fixture
def shuffled_joins(spark):
    """Joins that only an explicit hint broadcasts, and partitions that count as skewed early."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_crawler_session_is_split_or_counted_before_the_cohort_join(spark, shuffled_joins, tmp_path):
    rows = [row for i in range(300) for row in session_rows(f"s{i}", [0, 1], click_category_id=i % 7)]
    typed(spark, [*rows, *session_rows("crawler", steps=9000, click_category_id=1)]).repartition(8).write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    people = F.broadcast(users(spark, [(1, 30, None, None, None)]))
    cohort = sessions.sessions_with_users(sessions.session_profiles(log), people)
    found = sessions.cohort_actions(log, cohort)
    assert len(found.collect()) == 9600
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    counts = sessions.of_cohort(categories.session_category_mentions(log), cohort)
    assert counts.where("session_id = 'crawler'").count() == 1 and counts.count() == 301


def test_a_log_loaded_into_another_folder_is_not_taken_for_the_old_one(spark, tmp_path):
    catalog = warehouse.Catalog(raw_actions="two_folders_raw", actions="two_folders_actions", quarantine="two_folders_rejects")
    raw_actions(spark, session_rows("a", [0])).createOrReplaceTempView(catalog.raw_actions)
    warehouse.load_actions(spark, catalog, str(tmp_path / "one"))
    warehouse.load_actions(spark, catalog, str(tmp_path / "one"))
    with pytest.raises(ValueError, match="is stored in"):
        warehouse.load_actions(spark, catalog, str(tmp_path / "two"))
    assert spark.table(catalog.actions).count() == 1
    for name in (catalog.actions, catalog.quarantine):
        spark.sql(f"DROP TABLE {name}")


def test_intermediate_tables_go_when_the_session_ends(tmp_path):
    """In a process of its own, as they stay for as long as its JVM runs."""
    (tmp_path / "kept").write_text("not the library's own")
    code = (
        "import sys; from clickpath.session import build_session, fresh_folder\n"
        "spark = build_session('local[1]', extra={'spark.checkpoint.dir': sys.argv[1]})\n"
        "folder = fresh_folder(spark, 'made-up'); spark.range(3).write.parquet(folder)\n"
        "print(spark.read.parquet(folder).count())"
    )
    run = subprocess.run([sys.executable, "-c", code, f"file://{tmp_path}"], capture_output=True, text=True, cwd=Path(__file__).parents[1], timeout=120)
    assert run.stdout.strip() == "3", run.stderr
    for _ in range(100):  # the JVM ends a little later than the process that started it
        if not list(tmp_path.glob("made-up-*")):
            break
        time.sleep(0.2)
    assert not list(tmp_path.glob("made-up-*")) and (tmp_path / "kept").exists()


def test_frequent_paths_store_short_keys_for_long_session_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(paths, "fresh_folder", lambda *_: str(tmp_path / "paths"))
    log = typed(spark, [
        {"session_id": name * 500, "page_id": page, "action_time": f"2026-11-05 10:00:0{page}"} for name in ("a", "b", "c") for page in (1, 2, 3) if (name, page) != ("c", 3)
    ])
    found = {row["path"]: row["session_count"] for row in paths.frequent_page_paths(log).collect()}
    assert found == {"1_2": 3, "2_3": 2, "1_2_3": 2}
    keys = {len(row["session_id"]) for row in spark.read.parquet(str(tmp_path / "paths" / "taken-2")).collect()}
    assert keys == {16}
