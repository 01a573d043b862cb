"""Loading the log again, and running requests on catalog tables."""

import random
import uuid
from clickpath.operators.normalize import normalize_actions
from clickpath.plans import ingest
from tests.builders import raw_actions, users


def test_a_repaired_day_leaves_no_old_rejects(spark, tmp_path):
    table, quarantine = str(tmp_path / "actions"), str(tmp_path / "quarantine")
    other = {"session_id": "b", "action_time": "2026-11-06 10:00:00"}
    bad = {"session_id": "a", "action_time": "N/A", "date": "2026-11-05"}
    good = {"session_id": "a", "action_time": "2026-11-05 10:00:00"}
    ingest.ingest_action_log(raw_actions(spark, [bad, other]), table, quarantine)
    assert ingest.read_quarantine(spark, quarantine).count() == 1
    ingest.ingest_action_log(raw_actions(spark, [good]), table, quarantine)
    assert ingest.read_quarantine(spark, quarantine).count() == 0
    assert ingest.read_action_table(spark, table).count() == 2
    ingest.ingest_action_log(raw_actions(spark, [bad]), table, quarantine)
    assert [r["session_id"] for r in ingest.read_action_table(spark, table).collect()] == ["b"]
