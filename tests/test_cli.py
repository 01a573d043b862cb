"""Command-line argument handling."""

import pytest

from clickpath.__main__ import parse, read_input
from clickpath.sources import tables


def test_request_commands_need_a_task_id():
    assert parse(["session", "--data", "/d", "--out", "/o", "--task-id", "7"]).task_id == 7
    assert parse(["all", "--data", "/d", "--out", "/o"]).command == "all"
    with pytest.raises(SystemExit):
        parse(["page", "--data", "/d", "--out", "/o"])
    with pytest.raises(SystemExit):
        parse(["unknown", "--data", "/d", "--out", "/o"])


def test_inputs_come_from_the_catalog_without_a_folder(spark):
    spark.range(3).createOrReplaceTempView("nightly_actions")
    args = parse(["all", "--out", "/o", "--actions", "nightly_actions"])
    assert read_input(spark, args, tables.ACTION_TABLE).count() == 3
