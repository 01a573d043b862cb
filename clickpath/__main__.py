"""Command line: run analysis requests or load the action log.

    spark-submit -m clickpath session --data /data/clickstream --out /warehouse/results --task-id 42
    python -m clickpath page --data ... --out ... --task-id 43
    python -m clickpath all --data ... --out ...
    python -m clickpath ingest --data ... --out /warehouse/actions

``--data`` is a folder holding the ``user_visit_action``, ``user_info``, ``product_info``,
``task`` and ``product_task`` Parquet tables. Without it, the tables are read from the catalog
under these names; ``--actions`` names another action table, raw or loaded.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from clickpath.plans import jobs
from clickpath.plans.ingest import ingest_action_log
from clickpath.session import build_session
from clickpath.sources import tables


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="clickpath", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["session", "page", "product", "all", "ingest"])
    parser.add_argument("--data", help="folder of the input tables; without it they are read from the catalog")
    parser.add_argument("--actions", help="catalog name of the action table (default: user_visit_action)")
    parser.add_argument("--out", required=True, help="result-table root (ingest: table root)")
    parser.add_argument("--task-id", type=int, help="request to run (session, page, product)")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    if args.command in ("session", "page", "product") and args.task_id is None:
        parser.error(f"{args.command} needs --task-id")
    return args


def read_input(spark: SparkSession, args: argparse.Namespace, name: str) -> DataFrame:
    """An input table, from the folder ``--data`` or by its catalog name."""
    if name == tables.ACTION_TABLE and args.actions:
        return tables.scan_catalog_table(spark, args.actions)
    if args.data is None:
        return tables.scan_catalog_table(spark, name)
    return tables.read_table(spark, args.data, name)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = build_session(args.master, args.shuffle_partitions)
    raw = read_input(spark, args, tables.ACTION_TABLE)
    if args.command == "ingest":
        ingest_action_log(raw, f"{args.out}/actions", f"{args.out}/quarantine")
        return 0
    task_table = read_input(spark, args, tables.PRODUCT_TASK_TABLE if args.command == "product" else tables.TASK_TABLE)
    users = read_input(spark, args, tables.USER_TABLE)
    if args.command == "session":
        result = jobs.run_session_analysis(spark, raw, users, task_table, args.task_id, args.out)
    elif args.command == "page":
        result = jobs.run_page_flow(spark, raw, task_table, args.task_id, args.out)
    elif args.command == "product":
        products = read_input(spark, args, tables.PRODUCT_TABLE)
        result = jobs.run_product_analysis(spark, raw, products, task_table, args.task_id, args.out)
    else:
        jobs.run_all_session_tasks(spark, raw, users, task_table, args.out).show(truncate=False)
        result = jobs.run_all_page_tasks(spark, raw, task_table, args.out)
    result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
