"""The nightly run on catalog tables: load the log, then answer every request.

Inputs are found by their catalog names. The raw log is loaded into a typed table,
partitioned by date, and all requests read that table, so a request for a few days
reads the files of those days only.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickpath.plans import jobs, sinks
from clickpath.plans.ingest import QUARANTINE_SCHEMA, ingest_action_log
from clickpath.plans.tasks import TaskParams, decode_task_params
from clickpath.schemas import ACTION_SCHEMA
from clickpath.session import qualified
from clickpath.sources import tables

log = logging.getLogger(__name__)

RUN_SCHEMA = "task_id bigint, task_type string, table_name string, row_count bigint"


@dataclass(frozen=True)
class Catalog:
    """The catalog names of the inputs and of the two tables that the log is loaded into."""

    raw_actions: str = tables.ACTION_TABLE
    users: str = tables.USER_TABLE
    products: str = tables.PRODUCT_TABLE
    requests: tuple[str, ...] = (tables.TASK_TABLE, tables.PRODUCT_TASK_TABLE)
    actions: str = "actions"
    quarantine: str = "actions_quarantine"


def _register(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Make the date-partitioned folder known under ``name``, with the partitions it holds now.

    A table of that name stored elsewhere is left alone and raises an error, since requests would
    go on reading its old rows.
    """
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (`date`) LOCATION '{path}'")
    stored = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    if stored.rstrip("/") != qualified(spark, path).rstrip("/"):
        raise ValueError(f"table {name} is stored in {stored}, not in {path}; load the log there, or drop the table first")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def load_actions(spark: SparkSession, catalog: Catalog, folder: str) -> None:
    """Load the raw log into the typed action table and its quarantine, both stored below ``folder``."""
    actions, quarantine = f"{folder.rstrip('/')}/actions", f"{folder.rstrip('/')}/quarantine"
    ingest_action_log(spark.table(catalog.raw_actions), actions, quarantine)
    _register(spark, catalog.actions, ACTION_SCHEMA, actions)
    _register(spark, catalog.quarantine, QUARANTINE_SCHEMA, quarantine)


def run_requests(spark: SparkSession, catalog: Catalog, output_root: str, max_concurrent: int = 4) -> DataFrame:
    """Run every readable request of a known type; one row per request and result table it wrote.

    The others are logged as rejected and write nothing. Requests of one type share their
    passes over the log; see :func:`clickpath.plans.jobs.run_session_requests` and :func:`clickpath.plans.jobs.run_page_flows`.
    """
    actions, users, products = (spark.table(name) for name in (catalog.actions, catalog.users, catalog.products))
    tasks = spark.table(catalog.requests[0])
    for name in catalog.requests[1:]:
        tasks = tasks.unionByName(spark.table(name))

    accepted: dict[str, list[TaskParams]] = {"session": [], "page": [], "product": []}
    for row in decode_task_params(tasks).orderBy("task_id").collect():
        request = TaskParams.from_row(row)
        if request.valid and request.task_type in accepted:
            accepted[request.task_type].append(request)
        else:
            log.warning("task %s rejected: unreadable parameters or unknown type %s", request.task_id, request.task_type)

    def run_product(request: TaskParams) -> list[tuple]:
        rows = jobs.run_product_analysis(spark, actions, products, tasks, request.task_id, output_root)
        return [(request.task_id, "product", sinks.CITY_TOP3_PRODUCT, rows.count())]

    counts = jobs.run_session_requests(spark, actions, users, tasks, accepted["session"], output_root, max_concurrent=max_concurrent)
    done = [[(task_id, "session", table, rows) for table, rows in tables.items()] for task_id, tables in counts.items()]
    done += jobs.run_concurrently(run_product, accepted["product"], max_concurrent)
    flows = jobs.run_page_flows(spark, actions, accepted["page"], output_root, max_concurrent)
    done.append([(task_id, "page", sinks.PAGE_SPLIT_CONVERT_RATE, rows.count()) for task_id, rows in flows.items()])
    return spark.createDataFrame([row for rows in done for row in rows], RUN_SCHEMA)
