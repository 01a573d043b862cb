"""Parquet and catalog readers with declared schemas.

Every reader passes its schema explicitly, so Spark never samples files to infer types
and a column whose stored type drifts fails loudly at the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.parsing import log_date
from clickpath.schemas import PRODUCT_SCHEMA, RAW_ACTION_SCHEMA, TASK_SCHEMA, USER_SCHEMA

ACTION_TABLE = "user_visit_action"
USER_TABLE = "user_info"
PRODUCT_TABLE = "product_info"
PRODUCT_TASK_TABLE = "product_task"
TASK_TABLE = "task"

_SCHEMAS = {
    ACTION_TABLE: RAW_ACTION_SCHEMA,
    USER_TABLE: USER_SCHEMA,
    PRODUCT_TABLE: PRODUCT_SCHEMA,
    TASK_TABLE: TASK_SCHEMA,
    PRODUCT_TASK_TABLE: TASK_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below a data folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(root, name))


def read_raw_actions(spark: SparkSession, root: str) -> DataFrame:
    """The raw action log: 13 columns, times and id lists still text."""
    return read_table(spark, root, ACTION_TABLE)


def read_users(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension, all seven columns."""
    return read_table(spark, root, USER_TABLE)


def read_products(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension."""
    return read_table(spark, root, PRODUCT_TABLE)


def read_tasks(spark: SparkSession, root: str, table: str = TASK_TABLE) -> DataFrame:
    """The analysts' requests, one row per task; requests for product analysis have a table of their own."""
    return read_table(spark, root, table)


def as_date(value: str | dt.date | None) -> dt.date | None:
    """A date bound given as a date or ``yyyy-MM-dd`` text (None stays None)."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_range_condition(date_text, start: str | dt.date | None, end: str | dt.date | None):
    """Inclusive range on a ``yyyy-MM-dd`` text column; an absent bound is open.

    The text comparison reaches the Parquet scan as a pushed filter (row groups and
    partitions outside the range are skipped); the typed comparison keeps the result
    exact for any value that reads as a date.
    """
    start, end = as_date(start), as_date(end)
    condition = F.lit(True)
    typed = log_date(date_text)
    if start is not None:
        condition = condition & (date_text >= F.lit(start.isoformat())) & (typed >= F.lit(start))
    if end is not None:
        condition = condition & (date_text <= F.lit(end.isoformat())) & (typed <= F.lit(end))
    return condition


def scan_actions_by_date(raw_actions: DataFrame, start=None, end=None) -> DataFrame:
    """Raw actions whose log date lies in ``start..end`` (inclusive, open when None).

    Applied before any normalising, so a session that crosses the edge is cut and
    unusable rows are kept.
    """
    return raw_actions.where(date_range_condition(F.col("date"), start, end))


def scan_users(users: DataFrame) -> DataFrame:
    """The user attributes the cohort filters read, values unchanged."""
    return users.select("user_id", "age", "professional", "city", "sex")


def register_tables(spark: SparkSession, root: str, names=tuple(_SCHEMAS)) -> None:
    """Register the tables below ``root`` as temporary views under their own names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read an input by its catalog name (a metastore table or a temporary view)."""
    return spark.table(name)
