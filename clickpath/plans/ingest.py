"""Loading the raw action log into a typed, date-partitioned action table.

Usable rows go to the canonical table, partitioned by log date; unusable rows, with
the reason, go to a quarantine table partitioned the same way. In both tables a load
replaces every date present in its input and no other, so reloading a day leaves no
duplicates, and a repaired day leaves none of its old rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickpath.functions.keys import key_text, short_key
from clickpath.functions.parsing import log_date
from clickpath.operators.normalize import action_log_rejects, normalize_actions, rejection_reason
from clickpath.schemas import ACTION_COLUMNS, ACTION_SCHEMA, RAW_ACTION_COLUMNS, RAW_ACTION_SCHEMA

QUARANTINE_SCHEMA = StructType(RAW_ACTION_SCHEMA.fields + [StructField("reason", StringType())])


def _replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions present in ``rows``.

    The rebalance hint shuffles rows by partition value with adaptive sizing: a busy
    day is split over several writers and quiet days are merged, so each date gets a
    few well-sized files instead of one small file per task. Session ids are shortened for it.
    """
    (
        rows.withColumn("session_id", short_key(F.col("session_id")))
        .hint("rebalance", *columns)
        .withColumn("session_id", key_text(F.col("session_id")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def _empty_partitions(spark: SparkSession, path: str, schema: StructType, dates: list) -> None:
    """Replace the given dates' partitions with empty ones."""
    columns = StructType([field for field in schema.fields if field.name != "date"])
    for date in dates:
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path.rstrip('/')}/date={date}")


def ingest_action_log(raw_actions: DataFrame, table_path: str, quarantine_path: str,
                      observation: Observation | None = None) -> None:
    """Write usable rows to ``table_path`` and rejects to ``quarantine_path``.

    Each output is one pass over the input's columns; the quarantine pass writes only
    the small share of rows that fail. A third pass over three columns finds the dates
    that one of the two outputs has no rows for: one row per log day.
    """
    spark = raw_actions.sparkSession
    reason = rejection_reason()
    days = raw_actions.groupBy(log_date(F.col("date")).alias("day")).agg(
        F.count(reason).alias("rejected"), F.count(F.lit(1)).alias("rows")
    ).where("day is not null and (rejected = 0 or rejected = rows)").collect()
    _empty_partitions(spark, table_path, ACTION_SCHEMA, [d["day"] for d in days if d["rejected"]])
    _empty_partitions(spark, quarantine_path, QUARANTINE_SCHEMA, [d["day"] for d in days if not d["rejected"]])
    _replace_partitions(normalize_actions(raw_actions, observation), table_path, "date")
    _replace_partitions(action_log_rejects(raw_actions), quarantine_path, "date")


def read_action_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The canonical action table; a filter on ``date`` prunes partitions."""
    return spark.read.schema(ACTION_SCHEMA).parquet(table_path).select(*ACTION_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected raw rows with their reason."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path).select(*RAW_ACTION_COLUMNS, F.col("reason"))
