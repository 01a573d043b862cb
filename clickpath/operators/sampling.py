"""Repeatable hour-stratified session sampling.

Sessions are stratified by the date and hour of their start time. Each day gets an
equal share of the sample size and each hour a share of its day's, in proportion to
its sessions, floored in integers. Within a stratum the sessions with the smallest
``md5(seed:session_id)`` are taken, so a sample is repeatable and independent of
partitioning, and any engine can draw the same one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.ratios import int_div

SAMPLE_COLUMNS = ["session_id", "start_date", "start_hour", "start_time", "search_keywords", "click_category_ids"]


def with_start_stratum(sessions: DataFrame) -> DataFrame:
    """Add ``start_date`` and ``start_hour`` (0-23) of each session's start time."""
    return sessions.withColumn("start_date", F.to_date("start_time")).withColumn(
        "start_hour", F.hour("start_time")
    )


def sessions_per_hour(sessions: DataFrame) -> DataFrame:
    """Sessions per (start date, start hour) that holds at least one."""
    return (
        with_start_stratum(sessions)
        .groupBy("start_date", "start_hour")
        .agg(F.count(F.lit(1)).alias("session_count"))
    )


def hourly_sample_quota(per_hour: DataFrame, size: int = 100) -> DataFrame:
    """Each stratum's quota: ``min(n_hour, n_hour * per_day div n_day)``.

    ``per_day = size div days`` where ``days`` counts the start dates present.
    Remainders are not redistributed, so the quotas total at most ``size``. The input
    has at most 24 rows per day, so the whole-table window below is small by design.
    """
    n_hour = F.col("session_count")
    everything = Window.partitionBy()
    days = F.size(F.collect_set("start_date").over(everything))
    per_day = int_div(F.lit(size), days)
    return (
        per_hour.withColumn("n_hour", n_hour.cast("bigint"))
        .withColumn("n_day", F.sum("n_hour").over(Window.partitionBy("start_date")).cast("bigint"))
        .withColumn("per_day", per_day.cast("bigint"))
        .withColumn("quota", F.least(F.col("n_hour"), int_div(F.col("n_hour") * F.col("per_day"), F.col("n_day"))))
        .select("start_date", "start_hour", "n_hour", "n_day", "per_day", F.col("quota").alias("quota", metadata={"sample_size": size}))
    )


def sample_key(seed: int) -> F.Column:
    """The draw order: lower-case hex MD5 of ``'<seed>:<session_id>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("session_id")))


def stratified_session_sample(sessions: DataFrame, quotas: DataFrame, seed: int = 42) -> DataFrame:
    """Exactly ``quota`` sessions from each stratum, without replacement.

    The quota table holds at most 24 rows per day of the request, so it is broadcast. Over
    many days most hours have a quota of 0; their sessions are left out before the shuffle.
    No quota exceeds the sample size that :func:`hourly_sample_quota` notes on its column;
    that bound lets Spark keep at most so many rows per stratum in each task before the
    shuffle, so a busy hour never moves all its sessions.
    """
    strata = with_start_stratum(sessions).join(
        F.broadcast(quotas.select("start_date", "start_hour", "quota").where("quota > 0")), ["start_date", "start_hour"]
    )
    window = Window.partitionBy("start_date", "start_hour").orderBy(sample_key(seed), F.col("session_id"))
    ranked = strata.withColumn("_draw", F.row_number().over(window))
    size = quotas.schema["quota"].metadata.get("sample_size")
    if size is not None:
        ranked = ranked.where(F.col("_draw") <= size)
    return ranked.where(F.col("_draw") <= F.col("quota")).select(*SAMPLE_COLUMNS)
