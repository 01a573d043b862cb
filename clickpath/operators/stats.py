"""Visit-length and step-count distributions of a session cohort.

All counters are computed by one global aggregate, which Spark evaluates as per-task
partial counts merged in a single tiny final step; the bucket rows are then unfolded
from that one row inside the plan, so no result passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.ratios import half_up_ratio

# Visit-length buckets: (label, first second, last second or None for open-ended).
# The bounds decide; the labels are the result table's names (30 s is in 10s_30s).
VISIT_LENGTH_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]

# Step-count buckets: (label, fewest actions, most actions or None for open-ended).
STEP_LENGTH_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]


def _in_bucket(column: str, low: int, high: int | None) -> Column:
    value = F.col(column)
    return value >= low if high is None else value.between(low, high)


def _bucket_counts(sessions: DataFrame, column: str, buckets, prefix: str) -> list[Column]:
    return [
        F.count_if(_in_bucket(column, low, high)).alias(f"{prefix}{label}")
        for label, low, high in buckets
    ]


def _histogram(sessions: DataFrame, column: str, buckets, low_name: str, high_name: str) -> DataFrame:
    counts = sessions.agg(*_bucket_counts(sessions, column, buckets, "n_"))
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("bucket"),
                F.lit(low).cast("bigint").alias(low_name),
                F.lit(high).cast("bigint").alias(high_name),
                F.col(f"n_{label}").alias("session_count"),
            )
            for label, low, high in buckets
        ]
    )
    return counts.select(F.inline(rows))


def visit_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per visit-length bucket, all nine buckets; 0-second sessions are in none."""
    return _histogram(sessions, "visit_length", VISIT_LENGTH_BUCKETS, "min_seconds", "max_seconds")


def step_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per step-count bucket, all six buckets; every session is in exactly one."""
    return _histogram(sessions, "step_length", STEP_LENGTH_BUCKETS, "min_steps", "max_steps")


def visit_ratio_columns() -> list[str]:
    return [f"visit_length_{label}_ratio" for label, _, _ in VISIT_LENGTH_BUCKETS]


def step_ratio_columns() -> list[str]:
    return [f"step_length_{label}_ratio" for label, _, _ in STEP_LENGTH_BUCKETS]


def session_aggr_stat(sessions: DataFrame) -> DataFrame:
    """One row: the session count and each bucket's share of it, half-up to 2 places.

    An empty cohort gives count 0 and null ratios. Visit ratios may sum below 1
    because 0-second sessions count but fall in no visit bucket.
    """
    counts = sessions.agg(
        F.count(F.lit(1)).alias("session_count"),
        *_bucket_counts(sessions, "visit_length", VISIT_LENGTH_BUCKETS, "v_"),
        *_bucket_counts(sessions, "step_length", STEP_LENGTH_BUCKETS, "s_"),
    )
    total = F.col("session_count")
    ratios = [
        half_up_ratio(F.col(f"v_{label}"), total).alias(name)
        for (label, _, _), name in zip(VISIT_LENGTH_BUCKETS, visit_ratio_columns())
    ] + [
        half_up_ratio(F.col(f"s_{label}"), total).alias(name)
        for (label, _, _), name in zip(STEP_LENGTH_BUCKETS, step_ratio_columns())
    ]
    return counts.select(total, *ratios)
