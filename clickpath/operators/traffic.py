"""Traffic over time: visits rebuilt from pauses, sessions open at each minute, and mergeable daily sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.ordering import number_in_order

EPOCH = "1970-01-01 00:00:00"


def user_visits(actions: DataFrame, pause: int = 1800) -> DataFrame:
    """Each user's visits, split where more than ``pause`` seconds pass between two actions.

    The log's session ids play no part: a visit may span several of them. Actions are numbered in
    hourly chunks that carry their last time on, so a busy user is spread over tasks. Only the
    actions that begin a visit are then needed: the next one's number and the time before it give
    the count and the end. Actions without a user are left out.
    """
    known = actions.where("user_id is not null").select("user_id", "action_time")
    hour = F.timestamp_diff("HOUR", F.lit(EPOCH).cast("timestamp_ntz"), F.col("action_time"))
    numbered = number_in_order(known, [F.col("action_time").asc()], by=["user_id"], carry=["action_time"], chunk=hour)
    waited = F.timestamp_diff("SECOND", F.col("previous_action_time"), F.col("action_time"))
    starts = numbered.where(F.col("previous_action_time").isNull() | (waited > pause))
    whole = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("actions"), F.max("action_time").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("position")
    upcoming = F.lead("position").over(by_time)
    return starts.join(whole, "user_id").select(
        "user_id",
        F.row_number().over(by_time).alias("visit"),
        F.col("action_time").alias("start_time"),
        F.coalesce(F.lead("previous_action_time").over(by_time), "last").alias("end_time"),
        (F.coalesce(upcoming, F.col("actions") + 1) - F.col("position")).alias("action_count"),
    )


def open_sessions(profiles: DataFrame) -> DataFrame:
    """How many sessions are open in each minute from the first start to the last end, by their first and last action.

    Sessions come down to one sum of openings and closings per minute. The running total then has
    as many rows as the calendar has minutes, however many sessions there are.
    """
    minute = lambda time: F.date_trunc("minute", time)
    turns = F.array(F.struct(minute("start_time").alias("minute"), F.lit(1).alias("turn")), F.struct((minute("end_time") + F.expr("INTERVAL 1 MINUTE")).alias("minute"), F.lit(-1).alias("turn")))
    changes = profiles.select(F.inline(turns)).groupBy("minute").agg(F.sum("turn").alias("change"))
    span = changes.agg(F.min("minute").alias("first"), F.max("minute").alias("end")).where("first is not null")
    minutes = span.select(F.explode(F.expr("sequence(first, end - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)")).alias("minute"))
    total = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0))
    return minutes.join(changes, "minute", "left").select("minute", total.alias("open_sessions"))


def visitor_sketches(actions: DataFrame) -> DataFrame:
    """One sketch of the distinct users per day of action time and clicked category.

    The log is read once; any later question about days and categories merges these few rows.
    """
    clicks = actions.where("user_id is not null and click_category_id is not null")
    day, category = F.to_date("action_time").alias("day"), F.col("click_category_id").alias("category_id")
    return clicks.groupBy(day, category).agg(F.theta_sketch_agg("user_id").alias("visitors"))


def returning_visitors(sketches: DataFrame, split) -> DataFrame:
    """Per category: about how many users clicked it before the day ``split``, from then on, and in both periods."""
    early = F.col("day") < F.lit(split)
    halves = sketches.groupBy("category_id").agg(*(F.theta_union_agg(F.when(part, F.col("visitors"))).alias(name) for name, part in (("early", early), ("late", ~early))))
    size = F.theta_sketch_estimate
    return halves.select("category_id", size("early").alias("early_visitors"), size("late").alias("late_visitors"), size(F.theta_intersection("early", "late")).alias("returning_visitors"))


def visit_length_sketches(profiles: DataFrame) -> DataFrame:
    """One sketch of the sessions' lengths in seconds per day of their start; any range of days merges these few rows."""
    length = F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time"))
    return profiles.groupBy(F.to_date("start_time").alias("day")).agg(F.kll_sketch_agg_bigint(length, 1000).alias("lengths"))


def visit_length_percentiles(sketches: DataFrame, period: str = "week") -> DataFrame:
    """Per calendar ``period`` (day, week, month): its sessions, and the lengths that half, nine tenths and 99 of 100 don't exceed.

    The lengths are those of sessions whose rank is off by less than one in a hundred.
    """
    periods = sketches.groupBy(F.to_date(F.date_trunc(period, "day")).alias("first_day")).agg(F.kll_merge_agg_bigint("lengths", 1000).alias("lengths"))
    at = lambda rank: F.kll_sketch_get_quantile_bigint("lengths", F.lit(rank))
    return periods.select("first_day", F.kll_sketch_get_n_bigint("lengths").alias("session_count"), at(0.5).alias("median"), at(0.9).alias("p90"), at(0.99).alias("p99"))
