"""Ways through the site: walks along given pages within a time limit, and the paths that many sessions take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.ratios import half_up_ratio
from clickpath.operators.pages import page_transitions
from clickpath.session import fresh_folder


def _steps_walked(limit: int) -> Column:
    """How many pages of ``flow`` the ordered ``visits`` (second, page) walk at best.

    For every step it keeps the latest start of a walk that came so far: a later start is never
    worse. ``old`` holds the starts as they were before the current second.
    """
    none = F.transform("flow", lambda _: F.lit(None).cast("bigint"))
    start = F.struct(F.lit(-1).cast("bigint").alias("second"), none.alias("old"), none.alias("new"), F.lit(0).alias("best"))

    def visit(state: Column, now: Column) -> Column:
        old = F.when(now["second"] > state["second"], state["new"]).otherwise(state["old"])

        def started(page: Column, step: Column) -> Column:
            before = F.when(step == 0, now["second"]).otherwise(F.get(old, step - 1))
            return F.when((page == now["page"]) & (now["second"] - before <= limit), before)

        here = F.transform("flow", started)
        reached = F.array_max(F.transform(here, lambda began, step: F.when(began.isNotNull(), step + 1).otherwise(0)))
        return F.struct(
            now["second"].alias("second"), old.alias("old"), F.zip_with(here, state["new"], lambda a, b: F.greatest(a, b)).alias("new"), F.greatest(state["best"], reached).alias("best")
        )

    return F.aggregate("visits", start, visit, lambda state: state["best"])


def ordered_page_funnel(actions: DataFrame, requests: DataFrame, limit: int = 1800) -> DataFrame:
    """For every request's ``target_page_flow``: the sessions that walk its first pages in order within ``limit`` seconds.

    ``requests`` is a small table with ``task_id``, the flow, ``start_date`` and ``end_date``. Each page
    of a walk is visited in a later second than the one before; other visits may lie between.

    A session is cut into slots of ``limit`` seconds, and each visit goes to its own slot and to the
    one before. Every walk then lies whole in the slot where it starts, and a slot holds at most
    one visit per second and page, however busy the session is.
    """
    flows = requests.where(F.size("target_page_flow") > 0).select("task_id", F.col("target_page_flow").alias("flow"), "start_date", "end_date")
    wanted = flows.select("task_id", "start_date", "end_date", F.explode(F.array_distinct("flow")).alias("page"))
    in_range = F.coalesce(F.col("date") >= F.col("start_date"), F.col("start_date").isNull()) & F.coalesce(F.col("date") <= F.col("end_date"), F.col("end_date").isNull())
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("action_time"))
    visits = actions.select("session_id", "date", second.alias("second"), F.col("page_id").alias("page")).join(F.broadcast(wanted), "page").where(in_range)
    slot = F.floor(F.col("second") / limit)
    slots = visits.select("task_id", "session_id", "second", "page", F.explode(F.array(slot - 1, slot)).alias("slot"))
    slots = slots.groupBy("task_id", "session_id", "slot").agg(F.array_sort(F.collect_set(F.struct("second", "page"))).alias("visits"))
    walked = slots.join(F.broadcast(flows.select("task_id", "flow")), "task_id").select("task_id", "session_id", _steps_walked(limit).alias("steps"))
    furthest = walked.groupBy("task_id", "session_id").agg(F.max("steps").alias("steps")).where("steps > 0")
    counts = furthest.select("task_id", F.explode(F.sequence(F.lit(1), "steps")).alias("step")).groupBy("task_id", "step").agg(F.count(F.lit(1)).alias("session_count"))
    steps = flows.select("task_id", F.posexplode("flow").alias("step", "page_id")).withColumn("step", F.col("step") + 1)
    steps = steps.join(counts, ["task_id", "step"], "left").fillna(0, ["session_count"])
    first = F.max(F.when(F.col("step") == 1, F.col("session_count"))).over(Window.partitionBy("task_id"))
    return steps.select("task_id", "step", "page_id", "session_count", half_up_ratio(F.col("session_count"), first).alias("reach_rate"))


def frequent_page_paths(actions: DataFrame, percent: int = 1) -> DataFrame:
    """Paths of two or more pages, one directly after the other, that ``percent`` of all sessions take, and two at least.

    Paths grow page by page. A path can only be frequent if it is without its last page and without
    its first, so each round joins the frequent paths that end at one visit with those that end at
    the next. The joins are on session and visit, which spreads a busy session over all tasks.
    Sessions are only told apart, so 16 bytes of their MD5 stand for ids of any length.
    """
    actions = actions.withColumn("session_id", F.unhex(F.md5("session_id")))
    spark, folder = actions.sparkSession, fresh_folder(actions.sparkSession, "paths")
    total = actions.where("page_id is not null").agg(F.count_distinct("session_id")).first()[0]

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    taken = page_transitions(actions).select("session_id", "seq", F.concat_ws("_", "from_page", "to_page").alias("path"), F.col("to_page").alias("last"))
    found = spark.createDataFrame([], "path string, length int, session_count bigint")
    length = 2
    while True:
        taken = kept(taken, f"taken-{length}")
        sessions = taken.select("path", "session_id").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("session_count"))
        frequent = kept(sessions.where((F.col("session_count") * 100 >= total * percent) & (F.col("session_count") > 1)), f"frequent-{length}")
        if frequent.isEmpty():
            return found.withColumn("total_sessions", F.lit(total).cast("bigint"))
        found = found.union(frequent.select("path", F.lit(length), "session_count"))
        taken = taken.join(frequent, "path", "left_semi")
        following = taken.select("session_id", (F.col("seq") - 1).alias("seq"), F.col("last").alias("next"))
        taken = taken.join(following, ["session_id", "seq"]).select("session_id", (F.col("seq") + 1).alias("seq"), F.concat_ws("_", "path", "next").alias("path"), F.col("next").alias("last"))
        length += 1
