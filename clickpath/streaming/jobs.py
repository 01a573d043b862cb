"""Streaming jobs over the action log.

Each job writes through ``foreachBatch`` into Parquet folders keyed by the micro-batch
id, replacing that batch's folder when a batch is replayed, so a restart from the
checkpoint neither loses nor repeats rows. Late rows, however late, are handled:
aggregates keep state per key without a watermark (the results must stay exact), and
page pairs are re-paired only on the session-days a batch touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickpath.llm.membership import probably_within
from clickpath.operators import categories, normalize, pages
from clickpath.operators.sessions import SUMMARY_COLUMNS
from clickpath.schemas import ACTION_COLUMNS, ACTION_SCHEMA, RAW_ACTION_COLUMNS, RAW_ACTION_SCHEMA
from clickpath.streaming.source import run_until_caught_up

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(frame: DataFrame, mode: str, on_batch, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


# --- changelogs -----------------------------------------------------------------------

MERGE_EVERY = 50  # micro-batches


def _last_merge(spark: SparkSession, root: str, before: int | None) -> int | None:
    """The newest batch up to which a changelog is merged, of those earlier than ``before``."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/_merged/to=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    merged = [int(mark.getPath().getParent().getName().removeprefix("to=")) for mark in found]
    return max((number for number in merged if before is None or number < before), default=None)


def _changes(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """A changelog's rows of the batches earlier than ``before`` (all by default).

    Batches that were merged are read in their merged form, the others from their own folders.
    """
    root = root.rstrip("/")
    log, merged = _read_state(spark, root, schema), _last_merge(spark, root, before)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    if merged is None:
        return log
    return log.where(F.col("batch_id") > merged).unionByName(_read_state(spark, f"{root}/_merged/to={merged}", schema))


def _merge(spark: SparkSession, root: str, schema: str, batch_id: int, every: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """After each ``every`` batches, write what ``merge`` makes of the changelog so far beside it.

    Readers then need one merged table and at most ``every`` batches. Folders of merged batches stay
    for the owner of the changelog to delete. A replayed batch merges the same rows again.
    """
    if (batch_id + 1) % every == 0:
        root = root.rstrip("/")
        earlier = _changes(spark, root, schema, batch_id)
        whole = earlier.unionByName(_read_state(spark, root, schema).where(F.col("batch_id") == batch_id))
        merge(whole).write.mode("overwrite").parquet(f"{root}/_merged/to={batch_id}")


# --- ingest ---------------------------------------------------------------------------


def start_action_ingest(raw_stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                        available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Load arriving rows: usable ones typed into ``table_path``, rejects into
    ``quarantine_path``; both partitioned by log date, then by micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tagged_id = F.lit(int(batch_id)).cast("bigint").alias("batch_id")
        for rows, path in [
            (normalize.normalize_actions(batch), table_path),
            (normalize.action_log_rejects(batch), quarantine_path),
        ]:
            (
                rows.select("*", tagged_id)
                .hint("rebalance", "date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("date", "batch_id")
                .parquet(path)
            )
        batch.unpersist()

    return _start(raw_stream, "append", write, checkpoint, available_now, processing_time)


def read_ingested_actions(spark: SparkSession, table_path: str) -> DataFrame:
    """The canonical action table written by :func:`start_action_ingest`."""
    schema = StructType(ACTION_SCHEMA.fields + [StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(table_path).select(*ACTION_COLUMNS)


def read_ingest_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The rejected raw rows written by :func:`start_action_ingest`, with their reason."""
    fields = RAW_ACTION_SCHEMA.fields + [StructField("reason", StringType()), StructField("batch_id", LongType())]
    return spark.read.schema(StructType(fields)).parquet(quarantine_path).select(*RAW_ACTION_COLUMNS, "reason")


# --- running category counts ----------------------------------------------------------


def start_category_counts(raw_stream: DataFrame, result_path: str, checkpoint: str,
                          available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Running click, order and payment counts per category over every usable action.

    The state holds one row per category (a bounded dimension). Micro-batches write the
    complete, small result to two slots in turn, so readers always find the last one whole.
    """
    counts = categories.category_counts(normalize.normalize_actions(raw_stream))

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        tagged.write.mode("overwrite").parquet(f"{result_path.rstrip('/')}/slot={int(batch_id) % 2}")

    return _start(counts, "complete", write, checkpoint, available_now, processing_time)


def read_category_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The counts as of the latest finished micro-batch."""
    counts = spark.read.parquet(result_path)
    latest = counts.agg(F.max("batch_id").alias("batch_id"))
    return counts.join(F.broadcast(latest), "batch_id", "left_semi").select(*categories.COUNT_COLUMNS)


# --- running session summaries --------------------------------------------------------


SUMMARY_LOG_SCHEMA = (
    "session_id string, user_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, step_length bigint, batch_id bigint"
)


def _latest_summaries(log: DataFrame) -> DataFrame:
    """Each session's newest row of the changelog."""
    newest = log.groupBy("session_id").agg(
        F.max_by(F.struct("user_id", "start_time", "end_time", "step_length", "batch_id"), "batch_id").alias("s")
    )
    return newest.select("session_id", "s.*")


def start_session_summaries(raw_stream: DataFrame, changelog_path: str, checkpoint: str, available_now: bool = False,
                            processing_time: str | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Session summaries kept as streaming state; each micro-batch appends the new
    values of the sessions it changed to a changelog keyed by batch id. After each
    ``merge_every`` batches the changelog is merged to one row per session.

    The state holds every session, so it lies in RocksDB on the executors' disks, not in memory.
    """
    actions = normalize.normalize_actions(raw_stream)
    summaries = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(changelog_path, batch_id))
        _merge(batch.sparkSession, changelog_path, SUMMARY_LOG_SCHEMA, int(batch_id), merge_every, _latest_summaries)

    spark = raw_stream.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:  # a query keeps the settings that it starts with
        return _start(summaries, "update", write, checkpoint, available_now, processing_time)
    finally:
        spark.conf.set(STATE_STORE, before)


def read_session_summaries(spark: SparkSession, changelog_path: str) -> DataFrame:
    """The current summary of every session: its latest changelog entry."""
    return _latest_summaries(_changes(spark, changelog_path, SUMMARY_LOG_SCHEMA)).withColumn(
        "visit_length", F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time"))
    ).select(*SUMMARY_COLUMNS)


# --- running page-split counts --------------------------------------------------------

VISIT_STATE_SCHEMA = "session_id string, action_time timestamp_ntz, page_id bigint, day date, batch_id bigint"
DAY_STATE_SCHEMA = (
    "session_id string, day date, first struct<action_time:timestamp_ntz,page_id:bigint>, "
    "last struct<action_time:timestamp_ntz,page_id:bigint>, batch_id bigint"
)
DELTA_STATE_SCHEMA = "from_page bigint, to_page bigint, delta bigint, batch_id bigint"


def _read_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _create_state(spark: SparkSession, path: str, schema: str, *partitions: str) -> None:
    """Create an empty state table (kept as it is if it already exists)."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partitions).parquet(path)


def _pair_counts(visits: DataFrame, pairs: DataFrame) -> DataFrame:
    matches = pages.page_flow_matches(pages.page_transitions(visits), pairs)
    return matches.groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("n"))


def _session_days(days: DataFrame) -> DataFrame:
    """One row per session and day, whatever number of batches it came in."""
    return days.groupBy("session_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("batch_id").alias("batch_id"))


def page_split_deltas(batch: DataFrame, prior_visits: DataFrame, prior_days: DataFrame, pairs: DataFrame) -> DataFrame:
    """How one batch of visits changes the match count of each pair.

    Only the days (of action time) that the batch touches are re-paired, together with
    one boundary row from each untouched neighbouring day of the same session: the last
    row of the day before and the first row of the day after, taken from the per-day
    summary. The change is matches(with batch) minus matches(without batch) over that
    slice; pairs that the batch does not split appear in both and cancel.
    Sessions are only told apart, so 16 bytes of their MD5 stand for ids of any length.
    """
    batch, prior_visits, prior_days = (rows.withColumn("session_id", F.unhex(F.md5("session_id"))) for rows in (batch, prior_visits, prior_days))
    touched = batch.select("session_id", "day").distinct()
    earlier = prior_visits.join(touched, ["session_id", "day"], "left_semi").select(
        "session_id", "action_time", "page_id"
    )
    summary = (
        prior_days.join(touched.select("session_id").distinct(), "session_id", "left_semi")
        .groupBy("session_id", "day")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    marked = summary.join(touched.withColumn("touched", F.lit(True)), ["session_id", "day"], "full").withColumn(
        "touched", F.coalesce(F.col("touched"), F.lit(False))
    )
    # one row per day with visits of a touched session: bounded by the calendar
    by_day = Window.partitionBy("session_id").orderBy("day")
    marked = marked.withColumn("after_touched", F.lag("touched").over(by_day)).withColumn(
        "before_touched", F.lead("touched").over(by_day)
    )
    boundary = (
        marked.where(~F.col("touched"))
        .select(
            "session_id",
            F.explode(F.array(F.when(F.col("after_touched"), F.col("first")),
                              F.when(F.col("before_touched"), F.col("last")))).alias("row"),
        )
        .where(F.col("row").isNotNull())
        .select("session_id", "row.action_time", "row.page_id")
    )
    without = earlier.unionByName(boundary)
    with_batch = without.unionByName(batch.select("session_id", "action_time", "page_id"))
    change = _pair_counts(with_batch, pairs).unionByName(
        _pair_counts(without, pairs).withColumn("n", -F.col("n"))
    )
    return change.groupBy("from_page", "to_page").agg(F.sum("n").alias("delta")).where(F.col("delta") != 0)


def start_page_split_counts(raw_stream: DataFrame, flow: Sequence[int], state_path: str, checkpoint: str, available_now: bool = False,
                            processing_time: str | None = None, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Running match counts of the flow's pairs, with sessions paired in time order.

    Each micro-batch stores its visits by day of action time, records each touched
    session-day's first and last visit, and appends the batch's change to every pair's
    count (see :func:`page_split_deltas`), so a late row between two earlier actions
    replaces their pair with two, while a long session costs only the days it touches.
    After each ``merge_every`` batches the first and last visits are merged to one row
    per session and day.
    """
    visits = normalize.normalize_actions(raw_stream).where(F.col("page_id").isNotNull()).select(
        "session_id", "action_time", "page_id"
    )
    state = state_path.rstrip("/")
    spark = raw_stream.sparkSession
    _create_state(spark, f"{state}/visits", VISIT_STATE_SCHEMA, "day", "batch_id")
    _create_state(spark, f"{state}/days", DAY_STATE_SCHEMA, "batch_id")
    _create_state(spark, f"{state}/deltas", DELTA_STATE_SCHEMA, "batch_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("day", F.to_date("action_time")).persist()
        # the calendar days of one batch: a short list used for partition pruning
        days = [row["day"] for row in batch.select("day").distinct().collect()]
        tag = F.lit(int(batch_id)).cast("bigint").alias("batch_id")
        (
            batch.select("session_id", "action_time", "page_id", "day", tag)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(f"{state}/visits")
        )
        before = F.col("batch_id") < int(batch_id)
        prior_visits = _read_state(spark, f"{state}/visits", VISIT_STATE_SCHEMA).where(
            before & F.col("day").isin(days)
        )
        prior_days = _changes(spark, f"{state}/days", DAY_STATE_SCHEMA, int(batch_id))
        deltas = page_split_deltas(batch, prior_visits, prior_days, pages.flow_pairs(spark, flow))
        deltas.write.mode("overwrite").parquet(_batch_path(f"{state}/deltas", batch_id))
        day_summary = batch.groupBy("session_id", "day").agg(
            F.min(F.struct("action_time", "page_id")).alias("first"),
            F.max(F.struct("action_time", "page_id")).alias("last"),
        )
        day_summary.write.mode("overwrite").parquet(_batch_path(f"{state}/days", batch_id))
        _merge(spark, f"{state}/days", DAY_STATE_SCHEMA, int(batch_id), merge_every, _session_days)
        batch.unpersist()

    return _start(visits, "append", write, checkpoint, available_now, processing_time)


def read_page_split_counts(spark: SparkSession, flow: Sequence[int], state_path: str) -> DataFrame:
    """Current match count of each pair of the flow: the sum of all batch changes."""
    deltas = _read_state(spark, f"{state_path.rstrip('/')}/deltas", DELTA_STATE_SCHEMA)
    totals = deltas.groupBy("from_page", "to_page").agg(F.sum("delta").alias("match_count"))
    return (
        pages.flow_pairs(spark, flow)
        .join(totals, ["from_page", "to_page"], "left")
        .withColumn("match_count", F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint"))
        .select(*pages.SPLIT_COLUMNS)
    )


# --- orders not paid in time ----------------------------------------------------------

PAY_WITHIN = 1800  # seconds
ORDER_STATE_SCHEMA = "session_id string, product_id bigint, order_time timestamp_ntz, day date, batch_id bigint"
PAYMENT_STATE_SCHEMA = "session_id string, product_id bigint, pay_time timestamp_ntz, day date, batch_id bigint"
VISITOR_STATE_SCHEMA = "session_id string, user_id bigint, latest timestamp_ntz, batch_id bigint"
WARNING_SCHEMA = "session_id string, product_id bigint, order_time timestamp_ntz, unpaid boolean, batch_id bigint"


def _later(time: Column, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), time)


def judged_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order with ``unpaid``: its session paid for the product neither at that time nor within ``PAY_WITHIN`` seconds."""
    in_time = (F.col("pay_time") >= F.col("order_time")) & (F.col("pay_time") <= _later(F.col("order_time"), PAY_WITHIN))
    order = ["session_id", "product_id", "order_time"]
    paid = orders.join(payments, ["session_id", "product_id"]).where(in_time).select(*order).distinct().withColumn("paid", F.lit(True))
    return orders.join(paid, order, "left").select(*order, F.col("paid").isNull().alias("unpaid"))


def start_unpaid_orders(raw_stream: DataFrame, state_path: str, checkpoint: str, available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Warn of ordered products that aren't paid for in time, and take warnings back that late rows refute.

    The clock is the latest action time that has arrived. Each micro-batch judges the orders
    whose time ran out since the last one, and again those that its own orders and payments
    concern, however late these are. Orders and payments are stored by day, and only the days
    in question are read. What a batch finds goes into a changelog under its batch id; a
    replayed batch sees the same earlier batches and replaces its own rows.
    """
    actions = normalize.normalize_actions(raw_stream).select("session_id", "user_id", "action_time", "order_product_ids", "pay_product_ids")
    state, spark = state_path.rstrip("/"), raw_stream.sparkSession
    _create_state(spark, f"{state}/orders", ORDER_STATE_SCHEMA, "day", "batch_id")
    _create_state(spark, f"{state}/payments", PAYMENT_STATE_SCHEMA, "day", "batch_id")
    _create_state(spark, f"{state}/visitors", VISITOR_STATE_SCHEMA, "batch_id")
    _create_state(spark, f"{state}/warnings", WARNING_SCHEMA, "batch_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, int(batch_id)
        batch = batch.persist()
        new = {}
        for name, schema, ids, time in (
            ("orders", ORDER_STATE_SCHEMA, "order_product_ids", "order_time"),
            ("payments", PAYMENT_STATE_SCHEMA, "pay_product_ids", "pay_time"),
        ):
            items = batch.select("session_id", F.explode(ids).alias("product_id"), F.col("action_time").alias(time)).distinct()
            tagged = items.select("*", F.to_date(time).alias("day"), F.lit(number).cast("bigint").alias("batch_id"))
            tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(f"{state}/{name}")
            new[name] = _read_state(spark, f"{state}/{name}", schema).where(F.col("batch_id") == number)
        visitors = batch.groupBy("session_id").agg(F.min("user_id").alias("user_id"), F.max("action_time").alias("latest"))
        visitors.write.mode("overwrite").parquet(_batch_path(f"{state}/visitors", number))
        batch.unpersist()

        clock = _read_state(spark, f"{state}/visitors", VISITOR_STATE_SCHEMA).where(F.col("batch_id") <= number)
        before, now = clock.agg(F.max(F.when(F.col("batch_id") < number, F.col("latest"))), F.max("latest")).first()
        if now is None:
            return
        limit = dt.timedelta(seconds=PAY_WITHIN)
        # The calendar days on which orders may have changed: a short list used for partition pruning.
        days = {row.day - dt.timedelta(days=back) for items in new.values() for row in items.select("day").distinct().collect() for back in (0, 1)}
        if before is not None:
            days |= {(before - limit).date() + dt.timedelta(days=i) for i in range((now - before).days + 2)}
        stored = {
            name: _read_state(spark, f"{state}/{name}", schema).where((F.col("batch_id") <= number) & F.col("day").isin(list(wanted)))
            for name, schema, wanted in (
                ("orders", ORDER_STATE_SCHEMA, days), ("payments", PAYMENT_STATE_SCHEMA, days | {day + dt.timedelta(days=1) for day in days})
            )
        }
        touched = new["orders"].select("session_id", "product_id").union(new["payments"].select("session_id", "product_id")).distinct()
        due = stored["orders"].where(F.col("order_time") < F.lit(now - limit)).select("session_id", "product_id", "order_time")
        payments = stored["payments"].select("session_id", "product_id", "pay_time")
        if before is not None:
            # Stored orders and payments grow with the log, so those that nothing concerns are left out before any shuffle.
            just_due = F.col("order_time") >= F.lit(before - limit)
            again = probably_within(due.where(~just_due), touched, "session_id").join(touched, ["session_id", "product_id"], "left_semi")
            due = due.where(just_due).unionByName(again)
            payments = probably_within(payments, due, "session_id")
        judged_orders(due.distinct(), payments).write.mode("overwrite").parquet(_batch_path(f"{state}/warnings", number))

    return _start(actions, "append", write, checkpoint, available_now, processing_time)


def read_unpaid_orders(spark: SparkSession, state_path: str) -> DataFrame:
    """The standing warnings: ``session_id``, ``product_id``, ``order_time`` and the session's smallest ``user_id``."""
    state = state_path.rstrip("/")
    warnings = _read_state(spark, f"{state}/warnings", WARNING_SCHEMA).groupBy("session_id", "product_id", "order_time")
    standing = warnings.agg(F.max_by("unpaid", "batch_id").alias("unpaid")).where("unpaid")
    visitors = _read_state(spark, f"{state}/visitors", VISITOR_STATE_SCHEMA).groupBy("session_id").agg(F.min("user_id").alias("user_id"))
    return standing.join(visitors, "session_id").select("session_id", "product_id", "order_time", "user_id")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that has arrived."""
    run_until_caught_up(query)
