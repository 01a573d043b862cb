"""End-to-end jobs: one request in, result tables out.

The session-analysis job builds a request's cohort once, checkpoints it to the shared
folder (cutting lineage, so a lost executor recomputes from the checkpoint rather than
from the log), and derives its five result tables from it. Small results that drive
later steps (the ten leading categories, the sampled and leading sessions) are read
back from the tables just written, so nothing is computed twice.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.keys import key_text, short_key
from clickpath.operators import categories, normalize, pages, sampling, sessions, stats
from clickpath.plans import sinks
from clickpath.plans.tasks import TaskParams, decode_task_params, load_task
from clickpath.session import fresh_folder, shared_dir
from clickpath.sources.tables import scan_actions_by_date

log = logging.getLogger(__name__)

JOB_RESULT_SCHEMA = "task_id bigint, table_name string, row_count bigint"
ALL_SESSION_TASKS_SCHEMA = (
    "task_id bigint, status string, session_aggr_stat_rows bigint, session_random_extract_rows bigint, "
    "session_detail_rows bigint, top10_category_rows bigint, top10_category_session_rows bigint"
)


@dataclass(frozen=True)
class SessionJobSettings:
    """Sizes of the session-analysis results."""

    sample_size: int = 100
    seed: int = 42
    top_n: int = 10
    top_k: int = 5


def request_actions(raw_actions: DataFrame, params: TaskParams, observation: Observation | None = None) -> DataFrame:
    """Usable typed actions in the request's date range (an absent bound is open), from the
    raw log or from a loaded action table."""
    in_range = scan_actions_by_date(raw_actions, params.start_date, params.end_date)
    return normalize.usable_actions(in_range, observation)


def summarise_log(spark: SparkSession, raw_actions: DataFrame, users: DataFrame) -> DataFrame:
    """The whole log as one row per session, for answering many requests; written to the shared folder.

    A request of any date range takes the days it needs from each row, so no request shuffles sessions.
    Session ids are shortened until the rows are read back.
    """
    folder = fresh_folder(spark, "sessions")
    actions = normalize.usable_actions(raw_actions).withColumn("session_id", short_key(F.col("session_id")))
    mentions = categories.session_category_mentions(actions, ["session_id", "date"])
    by_day = sessions.sessions_by_day(actions, mentions, users)
    by_day.write.parquet(folder)
    return spark.read.schema(by_day.schema).parquet(folder).withColumn("session_id", key_text(F.col("session_id")))


class SessionAnalysis:
    """One session-analysis request over an action log and a user table.

    Each ``write_*`` method writes one result table for the request and returns that
    task's rows as read back. With ``by_day`` (see :func:`summarise_log`), cohort and categories
    come from it instead of the log.
    """

    def __init__(self, spark: SparkSession, raw_actions: DataFrame, users: DataFrame, tasks: DataFrame,
                 task_id: int, output_root: str, settings: SessionJobSettings = SessionJobSettings(),
                 by_day: DataFrame | None = None):
        self.spark = spark
        self.params = load_task(tasks, task_id, "session")
        self.task_id = int(self.params.task_id)
        self.output_root = output_root
        self.settings = settings
        self.observation = Observation(f"actions_{self.task_id}_{uuid.uuid4().hex}")
        self.raw_in_range = scan_actions_by_date(raw_actions, self.params.start_date, self.params.end_date)
        self.actions = normalize.usable_actions(self.raw_in_range, self.observation)
        self.users = users
        self.by_day = by_day
        self._cohort = None
        self._mentions = None

    @property
    def cohort(self) -> DataFrame:
        """The request's cohort: filtered where the summarised sessions lie, or else computed once
        and checkpointed to the shared folder."""
        if self._cohort is None:
            if self.by_day is None:
                shared_dir(self.spark)
                joined = sessions.sessions_with_users(sessions.session_profiles(self.actions), self.users)
                self._cohort = sessions.filter_sessions(joined, self.params.cohort).checkpoint(eager=True)
            else:
                found = sessions.sessions_of_range(self.by_day, self.params.start_date, self.params.end_date)
                self._cohort = sessions.filter_sessions(found, self.params.cohort)
        return self._cohort

    def dropped_rows(self) -> int:
        """Unusable action rows in the request's range.

        Counted for free while the cohort is built; when adaptive execution skipped the
        action scan (an empty user side), they are counted by a two-column scan. A loaded
        action table holds none.
        """
        if normalize.is_typed(self.raw_in_range):
            return 0
        self.cohort
        try:
            metrics = self.observation.get
        except Exception:
            metrics = {}
        if "dropped" in metrics:
            return int(metrics["dropped"])
        rejects = normalize.action_log_rejects(self.raw_in_range.select(*self.raw_in_range.columns))
        return rejects.count()

    def _replace(self, rows: DataFrame, table: str) -> DataFrame:
        tagged = rows.withColumn("task_id", F.lit(self.task_id).cast("bigint"))
        return sinks.replace_task_rows(self.spark, tagged, self.output_root, table, self.task_id)

    def write_session_aggr_stat(self) -> DataFrame:
        return self._replace(sinks.session_aggr_stat_rows(stats.session_aggr_stat(self.cohort)), sinks.SESSION_AGGR_STAT)

    def sample(self) -> DataFrame:
        size, seed = self.settings.sample_size, self.settings.seed
        quotas = sampling.hourly_sample_quota(sampling.sessions_per_hour(self.cohort), size)
        return sampling.stratified_session_sample(self.cohort, quotas, seed)

    def write_session_random_extract(self) -> DataFrame:
        return self._replace(sinks.session_random_extract_rows(self.sample()), sinks.SESSION_RANDOM_EXTRACT)

    def cohort_actions(self) -> DataFrame:
        return sessions.cohort_actions(self.actions, self.cohort)

    @property
    def mentions(self) -> DataFrame:
        """Category mentions per cohort session and category, computed once and checkpointed.

        The actions are counted before the cohort is joined, so a session with a large
        share of the log reaches the join as one row per category. Summarised sessions hold
        their mentions, by log date too, and need neither join nor checkpoint."""
        if self._mentions is None:
            if self.by_day is None:
                mentions = categories.session_category_mentions(self.actions)
                self._mentions = sessions.of_cohort(mentions, self.cohort).checkpoint(eager=True)
            else:
                self._mentions = self.cohort.select("session_id", F.inline("mentions"))
        return self._mentions

    def write_top10_category(self) -> DataFrame:
        counts = categories.category_totals(self.mentions)
        top = categories.top_categories(counts, self.settings.top_n)
        return self._replace(sinks.top10_category_rows(top), sinks.TOP10_CATEGORY)

    def write_top10_category_session(self, top: DataFrame | None = None) -> DataFrame:
        top = self.write_top10_category() if top is None else top
        if self.by_day is None:
            leading = categories.top_category_session_clicks(self.mentions.where("click_count > 0"), top)
        else:
            leading = categories.leading_clicks(self.cohort, top)
        best = categories.top_sessions_per_category(leading, self.settings.top_k)
        return self._replace(sinks.top10_category_session_rows(best), sinks.TOP10_CATEGORY_SESSION)

    def chosen(self, extract: DataFrame, leaders: DataFrame) -> DataFrame:
        """The sampled and the leading sessions, whose actions the details list."""
        return extract.select("session_id").union(leaders.select("session_id")).distinct()

    def write_session_detail(self, extract: DataFrame | None = None, leaders: DataFrame | None = None) -> DataFrame:
        """Every in-range action of the sampled or leading sessions, each log row once."""
        extract = self.write_session_random_extract() if extract is None else extract
        leaders = self.write_top10_category_session() if leaders is None else leaders
        return self.write_details(sessions.actions_of_chosen_sessions(self.actions, self.chosen(extract, leaders)))

    def write_details(self, actions: DataFrame) -> DataFrame:
        return self._replace(sinks.session_detail_rows(actions), sinks.SESSION_DETAIL)

    def write_summaries(self) -> dict[str, DataFrame]:
        """Write all result tables but the details; each task's rows as read back."""
        top = self.write_top10_category()
        return {
            sinks.SESSION_AGGR_STAT: self.write_session_aggr_stat(),
            sinks.SESSION_RANDOM_EXTRACT: self.write_session_random_extract(),
            sinks.TOP10_CATEGORY: top,
            sinks.TOP10_CATEGORY_SESSION: self.write_top10_category_session(top),
        }

    def run(self) -> DataFrame:
        """Write all five result tables; one row per table with the task's row count."""
        written = self.write_summaries()
        written[sinks.SESSION_DETAIL] = self.write_session_detail(written[sinks.SESSION_RANDOM_EXTRACT], written[sinks.TOP10_CATEGORY_SESSION])
        if self.by_day is None:
            log.info("task %s: %s unusable action rows dropped", self.task_id, self.dropped_rows())
        return self.row_counts(written)

    def row_counts(self, written: dict[str, DataFrame]) -> DataFrame:
        counted = [
            rows.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(self.task_id).cast("bigint").alias("task_id"), F.lit(name).alias("table_name"), "row_count"
            )
            for name, rows in written.items()
        ]
        return reduce(DataFrame.unionByName, counted)


def run_session_analysis(spark: SparkSession, raw_actions: DataFrame, users: DataFrame, tasks: DataFrame,
                         task_id: int, output_root: str, settings: SessionJobSettings = SessionJobSettings()) -> DataFrame:
    """Run one session-analysis request end to end; see :class:`SessionAnalysis`."""
    return SessionAnalysis(spark, raw_actions, users, tasks, task_id, output_root, settings).run()


def _details_by_task(spark: SparkSession, raw_actions: DataFrame, chosen: list[tuple[TaskParams, DataFrame]]) -> DataFrame:
    """The in-range actions of many requests' chosen sessions with their ``task_id``, from one pass over the log.

    A request chooses at most a sample and a few leaders per category, so all choices are broadcast.
    """
    wanted = reduce(DataFrame.union, [
        few.select("session_id", F.lit(int(request.task_id)).cast("bigint").alias("task_id"),
                   F.lit(request.start_date).cast("date").alias("first_date"), F.lit(request.end_date).cast("date").alias("last_date"))
        for request, few in chosen
    ])
    firsts, lasts = ([getattr(request, bound) for request, _ in chosen] for bound in ("start_date", "end_date"))
    in_any = scan_actions_by_date(raw_actions, None if None in firsts else min(firsts), None if None in lasts else max(lasts))
    actions = normalize.usable_actions(in_any)
    in_own = F.expr("(first_date is null or date >= first_date) and (last_date is null or date <= last_date)")
    found = actions.join(F.broadcast(wanted), "session_id").where(in_own).select(*actions.columns, "task_id")
    folder = fresh_folder(spark, "details")
    found.write.partitionBy("task_id").parquet(folder)
    return spark.read.schema(found.schema).parquet(folder)


def run_session_requests(spark: SparkSession, raw_actions: DataFrame, users: DataFrame, tasks: DataFrame, requests: list[TaskParams],
                         output_root: str, settings: SessionJobSettings = SessionJobSettings(),
                         max_concurrent: int = 4) -> dict[int, dict[str, int]]:
    """Run many session requests; each task's row count per result table.

    The log is shuffled once, however many requests there are, to sum it up per session; each
    request filters these sessions where they lie. It is read again for the details of them all.
    Up to ``max_concurrent`` requests run at once.
    """
    if not requests:
        return {}
    by_day = summarise_log(spark, raw_actions, users)

    def summarise(request: TaskParams) -> tuple[SessionAnalysis, dict[str, DataFrame]]:
        analysis = SessionAnalysis(spark, raw_actions, users, tasks, request.task_id, output_root, settings, by_day)
        return analysis, analysis.write_summaries()

    done = run_concurrently(summarise, requests, max_concurrent)
    chosen = [analysis.chosen(written[sinks.SESSION_RANDOM_EXTRACT], written[sinks.TOP10_CATEGORY_SESSION]) for analysis, written in done]
    details = _details_by_task(spark, raw_actions, list(zip(requests, chosen, strict=True)))

    def finish(part: tuple[SessionAnalysis, dict[str, DataFrame]]) -> dict[str, int]:
        analysis, written = part
        written[sinks.SESSION_DETAIL] = analysis.write_details(details.where(F.col("task_id") == analysis.task_id))
        return {row["table_name"]: row["row_count"] for row in analysis.row_counts(written).collect()}

    return dict(zip((request.task_id for request in requests), run_concurrently(finish, done, max_concurrent), strict=True))


def run_page_flow(spark: SparkSession, raw_actions: DataFrame, tasks: DataFrame, task_id: int,
                  output_root: str) -> DataFrame:
    """Run one page-flow request: match its flow's pairs in its date range, all users,
    and replace its rows of ``page_split_convert_rate``; returns them as read back."""
    params = load_task(tasks, task_id, "page")
    actions = request_actions(raw_actions, params)
    if len(params.target_page_flow or ()) < 2:
        rates = spark.createDataFrame([], pages.RATE_SCHEMA)
    else:
        rates = pages.page_flow_rates(actions, pages.flow_pairs(spark, params.target_page_flow))
    tagged = rates.withColumn("task_id", F.lit(int(params.task_id)).cast("bigint"))
    return sinks.replace_task_rows(spark, tagged, output_root, sinks.PAGE_SPLIT_CONVERT_RATE, params.task_id)


def run_page_flows(spark: SparkSession, raw_actions: DataFrame, requests: list[TaskParams], output_root: str,
                   max_concurrent: int = 4) -> dict[int, DataFrame]:
    """Run many page-flow requests; each task's rows as read back.

    Requests of the same date range share one pass over its transitions: the pairs of all
    their flows are counted together, and each request takes its own from that small table.
    """
    shared_dir(spark)
    by_range: dict[tuple, list[TaskParams]] = {}
    for request in requests:
        by_range.setdefault((request.start_date, request.end_date), []).append(request)

    def run_range(same: list[TaskParams]) -> dict[int, DataFrame]:
        flows = [pages.flow_pairs(spark, request.target_page_flow) for request in same]
        pairs = reduce(DataFrame.union, flows).dropDuplicates(["from_page", "to_page"])
        rates = pages.page_flow_rates(request_actions(raw_actions, same[0]), pairs).drop("step", "split").checkpoint(eager=True)
        written = {}
        for request, flow in zip(same, flows, strict=True):
            rows = flow.join(rates, ["from_page", "to_page"]).select(
                F.lit(int(request.task_id)).cast("bigint").alias("task_id"), *pages.RATE_COLUMNS
            )
            written[request.task_id] = sinks.replace_task_rows(
                spark, rows, output_root, sinks.PAGE_SPLIT_CONVERT_RATE, request.task_id
            )
        return written

    parts = run_concurrently(run_range, list(by_range.values()), max_concurrent)
    return {task_id: rows for part in parts for task_id, rows in part.items()}


def _requests(tasks: DataFrame, task_type: str) -> list[TaskParams]:
    """The decoded requests of one type, unreadable ones included; the request table is small."""
    decoded = decode_task_params(tasks).where(F.col("task_type") == task_type)
    return [TaskParams.from_row(row) for row in decoded.orderBy("task_id").collect()]


def run_concurrently(work, items, max_concurrent: int) -> list:
    """Submit independent requests as concurrent Spark jobs from a few driver threads;
    the scheduler shares the executors among them. Results keep the input order."""
    if max_concurrent <= 1 or len(items) <= 1:
        return [work(item) for item in items]
    with ThreadPoolExecutor(max_workers=max_concurrent) as pool:
        return list(pool.map(work, items))


def run_all_session_tasks(spark: SparkSession, raw_actions: DataFrame, users: DataFrame, tasks: DataFrame,
                          output_root: str, settings: SessionJobSettings = SessionJobSettings(),
                          max_concurrent: int = 4) -> DataFrame:
    """Run every session request, as :func:`run_session_requests` does; invalid ones are reported as rejected, not run."""
    requests = _requests(tasks, "session")
    tables = [sinks.SESSION_AGGR_STAT, sinks.SESSION_RANDOM_EXTRACT, sinks.SESSION_DETAIL,
              sinks.TOP10_CATEGORY, sinks.TOP10_CATEGORY_SESSION]
    for request in requests:
        if not request.valid:
            log.warning("task %s rejected: unreadable parameters", request.task_id)
    valid = [request for request in requests if request.valid]
    counts = run_session_requests(spark, raw_actions, users, tasks, valid, output_root, settings, max_concurrent)
    rows = [
        (request.task_id, "done", *(counts[request.task_id][t] for t in tables)) if request.valid else (request.task_id, "rejected", *[None] * 5)
        for request in requests
    ]
    return spark.createDataFrame(rows, ALL_SESSION_TASKS_SCHEMA)


def run_all_page_tasks(spark: SparkSession, raw_actions: DataFrame, tasks: DataFrame, output_root: str,
                       max_concurrent: int = 4) -> DataFrame:
    """Run every valid page-flow request; returns the union of their result rows."""
    valid = []
    for request in _requests(tasks, "page"):
        if request.valid:
            valid.append(request)
        else:
            log.warning("task %s rejected: unreadable parameters", request.task_id)
    result = spark.createDataFrame([], "task_id bigint, " + pages.RATE_SCHEMA)
    for part in run_page_flows(spark, raw_actions, valid, output_root, max_concurrent).values():
        result = result.unionByName(part)
    return result


def run_product_analysis(spark: SparkSession, raw_actions: DataFrame, products: DataFrame, tasks: DataFrame,
                         task_id: int, output_root: str, top_n: int = 3) -> DataFrame:
    """Run one product request: each city's most clicked products in its date range,
    written to ``city_top3_product``; returns them as read back."""
    from clickpath.operators import products as product_ops

    params = load_task(tasks, task_id, "product")
    actions = request_actions(raw_actions, params)
    top = product_ops.top_products_per_city(product_ops.city_product_clicks(actions), products, top_n)
    tagged = top.withColumn("task_id", F.lit(int(params.task_id)).cast("bigint"))
    return sinks.replace_task_rows(spark, tagged, output_root, sinks.CITY_TOP3_PRODUCT, params.task_id)
