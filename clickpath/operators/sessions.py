"""Sessions: per-session summaries, user enrichment and the cohort filters.

A session is every action sharing a ``session_id``; the id comes from the log. Summary
and interest sets are one grouped aggregate, planned with map-side partial aggregation,
so a crawler session holding a large share of the log is pre-combined in every task
before the shuffle instead of landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.session import fresh_folder
from clickpath.sources.tables import as_date

SUMMARY_COLUMNS = ["session_id", "user_id", "start_time", "end_time", "visit_length", "step_length"]
INTEREST_COLUMNS = ["search_keywords", "click_category_ids"]
USER_COLUMNS = ["age", "professional", "city", "sex"]
PROFILE_COLUMNS = SUMMARY_COLUMNS + INTEREST_COLUMNS
SESSION_USER_COLUMNS = PROFILE_COLUMNS + USER_COLUMNS


def in_date_range(actions: DataFrame, start=None, end=None) -> DataFrame:
    """Typed actions whose log ``date`` lies in ``start..end``; an absent bound is open."""
    start, end = as_date(start), as_date(end)
    condition = F.lit(True)
    if start is not None:
        condition = condition & (F.col("date") >= F.lit(start))
    if end is not None:
        condition = condition & (F.col("date") <= F.lit(end))
    return actions.where(condition)


def session_profiles(actions: DataFrame) -> DataFrame:
    """One row per session: summary and interest sets in a single aggregate.

    ``user_id`` is the smallest non-null user of the session; ``visit_length`` the
    whole seconds from first to last action; ``step_length`` the number of actions of
    any kind. Keywords are the distinct non-empty search texts and categories the
    distinct clicked ids, both sorted ascending (keywords by code point), never null.
    """
    return _with_visit_length(_summarised(actions, "session_id"))


def _summarised(actions: DataFrame, *keys: str) -> DataFrame:
    keyword = F.nullif(F.col("search_keyword"), F.lit(""))
    return actions.groupBy(*keys).agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
        F.array_sort(F.collect_set(keyword)).alias("search_keywords"),
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
    )


def _with_visit_length(grouped: DataFrame) -> DataFrame:
    return grouped.withColumn(
        "visit_length", F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time"))
    ).select(*PROFILE_COLUMNS)


def sessions_by_day(actions: DataFrame, mentions: DataFrame, users: DataFrame) -> DataFrame:
    """One row per session with all it did, by log date, from which the sessions of any date range
    follow without another shuffle.

    ``days`` holds a summary of each date with the attributes of its user, and ``mentions`` the
    counts of each date and category (``mentions`` is given by session, date and category). So a
    crawler session's row is bounded by the calendar and the categories, not by its actions.
    """
    attributes = users.groupBy("user_id").agg(F.collect_list(F.struct(*USER_COLUMNS)).alias("users"))
    daily = _summarised(actions, "session_id", "date").join(attributes, "user_id", "left")
    day = F.struct("date", "user_id", "users", "start_time", "end_time", "step_length", "search_keywords")
    mention = F.struct("date", "category_id", "click_count", "order_count", "pay_count")
    parts = daily.select("session_id", day.alias("day")).unionByName(mentions.select("session_id", mention.alias("mention")), allowMissingColumns=True)
    return parts.groupBy("session_id").agg(F.collect_list("day").alias("days"), F.collect_list("mention").alias("mentions"))


def sessions_of_range(by_day: DataFrame, start=None, end=None) -> DataFrame:
    """:func:`sessions_with_users` for a date range, from :func:`sessions_by_day`, and the sessions'
    ``mentions`` in that range."""
    start, end = as_date(start), as_date(end)

    def within(entry: Column) -> Column:
        after = F.lit(True) if start is None else entry["date"] >= F.lit(start)
        return after if end is None else after & (entry["date"] <= F.lit(end))

    def each(column: str, field: str) -> Column:
        return F.transform(column, lambda entry: entry[field])

    named = F.filter("days", lambda day: day["user_id"].isNotNull())
    clicked = F.filter("mentions", lambda mention: mention["click_count"] > 0)
    found = by_day.select("session_id", F.filter("days", within).alias("days"), F.filter("mentions", within).alias("mentions")).where(F.size("days") > 0)
    found = found.withColumn("user", F.array_min(F.transform(named, lambda day: F.struct(day["user_id"].alias("user_id"), day["users"].alias("users")))))
    return found.select(
        "session_id",
        "user.user_id",
        F.array_min(each("days", "start_time")).alias("start_time"),
        F.array_max(each("days", "end_time")).alias("end_time"),
        F.aggregate("days", F.lit(0).cast("bigint"), lambda steps, day: steps + day["step_length"]).alias("step_length"),
        F.array_sort(F.array_distinct(F.flatten(each("days", "search_keywords")))).alias("search_keywords"),
        F.array_sort(F.array_distinct(F.transform(clicked, lambda mention: mention["category_id"]))).alias("click_category_ids"),
        "mentions",
        F.inline("user.users"),
    ).withColumn("visit_length", F.timestamp_diff("SECOND", F.col("start_time"), F.col("end_time"))).select(*SESSION_USER_COLUMNS, "mentions")


def session_summary(actions: DataFrame) -> DataFrame:
    """Per session: user, first and last action time, visit length and step count."""
    return session_profiles(actions).select(*SUMMARY_COLUMNS)


def session_interest_sets(actions: DataFrame) -> DataFrame:
    """Per session: the distinct searched keywords and the distinct clicked categories."""
    return session_profiles(actions).select("session_id", *INTEREST_COLUMNS)


def sessions_with_users(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Attach age, occupation, city and sex; sessions of unknown users are dropped.

    A plain equi-join on ``user_id``: adaptive execution broadcasts the user side when
    its measured size allows and otherwise shuffles both sides, splitting skewed keys.
    """
    attributes = users.select("user_id", *USER_COLUMNS)
    return profiles.join(attributes, "user_id", "inner").select(*SESSION_USER_COLUMNS)


# --- cohort filters -----------------------------------------------------------------


def age_condition(start_age: int | None, end_age: int | None) -> Column | None:
    """Inclusive age range; applies only when both bounds are given. Null age fails."""
    if start_age is None or end_age is None:
        return None
    return F.col("age").between(F.lit(start_age), F.lit(end_age))


def in_list_condition(column: str, values: Sequence | None) -> Column | None:
    """Exact, case-sensitive membership; null fails. No condition for an absent list."""
    if not values:
        return None
    return F.coalesce(F.col(column).isin(list(values)), F.lit(False))


def equals_condition(column: str, value: str | None) -> Column | None:
    """Exact equality; null fails. No condition for an absent value."""
    if value is None or value == "":
        return None
    return F.coalesce(F.col(column) == F.lit(value), F.lit(False))


def overlaps_condition(column: str, values: Sequence | None, element_type: str) -> Column | None:
    """The session's set shares a value with ``values``; an empty set fails."""
    if not values:
        return None
    wanted = F.array(*[F.lit(v) for v in values]).cast(f"array<{element_type}>")
    return F.coalesce(F.arrays_overlap(F.col(column), wanted), F.lit(False))


def filter_age_range(sessions: DataFrame, start_age: int | None, end_age: int | None) -> DataFrame:
    condition = age_condition(start_age, end_age)
    return sessions if condition is None else sessions.where(condition)


def filter_professionals(sessions: DataFrame, professionals: Sequence[str] | None) -> DataFrame:
    condition = in_list_condition("professional", professionals)
    return sessions if condition is None else sessions.where(condition)


def filter_cities(sessions: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    """The user's home city (``user_info.city``); the action's ``city_id`` plays no part."""
    condition = in_list_condition("city", cities)
    return sessions if condition is None else sessions.where(condition)


def filter_sex(sessions: DataFrame, sex: str | None) -> DataFrame:
    condition = equals_condition("sex", sex)
    return sessions if condition is None else sessions.where(condition)


def filter_keywords(sessions: DataFrame, keywords: Sequence[str] | None) -> DataFrame:
    """Sessions that searched any listed keyword, matched whole and exactly."""
    condition = overlaps_condition("search_keywords", keywords, "string")
    return sessions if condition is None else sessions.where(condition)


def filter_click_categories(sessions: DataFrame, category_ids: Sequence[int] | None) -> DataFrame:
    """Sessions that clicked any listed category."""
    condition = overlaps_condition("click_category_ids", category_ids, "bigint")
    return sessions if condition is None else sessions.where(condition)


@dataclass(frozen=True)
class CohortFilter:
    """The demographic and behavioural conditions of a request; None means absent."""

    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sex: str | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None

    def condition(self) -> Column:
        """The conjunction of every supplied condition (true when none is supplied)."""
        parts = [
            age_condition(self.start_age, self.end_age),
            in_list_condition("professional", self.professionals),
            in_list_condition("city", self.cities),
            equals_condition("sex", self.sex),
            overlaps_condition("search_keywords", self.keywords, "string"),
            overlaps_condition("click_category_ids", self.category_ids, "bigint"),
        ]
        condition = F.lit(True)
        for part in parts:
            if part is not None:
                condition = condition & part
        return condition


def filter_sessions(sessions: DataFrame, cohort: CohortFilter) -> DataFrame:
    """The cohort: sessions passing every condition the request supplies.

    User conditions are evaluated on the joined frame; Catalyst pushes the ones on
    user columns below the join into the user scan.
    """
    return sessions.where(cohort.condition())


def cohort_actions(actions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Every action of the cohort's sessions, repeated rows kept (a left semi-join).

    The cohort's session ids are written first. Read back, they are shuffled for the join
    alone, so adaptive execution can broadcast them if they are few and otherwise split
    the partition of a crawler session; it can't split one that also serves the grouping
    by which the cohort was made.
    """
    spark, folder = cohort.sparkSession, fresh_folder(cohort.sparkSession, "cohort")
    ids = cohort.select("session_id")
    ids.write.parquet(folder)
    return actions.join(spark.read.schema(ids.schema).parquet(folder), "session_id", "left_semi").select(*actions.columns)


def of_cohort(counts: DataFrame, cohort: DataFrame) -> DataFrame:
    """The rows of the cohort's sessions among counts that hold few rows per session."""
    return counts.join(cohort.select("session_id"), "session_id", "left_semi").select(*counts.columns)


def actions_of_chosen_sessions(actions: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every action of a few chosen sessions, each log row once.

    ``chosen`` must be bounded by construction (a sample of at most ``size`` sessions,
    or ``k`` sessions for each of ``n`` categories), so it is broadcast and the action
    log is filtered where it lies, without shuffling it.
    """
    columns = actions.columns
    few = F.broadcast(chosen.select("session_id").distinct())
    return actions.join(few, "session_id", "left_semi").select(*columns)
