"""Category rankings over a cohort's actions.

Every click, order item and payment item is one category mention. Counting all three
kinds is one explode and one grouped aggregate (partial aggregation per task, so a
hot category costs one small partial row per task), instead of three scans and
three joins. Rankings use a partial top-k before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.ordering import number_in_order

MENTION_TYPE = "array<struct<category_id:bigint,kind:string>>"



def rank_order() -> list[Column]:
    """Clicks, then orders, then payments, all descending; ties by ascending id."""
    return [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").asc(),
    ]


COUNT_COLUMNS = ["category_id", "click_count", "order_count", "pay_count"]
RANKED_COLUMNS = ["rank"] + COUNT_COLUMNS


def _mentions() -> Column:
    click = F.col("click_category_id")
    clicks = F.when(
        click.isNotNull(), F.array(F.struct(click.alias("category_id"), F.lit("click").alias("kind")))
    )

    def items(column: str, kind: str) -> Column:
        return F.transform(
            F.col(column), lambda item: F.struct(item.alias("category_id"), F.lit(kind).alias("kind"))
        )

    empty = F.array().cast(MENTION_TYPE)
    return F.concat(
        F.coalesce(clicks, empty),
        F.coalesce(items("order_category_ids", "order"), empty),
        F.coalesce(items("pay_category_ids", "pay"), empty),
    )


def category_events(actions: DataFrame, keys: Sequence[str] = ("session_id",)) -> DataFrame:
    """One row per mention: the ``keys``, ``category_id`` and ``kind`` (click, order or pay).

    An id repeated in a list, or a repeated log row, gives repeated rows.
    """
    return actions.select(*keys, F.inline(_mentions()))


def category_counts(actions: DataFrame) -> DataFrame:
    """Each mentioned category with its click, order and payment counts (0 if none)."""
    kind = F.col("kind")
    return category_events(actions).groupBy("category_id").agg(
        F.count_if(kind == "click").alias("click_count"),
        F.count_if(kind == "order").alias("order_count"),
        F.count_if(kind == "pay").alias("pay_count"),
    )


def session_category_mentions(actions: DataFrame, keys: Sequence[str] = ("session_id",)) -> DataFrame:
    """Click, order and payment mentions per session (or other ``keys``) and category: one
    pre-aggregate from which both the category totals and the per-session clicks follow."""
    kind = F.col("kind")
    return category_events(actions, keys).groupBy(*keys, "category_id").agg(
        F.count_if(kind == "click").alias("click_count"),
        F.count_if(kind == "order").alias("order_count"),
        F.count_if(kind == "pay").alias("pay_count"),
    )


def category_totals(mentions: DataFrame) -> DataFrame:
    """:func:`category_counts` from per-session mentions."""
    return mentions.groupBy("category_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ["click_count", "order_count", "pay_count"]]
    )


def leading_clicks(sessions: DataFrame, top: DataFrame) -> DataFrame:
    """:func:`top_category_session_clicks` from one row per session that holds its ``mentions`` by date.

    ``top`` has a few rows, so each session adds up its clicks on them where it lies.
    """
    leading = F.broadcast(top.agg(F.collect_list("category_id").alias("leading")))

    def clicks(category: Column) -> Column:
        return F.aggregate("mentions", F.lit(0).cast("bigint"), lambda n, seen: n + F.when(seen["category_id"] == category, seen["click_count"]).otherwise(0))

    counts = F.transform("leading", lambda category: F.struct(category.alias("category_id"), clicks(category).alias("click_count")))
    return sessions.crossJoin(leading).select("session_id", F.inline(counts)).where(F.col("click_count") > 0)


def session_clicks(mentions: DataFrame) -> DataFrame:
    """:func:`session_category_clicks` from per-session mentions."""
    return mentions.where(F.col("click_count") > 0).select("category_id", "session_id", "click_count")


def category_click_counts(actions: DataFrame) -> DataFrame:
    """Click rows per clicked category; a null category is no click."""
    return (
        actions.where(F.col("click_category_id").isNotNull())
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def _item_counts(actions: DataFrame, column: str, alias: str) -> DataFrame:
    return (
        actions.where(F.size(F.col(column)) > 0)
        .select(F.explode(column).alias("category_id"))
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias(alias))
    )


def category_order_counts(actions: DataFrame) -> DataFrame:
    """Order mentions per category; an id twice in one list counts twice."""
    return _item_counts(actions, "order_category_ids", "order_count")


def category_pay_counts(actions: DataFrame) -> DataFrame:
    """Payment mentions per category; an id twice in one list counts twice."""
    return _item_counts(actions, "pay_category_ids", "pay_count")


def visited_categories(actions: DataFrame) -> DataFrame:
    """The distinct categories clicked, ordered or paid for."""
    return category_events(actions).select("category_id").distinct()


def category_ranking(counts: DataFrame) -> DataFrame:
    """All categories with ``rank`` 1, 2, ... (no gaps, no shared ranks) in rank order.

    Numbered by range-partitioned chunks, so no single task sorts every category.
    """
    ranked = number_in_order(counts.select(*COUNT_COLUMNS), rank_order(), position="rank")
    return ranked.select(*RANKED_COLUMNS)


def top_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` categories in rank order, with their rank.

    ``orderBy().limit(n)`` plans as a per-task top-n merged once (TakeOrderedAndProject);
    only those ``n`` rows are numbered.
    """
    leading = counts.select(*COUNT_COLUMNS).orderBy(*rank_order()).limit(n)
    ranked = leading.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())))
    return ranked.select(*RANKED_COLUMNS)


def session_category_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per (category, session); rows with no clicked category are skipped."""
    return (
        actions.where(F.col("click_category_id").isNotNull())
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def top_category_session_clicks(clicks: DataFrame, top: DataFrame) -> DataFrame:
    """Per-session click counts of the leading categories only.

    ``top`` holds at most ``n`` rows by construction, so broadcasting it is bounded.
    """
    return clicks.join(F.broadcast(top.select("category_id")), "category_id", "left_semi")


def top_sessions_per_category(clicks: DataFrame, k: int = 5) -> DataFrame:
    """For each category present, its ``k`` sessions with most clicks (ties by id).

    The ``rank <= k`` filter lets Spark keep only ``k`` rows per category in each task
    before the shuffle (WindowGroupLimit), so a hot category ships few rows. A row given
    twice takes one rank, not two.
    """
    window = Window.partitionBy("category_id").orderBy(F.col("click_count").desc(), F.col("session_id"))
    ranked = clicks.withColumn("rank", F.dense_rank().over(window)).where(F.col("rank") <= k)
    return ranked.select("category_id", "rank", "session_id", "click_count").distinct()
