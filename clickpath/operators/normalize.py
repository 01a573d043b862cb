"""From the raw action log to typed actions, and the rows that cannot be used.

A raw row is usable when it has a session id and a real local action time. Usable rows
become the canonical action frame: date and time typed, id lists parsed into arrays.
Unusable rows keep their raw columns plus the reason they were rejected, so the two
outputs always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from clickpath.functions.parsing import action_time_or_null, int_items, log_date
from clickpath.schemas import ACTION_COLUMNS, ID_LIST_COLUMNS, RAW_ACTION_COLUMNS


def rejection_reason(parsed_time: Column | None = None) -> Column:
    """Why a raw row is unusable, or null when it is usable.

    ``parsed_time`` is the already parsed action time, when the caller has it.
    """
    session = F.col("session_id")
    parsed = action_time_or_null(F.col("action_time")) if parsed_time is None else parsed_time
    return F.when(session.isNull() | (session == ""), F.lit("no_session")).when(parsed.isNull(), F.lit("bad_time"))


def _typed_columns() -> list[Column]:
    lists = {name: int_items(F.col(name)).alias(name) for name in ID_LIST_COLUMNS}
    typed = {
        "date": log_date(F.col("date")).alias("date"),
        "action_time": F.col("_time").alias("action_time"),
        **lists,
    }
    return [typed.get(name, F.col(name)) for name in ACTION_COLUMNS]


def normalize_actions(raw_actions: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Usable raw rows as typed actions; repeated rows stay repeated.

    ``observation`` reports ``rows`` (raw rows read) and ``dropped`` (rows rejected)
    once the result has been computed: an :class:`~pyspark.sql.Observation` receives
    them directly; a name publishes them under that name to Spark's query listeners
    and event log on every action.
    """
    flagged = raw_actions.withColumn("_time", action_time_or_null(F.col("action_time"))).withColumn(
        "_reason", rejection_reason(F.col("_time"))
    )
    if observation is not None:
        flagged = flagged.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.count("_reason").alias("dropped"),
        )
    return flagged.where(F.col("_reason").isNull()).select(*_typed_columns())


def is_typed(actions: DataFrame) -> bool:
    """Whether the frame is already typed, as a loaded action table is."""
    return isinstance(actions.schema["action_time"].dataType, TimestampNTZType)


def usable_actions(actions: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Typed actions from either form of the log: a loaded table as it is, the raw log normalised."""
    return actions if is_typed(actions) else normalize_actions(actions, observation)


def action_log_rejects(raw_actions: DataFrame) -> DataFrame:
    """Raw rows that :func:`normalize_actions` drops, unchanged, with their ``reason``."""
    return (
        raw_actions.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(*RAW_ACTION_COLUMNS, "reason")
    )
