"""Running totals over a whole table in order, without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.session import fresh_folder

_PART = 33  # Spark numbers the rows of a task from its partition's number times 2 ** 33


def with_running_totals(frame: DataFrame, order: Sequence[Column], amounts: dict[str, Column]) -> DataFrame:
    """The rows with, for each of ``amounts``, its sum over all rows up to their own in ``order``.

    Rows are dealt to tasks by ranges of ``order`` and written once. Each task then adds up its own
    rows; what lies before them comes from a table with one row per task. Rows that are equal in
    ``order`` follow each other in any order.
    """
    folder = fresh_folder(frame.sparkSession, "ordered")
    own = frame.columns
    ranged = frame.select("*", *(amount.cast("long").alias(f"amount of {name}") for name, amount in amounts.items()))
    ranged = ranged.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place in order", F.monotonically_increasing_id())
    ranged.write.parquet(folder)
    rows = frame.sparkSession.read.schema(ranged.schema).parquet(folder).withColumn("part of order", F.shiftright("place in order", _PART))
    parts = rows.groupBy("part of order").agg(*(F.sum(f"amount of {name}").alias(f"sum of {name}") for name in amounts))
    before = Window.orderBy("part of order").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part of order", *(F.coalesce(F.sum(f"sum of {name}").over(before), F.lit(0)).alias(f"before {name}") for name in amounts))
    within = Window.partitionBy("part of order").orderBy("place in order").rowsBetween(Window.unboundedPreceding, 0)
    totals = (F.col(f"before {name}") + F.sum(f"amount of {name}").over(within) for name in amounts)
    return rows.join(F.broadcast(parts), "part of order").select(*own, *(total.alias(name) for name, total in zip(amounts, totals, strict=True)))
