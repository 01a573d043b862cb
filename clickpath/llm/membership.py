"""Semi and anti joins of wide rows against long lists of ids, without shuffling most of the rows.

The ids set bits of a map of fixed size, which is broadcast. A row whose bit is not set is surely
not in the list; only the others are joined. A list too long for the map makes it useless, not wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25  # 4 MB


def _split(frame: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """The frame with its bit maps, and whether a row's id may be in the list."""
    place = lambda value: F.pmod(F.xxhash64(value.cast("long")), F.lit(BITS))
    listed = place(ids[key])
    maps = ids.groupBy(F.bitmap_bucket_number(listed).alias("id map number")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(listed)).alias("id map"))
    own = place(frame[key])
    position = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("id map", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = frame.join(F.broadcast(maps), F.bitmap_bucket_number(own) == F.col("id map number"), "left")
    return joined, F.coalesce(F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1, F.lit(False))


def probably_within(frame: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose text ``key`` is in ``ids``, and a few others, without shuffling any: for use ahead of an exact join."""
    keyed = frame.withColumn("key hash", F.xxhash64(key))
    joined, possible = _split(keyed, ids.select(F.xxhash64(key).alias("key hash")), "key hash")
    return joined.where(possible).select(*(keyed[c] for c in frame.columns))


def within(frame: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose ``key`` is in ``ids``."""
    joined, possible = _split(frame, ids, key)
    return joined.filter(possible).select(*(frame[c] for c in frame.columns)).join(ids.select(key), key, "left_semi").select(*frame.columns)


def without(frame: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose ``key`` is null or not in ``ids``."""
    joined, possible = _split(frame, ids, key)
    joined = joined.select(*(frame[c] for c in frame.columns), possible.alias("possibly listed"))
    listed = joined.filter("`possibly listed`").drop("possibly listed").join(ids.select(key), key, "left_anti")
    return joined.filter("not `possibly listed`").drop("possibly listed").union(listed.select(*frame.columns))
