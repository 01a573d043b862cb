"""Session ids in fewer bytes, for shuffles of many small rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_key(text: Column) -> Column:
    """The text as bytes, different for different texts; :func:`key_text` gives it back.

    Ids are often hashes or UUIDs, whose hex digits take half the room in binary, where the
    compression of a shuffle gains little. Any other text keeps its bytes. The first byte tells which.
    """
    digits = F.unhex(text)
    return F.when(F.lower(F.hex(digits)) == text, F.concat(F.expr("X'01'"), digits)).otherwise(F.concat(F.expr("X'00'"), text.cast("binary")))


def key_text(key: Column) -> Column:
    """The text that :func:`short_key` made ``key`` of."""
    rest = F.substring(key, 2, 2**31 - 1)
    return F.when(F.substring(key, 1, 1) == F.expr("X'01'"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
