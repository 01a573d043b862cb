"""Exact half-up rounding of a share to two decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(count: Column, total: Column) -> Column:
    """``count / total`` rounded half-up to two places, computed in integers.

    ``floor((200 * count + total) / (2 * total)) / 100`` is exact for any counts, so
    29/200 gives 0.15 and 3/40 gives 0.08, where rounding the binary double would not.
    Null when ``total`` is 0 or null.
    """
    count = count.cast("bigint")
    total = total.cast("bigint")
    numerator = count * F.lit(200) + total
    denominator = total * F.lit(2)
    # numerator - pmod(numerator, denominator) is an exact multiple of denominator
    whole = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")
    return F.when(total > 0, whole.cast("double") / F.lit(100.0))


def int_div(numerator: Column, denominator: Column) -> Column:
    """Exact integer division of non-negative bigints (SQL ``div``); null for a 0 divisor."""
    numerator = numerator.cast("bigint")
    denominator = denominator.cast("bigint")
    whole = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(denominator != 0, whole.cast("bigint"))
