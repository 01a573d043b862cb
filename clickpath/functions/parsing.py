"""Parsing of the raw action log's text columns into typed values.

All parsers are null-safe built-in expressions (no Python UDFs), so they stay inside
whole-stage code generation and never raise under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable action time: yyyy-MM-dd, one space, a one- or two-digit hour, then mm:ss.
ACTION_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}\z"

# One item of a comma-separated id list after trimming: a base-10 integer.
INTEGER_ITEM_PATTERN = r"^[+-]?[0-9]+\z"


def action_time_or_null(text: Column) -> Column:
    """The action time as a zone-less timestamp, or null when it is not a real local time.

    The pattern guard rejects other layouts (``T`` or ``/`` separators, epoch seconds);
    the cast after padding the hour rejects impossible days and hours. Once the
    pattern holds, an 18-character text is exactly one with a one-digit hour.
    """
    padded = F.when(
        F.length(text) == 18, F.concat(F.substring(text, 1, 11), F.lit("0"), F.substring(text, 12, 7))
    ).otherwise(text)
    return F.when(text.rlike(ACTION_TIME_PATTERN), padded.try_cast("timestamp_ntz"))


def log_date(text: Column) -> Column:
    """The log's partition day, ``yyyy-MM-dd`` text, as a date (null if unreadable)."""
    return text.try_cast("date")


def int_items(text: Column) -> Column:
    """Split a comma list into 64-bit integers: items trimmed, non-integers skipped.

    Order and repeats are kept; null stays null and text with no usable item gives an
    empty array.
    """
    items = F.transform(F.split(text, ","), lambda item: F.trim(item))
    numeric = F.filter(items, lambda item: item.rlike(INTEGER_ITEM_PATTERN))
    values = F.transform(numeric, lambda item: item.try_cast("bigint"))
    return F.filter(values, lambda value: value.isNotNull())



def text_items(text: Column) -> Column:
    """Split a comma list into its non-empty items, kept exactly (case and spaces)."""
    return F.filter(F.split(text, ","), lambda item: item != "")
