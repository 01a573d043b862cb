"""Column expressions shared by the operators: parsing, id lists, ratios and buckets."""

from clickpath.functions.parsing import action_time_or_null, int_items, log_date, text_items
from clickpath.functions.ratios import half_up_ratio, int_div

__all__ = ["action_time_or_null", "half_up_ratio", "int_div", "int_items", "log_date", "text_items"]
