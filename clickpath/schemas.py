"""Declared schemas of the input tables and of the canonical action frame.

Inputs are always read with these schemas; nothing is inferred.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_ACTION_SCHEMA = StructType(
    [
        StructField("date", StringType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", StringType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
        StructField("order_category_ids", StringType()),
        StructField("order_product_ids", StringType()),
        StructField("pay_category_ids", StringType()),
        StructField("pay_product_ids", StringType()),
        StructField("city_id", LongType()),
    ]
)

ACTION_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", TimestampNTZType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
        StructField("order_category_ids", ArrayType(LongType())),
        StructField("order_product_ids", ArrayType(LongType())),
        StructField("pay_category_ids", ArrayType(LongType())),
        StructField("pay_product_ids", ArrayType(LongType())),
        StructField("city_id", LongType()),
    ]
)

USER_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("username", StringType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("professional", StringType()),
        StructField("city", StringType()),
        StructField("sex", StringType()),
    ]
)

PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("extend_info", StringType()),
    ]
)

TASK_SCHEMA = StructType(
    [
        StructField("task_id", LongType()),
        StructField("task_name", StringType()),
        StructField("create_time", StringType()),
        StructField("start_time", StringType()),
        StructField("finish_time", StringType()),
        StructField("task_type", StringType()),
        StructField("task_status", StringType()),
        StructField("task_param", StringType()),
    ]
)

RAW_ACTION_COLUMNS = RAW_ACTION_SCHEMA.fieldNames()
ACTION_COLUMNS = ACTION_SCHEMA.fieldNames()
ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]
