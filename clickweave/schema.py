"""Explicit schemas of the raw tables and the column groups jobs refer to."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The action log as the site delivers it: everything nullable, times as text.
VISIT_ACTIONS = StructType(
    [
        StructField("action_date", StringType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", StringType()),
        StructField("action", StringType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
        StructField("order_category_id", LongType()),
        StructField("order_product_id", LongType()),
        StructField("pay_category_id", LongType()),
        StructField("pay_product_id", LongType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

ACTION_COLUMNS = [f.name for f in VISIT_ACTIONS.fields]

# Two rows describe the same action when they agree on these columns; a
# redelivery differs only in arrival_ts and possibly action_date.
ACTION_IDENTITY = [c for c in ACTION_COLUMNS if c not in ("arrival_ts", "action_date")]

# The typed log kept by the ingest job.
TYPED_ACTIONS = StructType(
    [
        StructField("action_date", DateType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("page_id", LongType()),
        StructField("action_time", TimestampNTZType()),
        StructField("action", StringType()),
        StructField("search_keyword", StringType()),
        StructField("click_category_id", LongType()),
        StructField("click_product_id", LongType()),
        StructField("order_category_id", LongType()),
        StructField("order_product_id", LongType()),
        StructField("pay_category_id", LongType()),
        StructField("pay_product_id", LongType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

SITE_USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("user_name", StringType()),
        StructField("sex", StringType()),
        StructField("age", IntegerType()),
        StructField("profession", StringType()),
        StructField("city_id", IntegerType()),
    ]
)

USER_COLUMNS = [f.name for f in SITE_USERS.fields]

TYPED_USERS = StructType(SITE_USERS.fields + [StructField("age_ok", BooleanType())])

ANALYSIS_TASKS = StructType(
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

# The three actions that carry a category and a product, with their columns.
CATEGORY_COLUMN = {
    "click": "click_category_id",
    "order": "order_category_id",
    "pay": "pay_category_id",
}
PRODUCT_COLUMN = {
    "click": "click_product_id",
    "order": "order_product_id",
    "pay": "pay_product_id",
}

# The four action values a valid row may carry, exactly as written.
VALID_ACTIONS = ["click", "searchkeys", "order", "pay"]
