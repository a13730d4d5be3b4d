"""Column names and schemas of the three layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The four fields of the collection contract, in contract order.
CONTRACT_FIELDS = ("user_id", "event_type", "item_id", "timestamp")

# An event has no id; its identity is this key (NULLs compare equal).
EVENT_KEY = ("user_id", "event_type", "item_id", "event_timestamp")

SILVER_COLUMNS = ("user_id", "event_type", "item_id", "event_timestamp", "processing_timestamp")
GOLD_KEY = ("user_id", "event_type")

# Raw events as declared on read: four nullable strings, never inferred.
BRONZE_EVENT_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in CONTRACT_FIELDS])

SILVER_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("item_id", T.StringType(), True),
    T.StructField("event_timestamp", T.TimestampType(), True),
    T.StructField("processing_timestamp", T.TimestampType(), True),
])

# Silver as stored, with the UTC event date that its folders are named for.
DATED_SILVER_SCHEMA = T.StructType([*SILVER_SCHEMA, T.StructField("event_date", T.DateType(), True)])

DAILY_SUMMARY_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType(), True),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("n_events", T.LongType(), True),
])

GOLD_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("event_count", T.LongType(), False),
])

# One row per raw object, the layout of the raw bucket's listing.
BRONZE_OBJECT_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType(), True),
    T.StructField("written_at", T.TimestampType(), True),
    T.StructField("content_type", T.StringType(), True),
    T.StructField("content", T.StringType(), True),
])

# Raw objects as stored: the request that landed each one, and its UTC write date.
STORED_OBJECT_SCHEMA = T.StructType([
    *BRONZE_OBJECT_SCHEMA,
    T.StructField("request_id", T.StringType(), True),
    T.StructField("written_date", T.DateType(), True),
])

# Event types the funnel and activity jobs recognise; matched exactly.
VIEW, CART, PURCHASE = "view_item", "add_to_cart", "purchase"
