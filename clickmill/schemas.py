"""Explicit schemas of the stored tables and of the typed event views.

Every read passes one of these, so nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_TYPES = ("page_view", "add_to_cart", "order_placed")
PAGE_VIEW, ADD_TO_CART, ORDER_PLACED = EVENT_TYPES

EVENTS_TOPIC = "storefront.events"
INGEST_GROUP = "storefront-ingest-v1"

# Topic records as retained by the broker.
EVENT_MESSAGES = T.StructType([
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The stored raw table the ingest jobs append to.
RAW_EVENTS = T.StructType([
    T.StructField("event_json", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("src_offset", T.LongType()),
])

# Lines of uploaded JSON-lines files.
EVENT_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

# Raw rows stored from uploaded files.
RAW_FILE_EVENTS = T.StructType([
    T.StructField("event_json", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

# Log of committed consumer positions.
GROUP_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("src_partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("commit_metadata", T.StringType()),
])

# Typed events: every raw row projected to columns.
PARSED_EVENT_COLUMNS = (
    "user_id", "session_id", "event_type", "sku", "price", "event_at", "ingested_at",
    "src_partition", "src_offset",
)

# The staging model's columns.
STAGED_EVENT_COLUMNS = (
    "user_id", "session_id", "event_type", "sku", "price", "event_at", "ingested_at",
)

TABLE_SCHEMAS = {
    "event_messages": EVENT_MESSAGES,
    "raw_events": RAW_EVENTS,
    "event_files": EVENT_FILES,
    "group_offsets": GROUP_OFFSETS,
}
