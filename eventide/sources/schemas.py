"""Declared schemas of the raw inputs.

Jobs never infer a schema from data: every reader binds these types.
"""

from pyspark.sql.types import (
    BinaryType, BooleanType, ByteType, DecimalType, FloatType, IntegerType,
    LongType, ShortType, StringType, StructField, StructType, TimestampType,
)

HASH = DecimalType(20, 0)  # unsigned 64-bit hashes, exact

TAXI_RIDES = StructType([
    StructField("ride_id", LongType()),
    StructField("is_start", BooleanType()),
    StructField("event_time", TimestampType()),
    StructField("start_lon", FloatType()),
    StructField("start_lat", FloatType()),
    StructField("end_lon", FloatType()),
    StructField("end_lat", FloatType()),
    StructField("passenger_cnt", ShortType()),
    StructField("taxi_id", LongType()),
    StructField("driver_id", LongType()),
    StructField("arrival_ts", TimestampType()),
])

TAXI_FARES = StructType([
    StructField("ride_id", LongType()),
    StructField("taxi_id", LongType()),
    StructField("driver_id", LongType()),
    StructField("start_time", TimestampType()),
    StructField("payment_type", StringType()),
    StructField("tip", FloatType()),
    StructField("tolls", FloatType()),
    StructField("total_fare", FloatType()),
    StructField("arrival_ts", TimestampType()),
])

AD_IMPRESSIONS = StructType([
    StructField("ts_us", LongType()),
    StructField("random_id", LongType()),
    StructField("user_id", LongType()),
    StructField("campaign_id", IntegerType()),
    StructField("group_id", IntegerType()),
    StructField("ad_id", IntegerType()),
])

AD_FEEDBACK = StructType([
    StructField("ts_us", LongType()),
    StructField("random_id", LongType()),
    StructField("url_hash", HASH),
    StructField("domain_hash", HASH),
    StructField("zone_id", IntegerType()),
    StructField("feedtag", ByteType()),
])

AD_CLICKS = StructType([
    StructField("ts_us", LongType()),
    StructField("random_id", LongType()),
])

CLICK_MESSAGES = StructType([
    StructField("topic_partition", IntegerType()),
    StructField("msg_offset", LongType()),
    StructField("broker_ts", TimestampType()),
    StructField("value", BinaryType()),
])

LOG_LINES = StructType([
    StructField("log_id", LongType()),
    StructField("file_name", StringType()),
    StructField("line_no", IntegerType()),
    StructField("logged_at", TimestampType()),
    StructField("line", StringType()),
    StructField("marker_ts", TimestampType()),
])

SHAPE_ITEMS = StructType([
    StructField("item_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("arrival_ts", TimestampType()),
    StructField("color", StringType()),
    StructField("shape", StringType()),
])

SHAPE_RULES = StructType([
    StructField("rule_name", StringType()),
    StructField("first_shape", StringType()),
    StructField("second_shape", StringType()),
    StructField("valid_from", TimestampType()),
])

TEXT_LINES = StructType([
    StructField("line_id", LongType()),
    StructField("ingest_ts", TimestampType()),
    StructField("line", StringType()),
])

BLOCKED_WORDS = StructType([
    StructField("word", StringType()),
    StructField("blocked_at", TimestampType()),
])

# Decoded page-click message: the JSON payload, typed.
CLICK_PAYLOAD = StructType([
    StructField("timestamp", StringType()),
    StructField("page", StringType()),
])

TABLES = {
    "taxi_rides": TAXI_RIDES,
    "taxi_fares": TAXI_FARES,
    "ad_impressions": AD_IMPRESSIONS,
    "ad_feedback": AD_FEEDBACK,
    "ad_clicks": AD_CLICKS,
    "click_messages": CLICK_MESSAGES,
    "log_lines": LOG_LINES,
    "shape_items": SHAPE_ITEMS,
    "shape_rules": SHAPE_RULES,
    "text_lines": TEXT_LINES,
    "blocked_words": BLOCKED_WORDS,
}
