"""Declared schemas of the shop's raw feeds and a reader for them.

The export files are read with these schemas and never with type inference,
so a column's type does not change with the rows a file happens to hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ORDER_FEED_SCHEMA = _schema(
    ("order_id", StringType()), ("order_date", DateType()), ("customer_id", StringType()),
    ("status", StringType()), ("quantity", IntegerType()), ("price", DoubleType()),
    ("product_sku", StringType()), ("notes", StringType()), ("channel", StringType()),
    ("source_file", StringType()), ("ingested_at", TimestampType()), ("line_no", LongType()),
)

CUSTOMER_FEED_SCHEMA = _schema(
    ("customer_id", StringType()), ("name", StringType()), ("email", StringType()),
    ("phone", StringType()), ("signup_date", DateType()), ("city", StringType()),
    ("state", StringType()), ("extra_info", StringType()), ("source_file", StringType()),
    ("ingested_at", TimestampType()), ("line_no", LongType()),
)

ORDER_LINES_SCHEMA = _schema(
    ("order_id", StringType()), ("line", LongType()), ("product_sku", StringType()), ("quantity", IntegerType()),
    ("price", DoubleType()),
)

PRODUCTS_SCHEMA = _schema(
    ("product_sku", StringType()), ("product_name", StringType()), ("category", StringType()),
    ("unit_price", DoubleType()), ("launched_on", DateType()), ("discontinued", BooleanType()),
)

CONSENT_EVENTS_SCHEMA = _schema(
    ("consent_id", LongType()), ("customer_id", StringType()), ("channel", StringType()),
    ("preference", StringType()), ("recorded_at", TimestampType()), ("source", StringType()),
)

PRIVACY_REQUESTS_SCHEMA = _schema(
    ("request_id", LongType()), ("customer_id", StringType()), ("request_type", StringType()),
    ("received_at", TimestampType()), ("status", StringType()), ("channel", StringType()),
)

ACCESS_LOG_SCHEMA = _schema(
    ("event_id", LongType()), ("event_ts", TimestampType()), ("logged_at", TimestampType()),
    ("user_id", StringType()), ("action", StringType()), ("table_name", StringType()),
    ("columns_read", ArrayType(StringType())), ("rows_affected", LongType()),
    ("succeeded", BooleanType()), ("ip_address", StringType()),
)

COLUMN_POLICIES_SCHEMA = _schema(
    ("table_name", StringType()), ("column_name", StringType()), ("data_type", StringType()),
    ("required", BooleanType()), ("classification", StringType()), ("label", StringType()),
    ("is_pii", BooleanType()), ("default_value", StringType()), ("retention_years", IntegerType()),
)

SCHEMAS = {
    "order_feed": ORDER_FEED_SCHEMA,
    "customer_feed": CUSTOMER_FEED_SCHEMA,
    "order_lines": ORDER_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "consent_events": CONSENT_EVENTS_SCHEMA,
    "privacy_requests": PRIVACY_REQUESTS_SCHEMA,
    "access_log": ACCESS_LOG_SCHEMA,
    "column_policies": COLUMN_POLICIES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
