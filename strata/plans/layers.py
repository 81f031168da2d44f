"""Bronze, Silver and Gold jobs.

Each job takes ``(spark, root)``, where ``root`` holds the landing tables,
writes its layer table under the session's shared folder and returns that
table as read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans import retail
from strata.session import workspace
from strata.sources.files import null_count_metrics, read_layer, with_row_id, write_table
from strata.sources.tables import read_table

log = logging.getLogger("strata")


def _bronze(spark: SparkSession, root: str, feed: str, table: str, out: str | None = None) -> DataFrame:
    df = with_row_id(read_table(spark, root, feed))
    path = out or f"{workspace(spark, 'bronze')}/{table}"
    stats = write_table(df, path, metrics=null_count_metrics(df))
    log.info("bronze.%s: %s rows; NULLs per column %s", table, stats.get("rows"),
             {k[6:]: v for k, v in stats.items() if k.startswith("nulls_")})
    return read_layer(spark, path)


def bronze_ingest_orders(spark: SparkSession, root: str) -> DataFrame:
    """Land every order export line, repeated lines included, with a row id."""
    return _bronze(spark, root, "order_feed", "orders")


def bronze_ingest_customers(spark: SparkSession, root: str) -> DataFrame:
    """Land every customer export line, repeated lines included, with a row id."""
    return _bronze(spark, root, "customer_feed", "customers")


def silver_customers_table(spark: SparkSession, root: str) -> DataFrame:
    """Write Silver customers and log row counts before and after cleaning."""
    feed = read_table(spark, root, "customer_feed")
    seen = Observation("customer_feed_in")
    silver = retail.silver_customers(feed.observe(seen, F.count(F.lit(1)).alias("rows_in")))
    path = f"{workspace(spark, 'silver')}/customers"
    stats = write_table(silver, path, metrics={"rows_out": F.count(F.lit(1))})
    log.info("silver.customers: %s rows in, %s rows kept", seen.get.get("rows_in"),
             stats.get("rows_out"))
    return read_layer(spark, path)


def silver_orders_table(spark: SparkSession, root: str) -> DataFrame:
    """Write enriched Silver orders and log the orphan count and rate."""
    silver = retail.silver_orders(read_table(spark, root, "order_feed"),
                                  read_table(spark, root, "customer_feed"))
    path = f"{workspace(spark, 'silver')}/orders"
    stats = write_table(silver, path, metrics={
        "rows": F.count(F.lit(1)), "orphans": F.count_if(~F.col("has_customer_data"))})
    rows, orphans = stats.get("rows", 0), stats.get("orphans", 0)
    log.info("silver.orders: %s rows, %s orphan orders (%.2f%%)", rows, orphans,
             100.0 * orphans / rows if rows else 0.0)
    return read_layer(spark, path)


def _completed(spark: SparkSession, root: str) -> DataFrame:
    return retail.completed_orders(retail.silver_orders_base(read_table(spark, root, "order_feed")))


def _write_gold(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    path = f"{workspace(spark, 'gold')}/{table}"
    write_table(df, path)
    return read_layer(spark, path)


def gold_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue, orders and distinct customers per month."""
    return _write_gold(spark, retail.gold_monthly_revenue(_completed(spark, root)), "monthly_revenue")


def gold_customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Spend, orders, average order value, first/last order and segment per customer."""
    customers = retail.silver_customers(read_table(spark, root, "customer_feed"))
    metrics = retail.gold_customer_metrics(_completed(spark, root), customers)
    return _write_gold(spark, metrics, "customer_metrics")


def gold_segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers and revenue per segment, highest revenue first."""
    return retail.gold_segment_distribution(retail.gold_customer_metrics(_completed(spark, root)))


def gold_repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly customers, repeat orders, repeat customers and repeat rate."""
    return _write_gold(spark, retail.gold_repeat_customer_rate(_completed(spark, root)),
                       "repeat_customer_rate")


def gold_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline figures from the three Gold tables.

    The completed orders are written once, and the Gold tables are computed
    from that copy instead of cleaning the feed three times.
    """
    base = f"{workspace(spark, 'gold')}"
    cols = ["order_id", "customer_id", "order_date", "month", "line_total"]
    write_table(_completed(spark, root).select(*cols), f"{base}/completed_orders")
    completed = read_layer(spark, f"{base}/completed_orders")
    return retail.gold_kpi_summary(retail.gold_monthly_revenue(completed),
                                   retail.gold_customer_metrics(completed),
                                   retail.gold_repeat_customer_rate(completed))
