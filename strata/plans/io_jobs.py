"""File jobs: CSV exchange, clustered layouts and the full layered refresh."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.operators.quality import table_issues
from strata.plans import quality_jobs, retail
from strata.session import workspace
from strata.sources.files import (
    append_batch, clustered_write, land_csv, layer_path, null_count_metrics, read_csv,
    read_evolving, read_layer, with_row_id, write_csv, write_table,
)
from strata.sources.tables import CUSTOMER_FEED_SCHEMA, ORDER_FEED_SCHEMA, read_table

log = logging.getLogger("strata")


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the order feed as header CSV and read it back with its schema, losing nothing."""
    path = f"{workspace(spark, 'csv')}/orders"
    write_csv(read_table(spark, root, "order_feed"), path)
    return read_csv(spark, path, ORDER_FEED_SCHEMA)


def land_order_exports(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load order export files into Bronze and return the records quarantined as malformed.

    Bronze orders and the quarantine are the ``malformed=false`` and
    ``malformed=true`` partitions of one table. Odd values such as NULL, NaN
    or a negative quantity are not malformed and land unchanged.
    """
    _, quarantined = land_csv(spark, path, ORDER_FEED_SCHEMA, out or f"{workspace(spark, 'bronze')}/orders")
    return quarantined


#: Lines of one export that a single write task takes on.
ROWS_PER_WRITE_TASK = 1_000_000


def with_batch_columns(df: DataFrame) -> DataFrame:
    """Bronze partition columns: UTC ingestion date and the batch (file)."""
    return df.withColumns({"ingestion_date": utc_date("ingested_at"), "batch_id": F.col("source_file")})


def append_orders(df: DataFrame, path: str) -> None:
    """Append order batches to the partitioned Bronze table.

    Each batch lands in its own (ingestion_date, batch_id) partitions and
    a replayed batch replaces them, so replays add nothing.
    """
    chunk = F.floor(F.col("line_no") / F.lit(ROWS_PER_WRITE_TASK))
    append_batch(with_batch_columns(df), path, ["ingestion_date", "batch_id"], chunk=chunk)


def read_batches(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Order batches with differing schemas as one table in feed order."""
    merged = read_evolving(spark, paths)
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_FEED_SCHEMA.fields])


def clustered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders rewritten clustered on customer_id and order_date."""
    base = workspace(spark, "clustered")
    write_table(retail.silver_orders(read_table(spark, root, "order_feed"), read_table(spark, root, "customer_feed")), f"{base}/silver_orders")
    clustered_write(read_layer(spark, f"{base}/silver_orders"), f"{base}/clustered_orders", ["customer_id", "order_date"])
    return read_layer(spark, f"{base}/clustered_orders")


LAYERED_TABLES = [("bronze", "customers"), ("bronze", "orders"), ("silver", "customers"),
                  ("silver", "orders"), ("gold", "monthly_revenue"), ("gold", "customer_metrics"),
                  ("gold", "repeat_customer_rate")]


def layered_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run Bronze, Silver and Gold from the raw feeds; count rows per table.

    Each layer reads what the previous one wrote. Every table is replaced,
    so a rerun gives the same counts. Counts come from the writes.
    """
    out = out or workspace(spark, "lakehouse")
    counts = {}

    def put(df: DataFrame, layer: str, table: str, metrics=None) -> DataFrame:
        path = layer_path(out, layer, table)
        stats = write_table(df, path, metrics=metrics or {"rows": F.count(F.lit(1))})
        counts[(layer, table)] = stats["rows"]
        return read_layer(spark, path)

    b_cust_in = with_row_id(read_table(spark, root, "customer_feed"))
    b_ord_in = with_row_id(read_table(spark, root, "order_feed"))
    b_cust = put(b_cust_in, "bronze", "customers", null_count_metrics(b_cust_in))
    b_ord = put(b_ord_in, "bronze", "orders", null_count_metrics(b_ord_in))
    cust_cols = [f.name for f in CUSTOMER_FEED_SCHEMA.fields]
    ord_cols = [f.name for f in ORDER_FEED_SCHEMA.fields]
    for df, table in ((b_cust.select(*cust_cols), "customer_feed"), (b_ord.select(*ord_cols), "order_feed")):
        # One row per failed check.
        for r in table_issues(df, table, quality_jobs.table_checks(table)).collect():
            log.info("bronze quality %s: %s on %s: %s rows", table, r.rule, r.column_name, r.issue_count)
    s_cust = put(retail.silver_customers(b_cust.select(*cust_cols)), "silver", "customers")
    s_ord = put(retail.enrich_orders(retail.silver_orders_base(b_ord.select(*ord_cols)), s_cust),
                "silver", "orders")
    completed = retail.completed_orders(s_ord)
    put(retail.gold_monthly_revenue(completed), "gold", "monthly_revenue")
    put(retail.gold_customer_metrics(completed, s_cust), "gold", "customer_metrics")
    put(retail.gold_repeat_customer_rate(completed), "gold", "repeat_customer_rate")
    rows = [(layer, table, counts[(layer, table)]) for layer, table in LAYERED_TABLES]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
