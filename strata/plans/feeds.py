"""Jobs over the raw feeds as they arrive: current state, type-2 history,
snapshots, change capture, incremental refresh, per-file and lateness
metrics, restatement, quarantine and record repair."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import (
    ARRIVAL, arrival_order, is_missing, is_present, line_total_expr, normalized, pct_half_up, repaired, utc_date, utc_midnight, utc_month,
)
from strata.operators import cleaning, history, temporal
from strata.operators.governance import subject_key
from strata.operators.sequencing import exact_quantile
from strata.plans import retail
from strata.session import workspace
from strata.sources.files import append_batch, read_layer, write_table
from strata.sources.tables import ORDER_FEED_SCHEMA, read_table
from strata.sources.versions import VersionedTable

log = logging.getLogger("strata")

UTC = dt.timezone.utc
CUSTOMER_SPLIT = dt.datetime(2024, 1, 1, tzinfo=UTC)
ORDER_SPLIT = dt.datetime(2024, 7, 1, tzinfo=UTC)
TRACKED = ("name", "email", "phone", "city", "state")
CUSTOMER_COMPARE = ("name", "email", "phone", "signup_date", "city", "state", "extra_info")


def _keyed_customers(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "customer_feed")
    return feed.filter(is_present(feed, "customer_id"))


def customer_current_state(spark: SparkSession, root: str, split: dt.datetime = CUSTOMER_SPLIT) -> DataFrame:
    """Upsert later customer rows into the table built from earlier ones.

    The target is written first; the merge reads it and writes a new
    version, since a Parquet table cannot be replaced by a plan reading it.
    """
    feed = _keyed_customers(spark, root)
    cutoff = F.lit(split).cast("timestamp")
    base = workspace(spark, "customer-state")
    target0 = history.latest_per_key(feed.filter(F.col("ingested_at") < cutoff), ["customer_id"], ARRIVAL)
    write_table(target0, f"{base}/v0")
    changes = history.latest_per_key(feed.filter(F.col("ingested_at") >= cutoff), ["customer_id"], ARRIVAL)
    merged = history.upsert(read_layer(spark, f"{base}/v0"), changes, ["customer_id"], ARRIVAL)
    write_table(merged, f"{base}/v1")
    return read_layer(spark, f"{base}/v1").select(*feed.columns)


def scd2_frame(customer_feed: DataFrame) -> DataFrame:
    """Type-2 versions of each customer id from the feed.

    Repeated deliveries of a line are exact copies and open no version, so
    they are dropped first; the aggregate that drops them combines copies
    within each task, and only distinct lines reach the per-customer window.
    """
    keyed = customer_feed.filter(is_present(customer_feed, "customer_id"))
    lines = keyed.dropDuplicates(["customer_id", "source_file", "line_no"])
    return history.scd2(lines, "customer_id", TRACKED, ARRIVAL, "ingested_at", carry=("signup_date",))


def scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of customers: one row per distinct version."""
    out = scd2_frame(read_table(spark, root, "customer_feed"))
    return out.select("customer_id", *TRACKED, "signup_date", "effective_from", "effective_to", "is_current")


def snapshot_as_of(spark: SparkSession, root: str, ts: dt.datetime = CUSTOMER_SPLIT) -> DataFrame:
    """Customers as they stood at a past instant, from the type-2 history."""
    hist = scd2_frame(read_table(spark, root, "customer_feed"))
    return history.snapshot_as_of(hist, ts).select(
        "customer_id", *TRACKED, "signup_date", "effective_from", "effective_to")


def _snapshot(feed: DataFrame, requests: DataFrame, t: dt.datetime) -> DataFrame:
    before = F.lit(t).cast("timestamp")
    state = history.latest_per_key(feed.filter(F.col("ingested_at") < before), ["customer_id"], ARRIVAL)
    erased = (requests.filter((F.lower(F.trim("request_type")) == "erasure") & (F.col("received_at") < before))
              .select(subject_key("customer_id").alias("_sid")).distinct())
    return state.join(erased, subject_key(state["customer_id"]) == erased["_sid"], "left_anti")


def change_capture(spark: SparkSession, root: str, t0: dt.datetime = dt.datetime(2023, 1, 1, tzinfo=UTC),
                   t1: dt.datetime = CUSTOMER_SPLIT) -> DataFrame:
    """Customer keys inserted, updated or deleted between two snapshots."""
    feed = _keyed_customers(spark, root)
    requests = read_table(spark, root, "privacy_requests")
    return history.change_capture(_snapshot(feed, requests, t0), _snapshot(feed, requests, t1),
                                  "customer_id", CUSTOMER_COMPARE)


def refresh_orders(feed: DataFrame, table: VersionedTable) -> None:
    """One incremental refresh of Silver orders.

    Reads only feed rows newer than the table's high-water mark, keeps those
    that pass the row rules and merges the latest of them per order_id. Only
    the parts that hold those orders are rewritten. The new mark is stored
    with the new version, so a refresh that stops is simply repeated.
    """
    mark = table.high_water_mark()
    newer = history.rows_after(retail.valid_orders(feed), mark, "ingested_at")
    latest = retail.finish_orders(history.latest_per_key(newer, ["order_id"], ARRIVAL))
    table.merge(latest, f"after {mark.first()[0]}")


def incremental_order_refresh(spark: SparkSession, root: str, split: dt.datetime = ORDER_SPLIT) -> DataFrame:
    """Silver orders refreshed from rows newer than the high-water mark."""
    feed = read_table(spark, root, "order_feed")
    initial = retail.silver_orders_base(feed.filter(F.col("ingested_at") < F.lit(split).cast("timestamp")))
    # Orders are mostly sent again soon, so parts by order month keep old months untouched.
    table = VersionedTable(spark, workspace(spark, "order-refresh"), initial.schema, "order_id", newest="ingested_at",
                           cluster=F.date_format("order_date", "yyyy-MM"))
    table.merge(initial, "initial")
    refresh_orders(feed, table)
    return table.read()


def batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: rows, rejects, completeness and ingestion lag."""
    df = read_table(spark, root, "order_feed")
    rejected = F.lit(False)
    for r in retail.order_rules(df):
        rejected = rejected | r.failed()
    complete = F.lit(True)
    for c in ("order_id", "customer_id", "order_date", "status", "quantity", "price", "product_sku"):
        complete = complete & ~is_missing(df, c, nan_is_missing=False)
    lag = F.datediff(utc_date("ingested_at"), F.col("order_date"))
    agg = df.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_ingested"),
        F.count_if(rejected).cast("bigint").alias("rows_rejected"),
        F.count_if(complete).alias("_complete"),
        F.avg(lag).alias("avg_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"))
    return agg.select("source_file", "rows_ingested", "rows_rejected",
                      pct_half_up(F.col("_complete"), F.col("rows_ingested")).alias("completeness_pct"),
                      "avg_lag_days", "max_lag_days")


def late_arrivals(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per order month, rows that arrived more than a week after their date."""
    df = read_table(spark, root, "order_feed")
    df = df.filter(F.col("order_date").isNotNull() & (F.col("order_date") <= F.lit(retail.CUTOFF)))
    lag = F.datediff(utc_date("ingested_at"), F.col("order_date"))
    agg = df.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(lag > days).cast("bigint").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"))
    return agg.select("month", "total_rows", "late_rows",
                      pct_half_up(F.col("late_rows"), F.col("total_rows")).alias("late_pct"), "max_lag_days")


def late_revenue_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per export file and order month, the completed Silver orders that the
    file delivered after that month had ended, and their exact revenue.

    These are the rows by which a file restates months already reported.
    Only first arrivals count, as in Silver, so a resend adds nothing.
    """
    completed = retail.completed_orders(retail.silver_orders_base(read_table(spark, root, "order_feed")))
    late = completed.filter(utc_month("ingested_at") > F.col("month"))
    return late.groupBy("source_file", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_orders"),
        retail.money_sum().cast("double").alias("late_revenue"))


def _monthly_exact(feed: DataFrame) -> DataFrame:
    completed = retail.completed_orders(retail.silver_orders_base(feed))
    return retail.gold_monthly_revenue(completed)


def gold_restatement(spark: SparkSession, root: str, published_at: dt.datetime = ORDER_SPLIT) -> DataFrame:
    """How late rows restate published monthly revenue.

    The published Gold table is written partitioned by month; only the
    months whose figures changed are rewritten, by dynamic partition
    overwrite from a staged copy.
    """
    feed = read_table(spark, root, "order_feed")
    base = workspace(spark, "restatement")
    published = _monthly_exact(feed.filter(F.col("ingested_at") < F.lit(published_at).cast("timestamp")))
    write_table(published, f"{base}/gold", partition_by=["month"])
    pub = read_layer(spark, f"{base}/gold")
    cur = _monthly_exact(feed)
    p = pub.select("month", F.col("revenue").alias("published_revenue"), F.col("order_count").alias("po"),
                   F.col("unique_customers").alias("pu"))
    c = cur.select("month", F.col("revenue").alias("current_revenue"), F.col("order_count").alias("co"),
                   F.col("unique_customers").alias("cu"))
    cmp = p.join(c, "month", "full")
    changed = ~(F.col("published_revenue").eqNullSafe(F.col("current_revenue"))
                & F.col("po").eqNullSafe(F.col("co")) & F.col("pu").eqNullSafe(F.col("cu")))
    delta = (F.coalesce("current_revenue", F.lit(0.0)).cast("decimal(18,2)")
             - F.coalesce("published_revenue", F.lit(0.0)).cast("decimal(18,2)"))
    # The comparison is written before Gold is touched, because it reads Gold.
    write_table(cmp.withColumn("_changed", changed).withColumn("revenue_delta", delta.cast("double")),
                f"{base}/comparison")
    comparison = read_layer(spark, f"{base}/comparison")
    restated = (comparison.filter(F.col("_changed") & F.col("current_revenue").isNotNull())
                .select(F.col("current_revenue").alias("revenue"), F.col("co").alias("order_count"),
                        F.col("cu").alias("unique_customers"), "month"))
    append_batch(restated, f"{base}/gold", ["month"])
    return comparison.select("month", "published_revenue", "current_revenue",
                             F.coalesce("po", F.lit(0)).cast("bigint").alias("published_orders"),
                             F.coalesce("co", F.lit(0)).cast("bigint").alias("current_orders"),
                             "revenue_delta")


def file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: lines in, kept in Silver, rejected and repeated."""
    feed = read_table(spark, root, "order_feed")
    kept = retail.silver_orders_base(feed).groupBy("source_file").agg(F.count(F.lit(1)).alias("_kept"))
    lines = feed.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_n"),
                                                      F.min("ingested_at").alias("_f"),
                                                      F.max("ingested_at").alias("_l"))
    per_file = lines.groupBy("source_file").agg(
        F.sum("_n").cast("bigint").alias("rows_in"), (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
        F.min("_f").alias("first_ingested_at"), F.max("_l").alias("last_ingested_at"))
    out = per_file.join(kept, "source_file", "left").withColumn("rows_kept", F.coalesce("_kept", F.lit(0)).cast("bigint"))
    return out.select("source_file", "rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_rejected"),
                      "repeated_lines", "first_ingested_at", "last_ingested_at")


def order_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every order row Silver drops, with all its reasons.

    The quarantine is written, and its row count plus the Silver row count
    is checked against the input. The counts are taken from the tables
    themselves, not from metrics gathered while running, so a stage run
    again after a lost executor cannot upset the check.
    """
    feed = read_table(spark, root, "order_feed")
    rejects = cleaning.rejected_rows(feed, retail.order_rules(feed), ["order_id"], arrival_order())
    path = f"{workspace(spark, 'quarantine')}/orders"
    write_table(rejects, path)
    quarantine = read_layer(spark, path)
    rows_in, rejected = feed.count(), quarantine.count()
    # Silver keeps one row per order_id among rows passing the rules.
    kept = retail.valid_orders(feed).select("order_id").distinct().count()
    if rows_in != rejected + kept:
        raise AssertionError(f"kept {kept} + rejected {rejected} != input {rows_in}")
    return quarantine


def impute_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows with missing optional fields filled from the policy table."""
    policies = (read_table(spark, root, "column_policies")
                .filter((F.col("table_name") == "bronze.customers") & F.col("default_value").isNotNull())
                .select("column_name", "default_value").collect())
    # A fixed contract table of a few dozen rows: read as metadata.
    defaults = {r["column_name"]: r["default_value"] for r in policies}
    return cleaning.impute_defaults(read_table(spark, root, "customer_feed"), defaults)


def best_record_customers(spark: SparkSession, root: str) -> DataFrame:
    """One best customer row per normalised email; keyless rows all stay."""
    feed = read_table(spark, root, "customer_feed")
    key = normalized("email")
    key = F.when(key != "", key)
    return cleaning.best_record(feed, key, ["customer_id", "name", "email", "phone", "signup_date", "city", "state"],
                                arrival_order())


def cap_price_outliers(spark: SparkSession, root: str, p: float = 0.99) -> DataFrame:
    """Silver prices capped at their exact 99th percentile, totals recomputed."""
    silver = retail.silver_orders_base(read_table(spark, root, "order_feed"))
    cap = exact_quantile(silver, "price", p).select(F.col("quantile").alias("price_cap"))
    capped = cleaning.cap_at_value(silver.withColumn("_orig", F.col("price")), "price", cap, "price_cap")
    # Uncapped prices keep their exact cent total; a cap between two prices
    # need not be a whole cent, so its total is a plain product.
    exact = (F.col("quantity").cast("decimal(10,0)") * F.col("price").cast("decimal(18,2)")).cast("double")
    total = F.when(F.col("price") == F.col("_orig"), exact).otherwise(F.col("quantity") * F.col("price"))
    return capped.select("order_id", "price", total.alias("line_total"), "price_cap")


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Row count per raw status exactly as delivered."""
    return (read_table(spark, root, "order_feed").groupBy("status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))


def orders_with_customer_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders with their customer as known at the end of the order date.

    Each order takes the customer version that had arrived by then, never a
    later one; orders without any stay, with NULL customer columns.
    """
    path = f"{workspace(spark, 'orders-as-of')}/silver_orders"
    write_table(retail.silver_orders_base(read_table(spark, root, "order_feed"))
                .select("order_id", "order_date", "customer_id", "status", "line_total"), path)
    orders = read_layer(spark, path)
    versions = scd2_frame(read_table(spark, root, "customer_feed")).withColumn("version_from", F.col("effective_from"))
    day_end = utc_midnight(F.date_add("order_date", 1))
    return temporal.join_as_of(orders, versions, "customer_id", day_end, "effective_from", "effective_to",
                      ["name", "email", "city", "state", "version_from"])


#: The order statuses the shop uses.
STATUSES = ("complete", "pending", "cancelled", "shipped", "returned")


def repair_statuses(orders: DataFrame) -> DataFrame:
    """Give misspelled statuses the one known status they are near; a second run changes nothing."""
    return orders.withColumn("status", repaired("status", STATUSES))


def reprocess_misspelled_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild Silver orders and Gold monthly revenue with repaired statuses, and compare the months.

    Both tables are written anew beside each other; the raw feed is only read.
    """
    base = workspace(spark, "reprocess")
    silver = retail.silver_orders_base(read_table(spark, root, "order_feed")).withColumn("status_before", F.col("status"))
    write_table(repair_statuses(silver), f"{base}/silver_orders")
    orders = read_layer(spark, f"{base}/silver_orders")
    completed = retail.completed_orders(orders.drop("status_before"))
    write_table(retail.gold_monthly_revenue(completed), f"{base}/gold_monthly_revenue")
    before = (retail.completed_orders(orders.withColumn("status", F.col("status_before"))).groupBy("month")
              .agg(retail.money_sum().cast("double").alias("revenue_before"), F.count(F.lit(1)).alias("orders_before")))
    after = read_layer(spark, f"{base}/gold_monthly_revenue")
    return after.join(before, "month", "left").select(
        "month", F.coalesce("revenue_before", F.lit(0.0)).alias("revenue_before"), F.col("revenue").alias("revenue_after"),
        F.coalesce("orders_before", F.lit(0)).cast("bigint").alias("orders_before"), F.col("order_count").alias("orders_after"))


def ingest_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Rows received per feed and calendar day, and days that are missing, low or high for the four weeks before."""
    counts = [read_table(spark, root, table).groupBy(utc_date("ingested_at").alias("ingest_day"))
              .agg(F.count(F.lit(1)).alias("rows_received")).withColumn("feed", F.lit(feed))
              for feed, table in (("orders", "order_feed"), ("customers", "customer_feed"))]
    daily = temporal.daily_volume(counts[0].unionByName(counts[1]), "feed", "ingest_day", "rows_received")
    return temporal.volume_alerts(daily, "feed", "ingest_day", "rows_received").select(
        "feed", "ingest_day", "rows_received", "expected_rows", "alert")


def versioned_orders(spark: SparkSession, path: str) -> VersionedTable:
    """The versioned order table at ``path``, which knows its completed revenue."""
    revenue = F.sum(F.when(normalized("status") == "complete", line_total_expr()).otherwise(F.lit(0)))
    return VersionedTable(spark, path, ORDER_FEED_SCHEMA, "order_id", {"revenue": revenue})


def merge_order_months(feed: DataFrame, table: VersionedTable) -> None:
    """Merge the valid rows of every month of arrival, oldest first, each as a version of its own."""
    # Written once by month, since a feed in any order would be read whole for every month.
    path = f"{table.path}/months/{uuid.uuid4().hex[:12]}"
    valid = retail.valid_orders(feed).select(*ORDER_FEED_SCHEMA.names, F.trunc(utc_date("ingested_at"), "month").alias("month"))
    write_table(valid, path, partition_by=["month"])
    months = read_layer(table.spark, path, valid.schema)
    for month in sorted(r.month for r in months.select("month").distinct().collect()):
        rows = months.filter(F.col("month") == F.lit(month)).drop("month")
        table.merge(history.latest_per_key(rows, ["order_id"], ARRIVAL), f"{month:%Y-%m}")


def order_table_versions(spark: SparkSession, root: str) -> DataFrame:
    """Build the order table month by month and report what each version changed."""
    table = versioned_orders(spark, workspace(spark, "order-versions"))
    merge_order_months(read_table(spark, root, "order_feed"), table)
    return table.history().select(
        "version", F.col("label").alias("month"), F.col("added").alias("inserted_orders"),
        F.col("replaced").alias("updated_orders"), F.col("rows").alias("total_orders"),
        F.col("revenue").cast("double").alias("completed_revenue"))


def order_line_rules() -> dict[str, F.Column]:
    """What a basket line must meet to reach Silver; NULL fails."""
    return {"bad_quantity": F.col("quantity") > 0, "bad_price": (F.col("price") >= 0) & ~F.isnan("price"),
            "unknown_order": F.col("_known")}


def silver_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Basket lines with their order and catalog product; other lines are quarantined with their reasons.

    Copies of a line count once. Both outcomes are partitions of one written
    table, whose rows must add up to the distinct lines.
    """
    orders = retail.silver_orders_base(read_table(spark, root, "order_feed")).select(
        "order_id", "order_date", "customer_id", "status", F.lit(True).alias("_known"))
    feed = read_table(spark, root, "order_lines")
    sku = F.upper(F.trim("product_sku"))
    lines = (feed.dropDuplicates(["order_id", "line"]).join(orders, "order_id", "left")
             .withColumn("product_sku", F.when(sku != "", sku))
             .join(read_table(spark, root, "products").select("product_sku", "product_name", "category"), "product_sku", "left"))
    reasons = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in order_line_rules().items()]))
    path = f"{workspace(spark, 'silver')}/order_lines"
    write_table(lines.withColumns({"line_total": line_total_expr().cast("double"), "reasons": reasons})
                .drop("_known").withColumn("quarantined", F.size("reasons") > 0), path, partition_by=["quarantined"])
    written = read_layer(spark, path)
    counts = {r.quarantined: r["count"] for r in written.groupBy("quarantined").count().collect()}
    distinct = feed.select("order_id", "line").distinct().count()
    if sum(counts.values()) != distinct:
        raise AssertionError(f"kept and quarantined lines {counts} do not add up to {distinct}")
    log.info("silver.order_lines: %s kept, %s quarantined", counts.get(False, 0), counts.get(True, 0))
    return written.filter(~F.col("quarantined")).select(
        "order_id", "line", "order_date", "customer_id", "status", "product_sku", "product_name", "category", "quantity", "price",
        "line_total")
