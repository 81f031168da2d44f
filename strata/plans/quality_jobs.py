"""Quality reports on the raw feeds and on the Silver tables."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.columns import is_missing, pct_half_up, utc_month
from strata.operators import quality as q
from strata.operators.schema import contract_check
from strata.plans import retail
from strata.session import workspace
from strata.sources.files import read_layer, write_table
from strata.sources.tables import read_table, table_path

log = logging.getLogger("strata")

CUTOFF = retail.CUTOFF
ORDER_REQUIRED = ("order_id", "customer_id", "order_date", "quantity", "price")
CUSTOMER_REQUIRED = ("customer_id", "name", "email")
#: Quality-score targets per layer table.
GATE_TARGETS = {("bronze", "customers"): 70.0, ("bronze", "orders"): 65.0,
                ("silver", "customers"): 95.0, ("silver", "orders"): 90.0}


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-column NULL counts and shares of the raw order feed."""
    return q.null_profile(read_table(spark, root, "order_feed"))


def _policies(spark: SparkSession, root: str) -> DataFrame:
    # The policy table is a fixed, small schema contract; broadcast is safe.
    return F.broadcast(read_table(spark, root, "column_policies"))


def required_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in the required columns of both feeds, per the policy table."""
    out = None
    for feed, contract in (("order_feed", "bronze.orders"), ("customer_feed", "bronze.customers")):
        df = read_table(spark, root, feed)
        counts = q.missing_counts(df, df.columns).withColumn("table_name", F.lit(feed))
        req = (_policies(spark, root).filter((F.col("table_name") == contract) & F.col("required"))
               .select("column_name"))
        part = counts.join(req, "column_name", "inner")
        out = part if out is None else out.unionByName(part)
    return (out.filter(F.col("missing_count") > 0)
            .select("table_name", "column_name", F.col("missing_count").cast("bigint"),
                    pct_half_up(F.col("missing_count"), F.col("_rows")).alias("missing_pct")))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys seen more than once in each raw feed, with surplus rows."""
    parts = []
    for feed, key in (("order_feed", "order_id"), ("customer_feed", "customer_id")):
        stats = q.duplicate_key_stats(read_table(spark, root, feed), key)
        parts.append(stats.select(F.lit(feed).alias("table_name"), F.lit(key).alias("key_column"),
                                  "duplicate_keys", "surplus_rows"))
    return parts[0].unionByName(parts[1])


def invalid_rules() -> list[tuple[str, str, F.Column]]:
    """Value rules of the raw orders: name, column and the failing condition."""
    return [
        ("negative_quantity", "quantity", F.col("quantity") < 0),
        ("zero_quantity", "quantity", F.col("quantity") == 0),
        ("negative_price", "price", F.col("price") < 0),
        ("zero_price", "price", F.col("price") == 0),
    ]


def invalid_values(spark: SparkSession, root: str) -> DataFrame:
    """Counts of negative and zero quantities and prices in the raw orders."""
    df = read_table(spark, root, "order_feed")
    # NaN compares above every number, so no rule here is met by NaN.
    rules = invalid_rules()
    agg = df.agg(*[F.count_if(cond).alias(name) for name, _, cond in rules])
    cols = F.create_map(*[x for name, col, _ in rules for x in (F.lit(name), F.lit(col))])
    long = agg.unpivot([], [n for n, _, _ in rules], "rule", "row_count")
    return (long.filter(F.col("row_count") > 0)
            .select("rule", cols[F.col("rule")].alias("column_name"), F.col("row_count").cast("bigint")))


def future_dates(spark: SparkSession, root: str, as_of: dt.date = CUTOFF) -> DataFrame:
    """Rows dated after the cut-off in each raw feed."""
    parts = []
    for feed, col in (("order_feed", "order_date"), ("customer_feed", "signup_date")):
        df = read_table(spark, root, feed)
        parts.append(df.agg(F.count_if(F.col(col) > F.lit(as_of)).cast("bigint").alias("future_count"))
                     .select(F.lit(feed).alias("table_name"), F.lit(col).alias("column_name"), "future_count"))
    return parts[0].unionByName(parts[1])


def sigma_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Raw prices above mean plus three sample standard deviations."""
    df = read_table(spark, root, "order_feed")
    stats = q.sigma_stats(df, "price")
    counts = q.count_above(df, "price", stats)
    return stats.crossJoin(counts).select("mean_price", "stddev_price", "threshold",
                                          F.coalesce("outlier_count", F.lit(0)).cast("bigint").alias("outlier_count"))


def table_checks(table: str, as_of: dt.date = CUTOFF) -> list[q.Check]:
    """The checks of each raw table."""
    return {
        "customer_feed": q.checks_for(CUSTOMER_REQUIRED, "customer_id"),
        "order_feed": q.checks_for(ORDER_REQUIRED, "order_id", ["quantity", "price"], ["price"], ["order_date"], as_of),
        "order_lines": q.checks_for(["product_sku", "quantity", "price"], None, ["quantity", "price"], ["price"]),
        "products": q.checks_for(["product_name", "category"], "product_sku"),
        "consent_events": q.checks_for(["preference"], "consent_id"),
        "access_log": q.checks_for(["ip_address"], "event_id"),
    }[table]


QUALITY_TABLES = ("customer_feed", "order_feed", "order_lines", "products", "consent_events", "access_log")


def quality_issues(spark: SparkSession, root: str, as_of: dt.date = CUTOFF) -> DataFrame:
    """Every issue of all raw tables as delivered, one row per failed check."""
    parts = [q.table_issues(spark.read.parquet(table_path(root, t)), t, table_checks(t, as_of)) for t in QUALITY_TABLES]
    return reduce(DataFrame.unionByName, parts)


REPORT_COLUMNS = ["table_name", "total_rows", "valid_rows", "complete_rows", "quality_score",
                  "null_issues", "duplicate_keys", "negative_quantity", "zero_quantity",
                  "negative_price", "zero_price", "future_dates", "price_outliers"]


def report_of(counts: DataFrame, table: str, checks: Sequence[q.Check]) -> DataFrame:
    """The counts of ``checks`` with a table's score: 100 x (rows - missing values) / rows.

    A count whose check was not made is NULL.
    """
    made = {c.name for c in checks}
    key = next((c.name for c in checks if c.rule == "duplicate"), None)
    count = lambda name: F.col(name) if name in made else F.lit(None).cast("bigint")
    missing = sum((F.col(c.name) for c in checks if c.rule == "missing"), F.lit(0)).cast("bigint")
    invalid = ["negative_quantity", "zero_quantity", "negative_price", "zero_price"]
    return counts.withColumns({
        "table_name": F.lit(table), "null_issues": missing, "valid_rows": F.col("total_rows") - missing,
        "quality_score": q.score_from(F.col("total_rows"), missing), "duplicate_keys": count(key),
        **{c: count(c) for c in invalid}, "future_dates": count("future_order_date"), "price_outliers": count("outlier_price")})


def bronze_quality_reports(spark: SparkSession, root: str, as_of: dt.date = CUTOFF) -> DataFrame:
    """Quality report of the raw customer and order feeds, one row each.

    The feeds are read with the schema they were delivered with, so a column
    that is gone gives a warning. The issues are written to a table of their
    own beside the report and logged.
    """
    base, reports = workspace(spark, "quality"), []
    for table, feed in (("customers", "customer_feed"), ("orders", "order_feed")):
        df = spark.read.parquet(table_path(root, feed))
        checks = q.applicable(df, feed, table_checks(feed, as_of))
        write_table(q.check_counts(df, checks), f"{base}/counts/{table}")
        counts = read_layer(spark, f"{base}/counts/{table}")
        write_table(q.issue_rows(counts, table, checks), f"{base}/issues", mode="append")
        reports.append(report_of(counts, table, checks).select(*REPORT_COLUMNS))
    for r in read_layer(spark, f"{base}/issues").collect():  # one row per failed check
        log.info("quality of %s: %s %s in %s: %s", r.table_name, r.issue_type, r.rule, r.column_name, r.issue_count)
    return reports[0].unionByName(reports[1])


def quality_triage(spark: SparkSession, root: str, as_of: dt.date = CUTOFF) -> DataFrame:
    """Grade each month of arrivals and name its issues and priority action."""
    df = read_table(spark, root, "order_feed").withColumn("slice", utc_month("ingested_at"))
    checks = table_checks("order_feed", as_of)
    rep = report_of(q.check_counts(df, checks, ["slice"]), "orders", checks)
    missing_flags = [F.col(f"missing_{c}") > 0 for c in ORDER_REQUIRED]
    invalid = ["negative_quantity", "zero_quantity", "negative_price", "zero_price", "future_dates"]
    critical = sum((f.cast("int") for f in missing_flags), F.lit(0)) + (F.col("duplicate_keys") > 0).cast("int")
    warnings = (sum(((F.col(c) > 0).cast("int") for c in invalid), F.lit(0))
                + (F.coalesce(F.col("price_outliers"), F.lit(0)) > 0).cast("int"))
    any_missing = F.greatest(*missing_flags)
    any_invalid = F.greatest(*[F.col(c) > 0 for c in invalid])
    action = (F.when(any_missing, F.lit("validate_missing"))
              .when(F.col("duplicate_keys") > 0, F.lit("deduplicate"))
              .when(any_invalid, F.lit("validate_values"))
              .when(F.coalesce(F.col("price_outliers"), F.lit(0)) > 0, F.lit("cap_outliers")))
    return rep.select("slice", "total_rows", "quality_score", q.grade(F.col("quality_score")).alias("grade"),
                      critical.cast("int").alias("critical_issues"), warnings.cast("int").alias("warnings"),
                      action.alias("priority_action"))


def _gate_row(df: DataFrame, layer: str, table: str, required) -> DataFrame:
    missing = sum((F.count_if(is_missing(df, c)) for c in required), F.lit(0))
    target = GATE_TARGETS[(layer, table)]
    return df.agg(q.score_from(F.count(F.lit(1)), missing).alias("quality_score")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "quality_score",
        F.lit(target).alias("target"),
        F.coalesce(F.col("quality_score") >= F.lit(target), F.lit(False)).alias("passed"))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail each Bronze and Silver table against its score target."""
    orders = read_table(spark, root, "order_feed")
    customers = read_table(spark, root, "customer_feed")
    rows = [
        _gate_row(customers, "bronze", "customers", CUSTOMER_REQUIRED),
        _gate_row(orders, "bronze", "orders", ORDER_REQUIRED),
        _gate_row(retail.silver_customers(customers), "silver", "customers", CUSTOMER_REQUIRED),
        _gate_row(retail.silver_orders_base(orders), "silver", "orders", ORDER_REQUIRED),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _string_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _contract(spark: SparkSession, root: str, table: str) -> list[tuple[str, str]]:
    # The policy table is a fixed schema contract of a few dozen rows, read
    # as metadata to decide which columns need a cast check.
    rows = (read_table(spark, root, "column_policies").filter(F.col("table_name") == table)
            .select("column_name", "data_type").collect())
    return [(r["column_name"], r["data_type"].lower()) for r in rows]


def schema_contract(spark: SparkSession, root: str) -> DataFrame:
    """Check both raw feeds, as delivered, against the column contract of the policy table."""
    # Read with the files' own schema: the declared one would hide any change.
    parts = [contract_check(spark, spark.read.parquet(table_path(root, feed)), feed, _contract(spark, root, contract))
             for feed, contract in (("order_feed", "bronze.orders"), ("customer_feed", "bronze.customers"))]
    return parts[0].unionByName(parts[1])


def sku_price_outliers(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Order rows priced more than three deviations from their sku's mean.

    Per-sku statistics have one row per sku, and the catalog bounds the
    number of skus, so they are joined back without a second shuffle of
    the orders.
    """
    df = (read_table(spark, root, "order_feed")
          .filter(F.col("product_sku").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")))
    stats = df.groupBy("product_sku").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                          F.avg("price").alias("mean_price"),
                                          F.stddev_samp("price").alias("stddev_price"),
                                          F.max("price").alias("max_price"))
    joined = df.select("product_sku", "price").join(stats, "product_sku", "inner")
    far = (F.col("stddev_price").isNotNull() & (F.col("stddev_price") != 0)
           & (F.abs(F.col("price") - F.col("mean_price")) > k * F.col("stddev_price")))
    counts = joined.groupBy("product_sku").agg(F.count_if(far).cast("bigint").alias("outlier_rows"))
    return (stats.join(counts, "product_sku", "inner").filter(F.col("outlier_rows") > 0)
            .select("product_sku", "rows", "mean_price", "stddev_price", "outlier_rows", "max_price"))
