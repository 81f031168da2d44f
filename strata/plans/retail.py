"""Bronze, Silver and Gold tables of the shop, as lazy DataFrames.

Silver orders are order-feed rows that pass the row rules, the first per
``order_id`` in arrival order, with a normalised status and an exact line
total. Silver customers are customer-feed rows with an id and a name, the
first per id, with a normalised email and presence flags. Gold tables
aggregate the completed Silver orders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import (
    arrival_order, is_missing, is_present, line_total_expr, month_of, normalized,
)
from strata.operators.cleaning import Rule, apply_rules, first_per_key, presence_flags, require_fields

#: Orders dated after this day are in the future and are dropped.
CUTOFF = dt.date(2025, 1, 1)

#: Customer attributes that enrich Silver orders.
CUSTOMER_ATTRIBUTES = ("name", "email", "city", "state")

#: Segments by completed order count, highest tier first.
SEGMENT_TIERS = (("VIP", 5), ("Regular", 3), ("Repeat", 2))
DEFAULT_SEGMENT = "One-time"

ORDER_RULE_NAMES = ("missing_order_id", "missing_customer_id", "missing_order_date",
                    "bad_quantity", "bad_price", "future_date")


def order_rules(df: DataFrame, as_of: dt.date = CUTOFF) -> list[Rule]:
    """The row rules of Silver orders, in report order."""
    return [
        Rule("missing_order_id", "order_id", is_present(df, "order_id")),
        Rule("missing_customer_id", "customer_id", is_present(df, "customer_id")),
        Rule("missing_order_date", "order_date", is_present(df, "order_date")),
        Rule("bad_quantity", "quantity", F.col("quantity") > 0),
        Rule("bad_price", "price", (F.col("price") >= 0) & ~F.isnan("price")),
        Rule("future_date", "order_date", F.col("order_date") <= F.lit(as_of)),
    ]


def valid_orders(order_feed: DataFrame, as_of: dt.date = CUTOFF) -> DataFrame:
    """Order-feed rows that pass every row rule, before deduplication."""
    return apply_rules(order_feed, order_rules(order_feed, as_of))


def finish_orders(orders: DataFrame) -> DataFrame:
    """Normalise the status and add the exact line total."""
    return orders.withColumns({
        "status": normalized("status"),
        "line_total": line_total_expr().cast("double"),
    })


def silver_orders_base(order_feed: DataFrame, as_of: dt.date = CUTOFF) -> DataFrame:
    """Silver orders without the customer attributes: one row per order_id."""
    first = first_per_key(valid_orders(order_feed, as_of), ["order_id"], arrival_order())
    return finish_orders(first)


def silver_customers(customer_feed: DataFrame) -> DataFrame:
    """Customers with an id and a name, first per id, normalised email, flags."""
    kept = require_fields(customer_feed, ["customer_id", "name"])
    kept = kept.withColumn("email", normalized("email"))
    first = first_per_key(kept, ["customer_id"], arrival_order())
    return presence_flags(first, {"has_email": "email", "has_phone": "phone"})


def enrich_orders(orders: DataFrame, customers: DataFrame,
                  attributes: Sequence[str] = CUSTOMER_ATTRIBUTES) -> DataFrame:
    """Left join on customer_id adding customer attributes.

    ``has_customer_data`` is true when a customer matched. The customer side
    grows with the data, so the join strategy is left to adaptive execution,
    which also splits a hot customer's partition on the order side. It only
    can if both sides are shuffled for the join, so customers that an earlier
    step has left in order of their ids are dealt out anew.
    """
    right = customers.select("customer_id", *attributes, F.lit(True).alias("_matched")).hint("rebalance")
    joined = orders.join(right, "customer_id", "left")
    return (joined.withColumn("has_customer_data", F.coalesce("_matched", F.lit(False)))
                  .drop("_matched")
                  .select(*orders.columns, *attributes, "has_customer_data"))


def silver_orders(order_feed: DataFrame, customer_feed: DataFrame,
                  as_of: dt.date = CUTOFF) -> DataFrame:
    """The enriched Silver orders table."""
    return enrich_orders(silver_orders_base(order_feed, as_of), silver_customers(customer_feed))


def completed_orders(orders: DataFrame) -> DataFrame:
    """Silver orders whose status is 'complete', with their 'yyyy-MM' month."""
    return orders.filter(F.col("status") == "complete").withColumn("month", month_of("order_date"))


def money_sum(col: str = "line_total") -> F.Column:
    """Exact sum of a cent amount held as double."""
    return F.sum(F.col(col).cast("decimal(18,2)"))


def gold_monthly_revenue(completed: DataFrame) -> DataFrame:
    """Revenue, orders and distinct customers per month.

    Distinct customers are counted by grouping on (month, customer) first,
    so the plan needs no row-multiplying expand and pre-aggregates each task.
    """
    per_customer = completed.groupBy("month", "customer_id").agg(
        money_sum().alias("rev"), F.count(F.lit(1)).alias("n"))
    return (per_customer.groupBy("month")
            .agg(F.sum("rev").cast("double").alias("revenue"),
                 F.sum("n").cast("bigint").alias("order_count"),
                 F.count(F.lit(1)).cast("bigint").alias("unique_customers")))


def segment_of(order_count: F.Column, tiers=SEGMENT_TIERS, default: str = DEFAULT_SEGMENT) -> F.Column:
    expr = None
    for name, low in tiers:
        expr = F.when(order_count >= low, F.lit(name)) if expr is None else expr.when(order_count >= low, F.lit(name))
    return expr.otherwise(F.lit(default))


def customer_totals(completed: DataFrame) -> DataFrame:
    """Per customer: exact spend, completed orders, first and last order."""
    return (completed.groupBy("customer_id")
            .agg(money_sum().alias("spent_exact"),
                 F.count(F.lit(1)).cast("bigint").alias("order_count"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def gold_customer_metrics(completed: DataFrame, customers: DataFrame | None = None,
                          tiers=SEGMENT_TIERS) -> DataFrame:
    """Spend, orders, average order, first and last order and segment.

    Orders are aggregated per customer before the customer attributes are
    joined, so the join sees one row per customer instead of one per order.
    Customers unknown to ``customers`` keep NULL name and email.
    """
    totals = customer_totals(completed)
    if customers is not None:
        attrs = customers.select("customer_id", "name", "email")
        totals = totals.join(attrs, "customer_id", "left")
    else:
        totals = totals.withColumns({"name": F.lit(None).cast("string"),
                                     "email": F.lit(None).cast("string")})
    spent = F.col("spent_exact").cast("double")
    return totals.select(
        "customer_id", "name", "email",
        spent.alias("total_spent"),
        "order_count",
        (spent / F.col("order_count")).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        segment_of(F.col("order_count"), tiers).alias("customer_segment"),
    )


def gold_segment_distribution(metrics: DataFrame) -> DataFrame:
    """Customers and revenue per segment, highest revenue first."""
    return (metrics.groupBy("customer_segment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("customer_count"),
                 F.sum(F.col("total_spent").cast("decimal(18,2)")).cast("double").alias("segment_revenue"))
            .orderBy(F.col("segment_revenue").desc(), "customer_segment"))


def customer_months(completed: DataFrame) -> DataFrame:
    """One row per (customer, month) with the month's completed orders and
    the customer's first month, from a window over months only."""
    from pyspark.sql import Window
    cm = completed.groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id")
    return cm.withColumn("first_month", F.min("month").over(w))


def gold_repeat_customer_rate(completed: DataFrame) -> DataFrame:
    """Per month: customers, repeat orders, repeat customers and their rate.

    A customer's first order lies in their first month, so every order
    after it is a repeat: the repeat orders of a month are its orders less
    one in the first month. This needs only (customer, month) aggregates,
    never a window over one customer's orders.
    """
    from strata.functions.columns import pct_half_up
    cm = customer_months(completed)
    repeats = F.col("n") - F.when(F.col("month") == F.col("first_month"), 1).otherwise(0)
    per_month = (cm.withColumn("repeat_orders", repeats)
                 .groupBy("month")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("total_customers"),
                      F.sum("repeat_orders").cast("bigint").alias("repeat_customer_orders"),
                      F.count_if(F.col("repeat_orders") > 0).cast("bigint").alias("repeat_customers")))
    return per_month.withColumn(
        "repeat_customer_rate", pct_half_up(F.col("repeat_customers"), F.col("total_customers")))


def gold_kpi_summary(monthly: DataFrame, metrics: DataFrame, repeat: DataFrame) -> DataFrame:
    """One row of headline figures; single-row aggregates cross-joined."""
    m = monthly.agg(F.sum(F.col("revenue").cast("decimal(18,2)")).alias("rev"),
                    F.sum("order_count").alias("orders"))
    c = metrics.agg(F.count(F.lit(1)).cast("bigint").alias("total_customers"),
                    F.avg("avg_order_value").alias("avg_order_value"),
                    F.count_if(F.col("customer_segment") == "VIP").cast("bigint").alias("vip_customers"))
    r = repeat.agg(F.avg("repeat_customer_rate").alias("avg_repeat_rate"))
    total = F.col("rev").cast("double")
    return (m.crossJoin(c).crossJoin(r)
            .select(total.alias("total_revenue"), "total_customers", "avg_order_value",
                    (total / F.col("orders")).alias("revenue_per_order"),
                    "vip_customers", "avg_repeat_rate"))
