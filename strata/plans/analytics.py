"""Approximate aggregates, identity resolution and churn propensity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import is_present, normalized, utc_date
from strata.operators.baskets import item_pairs
from strata.operators.forecast import forecast_by_share
from strata.operators.graph import connected_components, with_component_size
from strata.operators.model import churn_labels, churn_probability, fit_churn_model, history_features
from strata.plans import retail
from strata.session import workspace
from strata.sources.files import read_layer, write_table
from strata.sources.tables import read_table

CHURN_CUT = dt.date(2024, 10, 3)
#: Baskets of average content that weigh as much as a product's own when its partners are ranked.
PRIOR_BASKETS = 20.0


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return retail.silver_orders_base(read_table(spark, root, "order_feed"))


def approx_unique_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per month estimated by HyperLogLog++ (1% error)."""
    completed = retail.completed_orders(_silver(spark, root))
    return completed.groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"))


def approx_price_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile of Silver prices, rank error 1/accuracy."""
    q = F.percentile_approx("price", [0.5, 0.95, 0.99], accuracy)
    return _silver(spark, root).agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most ordered products by completed order rows.

    Counts per sku are exact: the catalog bounds the number of skus, so the
    map-side combined counts are small, and exact counts meet any error
    bound a sketch would.
    """
    completed = retail.completed_orders(_silver(spark, root)).filter(F.col("product_sku").isNotNull())
    counts = completed.groupBy("product_sku").agg(F.count(F.lit(1)).cast("bigint").alias("approx_orders"))
    return counts.orderBy(F.col("approx_orders").desc(), F.col("product_sku")).limit(k)


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids connected through shared emails, across all versions."""
    feed = read_table(spark, root, "customer_feed")
    keyed = feed.filter(is_present(feed, "customer_id"))
    email_key = normalized("email")
    edges = keyed.select("customer_id", email_key.alias("key")).filter(
        F.col("key").isNotNull() & (F.col("key") != ""))
    labels = connected_components(keyed.select("customer_id"), edges, "customer_id", "key")
    return with_component_size(labels).select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size")


def churn_training_set(spark: SparkSession, root: str, cut: dt.date = CHURN_CUT) -> DataFrame:
    """Features and label per customer, written once: fitting a model reads them several times."""
    base = workspace(spark, "churn")
    # Features and labels both need the orders, which take a pass over the whole feed.
    write_table(retail.completed_orders(_silver(spark, root)).select("customer_id", "order_date", "line_total"), f"{base}/orders")
    completed = read_layer(spark, f"{base}/orders")
    write_table(churn_labels(history_features(completed, cut), completed, cut, retail.CUTOFF), f"{base}/customers")
    return read_layer(spark, f"{base}/customers")


def churn_propensity(spark: SparkSession, root: str, cut: dt.date = CHURN_CUT) -> DataFrame:
    """Probability that a customer places no completed order in the final
    90 days, learned from the order history before the cut."""
    data = churn_training_set(spark, root, cut)
    model = fit_churn_model(data)
    return churn_probability(model, data)


def _basket_skus(spark: SparkSession, root: str, before: dt.date | None = None) -> DataFrame:
    """The skus bought in completed orders, optionally those dated before a day."""
    completed = retail.completed_orders(_silver(spark, root))
    completed = completed if before is None else completed.filter(F.col("order_date") < F.lit(before))
    sku = F.upper(F.trim("product_sku"))
    lines = (read_table(spark, root, "order_lines").filter(F.col("quantity") > 0)
             .select("order_id", sku.alias("sku")).filter(F.col("sku") != ""))
    return lines.join(completed.select("order_id"), "order_id", "left_semi")


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products bought in one completed order, with its counts and lift."""
    pairs = item_pairs(_basket_skus(spark, root), "order_id", "sku")
    return pairs.select(F.col("item_a").alias("sku_a"), F.col("item_b").alias("sku_b"), F.col("together").alias("orders_together"),
                        F.col("baskets_a").alias("orders_a"), F.col("baskets_b").alias("orders_b"), "lift")


def demand_forecast(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 10, 1), months: int = 3) -> DataFrame:
    """Completed orders expected per product category in the months from ``start``, from earlier orders only."""
    completed = retail.completed_orders(retail.silver_orders_base(read_table(spark, root, "order_feed")))
    per_sku = (completed.filter(F.col("order_date") < F.lit(start))
               .groupBy("product_sku", F.trunc("order_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("orders")))
    catalog = read_table(spark, root, "products").select("product_sku", "category")
    monthly = per_sku.join(catalog, "product_sku", "left").groupBy("category", "month").agg(F.sum("orders").alias("orders"))
    ahead = forecast_by_share(monthly, "category", "month", "orders", start, months)
    return ahead.select("category", F.date_format("month", "yyyy-MM").alias("month"), F.col("forecast").alias("forecast_orders"))


def monthly_features(completed: DataFrame, last: dt.date, days: int = 90) -> DataFrame:
    """Per customer and month up to ``last``: order history as known when the month began, and whether they then ordered.

    An order is known from the first month that begins after both its date
    and its arrival. It enters the totals once, in that month, and they are
    summed up over a customer's months; only the few months that see it within
    ``days`` days get a row of their own.
    """
    day = F.greatest(F.col("order_date"), utc_date("ingested_at"))
    orders = completed.select("customer_id", "order_date", F.col("line_total").cast("decimal(18,2)").alias("total"),
                              F.add_months(F.trunc(day, "month"), 1).alias("known"))
    gained = orders.groupBy("customer_id", F.col("known").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("spent"), F.max("order_date").alias("latest"))
    months = (gained.groupBy("customer_id").agg(F.min("month").alias("_first")).filter(F.col("_first") <= F.lit(last))
              .select("customer_id", F.explode(F.sequence("_first", F.lit(last), F.expr("interval 1 month"))).alias("month")))
    # The last month that begins within so many days of the order.
    until = F.trunc(F.date_add("order_date", days), "month")
    recent = (orders.filter(F.col("known") <= until)
              .withColumn("month", F.explode(F.sequence("known", until, F.expr("interval 1 month"))))
              .groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("n_recent"), F.sum("total").alias("spent_recent")))
    dated = orders.select("customer_id", F.trunc("order_date", "month").alias("month"), F.lit(True).alias("ordered")).distinct()
    so_far = Window.partitionBy("customer_id").orderBy("month")  # one row a month
    keys = ["customer_id", "month"]
    return (months.join(gained, keys, "left").join(recent, keys, "left").join(dated, keys, "left").select(
        "customer_id", F.date_format("month", "yyyy-MM").alias("month"),
        F.sum("n").over(so_far).alias("orders_to_date"), F.sum("spent").over(so_far).cast("double").alias("spent_to_date"),
        F.coalesce("n_recent", F.lit(0)).cast("bigint").alias(f"orders_{days}d"),
        F.coalesce(F.col("spent_recent").cast("double"), F.lit(0.0)).alias(f"spent_{days}d"),
        F.datediff("month", F.max("latest").over(so_far)).alias("days_since_last"),
        F.coalesce("ordered", F.lit(False)).alias("ordered")))


def customer_monthly_features(spark: SparkSession, root: str, last: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Write and return the training table of customer models."""
    path = workspace(spark, "customer-features")
    write_table(monthly_features(retail.completed_orders(_silver(spark, root)), last), path)
    return read_layer(spark, path)


def product_recommendations(spark: SparkSession, root: str, before: dt.date = dt.date(2024, 10, 1), k: int = 10) -> DataFrame:
    """The ``k`` products to offer with each product, learned from baskets before a day.

    Partners are ranked by the share of the product's baskets that hold them,
    drawn towards how common they are in all baskets, so that one chance
    meeting counts little. The most common products fill up short lists.
    """
    path = workspace(spark, "recommendations")
    write_table(_basket_skus(spark, root, before).distinct(), path)
    baskets = read_layer(spark, path)
    counts = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    total = F.broadcast(baskets.agg(F.count_distinct("order_id").alias("total")))  # one row
    pairs = item_pairs(baskets, "order_id", "sku")
    met = (pairs.select(F.col("item_a").alias("sku"), F.col("item_b").alias("offer"), "together")
           .unionByName(pairs.select(F.col("item_b").alias("sku"), F.col("item_a").alias("offer"), "together")))
    # k + 1 common products leave k for a product that is one of them.
    common = F.broadcast(counts.orderBy(F.desc("n"), "sku").limit(k + 1).select(F.col("sku").alias("offer")))
    filled = counts.select("sku").crossJoin(common).filter(F.col("sku") != F.col("offer")).withColumn("together", F.lit(0).cast("bigint"))
    candidates = met.unionByName(filled).groupBy("sku", "offer").agg(F.max("together").alias("together"))
    scored = (candidates.join(counts, "sku").join(counts.select(F.col("sku").alias("offer"), F.col("n").alias("n_offer")), "offer")
              .crossJoin(total)
              .withColumn("score", (F.col("together") + PRIOR_BASKETS * F.col("n_offer") / F.col("total")) / (F.col("n") + PRIOR_BASKETS)))
    best = Window.partitionBy("sku").orderBy(F.desc("score"), "offer")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select(F.col("sku").alias("product_sku"), "rank", F.col("offer").alias("offered_sku")))
