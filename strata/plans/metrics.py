"""Business metrics over completed Silver orders.

Each job is a function of ``(spark, root)`` returning a DataFrame. Orders are
aggregated to (customer, month) or (customer, day) grain before any join
or window, so the reseller account that holds a tenth of all orders never
weighs on a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import arrival_order, line_total_expr, month_of, normalized, pct_half_up
from strata.operators.cleaning import first_per_key
from strata.operators.sequencing import bucketed_rank, count_beyond, number_within
from strata.plans import retail
from strata.sources.tables import read_table

CUTOFF = retail.CUTOFF

#: Order ids sort as text. Numbering one customer's day in parts of this
#: many leading characters keeps a reseller's busy day out of a single
#: task; for ids of an 'O' and 13 digits, a part holds up to 1,000 ids.
ORDER_ID_PART_PREFIX = 11


def _order_id_part() -> F.Column:
    return F.substring("order_id", 1, ORDER_ID_PART_PREFIX)


def _feeds(spark: SparkSession, root: str):
    return read_table(spark, root, "order_feed"), read_table(spark, root, "customer_feed")


def _completed(spark: SparkSession, root: str) -> DataFrame:
    return retail.completed_orders(retail.silver_orders_base(read_table(spark, root, "order_feed")))


def _month_index(month: F.Column) -> F.Column:
    """Months since year 0 of a 'yyyy-MM' string."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-order cohort ordering again N months later."""
    cm = retail.customer_months(_completed(spark, root))
    since = (_month_index(F.col("month")) - _month_index(F.col("first_month"))).cast("int")
    active = (cm.groupBy(F.col("first_month").alias("cohort"), since.alias("months_since"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort"))
    return (active.withColumn("cohort_size", size.cast("bigint"))
            .withColumn("retention_pct", pct_half_up(F.col("active_customers"), F.col("cohort_size"))))


def rfm_scores(spark: SparkSession, root: str, as_of: dt.date = CUTOFF) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 from rank shares."""
    totals = retail.customer_totals(_completed(spark, root))
    base = totals.select(
        "customer_id",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("order_count").alias("frequency"),
        F.col("spent_exact").cast("double").alias("monetary"))
    # Three exact ranks each scan the customer table several times; write it
    # once to the shared checkpoint folder instead of re-cleaning the feed.
    base = base.checkpoint()
    ranked = count_beyond(base, "frequency", out_col="_f_below")
    ranked = count_beyond(ranked, "recency_days", descending=True, out_col="_r_above")
    ranked = bucketed_rank(ranked, "monetary", better_col="_m_below")
    n = base.agg(F.count(F.lit(1)).alias("_n"))
    scored = ranked.crossJoin(F.broadcast(n))

    def score(c: str) -> F.Column:
        return (F.call_function("div", F.col(c) * 5, F.col("_n")) + 1).cast("int")

    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("_r_above").alias("r_score"), score("_f_below").alias("f_score"),
        score("_m_below").alias("m_score"),
    ).withColumn("rfm_code", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                      F.col("m_score").cast("string")))


def monthly_revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue, orders and customers per month and customer state."""
    orders, customers = _feeds(spark, root)
    completed = retail.completed_orders(retail.silver_orders_base(orders))
    per_cm = completed.groupBy("customer_id", "month").agg(
        retail.money_sum().alias("rev"), F.count(F.lit(1)).alias("n"))
    states = retail.silver_customers(customers).select("customer_id", "state")
    joined = per_cm.join(states, "customer_id", "left")
    return (joined.groupBy("month", "state")
            .agg(F.sum("rev").cast("double").alias("revenue"),
                 F.sum("n").cast("bigint").alias("order_count"),
                 F.count(F.lit(1)).cast("bigint").alias("customer_count")))


def _products(spark: SparkSession, root: str) -> DataFrame:
    # The catalog holds at most tens of thousands of skus whatever the order
    # volume, so it is broadcast.
    return F.broadcast(read_table(spark, root, "products"))


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue and quantity per month and category, with share of month."""
    completed = _completed(spark, root)
    per_sku = completed.groupBy("month", "product_sku").agg(
        retail.money_sum().alias("rev"), F.sum("quantity").alias("qty"))
    cats = _products(spark, root).select("product_sku", "category")
    per_cat = (per_sku.join(cats, "product_sku", "left")
               .groupBy("month", "category")
               .agg(F.sum("rev").alias("rev"), F.sum("qty").cast("bigint").alias("quantity")))
    month_total = F.sum("rev").over(Window.partitionBy("month"))
    return per_cat.select("month", "category", F.col("rev").cast("double").alias("revenue"), "quantity",
                          pct_half_up(F.col("rev"), month_total).alias("share_pct"))


def _monthly_exact(completed: DataFrame) -> DataFrame:
    return completed.groupBy("month").agg(retail.money_sum().alias("rev"))


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue and growth."""
    monthly = _monthly_exact(_completed(spark, root))
    prev = monthly.select(
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("rev").alias("prev"))
    joined = monthly.join(prev, "month", "left")
    return joined.select(
        "month", F.col("rev").cast("double").alias("revenue"),
        F.col("prev").cast("double").alias("prev_revenue"),
        pct_half_up(F.col("rev") - F.col("prev"), F.col("prev")).alias("growth_pct"))


def rolling_7day_revenue(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Daily revenue and the sum over the trailing seven calendar days.

    Each day's revenue is sent to the seven days whose window holds it and
    summed there, so the job needs no window over the whole calendar.
    """
    daily = _completed(spark, root).groupBy("order_date").agg(retail.money_sum().alias("rev"))
    spread = (daily.select("order_date", "rev", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"))
              .select(F.date_add("order_date", F.col("_k")).alias("order_date"), "rev"))
    rolling = spread.groupBy("order_date").agg(F.sum("rev").alias("roll"))
    return daily.join(rolling, "order_date", "inner").select(
        "order_date", F.col("rev").cast("double").alias("daily_revenue"),
        F.col("roll").cast("double").alias("rolling_7d_revenue"))


def first_order_latency(spark: SparkSession, root: str) -> DataFrame:
    """Days from signup to the first completed order, per customer."""
    orders, customers = _feeds(spark, root)
    firsts = retail.customer_totals(retail.completed_orders(retail.silver_orders_base(orders)))
    cust = retail.silver_customers(customers).filter(F.col("signup_date").isNotNull())
    return cust.join(firsts, "customer_id", "inner").select(
        "customer_id", "signup_date", "first_order_date",
        F.datediff("first_order_date", "signup_date").cast("int").alias("days_to_first_order"))


def latest_orders(order_feed: DataFrame, as_of: dt.date = CUTOFF) -> DataFrame:
    """Latest valid row per order_id."""
    valid = retail.valid_orders(order_feed, as_of)
    return retail.finish_orders(first_per_key(valid, ["order_id"], arrival_order(descending=True)))


def order_current_state_frame(order_feed: DataFrame, as_of: dt.date = CUTOFF) -> DataFrame:
    """Latest valid row per order_id, with how many distinct lines it had."""
    # Copies of a line are combined in each task, then lines are counted per order.
    lines = retail.valid_orders(order_feed, as_of).groupBy("order_id", "source_file", "line_no").agg(F.count(F.lit(1)))
    versions = lines.groupBy("order_id").agg(F.count(F.lit(1)).cast("bigint").alias("version_count"))
    return latest_orders(order_feed, as_of).join(versions, "order_id", "inner")


def order_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each order after resends."""
    return order_current_state_frame(read_table(spark, root, "order_feed"))


def product_return_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the share of orders now returned or cancelled."""
    current = latest_orders(read_table(spark, root, "order_feed"))
    agg = (current.filter(F.col("product_sku").isNotNull())
           .groupBy("product_sku")
           .agg(F.count(F.lit(1)).cast("bigint").alias("orders"),
                F.count_if(F.col("status") == "returned").cast("bigint").alias("returned"),
                F.count_if(F.col("status") == "cancelled").cast("bigint").alias("cancelled")))
    return agg.withColumn("return_rate_pct",
                          pct_half_up(F.col("returned") + F.col("cancelled"), F.col("orders")))


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and revenue per month and channel, with order share."""
    completed = _completed(spark, root).filter(F.col("channel").isNotNull())
    agg = completed.groupBy("month", "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"), retail.money_sum().alias("rev"))
    total = F.sum("order_count").over(Window.partitionBy("month"))
    return agg.select("month", "channel", "order_count", F.col("rev").cast("double").alias("revenue"),
                      pct_half_up(F.col("order_count"), total).alias("share_pct"))


def signup_conversion(spark: SparkSession, root: str, days: int = 30,
                      as_of: dt.date = CUTOFF) -> DataFrame:
    """Per signup month, the share of customers ordering within 30 days."""
    orders, customers = _feeds(spark, root)
    order_days = (retail.completed_orders(retail.silver_orders_base(orders))
                  .select("customer_id", "order_date").distinct())
    cust = (retail.silver_customers(customers)
            .filter(F.col("signup_date").isNotNull() & (F.col("signup_date") <= F.lit(as_of)))
            .select("customer_id", "signup_date"))
    hits = (cust.join(order_days, "customer_id", "inner")
            .filter((F.col("order_date") >= F.col("signup_date"))
                    & (F.col("order_date") <= F.date_add("signup_date", days)))
            .select("customer_id").distinct().withColumn("_hit", F.lit(True)))
    flagged = cust.join(hits, "customer_id", "left")
    agg = (flagged.groupBy(month_of("signup_date").alias("signup_month"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("signups"),
                F.count_if(F.col("_hit")).cast("bigint").alias("converted")))
    return agg.withColumn("conversion_pct", pct_half_up(F.col("converted"), F.col("signups")))


def raw_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per month straight from raw rows, before cleaning."""
    raw = read_table(spark, root, "order_feed").filter(normalized("status") == "complete")
    return (raw.groupBy(month_of("order_date").alias("month"))
            .agg(F.coalesce(F.sum(line_total_expr()), F.lit(0)).cast("double").alias("revenue")))


def orphan_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of Silver orders with no matching Silver customer."""
    orders, customers = _feeds(spark, root)
    silver = retail.silver_orders(orders, customers)
    agg = silver.agg(F.count(F.lit(1)).cast("bigint").alias("total_orders"),
                     F.count_if(~F.col("has_customer_data")).cast("bigint").alias("orphan_orders"))
    return agg.withColumn("orphan_pct", pct_half_up(F.col("orphan_orders"), F.col("total_orders")))


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders whose customer_id matches no raw customer row.

    Orders are counted per customer_id before the join, so the join sees
    one row per id and a hot customer costs nothing extra.
    """
    orders, customers = _feeds(spark, root)
    per_id = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    joined = per_id.join(known, "customer_id", "left")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("orphan_orders"))


def customer_churn(spark: SparkSession, root: str, as_of: dt.date = CUTOFF, days: int = 90) -> DataFrame:
    """Customers without a completed order in the 90 days before the cut-off."""
    totals = retail.customer_totals(_completed(spark, root))
    since = F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int")
    return totals.select("customer_id", "last_order_date", since.alias("days_since_last_order"),
                         (since >= days).alias("is_churned"))


def order_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's completed orders numbered by (order_date, order_id)."""
    numbered = number_within(_completed(spark, root), "customer_id", "order_date", ["order_id"],
                             split_by=_order_id_part())
    return numbered.select("order_id", "customer_id", "order_date", "order_number",
                           (F.col("order_number") > 1).cast("int").alias("is_repeat_customer"))


def repeat_rate_multi_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rate of customers who have ordered in two or more months so far."""
    cm = retail.customer_months(_completed(spark, root))
    agg = cm.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_customers"),
        F.count_if(F.col("month") > F.col("first_month")).cast("bigint").alias("repeat_customers"))
    return agg.withColumn("repeat_customer_rate",
                          pct_half_up(F.col("repeat_customers"), F.col("total_customers")))


def rank_in_segment(spark: SparkSession, root: str) -> DataFrame:
    """Position of each customer within their segment by spend."""
    metrics = retail.gold_customer_metrics(_completed(spark, root))
    ranked = bucketed_rank(metrics.select("customer_id", "customer_segment", "total_spent"),
                           "total_spent", groups=["customer_segment"], descending=True,
                           tiebreak=["customer_id"], position_col="segment_rank")
    return ranked.select("customer_id", "customer_segment", "total_spent", "segment_rank")


def running_total(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative spend per customer over completed orders in date order."""
    out = number_within(_completed(spark, root), "customer_id", "order_date", ["order_id"],
                        amount="line_total", running_col="running_spent", split_by=_order_id_part())
    return out.select("order_id", "customer_id", "order_date", "line_total", "running_spent")


def _top(df: DataFrame, order, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k customers with the highest completed spend."""
    orders, customers = _feeds(spark, root)
    metrics = retail.gold_customer_metrics(retail.completed_orders(retail.silver_orders_base(orders)),
                                           retail.silver_customers(customers))
    top = _top(metrics, [F.col("total_spent").desc(), F.col("customer_id").asc()], k)
    return top.select("rank", "customer_id", "name", "total_spent", "order_count")


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k products with the highest completed revenue."""
    per_sku = (_completed(spark, root).filter(F.col("product_sku").isNotNull())
               .groupBy("product_sku")
               .agg(retail.money_sum().alias("rev"), F.sum("quantity").cast("bigint").alias("total_quantity"),
                    F.count(F.lit(1)).cast("bigint").alias("order_count")))
    names = _products(spark, root).select("product_sku", "product_name")
    joined = per_sku.join(names, "product_sku", "inner").withColumn("total_revenue", F.col("rev").cast("double"))
    top = _top(joined, [F.col("total_revenue").desc(), F.col("product_sku").asc()], k)
    return top.select("rank", "product_sku", "product_name", "total_revenue", "total_quantity", "order_count")


def table_preview(spark: SparkSession, root: str, n: int = 20,
                  cols=("order_id", "order_date", "customer_id", "status", "line_total")) -> DataFrame:
    """The first n Silver orders by order_id, with chosen columns.

    The customer join adds no rows and none of these columns, so the
    preview reads the unenriched Silver orders.
    """
    silver = retail.silver_orders_base(read_table(spark, root, "order_feed"))
    return silver.select(*cols).orderBy("order_id").limit(n)



def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between segments, per month.

    A customer's segment at the end of a month follows their completed
    orders so far (the Gold segment tiers). Each month counts the customers
    whose segment changed in it, by old and new segment; ``from_segment``
    is NULL for customers placing their first completed order. Orders are
    first reduced to (customer, month), so the running count per customer
    windows over months, never over a customer's orders.
    """
    per_month = _completed(spark, root).groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("customer_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = per_month.withColumn("_after", F.sum("_n").over(upto))
    before = F.col("_after") - F.col("_n")
    moves = running.select(
        "month",
        F.when(before > 0, retail.segment_of(before)).alias("from_segment"),
        retail.segment_of(F.col("_after")).alias("to_segment"))
    changed = moves.filter(~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return changed.groupBy("month", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"))


#: Windows after a customer's first completed order, in days.
VALUE_WINDOWS = (90, 365)


def customer_lifetime_value(spark: SparkSession, root: str, windows=VALUE_WINDOWS) -> DataFrame:
    """Per customer: completed orders and revenue to date and within the
    first N days after their first completed order (day 0 to N - 1).

    Orders are reduced to (customer, day) before the first order date is
    joined back, so each customer brings at most one row per day to the
    join and the reseller account does not skew it.
    """
    per_day = _completed(spark, root).groupBy("customer_id", "order_date").agg(
        retail.money_sum().alias("_rev"), F.count(F.lit(1)).alias("_n"))
    first = per_day.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    joined = per_day.join(first, "customer_id")
    age = F.datediff("order_date", "first_order_date")
    aggs = [F.sum("_n").cast("bigint").alias("orders_to_date"),
            F.sum("_rev").cast("double").alias("revenue_to_date")]
    for days in windows:
        inside = age < F.lit(days)
        aggs += [F.coalesce(F.sum(F.when(inside, F.col("_n"))), F.lit(0)).cast("bigint").alias(f"orders_first_{days}d"),
                 F.coalesce(F.sum(F.when(inside, F.col("_rev"))), F.lit(0)).cast("double")
                 .alias(f"revenue_first_{days}d")]
    return joined.groupBy("customer_id", "first_order_date").agg(*aggs)


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month: completed orders and revenue whose sku is missing from the
    product catalog (NULL or unknown), and their share of the month's orders.

    The catalog has a bounded number of skus, so its keys are broadcast and
    the orders are never shuffled for the lookup.
    """
    known = _products(spark, root).select("product_sku", F.lit(True).alias("_known"))
    orders = _completed(spark, root).join(known, "product_sku", "left")
    missing = F.col("_known").isNull()
    per_month = orders.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.count_if(missing).cast("bigint").alias("uncatalogued_orders"),
        F.coalesce(F.sum(F.when(missing, F.col("line_total").cast("decimal(18,2)"))), F.lit(0))
        .cast("double").alias("uncatalogued_revenue"))
    return per_month.withColumn(
        "uncatalogued_pct", pct_half_up(F.col("uncatalogued_orders"), F.col("total_orders")))
