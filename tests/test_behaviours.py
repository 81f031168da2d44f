"""Core rules of the shop's jobs on small feeds built by the test.

Each test writes a few hand-made export rows as landing tables in a fresh
folder and runs the real job over that folder.
"""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from strata.plans import analytics, layers, metrics, quality_jobs
from strata.sources.tables import CUSTOMER_FEED_SCHEMA, ORDER_FEED_SCHEMA

T0 = dt.datetime(2024, 3, 1, 8, 0, tzinfo=dt.timezone.utc)


def _order(order_id, customer_id, status, quantity, price, day=dt.date(2024, 2, 10),
           file="orders_a.csv", line=1, hours=0):
    return (order_id, day, customer_id, status, quantity, price, "SKU-000001", None, None, file,
            T0 + dt.timedelta(hours=hours), line)


def _customer(customer_id, name, email, file="customers_a.csv", line=1, hours=0):
    return (customer_id, name, email, None, dt.date(2024, 1, 1), "Lyon", "ARA", None, file,
            T0 + dt.timedelta(hours=hours), line)


@pytest.fixture
def landing(spark, tmp_path):
    def build(orders, customers=()):
        root = str(tmp_path / "landing")
        spark.createDataFrame(list(orders), ORDER_FEED_SCHEMA).write.mode("overwrite").parquet(
            f"{root}/order_feed.parquet")
        spark.createDataFrame(list(customers), CUSTOMER_FEED_SCHEMA).write.mode("overwrite").parquet(
            f"{root}/customer_feed.parquet")
        return root
    return build


def test_revenue_ignores_status_case_and_multiplies_quantity(spark, landing):
    # Made-up rows: status spelled four ways, one order not complete.
    root = landing([_order("O1", "C1", "Complete", 2, 10.25, line=1),
                    _order("O2", "C1", "COMPLETE", 1, 0.1, line=2),
                    _order("O3", "C2", " complete", 3, 0.2, line=3),
                    _order("O4", "C2", "pending", 5, 100.0, line=4)])
    rows = metrics.raw_monthly_revenue(spark, root).collect()
    assert [(r["month"], round(r["revenue"], 2)) for r in rows] == [("2024-02", 21.2)]


def test_duplicates_count_keys_not_rows(spark, landing):
    root = landing([_order("O1", "C1", "complete", 1, 1.0, line=1),
                    _order("O1", "C1", "complete", 1, 1.0, line=2),
                    _order("O1", "C1", "complete", 1, 1.0, line=3),
                    _order("O2", "C1", "complete", 1, 1.0, line=4),
                    _order("O2", "C1", "complete", 1, 1.0, line=5),
                    _order(None, "C1", "complete", 1, 1.0, line=6),
                    _order(None, "C1", "complete", 1, 1.0, line=7),
                    _order("O3", "C1", "complete", 1, 1.0, line=8)],
                   [_customer("C1", "Ann", "a@x.org")])
    got = {r["table_name"]: (r["duplicate_keys"], r["surplus_rows"])
           for r in quality_jobs.duplicate_keys(spark, root).collect()}
    assert got["order_feed"] == (3, 4)
    assert got["customer_feed"] == (0, 0)


def test_null_foreign_key_is_an_orphan(spark, landing):
    root = landing([_order("O1", "C1", "complete", 1, 1.0, line=1),
                    _order("O2", None, "complete", 1, 1.0, line=2),
                    _order("O3", "C9", "complete", 1, 1.0, line=3)],
                   [_customer("C1", "Ann", "a@x.org"), _customer(None, "Nobody", None, line=2)])
    row = metrics.referential_integrity(spark, root).first()
    assert (row["total_orders"], row["orphan_orders"]) == (3, 2)


def test_customers_without_email_stay_and_emails_are_normalised(spark, landing):
    root = landing([_order("O1", "C1", "complete", 1, 1.0)],
                   [_customer("C1", "Ann", "  Ann@X.org ", line=1),
                    _customer("C2", "Bob", None, line=2),
                    _customer("C3", "", "c@x.org", line=3),
                    _customer("C1", "Ann B", "other@x.org", line=4, hours=5)])
    got = {r["customer_id"]: (r["email"], r["has_email"])
           for r in layers.silver_customers_table(spark, root).collect()}
    assert got == {"C1": ("ann@x.org", True), "C2": (None, False)}


def test_rules_apply_before_the_first_arrival_is_chosen(spark, landing):
    # The first delivery of O1 has a zero quantity, so the later valid one is kept.
    root = landing([_order("O1", "C1", "complete", 0, 5.0, line=1),
                    _order("O1", "C1", "Complete", 2, 5.0, file="orders_b.csv", line=1, hours=24),
                    _order("O1", "C1", "cancelled", 1, 5.0, file="orders_c.csv", line=1, hours=48)])
    rows = layers.silver_orders_table(spark, root).collect()
    assert [(r["order_id"], r["quantity"], r["status"], r["line_total"]) for r in rows] == \
        [("O1", 2, "complete", 10.0)]


def test_schema_contract_sees_the_delivered_schema(spark, sf01, tmp_path):
    """A feed without a column, with a price as text and with a new column."""
    orders = spark.read.parquet(f"{sf01}/order_feed.parquet").limit(50)
    (orders.drop("notes").withColumn("price", F.lit("ten")).withColumn("extra", F.lit(1))
     .write.parquet(f"{tmp_path}/order_feed.parquet"))
    for table in ("customer_feed", "column_policies"):
        spark.read.parquet(f"{sf01}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    found = {r.column_name: r.status for r in quality_jobs.schema_contract(spark, str(tmp_path)).collect()
             if r.table_name == "order_feed"}
    assert (found["notes"], found["price"], found["extra"]) == ("missing", "type_mismatch", "unexpected")


def test_churn_scores_after_an_observed_job(spark, sf01):
    seen = Observation("rows")
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 5
    scores = analytics.churn_propensity(spark, sf01)
    assert scores.where("churn_probability between 0 and 1").count() == scores.count() > 0
