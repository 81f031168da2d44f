"""Steps whose work per task must stay bounded as tables grow. All rows are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.layout import bucket_of
from strata.plans import analytics, retail
from strata.sources.files import read_csv, write_csv
from strata.sources.tables import CUSTOMER_FEED_SCHEMA

AT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def settings(spark):
    """Set session settings for one test."""
    before = {}

    def change(**values):
        for name, value in values.items():
            name = name.replace("__", ".")
            before[name] = spark.conf.get(name, None)
            spark.conf.set(name, value)
    yield change
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_csv_file_holds_a_bounded_number_of_records(spark, tmp_path):
    path = str(tmp_path / "csv")
    write_csv(spark.range(0, 100, 1, 1), path, rows_per_file=30)
    assert sum(name.endswith(".csv") for name in os.listdir(path)) == 4
    assert sorted(r.id for r in read_csv(spark, path, spark.range(1).schema).collect()) == list(range(100))


def test_orders_of_one_large_customer_are_split_over_tasks(spark, settings):
    settings(spark__sql__autoBroadcastJoinThreshold="-1", spark__sql__adaptive__autoBroadcastJoinThreshold="-1",
             spark__sql__adaptive__skewJoin__skewedPartitionThresholdInBytes="4k", spark__sql__shuffle__partitions="8",
             spark__sql__adaptive__skewJoin__skewedPartitionFactor="1.5", spark__sql__adaptive__advisoryPartitionSizeInBytes="4k")
    orders = spark.range(0, 20000, 1, 8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("order_id"),
        F.when(F.col("id") % 10 > 0, "C1").otherwise(F.concat(F.lit("C"), F.col("id") % 500)).alias("customer_id"))
    feed = spark.createDataFrame([(f"C{i}", f"Name {i}", None, None, None, "Town", "ST", None, "customers.csv", AT, i)
                                  for i in range(500)], CUSTOMER_FEED_SCHEMA)
    joined = retail.enrich_orders(orders, retail.silver_customers(feed))
    assert len(joined.collect()) == 20000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_buckets_are_found_by_halving(spark):
    chance = random.Random(1)
    for n in (0, 1, 2, 7, 63):
        bounds = sorted(chance.sample(range(200), n))
        found = spark.range(200).select("id", bucket_of(F.col("id"), bounds).alias("b"), bucket_of(F.lit(None).cast("long"), bounds).alias("none"))
        assert all(r.b == sum(r.id >= b for b in bounds) and r.none == 0 for r in found.collect())


def test_churn_features_are_written_before_a_model_reads_them(spark, sf01):
    plan = analytics.churn_training_set(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Scan parquet" in plan.replace("FileScan", "Scan")
