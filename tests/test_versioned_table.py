"""A keyed table merged version by version, on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.plans import feeds
from strata.sources.tables import ORDER_FEED_SCHEMA

SCHEMA = "k string, n int, at timestamp"


def _rows(spark, values, at=1):
    moment = dt.datetime(2024, 1, at, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(k, n, moment) for k, n in values.items()], SCHEMA)


def test_order_months_merge_once(spark, tmp_path):
    day = lambda m, d: dt.datetime(2024, m, d, tzinfo=dt.timezone.utc)
    row = lambda key, status, price, at, n: (key, dt.date(2024, 1, 1), "c", status, 2, price, None, None, None, f"f{n}", at, n)
    rows = [row("a", " Complete", 1.5, day(1, 2), 1), row("a", "pending", 1.5, day(1, 3), 2), row("b", "complete", 2.0, day(1, 4), 3),
            row("a", "COMPLETE", 4.0, day(3, 1), 4), row("c", "complete", -1.0, day(4, 1), 5), row("b", "complete", 2.0, day(4, 30), 6)]
    feed = spark.createDataFrame(rows, ORDER_FEED_SCHEMA)
    table = feeds.versioned_orders(spark, f"{tmp_path}/orders")
    for _ in range(2):
        feeds.merge_order_months(feed, table)
        assert [tuple(r) for r in table.history().select("version", "label", "added", "replaced", "rows", F.col("revenue").cast("double"))
                .orderBy("version").collect()] == [(1, "2024-01", 2, 0, 2, 4.0), (2, "2024-03", 0, 1, 2, 12.0), (3, "2024-04", 0, 1, 2, 12.0)]


def test_the_feed_is_read_once_for_all_months(spark, tmp_path):
    day = lambda month: dt.datetime(2024, month, 2, tzinfo=dt.timezone.utc)
    rows = [("a", dt.date(2024, 1, 1), "c", "complete", 2, 1.5, None, None, None, f"f{m}", day(m), m) for m in range(1, 5)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    feed = spark.createDataFrame(rows, ORDER_FEED_SCHEMA).mapInArrow(counted, ORDER_FEED_SCHEMA)
    table = feeds.versioned_orders(spark, f"{tmp_path}/orders")
    feeds.merge_order_months(feed, table)
    assert table.history().count() == 4 and read.value == len(rows)
