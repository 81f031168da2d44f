"""Order numbers, running totals and ranks that do not put a whole group
into one task.

A window partitioned by customer sends all of one customer's rows to one
task, and a window with no partition sends the whole table there. These
operators split the work instead:

* :func:`number_within` numbers rows per key in (day, tiebreak) order from
  per-(key, day) counts. Only the small per-day table is windowed by key;
  the rows themselves are windowed by (key, day), or by finer parts of a
  day that follow the tiebreak order.
* :func:`bucketed_rank` ranks rows by a value over the whole table, or per
  group from a bounded set, by cutting the value range into buckets at
  approximate quantiles. Bucket offsets come from a tiny table; each bucket
  is ranked in its own task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from strata.session import workspace


def number_within(df: DataFrame, key: str, day: str, tiebreak: Sequence[str],
                  amount: str | None = None, number_col: str = "order_number",
                  running_col: str | None = None, split_by: Column | None = None) -> DataFrame:
    """Number each key's rows from 1 by (day, *tiebreak); optionally add the
    running exact sum of ``amount`` in the same order.

    Rows are numbered in windows of (key, day), or of (key, day, part) with
    ``split_by``: an expression that never decreases along ``tiebreak``,
    such as a fixed-length prefix of the first tiebreak column, so that one
    key's busy day is spread over several tasks. Offsets come from counts
    per (key, day) windowed by key, and per (key, day, part) windowed by
    (key, day); both tables are small. ``amount`` must be a cent amount;
    sums are exact decimals.
    """
    part = F.coalesce(split_by.cast("string"), F.lit("")) if split_by is not None else F.lit("")
    df = df.withColumn("_part", part)
    aggs = [F.count(F.lit(1)).alias("_n")]
    if amount:
        aggs.append(F.sum(F.col(amount).cast("decimal(18,2)")).alias("_s"))
    sums = ["_n", *(["_s"] if amount else [])]
    per_part = df.groupBy(key, day, "_part").agg(*aggs)
    per_day = per_part.groupBy(key, day).agg(*[F.sum(c).alias(c) for c in sums])
    days_before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    parts_before = Window.partitionBy(key, day).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = per_day.select(key, day, *[F.coalesce(F.sum(c).over(days_before), F.lit(0)).alias(f"{c}_d")
                                             for c in sums])
    part_offsets = per_part.select(key, day, "_part",
                                   *[F.coalesce(F.sum(c).over(parts_before), F.lit(0)).alias(f"{c}_p")
                                     for c in sums])
    offsets = part_offsets.join(day_offsets, [key, day]).select(
        key, day, "_part", *[(F.col(f"{c}_d") + F.col(f"{c}_p")).alias(f"{c}_before") for c in sums])
    within = Window.partitionBy(key, day, "_part").orderBy(*tiebreak)
    out = df.join(offsets, [key, day, "_part"], "inner")
    out = out.withColumn(number_col, (F.row_number().over(within) + F.col("_n_before")).cast("int"))
    if amount and running_col:
        upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = F.sum(F.col(amount).cast("decimal(18,2)")).over(upto) + F.col("_s_before")
        out = out.withColumn(running_col, running.cast("double"))
    return out.drop("_part", *[f"{c}_before" for c in sums])


def _bucket_of(value: Column, descending: bool) -> Column:
    if descending:
        return F.size(F.filter(F.col("_bounds"), lambda b: b > value))
    return F.size(F.filter(F.col("_bounds"), lambda b: b < value))


def bucketed_rank(df: DataFrame, value: str, groups: Sequence[str] = (),
                  descending: bool = False, tiebreak: Sequence[str] = (),
                  position_col: str | None = None, better_col: str | None = None,
                  buckets: int = 64, accuracy: int = 10000) -> DataFrame:
    """Rank rows by ``value`` within ``groups``.

    ``position_col`` gets distinct positions from 1 in (value, *tiebreak)
    order; ``better_col`` gets the number of rows of the group with a
    strictly better value (smaller ascending, larger descending), so equal
    values share it. ``groups`` must take few values, since one row of
    bucket bounds per group is broadcast; the bucket table has at most
    groups x buckets rows.
    """
    probs = [i / buckets for i in range(1, buckets)]
    g = list(groups)
    bounds = df.groupBy(*g).agg(F.percentile_approx(value, probs, accuracy).alias("_bounds"))
    keyed = (df.crossJoin(F.broadcast(bounds)) if not g
             else df.join(F.broadcast(bounds), g, "inner"))
    keyed = keyed.withColumn("_bucket", _bucket_of(F.col(value), descending)).drop("_bounds")
    counts = keyed.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    prior = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*g, "_bucket", F.coalesce(F.sum("_c").over(prior), F.lit(0)).alias("_off"))
    out = keyed.join(F.broadcast(offsets), [*g, "_bucket"], "inner")
    order_value = F.col(value).desc() if descending else F.col(value).asc()
    part = Window.partitionBy(*g, "_bucket")
    if position_col:
        w = part.orderBy(order_value, *[F.col(c).asc() for c in tiebreak])
        out = out.withColumn(position_col, (F.row_number().over(w) + F.col("_off")).cast("int"))
    if better_col:
        w = part.orderBy(order_value)
        out = out.withColumn(better_col, (F.rank().over(w) - 1 + F.col("_off")).cast("bigint"))
    return out.drop("_bucket", "_off")


def exact_quantile(df: DataFrame, value: str, p: float) -> DataFrame:
    """One row: the exact ``p`` quantile of ``value``, interpolating linearly
    between the values at 0-based positions floor(p * (n - 1)) and the next.
    NULL and NaN values are left out.

    Equal values are counted before anything is sorted, so a very common
    price is one row. The counts are written once in value order over many
    tasks; the rows per task then say which task holds the position, and only
    its values are summed up one by one.
    """
    spark, kind = df.sparkSession, df.schema[value].dataType
    v = F.col(value)
    keep = v.isNotNull()
    if isinstance(kind, (DoubleType, FloatType)):
        keep = keep & ~F.isnan(v)
    counts = df.filter(keep).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    path = workspace(spark, "quantile")
    counts.repartitionByRange("_v").withColumn("_task", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)
    tasks = counts.groupBy("_task").agg(F.sum("_n").alias("_n")).orderBy("_task").collect()  # one row a task
    n = sum(t["_n"] for t in tasks)
    if not n:
        return spark.createDataFrame([(None,)], f"quantile {kind.simpleString()}")

    def value_at(position: int):
        before = 0
        for t in tasks:
            if position < before + t["_n"]:
                break
            before += t["_n"]
        so_far = F.sum("_n").over(Window.orderBy("_v"))
        own = counts.filter(F.col("_task") == t["_task"]).withColumn("_to", so_far)
        return own.filter(F.col("_to") > position - before).agg(F.min("_v")).first()[0]

    low = math.floor(p * (n - 1))
    ends = spark.createDataFrame([(value_at(low), value_at(min(low + 1, n - 1)))], StructType([
        StructField("_lo", kind), StructField("_hi", kind)]))
    return ends.select((F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.lit(p * (n - 1) - low)).alias("quantile"))


def count_beyond(df: DataFrame, value: str, descending: bool = False,
                 out_col: str = "_beyond") -> DataFrame:
    """Add, per row, the number of rows with a strictly smaller ``value``
    (strictly larger when ``descending``); NULL values are not compared and
    get NULL.

    Counts are taken per distinct value and accumulated in one task, so use
    this only where the value has a bounded number of distinct values, such
    as a day count or an order count (at most sqrt(2 x orders) of them);
    :func:`bucketed_rank` serves unbounded ones.
    """
    per_value = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_value.select(value, F.coalesce(F.sum("_c").over(before), F.lit(0)).cast("bigint").alias(out_col))
    return df.join(offsets, value, "left")
