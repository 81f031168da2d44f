"""Multi-column clustering keys for data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bucket(df: DataFrame, col: str, buckets: int) -> Column:
    """The range bucket (0 .. buckets-1) of ``col``, of about as many different values each; NULL has bucket 0.

    Only the different values are dealt out to find the bounds, so this works
    for any orderable type and a very common value is a single row.
    """
    values = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1))).repartitionByRange(buckets, col)
    starts = values.groupBy(F.spark_partition_id().alias("_bucket")).agg(F.min(col).alias("_start")).collect()  # one row a bucket
    return bucket_of(F.col(col), sorted(r["_start"] for r in starts)[1:])


def bucket_of(value: Column, bounds: Sequence, below: int = 0) -> Column:
    """How many of the ascending ``bounds`` ``value`` has reached, plus ``below``; found by halving, 0 for NULL."""
    if not bounds:
        return F.lit(below)
    half = len(bounds) // 2
    return (F.when(value >= F.lit(bounds[half]), bucket_of(value, bounds[half + 1:], below + half + 1))
            .otherwise(bucket_of(value, bounds[:half], below)))


def interleave_bits(cols: Sequence[str], bits: int) -> Column:
    """Z-order value: bit i of column k lands at position i * len(cols) + k."""
    z = F.lit(0).cast("long")
    n = len(cols)
    for i in range(bits):
        for k, c in enumerate(cols):
            bit = F.shiftright(F.col(c).cast("long"), i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * n + k))
    return z


def zorder_key(df: DataFrame, cols: Sequence[str], name: str = "_z", bits: int = 6) -> DataFrame:
    """Add a Z-order key over the range buckets of ``cols``.

    Rows close in every column get close keys, so sorting and splitting on
    the key gives files that each cover a narrow range of every column.
    """
    found = {f"_bucket{i}": range_bucket(df, c, 2 ** bits) for i, c in enumerate(cols)}
    return df.withColumns(found).withColumn(name, interleave_bits(list(found), bits)).drop(*found)
