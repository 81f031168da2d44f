"""Joins and counts over time: versions as they stood, full calendars, and rows in force."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that a single join task takes on before the key is split.
ROWS_PER_KEY_TASK = 1_000_000


def key_parts(facts: DataFrame, key: str, rows_per_task: int = ROWS_PER_KEY_TASK) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows and into how many parts to split them.

    There are at most ``facts`` rows / ``rows_per_task`` of them, so the
    result may be broadcast.
    """
    sizes = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return (sizes.filter((F.col("_rows") > rows_per_task) & F.col(key).isNotNull())
            .select(key, F.ceil(F.col("_rows") / F.lit(rows_per_task)).cast("int").alias("_parts")))


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, at: Column, valid_from: str, valid_to: str,
               attributes: Sequence[str], rows_per_task: int = ROWS_PER_KEY_TASK) -> DataFrame:
    """Add to each fact the ``attributes`` of its key's version in force just before ``at``.

    A version is in force from ``valid_from`` up to and without ``valid_to``
    (NULL: until today), so versions replaced in the instant they began never
    match. Facts without such a version stay, with NULL attributes. ``facts``
    is read twice, to count and to join, and should be a written table.

    A key with very many facts is split into parts, each with its own copy of
    the key's versions, so no task takes all facts of one key.
    """
    parts = F.broadcast(key_parts(facts, key, rows_per_task))
    spread = F.pmod(F.xxhash64(*facts.columns), F.coalesce("_parts", F.lit(1))).cast("int")
    left = facts.join(parts, key, "left").withColumn("_part", spread).drop("_parts").withColumn("_at", at)
    right = (versions.select(F.col(key).alias("_key"), F.col(valid_from).alias("_from"), F.col(valid_to).alias("_to"),
                             F.struct(*attributes).alias("_version"))
             .join(parts.withColumnRenamed(key, "_key"), "_key", "left")
             .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts"))
    in_force = (F.col("_from") < F.col("_at")) & (F.col("_to").isNull() | (F.col("_at") <= F.col("_to")))
    joined = left.join(right, (F.col(key) == F.col("_key")) & (F.col("_part") == F.col("_copy")) & in_force, "left")
    return joined.select(*facts.columns, *[F.col(f"_version.{a}").alias(a) for a in attributes])


def daily_volume(counts: DataFrame, by: str, day: str, rows: str) -> DataFrame:
    """``counts`` with every calendar day from a group's first to its last; days without rows have 0."""
    span = counts.groupBy(by).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    calendar = span.select(by, F.explode(F.sequence("_first", "_last")).alias(day))
    return calendar.join(counts, [by, day], "left").withColumn(rows, F.coalesce(rows, F.lit(0)).cast("bigint"))


def volume_alerts(daily: DataFrame, by: str, day: str, rows: str, days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Judge each day's ``rows`` by the ``days`` calendar days before it.

    Adds ``expected_rows``, their mean (NULL until there are that many), and
    ``alert``: ``missing`` without rows, ``low`` or ``high`` more than
    ``sigmas`` sample deviations away from the mean, else ``normal``. The
    window holds one row a day.
    """
    before = Window.partitionBy(by).orderBy(day).rowsBetween(-days, -1)
    full = F.count(F.lit(1)).over(before) == days
    out = daily.withColumns({
        "expected_rows": F.when(full, F.avg(rows).over(before)),
        "_spread": F.when(full, sigmas * F.stddev_samp(rows).over(before))})
    off = F.col(rows) - F.col("expected_rows")
    alert = (F.when(F.col(rows) == 0, "missing")
             .when(F.col("_spread").isNull() | (F.col("_spread") == 0), "normal")
             .when(off < -F.col("_spread"), "low").when(off > F.col("_spread"), "high").otherwise("normal"))
    return out.withColumn("alert", alert).drop("_spread")


def running_count(rows: DataFrame, start: Column, name: str) -> DataFrame:
    """How many rows count in each ``month`` if each does from month ``start`` on, for months in which that changes.

    Each row is one event in its first month and months are summed up after
    grouping, so rows are never multiplied by the months they count in.
    """
    begun = rows.groupBy(start.alias("month")).agg(F.count(F.lit(1)).alias("_n"))
    so_far = Window.orderBy("month")  # one row a month
    return begun.select("month", F.sum("_n").over(so_far).cast("bigint").alias(name))
