"""Data-quality checks that share scans.

Each check is an aggregate expression, so a report over many rules and
columns costs one fused aggregate, one key aggregate and one outlier pass,
however many rules there are.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import is_missing, pct_half_up

log = logging.getLogger("strata")


def unpivot_counts(df: DataFrame, ids: Sequence[str], names: Sequence[str],
                   name_col: str, value_col: str) -> DataFrame:
    """Turn one row of counts into one row per count."""
    return df.unpivot(list(ids), list(names), name_col, value_col)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULL count and NULL share. '' and NaN are values."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = unpivot_counts(agg, ["_rows"], df.columns, "column_name", "null_count")
    return long.select("column_name", F.col("_rows").cast("bigint").alias("row_count"),
                       F.col("null_count").cast("bigint").alias("null_count"),
                       pct_half_up(F.col("null_count"), F.col("_rows")).alias("null_pct"))


def missing_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column of ``cols``: rows missing it (NULL, '' or NaN)."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(is_missing(df, c)).alias(c) for c in cols])
    return unpivot_counts(agg, ["_rows"], list(cols), "column_name", "missing_count")


def duplicate_key_stats(df: DataFrame, key: str) -> DataFrame:
    """Keys seen more than once (NULL is one key) and the surplus rows."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"),
                       (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"))


def sigma_stats(df: DataFrame, col: str, k: float = 3.0, by: Sequence[str] = ()) -> DataFrame:
    """Mean, sample deviation and the upper threshold mean + k * deviation
    over values that are neither NULL nor NaN; NULL threshold when the
    deviation is NULL or 0."""
    vals = df.filter(F.col(col).isNotNull() & ~F.isnan(col))
    stats = vals.groupBy(*by).agg(F.avg(col).alias("mean_price"), F.stddev_samp(col).alias("stddev_price"))
    ok = F.col("stddev_price").isNotNull() & (F.col("stddev_price") != 0)
    return stats.withColumn("threshold", F.when(ok, F.col("mean_price") + k * F.col("stddev_price")))


def count_above(df: DataFrame, col: str, stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` with ``col`` strictly above the threshold in ``stats``.

    NaN compares above every number in Spark, so it is excluded here.
    """
    if by:
        joined = df.join(F.broadcast(stats.select(*by, "threshold")), list(by), "left")
    else:
        joined = df.crossJoin(F.broadcast(stats.select("threshold")))
    return joined.groupBy(*by).agg(
        F.count_if((F.col(col) > F.col("threshold")) & ~F.isnan(col)).cast("bigint").alias("outlier_count"))


def grade(score: Column) -> Column:
    return (F.when(score >= 90, F.lit("excellent"))
            .when(score >= 70, F.lit("acceptable"))
            .otherwise(F.lit("significant_issues")))


def score_from(total: Column, missing_sum: Column) -> Column:
    """100 * (rows - missing) / rows, half-up; a row can count twice."""
    return pct_half_up(total - missing_sum, total)


#: What a check of each rule reports.
ISSUE_TYPES = {"missing": "NULL_VALUES", "duplicate": "DUPLICATES", "negative": "INVALID_VALUE", "zero": "INVALID_VALUE",
               "future": "INVALID_VALUE", "outlier": "OUTLIER"}


@dataclass(frozen=True)
class Check:
    """One rule for one column of any table.

    ``missing`` counts rows without a value (NULL, '' or NaN) and
    ``duplicate`` the values that more than one row holds, NULL being one.
    ``negative``, ``zero`` and ``future`` (after ``limit``) count rows, as does
    ``outlier``: values more than ``limit`` sample deviations above the mean.
    Outside ``missing``, NaN counts as NULL.
    """

    rule: str
    column: str
    limit: object = None

    @property
    def name(self) -> str:
        return f"{self.rule}_{self.column}"

    def failing(self, df: DataFrame) -> Column:
        """The rows that a rule on single rows reports."""
        c = F.col(self.column)
        if self.rule == "missing":
            return is_missing(df, self.column)
        return {"negative": c < 0, "zero": c == 0, "future": c > F.lit(self.limit)}[self.rule]


def checks_for(required: Sequence[str] = (), key: str | None = None, numbers: Sequence[str] = (),
               outliers: Sequence[str] = (), dates: Sequence[str] = (), as_of=None) -> list[Check]:
    """The usual checks of a table, in report order."""
    return [*[Check("missing", c) for c in required], *([Check("duplicate", key)] if key else []),
            *[Check(rule, c) for c in numbers for rule in ("negative", "zero")],
            *[Check("future", c, as_of) for c in dates], *[Check("outlier", c, 3.0) for c in outliers]]


def applicable(df: DataFrame, table: str, checks: Sequence[Check]) -> list[Check]:
    """The checks whose column ``df`` has; the others are skipped with a warning."""
    absent = sorted({c.column for c in checks} - set(df.columns))
    if absent:
        log.warning("quality of %s: columns absent, their checks are skipped: %s", table, ", ".join(absent))
    return [c for c in checks if c.column in df.columns]


def check_counts(df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()) -> DataFrame:
    """One row, or one per slice ``by``, with what each check counts under its ``name``.

    Also has ``total_rows`` and ``complete_rows``, those that no ``missing``
    check reports. All rules on single rows share one scan; duplicates take
    one for each key, and outliers two, since their limit comes first.
    """
    by = list(by)
    rows = [c for c in checks if c.rule not in ("duplicate", "outlier")]
    incomplete = reduce(lambda a, b: a | b, [c.failing(df) for c in rows if c.rule == "missing"], F.lit(False))
    parts = [df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                                 F.count_if(~incomplete).cast("bigint").alias("complete_rows"),
                                 *[F.count_if(c.failing(df)).cast("bigint").alias(c.name) for c in rows])]
    for c in checks:
        if c.rule == "duplicate":
            per_key = df.groupBy(*by, c.column).agg(F.count(F.lit(1)).alias("_n"))
            parts.append(per_key.groupBy(*by).agg(F.count_if(F.col("_n") > 1).cast("bigint").alias(c.name)))
        elif c.rule == "outlier":
            above = count_above(df, c.column, sigma_stats(df, c.column, c.limit, by), by)
            parts.append(above.withColumnRenamed("outlier_count", c.name))
    return reduce(lambda a, b: a.join(b, by, "left") if by else a.crossJoin(b), parts)


def issue_rows(counts: DataFrame, table: str, checks: Sequence[Check]) -> DataFrame:
    """The checks in ``counts`` that found something, one row each."""
    found = [F.struct(F.lit(table).alias("table_name"), F.lit(c.column).alias("column_name"),
                      F.lit(ISSUE_TYPES[c.rule]).alias("issue_type"), F.lit(c.rule).alias("rule"),
                      F.col(c.name).alias("issue_count")) for c in checks]
    kind = "array<struct<table_name:string,column_name:string,issue_type:string,rule:string,issue_count:bigint>>"
    return counts.select(F.inline(F.array(*found).cast(kind))).filter("issue_count > 0")


def table_issues(df: DataFrame, table: str, checks: Sequence[Check]) -> DataFrame:
    """Every issue that ``checks`` find in a table of any shape, one row per check that fails."""
    if df.isEmpty():
        log.warning("quality of %s: the table is empty", table)
    usable = applicable(df, table, checks)
    return issue_rows(check_counts(df, usable), table, usable)
