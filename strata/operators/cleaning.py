"""Row rules, normalisation and deduplication.

A :class:`Rule` names a condition a row must meet. The same rules drive
filtering (:func:`apply_rules`), quarantine (:func:`rejected_rows`) and
quality counts, so one definition serves all three.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import is_present, normalized
from strata.session import workspace


@dataclass(frozen=True)
class Rule:
    """A row rule: ``passes`` is true for a good row.

    A rule whose expression evaluates to NULL counts as failed.
    """

    name: str
    column: str
    passes: Column

    def failed(self) -> Column:
        return ~F.coalesce(self.passes, F.lit(False))


def require_fields(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is missing (NULL, or '' in text)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(df, c, nan_is_missing=False)
    return df.filter(cond)


def normalize_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace each column by ``lower(trim(col))``; NULL stays NULL."""
    return df.withColumns({c: normalized(c) for c in cols})


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every rule.

    A rule that is NULL on a row fails it: a filter keeps only rows whose
    condition is true. The rules are given to the filter as they are, so
    comparisons on plain columns reach the Parquet scan as pushed filters.
    """
    cond = None
    for r in rules:
        cond = r.passes if cond is None else cond & r.passes
    return df if cond is None else df.filter(cond)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in ``order``.

    ``row_number() = 1`` is planned with a group limit before the shuffle,
    so each task sends at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pos", F.row_number().over(w))
              .filter(F.col("_pos") == 1).drop("_pos"))


def presence_flags(df: DataFrame, flags: dict[str, str]) -> DataFrame:
    """Add boolean flags, true when the named column holds a value."""
    return df.withColumns({flag: is_present(df, c) for flag, c in flags.items()})


def rejected_rows(df: DataFrame, rules: Sequence[Rule], keys: Sequence[str],
                  order: Sequence[Column], duplicate_reason: str = "duplicate",
                  line_cols: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """The rows that cleaning drops, with every failed rule in ``reasons``.

    Rows failing a rule list all the rules they fail, in rule order. A row
    passing every rule is a duplicate when an earlier passing row in
    ``order`` has the same key; of identical copies of the kept line, all
    but one are duplicates. Kept rows plus rejected rows equal the input.

    The rows are written once with their reasons, and every later step reads
    that copy. No step gathers all rows of one key: the kept row per key is chosen
    with a per-task limit before the shuffle, the other rows meet it in a
    join that adaptive execution splits when a key is hot, and only copies
    of the kept line written by the same task are numbered together.
    """
    failed = F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules]))
    path = workspace(df.sparkSession, "flagged")
    df.withColumns({"reasons": failed, "_split": F.spark_partition_id()}).write.parquet(path)
    flagged = df.sparkSession.read.parquet(path)
    passing = F.size("reasons") == 0
    failing = flagged.filter(~passing)
    ok = flagged.filter(passing)
    first = first_per_key(ok, keys, [*order, F.col("_split").asc()])
    first = first.select(*keys, *[F.col(c).alias(f"_kept_{c}") for c in (*line_cols, "_split")])
    matched = ok.join(first, list(keys), "inner")
    same_line = F.lit(True)
    for c in (*line_cols, "_split"):
        same_line = same_line & F.col(c).eqNullSafe(F.col(f"_kept_{c}"))
    others = matched.filter(~same_line)
    copies = matched.filter(same_line)
    copy_no = F.row_number().over(Window.partitionBy(*keys, *line_cols, "_split").orderBy(*order))
    extra = copies.withColumn("_copy", copy_no).filter(F.col("_copy") > 1).drop("_copy")
    duplicates = others.unionByName(extra).withColumn("reasons", F.array(F.lit(duplicate_reason)))
    columns = [*df.columns, "reasons"]
    return failing.select(*columns).unionByName(duplicates.select(*columns))


def impute_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Fill missing values (NULL or '') with per-column defaults.

    Values of only spaces are present and stay.
    """
    return df.withColumns({
        c: F.when(~is_present(df, c, nan_is_missing=False), F.lit(v).cast(df.schema[c].dataType))
            .otherwise(F.col(c))
        for c, v in defaults.items() if c in df.columns
    })


def best_record(df: DataFrame, match_key: Column, completeness_cols: Sequence[str],
                order: Sequence[Column], key_name: str = "match_key") -> DataFrame:
    """One row per match key: the most complete row, ties to the earliest.

    Rows without a key all stay. Completeness counts present fields.
    """
    score = sum((is_present(df, c).cast("int") for c in completeness_cols), F.lit(0))
    keyed = df.withColumn(key_name, match_key).withColumn("_score", score)
    with_key = keyed.filter(F.col(key_name).isNotNull())
    without = keyed.filter(F.col(key_name).isNull())
    best = first_per_key(with_key, [key_name], [F.col("_score").desc(), *order])
    return best.unionByName(without).drop("_score")


def cap_at_value(df: DataFrame, col: str, cap: DataFrame, cap_col: str) -> DataFrame:
    """Cap ``col`` at a single-row threshold; NULL stays NULL."""
    joined = df.crossJoin(F.broadcast(cap.select(cap_col)))
    return joined.withColumn(col, F.least(F.col(col), F.col(cap_col)))
