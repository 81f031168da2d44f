"""Schema contracts and type inference for delivered files.

The contract check compares a table's schema with the expected column types
and, for text columns, counts values that cannot be cast to the expected
type in one scan. Type inference proposes, for each text column, the
narrowest type that every value fits, also in one scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, ByteType, DataType, DateType, DecimalType, DoubleType, FloatType,
    IntegerType, LongType, ShortType, StringType, StructType, TimestampNTZType, TimestampType,
)

_NAMES = {
    StringType: "string", IntegerType: "int", LongType: "bigint", ShortType: "smallint",
    ByteType: "tinyint", DoubleType: "double", FloatType: "float", DateType: "date",
    TimestampType: "timestamp", TimestampNTZType: "timestamp", BooleanType: "boolean",
}
_INTEGER = {"tinyint", "smallint", "int", "bigint"}
_FLOATING = {"float", "double"}


def type_name(dtype: DataType) -> str:
    if isinstance(dtype, DecimalType):
        return "decimal"
    return _NAMES.get(type(dtype), dtype.simpleString())


def same_family(actual: str, expected: str) -> bool:
    """Integer widths match each other, as do float widths; others exactly."""
    if actual in _INTEGER and expected in _INTEGER:
        return True
    if actual in _FLOATING and expected in _FLOATING:
        return True
    return actual == expected


def contract_check(spark: SparkSession, df: DataFrame, table: str,
                   contract: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per column of the contract or the table with its status.

    ``contract`` is (column, type) pairs. Status is 'missing', 'unexpected',
    'type_mismatch' or 'ok'; a text column also matches when every non-NULL
    value casts to the contract type, and ``uncastable_values`` counts those
    that do not.
    """
    expected = dict(contract)
    actual = {f.name: type_name(f.dataType) for f in df.schema.fields}
    cast_checks: dict[str, Column] = {}
    for col, exp in expected.items():
        act = actual.get(col)
        if act == "string" and exp != "string":
            bad = F.col(col).isNotNull() & F.col(col).try_cast(exp).isNull()
            cast_checks[col] = F.count_if(bad).cast("bigint").alias(col)
    counts = df.agg(*cast_checks.values()).first().asDict() if cast_checks else {}
    rows = []
    for col in list(expected) + [c for c in actual if c not in expected]:
        exp, act = expected.get(col), actual.get(col)
        bad = int(counts.get(col, 0) or 0)
        if act is None:
            status = "missing"
        elif exp is None:
            status = "unexpected"
        elif same_family(act, exp) or (act == "string" and col in cast_checks and bad == 0):
            status = "ok"
        else:
            status = "type_mismatch"
        rows.append((table, col, exp, act, status, bad if col in cast_checks else 0))
    schema = ("table_name string, column_name string, expected_type string, actual_type string, "
              "status string, uncastable_values bigint")
    out = spark.createDataFrame(rows, schema)
    valid = not any(r[4] in ("missing", "type_mismatch") for r in rows)
    return out.withColumn("table_valid", F.lit(valid))


#: Candidate types in proposal order, each with the pattern a text value
#: must match and an extra check that it really is that type.
def _fits(c: Column) -> dict[str, Column]:
    int_text = c.rlike(r"^[+-]?[0-9]+$")
    return {
        "boolean": F.lower(c).isin("true", "false"),
        "int": int_text & c.try_cast("int").isNotNull(),
        "bigint": int_text & c.try_cast("bigint").isNotNull(),
        "double": (c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$") | (c == "NaN"))
        & c.try_cast("double").isNotNull(),
        "date": c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        "timestamp": c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$")
        & c.try_cast("timestamp").isNotNull(),
    }


def infer_types(df: DataFrame, table: str) -> DataFrame:
    """Propose the narrowest type per text column in one aggregate.

    Present values are non-NULL and not ''. A column fits a type when no
    present value fails it; with no present values it stays string.
    """
    aggs = []
    order = ["boolean", "int", "bigint", "double", "date", "timestamp"]
    for col in df.columns:
        c = F.col(col)
        present = c.isNotNull() & (c != "")
        aggs.append(F.count_if(present).alias(f"{col}__n"))
        for t, ok in _fits(c).items():
            aggs.append(F.count_if(present & ~F.coalesce(ok, F.lit(False))).alias(f"{col}__{t}"))
    wide = df.agg(*aggs)
    per_col = []
    for col in df.columns:
        proposal = F.lit("string")
        for t in reversed(order):
            proposal = F.when(F.col(f"{col}__{t}") == 0, F.lit(t)).otherwise(proposal)
        proposal = F.when(F.col(f"{col}__n") == 0, F.lit("string")).otherwise(proposal)
        per_col.append(F.struct(F.lit(col).alias("column_name"), proposal.alias("proposed_type"),
                                F.col(f"{col}__n").cast("bigint").alias("present_values")))
    return wide.select(F.inline(F.array(*per_col))).select(
        F.lit(table).alias("table_name"), "column_name", "proposed_type", "present_values")
