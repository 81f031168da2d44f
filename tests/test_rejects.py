"""Quarantine of rejected rows against a brute-force sort of each key."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from strata.operators.cleaning import Rule, rejected_rows

SCHEMA = "order_id string, quantity int, source_file string, ingested_at timestamp, line_no long"
T0 = dt.datetime(2024, 1, 1)


def brute_force(rows):
    """Rejected rows as (order_id, source_file, line_no, reasons) counts."""
    out = Counter()
    passing = {}
    for r in rows:
        reasons = []
        if r[0] is None or r[0] == "":
            reasons.append("missing_order_id")
        if r[1] is None or r[1] <= 0:
            reasons.append("bad_quantity")
        if reasons:
            out[(r[0], r[2], r[4], tuple(reasons))] += 1
        else:
            passing.setdefault(r[0], []).append(r)
    for group in passing.values():
        group.sort(key=lambda r: (r[3], r[2], r[4]))
        for r in group[1:]:
            out[(r[0], r[2], r[4], ("duplicate",))] += 1
    return out


def test_hot_copies_and_resends(spark):
    rows = []
    # One line delivered 60 times, spread over every input partition.
    rows += [("A", 1, "f1", T0, 1)] * 60
    # The same order resent later: a duplicate, as are its own copies.
    rows += [("A", 2, "f2", T0 + dt.timedelta(days=3), 7)] * 3
    # An order whose only line fails a rule, and one that is fine.
    rows += [("B", 0, "f1", T0, 2), ("C", 5, "f1", T0, 3), ("C", 5, "f1", T0, 3)]
    rows += [(None, 1, "f1", T0, 4), ("", None, "f3", T0, 5)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    rules = [Rule("missing_order_id", "order_id", F.col("order_id").isNotNull() & (F.col("order_id") != "")),
             Rule("bad_quantity", "quantity", F.col("quantity") > 0)]
    order = [F.col(c).asc() for c in ("ingested_at", "source_file", "line_no")]
    got = Counter((r["order_id"], r["source_file"], r["line_no"], tuple(r["reasons"]))
                  for r in rejected_rows(df, rules, ["order_id"], order).collect())
    assert got == brute_force(rows)
    assert sum(got.values()) == len(rows) - 2
