"""Skew-safe numbering and running sums against a brute-force sort."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators.sequencing import count_beyond, number_within

D0 = dt.date(2024, 1, 1)


def _rows(seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        cust = "hot" if i % 2 == 0 else rng.choice(["a", "b", "c"])
        day = D0 + dt.timedelta(days=rng.choice([0, 0, 0, 1, 5]))
        rows.append((f"O{rng.randint(0, 99999):07d}-{i}", cust, day, round(rng.uniform(0, 50), 2)))
    return rows


def brute_force(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for group in by_key.values():
        group.sort(key=lambda r: (r[2], r[0]))
        total = Decimal("0")
        for n, r in enumerate(group, start=1):
            total += Decimal(str(r[3]))
            out[r[0]] = (n, float(total))
    return out


def test_split_days_number_like_whole_days(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_date date, line_total double")
    want = brute_force(rows)
    for split in (None, F.substring("order_id", 1, 3), F.substring("order_id", 1, 6)):
        got = number_within(df.repartition(5), "customer_id", "order_date", ["order_id"],
                            amount="line_total", running_col="running", split_by=split)
        assert {r["order_id"]: (r["order_number"], r["running"]) for r in got.collect()} == want


def test_count_beyond(spark):
    vals = [3, 1, 3, 7, None, 1, 1]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int")
    below = {r["i"]: r["_beyond"] for r in count_beyond(df, "v").collect()}
    above = {r["i"]: r["_beyond"] for r in count_beyond(df, "v", descending=True).collect()}
    present = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        if v is None:
            assert below[i] is None and above[i] is None
        else:
            assert below[i] == sum(1 for w in present if w < v)
            assert above[i] == sum(1 for w in present if w > v)


def _brute_quantile(values, p):
    xs = sorted(v for v in values if v is not None and v == v)
    pos = p * (len(xs) - 1)
    lo = int(pos // 1)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


def test_exact_quantile_of_common_values(spark):
    from strata.operators.sequencing import exact_quantile
    rng = random.Random(11)
    values = [round(rng.uniform(0, 100), 2) for _ in range(700)]
    values += [9.99] * 400 + [None, float("nan"), 250.0, 250.0]
    df = spark.createDataFrame([(v,) for v in values], "price double").repartition(4)
    for p in (0.0, 0.25, 0.5, 0.99, 1.0):
        got = exact_quantile(df, "price", p).first()["quantile"]
        assert abs(got - _brute_quantile(values, p)) < 1e-9, p


def test_exact_quantile_of_nothing(spark):
    from strata.operators.sequencing import exact_quantile
    df = spark.createDataFrame([(None,)], "price double")
    assert exact_quantile(df, "price", 0.5).first()["quantile"] is None
