"""Gap-based sessions against a brute-force walk over each key's events."""

import datetime as dt
import random

from pyspark.sql import functions as F

from strata.operators.sessions import session_starts

BASE = dt.datetime(2024, 3, 1, 0, 0, 0)
SCHEMA = "user_id string, event_ts timestamp, n int"


def brute_force(rows, gap):
    """Session start per row index, by sorting each key's events."""
    out = {}
    by_key = {}
    for i, (k, ts) in enumerate(rows):
        if ts is not None:
            by_key.setdefault(k, []).append((ts, i))
    for events in by_key.values():
        events.sort()
        start, prev = None, None
        for ts, i in events:
            if prev is None or (ts - prev).total_seconds() > gap:
                start = ts
            out[i] = start
            prev = ts
    return out


def run(spark, rows, gap, chunk):
    data = [(k, ts, i) for i, (k, ts) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    got = session_starts(df, ["user_id"], "event_ts", gap, chunk_seconds=chunk)
    return {r["n"]: r["session_start"] for r in got.select("n", "session_start").collect()}


def test_edges(spark):
    def m(minutes):
        return BASE + dt.timedelta(minutes=minutes)

    rows = [
        ("a", m(0)), ("a", m(30)), ("a", m(60)),            # exactly 30 min apart: one session
        ("a", m(91)),                                        # 31 min later: new session
        ("a", m(91)),                                        # tie with the previous event
        ("a", m(300)), ("a", m(329)), ("a", m(358)),         # one session across hour chunks
        ("b", m(0)), ("b", m(5)),                            # another key, same times
        ("c", None),                                         # no time: no session
        (None, m(10)), (None, m(100)),                       # NULL key is its own key
    ]
    got = run(spark, rows, 30 * 60, 3600)
    assert got == {**{i: None for i in got}, **brute_force(rows, 30 * 60)}
    assert got[2] == m(0) and got[3] == m(91) and got[7] == m(300) and got[10] is None


def test_random_against_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(600):
        k = rng.choice(["u1", "u2", "u3", "svc"])
        # Mostly dense bursts with some long silences, to cross chunks.
        minutes = rng.choice([rng.randint(0, 600), rng.randint(0, 6000)])
        rows.append((k, BASE + dt.timedelta(minutes=minutes, seconds=rng.choice([0, 0, 17]))))
    for chunk in (600, 3600, 86400):
        got = run(spark, rows, 30 * 60, chunk)
        assert got == brute_force(rows, 30 * 60), chunk


def test_plan_has_no_python(spark):
    df = spark.createDataFrame([("a", BASE, 1)], SCHEMA)
    plan = session_starts(df, ["user_id"], "event_ts", 60).select(F.col("session_start"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_session_totals_against_brute_force(spark):
    from strata.operators.sessions import session_totals
    rng = random.Random(5)
    rows = []
    for i in range(500):
        k = rng.choice(["u1", "u2", "svc", None])
        minutes = rng.choice([rng.randint(0, 300), rng.randint(0, 5000)])
        rows.append((k, BASE + dt.timedelta(minutes=minutes, seconds=rng.choice([0, 30])), i))
    rows.append(("u1", None, 999))
    starts = brute_force([(k, ts) for k, ts, _ in rows], 30 * 60)
    want = {}
    for idx, (k, ts, n) in enumerate(rows):
        if ts is None:
            continue
        key = (k, starts[idx])
        end, count, total = want.get(key, (ts, 0, 0))
        want[key] = (max(end, ts), count + 1, total + n)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for chunk in (900, 3600):
        got = session_totals(df, ["user_id"], "event_ts", 30 * 60, {"n_sum": F.col("n").cast("bigint")},
                             chunk_seconds=chunk).collect()
        assert {(r["user_id"], r["session_start"]): (r["session_end"], r["events"], r["n_sum"])
                for r in got} == want, chunk
