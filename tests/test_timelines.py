"""Operators over time, baskets and forecasts, on rows made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.functions.columns import repaired, utc_midnight
from strata.operators.baskets import item_pairs
from strata.operators.forecast import forecast_by_share
from strata.operators.temporal import daily_volume, join_as_of, key_parts, running_count, volume_alerts

DAY = dt.date(2024, 1, 1)


def test_join_as_of_matches_brute_force_and_splits_hot_keys(spark):
    rng = random.Random(4)
    at = lambda h: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
    facts = [(i, rng.choice(["hot"] * 5 + ["a", "b", "unknown", None]), DAY + dt.timedelta(days=rng.randrange(40))) for i in range(600)]
    versions = []
    for key in ("hot", "a", "b", None):
        begins = sorted(rng.choices(range(0, 900, 24), k=12))  # some begin together, all at midnight
        versions += [(key, at(b), at(e) if e is not None else None, f"{key}{i}") for i, (b, e) in enumerate(zip(begins, [*begins[1:], None]))]
    left = spark.createDataFrame(facts, "id int, key string, day date")
    right = spark.createDataFrame(versions, "key string, since timestamp, until timestamp, name string")
    assert {r.key: r._parts for r in key_parts(left, "key", 50).collect()}["hot"] > 5
    got = join_as_of(left, right, "key", utc_midnight(F.date_add("day", 1)), "since", "until", ["name"], rows_per_task=50)
    assert got.columns == ["id", "key", "day", "name"]
    want = {}
    for i, key, day in facts:
        end = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        known = [name for k, since, _, name in versions if key is not None and k == key and since < end]
        want[i] = known[-1] if known else None
    found = [(r.id, r.name) for r in got.collect()]
    assert len(found) == len(facts) and dict(found) == want


def test_volume_alerts_fill_the_calendar(spark):
    rows = {d: 10 + d % 2 for d in range(40) if d != 35}
    rows |= {30: 2, 38: 90}
    counts = spark.createDataFrame([("f", DAY + dt.timedelta(days=d), n) for d, n in rows.items()] + [("one", DAY, 5)],
                                   "feed string, day date, n long")
    found = {(r.feed, (r.day - DAY).days): r for r in volume_alerts(daily_volume(counts, "feed", "day", "n"), "feed", "day", "n").collect()}
    assert len(found) == 41 and found["f", 35].n == 0
    assert {k[1]: r.alert for k, r in found.items() if r.alert != "normal"} == {30: "low", 35: "missing", 38: "high"}
    assert found["f", 27].expected_rows is None and found["f", 28].expected_rows == 10.5


def test_running_count_adds_each_row_once(spark):
    months = spark.createDataFrame([(dt.date(2024, m, 1),) for m in (3, 1, 3, 7)], "m date")
    got = {r.month.month: r.held for r in running_count(months, F.col("m"), "held").collect()}
    assert got == {1: 1, 3: 3, 7: 4}


def test_item_pairs_match_brute_force(spark):
    rng = random.Random(9)
    baskets = {b: [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 9))] for b in range(200)}
    baskets[500] = [f"x{i}" for i in range(150)] + ["a"]
    rows = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "basket int, item string")
    single = Counter(i for items in baskets.values() for i in set(items))
    pairs = Counter(p for items in baskets.values() for p in itertools.combinations(sorted(set(items)), 2))
    got = {(r.item_a, r.item_b): r for r in item_pairs(rows, "basket", "item").collect()}
    assert {k: (r.together, r.baskets_a, r.baskets_b) for k, r in got.items()} == {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    r = got["a", "b"]
    assert r.lift == pytest.approx(r.together * len(baskets) / (r.baskets_a * r.baskets_b))


def test_forecast_follows_trend_and_ignores_later_months(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(24)]
    days = lambda d: (dt.date(d.year + d.month // 12, d.month % 12 + 1, 1) - d).days
    rows = [(g, d, share * (10 + i) * days(d)) for i, d in enumerate(months[:21]) for g, share in (("a", 3), (None, 1))]
    known = spark.createDataFrame(rows + [("old", months[0], 0)], "g string, month date, n long")
    got = {(r.g, r.month): r.forecast for r in forecast_by_share(known, "g", "month", "n", months[21]).collect()}
    for i in (21, 22, 23):
        assert got["a", months[i]] == pytest.approx(3 * (10 + i) * days(months[i]))
        assert got[None, months[i]] == pytest.approx((10 + i) * days(months[i]))
        assert got["old", months[i]] == 0
    later = known.unionByName(spark.createDataFrame([("a", months[21], 10**6), ("new", months[22], 5)], known.schema))
    assert {(r.g, r.month): r.forecast for r in forecast_by_share(later, "g", "month", "n", months[21]).collect()} == got
    assert forecast_by_share(known.limit(0), "g", "month", "n", months[21]).count() == 0


def test_misspelled_words_are_repaired_only_when_one_is_near(spark):
    words = {"complet": "complete", "compelte": "complete", "complete": "complete", "shiped": "shipped", "cart": "cart",
             "": "", None: None, "returend": "returned", "unknown": "unknown", "coat": "coat"}
    known = ["complete", "shipped", "returned", "card", "cars"]  # two lie near "cart" and "coat"
    rows = spark.createDataFrame([(w,) for w in words], "w string").withColumn("once", repaired("w", known))
    got = rows.withColumn("twice", repaired("once", known)).collect()
    assert {r.w: r.once for r in got} == words
    assert all(r.once == r.twice for r in got)
