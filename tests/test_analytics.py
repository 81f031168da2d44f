"""Approximate aggregates against exact SQL, clustering against a
brute-force union-find, and churn propensity on held-out customers."""

from collections import Counter

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from strata.operators.model import churn_probability, fit_churn_model
from strata.plans import analytics as a
from strata.plans import reference_sql as ref


def test_approx_unique_customers_within_5pct(spark, sf01, duck):
    got = {r.month: r for r in a.approx_unique_customers_monthly(spark, sf01).collect()}
    exact = duck.execute(ref.GOLD_MONTHLY_REVENUE_SQL).fetchall()
    assert len(got) == len(exact)
    for month, _rev, orders, customers in exact:
        assert got[month].order_count == orders
        assert abs(got[month].approx_customers - customers) <= 0.05 * customers


def test_approx_percentiles_within_1pct_rank(spark, sf01, duck):
    row = a.approx_price_percentiles(spark, sf01).first()
    prices = sorted(r[0] for r in duck.execute(
        "WITH" + ref.SILVER_ORDERS_BASE + " SELECT price FROM silver_orders_base").fetchall())
    n = len(prices)
    for p, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
        at_or_below = sum(1 for x in prices if x <= v)
        assert abs(at_or_below - p * n) <= 0.01 * n


def test_approx_top_products(spark, sf01, duck):
    got = {r.product_sku: r.approx_orders for r in a.approx_top_products(spark, sf01).collect()}
    exact = dict(duck.execute("WITH" + ref.SILVER_ORDERS_BASE + """
        SELECT product_sku, count(*) FROM completed WHERE product_sku IS NOT NULL GROUP BY 1""").fetchall())
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    assert len(got) == 10
    for sku, c in got.items():
        assert abs(c - exact[sku]) <= 0.001 * n
    for sku, c in exact.items():
        if c > tenth + 0.002 * n:
            assert sku in got


def _union_find(pairs, nodes):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in pairs:
        by_key.setdefault(key, []).append(node)
    for members in by_key.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for x in nodes:
        comp.setdefault(find(x), []).append(x)
    out = {}
    for members in comp.values():
        low = min(members)
        for m in members:
            out[m] = (low, len(members))
    return out


def test_identity_clusters_match_union_find(spark, sf01, duck):
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in a.customer_identity_clusters(spark, sf01).collect()}
    nodes = [r[0] for r in duck.execute(
        "SELECT DISTINCT customer_id FROM customer_feed WHERE customer_id IS NOT NULL AND customer_id <> ''").fetchall()]
    pairs = duck.execute("""SELECT customer_id, lower(trim(email, ' ')) FROM customer_feed
        WHERE customer_id IS NOT NULL AND customer_id <> '' AND lower(trim(email, ' ')) <> ''""").fetchall()
    assert got == _union_find(pairs, nodes)
    assert any(size > 1 for _, size in got.values())


def test_churn_model_beats_recency_on_held_out(spark, sf01):
    data = a.churn_training_set(spark, sf01)
    train, test = data.randomSplit([0.7, 0.3], seed=7)
    model = fit_churn_model(train)
    scored = churn_probability(model, test).join(test.select("customer_id", "label", "recency"), "customer_id")
    ev = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label")
    model_auc = ev.evaluate(scored)
    recency_auc = ev.evaluate(scored.withColumn("churn_probability", F.col("recency")))
    assert model_auc >= recency_auc - 0.02, (model_auc, recency_auc)


def test_churn_propensity_covers_population(spark, sf01):
    out = a.churn_propensity(spark, sf01)
    data = a.churn_training_set(spark, sf01)
    assert out.count() == data.count()
    assert out.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_products_bought_together(spark, sf01, compare):
    compare(a.products_bought_together(spark, sf01), ref.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_demand_forecast_beats_the_last_quarter_repeated(spark, sf01, duck):
    forecast = {(r.category, r.month): r.forecast_orders for r in a.demand_forecast(spark, sf01).collect()}
    actual = {(c, m): n for c, m, n in duck.execute(
        "WITH" + ref.SILVER_ORDERS_BASE + """ SELECT category, month, count(*) FROM completed LEFT JOIN products USING (product_sku)
        GROUP BY ALL""").fetchall()}
    assert {m for _, m in forecast} == {"2024-10", "2024-11", "2024-12"} and min(forecast.values()) >= 0
    last = {c: sum(actual.get((c, f"2024-0{m}"), 0) for m in (7, 8, 9)) / 3 for c, _ in forecast}
    error = sum(abs(n - actual.get(key, 0)) for key, n in forecast.items())
    repeated = sum(abs(last[key[0]] - actual.get(key, 0)) for key in forecast)
    assert error < repeated


def test_customer_monthly_features(spark, sf01, compare):
    compare(a.customer_monthly_features(spark, sf01), ref.CUSTOMER_MONTHLY_FEATURES_SQL)


def test_recommendations_find_more_than_the_most_common_products(spark, sf01, duck):
    offers = {}
    for r in a.product_recommendations(spark, sf01).collect():
        offers.setdefault(r.product_sku, set()).add(r.offered_sku)
    assert all(len(own) == 10 and sku not in own for sku, own in offers.items())
    baskets = {}
    for order, later, sku in duck.execute("WITH" + ref.SILVER_ORDERS_BASE + """
            SELECT DISTINCT order_id, order_date >= DATE '2024-10-01', upper(trim(product_sku, ' ')) FROM order_lines l
            JOIN (SELECT order_id, order_date FROM completed) USING (order_id) WHERE l.quantity > 0 AND trim(l.product_sku, ' ') <> ''
            """).fetchall():
        baskets.setdefault((order, later), set()).add(sku)
    seen = Counter(sku for (_, later), skus in baskets.items() if not later for sku in skus)
    common = sorted(seen, key=lambda sku: (-seen[sku], sku))[:11]
    hits = popular = 0
    for (_, later), skus in baskets.items():
        for sku in skus if later and len(skus) > 1 else ():
            hits += bool(offers.get(sku, set()) & skus)
            popular += sku in offers and bool(set([c for c in common if c != sku][:10]) & skus)
    assert hits > 1.1 * popular > 0
