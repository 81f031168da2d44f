"""Properties of the cleaning and Gold jobs, and checks of their plans."""

import datetime as dt
import os
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.columns import ARRIVAL
from strata.operators import cleaning
from strata.plans import feeds, metrics, privacy, quality_jobs, retail
from strata.sources.tables import ORDER_FEED_SCHEMA, read_table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up order lines: ids repeat, fields go missing or bad, dates run late.
order_line = st.tuples(
    st.sampled_from(["O1", "O2", "O3", "", None]),
    st.sampled_from([dt.date(2024, 1, 5), dt.date(2030, 1, 1), None]),
    st.sampled_from(["C1", "C2", "", None]),
    st.sampled_from(["complete", " Complete", "pending", None]),
    st.sampled_from([1, 0, -2, None]),
    st.sampled_from([10.0, 0.0, -1.0, float("nan"), None]),
    st.integers(min_value=0, max_value=3),
    st.integers(min_value=1, max_value=4),
)


def _feed(spark, lines):
    rows = [(oid, d, cid, status, q, price, "SKU-000001", None, None, f"orders_{f}.csv",
             T0 + dt.timedelta(days=f), line) for oid, d, cid, status, q, price, f, line in lines]
    return spark.createDataFrame(rows, ORDER_FEED_SCHEMA)


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order_line, min_size=1, max_size=25))
def test_cleaning_is_idempotent_and_keeps_plus_rejects_equal_input(spark, lines):
    feed = _feed(spark, lines)
    silver = retail.silver_orders_base(feed)
    again = retail.silver_orders_base(silver.drop("line_total"))
    assert _multiset(again) == _multiset(silver)
    rejected = cleaning.rejected_rows(feed, retail.order_rules(feed), ["order_id"],
                                      [F.col(c).asc() for c in ARRIVAL])
    assert silver.count() + rejected.count() == len(lines)


def test_quarantine_on_odd_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    feed = read_table(spark, odd, "order_feed")
    assert feeds.order_rejects(spark, odd).count() + retail.silver_orders_base(feed).count() == feed.count()


def test_gold_revenue_totals_agree(spark, sf01):
    completed = retail.completed_orders(retail.silver_orders_base(read_table(spark, sf01, "order_feed")))
    monthly = retail.gold_monthly_revenue(completed)
    per_customer = retail.gold_customer_metrics(completed)
    segments = retail.gold_segment_distribution(per_customer)

    def total(df, col):
        return sum(Decimal(str(r[0])) for r in df.select(col).collect())

    a, b, c = total(monthly, "revenue"), total(per_customer, "total_spent"), total(segments, "segment_revenue")
    assert a == b == c and a > 0


def test_repartitioning_changes_nothing(spark, sf01):
    feed = read_table(spark, sf01, "order_feed")
    plain = retail.gold_monthly_revenue(retail.completed_orders(retail.silver_orders_base(feed)))
    shuffled = retail.gold_monthly_revenue(
        retail.completed_orders(retail.silver_orders_base(feed.repartition(13, "line_no"))))
    assert _multiset(plain) == _multiset(shuffled)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_main_plans_run_without_python(spark, sf01):
    jobs = [metrics.order_sequence, metrics.cohort_retention, metrics.top_customers,
            privacy.access_sessions, privacy.access_audit, quality_jobs.bronze_quality_reports]
    for job in jobs:
        plan = _plan(job(spark, sf01))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_quality_report_scans_each_feed_a_few_times(spark, sf01):
    plan = _plan(quality_jobs.bronze_quality_reports(spark, sf01))
    scans = re.findall(r"FileScan parquet [^\[]*\[", plan) or re.findall(r"Scan parquet", plan)
    # Many rules, but each feed is read by one fused aggregate, one key
    # aggregate and one outlier pass at most.
    assert 0 < len(scans) <= 6, len(scans)
