"""Layer jobs against their reference SQL at sf0.01."""

import pytest

from strata.plans import layers
from strata.plans import reference_sql as ref

CASES = [
    ("silver_customers", layers.silver_customers_table, ref.SILVER_CUSTOMERS_SQL),
    ("silver_orders", layers.silver_orders_table, ref.SILVER_ORDERS_SQL),
    ("gold_monthly_revenue", layers.gold_monthly_revenue, ref.GOLD_MONTHLY_REVENUE_SQL),
    ("gold_customer_metrics", layers.gold_customer_metrics, ref.GOLD_CUSTOMER_METRICS_SQL),
    ("gold_segment_distribution", layers.gold_segment_distribution, ref.GOLD_SEGMENT_DISTRIBUTION_SQL),
    ("gold_repeat_customer_rate", layers.gold_repeat_customer_rate, ref.GOLD_REPEAT_CUSTOMER_RATE_SQL),
    ("gold_kpi_summary", layers.gold_kpi_summary, ref.GOLD_KPI_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, compare, name, job, sql):
    compare(job(spark, sf01), sql)
