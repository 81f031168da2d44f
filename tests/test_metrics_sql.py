"""Metric jobs against their reference SQL at sf0.01."""

import pytest

from strata.plans import metrics as m
from strata.plans import reference_sql as ref

CASES = [
    ("cohort_retention", m.cohort_retention, ref.COHORT_RETENTION_SQL),
    ("rfm_scores", m.rfm_scores, ref.RFM_SCORES_SQL),
    ("catalog_coverage", m.catalog_coverage, ref.CATALOG_COVERAGE_SQL),
    ("segment_migration", m.segment_migration, ref.SEGMENT_MIGRATION_SQL),
    ("customer_lifetime_value", m.customer_lifetime_value, ref.CUSTOMER_LIFETIME_VALUE_SQL),
    ("monthly_revenue_by_state", m.monthly_revenue_by_state, ref.MONTHLY_REVENUE_BY_STATE_SQL),
    ("category_monthly_revenue", m.category_monthly_revenue, ref.CATEGORY_MONTHLY_REVENUE_SQL),
    ("month_over_month_growth", m.month_over_month_growth, ref.MONTH_OVER_MONTH_GROWTH_SQL),
    ("rolling_7day_revenue", m.rolling_7day_revenue, ref.ROLLING_7DAY_REVENUE_SQL),
    ("first_order_latency", m.first_order_latency, ref.FIRST_ORDER_LATENCY_SQL),
    ("order_current_state", m.order_current_state, ref.ORDER_CURRENT_STATE_SQL),
    ("product_return_rate", m.product_return_rate, ref.PRODUCT_RETURN_RATE_SQL),
    ("channel_mix", m.channel_mix, ref.CHANNEL_MIX_SQL),
    ("signup_conversion", m.signup_conversion, ref.SIGNUP_CONVERSION_SQL),
    ("raw_monthly_revenue", m.raw_monthly_revenue, ref.RAW_MONTHLY_REVENUE_SQL),
    ("orphan_rate", m.orphan_rate, ref.ORPHAN_RATE_SQL),
    ("referential_integrity", m.referential_integrity, ref.REFERENTIAL_INTEGRITY_SQL),
    ("customer_churn", m.customer_churn, ref.CUSTOMER_CHURN_SQL),
    ("order_sequence", m.order_sequence, ref.ORDER_SEQUENCE_SQL),
    ("repeat_rate_multi_month", m.repeat_rate_multi_month, ref.REPEAT_RATE_MULTI_MONTH_SQL),
    ("rank_in_segment", m.rank_in_segment, ref.RANK_IN_SEGMENT_SQL),
    ("running_total", m.running_total, ref.RUNNING_TOTAL_SQL),
    ("top_customers", m.top_customers, ref.TOP_CUSTOMERS_SQL),
    ("top_products", m.top_products, ref.TOP_PRODUCTS_SQL),
    ("table_preview", m.table_preview, ref.TABLE_PREVIEW_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, compare, name, job, sql):
    compare(job(spark, sf01), sql)
