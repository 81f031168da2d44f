"""Quality jobs against their reference SQL at sf0.01."""

import pytest

from strata.plans import quality_jobs as qj
from strata.plans import reference_sql as ref

CASES = [
    ("null_profile", qj.null_profile, ref.NULL_PROFILE_SQL),
    ("required_check", qj.required_check, ref.REQUIRED_CHECK_SQL),
    ("duplicate_keys", qj.duplicate_keys, ref.DUPLICATE_KEYS_SQL),
    ("invalid_values", qj.invalid_values, ref.INVALID_VALUES_SQL),
    ("future_dates", qj.future_dates, ref.FUTURE_DATES_SQL),
    ("sigma_outliers", qj.sigma_outliers, ref.SIGMA_OUTLIERS_SQL),
    ("bronze_quality_reports", qj.bronze_quality_reports, ref.BRONZE_QUALITY_REPORTS_SQL),
    ("quality_triage", qj.quality_triage, ref.QUALITY_TRIAGE_SQL),
    ("quality_gate", qj.quality_gate, ref.QUALITY_GATE_SQL),
    ("quality_issues", qj.quality_issues, ref.QUALITY_ISSUES_SQL),
    ("sku_price_outliers", qj.sku_price_outliers, ref.SKU_PRICE_OUTLIERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, compare, name, job, sql):
    compare(job(spark, sf01), sql)


def test_schema_contract_feeds_match_policy(spark, sf01):
    rows = {(r.table_name, r.column_name): r for r in qj.schema_contract(spark, sf01).collect()}
    assert rows[("order_feed", "price")].status == "ok"
    assert rows[("order_feed", "line_no")].status == "unexpected"
    assert rows[("order_feed", "line_no")].expected_type is None
    assert all(r.table_valid for r in rows.values())
