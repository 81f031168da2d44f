"""Feed-level jobs against their reference SQL at sf0.01."""

import pytest

from strata.plans import feeds as f
from strata.plans import reference_sql as ref

CASES = [
    ("customer_current_state", f.customer_current_state, ref.CUSTOMER_CURRENT_STATE_SQL),
    ("scd2_history", f.scd2_history, ref.SCD2_HISTORY_SQL),
    ("snapshot_as_of", f.snapshot_as_of, ref.SNAPSHOT_AS_OF_SQL),
    ("change_capture", f.change_capture, ref.CHANGE_CAPTURE_SQL),
    ("incremental_order_refresh", f.incremental_order_refresh, ref.INCREMENTAL_ORDER_REFRESH_SQL),
    ("batch_metrics", f.batch_metrics, ref.BATCH_METRICS_SQL),
    ("late_arrivals", f.late_arrivals, ref.LATE_ARRIVALS_SQL),
    ("late_revenue_by_file", f.late_revenue_by_file, ref.LATE_REVENUE_BY_FILE_SQL),
    ("gold_restatement", f.gold_restatement, ref.GOLD_RESTATEMENT_SQL),
    ("file_reconciliation", f.file_reconciliation, ref.FILE_RECONCILIATION_SQL),
    ("order_rejects", f.order_rejects, ref.ORDER_REJECTS_SQL),
    ("impute_defaults", f.impute_defaults, ref.IMPUTE_DEFAULTS_SQL),
    ("best_record_customers", f.best_record_customers, ref.BEST_RECORD_CUSTOMERS_SQL),
    ("cap_price_outliers", f.cap_price_outliers, ref.CAP_PRICE_OUTLIERS_SQL),
    ("orders_with_customer_as_of", f.orders_with_customer_as_of, ref.ORDERS_WITH_CUSTOMER_AS_OF_SQL),
    ("reprocess_misspelled_statuses", f.reprocess_misspelled_statuses, ref.REPROCESS_MISSPELLED_STATUSES_SQL),
    ("ingest_volume_alerts", f.ingest_volume_alerts, ref.INGEST_VOLUME_ALERTS_SQL),
    ("silver_order_lines", f.silver_order_lines, ref.SILVER_ORDER_LINES_SQL),
    ("status_distribution", f.status_distribution, ref.STATUS_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, compare, name, job, sql):
    compare(job(spark, sf01), sql)
