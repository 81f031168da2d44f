"""Privacy jobs against their reference SQL at sf0.01."""

import pytest

from strata.functions.columns import tidy_email, tidy_name, tidy_phone
from strata.plans import privacy as p
from strata.plans import reference_sql as ref

CASES = [
    ("lineage_stamp", p.lineage_stamp, ref.LINEAGE_STAMP_SQL),
    ("erase_subjects", p.erase_subjects, ref.ERASE_SUBJECTS_SQL),
    ("erasure_verification", p.erasure_verification, ref.ERASURE_VERIFICATION_SQL),
    ("subject_export", p.subject_export, ref.SUBJECT_EXPORT_SQL),
    ("consent_current_state", p.consent_current_state, ref.CONSENT_CURRENT_STATE_SQL),
    ("opt_out_filter", p.opt_out_filter, ref.OPT_OUT_FILTER_SQL),
    ("marketing_audience", p.marketing_audience, ref.MARKETING_AUDIENCE_SQL),
    ("customer_360", p.customer_360, ref.CUSTOMER_360_SQL),
    ("retention_policy", p.retention_policy, ref.RETENTION_POLICY_SQL),
    ("pii_scan", p.pii_scan, ref.PII_SCAN_SQL),
    ("role_view", p.role_view, ref.ROLE_VIEW_SQL),
    ("access_audit", p.access_audit, ref.ACCESS_AUDIT_SQL),
    ("access_sessions", p.access_sessions, ref.ACCESS_SESSIONS_SQL),
    ("compliance_dashboard", p.compliance_dashboard, ref.COMPLIANCE_DASHBOARD_SQL),
    ("breach_notification", p.breach_notification, ref.BREACH_NOTIFICATION_SQL),
    ("consent_conflicts", p.consent_conflicts, ref.CONSENT_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, compare, name, job, sql):
    compare(job(spark, sf01), sql)


def test_contacts_are_brought_into_one_format(spark):
    # Made-up contact data.
    rows = [("  Zoe\u0301  \u00a0 Q ", "(555) 010-2000", "\t A.B@X.org "), ("Ann", "1 555 010 2000", "a@b@c.org"), (" \t", "555-0100", "a@org"),
            ("B", "2 555 010 2000", "@x.org"), (None, None, None), ("C", "555 010 2000 x1", "a b@x.org")]
    raw = spark.createDataFrame(rows, "n string, p string, e string")
    got = raw.select(tidy_name("n").alias("n"), tidy_phone("p").alias("p"), tidy_email("e").alias("e"))
    assert [tuple(r) for r in got.collect()] == [
        ("Zo\u00e9 Q", "+15550102000", "a.b@x.org"), ("Ann", "+15550102000", None), (None, None, None), ("B", None, None),
        (None, None, None), ("C", None, None)]
    again = got.select(tidy_name("n").alias("n"), tidy_phone("p").alias("p"), tidy_email("e").alias("e"))
    assert again.collect() == got.collect()


def test_every_silver_customer_has_a_contact_row(spark, sf01):
    found = p.standardize_contacts(spark, sf01).collect()
    assert len(found) == p.retail.silver_customers(p.read_table(spark, sf01, "customer_feed")).count()
    assert all((r.phone is not None) == (r.phone_status == "valid") and (r.email is not None) == (r.email_status == "valid") for r in found)
