"""Documents of everything held on a subject, from records made up for the test."""

import datetime as dt
import json
import os

from strata.plans.privacy import write_subject_documents

TABLES = ("customer_feed", "order_feed", "consent_events")


def test_manifest_binds_all_files_of_each_subject(spark, tmp_path):
    at = lambda n: dt.datetime(2024, 1, 1 + n % 20, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)
    rows = [("BIG", TABLES[n % 3], at(n + 1), json.dumps({"n": n})) for n in range(300)]
    rows += [(f"C {i}/ü", "order_feed", at(i), json.dumps({"n": i})) for i in range(5)] * 2
    spark.createDataFrame(rows, "subject_id string, table_name string, seen_at timestamp, record string").write.parquet(f"{tmp_path}/r")
    manifest = {r.subject_id: r for r in write_subject_documents(spark.read.parquet(f"{tmp_path}/r"), str(tmp_path), 100).collect()}
    assert set(manifest) == {r[0] for r in rows}
    assert len(manifest["BIG"].files) > 1 and all(len(r.files) == 1 for key, r in manifest.items() if key != "BIG")
    for key, r in manifest.items():
        own = [row for row in rows if row[0] == key]
        assert [r[t] for t in TABLES] == [sum(row[1] == t for row in own) for t in TABLES]
        assert r.first_seen.microsecond == 123456
        found = []
        for file in r.files:
            with open(os.path.join(tmp_path, file.file)) as lines:
                part = [json.loads(line)["record"] for line in lines]
            assert len(part) == file.rows
            found += part
        assert sorted(found) == sorted(row[3] for row in own)
