"""Quality checks for any table, and CSV files with malformed records; all rows are made up."""

import logging

import pytest

from strata.operators.quality import Check, checks_for, table_issues
from strata.sources.files import land_csv, read_csv, write_csv

NAN = float("nan")


def _issues(df, checks):
    return {(r.column_name, r.rule): (r.issue_type, r.issue_count) for r in table_issues(df, "t", checks).collect()}


def test_every_rule_counts_its_rows(spark):
    rows = [("a", 1, 5.0)] * 30 + [("a", -1, NAN), ("", 0, None), (None, None, -2.0), (None, 3, 0.0), ("b", 2, 1e6)]
    df = spark.createDataFrame(rows, "k string, n int, x double")
    checks = checks_for(["k", "n", "x"], "k", ["n", "x"], ["x"])
    assert _issues(df, checks) == {
        ("k", "missing"): ("NULL_VALUES", 3), ("n", "missing"): ("NULL_VALUES", 1), ("x", "missing"): ("NULL_VALUES", 2),
        ("k", "duplicate"): ("DUPLICATES", 2), ("n", "negative"): ("INVALID_VALUE", 1), ("n", "zero"): ("INVALID_VALUE", 1),
        ("x", "negative"): ("INVALID_VALUE", 1), ("x", "zero"): ("INVALID_VALUE", 1), ("x", "outlier"): ("OUTLIER", 1)}
    assert _issues(df.filter("x = 5"), checks) == {("k", "duplicate"): ("DUPLICATES", 1)}


def test_absent_columns_and_empty_tables_only_warn(spark, caplog):
    df = spark.createDataFrame([(None,)], "k string")
    with caplog.at_level(logging.WARNING, "strata"):
        assert _issues(df, [Check("missing", "k"), Check("zero", "gone"), Check("outlier", "gone", 3.0)]) == {("k", "missing"): ("NULL_VALUES", 1)}
        assert "gone" in caplog.text
        assert _issues(df.limit(0), [Check("missing", "k"), Check("duplicate", "k")]) == {}
        assert "empty" in caplog.text


def test_malformed_records_are_quarantined_and_the_rest_lands(spark, tmp_path):
    schema = spark.createDataFrame([], "t string, n int, day date, u string").schema
    text = ('t,n,day,u\n"a\nb",n/a,2024-02-03,x\nk,1,2024-02-30,\\N\n"l, ""z""",2,2024-02-03,u,x\n"",-3,\\N,""\nshort,4\n'
            '"two\nlines",5,2024-02-03, ok \n\\\\N,6,2024-02-03,\\N\n')
    (tmp_path / "in.csv").write_text(text)
    landed, bad = land_csv(spark, str(tmp_path / "in.csv"), schema, str(tmp_path / "out"))
    assert {(r.t, r.n, str(r.day), r.u) for r in landed.collect()} == {
        ("", -3, "None", ""), ("two\nlines", 5, "2024-02-03", " ok "), ("\\N", 6, "2024-02-03", None)}
    assert {r.error: r.raw_record for r in bad.collect()} == {
        "bad_n": '"a\nb",n/a,2024-02-03,x', "bad_day": "k,1,2024-02-30,\\N", "extra_field": '"l, ""z""",2,2024-02-03,u,x',
        "missing_field": "short,4"}


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_keeps_texts_that_equal_the_null_token(spark, tmp_path, line_breaks):
    texts = ["\\N", "\\\\N", "\\\\\\N", "N", "", None, " x ", "\\n", 'say "\\N"']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    write_csv(df, str(tmp_path / "csv"))
    assert {r.i: r.t for r in read_csv(spark, str(tmp_path / "csv"), df.schema, line_breaks).collect()} == dict(enumerate(texts))
