import math
import os
import tempfile

import duckdb
import pytest

from strata.session import build_session

LANDING_TABLES = ["order_feed", "order_lines", "customer_feed", "products", "consent_events",
                  "privacy_requests", "access_log", "column_policies"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="strata-tests-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_df, duck_rel_rows, columns, rel_tol=1e-9):
    """Compare Spark rows with DuckDB rows as multisets, floats approximately."""
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.collect()]
    want = [tuple(_norm(x) for x in r) for r in duck_rel_rows]
    got.sort(key=_key)
    want.sort(key=_key)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)


@pytest.fixture(scope="session")
def compare(duck):
    def run(df, sql):
        rel = duck.execute(sql)
        cols = [d[0] for d in rel.description]
        assert sorted(cols) == sorted(df.columns), (cols, df.columns)
        rows_equal(df, rel.fetchall(), cols)
    return run
