"""File jobs: lossless CSV, idempotent appends, schema merging, clustering."""

import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from strata.plans import io_jobs, retail
from strata.plans import reference_sql as ref
from strata.sources.files import append_batch, read_layer
from strata.sources.tables import read_table


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip_keeps_every_row(spark, sf01):
    back = io_jobs.csv_round_trip(spark, sf01)
    _same_multiset(back, read_table(spark, sf01, "order_feed"))


def test_csv_round_trip_odd_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    back = io_jobs.csv_round_trip(spark, odd)
    _same_multiset(back, read_table(spark, odd, "order_feed"))


def test_append_replay_adds_nothing(spark, sf01, tmp_path):
    feed = read_table(spark, sf01, "order_feed")
    path = str(tmp_path / "bronze")
    io_jobs.append_orders(feed, path)
    first = read_layer(spark, path).count()
    io_jobs.append_orders(feed.filter(F.col("source_file") < "orders_2023"), path)
    assert read_layer(spark, path).count() == first == feed.count()


def test_only_a_later_batch_replaces_partitions(spark, tmp_path, monkeypatch):
    modes, set_mode = [], DataFrameWriter.mode
    monkeypatch.setattr(DataFrameWriter, "mode", lambda self, mode: modes.append(mode) or set_mode(self, mode))
    path = str(tmp_path / "table")
    append_batch(spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "n int, batch string"), path, ["batch"])
    append_batch(spark.createDataFrame([(4, "a"), (5, "c")], "n int, batch string"), path, ["batch"])
    assert [m for m in modes if m] == ["append", "overwrite"]
    assert sorted(map(tuple, read_layer(spark, path).collect())) == [(3, "b"), (4, "a"), (5, "c")]


def test_schema_evolution_fills_null(spark, sf01, tmp_path):
    feed = read_table(spark, sf01, "order_feed")
    cut = F.lit("2023-07-01 00:00:00+00:00").cast("timestamp")
    feed.filter(F.col("ingested_at") < cut).drop("channel").write.parquet(str(tmp_path / "a"))
    feed.filter(F.col("ingested_at") >= cut).write.parquet(str(tmp_path / "b"))
    merged = io_jobs.read_batches(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    expected = feed.withColumn("channel", F.when(F.col("ingested_at") >= cut, F.col("channel")))
    _same_multiset(merged, expected.select(*merged.columns))


def test_clustered_write_keeps_rows_and_skips_files(spark, sf01):
    out = io_jobs.clustered_orders(spark, sf01)
    silver = retail.silver_orders(read_table(spark, sf01, "order_feed"), read_table(spark, sf01, "customer_feed"))
    _same_multiset(out, silver.select(*out.columns))
    files = out.inputFiles()
    one_customer = out.filter(F.col("customer_id") == "C000000000007")
    stats = [f for f in files]
    assert len(stats) >= 4
    import pyarrow.parquet as pq
    def spans(col):
        rng = []
        for f in files:
            md = pq.ParquetFile(f.replace("file://", "")).metadata
            idx = md.schema.names.index(col)
            st = [md.row_group(i).column(idx).statistics for i in range(md.num_row_groups)]
            rng.append((min(s.min for s in st), max(s.max for s in st)))
        return rng
    cust = spans("customer_id")
    assert sum(1 for lo, hi in cust if lo <= "C000000000007" <= hi) < len(files)
    dates = spans("order_date")
    import datetime as dt
    d = dt.date(2023, 5, 1)
    assert sum(1 for lo, hi in dates if lo <= d <= hi) < len(files)
    assert one_customer.count() > 0


def test_layered_refresh_counts(spark, sf01, tmp_path):
    out = str(tmp_path / "lake")
    first = {(r.layer, r.table_name): r.row_count for r in io_jobs.layered_refresh(spark, sf01, out).collect()}
    again = {(r.layer, r.table_name): r.row_count for r in io_jobs.layered_refresh(spark, sf01, out).collect()}
    assert first == again and len(first) == 7
    assert first[("bronze", "orders")] == read_table(spark, sf01, "order_feed").count()
    assert first[("bronze", "customers")] == read_table(spark, sf01, "customer_feed").count()


def test_io_jobs_match_sql(spark, sf01, compare):
    compare(io_jobs.csv_round_trip(spark, sf01), ref.CSV_ROUND_TRIP_SQL)
    compare(io_jobs.clustered_orders(spark, sf01), ref.CLUSTERED_WRITE_SQL)
    compare(io_jobs.layered_refresh(spark, sf01), ref.LAYERED_REFRESH_SQL)


def test_csv_ingest_with_lineage(spark, tmp_path):
    import datetime as dt

    from strata.sources.files import read_csv, with_lineage, write_csv
    # Made-up export rows for the test.
    rows = [("O1", "C1", " complete"), ("O2", None, ""), ("O3", "C3", "a,b\nc")]
    src = spark.createDataFrame(rows, "order_id string, customer_id string, status string")
    path = str(tmp_path / "orders_20240101_000")
    write_csv(src.coalesce(1), path)
    at = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    read = read_csv(spark, path, src.schema)
    stamped = with_lineage(read, at)
    got = stamped.collect()
    assert sorted((r["order_id"], r["customer_id"], r["status"]) for r in got) == sorted(rows)
    assert len({r["bronze_layer_id"] for r in got}) == 3
    assert all(r["source_file"].startswith("part-") and r["source_file"].endswith(".csv") for r in got)
    assert {r["ingestion_timestamp"].replace(tzinfo=None) for r in got} == {at.replace(tzinfo=None)}
    named = with_lineage(read, at, source_file="orders_20240101_000.csv").select("source_file").distinct()
    assert [r[0] for r in named.collect()] == ["orders_20240101_000.csv"]
