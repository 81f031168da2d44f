"""Hourly PII-read counts per user from the access log read as a stream."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.privacy import pii_reads_flag
from strata.sources.tables import ACCESS_LOG_SCHEMA
from strata.streaming.sources import PATH, export_stream, run

ALERT_SCHEMA = "user_id string, window_start timestamp, pii_reads bigint"


def start_pii_alerts(spark: SparkSession, landing: str, policies: DataFrame, sink: str,
                     checkpoint: str, files_per_batch: int | None = None,
                     allowed_lateness: str = "2 hours", window: str = "1 hour",
                     until_caught_up: bool = True) -> StreamingQuery:
    """Count successful PII reads per user and event-time window.

    Events are deduplicated by event_id and may arrive up to
    ``allowed_lateness`` after their event time; later ones may be left
    out. A window is appended to ``sink`` once the watermark has passed
    its end, after which its state is dropped. The column policies are a
    small fixed table, broadcast to every task.
    """
    rows = export_stream(spark, landing, ACCESS_LOG_SCHEMA, files_per_batch).drop(PATH)
    once = (rows.withWatermark("event_ts", allowed_lateness)
                .dropDuplicatesWithinWatermark(["event_id"]))
    reads = pii_reads_flag(once, policies).filter(F.col("is_pii_read"))
    counts = reads.groupBy("user_id", F.window("event_ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("pii_reads"))
    out = counts.select("user_id", F.col("w.start").alias("window_start"), "pii_reads")
    writer = out.writeStream.format("parquet").outputMode("append").option("path", sink)
    return run(writer, checkpoint, until_caught_up)


def _open_windows(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Windows still held in the aggregation state, as of the last batch."""
    ops = (spark.read.format("state-metadata").load(checkpoint)
                .filter(F.col("operatorName") == "stateStoreSave").select("operatorId").collect())
    if not ops:
        return None
    state = spark.read.format("statestore").option("operatorId", ops[0][0]).load(checkpoint)
    # The value holds the aggregation buffer; a count has one field.
    buffer = state.schema["value"].dataType.fieldNames()[0]
    return state.select(F.col("key.user_id").alias("user_id"),
                        F.col("key.window.start").alias("window_start"),
                        F.col("value").getField(buffer).cast("bigint").alias("pii_reads"))


def read_pii_alerts(spark: SparkSession, sink: str, checkpoint: str | None = None) -> DataFrame:
    """Closed windows from ``sink``; with ``checkpoint``, also the windows
    still open, with their counts so far."""
    try:
        closed = spark.read.parquet(sink).select("user_id", "window_start", "pii_reads")
    except AnalysisException:
        closed = spark.createDataFrame([], ALERT_SCHEMA)
    if checkpoint is None:
        return closed
    pending = _open_windows(spark, checkpoint)
    return closed if pending is None else closed.unionByName(pending)
