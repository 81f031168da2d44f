"""Gap-based sessions that do not put a whole key into one task.

A session is a maximal run of one key's events in which each event follows
the previous one by at most ``gap``. The usual form, ``lag`` over a window
partitioned by key, sends every event of a key to one task, and a service
account can hold a large share of all events. Here the events are windowed
per (key, time chunk) instead, and only a per-chunk summary, one row per
key and chunk, is windowed per key to carry the previous event and the
open session across chunk borders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def session_starts(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
                   chunk_seconds: int = 3600, start_col: str = "session_start") -> DataFrame:
    """Add ``start_col``: the time of the first event of each row's session.

    Two events of a key are in one session when they are at most
    ``gap_seconds`` apart, exactly ``gap_seconds`` included. Rows with a NULL
    ``ts`` get a NULL start. ``chunk_seconds`` bounds how much of one key a
    task sorts: one chunk of its events.
    """
    k = list(keys)
    gap = F.lit(gap_seconds * _MICROS)
    us = F.unix_micros(F.col(ts))
    ev = df.withColumns({"_us": us, "_chunk": F.floor(us / F.lit(chunk_seconds * _MICROS))})
    in_chunk = Window.partitionBy(*k, "_chunk").orderBy("_us")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_prev", F.lag("_us").over(in_chunk))
    # A start inside the chunk, other than its first event, needs only the
    # chunk's own events; the first event's status waits for the summary.
    inner_start = F.col("_prev").isNotNull() & (F.col("_us") - F.col("_prev") > gap)
    ev = ev.withColumn("_inner_start", F.max(F.when(inner_start, F.col("_us"))).over(upto))

    chunks = ev.filter(F.col("_us").isNotNull()).groupBy(*k, "_chunk").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"),
        F.max("_inner_start").alias("_last_inner"))
    by_chunk = Window.partitionBy(*k).orderBy("_chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(by_chunk)
    chunks = chunks.withColumn(
        "_first_starts", prev_last.isNull() | (F.col("_first") - prev_last > gap))
    last_start = F.coalesce("_last_inner", F.when(F.col("_first_starts"), F.col("_first")))
    # Session starts only grow with time, so the open session entering a
    # chunk is the latest start of any earlier chunk.
    chunks = chunks.withColumn("_carried", F.max(last_start).over(before))
    chunks = chunks.select(*[F.col(c).alias(f"_key_{i}") for i, c in enumerate(k)],
                           F.col("_chunk").alias("_key_chunk"), "_first", "_first_starts", "_carried")

    # NULL keys form one key, as in the windows above, so match them null-safely.
    match = [F.col(c).eqNullSafe(F.col(f"_key_{i}")) for i, c in enumerate(k)]
    out = ev.join(chunks, [*match, F.col("_chunk") == F.col("_key_chunk")], "left")
    out = out.drop(*[f"_key_{i}" for i in range(len(k))], "_key_chunk")
    start = F.coalesce("_inner_start", F.when(F.col("_first_starts"), F.col("_first")), "_carried")
    return (out.withColumn(start_col, F.timestamp_micros(start))
               .drop("_us", "_chunk", "_prev", "_inner_start", "_first", "_first_starts", "_carried"))


def session_totals(df: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
                   sums: Mapping[str, Column], chunk_seconds: int = 3600) -> DataFrame:
    """One row per session: ``session_start``, ``session_end``, ``events``
    and the sum of each column in ``sums`` over the session's events.

    Sessions are as in :func:`session_starts`, but the events are read once:
    each (key, chunk) window splits its events into segments at the starts
    it can see, the segments are aggregated and checkpointed (this runs a
    job when called), and only the small segment table is stitched across
    chunk borders and summed per session. Rows with a NULL ``ts`` belong to
    no session.
    """
    k = list(keys)
    gap = F.lit(gap_seconds * _MICROS)
    us = F.unix_micros(F.col(ts))
    ev = df.filter(F.col(ts).isNotNull()).select(
        *k, us.alias("_us"), F.floor(us / F.lit(chunk_seconds * _MICROS)).alias("_chunk"),
        *[c.alias(f"_sum_{n}") for n, c in sums.items()])
    in_chunk = Window.partitionBy(*k, "_chunk").orderBy("_us")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("_us").over(in_chunk)
    ev = ev.withColumn("_prev", prev)
    inner_start = F.col("_prev").isNotNull() & (F.col("_us") - F.col("_prev") > gap)
    ev = ev.withColumn("_local", F.max(F.when(inner_start, F.col("_us"))).over(upto))
    segments = ev.groupBy(*k, "_chunk", "_local").agg(
        F.min("_us").alias("_smin"), F.max("_us").alias("_smax"), F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_sum_{n}").alias(f"_sum_{n}") for n in sums])
    # Segments are few next to events; written once to the checkpoint folder,
    # they feed both the stitching and the sums without a second read of df.
    segments = segments.checkpoint()

    chunks = segments.groupBy(*k, "_chunk").agg(
        F.min("_smin").alias("_first"), F.max("_smax").alias("_last"),
        F.max("_local").alias("_last_inner"))
    by_chunk = Window.partitionBy(*k).orderBy("_chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(by_chunk)
    chunks = chunks.withColumn(
        "_first_starts", prev_last.isNull() | (F.col("_first") - prev_last > gap))
    last_start = F.coalesce("_last_inner", F.when(F.col("_first_starts"), F.col("_first")))
    chunks = chunks.withColumn("_carried", F.max(last_start).over(before))
    chunks = chunks.select(*[F.col(c).alias(f"_key_{i}") for i, c in enumerate(k)],
                           F.col("_chunk").alias("_key_chunk"), "_first", "_first_starts", "_carried")

    match = [F.col(c).eqNullSafe(F.col(f"_key_{i}")) for i, c in enumerate(k)]
    placed = segments.join(chunks, [*match, F.col("_chunk") == F.col("_key_chunk")], "inner")
    start = F.coalesce("_local", F.when(F.col("_first_starts"), F.col("_first")), "_carried")
    totals = placed.groupBy(*k, start.alias("_start")).agg(
        F.max("_smax").alias("_end"), F.sum("_n").cast("bigint").alias("events"),
        *[F.sum(f"_sum_{n}").alias(n) for n in sums])
    return totals.select(*k, F.timestamp_micros("_start").alias("session_start"),
                         F.timestamp_micros("_end").alias("session_end"), "events", *sums)
