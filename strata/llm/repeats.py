"""Removal of passages that repeat anywhere in a corpus, exactly.

A passage is a window of consecutive words. Each window is filed under its
anchor, the word sequence inside it with the smallest hash, so that equal
windows have equal anchors and neighbouring windows mostly share one. Runs of
windows with one anchor are sorted over all tasks: runs whose anchor appears
once are unique, runs with an identical neighbour repeat as a whole, and only
the few others have their windows compared one by one.

Sorting spreads even a passage that very many documents hold over several
tasks, and no task keeps more than a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import _INVERSE, MULTIPLIER, Words, mix, powers, words_of
from strata.session import workspace

ANCHOR_WORDS = 8
_POSITION = np.uint64((1 << 28) - 1)


def _written(df: DataFrame, job: str) -> DataFrame:
    path = workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _running(words: Words) -> np.ndarray:
    sums = np.zeros(len(words.hash) + 1, dtype=np.uint64)
    np.cumsum(words.hash * powers(MULTIPLIER, len(words.hash))[:len(words.hash)], out=sums[1:])
    return sums


def _hash_of(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences from ``start`` to ``end``."""
    return mix((running[end] - running[start]) * powers(_INVERSE, len(running))[start] + (end - start).astype(np.uint64))


def anchored_runs(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor and content hashes, text, first window in it, and windows.

    The anchor is the leftmost of the smallest word sequences in a window.
    """
    reach = window - ANCHOR_WORDS + 1
    text = words.text_of_word()
    n = len(text) - window + 1
    inside = np.flatnonzero(text[:n] == text[window - 1:]) if n > 0 else np.zeros(0, dtype=np.int64)
    if not len(inside):
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    running = _running(words)
    grams = np.arange(len(text) - ANCHOR_WORDS + 1)
    gram_hash = _hash_of(running, grams, grams + ANCHOR_WORDS)
    smallest, width = (gram_hash & ~_POSITION) | grams.astype(np.uint64), 1
    while width < reach:
        step = min(width, reach - width)
        smallest, width = np.minimum(smallest[:-step], smallest[step:]), width + step
    anchor = (smallest[inside] & _POSITION).astype(np.int64)
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[inside[1:]] != text[inside[:-1]])
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(inside)))
    start = inside[at]
    return (gram_hash[anchor[at]], _hash_of(running, start, start + count + window - 1), text[start],
            start - words.first[text[start]], count)


def _on_texts(docs: DataFrame, visit: Callable, schema: str, *columns: str) -> DataFrame:
    """Call ``visit(texts, *columns)`` on some hundred rows of ``docs`` at a time; it returns the result's columns."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                yield pa.RecordBatch.from_arrays(visit(*batch.slice(start, 500).columns), names=names)

    return docs.select("text", *columns).mapInArrow(run, schema)


def _sorted_neighbours(rows: DataFrame, order: list[str], judge: Callable, schema: str) -> DataFrame:
    """Sort ``rows`` over all tasks and call ``judge(columns, edge)`` on overlapping stretches.

    ``judge`` gets NumPy columns in which only the rows between the first and
    last are to be judged, and the mask of those that begin or end a task's
    share. Those have a copy of themselves beyond the edge, which says nothing.
    """
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(table: pa.Table, first: bool, last: bool) -> pa.RecordBatch:
            padded = pa.concat_tables([table.slice(0, 1)] * first + [table] + [table.slice(len(table) - 1)] * last)
            edge = np.zeros(len(padded), dtype=bool)
            edge[1] |= first
            edge[-2] |= last
            columns = [c.to_numpy() for c in padded.columns]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in judge(columns, edge)], names=names)

        held, first = None, True
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            if len(table) > 2:
                yield judged(table, first, False)
                held, first = table.slice(len(table) - 2), False
            else:
                held = table
        if held is not None and len(held):
            yield judged(held, first, True)

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(run, schema)


def _judge_runs(columns: list[np.ndarray], edge: np.ndarray) -> list[np.ndarray]:
    """Keep runs whose anchor has a neighbour: ``whole`` if it is identical, ``open`` if windows must be compared."""
    anchor, content, row, first, count = columns
    near = anchor[1:] == anchor[:-1]
    same = near & (content[1:] == content[:-1])
    inner, own_edge = slice(1, -1), edge[1:-1]
    # What lies beyond a task's edge is unknown, so edge runs are compared window by window.
    whole = (same[:-1] | same[1:]) & ~own_edge
    unsure = own_edge | ((near[:-1] | near[1:]) & ~same[:-1])
    keep = whole | unsure
    return [c[inner][keep] for c in (row, first, count)] + [whole[keep], unsure[keep]]


def _judge_windows(columns: list[np.ndarray], edge: np.ndarray) -> list[np.ndarray]:
    """Keep windows equal to a neighbour, and those at a task's edges with their hash."""
    window, row, place = columns
    equal = window[1:] == window[:-1]
    own_edge = edge[1:-1]
    before, after = equal[:-1].copy(), equal[1:].copy()
    before[:1] &= ~own_edge[:1]
    after[-1:] &= ~own_edge[-1:]
    keep = before | after | own_edge
    return [c[1:-1][keep] for c in (row, place)] + [(before | after)[keep], window[1:-1][keep]]


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Per row id of ``docs`` (``row``, ``text``): ``runs`` of windows that also occur elsewhere, as first and count."""
    def file_runs(texts: pa.Array, rows: pa.Array) -> list[pa.Array]:
        anchor, content, text, first, count = anchored_runs(words_of(texts), window)
        return [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), rows.take(pa.array(text)),
                pa.array(first, pa.int64()), pa.array(count, pa.int64())]

    runs = _on_texts(docs, file_runs, "anchor long, content long, row long, first long, count long", "row")
    runs = _written(_sorted_neighbours(runs, ["anchor", "content", "row", "first"], _judge_runs,
                                       "row long, first long, count long, whole boolean, open boolean"), "runs")

    def compare(texts: pa.Array, rows: pa.Array, places: pa.Array) -> list[pa.Array]:
        words = words_of(texts)
        running = _running(words)
        first = places.flatten().field("first").to_numpy()
        count = places.flatten().field("count").to_numpy()
        owner = np.repeat(np.arange(len(texts)), pa.compute.list_value_length(places).to_numpy())
        start = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        owner = np.repeat(owner, count)
        at = words.first[owner] + start
        return [pa.array(_hash_of(running, at, at + window).view(np.int64)), rows.take(pa.array(owner)), pa.array(start, pa.int64())]

    unsure = runs.where("open").groupBy("row").agg(F.collect_set(F.struct("first", "count")).alias("places"))
    windows = _on_texts(docs.join(unsure.hint("merge"), "row"), compare, "window long, row long, place long", "row", "places")
    windows = _written(_sorted_neighbours(windows, ["window", "row", "place"], _judge_windows,
                                          "row long, place long, repeats boolean, window long"), "windows")
    edges = windows.where("not repeats")  # two per task at most
    across = edges.join(windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "window", "left_semi")
    single = windows.where("repeats").unionByName(across).select("row", F.col("place").alias("first"), F.lit(1).cast("long").alias("count"))
    return (runs.where("whole").select("row", "first", "count").unionByName(single)
            .groupBy("row").agg(F.collect_list(F.struct("first", "count")).alias("runs")))


def _kept_text(words: Words, text: int, first: np.ndarray, count: np.ndarray, window: int) -> tuple[int, int, str]:
    """Number of words, of words covered by the given windows, and the others joined by single spaces."""
    own = slice(words.first[text], words.first[text + 1])
    n = own.stop - own.start
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, np.minimum(first + count + window - 1, n), -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    data = words.data
    parts = [data[a:b].tobytes() for a, b in zip(words.start[own][kept], words.end[own][kept])]
    return n, n - len(kept), b" ".join(parts).decode()


def remove_repeats(docs: DataFrame, window: int = 35, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Take every word out that lies in a ``window``-word passage which also starts elsewhere in the corpus.

    Every row of ``docs`` is returned as ``row``, with ``n_words``,
    ``n_removed`` and ``kept``, its remaining words joined by single spaces.
    Passages are judged on the texts as given, copies within one text
    included, so of equal texts with ``window`` words none keeps any. A NULL
    text has no words.
    """
    identity = F.xxhash64(F.col(key).cast("string"), text)
    found = repeated_windows(docs.select(identity.alias("row"), F.col(text).alias("text")), window)
    rows = docs.select(F.struct("*").alias("row_"), identity.alias("row"), F.col(text).alias("text"))
    rows = rows.join(found.hint("merge"), "row", "left").select("row_", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                words = words_of(part.column(1))
                cuts = []
                for i, runs in enumerate(part.column(2)):
                    places = runs.values if runs.is_valid else None
                    pair = (places.field("first").to_numpy(), places.field("count").to_numpy()) if places is not None \
                        else (np.zeros(0, np.int64),) * 2
                    cuts.append(_kept_text(words, i, *pair, window))
                n, removed, kept = zip(*cuts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    names=["row", "n_words", "n_removed", "kept"])

    kind = docs.select(F.struct("*").alias("row")).schema["row"].dataType.simpleString()
    return rows.mapInArrow(cut, f"row {kind}, n_words long, n_removed long, kept string")


def cut_repeats(docs: DataFrame, window: int = 35, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    All rows stay, and texts without repeated passages are unchanged.
    """
    found = remove_repeats(docs, window, text, key)
    own = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col(f"row.`{text}`"))
    return found.select(*(own.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeated 35-word passages take away, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
