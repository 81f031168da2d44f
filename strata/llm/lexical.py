"""Ranked search for words over an index of compressed posting blocks.

``build_index`` cuts the documents into shards of bounded size and writes,
per shard and term, the documents that hold the term and what the term adds
to their score, packed in blocks of 128. Every block keeps its highest
contribution in the clear.

``search`` visits each shard with all queries. The highest contributions of
whole lists split a query's terms: documents found only in the weaker lists
cannot reach the best scores so far, so just the stronger, essential lists
are read in full. For the documents in those, the block maxima of a weaker
list tell whether it could still lift them high enough, and only blocks of
which this is true are unpacked. The best documents of all shards are merged.

Scores are whole numbers, so every shard and every order of work gives the
same ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.words import PUNCTUATION, words_of
from strata.session import workspace

BLOCK = 128
#: A shard ends with the batch that takes it over this many bytes of text.
SHARD_BYTES = 1 << 24
#: The most documents in a shard.
SHARD_DOCS = 1 << 16
#: Index lists know which contribution this many of their documents reach.
DEPTH = 10
#: Query terms that are sent to the tasks at once; more are searched in turns.
TERMS_AT_ONCE = 500_000

INDEX_SCHEMA = ("shard long, term long, df long, uses long, reached long, first array<int>, last array<int>, peak array<int>, "
                "docs binary, gains binary, doc_ids array<long>")


def _widths(largest: np.ndarray) -> np.ndarray:
    """Bytes that hold numbers up to ``largest``."""
    return 1 + (largest > 0xFF) + (largest > 0xFFFF) + (largest > 0xFFFFFF)


def _pack(values: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Little-endian bytes of ``values``, each cut to its own width."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < widths[:, None]]


def _unpack(data: np.ndarray, widths: np.ndarray) -> np.ndarray:
    raw = np.zeros((len(widths), 4), dtype=np.uint8)
    raw[np.arange(4) < widths[:, None]] = data
    return raw.view("<u4").ravel().astype(np.int64)


def _binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())]).cast(pa.binary())


def contribution(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term found ``tf`` times adds to a score, before its weight, in a text of scaled ``length``."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * length)


@dataclass(frozen=True)
class CorpusSize:
    """Documents that hold a term, and all their terms with repeats."""

    documents: int
    terms: int

    def scaled(self, n_terms: np.ndarray) -> np.ndarray:
        """Text lengths on a scale where the average is 100, drawn towards it by a tenth."""
        return 10 + (90 * n_terms * self.documents) // max(self.terms, 1)

    def weight(self, df: int) -> int:
        """How much a term counts that ``df`` documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1)))


def corpus_size(docs: DataFrame, text: str = "text") -> CorpusSize:
    """Count the documents with a term and the terms of all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                n = words_of(batch.column(0).slice(start, 500), PUNCTUATION).count
                yield pa.RecordBatch.from_arrays([pa.array([np.count_nonzero(n)]), pa.array([n.sum()])], names=["d", "t"])

    found = docs.select(text).mapInArrow(count, "d long, t long").agg(F.sum("d"), F.sum("t")).first()
    return CorpusSize(found[0] or 0, found[1] or 0)


def _shard_rows(shard: int, texts: pa.Array, ids: pa.Array, size: CorpusSize) -> pa.RecordBatch:
    """The index rows of one shard: one for each term, and one without a term that lists the documents."""
    words = words_of(texts, PUNCTUATION, fold_case=True)
    order = np.argsort(words.hash, kind="stable")  # documents stay in order within a term
    term, doc = words.hash[order], words.text_of_word()[order]
    new = np.ones(len(term), dtype=bool)
    new[1:] = (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    tf = np.diff(np.append(at, len(term)))
    term, doc = term[at], doc[at]
    gain = contribution(tf, size.scaled(words.count[doc]))

    new = np.ones(len(term), dtype=bool)
    new[1:] = term[1:] != term[:-1]
    start = np.flatnonzero(new)
    df = np.diff(np.append(start, len(term)))
    uses = np.add.reduceat(tf, start) if len(start) else start
    blocks = -(-df // BLOCK)
    row = np.concatenate([[0], np.cumsum(blocks)])
    begin = np.repeat(start - BLOCK * row[:-1], blocks) + BLOCK * np.arange(row[-1])
    length = np.diff(np.append(begin, len(term)))
    first, last = doc[begin], doc[begin + length - 1]
    peak = np.maximum.reduceat(gain, begin) if len(begin) else begin
    reached = np.array([np.partition(gain[a:a + n], n - DEPTH)[n - DEPTH] if n >= DEPTH else 0
                        for a, n in zip(start, df)], dtype=np.int64)

    def packed(values: np.ndarray, widths: np.ndarray) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(widths)])[np.append(start, [len(term)] * 2)]
        return pa.Array.from_buffers(pa.binary(), len(df) + 1, [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(_pack(values, widths))])

    def blocks_of(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(row, row[-1]), pa.int32()), pa.array(values, pa.int32()))

    with_last = lambda values, end: pa.array([*values.tolist(), end], pa.int64())
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(df) + 1, shard)), with_last(term[start].view(np.int64), None), with_last(df, np.count_nonzero(words.count)),
        with_last(uses, len(words.hash)), with_last(reached, 0), blocks_of(first), blocks_of(last), blocks_of(peak),
        packed(doc - np.repeat(first, length), np.repeat(_widths(last - first), length)),
        packed(gain, np.repeat(_widths(peak), length)),
        pa.ListArray.from_arrays(pa.array([0] * (len(df) + 1) + [len(ids)], pa.int32()), ids)],
        names=[c.split()[0] for c in INDEX_SCHEMA.split(", ")])


def build_index(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id") -> None:
    """Write the index of ``docs`` to ``path``.

    Terms are runs of ASCII letters and digits and of all other characters
    beyond ASCII; only A-Z are lower-cased. ``key`` is a whole number. Rows
    without one are left out, as no result could name them; repeated rows are
    documents of their own, and a NULL text has no terms.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(text).alias("text"), F.col(key).cast("long").alias("key"))
    size = corpus_size(docs)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = [], TaskContext.get().partitionId() << 32

        def shard() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            ids = table.column("key").combine_chunks()
            return _shard_rows(number, table.column("text").combine_chunks(), ids, size)

        for batch in batches:
            for start in range(0, len(batch), 500):
                held.append(batch.slice(start, 500))
                if sum(b.nbytes for b in held) >= SHARD_BYTES or 500 * len(held) >= SHARD_DOCS:
                    yield shard()
                    held, number = [], number + 1
        if held:
            yield shard()

    docs.mapInArrow(index, INDEX_SCHEMA).write.parquet(path)


class Shard:
    """The posting lists of one shard for the terms that are searched for."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        column = lambda name: rows.column(name).combine_chunks() if rows.column(name).num_chunks != 1 else rows.column(name).chunk(0)
        term = column("term")
        self.rows = {t: i for i, t in enumerate(term.to_pylist())}
        self.df = column("df").to_numpy()
        self.lists = {name: column(name) for name in ("first", "last", "peak", "docs", "gains")}
        self.ids = column("doc_ids")[self.rows.pop(None)].values.to_numpy()
        self.blocks, self.read_lists = {}, {}

    def block_bounds(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last document and highest contribution of each block."""
        if row not in self.blocks:
            self.blocks[row] = tuple(self.lists[name][row].values.to_numpy().astype(np.int64) for name in ("first", "last", "peak"))
        return self.blocks[row]

    def unpack(self, row: int, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a list and what it adds to them; ``chosen`` marks the blocks to read, by default all."""
        if row in self.read_lists:
            return self.read_lists[row]
        first, last, peak = self.block_bounds(row)
        length = np.full(len(first), BLOCK)
        length[-1] = self.df[row] - BLOCK * (len(first) - 1)
        doc_widths, gain_widths = _widths(last - first), _widths(peak)
        docs, gains = (np.frombuffer(self.lists[name][row].as_buffer(), dtype=np.uint8) for name in ("docs", "gains"))
        if chosen is not None and not chosen.all():
            docs = docs[np.repeat(chosen, length * doc_widths)]
            gains = gains[np.repeat(chosen, length * gain_widths)]
            first, length, doc_widths, gain_widths = (x[chosen] for x in (first, length, doc_widths, gain_widths))
        found = (np.repeat(first, length) + _unpack(docs, np.repeat(doc_widths, length)),
                 _unpack(gains, np.repeat(gain_widths, length)))
        if chosen is None or len(first) == len(chosen):
            self.read_lists[row] = found
        return found

    def search(self, terms: np.ndarray, weights: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``floor`` or more, and above 0, with their scores."""
        held = [(self.rows[t], w) for t, w in zip(terms.tolist(), weights.tolist()) if t in self.rows]
        held = sorted((w * int(self.block_bounds(row)[2].max()), row, w) for row, w in held)
        bounds = np.cumsum([bound for bound, _, _ in held], dtype=np.int64)
        weaker = int(np.searchsorted(bounds, max(floor, 1)))  # together these lists stay below the floor
        score = np.zeros(len(self.ids), dtype=np.int64)
        for _, row, weight in held[weaker:]:
            docs, gains = self.unpack(row)
            score[docs] += weight * gains
        found = np.flatnonzero(score)
        for place in range(weaker - 1, -1, -1):
            if not len(found):
                break
            _, row, weight = held[place]
            first, last, peak = self.block_bounds(row)
            block = np.minimum(np.searchsorted(last, found), len(last) - 1)
            inside = (first[block] <= found) & (found <= last[block])
            rest = bounds[place - 1] if place else 0
            possible = score[found] + rest + np.where(inside, weight * peak[block], 0) >= floor
            found, block = found[possible], block[possible & inside]
            chosen = np.zeros(len(last), dtype=bool)
            chosen[block] = True
            if chosen.any():
                docs, gains = self.unpack(row, chosen)
                score[docs] += weight * gains
        found = found[score[found] >= max(floor, 1)]
        return self.ids[found], score[found]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Gather the rows of each shard, which follow one another."""
    held, current = [], None
    for batch in batches:
        shard = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(shard)]
        for a, b in zip(edges, edges[1:]):
            if a < b and held and shard[a] != current:
                yield Shard(pa.Table.from_batches(held))
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
                current = shard[a]
    if held:
        yield Shard(pa.Table.from_batches(held))


def item_terms(items: DataFrame, text: str = "text", key: str = "item_id") -> DataFrame:
    """The different terms of each item, as (item, term)."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                words = words_of(part.column(0), PUNCTUATION, fold_case=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(1).take(pa.array(words.text_of_word())), pa.array(words.hash.view(np.int64))], names=["item", "term"])

    return items.select(text, F.col(key).cast("long")).mapInArrow(terms, "item long, term long").distinct()


def indexed_size(index: DataFrame) -> CorpusSize:
    """The size of the corpus that an index was built from."""
    found = index.where("term is null").agg(F.sum("df"), F.sum("uses")).first()
    return CorpusSize(found[0] or 0, found[1] or 0)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_at_once(index: DataFrame, terms: DataFrame, size: CorpusSize, k: int) -> DataFrame:
    """The ``k`` best documents of every task for each item in ``terms``."""
    # At most TERMS_AT_ONCE numbers, unless one item alone has more.
    asked = F.broadcast(terms.select("term").distinct().withColumn("asked", F.lit(True)))
    known = index.join(asked, "term").groupBy("term").agg(F.sum("df").alias("df"), F.max("reached").alias("reached"))
    table = terms.join(known, "term").orderBy("item", "term").toArrow()
    term = table.column("term").to_numpy()
    weight = np.array([size.weight(df) for df in table.column("df").to_pylist()], dtype=np.int64)
    items = table.column("item").to_pylist()
    edges = [i for i in range(len(items)) if not i or items[i] != items[i - 1]] + [len(items)]
    # DEPTH documents of one list reach this score with that term alone.
    reached = weight * table.column("reached").to_numpy() if k <= DEPTH else np.zeros(len(term), dtype=np.int64)
    queries = [(items[a], term[a:b], weight[a:b], int(reached[a:b].max())) for a, b in zip(edges, edges[1:])]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(queries)
        for shard in _shards(batches):
            for i, (_, own, weights, floor) in enumerate(queries):
                if len(best[i][1]) == k:
                    floor = max(floor, int(best[i][1][-1]))
                ids, scores = shard.search(own, weights, floor)
                if len(ids):
                    best[i] = _best(np.concatenate([best[i][0], ids]), np.concatenate([best[i][1], scores]), k)
        for (item, *_), (ids, scores) in zip(queries, best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                                                 names=["item", "doc", "score"])

    rows = index.join(asked, "term", "left").where("asked or term is null").select(index.columns)
    return rows.repartition("shard").sortWithinPartitions("shard").mapInArrow(visit, "item long, doc long, score long")


def search(index_path: str, items: DataFrame, k: int = 10, text: str = "text", key: str = "item_id",
           at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``k`` best documents of an index for each item: ``item``, ``rank`` from 1, ``doc`` and ``score``.

    A term counts once however often an item repeats it, and rows with the
    same ``key`` are one item. Equal scores are ranked by document id. Items
    without a term that the index knows have no rows. Items are searched in
    turns of about ``at_once`` terms.
    """
    spark = items.sparkSession
    index = spark.read.parquet(index_path)
    terms = item_terms(items, text, key)
    turns = max(1, -(-terms.count() // at_once))
    size = indexed_size(index)
    parts = [_search_at_once(index, terms.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn), size, k)
             for turn in range(turns)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = [F.desc("score"), F.asc("doc")]
    # Each task's best are merged in 64 groups for each item before the last ranking.
    group = Window.partitionBy("item", F.pmod(F.xxhash64("doc"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= k)
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
            .where(F.col("rank") <= k).select("item", "rank", "doc", "score"))


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    path = workspace(spark, "lexical-index")
    build_index(spark.read.parquet(f"{root}/documents.parquet"), path)
    found = search(path, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
