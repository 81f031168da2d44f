"""Approximate nearest neighbours by adaptive dimension scans over inverted lists.

Vectors are dealt into lists around k-means centres, and a query scans the
lists nearest to it. Inside a list the randomly rotated vectors are read in
blocks of columns: a partial distance over the first columns estimates the
whole distance, and a candidate is abandoned as soon as a hypothesis test
says it is too far. What remains is scored exactly on the original vectors.

The largest inner product is a nearest-distance problem once every vector gets
one more coordinate that lifts it to the length of the longest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Columns read between two tests, and the test's width in standard deviations.
BLOCK_COLUMNS = 16
TEST_WIDTH = 2.1
#: Vectors, and queries, that meet in one task at most (about).
CHUNK_ROWS = 4096


@dataclass
class VectorIndex:
    longest: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    #: The vectors the index was fitted on.
    sample: np.ndarray
    sample_ids: np.ndarray

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Rotated vectors with the coordinate that makes all of them equally long."""
        rest = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def lists_by_distance(self, points: np.ndarray) -> np.ndarray:
        return np.argsort((self.centres ** 2).sum(axis=1) - 2 * points @ self.centres.T, axis=1, kind="stable")


def _as_query(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return vectors @ rotation[:-1]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows ``id``, ``vector`` that can be compared: no NULL, zero or non-finite vectors."""
    return vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        "id is not null and exists(vector, x -> x <> 0) and "
        "forall(vector, x -> x is not null and abs(x) < double('infinity') and not isnan(x))")


def fit_index(rows: DataFrame, k: int, max_sample: int = 16_000, target_recall: float = 0.97) -> VectorIndex | None:
    """Fit lists on ``max_sample`` rows at most, those with the smallest id hashes.

    The number of lists a query scans is the least that finds
    ``target_recall`` of the neighbours within that sample. Vectors of another
    dimension than most of the sample's take no part. None without any vector.
    """
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(max_sample).toPandas()
    if sample.empty:
        return None
    size = int(sample["vector"].map(len).mode()[0])
    sample = sample[sample["vector"].map(len) == size]
    total, longest = (rows.where(F.size("vector") == size)
                      .agg(F.count(F.lit(1)), F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))"))).first())
    random = np.random.default_rng(0)
    rotation = np.linalg.qr(random.standard_normal((size + 1, size + 1)))[0]
    x = np.stack(sample["vector"])
    index = VectorIndex(longest, rotation, np.zeros((1, size + 1)), 1, x, sample["id"].to_numpy())
    points = index.lifted(x)
    index.centres = points[:int(np.clip(np.sqrt(total) / 4, 1, max(1, len(x) // 50)))].copy()
    for _ in range(10):
        nearest = index.lists_by_distance(points)[:, 0]
        sums = np.zeros_like(index.centres)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(sums))[:, None]
        index.centres = np.where(counts > 0, sums / np.maximum(counts, 1), index.centres)
    tried = np.arange(min(400, len(x)))
    nearness = x[tried] @ x.T
    nearness[tried, tried] = -np.inf
    neighbours = np.argsort(-nearness, axis=1, kind="stable")[:, :min(k, len(x) - 1)]
    place = np.argsort(index.lists_by_distance(_as_query(x[tried], rotation)), axis=1)
    needed = np.take_along_axis(place, index.lists_by_distance(points)[:, 0][neighbours], axis=1)
    index.probes = int(np.quantile(needed, target_recall, method="higher")) + 1 if needed.size else 1
    return index


def scan(points: np.ndarray, query: np.ndarray, limit: float) -> np.ndarray:
    """Indexes of ``points`` not shown to be farther than ``limit`` (squared) from ``query``."""
    alive = np.arange(len(points))
    distance = np.zeros(len(points))
    for start in range(0, len(query), BLOCK_COLUMNS):
        stop = min(start + BLOCK_COLUMNS, len(query))
        distance += ((points[alive, start:stop] - query[start:stop]) ** 2).sum(axis=1)
        slack = (1 + TEST_WIDTH / np.sqrt(stop)) ** 2 if stop < len(query) else 1 + 1e-9
        near = distance * len(query) <= limit * stop * slack
        alive, distance = alive[near], distance[near]
    return alive


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding", **fit: float) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and the exact
    ``score``; ties go to the smaller id. A row is never its own neighbour.
    Vectors that are NULL, zero or not finite are neither found nor searched,
    and an id that is repeated is found once. The best rows of the index's
    sample bound how near a neighbour has to be, and are candidates themselves.
    Large lists are cut into chunks of vectors and of queries, so no list has
    to fit one task. ``fit`` goes to ``fit_index``.
    """
    rows = usable(vectors, key, vector)
    index = fit_index(rows, k, **fit)
    if index is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = index.sample.shape[1]
    squared = index.longest ** 2

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                lists = index.lists_by_distance(index.lifted(np.stack(batch["vector"])))[:, 0]
                yield batch.assign(list=lists)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                x = np.stack(part["vector"])
                known = x @ index.sample.T
                known[part["id"].to_numpy()[:, None] == index.sample_ids] = -np.inf
                best = np.argsort(-known, axis=1, kind="stable")[:, :k]
                floor = np.take_along_axis(known, best[:, -1:], axis=1)[:, 0] if best.shape[1] == k else -np.inf
                seen = [[(int(index.sample_ids[j]), float((index.sample[j] * query).sum())) for j in row if known[i, j] > -np.inf]
                        for i, (row, query) in enumerate(zip(best, x))]
                lists = index.lists_by_distance(_as_query(x, index.rotation))[:, :index.probes]
                yield part.assign(floor=floor, seen=seen, lists=list(lists))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked):
            x, ids = np.stack(found["vector"]), found["id"].to_numpy()
            points, asking = index.lifted(x), np.stack(asked["vector"])
            for query, own, floor, place in zip(asking, asked["id"], asked["floor"], _as_query(asking, index.rotation)):
                limit = (query ** 2).sum() + squared - 2 * floor
                near = scan(points, place, limit * (1 + 1e-9) + 1e-9 * squared)
                near = near[ids[near] != own]
                score = (x[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                out.append(pd.DataFrame({"query_id": own, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    same_size = F.size("vector") == size
    dealt = rows.where(same_size).mapInPandas(deal, "id long, vector array<double>, list int")
    probed = usable(queries, key, vector).where(same_size).mapInPandas(
        probe, "id long, vector array<double>, floor double, seen array<struct<vec_id:long,score:double>>, lists array<int>")
    asked = probed.select("id", "vector", "floor", F.explode("lists").alias("list"))
    seen = probed.select(F.col("id").alias("query_id"), F.inline("seen"))
    # One row per list: as many as the index has centres.
    chunks = lambda side, name: side.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).cast("int").alias(name))
    sizes = F.broadcast(chunks(dealt, "of_vectors").join(chunks(asked, "of_queries"), "list"))
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    dealt = dealt.join(sizes, "list").select("id", "vector", "list", own("of_vectors").alias("v"), every("of_queries").alias("q"))
    asked = asked.join(sizes, "list").select("id", "vector", "floor", "list", own("of_queries").alias("q"), every("of_vectors").alias("v"))
    found = (dealt.groupBy("list", "v", "q").cogroup(asked.groupBy("list", "v", "q"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    found = found.unionByName(seen).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings, by inner product, of every twentieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
