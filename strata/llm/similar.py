"""Exact set-similarity join of documents on their word n-grams.

Documents are sets of hashed n-grams; two are linked when their Jaccard
similarity reaches a threshold, which bounds how many n-grams can differ. The
universe of n-grams is partitioned by hash into more segments than that, so
similar sets agree on a whole segment. Fewer, longer segments do if each is
indexed without one of its parts, or without one of its n-grams, in turn. The
cheapest of these is chosen per band of set sizes.

Sets that agree on a segment, directly or through others, form a candidate
cluster. Common phrases chain unrelated documents, so clusters outgrow the
corpus. Short sketches, which never part similar sets, therefore split them
first. Within what is left every pair is verified exactly, block by block, and
only the links that join components leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from math import exp, lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.words import MULTIPLIER, mix, sequences, words_of
from strata.operators.graph import linked_components
from strata.session import workspace

#: Size bands grow by this factor.
BAND_GROWTH = 1.4
#: Share of their n-grams that unrelated documents with a common passage have in common.
COMMON_SHARE = 0.2
#: What linking two such documents costs, in index entries; a passage may link very many.
CANDIDATE_COST = 120.0
#: Parts of a segment: each n-gram is one.
EVERY = 1 << 30
#: Turns in which the index is made; each needs room for one share of its keys only.
INDEX_TURNS = 3
#: N-grams whose keys are sorted by one task in a turn. A set has about two keys for each.
GRAMS_PER_TASK = 1_000_000
#: Spark's setting to delete the shuffle files of a query when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: N-grams in a block of sets; two blocks at most are compared in one task.
BLOCK_GRAMS = 1_000_000
#: Sketches in a block.
BLOCK_SKETCHES = 20_000


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text, sorted, and where each text's begin.

    Words are split at white space and A-Z read as a-z. A text with fewer
    than ``n`` words is one n-gram; one without words has none.
    """
    words = words_of(texts, fold_case=True)
    grams, first = sequences(words, n)
    short = np.flatnonzero((words.count > 0) & (words.count < n))
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    if len(short):
        whole = [mix(np.uint64(words.count[i]) + sum(
            int(h) * pow(int(MULTIPLIER), j + 1, 1 << 64) for j, h in enumerate(
                words.hash[words.first[i]:words.first[i + 1]])) % (1 << 63))[0] for i in short]
        grams, owner = np.append(grams, np.array(whole, dtype=np.uint64)), np.append(owner, short)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


@lru_cache(maxsize=None)
def band_plan(band: int, percent: int) -> tuple[int, int, int, int, int]:
    """For a band of set sizes: its least and largest size, segments, spare segments, and
    the parts of a segment, one of which is left out of each key.

    Sets with Jaccard similarity J differ in at most ``(1 - J) / (1 + J)`` of
    their summed sizes. That many differences leave one segment equal if there
    are more segments; with half as many, one segment differs in one n-gram at
    most and agrees without the part that holds it. One part stands for keys
    of whole segments, ``EVERY`` for one part per n-gram. Each spare segment
    makes up for one that is empty in both sets; a set with more of those is
    partitioned again. The plan of least expected cost is taken.
    """
    low, high = 1, 1
    for _ in range(band):
        low, high = high + 1, int((high + 1) * BAND_GROWTH)
    differ = (100 - percent) * 2 * high // (100 + percent)
    least = low * percent / 100
    plans = []
    for parts in (1, 3, 4, 5, 6, EVERY):
        needed = differ + 1 if parts == 1 else differ // 2 + 1
        for segments in range(needed, 2 * needed + 7, 1 + needed // 50):
            each, spare = least / segments, segments - needed
            rest = each if parts == 1 else max(each - 1, 0) if parts == EVERY else each * (parts - 1) / parts
            empty = exp(-each / parts)  # chance of an empty part; Poisson
            weak = segments * (exp(-each) if parts == 1 else exp(-each) * (1 + each) if parts == EVERY
                               else empty ** parts + parts * empty ** (parts - 1) * (1 - empty))
            enough = sum(exp(i * log(weak) - weak - lgamma(i + 1)) for i in range(spare + 1)) if segments > 1 else 1.0
            keys = segments + high if parts == EVERY else segments * parts
            chance = exp(-2 * rest * (1 - COMMON_SHARE))
            plans.append((keys / max(enough, 1e-9) + CANDIDATE_COST * keys * chance, segments, spare, parts))
    _, segments, spare, parts = min(plans)
    return low, high, segments, spare, parts


def _bands_of(size: int, percent: int) -> Iterator[int]:
    """The band of a set of ``size``, and the next if a similar larger set can lie there."""
    band = 0
    while band_plan(band, percent)[1] < size:
        band += 1
    yield band
    if size * 100 // percent > band_plan(band, percent)[1]:
        yield band + 1


def segment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of one set: any two sets similar to ``percent`` percent share one at least.

    Nothing left of a segment gives no key, as too many sets agree on that. A
    set with more such segments than its band has to spare is partitioned
    again under another seed; two similar sets that agree on nothing else both
    are, and therefore meet later.
    """
    keys = []
    for band in _bands_of(len(grams), percent):
        _, _, segments, spare, parts = band_plan(band, percent)
        cells = segments if parts == EVERY else segments * parts
        weak, seed = segments, 0
        while weak > spare:
            seed += 1
            salt = mix(np.uint64(band * 1_000_003 + seed))[0]
            mixed = mix(grams ^ salt)
            cell = ((mixed >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)
            sums, counts = np.zeros(cells, dtype=np.uint64), np.bincount(cell, minlength=cells)
            np.add.at(sums, cell, mixed)
            place = mix(np.arange(cells, dtype=np.uint64) + salt)
            if 1 < parts < EVERY:
                sums, counts = sums.reshape(segments, parts), counts.reshape(segments, parts)
                sums = (sums.sum(axis=1, keepdims=True) - sums).ravel()
                counts = counts.sum(axis=1, keepdims=True) - counts
                weak = int((counts.min(axis=1) == 0).sum())
                counts = counts.ravel()
            else:
                weak = int((counts <= (parts == EVERY)).sum())
            keys.append(mix(sums + place)[counts > 0])
            if parts == EVERY:
                keys.append(mix(sums[cell] - mixed + place[cell])[counts[cell] > 1])
    return np.unique(np.concatenate(keys))


def _digests(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit digest per set, whatever the order of its n-grams."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + MULTIPLIER))])
    return mix(running[first[1:]] - running[first[:-1]]).view(np.int64)


def set_sketches(grams: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Per set one bit for each bucket of hashed n-grams: whether it holds an odd number of them.

    Two sets differ in no fewer n-grams than their sketches in bits. A sketch
    has a power of two of bits, one per n-gram at least; its halves combined
    by exclusive or are the set's sketch of half the length.
    """
    size = np.diff(first)
    words = 1 << np.ceil(np.log2(np.maximum(size / 64, 1))).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(words)])
    bucket = mix(grams) & np.repeat(64 * words - 1, size).astype(np.uint64)
    odd = np.bincount(np.repeat(64 * starts[:-1], size) + bucket.astype(np.int64), minlength=64 * starts[-1]) & 1
    bits = np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(bits))


def _described_sets(docs: DataFrame, key: str, text: str, sets_of: Callable) -> DataFrame:
    """Per document: its set's size, digest and sketch."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                grams, first = sets_of(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(first)), pa.array(_digests(grams, first)),
                                                  set_sketches(grams, first)], names=["id", "size", "digest", "sketch"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(describe, f"id {kind}, size long, digest long, sketch array<long>")


def heads_of_keys(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the first set of each, and links of its other sets to that one."""
    order = np.argsort(keys, kind="stable")
    keys, sets = keys[order], sets[order]
    new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    heads = sets[new]
    head = heads[np.cumsum(new) - 1]
    other = sets != head
    return keys[new], heads, np.unique(np.column_stack([sets[other], head[other]]), axis=0)


def _shared_keys(docs: DataFrame, text: str, sets_of: Callable, percent: int, grams: int) -> DataFrame:
    """Links ``a`` and ``b`` that join all sets with a common index key. ``grams`` is the size of all sets together.

    The index takes several times the room of the texts and most of its keys
    occur once, so it is never stored: each of ``INDEX_TURNS`` turns makes and
    sorts the keys of one share of the hash range, and leaves only links. Sets
    of one batch that share a key are linked there and send the key once, so a
    key of very many sets does not load one task.
    """
    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-grams // (INDEX_TURNS * GRAMS_PER_TASK)))

    def index(turn: int) -> Callable:
        def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), 500):
                    elements, first = sets_of(batch.column(0).slice(start, 500))
                    found = [segment_keys(elements[a:b], percent) if b > a else elements[:0] for a, b in zip(first[:-1], first[1:])]
                    sets = np.repeat(_digests(elements, first), [len(keys) for keys in found])
                    keys = np.concatenate(found)
                    now = keys % np.uint64(INDEX_TURNS) == turn
                    keys, sets = keys[now], sets[now]
                    part = (keys // np.uint64(INDEX_TURNS) % np.uint64(parts)).astype(np.int32)
                    order = np.argsort(part, kind="stable")
                    ends = np.searchsorted(part[order], np.arange(parts + 1))
                    rows = [(i, *heads_of_keys(keys[order[a:b]], sets[order[a:b]]))
                            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row[0] for row in rows], pa.int32()),
                         *(pa.array([row[i].tobytes() for row in rows], pa.binary()) for i in (1, 2, 3))],
                        names=["part", "keys", "sets", "links"])
        return make

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets, links = [], [], [np.zeros((0, 2), np.int64)]
        for batch in batches:
            for column, found, kind in ((0, keys, np.uint64), (1, sets, np.int64), (2, links, np.int64)):
                found.append(np.frombuffer(b"".join(batch.column(column).to_pylist()), dtype=kind))
        if keys:
            _, _, between = heads_of_keys(np.concatenate(keys), np.concatenate(sets))
            pairs = np.unique(np.concatenate([between, *(x.reshape(-1, 2) for x in links)]), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    turns = [_written(
        docs.select(text).mapInArrow(index(turn), "part int, keys binary, sets binary, links binary")
        .repartitionById(parts, "part").select("keys", "sets", "links").mapInArrow(link, "a long, b long"), "shared-keys")
        for turn in range(INDEX_TURNS)]
    return reduce(DataFrame.unionByName, turns).distinct()


def _folded(sketch: np.ndarray, words: int) -> np.ndarray:
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def link_sketches(sets: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Link sets of a cluster whose sizes and sketches leave open that they are similar.

    Compares the same sides as ``verify_block``. Each set is linked to the
    first of its component here.
    """
    sets = sets.sort_values(["cluster", "size", "digest"], ignore_index=True)
    digest, size, side = (sets[c].to_numpy() for c in ("digest", "size", "side"))
    sketches = [np.asarray(x, dtype=np.int64) for x in sets["sketch"]]
    component = np.arange(len(sets))
    starts = np.append(np.flatnonzero(~sets["cluster"].duplicated()), len(sets))
    for start, end in zip(starts[:-1], starts[1:]):
        own = component[start:end]
        for one, two in ((0, 0), (1, 2), (2, 1)):
            left = start + np.flatnonzero(side[start:end] == one)
            right = left if one == two else start + np.flatnonzero(side[start:end] == two)
            words, others = 0, None
            for at, i in enumerate(left if len(right) else ()):
                if len(sketches[i]) != words:  # sizes ascend, and lengths with them
                    words = len(sketches[i])
                    base = np.searchsorted(size[right], size[i])
                    top = np.searchsorted(size[right], 64 * words * 100 // percent, side="right")
                    others = np.array([_folded(sketches[j], words) for j in right[base:top]], dtype=np.int64).reshape(-1, words)
                # The smaller set looks for the larger; of equal ones, the earlier or that of side 1.
                low = at + 1 if one == two else np.searchsorted(size[right], size[i], side="left" if one == 1 else "right")
                high = np.searchsorted(size[right], size[i] * 100 // percent, side="right")
                if low >= high:
                    continue
                differ = np.bitwise_count(others[low - base:high - base] ^ sketches[i]).sum(axis=1, dtype=np.int64)
                near = right[low:high][(100 + percent) * differ <= (100 - percent) * (size[i] + size[right[low:high]])]
                joined = np.unique(component[np.append(near, i)])
                if len(joined) > 1:
                    own[np.isin(own, joined)] = joined[0]
    found = component != np.arange(len(sets))
    return pd.DataFrame({"a": digest[found], "b": digest[component[found]]})


def verify_block(sets: pd.DataFrame, sets_of: Callable, percent: int) -> pd.DataFrame:
    """Compare all sets of side 0 with each other, or every set of side 1 with every set of side 2.

    Sets of different clusters are never linked. Returns one row per linked
    set: the first set of its component here, and the documents it is linked to.
    """
    sets = sets.drop_duplicates(["side", "digest", "text"], ignore_index=True)
    elements, first = sets_of(pa.array(sets["text"], pa.string()))
    cluster = mix(sets["cluster"].to_numpy().view(np.uint64))
    # Repeated keys may bring another text than the one that was indexed.
    known = _digests(elements, first) == sets["digest"].to_numpy()
    grams = [elements[a:b] ^ c if k else elements[:0] for a, b, c, k in zip(first[:-1], first[1:], cluster, known)]
    size = np.array([len(g) for g in grams])
    side = sets["side"].to_numpy()
    left = np.flatnonzero(side < 2)
    right = np.flatnonzero(side == 2) if side.any() else left
    if not len(left) or not len(right):
        return pd.DataFrame({name: np.zeros(0, dtype=np.int64) for name in ("a", "b", "links")})
    owner = np.repeat(right, size[right])
    tokens = np.concatenate([grams[i] for i in right])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    copies = sets["copies"].to_numpy()
    component, links = np.arange(len(sets)), np.zeros(len(sets), dtype=np.int64)
    for i in left:
        low, high = np.searchsorted(tokens, grams[i]), np.searchsorted(tokens, grams[i], side="right")
        counts = high - low
        at = np.arange(counts.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        common = np.bincount(owner[at], minlength=len(sets))
        linked = (100 * common >= percent * (size + size[i] - common)) & (common > 0)
        linked[i] = False
        linked = np.flatnonzero(linked)
        if len(linked):
            links[i] += copies[linked].sum()
            if right is not left:
                links[linked] += copies[i]
            joined = np.unique(component[np.append(linked, i)])
            if len(joined) > 1:
                component[np.isin(component, joined)] = joined[0]
    digest = sets["digest"].to_numpy()
    found = links > 0
    return pd.DataFrame({"a": digest[found], "b": digest[component[found]], "links": links[found]})


def similar_sets(docs: DataFrame, sets_of: Callable, percent: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents whose sets are ``percent`` percent similar, exactly.

    ``sets_of`` turns a column of texts into their sets, as ``shingle_sets``
    does. Per row of ``docs``: ``key``, ``size`` of the set, ``component_id``
    (the smallest key reachable by links, its own included) and ``n_links``,
    the documents it is linked to directly. Equal sets are compared once.
    Documents with an empty set or a NULL key are linked with nothing.
    ``percent`` should be 70 or more: below, segments hold too few elements to
    tell sets apart. Elements and sets are compared as 64-bit hashes.
    """
    sets = _written(_described_sets(docs, key, text, sets_of), "shingle-sets")
    distinct = sets.where("size > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("first_id"), F.min("size").alias("size"), F.count(F.lit(1)).alias("copies"),
        F.first("sketch").alias("sketch"))
    grams = sets.agg(F.sum("size")).first()[0] or 0
    clusters = linked_components(_shared_keys(docs, text, sets_of, percent, grams), "a", "b")
    close = _close_sets(clusters.join(distinct, F.col("node") == F.col("digest")), percent)
    clusters = linked_components(close, "a", "b")
    links = _written(_verified_links(docs.select(F.col(key).alias("id"), F.col(text).alias("text")),
                                     clusters.join(distinct.drop("sketch"), F.col("node") == F.col("digest")), sets_of, percent), "links")

    components = linked_components(links, "a", "b")
    linked = (distinct.join(components, F.col("digest") == F.col("node"), "left")
              .join(links.groupBy(F.col("a").alias("digest")).agg(F.sum("links").alias("links")), "digest", "left"))
    smallest = linked.where("component is not null").groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component", "left").select(
        F.col("digest"), F.coalesce("component_id", "first_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    wordless = F.col("size") == 0
    return sets.drop("sketch").join(linked, "digest", "left").select(
        F.col("id").alias(key), "size",
        F.when(wordless, F.col("id")).otherwise(F.coalesce("component_id", "id")).alias("component_id"),
        F.when(wordless, F.lit(0)).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"))


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents by their ``n``-word shingles; see ``similar_sets``, whose ``size`` is ``n_shingles`` here."""
    found = similar_sets(docs, lambda texts: shingle_sets(texts, n), percent, text, key)
    return found.withColumnRenamed("size", "n_shingles")


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document, that of the smallest key, of each component of similar ones.

    Of repeated rows with the same key and text one stays. Other rows pass
    through unchanged, those with a NULL key included.
    """
    found = similar_documents(docs, n, percent, text, key)
    others = _written(found.where(F.col("component_id") != F.col(key)).select(key).distinct(), "similar")
    before = F.lag(F.coalesce(text, F.lit(""))).over(Window.partitionBy(key).orderBy(text))
    repeated = F.coalesce(before == F.coalesce(text, F.lit("")), F.lit(False)) & F.col(key).isNotNull()
    return (docs.join(others.hint("merge"), key, "left_anti").withColumn("_repeated", repeated)
            .where(~F.col("_repeated")).select(*docs.columns))


def _written(df: DataFrame, job: str) -> DataFrame:
    """``df``, written and read back. Its shuffle files are deleted at once, as the index takes more room than the texts."""
    spark, path = df.sparkSession, workspace(df.sparkSession, job)
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.parquet(path)


def _in_blocks(members: DataFrame, weight: Column, bound: int, percent: int) -> DataFrame:
    """Deal the sets of each cluster out to units of work of bounded weight.

    Small clusters share units. A large one is cut into classes of set sizes,
    so wide that similar sets lie in the same or in neighbouring ones, and each
    class into blocks; each pair of blocks that may hold similar sets is one
    unit. ``_paired`` repeats a set for each of its units.
    """
    size_class = F.floor(F.log("size") / log(101 / percent))
    members = members.drop("node").withColumnRenamed("component", "cluster").withColumns({"class": size_class, "weight": weight})
    of_class = members.groupBy("cluster", "class").agg(F.sum("weight").alias("weight"))
    of_cluster = of_class.groupBy("cluster").agg(
        (F.sum("weight") > bound).alias("large"),
        F.map_from_entries(F.collect_list(F.struct("class", F.ceil(F.col("weight") / bound)))).alias("blocks"))
    members = _written(members.join(of_cluster, "cluster"), "clusters")
    bins = 1 + (members.agg(F.sum("weight")).first()[0] or 0) // bound

    # A block is numbered by its class and its place there.
    number = lambda size_class, place: F.shiftleft(size_class, 32) + place
    near = F.filter(F.array(*(F.col("class") + step for step in (-1, 0, 1))), lambda c: F.map_contains_key("blocks", c))
    others = F.flatten(F.transform(near, lambda c: F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks")[c] - 1), lambda place: number(c, place))))
    own = number(F.col("class"), F.pmod(F.xxhash64("digest"), F.col("blocks")[F.col("class")]))
    none = F.lit(0).cast("long")
    return members.withColumns({
        "own": F.when(F.col("large"), own).otherwise(none),
        "others": F.when(F.col("large"), others).otherwise(F.array(none)),
        "unit": F.when(F.col("large"), F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bins)))})


def _paired(members: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each set once for every pair of blocks ``i`` and ``j`` that it is compared in, and its ``side`` there."""
    return members.withColumn("other", F.explode("others")).select(
        *columns, "unit", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"))


def _close_sets(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a`` and ``b`` that join all similar sets of a cluster and few others; see ``link_sketches``."""
    blocks = _in_blocks(members, F.lit(1).cast("long"), BLOCK_SKETCHES, percent)
    return _written(_paired(blocks, "cluster", "digest", "size", "sketch").groupBy("unit", "i", "j").applyInPandas(
        lambda sets: link_sketches(sets, percent), "a long, b long"), "close-sets")


def _verified_links(docs: DataFrame, members: DataFrame, sets_of: Callable, percent: int) -> DataFrame:
    """Compare the sets of each cluster; see ``verify_block`` for the result."""
    blocks = _in_blocks(members, F.col("size"), BLOCK_GRAMS, percent).select(
        "first_id", "digest", "copies", "cluster", "own", "others", "unit")
    # Members grow with the corpus, so they are never broadcast. Texts are
    # shuffled rather than their sets, which take twice the room.
    units = _paired(docs.join(blocks.hint("merge"), F.col("id") == F.col("first_id")), "digest", "copies", "cluster", "text")
    return units.groupBy("unit", "i", "j").applyInPandas(
        lambda sets: verify_block(sets, sets_of, percent), "a long, b long, links long")


def similar_document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), n=4, percent=85)
