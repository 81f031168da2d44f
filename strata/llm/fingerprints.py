"""Document fingerprints from spot signatures.

A spot signature is a common word, the anchor, with the chain of content words
that follows it. Running prose is full of anchors while navigation, lists and
boilerplate have few, so the set of a page's signatures is a fingerprint of
its actual content that survives changes around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.similar import similar_sets
from strata.llm.words import MULTIPLIER, PUNCTUATION, Words, hash_words, mix, words_of

#: Words that open a signature: the most usual ones in English, German, French and Spanish.
ANCHORS = ["a", "the", "is", "was", "and", "of", "to", "in", "that", "for", "with", "on",
           "der", "die", "das", "ist", "und", "zu", "den", "mit", "von", "ein",
           "le", "la", "les", "est", "et", "de", "des", "en", "que", "pour", "au", "du", "un",
           "el", "los", "es", "y", "por", "para", "con"]
CHAIN_WORDS = 2


def _chains(words: Words, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the anchors followed by a full chain of content words, and their texts' indexes."""
    text = words.text_of_word()
    spots, places = np.flatnonzero(anchor), np.flatnonzero(~anchor)
    next_content = np.searchsorted(places, spots, side="right")
    full = next_content + CHAIN_WORDS <= len(places)
    spots, next_content = spots[full], next_content[full]
    last = places[next_content + CHAIN_WORDS - 1] if len(spots) else spots
    inside = text[last] == text[spots]
    spots, next_content = spots[inside], next_content[inside]
    signature = words.hash[spots]
    for step in range(CHAIN_WORDS):
        signature = signature * MULTIPLIER + words.hash[places[next_content + step]]
    return mix(signature), text[spots]


def spot_signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct signatures, sorted, as 32-bit values, and where each text's begin.

    A text without a single full chain is signed by every run of words
    instead, however short the text is; one without words has no signature.
    """
    words = words_of(texts, PUNCTUATION, fold_case=True)
    found, owner = _chains(words, np.isin(words.hash, hash_words(ANCHORS)))
    bare = np.bincount(owner, minlength=len(texts)) == 0
    text = words.text_of_word()
    start = np.flatnonzero(bare[text]) if len(text) else text
    runs = np.zeros(len(start), dtype=np.uint64)
    for step in range(CHAIN_WORDS + 1):
        at = np.minimum(start + step, len(text) - 1)
        runs = runs * MULTIPLIER + np.where((start + step < len(text)) & (text[at] == text[start]), words.hash[at], np.uint64(0))
    found, owner = np.append(found, mix(runs)) >> np.uint64(32), np.append(owner, text[start])
    keys = np.unique((owner.astype(np.uint64) << np.uint64(32)) | found)
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return keys & np.uint64(0xFFFFFFFF), first


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; 0 without a comparison if their sizes rule out ``least``.

    Two empty fingerprints are alike.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (small + large - common)


def near_duplicates(docs: DataFrame, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Group documents by their fingerprints: partitioned by size, then compared exactly. See ``similar_sets``."""
    return similar_sets(docs, spot_signatures, percent, text, key)


def with_next_document(docs: DataFrame, key: str, text: str, visit, schema: str) -> DataFrame:
    """Call ``visit(keys, texts, next_texts)`` on every document and the one with the next larger key.

    The last document is followed by the first; repeated keys follow each
    other. Documents are dealt to tasks by key range, and the first document
    of a range is also sent to the range before it. ``visit`` gets some rows
    at a time as Arrow arrays and returns a batch with ``schema``.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(order.cast("double").alias("k")).approxQuantile("k", [i / parts for i in range(1, parts)], 0.1 / parts)
    cuts = np.unique(cuts)
    bucket = F.pandas_udf(lambda k: pd.Series(np.searchsorted(cuts, k.to_numpy(), side="right")), "int")
    # One row per range at most.
    heads = [tuple(r) for r in docs.select(order.alias("k")).withColumn("b", bucket(F.col("k").cast("double")))
             .groupBy("b").agg(F.min("k")).orderBy("b").collect()]
    before = {head: heads[i - 1][0] for i, (_, head) in enumerate(heads)}
    lookup = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)) if before else F.lit(None).cast("map<bigint,int>")
    rows = (docs.select(order.alias("k"), F.col(key).alias("key"), F.col(text).alias("text"))
            .withColumn("b", bucket(F.col("k").cast("double"))))
    place = lambda b, guest: F.struct(b.alias("b"), F.lit(guest).alias("guest"))
    rows = rows.withColumn("place", F.explode(F.filter(
        F.array(place(F.col("b"), False), place(lookup[F.col("k")], True)), lambda p: p["b"].isNotNull())))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = pa.Table.from_batches([batch.slice(start, 500)])
                part = (pa.concat_tables([held, part]) if held is not None else part).combine_chunks()
                held = part.slice(len(part) - 1)
                own, following = part.slice(0, len(part) - 1), part.slice(1)
                real = pa.compute.invert(own.column("guest"))
                own, following = own.filter(real), following.filter(real)
                if len(own):
                    yield visit(*(c.combine_chunks() for c in (own.column("key"), own.column("text"), following.column("text"))))

    return (rows.select("place.b", "place.guest", "k", "key", "text").repartition(parts, "b")
            .sortWithinPartitions("b", "guest", "k", "text").select("guest", "key", "text").mapInArrow(walk, schema))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are.

    The edited version has its second half replaced by the start of the next
    document. ``near_edited`` compares a document with its edited version,
    ``near_next`` with the next document. Fingerprints are signatures in hex.
    """
    def compare(keys: pa.Array, texts: pa.Array, next_texts: pa.Array) -> pa.RecordBatch:
        own, following = ([t or "" for t in column.to_pylist()] for column in (texts, next_texts))
        edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(own, following)]
        sets = []
        for column in (pa.array(own, pa.string()), pa.array(edited, pa.string()), pa.array(following, pa.string())):
            found, first = spot_signatures(column)
            sets.append([found[a:b] for a, b in zip(first[:-1], first[1:])])
        printed = lambda one: one.astype(">u4").tobytes().hex()
        return pa.RecordBatch.from_arrays([
            keys, pa.array([len(t) for t in own], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([printed(s) for s in sets[0]]), pa.array([printed(s) for s in sets[1]]),
            pa.array([likeness(a, b) for a, b in zip(sets[0], sets[1])]),
            pa.array([likeness(a, b) for a, b in zip(sets[0], sets[2])])],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next_document(
        spark.read.parquet(f"{root}/documents.parquet"), "doc_id", "text", compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")
