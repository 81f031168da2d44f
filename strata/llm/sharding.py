"""Shards that all hold the same mixture of sources, by stratified interleaving.

Rows of each source are shuffled by a seeded hash and ranked; a row's
fractional rank says how far through its source it lies. Sorting all rows by
fractional rank interleaves the sources in proportion to their sizes, and
cutting that order into equal runs gives every shard the mixture of the whole.

Ranks are counted without gathering a source: hashes are uniform, so a source
is ranked in thousands of even slices, each numbered on its own and shifted by
the sizes of the slices before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLICE_BITS = 12


def _shifted_rank(rows: DataFrame, groups: list[str], slice_: str, order: list, name: str) -> DataFrame:
    """Add the 1-based rank ``name`` of each row in its group, and the group's size ``{name}_of``."""
    sizes = rows.groupBy(*groups, slice_).agg(F.count(F.lit(1)).alias("_size"))
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    before = whole.orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*(F.col(c).alias(f"_{c}") for c in [*groups, slice_]),
                         F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
                         F.sum("_size").over(whole).alias(f"{name}_of"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*groups, slice_]]
    numbered = rows.withColumn(name, F.row_number().over(Window.partitionBy(*groups, slice_).orderBy(*order)))
    # Without groups there are 2 ** SLICE_BITS rows of sizes at most.
    return (numbered.join(sizes if groups else F.broadcast(sizes), same)
            .withColumn(name, F.col(name) + F.col("_before"))
            .drop("_before", *(f"_{c}" for c in [*groups, slice_])))


def assign_shards(docs: DataFrame, n_shards: int, keep: dict | None = None, source: str = "source",
                  key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Give each row of ``docs`` a ``shard`` below ``n_shards`` and a ``slot`` in it, from 0.

    Shard sizes differ by one row at most, and each source's share of a shard
    is its share of the whole, to within a row or so. ``keep`` names further
    result columns and their expressions. NULL sources form a source of their
    own; repeated rows each get a slot.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(source).alias("_source"),
                       F.xxhash64(F.lit(seed), key).alias("_hash"),
                       *(c.alias(name) for name, c in (keep or {}).items()))
    rows = rows.withColumn("_slice", F.shiftrightunsigned("_hash", 64 - SLICE_BITS))
    rows = _shifted_rank(rows, ["_source"], "_slice", [F.col("_hash"), F.col("_key")], "_rank").drop("_slice")
    rows = (rows.withColumn("_part", F.expr(f"(2 * _rank - 1) * {1 << SLICE_BITS} div (2 * _rank_of)"))
            .withColumn("_fraction", (F.col("_rank") - 0.5) / F.col("_rank_of")))
    order = [F.col(c) for c in ("_fraction", "_source", "_hash", "_key")]
    rows = _shifted_rank(rows, [], "_part", order, "_place")
    return (rows.withColumn("shard", F.expr(f"((_place - 1) * {n_shards} div _place_of)").cast("int"))
            .withColumn("slot", F.expr(f"_place - 1 - (shard * _place_of + {n_shards - 1}) div {n_shards}"))
            .select(F.col("_key").alias(key), *(keep or {}), "shard", "slot"))


def write_shards(docs: DataFrame, path: str, n_shards: int, source: str = "source", key: str = "doc_id",
                 seed: int = 0) -> None:
    """Write the whole rows of ``docs`` under ``path``, one folder per shard, in slot order.

    A shard is written as several files in order, so none has to fit one
    task. Columns of ``docs`` called ``shard`` or ``slot`` are replaced.
    """
    copy = F.row_number().over(Window.partitionBy(key).orderBy("shard", "slot"))
    places = assign_shards(docs, n_shards, source=source, key=key, seed=seed).withColumn("_copy", copy)
    rows = docs.drop("shard", "slot")
    rows = rows.withColumn("_copy", F.row_number().over(Window.partitionBy(key).orderBy(F.xxhash64(source))))
    same = places[key].eqNullSafe(rows[key]) & (places["_copy"] == rows["_copy"])
    (rows.join(places, same).select(*(rows[c] for c in rows.columns if c != "_copy"), "shard", "slot")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of equal row counts and equal source mixture.

    ``size`` is the text's UTF-8 length plus 16 bytes of record overhead, and
    ``text_crc32`` its checksum; a NULL text counts as empty. Row counts are
    what is balanced, so ``grown_shard``, the place in a set with one more
    shard, is NULL.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return assign_shards(docs, 40, {
        "size": F.octet_length(text).cast("long") + 16, "text_crc32": F.crc32(text), "law": F.lit("rows"),
    }).withColumn("grown_shard", F.lit(None).cast("int"))
