"""Streaming upsert of customer export files into the current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.columns import ARRIVAL, is_present
from strata.operators.history import latest_per_key
from strata.sources.tables import CUSTOMER_FEED_SCHEMA
from strata.streaming.sources import PATH, export_stream, run
from strata.streaming.tables import latest_version, write_batch

CUSTOMER_COLUMNS = CUSTOMER_FEED_SCHEMA.fieldNames()
TABLE_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMER_FEED_SCHEMA.fields)


class _CustomerMerge:
    """Merge one micro-batch into the customer table by customer_id.

    The newest row in arrival order wins, whichever batch holds it, so a
    replayed or reordered batch gives the same table. Only target rows
    whose key occurs in the batch are compared; the rest are copied. When
    the batch is small, adaptive execution broadcasts its keys and the
    target is scanned without a shuffle.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = latest_per_key(batch.select(*CUSTOMER_COLUMNS), ["customer_id"], ARRIVAL).persist()
        try:
            target = latest_version(spark, self.root, before=batch_id, schema=TABLE_SCHEMA)
            if target is None:
                merged = changes
            else:
                keys = changes.select("customer_id")
                kept = target.join(keys, "customer_id", "left_anti")
                contested = target.join(keys, "customer_id", "left_semi").unionByName(changes)
                merged = kept.unionByName(latest_per_key(contested, ["customer_id"], ARRIVAL))
            write_batch(merged, self.root, batch_id)
        finally:
            changes.unpersist()


def start_customer_upsert(spark: SparkSession, landing: str, root: str, checkpoint: str,
                          files_per_batch: int | None = None,
                          until_caught_up: bool = True) -> StreamingQuery:
    """Merge customer exports, as they arrive, into the current-state table.

    Rows without a customer_id (NULL or empty) are skipped. Each batch
    writes a new version of the table under ``root``; readers take the
    newest with :func:`read_customer_table`.
    """
    rows = export_stream(spark, landing, CUSTOMER_FEED_SCHEMA, files_per_batch).drop(PATH)
    keyed = rows.filter(is_present(rows, "customer_id"))
    writer = keyed.writeStream.outputMode("append").foreachBatch(_CustomerMerge(root))
    return run(writer, checkpoint, until_caught_up)


def read_customer_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the customer table."""
    table = latest_version(spark, root, schema=TABLE_SCHEMA)
    if table is None:
        return spark.createDataFrame([], CUSTOMER_FEED_SCHEMA)
    return table.select(*[F.col(c) for c in CUSTOMER_COLUMNS])
