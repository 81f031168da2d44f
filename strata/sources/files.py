"""Layer tables on Parquet, CSV exchange files and write layouts.

Writers return the metrics observed while writing, so row counts and NULL
counts for the logs cost no second pass over the data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

log = logging.getLogger("strata")

#: How a NULL field is written to CSV, so that it stays apart from ''.
NULL_TOKEN = "\\N"


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None,
                metrics: dict[str, Column] | None = None) -> dict:
    """Write ``df`` as Parquet and return the observed ``metrics``.

    Never point ``path`` at a table the same plan reads: Spark would delete
    it before reading. Jobs that change a table write a new path instead.
    """
    obs = None
    if metrics:
        obs = Observation(f"write-{abs(hash(path))}")
        df = df.observe(obs, *[c.alias(n) for n, c in metrics.items()])
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return dict(obs.get) if obs is not None else {}


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def null_count_metrics(df: DataFrame) -> dict[str, Column]:
    """Row count and one NULL count per column, for :func:`write_table`."""
    out = {"rows": F.count(F.lit(1))}
    out.update({f"nulls_{c}": F.count_if(F.col(c).isNull()) for c in df.columns})
    return out


def with_row_id(df: DataFrame, name: str = "bronze_layer_id") -> DataFrame:
    """Add a unique, never-NULL bigint id; its values depend on partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())


def with_lineage(df: DataFrame, ingested_at, source_file: str | None = None) -> DataFrame:
    """Stamp freshly read export rows for Bronze.

    Adds ``ingestion_timestamp`` (the given instant), ``source_file`` (the
    base name of the file each row came from, or ``source_file`` when the
    rows did not come from files), ``source_offset`` (the start of the
    file split that held the row, which orders rows of one file by arrival
    together with the id) and a unique ``bronze_layer_id``. Call it on the
    DataFrame a file reader returned, before other steps, so that Spark's
    file metadata is still at hand.
    """
    stamped = {"ingestion_timestamp": F.lit(ingested_at).cast("timestamp")}
    if source_file is None:
        stamped["source_file"] = F.col("_metadata.file_name")
        stamped["source_offset"] = F.col("_metadata.file_block_start")
    else:
        stamped["source_file"] = F.lit(source_file)
        stamped["source_offset"] = F.lit(0).cast("bigint")
    return with_row_id(df.withColumns(stamped))


#: How CSV fields are written and read, here and in ``to_csv`` and ``from_csv``.
CSV_FORMAT = {
    "nullValue": NULL_TOKEN, "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd",
}
CSV_WRITE = {**CSV_FORMAT, "emptyValue": '""'}
CSV_READ = {**CSV_FORMAT, "emptyValue": "", "nanValue": "NaN", "header": "true"}
RAW_RECORD = "raw_record"
#: Records of one CSV file. One task reads a whole file whose fields may hold line breaks.
ROWS_PER_CSV = 250_000


def _with_texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, StringType)})


def escape_null_token(df: DataFrame) -> DataFrame:
    """Put one more backslash before texts that read as the NULL token, or as one already escaped."""
    return _with_texts(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))


def unescape_null_token(df: DataFrame) -> DataFrame:
    return _with_texts(df, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substr(c, F.lit(2))).otherwise(c))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = ROWS_PER_CSV) -> None:
    """Write header CSV that keeps NULL apart from '' and spaces intact.

    NULL is written as the token ``\\N`` and '' as a quoted empty string; a
    text that equals the token gets a second backslash. Fields with
    separators, quotes or line breaks are quoted and escaped. Timestamps keep
    microseconds and their zone offset. No file has more than ``rows_per_file``
    records, however many a task writes.
    """
    (escape_null_token(df).write.mode(mode).options(**CSV_WRITE).option("header", True)
     .option("maxRecordsPerFile", rows_per_file).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """Read header CSV files as ``write_csv`` writes them, with a declared schema or else inferred types.

    The first malformed record stops the load; :func:`read_csv_records` goes
    on. A line break inside a field can only be told from the end of a record
    by reading from the top, so one task reads a whole file. Files without any
    are split over many tasks if ``line_breaks`` is false.
    """
    reader = spark.read.options(**CSV_READ).option("multiLine", line_breaks).option("mode", "FAILFAST")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return unescape_null_token(reader.csv(path))


def read_csv_records(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True) -> DataFrame:
    """Read header CSV files whatever state their records are in.

    Adds ``error`` and ``raw_record``, both NULL for a sound record. A
    malformed one keeps the fields that could be read and its raw text;
    ``error`` is ``extra_field`` if it has too many fields, ``bad_<column>``
    for the first value that does not fit its declared type, else
    ``missing_field``. Select ``raw_record`` with all other columns: Spark
    only checks the fields it is asked for.
    """
    kept = StructType([*schema.fields, StructField(RAW_RECORD, StringType())])
    rows = (spark.read.schema(kept).options(**CSV_READ).option("multiLine", line_breaks)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RAW_RECORD).csv(path))
    fields = StructType([StructField(f"f{i}", StringType()) for i in range(len(schema.fields) + 1)])
    text = F.from_csv(RAW_RECORD, F.lit(fields.simpleString()[7:-1].replace(":", " ")), {**CSV_READ, "multiLine": "true"})
    error = F.when(text[f"f{len(schema.fields)}"].isNotNull(), F.lit("extra_field"))
    for i, f in enumerate(schema.fields):
        error = error.when(text[f"f{i}"].isNotNull() & F.col(f.name).isNull(), F.lit(f"bad_{f.name}"))
    error = F.when(F.col(RAW_RECORD).isNotNull(), error.otherwise(F.lit("missing_field")))
    names = [f.name for f in schema.fields]
    return unescape_null_token(rows.withColumn("error", error)).select(*names, "error", RAW_RECORD)


def land_csv(spark: SparkSession, path: str, schema: StructType, out: str, line_breaks: bool = True) -> tuple[DataFrame, DataFrame]:
    """Load CSV files into a table of sound records and a quarantine of malformed ones, and return both.

    The files are read once: both tables are folders of one partitioned write
    to ``out``. The load fails if a record that was read is in neither.
    """
    records = read_csv_records(spark, path, schema, line_breaks).withColumn("malformed", F.col("error").isNotNull())
    read = write_table(records, out, partition_by=["malformed"], metrics={"rows": F.count(F.lit(1))})["rows"]
    written = read_layer(spark, out, records.schema)
    landed = written.filter(~F.col("malformed")).select(*[f.name for f in schema.fields])
    quarantined = written.filter("malformed").drop("malformed")
    counts = landed.count(), quarantined.count()
    if sum(counts) != read:
        raise AssertionError(f"{read} records read, but {counts[0]} landed and {counts[1]} were quarantined")
    log.info("%s: %s records landed, %s quarantined", path, *counts)
    return landed, quarantined


def append_batch(df: DataFrame, path: str, partition_by: Sequence[str],
                 chunk: Column | None = None) -> None:
    """Append a batch into its own partitions, replacing them if they exist.

    Dynamic partition overwrite rewrites only the partitions the batch
    holds, so replaying a batch adds nothing and other batches stay. It
    moves partitions into place one by one, so the batch that makes the
    table, with nothing to replace, is written without it. Rows
    are first gathered by partition, and by ``chunk`` within one, so each
    task writes whole partitions (or whole chunks of a large one) instead
    of every task writing a small file into every partition.
    """
    df = df.repartition(*partition_by, *([chunk] if chunk is not None else []))
    writer = df.write.partitionBy(*partition_by)
    try:
        df.limit(0).write.partitionBy(*partition_by).parquet(path)  # fails if the table exists
        writer.mode("append").parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_evolving(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read batches whose columns grew over time as one table by name.

    Parquet schema merging unions the columns; rows of older batches get
    NULL in columns they lack.
    """
    return spark.read.option("mergeSchema", True).parquet(*paths)


#: Rows of one file of a clustered table, and the fewest files that let filters skip some.
ROWS_PER_FILE = 1_000_000
FEWEST_FILES = 16


def clustered_write(df: DataFrame, path: str, cols: Sequence[str], rows_per_file: int = ROWS_PER_FILE) -> dict:
    """Rewrite ``df`` so filters on any of ``cols`` skip files.

    Rows are ordered by a Z-order value interleaving the bits of each
    column's rank bucket, then range-partitioned into files. Each file covers
    a narrow box of every column, and Parquet min/max statistics let a filter
    on one column skip most files. ``df`` is read several times and should be
    a written table; its rows are shuffled once.
    """
    from strata.operators.layout import zorder_key
    files = max(FEWEST_FILES, -(-df.count() // rows_per_file))
    out = (zorder_key(df, cols, "_z").repartitionByRange(files, "_z", *cols)
           .sortWithinPartitions("_z", *cols).drop("_z"))
    return write_table(out, path, metrics={"rows": F.count(F.lit(1))})
