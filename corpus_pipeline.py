"""From raw documents to training sequences, in five stages.

Every stage takes the documents that the one before it kept, and all but the
last return documents with the same columns. ``run`` writes each stage's
result to the shared folder before the next one starts, so a lost executor
costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.disclosure import sanitise
from strata.llm.packing import byte_tokens, pack_documents
from strata.llm.repeats import cut_repeats
from strata.llm.similar import keep_one_of_each
from strata.llm.toxicity import drop_toxic, fit_severity
from strata.session import workspace


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are toxic by the model learned from the labelled ones."""
    return drop_toxic(docs, fit_severity(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 35 words and more that different documents share."""
    return cut_repeats(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal identifiers and the words that disclose them."""
    return sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents in training sequences of permitted lengths."""
    return pack_documents(docs, byte_tokens())


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root`` and return the packed sequences."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = workspace(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
