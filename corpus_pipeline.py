"""From raw documents to training sequences.

Toxic documents go first, then exact copies, then near-duplicates but for one of each group.
What is left is mixed to the sources' weights and packed into sequences. Each stage's result is
written to the shared folder before the next one reads it, so a stop costs one stage at most.

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sweetledger.llm import exact, mixing, packing, simhash, toxicity
from sweetledger.llm.shared import stored, unused_name, with_file_row


def by_file_row(work: Callable[..., DataFrame], docs: DataFrame, **options) -> DataFrame:
    """``work`` on ``docs`` numbered by their place in the files, so that it stores no copy of the texts."""
    row = unused_name(docs, "row")
    return work(with_file_row(docs, row), row=row, **options).drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return by_file_row(exact.without_copies, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return by_file_row(simhash.without_near_duplicates, docs, shingle=4, most_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return by_file_row(mixing.mixed_rows, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return packing.pack(docs, length=4096, end=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables)
        if i < len(STAGES) - 1:
            docs = stored(docs, name.replace(" ", "-"))
    return docs
