"""Exact deduplication as a stream over keyed state that is kept on disk.

Texts are equal when they are identical after lower-casing A-Z. Each document enters a stream
as its text's SHA-256 digest, its identifier and the file that holds it. The stream's state,
kept in RocksDB without expiry, holds for each digest the document that stays and the number
of documents seen; copies are folded together before they are shuffled. Where a digest was hit
more than once, the texts themselves are compared byte by byte. Only DataFrame operations are
used. The state can be read, and the stream can go on, after any machine is lost.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sweetledger.llm.shared import likely_members, shared_folder, stored, unused_name, without
from sweetledger.operators.ordering import materialize

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalized(text: Column) -> Column:
    """The text with A-Z lower-cased and all else as it is; null counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.length(text)  # lower() then changes A-Z only, and is faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def fold_into_state(feed: DataFrame, checkpoint: str) -> None:
    """Fold a stream (digest, doc_id, row, locator) into the state kept under ``checkpoint``.

    Takes everything that has arrived and returns. A later call with the same folder goes on
    from there, reading only what is new.
    """
    kept = feed.groupBy("digest").agg(F.max(F.struct("doc_id", "row", "locator")).alias("keeper"), F.count(F.lit(1)).alias("seen"))
    query = kept.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def state_of(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(digest, keeper, seen) for every text that the stream has met."""
    state = spark.read.format("statestore").load(checkpoint)
    value = state.schema["value"].dataType.names
    return state.select(
        F.col("key.digest"), F.col("value")[value[0]].alias("keeper"), F.col("value")[value[1]].alias("group_size")
    )


def copy_groups(docs: DataFrame, row: str | None = None) -> DataFrame:
    """(doc_id, row, keep_id, group_size, kept, text_sha256) for each row of ``docs``.

    ``docs`` has doc_id and text; ``row`` may name a column with a number for each row. Of
    equal texts the largest doc_id stays. Null texts count as empty. If a doc_id occurs more
    than once with one text, one of its rows stays (the largest ``row``). A null doc_id stays
    only where its group has no other. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    number = F.col(row) if row else F.monotonically_increasing_id()
    texts = docs.select(F.col("doc_id").cast("long"), number.alias("row"), normalized(F.col("text")).alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    path = shared_folder(spark, "digests")
    texts.select(digest.alias("digest"), "doc_id", "row", F.input_file_name().alias("locator")).write.parquet(path)
    feed = spark.read.parquet(path)
    checkpoint = shared_folder(spark, "copies-state")

    session = spark.newSession()  # its settings leave the caller's session as it is
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # A state partition is small; set aside no disk for it beforehand.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    fold_into_state(session.readStream.schema(feed.schema).parquet(path), checkpoint)
    state = state_of(spark, checkpoint)

    hits = state.filter("group_size > 1")
    compared = likely_members(texts.withColumn("digest", digest), "digest", hits)
    differing = materialize(
        compared.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).filter("a != b").select("digest")
    )
    grouped = feed.join(state, "digest")
    if not differing.isEmpty():
        grouped = grouped.join(differing, "digest", "left_anti").unionByName(_by_text(texts.withColumn("digest", digest), differing))
    return grouped.select(
        "doc_id",
        "row",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("keeper.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _by_text(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """The groups of digests that different texts share, told apart by the texts themselves."""
    rows = texts.join(digests, "digest").withColumn("locator", F.lit(""))
    keeper = F.max(F.struct("doc_id", "row", "locator")).alias("keeper")
    return rows.join(rows.groupBy("digest", "text").agg(keeper, F.count(F.lit(1)).alias("group_size")), ["digest", "text"]).drop("text")


def without_copies(docs: DataFrame, row: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns.

    ``row`` may name a column with a lasting number for each row; without it, a numbered copy
    of ``docs`` is stored.
    """
    if row is None:
        row = unused_name(docs, "row")
        return without_copies(stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row).drop(row)
    dropped = copy_groups(docs, row=row).filter("not kept").select(F.col("row").alias(row))
    return without(docs, row, stored(dropped, "dropped"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy that stays for it, and its group's size."""
    return copy_groups(spark.read.parquet(f"{tables}/documents.parquet")).drop("row")
