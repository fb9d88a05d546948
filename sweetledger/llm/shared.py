"""Tables in the folder that all machines share, a filter of fixed size, and freeing memory."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path under the session's shared checkpoint folder (spark.checkpoint.dir)."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    return f"{folder}/{name}-{uuid4()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cheaper than a checkpoint for wide rows: it is compressed, and later reads take only the
    columns they need.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_file_row(table: DataFrame, name: str) -> DataFrame:
    """Add a column ``name``: a number that no other row has, and that each pass finds again.

    It is made of the row's file and place there, so no numbered copy of the table has to be
    stored. ``table`` has to be read from Parquet files; it may be filtered, but not joined.
    """
    path, file = unused_name(table, "path"), unused_name(table, "file")
    place = table.metadataColumn("_metadata")
    paths = sorted(p for (p,) in table.select(place["file_path"]).distinct().collect())
    files = table.sparkSession.createDataFrame(list(zip(paths, range(len(paths)), strict=True)), f"{path} string, {file} long")
    placed = table.select("*", place["file_path"].alias(path), place["row_index"].alias(name))
    return placed.join(F.broadcast(files), path).withColumn(name, F.shiftleft(file, 40) + F.col(name)).drop(path, file)


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` between underscores, as many as it takes to differ from all columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    name = f"_{name}_"
    while name.lower() in taken:
        name += "_"
    return name


def with_likely(df: DataFrame, key: str, members: DataFrame, name: str = "_likely") -> DataFrame:
    """Add a column ``name``: true where ``key`` is in ``members``, and for a few others.

    No row is shuffled: the members' hashes become a bitmap of at most 8 MB, however many
    there are, which is sent to all tasks. With very many members more of the others count as
    likely, so an exact join has to follow. Null keys are never likely.
    """

    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    spot, bucket, bits = (unused_name(df, x) for x in ("at", "bucket", "bits"))
    at = members.filter(F.col(key).isNotNull()).select(place(F.col(key)).alias("at"))
    bitmap = at.groupBy(F.bitmap_bucket_number("at").alias(bucket)).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias(bits))
    marked = df.withColumn(spot, F.when(F.col(key).isNotNull(), place(F.col(key))))
    bit = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = marked.join(F.broadcast(bitmap), F.bitmap_bucket_number(spot) == F.col(bucket), "left")
    likely = F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))
    return found.withColumn(name, likely).drop(spot, bucket, bits)


def likely_members(df: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """The rows of ``df`` that ``with_likely`` marks."""
    name = unused_name(df, "likely")
    return with_likely(df, key, members, name).filter(F.col(name)).drop(name)


def without(df: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not in ``dropped``; only likely ones are shuffled."""
    name = unused_name(df, "likely")
    marked = with_likely(df, key, dropped, name)
    checked = marked.filter(F.col(name)).join(dropped.select(key).distinct(), key, "left_anti")
    return marked.filter(~F.col(name)).unionByName(checked).drop(name)


def releasing(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work`` for mapInArrow, after which the task's process gives free memory back.

    Spark keeps its Python processes for later tasks. Without this each of them holds on to
    over a hundred MB that only its last task needed, also while stages run that use no Python.
    """

    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        release_memory()

    return run


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)
