"""Positions and first-seen order without funnelling rows through one task.

Spark has no row order, so every "first", "last" or "n-th" here comes from explicit
position columns. ``with_position`` numbers rows 1..N in a total order the way a
distributed sort does: range-partition on the order columns, sort inside each partition,
count the rows of each partition, and add each partition's offset. Only the per-partition
counts (one number per partition) reach the driver; no window spans all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_PART = "_pos_part"
_LOCAL = "_pos_local"
_OFFSET = "_pos_offset"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's reliable checkpoint folder and cut its lineage.

    Used where a result is read by more than one action and must be identical each time.
    The folder comes from ``spark.checkpoint.dir``, which a cluster points at shared storage.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        sc.setCheckpointDir(configured)
    return df.checkpoint(eager=True)


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    start: int = 1,
    spread_ties: bool = True,
) -> DataFrame:
    """Add ``name`` = 1-based place of each row in ``order`` (ties in arbitrary order).

    With ``spread_ties`` a hash of the whole row is the last sort key, so a large group of
    rows sharing one order key is split over several range partitions instead of landing
    in one task; rows that tie on ``order`` still get consecutive positions.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if spread_ties:
        cols.append(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    pid = F.spark_partition_id().cast("long")
    ranged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PART, pid)
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(pid, 33))
    )
    ranged = materialize(ranged)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r[_PART]):
        offsets.append((row[_PART], running))
        running += row["n"]
    offset_schema = StructType([StructField(_PART, LongType()), StructField(_OFFSET, LongType())])
    # One row per partition: its size is bounded by the partition count, not the data.
    offset_df = spark.createDataFrame(offsets, offset_schema)
    return (
        ranged.join(F.broadcast(offset_df), _PART)
        .withColumn(name, F.col(_OFFSET) + F.col(_LOCAL) + F.lit(start))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def first_seen(df: DataFrame, key: str, position: str) -> DataFrame:
    """One row per distinct ``key`` (null included) with the smallest ``position``."""
    return df.groupBy(key).agg(F.min(position).alias(position))


def last_rows(df: DataFrame, order: Sequence[str], n: int = 5, name: str = "pos") -> DataFrame:
    """The last ``n`` rows in ``order``, numbered 1..n in ascending order.

    Two passes keep wide tables cheap: a top-``n`` over the order columns alone (only
    those columns are read) finds the n-th key, then the full rows are fetched with a
    filter ``order[0] >= that key``, which reaches the Parquet scan and skips the row
    groups before it. The window only sees the n kept rows.
    """
    desc = [F.col(c).desc() for c in order]
    keys = df.select(*order).orderBy(*desc).limit(n).collect()  # at most n rows
    first = keys[-1][order[0]] if keys else None
    candidates = df.filter(F.col(order[0]) >= F.lit(first)) if first is not None else df
    tail = candidates.orderBy(*desc).limit(n)
    w = Window.orderBy(*[F.col(c) for c in order])
    return tail.withColumn(name, F.row_number().over(w)).select(name, *df.columns)


def first_rows(df: DataFrame, order: Sequence[str], n: int, name: str = "seq") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n (a distributed top-k)."""
    head = df.orderBy(*[F.col(c) for c in order]).limit(n)
    w = Window.orderBy(*[F.col(c) for c in order])
    return head.withColumn(name, F.row_number().over(w))
