"""Sales figures kept current while the sales log streams in.

Late rows (received long after their sale) still update their sale day: the daily state
keeps one row per day for as long as the stream runs and no watermark drops anything.
Its size is the number of distinct days, not the number of sales.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sweetledger.functions.money import cents, from_cents, mean_of_cents, present
from sweetledger.operators.catalog import distinct_with_null
from sweetledger.operators.sales import sale_day
from sweetledger.sources.tables import KeyedTable


def _stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_sales_by_day_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Keep ``sales_by_day`` figures in the keyed table at ``table_dir`` (key: day).

    Every row counts however late it arrives; the state keeps one row per day. A batch takes
    all files that have arrived, or ``files_per_batch`` of them.
    """
    log = _stream(spark, source_dir, schema, files_per_batch)
    agg = log.groupBy(sale_day().alias("day")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum(cents("value")).alias("_sum"),
        F.count(present("value")).alias("_present"),
    )
    table = KeyedTable(spark, table_dir, ["day"], buckets=16)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        days = batch.select(
            "day",
            "sales_count",
            from_cents(F.coalesce(F.col("_sum"), F.lit(0))).alias("total_value"),
            mean_of_cents(F.col("_sum"), F.col("_present")).alias("mean_value"),
        ).persist()
        try:
            table.upsert(days, dedupe=False)
        finally:
            days.unpersist()

    writer = agg.writeStream.outputMode("update").foreachBatch(upsert).option(
        "checkpointLocation", checkpoint_dir
    )
    return _trigger(writer, available_now, interval).start()


def start_dashboard_kpis_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    catalogue: Callable[[], DataFrame],
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Keep the dashboard cards in the table at ``table_dir`` (``read_dashboard_kpis``).

    Sales are a running global aggregate in the state store. ``catalogue`` opens the product
    table; each batch calls it afresh, so files that were added to the catalogue since the
    last one count too.
    """
    log = _stream(spark, source_dir, schema, files_per_batch)
    agg = log.agg(F.count(F.lit(1)).alias("sales"), F.sum(cents("value")).alias("_sum"))
    table = KeyedTable(spark, table_dir, ["dashboard"], buckets=1)

    def publish(batch: DataFrame, batch_id: int) -> None:
        p = catalogue().agg(
            F.count(F.lit(1)).alias("products"), distinct_with_null("category").alias("categories")
        ).filter(F.col("products") > 0)
        row = p.crossJoin(batch).select(
            F.lit("all").alias("dashboard"),
            "products",
            "sales",
            from_cents(F.coalesce(F.col("_sum"), F.lit(0))).alias("sales_value"),
            "categories",
        ).persist()
        try:
            table.upsert(row, dedupe=False)
        finally:
            row.unpersist()

    writer = agg.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint_dir
    )
    return _trigger(writer, available_now, interval).start()


def read_sales_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored daily figures (empty before the first batch)."""
    table = KeyedTable(spark, table_dir, ["day"])
    if not table.exists():
        return spark.createDataFrame(
            [], "day date, sales_count bigint, total_value decimal(38,2), mean_value double"
        )
    return table.read().select("day", "sales_count", "total_value", "mean_value")


def read_dashboard_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored dashboard cards (no row before the first batch)."""
    table = KeyedTable(spark, table_dir, ["dashboard"])
    if not table.exists():
        return spark.createDataFrame([], "products bigint, sales bigint, sales_value decimal(38,2), categories bigint")
    return table.read().drop("dashboard")
