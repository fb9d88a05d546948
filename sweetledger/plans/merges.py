"""Upserting workbook exports into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sweetledger.sources.tables import KeyedTable
from sweetledger.sources.workbook import Workbook, output_dir

MERGE_SALES_EXPORT_SQL = "SELECT DISTINCT * FROM daily_sales"
MERGE_PRODUCT_CATALOG_SQL = "SELECT * FROM products"


def merge_export(
    spark: SparkSession, export: DataFrame, key: list[str], target_dir: str, times: int = 1, buckets: int = 16
) -> DataFrame:
    """Upsert ``export`` into the keyed table at ``target_dir`` ``times`` times.

    ``buckets`` sizes the table's hash buckets: a few GB of rows per bucket.
    """
    table = KeyedTable(spark, target_dir, key, buckets=buckets)
    for _ in range(times):
        table.upsert(export)
    return table.read().select(*export.columns)


def merge_sales_export(
    spark: SparkSession, workbook_dir: str, target_dir: str | None = None, buckets: int = 16
) -> DataFrame:
    """Merge the sales log into a table keyed by sale number, twice; re-delivered
    copies land once and the second merge changes nothing."""
    log = Workbook(spark, workbook_dir).table("daily_sales")
    target = target_dir or output_dir(spark, "sales_table")
    return merge_export(spark, log, ["sale_id"], target, times=2, buckets=buckets)


def merge_product_catalog(
    spark: SparkSession, workbook_dir: str, target_dir: str | None = None, buckets: int = 16
) -> DataFrame:
    """Merge the catalogue into a table keyed by product code, twice."""
    products = Workbook(spark, workbook_dir).table("products")
    target = target_dir or output_dir(spark, "product_table")
    return merge_export(spark, products, ["product_id"], target, times=2, buckets=buckets)
