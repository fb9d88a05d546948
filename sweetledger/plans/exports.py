"""Exports of whole tabs as CSV, the workbook's table list, and typed CSV import."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sweetledger.sources.csv_files import import_csv, write_csv
from sweetledger.sources.workbook import POSITION, WORKBOOK_TABLES, Workbook, output_dir

#: Declared schema of the sales log, in table order.
SALES_LOG_SCHEMA = StructType(
    [
        StructField("sale_id", LongType()),
        StructField("sold_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("product_id", LongType()),
        StructField("category", StringType()),
        StructField("qty", LongType()),
        StructField("value", DoubleType()),
        StructField("payment", StringType()),
        StructField("channel", StringType()),
        StructField("note", StringType()),
    ]
)

EXPORT_RAW_MATERIALS_SQL = "SELECT * FROM raw_materials"
EXPORT_SALES_SQL = "SELECT * FROM daily_sales"
EXPORT_DAILY_SUMMARY_SQL = "SELECT * FROM daily_summary"
EXPORT_CATEGORY_SUMMARY_SQL = "SELECT * FROM category_summary"

# A CSV file cannot tell '' from null, so text fields come back as null.
READ_SALES_EXPORT_SQL = """
SELECT sale_id, sold_at, received_at, product_id, nullif(category, '') AS category, qty, value,
       nullif(payment, '') AS payment, nullif(channel, '') AS channel, nullif(note, '') AS note
FROM daily_sales
"""

WORKBOOK_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({i} AS INTEGER) AS position, count(*) AS row_count, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}"
    for i, t in enumerate(WORKBOOK_TABLES, start=1)
)


def in_stored_order(table: DataFrame, order: list[str]) -> tuple[DataFrame, list]:
    """``table`` with storage-order columns added, and the sort keys: the tab's position
    columns, then file and row index, so rows that tie on position keep the order in
    which they are stored."""
    try:
        tagged = table.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_index"),
        )
    except AnalysisException:  # not a file source: position columns alone
        tagged = table.select("*", F.lit(None).cast("string").alias("_file"), F.lit(None).cast("long").alias("_index"))
    return tagged, [*order, "_file", "_index"]


def export_table(spark: SparkSession, workbook_dir: str, name: str, csv_dir: str | None = None) -> DataFrame:
    """Write tab ``name`` whole as CSV in position order; return the exported rows."""
    table = Workbook(spark, workbook_dir).table(name)
    tagged, order = in_stored_order(table, POSITION[name])
    ordered = tagged.orderBy(*order).drop("_file", "_index")
    write_csv(ordered, csv_dir or output_dir(spark, f"export_{name}"))
    return table


def export_raw_materials(spark: SparkSession, workbook_dir: str, csv_dir: str | None = None) -> DataFrame:
    """The raw-material tab as CSV, by item id."""
    return export_table(spark, workbook_dir, "raw_materials", csv_dir)


def export_sales(spark: SparkSession, workbook_dir: str, csv_dir: str | None = None) -> DataFrame:
    """The whole sales log as CSV, copies included, in log order."""
    return export_table(spark, workbook_dir, "daily_sales", csv_dir)


def export_daily_summary(spark: SparkSession, workbook_dir: str, csv_dir: str | None = None) -> DataFrame:
    """The hand-kept daily summary as CSV, unchanged, by day."""
    return export_table(spark, workbook_dir, "daily_summary", csv_dir)


def export_category_summary(spark: SparkSession, workbook_dir: str, csv_dir: str | None = None) -> DataFrame:
    """The hand-kept category analysis as CSV, unchanged."""
    return export_table(spark, workbook_dir, "category_summary", csv_dir)


def workbook_catalog(spark: SparkSession, workbook_dir: str, tables=WORKBOOK_TABLES) -> DataFrame:
    """table_name, position, row_count and column_count of each tab that can be read."""
    wb = Workbook(spark, workbook_dir)
    parts = []
    for i, name in enumerate(tables, start=1):
        t = wb.try_table(name)
        if t is None:
            continue
        parts.append(
            t.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(i).cast(IntegerType()).alias("position"),
                "row_count",
                F.lit(len(t.columns)).cast(IntegerType()).alias("column_count"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, position int, row_count bigint, column_count int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_sales_export(spark: SparkSession, csv_dir: str, table_dir: str | None = None) -> DataFrame:
    """Read a sales-log CSV export with the declared schema into a stored table.

    One pass parses the files and stores typed rows and quarantined lines side by side
    (see ``import_csv``). Returns the stored typed rows.
    """
    rows, _ = import_csv(spark, csv_dir, SALES_LOG_SCHEMA, table_dir or output_dir(spark, "sales_log"))
    return rows
