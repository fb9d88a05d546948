"""Where a workbook's tables come from.

Every job takes a workbook location. That is a folder, ``catalog:<database>``, or any object
with a ``load(spark, name)`` method that turns a table's name into a DataFrame: a warehouse, a
web sheet, a reader of one's own. Subclass ``TableSource`` to write one:

    class Warehouse(TableSource):
        def load(self, spark, name):
            return spark.read.format("jdbc").option("dbtable", name).load()

    costs.cost_per_recipe_flagged(spark, Warehouse())
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sweetledger.sources.csv_files import CSV_WRITE_OPTIONS, DATE_FORMAT, TIMESTAMP_FORMAT

#: The workbook's tables as they are typed once loaded. Files without types of their own are read by these.
TABLE_SCHEMAS: dict[str, str] = {
    "recipe_lines": "row_no long, recipe string, ingredient string, qty string, unit_price string",
    "products": "product_id long, product string, category string, price double, created_at timestamp",
    "raw_materials": "item_id long, item string, unit string, price double, updated_at timestamp",
    "daily_sales": "sale_id long, sold_at timestamp, received_at timestamp, product_id long, category string, qty long,"
    " value double, payment string, channel string, note string",
    "billing": "invoice_id long, recipe string, billed_at timestamp, qty long, revenue double",
    "daily_summary": "day date, sales_count long, total_value double",
    "category_summary": "category string, product_count long, mean_price double",
    "monthly_goals": "month date, goal double",
    "raw_material_exports": "row_no long, exported_at timestamp, item_id long, item string, unit string, price double",
    "product_recipes": "product_id long, recipe string",
    "ingredient_items": "ingredient string, item_id long, yield_qty double",
}

#: Reading tells '' from null by this stand-in for null, which no text holds.
_NULL = "\x00null"
_FORMATS = {"timestampFormat": TIMESTAMP_FORMAT, "dateFormat": DATE_FORMAT}
_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL,
    "emptyValue": "",
    "encoding": "UTF-8",
} | _FORMATS


class TableSource(ABC):
    """Turns a table's name into the table. Whatever ``load`` raises, jobs see a ``DataSourceError``."""

    @abstractmethod
    def load(self, spark: SparkSession, name: str) -> DataFrame: ...


class CatalogTables(TableSource):
    """The tables of a catalog database."""

    def __init__(self, database: str):
        self.database = database

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(f"{self.database}.{name}")


class FolderTables(TableSource):
    """``<folder>/<name>.<fmt>`` for each table, a file or a folder of part files.

    CSV files have a header row, and quotes around texts with commas, quotes or line breaks. An
    empty field is null and a quoted empty one is ''. JSON files have one object on each line.
    CSV and JSON cells get the types in ``schemas``; their columns are found by name, so their
    order is free, and others are left out.
    """

    def __init__(self, folder: str, fmt: str = "parquet", schemas: Mapping[str, str] = TABLE_SCHEMAS):
        self.folder, self.fmt, self.schemas = folder.rstrip("/"), fmt, schemas

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def load(self, spark: SparkSession, name: str) -> DataFrame:
        if self.fmt not in ("csv", "json"):
            return spark.read.format(self.fmt).load(self.path(name))
        schema = StructType.fromDDL(self.schemas[name])
        if self.fmt == "json":
            return spark.read.schema(schema).options(mode="FAILFAST", **_FORMATS).json(self.path(name))
        written = spark.read.options(**{**_CSV, "multiLine": "false"}).csv(self.path(name)).columns
        missing = [c for c in schema.names if c not in written]
        if missing:
            raise ValueError(f"{self.path(name)} has no column {', '.join(missing)}")
        in_order = StructType([schema[c] if c in schema.names else StructType().add(c, "string")[0] for c in written])
        return spark.read.schema(in_order).options(**_CSV).csv(self.path(name)).select(*schema.names)


def write_table(df: DataFrame, folder: str, name: str, fmt: str) -> None:
    """Store a table so that ``FolderTables`` reads the same rows back."""
    options = {**CSV_WRITE_OPTIONS, "emptyValue": '""'} if fmt == "csv" else _FORMATS if fmt == "json" else {}
    df.write.mode("errorifexists").options(**options).format(fmt).save(f"{folder.rstrip('/')}/{name}.{fmt}")
