"""The workbook: one table per tab.

Each tab of the shop's workbook is stored as ``<folder>/<name>.parquet`` (a file or a
directory of part files), or comes from a source of the caller's own. ``Workbook.table``
resolves a tab and turns any failure into ``DataSourceError`` so callers can report a missing
tab and carry on.

Row order is never taken from file order: every tab has a stated position (``POSITION``),
a list of columns whose ascending order is the tab's row order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweetledger.errors import DataSourceError
from sweetledger.sources.table_source import CatalogTables, FolderTables, TableSource

#: The workbook's tabs, in the order they are listed.
WORKBOOK_TABLES = (
    "recipe_lines",
    "products",
    "raw_materials",
    "daily_sales",
    "billing",
    "daily_summary",
    "category_summary",
    "monthly_goals",
)

#: Columns whose ascending order is each tab's row order.
POSITION: dict[str, list[str]] = {
    "recipe_lines": ["row_no"],
    "products": ["product_id"],
    "raw_materials": ["item_id"],
    "daily_sales": ["received_at", "sale_id"],
    "billing": ["invoice_id"],
    "daily_summary": ["day"],
    "category_summary": ["category"],
    "monthly_goals": ["month"],
}

#: Optional storage partitioning of large tabs: (partition column, how to derive it).
#: The sales log can be stored by UTC sale month, 'yyyy-MM'.
PARTITIONING: dict[str, tuple[str, str]] = {
    "daily_sales": ("sale_month", "date_format(date_from_unix_date(CAST(floor(unix_micros(sold_at) / 86400000000) AS INT)), 'yyyy-MM')"),
}


def write_partitioned_tab(df: DataFrame, path: str, name: str) -> str:
    """Store tab ``name`` partitioned as in ``PARTITIONING``, rows sorted by position
    inside each file so Parquet statistics make range filters skip row groups.

    Tasks take ranges of partition and position, so a month with a large share of all rows
    is written by several tasks, each to a file of its own.
    """
    column, expression = PARTITIONING[name]
    (
        df.withColumn(column, F.expr(expression))
        .repartitionByRange(column, *POSITION[name])
        .sortWithinPartitions(column, *POSITION[name])
        .write.mode("errorifexists")
        .partitionBy(column)
        .parquet(path)
    )
    return path


#: Setting naming the shared folder where jobs write their results.
OUTPUT_DIR_SETTING = "spark.sweetledger.output.dir"


#: Prefix of a workbook location that names a catalog database instead of a folder.
CATALOG_PREFIX = "catalog:"


class Workbook:
    """The workbook's tabs by name.

    ``location`` is a folder holding ``<name>.<fmt>`` per tab, ``catalog:<database>`` for the
    tables of a catalog database, or a ``TableSource`` that loads them from anywhere else.
    """

    def __init__(self, spark: SparkSession, location: str | TableSource, fmt: str = "parquet"):
        self.spark = spark
        if not isinstance(location, str):
            self.source = location
        elif location.startswith(CATALOG_PREFIX):
            self.source = CatalogTables(location[len(CATALOG_PREFIX) :])
        else:
            self.source = FolderTables(location, fmt)

    def table(self, name: str, keep_partitions: bool = False) -> DataFrame:
        """Load tab ``name``; any failure to resolve it raises ``DataSourceError``.

        A tab stored partitioned (see ``write_partitioned_tab``) has its partition column
        dropped, so every tab reads with its own columns, unless ``keep_partitions``: jobs
        that filter by date keep it to prune folders.
        """
        try:
            df = self.source.load(self.spark, name)
            df.schema  # resolves the table
        except Exception as exc:
            raise DataSourceError(f"cannot read table '{name}': {exc}") from exc
        part = PARTITIONING.get(name)
        if part and not keep_partitions and part[0] in df.columns:
            df = df.drop(part[0])
        return df

    def try_table(self, name: str) -> DataFrame | None:
        """Load tab ``name``, or None when it cannot be resolved."""
        try:
            return self.table(name)
        except DataSourceError:
            return None


def _shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise DataSourceError(
            f"set {OUTPUT_DIR_SETTING} or spark.checkpoint.dir to a shared folder for results"
        )
    return checkpoint.rstrip("/") + "/sweetledger"


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the result ``name``, under the shared output root.

    The root is ``spark.sweetledger.output.dir`` when set, else a folder under
    ``spark.checkpoint.dir``; each call gets its own sub-folder, so runs never overwrite
    each other's files.
    """
    return f"{_shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate data of one run, in the shared root."""
    return f"{_shared_root(spark)}/_scratch/{name}-{uuid.uuid4().hex}"
