"""Incremental refresh of a stored cost-per-recipe table from batches of new lines.

New cost lines arrive as batches (Parquet datasets, applied in the given order). For each
batch the job aggregates the batch per recipe and folds those figures into the stored
table; only the hash buckets holding the batch's recipes are read and rewritten, and the
other recipes in them keep their rows unchanged.

The table notes each batch in the same step that publishes its figures (see
``sweetledger.sources.tables``). A job that stops leaves the batch applied or not, never in
part, and a later one passes over all that were applied, in whatever order they come.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sweetledger.operators.costing import COST_TOTAL, cost_lines
from sweetledger.sources.tables import KeyedTable

_PARTIAL = DecimalType(37, 12)


def _batch_figures(lines: DataFrame) -> DataFrame:
    c = cost_lines(lines).filter(F.col("recipe").isNotNull())
    invalid = ~(F.col("qty_ok") & F.col("unit_price_ok"))
    return c.groupBy("recipe").agg(
        F.sum("line_cost").cast(_PARTIAL).alias("valid_cost"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(invalid).alias("invalid_lines"),
        F.min("row_no").alias("first_row"),
    )


def _fold(current: DataFrame | None, new: DataFrame) -> DataFrame:
    """Stored figures of the touched buckets after folding in a batch's figures."""
    if current is None:
        return new
    return current.select(*new.columns).unionByName(new).groupBy("recipe").agg(
        F.sum("valid_cost").cast(_PARTIAL).alias("valid_cost"),
        F.sum("line_count").alias("line_count"),
        F.sum("invalid_lines").alias("invalid_lines"),
        F.min("first_row").alias("first_row"),
    )


def apply_batch(table: KeyedTable, lines: DataFrame, source: str, batch: str) -> None:
    """Fold one batch of lines into the stored table, unless it was the source's last one."""
    table.merge(_batch_figures(lines), _fold, source, batch)


def refresh_recipe_cost_table(
    spark: SparkSession, batches: Sequence[str], table_dir: str, batch_names: Sequence[str] | None = None
) -> DataFrame:
    """Apply each pending batch (Parquet paths, in order) to the table at ``table_dir``.

    A batch is known by its name, by default its path; one that was applied before, in this
    call or an earlier one, is passed over. Returns the stored table as
    ``cost_per_recipe_flagged``.
    """
    names = list(batch_names or batches)
    table = KeyedTable(spark, table_dir, ["recipe"])
    applied = table.applied("files", names)
    for path, name in zip(batches, names, strict=True):
        if name not in applied:
            apply_batch(table, spark.read.parquet(path), "files", name)
            applied.add(name)
    return stored_costs(spark, table_dir)


FLAGGED_SCHEMA = "recipe string, total_cost decimal(38,12), line_count bigint, invalid_lines bigint, first_row bigint"


def stored_costs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table in the shape of ``cost_per_recipe_flagged`` (empty before any batch)."""
    table = KeyedTable(spark, table_dir, ["recipe"])
    if not table.exists():
        return spark.createDataFrame([], FLAGGED_SCHEMA)
    return table.read().select(
        "recipe",
        F.when(F.col("invalid_lines") == 0, F.col("valid_cost")).cast(COST_TOTAL).alias("total_cost"),
        "line_count",
        "invalid_lines",
        "first_row",
    )
