"""Data-quality profiles and type inference for workbook tables.

Each profile is one aggregate over the table (all columns at once, so one scan) followed
by an unpivot into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from sweetledger.functions.numbers import is_plain_integer, is_plain_number, parse_plain_decimal, trimmed
from sweetledger.operators.columns import resolve_columns


def _unpivot(wide: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    structs = [F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def infer_column_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: 'bigint', 'double' or 'string', with cell counts.

    A column is 'bigint' when every non-null cell is a sign and digits, 'double' when
    every non-null cell is a plain number, else 'string'; a column without non-null
    cells is 'string'. Columns: column_name, inferred_type, cells, non_numeric_cells.

    Cells are unpivoted into (column, cell) pairs and counted per column, so the
    aggregate stays three small expressions however wide the table is; the counts are
    joined to the list of columns so an empty table still reports every column.
    """
    names = list(columns) if columns is not None else df.columns
    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"`{n}`").cast("string").alias("v")) for i, n in enumerate(names)])
        ).alias("x")
    ).select("x.*")
    v = F.col("v")
    counts = cells.groupBy("i").agg(
        F.count(v).alias("cells"),
        F.count_if(v.isNotNull() & ~is_plain_number(v)).alias("non_numeric_cells"),
        F.count_if(v.isNotNull() & ~is_plain_integer(v)).alias("_non_integer"),
    )
    # One row per column: bounded by the table's width.
    listed = df.sparkSession.createDataFrame(list(enumerate(names)), "i int, column_name string")
    joined = listed.join(F.broadcast(counts), "i", "left").select(
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("cells", "non_numeric_cells", "_non_integer")],
    )
    kind = (
        F.when(F.col("cells") == 0, "string")
        .when(F.col("_non_integer") == 0, "bigint")
        .when(F.col("non_numeric_cells") == 0, "double")
        .otherwise("string")
    )
    return joined.select("column_name", kind.alias("inferred_type"), "cells", "non_numeric_cells")


def validate_table(
    df: DataFrame,
    required: Sequence[str] = (),
    numeric_text: Sequence[str] = (),
) -> DataFrame:
    """Header check, then per column: nulls, blanks and invalid numbers.

    ``required`` names must exist (ignoring case) or ``MissingColumnError`` is raised
    before any data is read. ``blanks`` counts non-null text cells that are empty after
    trimming (null for non-text columns). ``invalid`` counts, for the ``numeric_text``
    columns, non-blank cells that are not valid ``decimal(18,6)`` numbers (else null).
    """
    resolve_columns(df, required)
    numeric = {n.lower() for n in numeric_text}
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, rows = [], []
    for i, name in enumerate(df.columns):
        c = F.col(f"`{name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"z{i}"))
        is_text = isinstance(types[name], StringType)
        if is_text:
            blank = c.isNotNull() & (trimmed(c) == "")
            aggs.append(F.count_if(blank).alias(f"b{i}"))
            if name.lower() in numeric:
                aggs.append(F.count_if(c.isNotNull() & ~blank & parse_plain_decimal(c).isNull()).alias(f"v{i}"))
        rows.append(
            [
                F.lit(name),
                F.col(f"z{i}"),
                F.col(f"b{i}") if is_text else F.lit(None).cast("long"),
                F.col(f"v{i}") if is_text and name.lower() in numeric else F.lit(None).cast("long"),
            ]
        )
    wide = df.agg(*aggs)
    return _unpivot(wide, rows, ["column_name", "nulls", "blanks", "invalid"])


def validate_recipe_lines(lines: DataFrame) -> DataFrame:
    """Quality profile of the cost table; requires recipe, qty and unit_price."""
    return validate_table(lines, ("recipe", "qty", "unit_price"), ("qty", "unit_price"))


def profile_nulls_nans_negatives(df: DataFrame, signed: Sequence[str] = ()) -> DataFrame:
    """Per column: nulls; NaN cells for floating columns (else null); cells below zero
    for the ``signed`` numeric columns (else null). Columns: column_name, nulls, nans,
    negatives."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs, rows = [], []
    for i, name in enumerate(df.columns):
        c = F.col(f"`{name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"z{i}"))
        floating = isinstance(types[name], (DoubleType, FloatType))
        if floating:
            aggs.append(F.count_if(F.isnan(c)).alias(f"n{i}"))
        neg = name in signed and isinstance(types[name], NumericType)
        if neg:
            below = (c < 0) & ~F.isnan(c) if floating else c < 0
            aggs.append(F.count_if(below).alias(f"g{i}"))
        rows.append(
            [
                F.lit(name),
                F.col(f"z{i}"),
                F.col(f"n{i}") if floating else F.lit(None).cast("long"),
                F.col(f"g{i}") if neg else F.lit(None).cast("long"),
            ]
        )
    wide = df.agg(*aggs)
    return _unpivot(wide, rows, ["column_name", "nulls", "nans", "negatives"])


def validate_daily_sales(sales: DataFrame) -> DataFrame:
    """Quality profile of the sales log: nulls, NaN values, negative qty and value."""
    return profile_nulls_nans_negatives(sales, ("qty", "value"))


def table_preview(df: DataFrame, order: Sequence[str], rows: int = 1, cols: int = 3) -> DataFrame:
    """Top-left sample: the first ``rows`` rows by position, first ``cols`` columns."""
    return df.orderBy(*order).limit(rows).select(*df.columns[:cols])
