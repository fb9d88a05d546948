"""Recipe-costing jobs over the ``recipe_lines`` and ``billing`` tabs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweetledger.operators import costing, quality
from sweetledger.operators.reports import recipe_cost_report as _report
from sweetledger.sources.table_source import TableSource
from sweetledger.sources.workbook import Workbook, output_dir

# The number grammar and decimal reading shared by the SQL below (DuckDB syntax).
_VALID = r"regexp_full_match(trim({c}), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
_ZERO = r"regexp_full_match(trim({c}), '[+-]?0+(\.0+)?([eE][+-]?[0-9]+)?')"
_NUM = (
    "CASE WHEN " + _VALID + " THEN coalesce(TRY_CAST(trim({c}) AS DECIMAL(18,6)), "
    "CASE WHEN " + _ZERO + " THEN CAST(0 AS DECIMAL(18,6)) END) END"
)
_Q = _NUM.format(c="qty")
_P = _NUM.format(c="unit_price")

COST_LINES_SQL = f"""
SELECT row_no, recipe, qty AS qty_text, unit_price AS unit_price_text,
       {_Q} AS qty, {_P} AS unit_price
FROM recipe_lines
"""

COST_PER_RECIPE_FLAGGED_SQL = f"""
WITH l AS ({COST_LINES_SQL})
SELECT recipe,
       CASE WHEN count_if(qty IS NULL OR unit_price IS NULL) = 0
            THEN CAST(sum(qty * unit_price) AS DECIMAL(38,12)) END AS total_cost,
       count(*) AS line_count,
       count_if(qty IS NULL OR unit_price IS NULL) AS invalid_lines,
       min(row_no) AS first_row
FROM l WHERE recipe IS NOT NULL
GROUP BY recipe
"""

LINE_COSTS_SQL = f"""
WITH l AS ({COST_LINES_SQL})
SELECT row_no, recipe, qty, unit_price, CAST(qty * unit_price AS DECIMAL(37,12)) AS line_cost
FROM l WHERE recipe IS NOT NULL AND qty IS NOT NULL AND unit_price IS NOT NULL
"""

COST_LINE_REJECTS_SQL = f"""
WITH l AS ({COST_LINES_SQL})
SELECT row_no, recipe, qty_text AS qty, unit_price_text AS unit_price,
       CASE WHEN qty IS NULL AND unit_price IS NULL THEN 'both'
            WHEN qty IS NULL THEN 'qty' ELSE 'unit_price' END AS reason
FROM l WHERE recipe IS NOT NULL AND (qty IS NULL OR unit_price IS NULL)
"""

RECIPE_COST_SUMMARY_SQL = f"""
WITH f AS ({COST_PER_RECIPE_FLAGGED_SQL})
SELECT count(*) AS recipes, CAST(sum(total_cost) AS DECIMAL(38,12)) AS grand_total,
       CAST(sum(total_cost) / count(*) AS DOUBLE) AS mean_cost
FROM f WHERE total_cost IS NOT NULL
HAVING count(*) > 0
"""

RANK_RECIPES_SQL = f"""
WITH f AS ({COST_PER_RECIPE_FLAGGED_SQL})
SELECT row_number() OVER (ORDER BY total_cost DESC, first_row ASC) AS rank, recipe, total_cost
FROM f WHERE total_cost IS NOT NULL
"""

RECIPE_COST_REPORT_SQL = f"""
WITH r AS ({RANK_RECIPES_SQL})
SELECT rank, recipe, CAST(total_cost AS DOUBLE) AS cost,
       'R$ ' || translate(format('{{:,.2f}}', CAST(total_cost AS DOUBLE)), ',.', '.,') AS cost_text
FROM r
"""

_BR = (
    "CASE WHEN strpos(regexp_replace(trim({c}), '^R\\$\\s*', ''), ',') > 0 "
    "THEN replace(replace(regexp_replace(trim({c}), '^R\\$\\s*', ''), '.', ''), ',', '.') "
    "ELSE regexp_replace(trim({c}), '^R\\$\\s*', '') END"
)

NORMALIZE_COST_NUMBERS_SQL = f"""
WITH t AS (SELECT row_no, recipe, {_BR.format(c='qty')} AS q, {_BR.format(c='unit_price')} AS p
           FROM recipe_lines)
SELECT row_no, recipe, {_NUM.format(c='q')} AS qty, {_NUM.format(c='p')} AS unit_price FROM t
"""

COST_PER_RECIPE_NORMALIZED_SQL = f"""
WITH n AS ({NORMALIZE_COST_NUMBERS_SQL})
SELECT recipe,
       CAST(sum(CASE WHEN qty IS NOT NULL AND unit_price IS NOT NULL THEN qty * unit_price END)
            AS DECIMAL(38,12)) AS total_cost,
       count_if(qty IS NOT NULL AND unit_price IS NOT NULL) AS lines_used,
       count_if(qty IS NULL OR unit_price IS NULL) AS lines_skipped
FROM n WHERE recipe IS NOT NULL GROUP BY recipe
"""

MARGIN_ANALYSIS_SQL = f"""
WITH f AS ({COST_PER_RECIPE_FLAGGED_SQL}),
b AS (SELECT recipe,
             CAST(coalesce(sum(CAST(CASE WHEN NOT isnan(revenue) THEN revenue END AS DECIMAL(18,2))), 0)
                  AS DECIMAL(38,2)) AS revenue
      FROM billing WHERE recipe IS NOT NULL GROUP BY recipe)
SELECT b.recipe, b.revenue, f.total_cost,
       CAST(b.revenue - f.total_cost AS DECIMAL(38,12)) AS margin,
       CASE WHEN b.revenue <> 0 THEN CAST(b.revenue - f.total_cost AS DOUBLE) / CAST(b.revenue AS DOUBLE) * 100 END
           AS margin_pct
FROM b LEFT JOIN f ON b.recipe = f.recipe
"""

_PLAIN = "regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
_INT = "regexp_full_match(trim({c}), '[+-]?[0-9]+')"

INFER_COLUMN_TYPES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       CASE WHEN count({c}) = 0 THEN 'string'
            WHEN count_if({c} IS NOT NULL AND NOT {_INT.format(c=c)}) = 0 THEN 'bigint'
            WHEN count_if({c} IS NOT NULL AND NOT {_PLAIN.format(c=c)}) = 0 THEN 'double'
            ELSE 'string' END AS inferred_type,
       count({c}) AS cells,
       count_if({c} IS NOT NULL AND NOT {_PLAIN.format(c=c)}) AS non_numeric_cells
FROM recipe_lines"""
    for c in ("recipe", "ingredient", "qty", "unit_price")
)

VALIDATE_RECIPE_LINES_SQL = " UNION ALL ".join(
    [
        "SELECT 'row_no' AS column_name, count_if(row_no IS NULL) AS nulls, "
        "CAST(NULL AS BIGINT) AS blanks, CAST(NULL AS BIGINT) AS invalid FROM recipe_lines"
    ]
    + [
        f"SELECT '{c}', count_if({c} IS NULL), count_if({c} IS NOT NULL AND trim({c}) = ''), "
        + (
            f"count_if({c} IS NOT NULL AND trim({c}) <> '' AND ({_NUM.format(c=c)}) IS NULL)"
            if c in ("qty", "unit_price")
            else "CAST(NULL AS BIGINT)"
        )
        + " FROM recipe_lines"
        for c in ("recipe", "ingredient", "qty", "unit_price")
    ]
)

TABLE_PREVIEW_SQL = "SELECT row_no, recipe, ingredient FROM recipe_lines ORDER BY row_no LIMIT 1"


def _lines(spark: SparkSession, workbook_dir: str) -> DataFrame:
    return Workbook(spark, workbook_dir).table("recipe_lines")


def cost_per_recipe(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Exact cost per recipe; raises ``InvalidNumberError`` on the first invalid cell."""
    return costing.cost_per_recipe(_lines(spark, workbook_dir))


def cost_per_recipe_flagged(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Cost per recipe over the whole table, flagging recipes with invalid cells."""
    return costing.cost_per_recipe_flagged(_lines(spark, workbook_dir))


def recipe_costs_by_source(spark: SparkSession, workbooks: Mapping[str, str | TableSource]) -> DataFrame:
    """``cost_per_recipe_flagged`` of several workbooks, told apart by ``source``, their name here.

    The same job reads them all, whatever their tables are stored in, so that one source can be
    checked against another before a shop moves to it.
    """
    found = [cost_per_recipe_flagged(spark, workbook).select(F.lit(name).alias("source"), "*") for name, workbook in workbooks.items()]
    return reduce(DataFrame.unionByName, found)


def cost_line_rejects(spark: SparkSession, workbook_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the invalid cost lines to a quarantine table and return that table."""
    path = quarantine_dir or output_dir(spark, "cost_line_rejects")
    costing.cost_line_rejects(_lines(spark, workbook_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def line_costs(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Exact cost of each valid ingredient line."""
    return costing.line_costs(_lines(spark, workbook_dir))


def recipe_cost_summary(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Number of costed recipes, grand total and mean cost per recipe."""
    return costing.recipe_cost_summary(cost_per_recipe_flagged(spark, workbook_dir))


def rank_recipes(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Costed recipes, dearest first, ties in first-seen order."""
    return costing.rank_recipes(cost_per_recipe_flagged(spark, workbook_dir))


def recipe_cost_report(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """The ranking with costs as Brazilian currency text."""
    return _report(rank_recipes(spark, workbook_dir))


def normalize_cost_numbers(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Cost lines with Brazilian-style numbers cleaned into decimals."""
    return costing.normalize_cost_numbers(_lines(spark, workbook_dir))


def cost_per_recipe_normalized(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Cost per recipe after number cleaning, skipping unreadable lines."""
    return costing.cost_per_recipe_normalized(_lines(spark, workbook_dir))


def margin_analysis(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Billed revenue less recipe cost, and margin %, per billed recipe."""
    wb = Workbook(spark, workbook_dir)
    return costing.margin_analysis(wb.table("billing"), costing.cost_per_recipe_flagged(wb.table("recipe_lines")))


def infer_column_types(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Whole number, number or text, per text column of the cost table."""
    return quality.infer_column_types(
        _lines(spark, workbook_dir), ["recipe", "ingredient", "qty", "unit_price"]
    )


def validate_recipe_lines(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Header check, then nulls, blanks and invalid numbers per column of the cost table."""
    return quality.validate_recipe_lines(_lines(spark, workbook_dir))


def table_preview(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """First cost line by position, first three columns."""
    return quality.table_preview(_lines(spark, workbook_dir), ["row_no"])
