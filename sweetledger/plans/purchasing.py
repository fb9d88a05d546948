"""Jobs over purchase prices: what recipes really cost, and how that moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sweetledger.operators import purchasing
from sweetledger.plans.costs import COST_LINES_SQL, COST_PER_RECIPE_FLAGGED_SQL, cost_per_recipe_flagged
from sweetledger.sources.workbook import Workbook

_LINES = f"""
l AS (SELECT c.*, r.ingredient, CAST(c.qty * c.unit_price AS DECIMAL(37,12)) AS line_cost
      FROM ({COST_LINES_SQL}) c JOIN recipe_lines r ON c.row_no = r.row_no WHERE c.recipe IS NOT NULL)"""

RECIPE_COST_VS_PURCHASE_SQL = f"""
WITH {_LINES},
i AS (SELECT i.ingredient, i.yield_qty, m.price FROM ingredient_items i JOIN raw_materials m ON i.item_id = m.item_id
      WHERE i.yield_qty > 0 AND NOT isnan(i.yield_qty) AND NOT isnan(m.price)),
t AS (SELECT recipe, count(price) AS priced_lines, count(*) - count(price) AS unpriced_lines,
             CAST(sum(line_cost) FILTER (price IS NOT NULL) AS DECIMAL(38,12)) AS typed_cost,
             sum(CAST(qty AS DOUBLE) * price / yield_qty) AS purchase_cost
      FROM l LEFT JOIN i ON l.ingredient = i.ingredient
      WHERE qty IS NOT NULL AND unit_price IS NOT NULL GROUP BY recipe)
SELECT *, CASE WHEN typed_cost <> 0
               THEN (purchase_cost - CAST(typed_cost AS DOUBLE)) / CAST(typed_cost AS DOUBLE) * 100 END AS diff_pct
FROM t
"""

RAW_MATERIAL_PRICE_CHANGES_SQL = """
WITH p AS (SELECT row_no, item_id, exported_at, price,
                  lag(price) OVER (PARTITION BY item_id ORDER BY exported_at, row_no) AS prev_price
           FROM raw_material_exports WHERE NOT isnan(price))
SELECT *, CASE WHEN prev_price <> 0 THEN (price - prev_price) / prev_price * 100 END AS change_pct
FROM p WHERE prev_price IS NULL OR price <> prev_price
"""

INGREDIENT_SPEND_BY_MONTH_SQL = f"""
WITH {_LINES},
u AS (SELECT CAST(date_trunc('month', b.billed_at) AS DATE) AS month, l.ingredient, CAST(sum(b.qty * l.qty) AS DECIMAL(38,6)) AS used_qty
      FROM billing b JOIN l ON b.recipe = l.recipe
      WHERE l.qty IS NOT NULL AND (b.revenue IS NULL OR isnan(b.revenue) OR b.revenue >= 0) GROUP BY ALL),
e AS (SELECT * FROM raw_material_exports WHERE NOT isnan(price)),
p AS (SELECT u.month, u.ingredient, arg_max(e.price, (e.exported_at, e.row_no)) AS price
      FROM u JOIN ingredient_items i ON u.ingredient = i.ingredient JOIN e ON e.item_id = i.item_id
      WHERE e.exported_at < u.month + INTERVAL 1 MONTH GROUP BY ALL)
SELECT u.month, u.ingredient, u.used_qty, i.item_id,
       CASE WHEN i.item_id IS NOT NULL AND i.yield_qty > 0 AND NOT isnan(i.yield_qty)
            THEN CAST(u.used_qty AS DOUBLE) / i.yield_qty END AS purchases,
       p.price, purchases * p.price AS spend
FROM u LEFT JOIN ingredient_items i ON u.ingredient = i.ingredient
       LEFT JOIN p ON u.month = p.month AND u.ingredient = p.ingredient
"""

RECIPE_COST_HISTORY_SQL = f"""
WITH {_LINES},
f AS ({COST_PER_RECIPE_FLAGGED_SQL}),
s AS (SELECT DISTINCT exported_at FROM raw_material_exports),
e AS (SELECT * FROM raw_material_exports WHERE NOT isnan(price)),
p AS (SELECT i.ingredient, s.exported_at, arg_max(e.price, (e.exported_at, e.row_no)) / any_value(i.yield_qty) AS unit_cost
      FROM ingredient_items i JOIN e ON e.item_id = i.item_id JOIN s ON e.exported_at <= s.exported_at
      WHERE i.yield_qty > 0 AND NOT isnan(i.yield_qty) GROUP BY ALL),
t AS (SELECT l.recipe, s.exported_at, count(*) AS lines, count(p.unit_cost) AS priced_lines,
             sum(coalesce(CAST(l.qty AS DOUBLE) * p.unit_cost, CAST(l.line_cost AS DOUBLE))) AS cost
      FROM l JOIN f ON l.recipe = f.recipe AND f.total_cost IS NOT NULL CROSS JOIN s
           LEFT JOIN p ON l.ingredient = p.ingredient AND s.exported_at = p.exported_at
      GROUP BY ALL)
SELECT *, CASE WHEN lag(cost) OVER w <> 0 AND lag(priced_lines) OVER w = priced_lines THEN cost / lag(cost) OVER w END AS ratio
FROM t WINDOW w AS (PARTITION BY recipe ORDER BY exported_at)
"""


def recipe_cost_vs_purchase(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Each recipe's typed ingredient cost beside its cost at current purchase prices."""
    wb = Workbook(spark, workbook_dir)
    return purchasing.recipe_cost_vs_purchase(wb.table("recipe_lines"), wb.table("ingredient_items"), wb.table("raw_materials"))


def raw_material_price_changes(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Each purchased item's first known price and every later change of it."""
    return purchasing.price_changes(Workbook(spark, workbook_dir).table("raw_material_exports"))


def ingredient_spend_by_month(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """What the billed recipes took of each ingredient per month, and what buying it cost."""
    wb = Workbook(spark, workbook_dir)
    return purchasing.ingredient_spend_by_month(*map(wb.table, ("billing", "recipe_lines", "ingredient_items", "raw_material_exports")))


def recipe_cost_history(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Each recipe's ingredient cost at the purchase prices of every raw-material export."""
    wb = Workbook(spark, workbook_dir)
    flagged = cost_per_recipe_flagged(spark, workbook_dir)
    return purchasing.recipe_cost_history(wb.table("recipe_lines"), flagged, wb.table("ingredient_items"), wb.table("raw_material_exports"))
