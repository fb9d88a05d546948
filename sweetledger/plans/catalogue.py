"""Catalogue, raw-material and category jobs over ``products`` and friends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sweetledger.functions.text import any_column_matches
from sweetledger.operators import catalog
from sweetledger.operators.ordering import last_rows
from sweetledger.sources.csv_files import write_csv
from sweetledger.sources.workbook import Workbook, output_dir

#: Categories chosen in the product filter by default (composed accents).
DEFAULT_SELECTION = ("Trufas", "Bolos", "Pães")
#: Default catalogue search.
PRODUCT_SEARCH = "Maracujá|Pistache"

CATEGORY_COUNTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, category ASC) AS rank, category, count(*) AS product_count
FROM products WHERE category IS NOT NULL GROUP BY category
"""

CATEGORIES_IN_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY min(product_id)) AS seq, category, min(product_id) AS first_product_id
FROM products GROUP BY category
"""

FIRST_CATEGORIES_SQL = f"SELECT * FROM ({CATEGORIES_IN_ORDER_SQL}) WHERE seq <= 5"

DEFAULT_CATEGORY_VIEW_SQL = f"""
SELECT p.* FROM products p
WHERE EXISTS (SELECT 1 FROM ({FIRST_CATEGORIES_SQL}) f WHERE f.category IS NOT DISTINCT FROM p.category)
"""

FILTER_CATEGORIES_SQL = "SELECT * FROM products WHERE category IN ('Trufas', 'Bolos', 'Pães')"

LATEST_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS pos, *
FROM (SELECT * FROM products ORDER BY product_id DESC LIMIT 5)
"""

PRODUCT_STATS_SQL = """
SELECT count(*) AS products, count(DISTINCT category) AS categories,
       avg(CASE WHEN NOT isnan(price) THEN price END) AS mean_price
FROM products HAVING count(*) > 0
"""

RAW_MATERIAL_STATS_SQL = """
SELECT count(*) AS items, count(DISTINCT unit) AS units,
       avg(CASE WHEN NOT isnan(price) THEN price END) AS mean_price
FROM raw_materials HAVING count(*) > 0
"""

CATEGORY_DISTRIBUTION_PRODUCTS_SQL = """
SELECT category, count(*) AS product_count,
       avg(CASE WHEN NOT isnan(price) THEN price END) AS mean_price,
       count(*) / (SELECT count(*) FROM products) * 100 AS share_pct
FROM products GROUP BY category
"""

CATEGORY_SUMMARY_RECONCILIATION_SQL = f"""
WITH c AS ({CATEGORY_DISTRIBUTION_PRODUCTS_SQL})
SELECT coalesce(s.category, c.category) AS category, s.product_count AS typed_count,
       s.mean_price AS typed_mean, coalesce(c.product_count, 0) AS product_count, c.mean_price,
       s.product_count - coalesce(c.product_count, 0) AS count_diff
FROM (SELECT * FROM category_summary WHERE category IS NOT NULL) s
FULL OUTER JOIN (SELECT * FROM c WHERE category IS NOT NULL) c ON s.category = c.category
"""

SEARCH_PRODUCTS_SQL = """
SELECT * FROM products
WHERE coalesce(regexp_matches(CAST(product_id AS VARCHAR), 'Maracujá|Pistache'), false)
   OR coalesce(regexp_matches(product, 'Maracujá|Pistache'), false)
   OR coalesce(regexp_matches(category, 'Maracujá|Pistache'), false)
"""

RAW_MATERIAL_UNITS_SQL = """
SELECT unit, count(*) AS items, avg(CASE WHEN NOT isnan(price) THEN price END) AS mean_price
FROM raw_materials GROUP BY unit
"""

APPROX_DISTINCT_COUNTS_SQL = """
SELECT CAST((SELECT count(DISTINCT recipe) FROM recipe_lines) AS DOUBLE) AS recipes,
       CAST((SELECT count(DISTINCT product_id) FROM daily_sales) AS DOUBLE) AS products_sold,
       CAST((SELECT count(DISTINCT category) FROM products) AS DOUBLE) AS categories
"""


def _products(spark: SparkSession, workbook_dir: str) -> DataFrame:
    return Workbook(spark, workbook_dir).table("products")


def category_counts(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Products per category, most frequent first (the dashboard chart)."""
    return catalog.category_counts(_products(spark, workbook_dir))


def categories_in_order(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Distinct categories in order of first appearance, null included."""
    return catalog.categories_in_order(_products(spark, workbook_dir))


def first_categories(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """The first five categories seen: the filter's default choice."""
    return catalog.first_categories(_products(spark, workbook_dir))


def default_category_view(spark: SparkSession, workbook_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Product rows in the first five categories seen, also written as CSV."""
    rows = catalog.default_category_view(_products(spark, workbook_dir))
    write_csv(rows, csv_dir or output_dir(spark, "default_category_view"), ["product_id"])
    return rows


def filter_categories(
    spark: SparkSession,
    workbook_dir: str,
    selected: Sequence[str | None] = DEFAULT_SELECTION,
    csv_dir: str | None = None,
) -> DataFrame:
    """Product rows in the selected categories (exact text), also written as CSV."""
    rows = catalog.filter_categories(_products(spark, workbook_dir), list(selected))
    write_csv(rows, csv_dir or output_dir(spark, "filter_categories"), ["product_id"])
    return rows


def latest_products(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """The last five catalogue rows by position, in their original order."""
    return last_rows(_products(spark, workbook_dir), ["product_id"], 5, "pos")


def product_stats(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Product page figures before any filter."""
    return catalog.product_stats(_products(spark, workbook_dir))


def raw_material_stats(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Raw-material page figures."""
    return catalog.raw_material_stats(Workbook(spark, workbook_dir).table("raw_materials"))


def raw_material_units(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Raw materials per unit as typed: item count and mean purchase price."""
    return catalog.raw_material_units(Workbook(spark, workbook_dir).table("raw_materials"))


def category_distribution_products(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Product count, mean price and share of products per category."""
    return catalog.category_distribution_products(_products(spark, workbook_dir))


def category_summary_reconciliation(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Hand-kept category analysis against the catalogue."""
    wb = Workbook(spark, workbook_dir)
    return catalog.category_summary_reconciliation(wb.table("category_summary"), wb.table("products"))


def search_products(spark: SparkSession, workbook_dir: str, pattern: str = PRODUCT_SEARCH) -> DataFrame:
    """Catalogue rows where any column's text matches ``pattern``."""
    products = _products(spark, workbook_dir)
    return products.filter(any_column_matches(products, pattern))


def approx_distinct_counts(spark: SparkSession, workbook_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct recipes, products sold and categories.

    The three columns are tagged and unioned into one aggregation, so all three sketches
    are built in one stage: partial sketches per task, merged after a shuffle of one row
    per tag and task. Memory is constant per sketch whatever the data size; with a 1%
    relative standard error the estimates stay well inside 5% of the exact counts.
    """
    wb = Workbook(spark, workbook_dir)
    values = (
        wb.table("recipe_lines").select(F.lit(0).alias("t"), F.col("recipe").alias("v"))
        .unionByName(wb.table("daily_sales").select(F.lit(1).alias("t"), F.col("product_id").cast("string").alias("v")))
        .unionByName(wb.table("products").select(F.lit(2).alias("t"), F.col("category").alias("v")))
    )
    sketches = values.groupBy("t").agg(F.approx_count_distinct("v", rsd).alias("n"))
    names = ("recipes", "products_sold", "categories")
    return sketches.agg(
        *[F.coalesce(F.max(F.when(F.col("t") == i, F.col("n"))), F.lit(0)).cast("double").alias(n)
          for i, n in enumerate(names)]
    )
