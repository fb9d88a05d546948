"""Sales-log jobs over ``daily_sales``, ``daily_summary`` and ``monthly_goals``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sweetledger.functions.text import any_column_matches
from sweetledger.operators import demand, quality, sales
from sweetledger.sources.workbook import Workbook

#: Default parameters of the period jobs.
RANGE_START = dt.date(2024, 3, 1)
RANGE_END = dt.date(2024, 3, 31)
AS_OF = dt.date(2025, 6, 18)
REPORT_MONTH = dt.date(2025, 11, 1)
SALES_SEARCH = "presente|aniversário"

# Exact money sum and mean over present values (DuckDB).
_V = "CAST(CASE WHEN NOT isnan(value) THEN value END AS DECIMAL(18,2))"
_FIGS = (
    f"count(*) AS sales_count, CAST(coalesce(sum({_V}), 0) AS DECIMAL(38,2)) AS total_value, "
    f"CAST(sum({_V}) / count({_V}) AS DOUBLE) AS mean_value"
)
_DAY = "CAST(sold_at AT TIME ZONE 'UTC' AS DATE)"

SALES_STATS_SQL = f"""
SELECT count(*) AS sales, CAST(coalesce(sum({_V}), 0) AS DECIMAL(38,2)) AS total_value,
       CAST(sum({_V}) / count({_V}) AS DOUBLE) AS mean_value
FROM daily_sales HAVING count(*) > 0
"""

SALES_BY_DAY_SQL = f"SELECT {_DAY} AS day, {_FIGS} FROM daily_sales GROUP BY 1"
SALES_BY_WEEK_SQL = f"SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, {_FIGS} FROM daily_sales GROUP BY 1"
SALES_BY_MONTH_SQL = f"SELECT CAST(date_trunc('month', {_DAY}) AS DATE) AS month, {_FIGS} FROM daily_sales GROUP BY 1"

SALES_IN_DATE_RANGE_SQL = f"SELECT * FROM daily_sales WHERE {_DAY} BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"

SALES_PERIOD_TO_DATE_SQL = f"""
WITH p(preset, start_day, end_day) AS (VALUES
  ('today', DATE '2025-06-18', DATE '2025-06-18'), ('week', DATE '2025-06-16', DATE '2025-06-18'),
  ('month', DATE '2025-06-01', DATE '2025-06-18'), ('year', DATE '2025-01-01', DATE '2025-06-18'))
SELECT p.preset, p.start_day, p.end_day, count(s.sale_id) AS sales_count,
       CAST(coalesce(sum(CAST(CASE WHEN NOT isnan(s.value) THEN s.value END AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS total_value,
       CAST(sum(CAST(CASE WHEN NOT isnan(s.value) THEN s.value END AS DECIMAL(18,2)))
            / count(CASE WHEN NOT isnan(s.value) THEN s.value END) AS DOUBLE) AS mean_value
FROM p LEFT JOIN daily_sales s
  ON CAST(s.sold_at AT TIME ZONE 'UTC' AS DATE) BETWEEN p.start_day AND p.end_day
GROUP BY p.preset, p.start_day, p.end_day
"""

MONTH_OVER_MONTH_SQL = f"""
WITH m AS ({SALES_BY_MONTH_SQL})
SELECT m.month, m.total_value, p.total_value AS prev_total,
       CASE WHEN p.total_value <> 0 THEN CAST(m.total_value - p.total_value AS DOUBLE) / CAST(p.total_value AS DOUBLE) * 100 END AS change_pct
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH
"""

SALES_TREND_7D_SQL = f"""
WITH d AS ({SALES_BY_DAY_SQL})
SELECT d.day, d.total_value,
       CAST((SELECT sum(e.total_value) / count(*) FROM d e WHERE e.day BETWEEN d.day - 6 AND d.day) AS DOUBLE) AS trend_7d
FROM d
"""

SALES_FORECAST_SQL = f"""
WITH m AS (SELECT month, CAST(total_value AS DOUBLE) AS y FROM ({SALES_BY_MONTH_SQL})),
pts AS (SELECT datediff('month', (SELECT min(month) FROM m), month) AS x, y FROM m),
fit AS (SELECT coalesce(regr_slope(y, x), 0) AS b, coalesce(regr_intercept(y, x), avg(y)) AS a,
               max(x) AS last_x FROM pts)
SELECT CAST((SELECT min(month) FROM m) + to_months(CAST(s.x AS INTEGER)) AS DATE) AS month,
       CAST(s.x AS INTEGER) AS x, fit.a + fit.b * s.x AS forecast
FROM fit, (SELECT unnest(range(last_x + 1, last_x + 4)) AS x FROM fit) s
"""

GOAL_ATTAINMENT_BY_MONTH_SQL = f"""
WITH m AS ({SALES_BY_MONTH_SQL}),
months AS (SELECT month FROM m UNION SELECT month FROM monthly_goals)
SELECT x.month, CAST(coalesce(m.total_value, 0) AS DECIMAL(38,2)) AS total_sales,
       CASE WHEN p.total_value <> 0 THEN CAST(coalesce(m.total_value, 0) - p.total_value AS DOUBLE) / CAST(p.total_value AS DOUBLE) * 100 END AS growth_pct,
       g.goal,
       CASE WHEN g.goal <> 0 THEN CAST(coalesce(m.total_value, 0) AS DOUBLE) / g.goal * 100 END AS goal_pct
FROM months x LEFT JOIN m ON m.month = x.month
LEFT JOIN m p ON p.month = x.month - INTERVAL 1 MONTH
LEFT JOIN monthly_goals g ON g.month = x.month
"""

EXECUTIVE_REPORT_SQL = f"""
SELECT * FROM ({GOAL_ATTAINMENT_BY_MONTH_SQL}) WHERE month = DATE '2025-11-01'
"""

DAILY_SUMMARY_RECONCILIATION_SQL = f"""
WITH t AS (SELECT day, count(*) AS entries, max(sales_count) AS c, max(total_value) AS v
           FROM daily_summary GROUP BY day),
d AS ({SALES_BY_DAY_SQL})
SELECT coalesce(t.day, d.day) AS day, coalesce(t.entries, 0) AS entries,
       CASE WHEN t.entries = 1 THEN t.c END AS typed_count,
       CASE WHEN t.entries = 1 THEN t.v END AS typed_value,
       coalesce(d.sales_count, 0) AS sales_count,
       CAST(coalesce(d.total_value, 0) AS DECIMAL(38,2)) AS total_value,
       CASE WHEN t.entries = 1 THEN t.c END - coalesce(d.sales_count, 0) AS count_diff,
       CASE WHEN t.entries = 1 THEN t.v END - CAST(coalesce(d.total_value, 0) AS DOUBLE) AS value_diff
FROM t FULL OUTER JOIN d ON t.day = d.day
"""

CATEGORY_DISTRIBUTION_SALES_SQL = f"""
WITH c AS (SELECT category, count(*) AS sales_count,
                  CAST(coalesce(sum({_V}), 0) AS DECIMAL(38,2)) AS total_value
           FROM daily_sales GROUP BY category)
SELECT category, sales_count, total_value,
       CASE WHEN (SELECT sum(total_value) FROM c) <> 0
            THEN CAST(total_value AS DOUBLE) / CAST((SELECT sum(total_value) FROM c) AS DOUBLE) * 100 END AS share_pct
FROM c
"""

SEARCH_SALES_SQL = """
SELECT * FROM daily_sales
WHERE coalesce(regexp_matches(category, 'presente|aniversário'), false)
   OR coalesce(regexp_matches(payment, 'presente|aniversário'), false)
   OR coalesce(regexp_matches(channel, 'presente|aniversário'), false)
   OR coalesce(regexp_matches(note, 'presente|aniversário'), false)
"""

VALIDATE_DAILY_SALES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS nulls, "
    + ("count_if(isnan(value))" if c == "value" else "CAST(NULL AS BIGINT)")
    + " AS nans, "
    + (f"count_if({c} < 0 AND NOT isnan({c}))" if c == "value" else "count_if(qty < 0)" if c == "qty" else "CAST(NULL AS BIGINT)")
    + " AS negatives FROM daily_sales"
    for c in ("sale_id", "sold_at", "received_at", "product_id", "category", "qty", "value", "payment", "channel", "note")
)

LATEST_SALES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY received_at, sale_id) AS INTEGER) AS pos, *
FROM (SELECT * FROM daily_sales ORDER BY received_at DESC, sale_id DESC LIMIT 5)
"""

SALES_SERIES_SQL = """
SELECT row_number() OVER (ORDER BY received_at, sale_id) AS position,
       CASE WHEN NOT isnan(value) THEN value END AS value
FROM daily_sales
"""


SALES_BY_CHANNEL_SQL = f"SELECT channel, payment, {_FIGS} FROM daily_sales GROUP BY channel, payment"

PRODUCT_SALES_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(isodow(sold_at) AS INT) AS weekday, CAST(hour(sold_at) AS INT) AS hour,
       count(*) AS sales_count, CAST(coalesce(sum({_V}), 0) AS DECIMAL(38,2)) AS total_value
FROM daily_sales GROUP BY ALL
"""

TOP_PRODUCTS_SQL = f"""
WITH s AS (SELECT product_id, count(*) AS sales_count,
                  CAST(coalesce(sum({_V}), 0) AS DECIMAL(38,2)) AS total_value
           FROM daily_sales GROUP BY product_id)
SELECT row_number() OVER (ORDER BY s.total_value DESC, s.product_id) AS rank, s.product_id,
       p.product, p.category, s.sales_count, s.total_value
FROM s LEFT JOIN products p ON p.product_id = s.product_id
"""

CATEGORY_MISMATCH_SQL = """
SELECT s.category AS till_category, p.category AS catalogue_category, count(*) AS sales_count
FROM daily_sales s LEFT JOIN products p ON p.product_id = s.product_id
WHERE s.category IS DISTINCT FROM p.category
GROUP BY 1, 2
"""

# Long form of the category-by-month pivot: one row per non-empty cell.
PIVOT_CATEGORY_MONTH_LONG_SQL = f"""
SELECT category, strftime(CAST(date_trunc('month', {_DAY}) AS DATE), '%Y-%m') AS month,
       CAST(sum({_V}) AS DECIMAL(38,2)) AS total
FROM daily_sales GROUP BY 1, 2
"""


BILLING_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', CAST(billed_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       count(*) AS invoices, sum(qty) AS units,
       CAST(coalesce(sum(CAST(CASE WHEN NOT isnan(revenue) THEN revenue END AS DECIMAL(18,2))), 0)
            AS DECIMAL(38,2)) AS revenue
FROM billing GROUP BY 1
"""


def _sales(spark: SparkSession, workbook_dir: str) -> DataFrame:
    return Workbook(spark, workbook_dir).table("daily_sales")


def sales_stats(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Sales page figures: rows, total value, mean value."""
    return sales.sales_stats(_sales(spark, workbook_dir))


def sales_series(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Sale value against log position (the sales chart)."""
    return sales.sales_series(_sales(spark, workbook_dir))


def latest_sales(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """The last five log rows by position, in their original order."""
    return sales.latest_sales(_sales(spark, workbook_dir))


def category_distribution_sales(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Sales count, total and share of total value per till category."""
    return sales.category_distribution_sales(_sales(spark, workbook_dir))


def sales_in_date_range(
    spark: SparkSession, workbook_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    """Sales rows whose sale day lies in [start, end]."""
    log = Workbook(spark, workbook_dir).table("daily_sales", keep_partitions=True)
    return sales.sales_in_date_range(log, start, end)


def sales_period_to_date(spark: SparkSession, workbook_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Today, week, month and year to date at ``as_of``."""
    log = Workbook(spark, workbook_dir).table("daily_sales", keep_partitions=True)
    return sales.sales_period_to_date(log, as_of)


def sales_by_day(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Count, total and mean sale value per day."""
    return sales.sales_by_day(_sales(spark, workbook_dir))


def sales_by_week(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Count, total and mean sale value per Monday-based week."""
    return sales.sales_by_week(_sales(spark, workbook_dir))


def sales_by_month(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Count, total and mean sale value per calendar month."""
    return sales.sales_by_month(_sales(spark, workbook_dir))


def month_over_month(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Monthly totals against the previous calendar month."""
    return sales.month_over_month(_sales(spark, workbook_dir))


def sales_trend_7d(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Trailing seven-day mean of daily totals."""
    return sales.sales_trend(_sales(spark, workbook_dir), 7)


def sales_forecast(spark: SparkSession, workbook_dir: str, horizon: int = 3) -> DataFrame:
    """Straight-line forecast of monthly totals for the next ``horizon`` months."""
    return sales.sales_forecast(_sales(spark, workbook_dir), horizon)


def executive_report(spark: SparkSession, workbook_dir: str, month: dt.date = REPORT_MONTH) -> DataFrame:
    """One month's total, growth and goal attainment."""
    wb = Workbook(spark, workbook_dir)
    log = wb.table("daily_sales", keep_partitions=True)
    return sales.executive_report(log, wb.table("monthly_goals"), month)


def goal_attainment_by_month(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Total, growth and goal attainment for every month."""
    wb = Workbook(spark, workbook_dir)
    return sales.goal_attainment_by_month(wb.table("daily_sales"), wb.table("monthly_goals"))


def daily_summary_reconciliation(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Hand-kept daily summary against figures from the sales log."""
    wb = Workbook(spark, workbook_dir)
    return sales.daily_summary_reconciliation(wb.table("daily_summary"), wb.table("daily_sales"))


def search_sales(spark: SparkSession, workbook_dir: str, pattern: str = SALES_SEARCH) -> DataFrame:
    """Sales rows where any text column matches ``pattern``."""
    log = _sales(spark, workbook_dir)
    return log.filter(any_column_matches(log, pattern, text_only=True))


def validate_daily_sales(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Nulls, NaN values and negative numbers per column of the sales log."""
    return quality.validate_daily_sales(_sales(spark, workbook_dir))


def pivot_category_month(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Sales total per till category and month, months as columns."""
    return sales.pivot_category_month(_sales(spark, workbook_dir))


def sales_by_channel(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Count, total and mean sale value per channel and payment method."""
    return sales.sales_by_channel(_sales(spark, workbook_dir))


def product_sales_by_weekday_hour(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Sales count and value by weekday and hour of sale, for planning staff."""
    return sales.sales_by_weekday_hour(_sales(spark, workbook_dir))


def top_products(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Products ranked by sales value, with catalogue name and category."""
    wb = Workbook(spark, workbook_dir)
    return sales.top_products(wb.table("daily_sales"), wb.table("products"))


def category_mismatch(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Sales whose till category differs from the catalogue's, by category pair."""
    wb = Workbook(spark, workbook_dir)
    return sales.category_mismatch(wb.table("daily_sales"), wb.table("products"))


def billing_by_month(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Invoices, units and exact billed revenue per calendar month."""
    return sales.billing_by_month(Workbook(spark, workbook_dir).table("billing"))


def product_demand_forecast(spark: SparkSession, workbook_dir: str, as_of: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Units of each product that the shop will sell on each day from ``as_of`` to the month's end."""
    return demand.demand_forecast(Workbook(spark, workbook_dir).table("daily_sales"), as_of)
