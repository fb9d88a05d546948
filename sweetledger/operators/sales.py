"""Sales-log figures: totals, periods, trends, forecasts and goals.

A sale's value is column ``value``; null and NaN are missing and skipped by sums and
means. Every row counts, re-delivered copies included. Totals are exact: values are summed
as whole cents and returned as ``decimal(38,2)`` (see ``sweetledger.functions.money``).
The sale day is the UTC calendar date of ``sold_at``, whatever the session time zone;
``received_at`` does not move a sale to another day.

Date filters compare ``sold_at`` with UTC instants, so they reach the Parquet scan as
pushed filters. Reports that relate periods (previous month, trailing days) fan each
per-period total out to the periods that need it and regroup, so the log is scanned once
and no window ever spans raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructField, StructType

from sweetledger.functions.money import (
    MONEY_TOTAL,
    cents,
    from_cents,
    mean_of_cents,
    money_mean,
    money_sum,
    money_total,
    present,
)
from sweetledger.operators.ordering import last_rows, materialize, with_position

SALES_POSITION = ["received_at", "sale_id"]
_MICROS_PER_DAY = 86_400_000_000


def sale_day(ts: Column | str = "sold_at") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / _MICROS_PER_DAY).cast("int"))


def utc_start_of(day: dt.date) -> dt.datetime:
    """The UTC instant at which ``day`` begins."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def between_days(start: dt.date, end: dt.date, ts: str = "sold_at") -> Column:
    """``start <= sale day <= end`` as a range on the timestamp, so it is pushed down."""
    upper = utc_start_of(end + dt.timedelta(days=1))
    return (F.col(ts) >= F.lit(utc_start_of(start))) & (F.col(ts) < F.lit(upper))


#: Partition column of a sales log stored by sale month ('yyyy-MM'), when present.
SALE_MONTH = "sale_month"


def scope_to_days(sales: DataFrame, start: dt.date, end: dt.date, ts: str = "sold_at") -> DataFrame:
    """The rows whose sale day lies in [start, end], read as little as possible.

    The timestamp range reaches the Parquet scan (row groups outside it are skipped).
    When the log is stored partitioned by ``sale_month`` the month range also prunes
    whole folders; the partition column is then dropped, so rows come back unchanged.
    """
    scoped = sales.filter(between_days(start, end, ts))
    if SALE_MONTH in sales.columns:
        months = F.col(SALE_MONTH).between(start.strftime("%Y-%m"), end.strftime("%Y-%m"))
        scoped = scoped.filter(months).drop(SALE_MONTH)
    return scoped


def sales_in_date_range(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Sales rows whose sale day lies in the closed range [start, end]; rows unchanged."""
    return scope_to_days(sales, start, end)


def _figures(value: str = "value") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sales_count"),
        money_total(value).alias("total_value"),
        money_mean(value).alias("mean_value"),
    ]


def first_numeric_column(df: DataFrame, exclude: tuple[str, ...] = ("_row",)) -> str | None:
    """The first numeric column (booleans are not numbers), skipping ``exclude``."""
    for f in df.schema.fields:
        if f.name not in exclude and isinstance(f.dataType, NumericType):
            return f.name
    return None


def sales_value_column(df: DataFrame, value_col: str | None = None) -> str | None:
    """``value_col`` when given, else the sheet's rule: the first numeric column."""
    return value_col or first_numeric_column(df)


def sales_total(df: DataFrame, value_col: str | None = None) -> DataFrame:
    """Sum of the value column skipping missing cells (0 when none, or no numeric column).

    Column: total (a double, as the page shows it).
    """
    name = sales_value_column(df, value_col)
    if name is None:
        return df.agg(F.lit(0.0).alias("total"))
    return df.agg(F.coalesce(F.sum(present(F.col(f"`{name}`")).cast("double")), F.lit(0.0)).alias("total"))


def sales_mean(df: DataFrame, value_col: str | None = None) -> DataFrame:
    """Mean of the value column skipping missing cells (null when none). Column: mean."""
    name = sales_value_column(df, value_col)
    if name is None:
        return df.agg(F.lit(None).cast("double").alias("mean"))
    return df.agg(F.avg(present(F.col(f"`{name}`")).cast("double")).alias("mean"))


def sales_stats(sales: DataFrame, value: str = "value") -> DataFrame:
    """sales, total_value, mean_value over the whole log; no row for an empty log."""
    return (
        sales.agg(*_figures(value))
        .withColumnRenamed("sales_count", "sales")
        .filter(F.col("sales") > 0)
    )


def sales_by_day(sales: DataFrame, value: str = "value") -> DataFrame:
    """day, sales_count, total_value, mean_value for each day with sales."""
    return sales.groupBy(sale_day().alias("day")).agg(*_figures(value))


def sales_by_week(sales: DataFrame, value: str = "value") -> DataFrame:
    """week_start (Monday), sales_count, total_value, mean_value per week with sales."""
    return sales.groupBy(F.trunc(sale_day(), "week").alias("week_start")).agg(*_figures(value))


def sales_by_month(sales: DataFrame, value: str = "value") -> DataFrame:
    """month (first day), sales_count, total_value, mean_value per month with sales."""
    return sales.groupBy(F.trunc(sale_day(), "month").alias("month")).agg(*_figures(value))


def sales_series(sales: DataFrame, value: str = "value") -> DataFrame:
    """position (1-based place in log order) and value (NaN as null), one row per sale row."""
    slim = sales.select(*SALES_POSITION, present(value).alias("value"))
    return with_position(slim, SALES_POSITION, "position").select("position", "value")


def latest_sales(sales: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` log rows by position, with pos = 1..n in ascending order."""
    return last_rows(sales, SALES_POSITION, n, "pos")


def category_distribution_sales(sales: DataFrame, category: str = "category", value: str = "value") -> DataFrame:
    """Per till category (null its own group): sales_count, total_value, share_pct."""
    per = sales.groupBy(F.col(category).alias("category")).agg(
        F.count(F.lit(1)).alias("sales_count"), money_total(value).alias("total_value")
    )
    # Checkpointed so the total and the rows share one scan of the log; it holds one row
    # per category.
    per = materialize(per)
    total = per.agg(F.sum("total_value").alias("_all"))
    return per.crossJoin(total).select(
        "category",
        "sales_count",
        "total_value",
        F.when(
            F.col("_all") != 0, F.col("total_value").cast("double") / F.col("_all").cast("double") * 100
        ).alias("share_pct"),
    )


PRESETS = ("today", "week", "month", "year")


def period_starts(as_of: dt.date) -> dict[str, dt.date]:
    """First day of each to-date preset at ``as_of``; weeks start on Monday."""
    return {
        "today": as_of,
        "week": as_of - dt.timedelta(days=as_of.weekday()),
        "month": as_of.replace(day=1),
        "year": as_of.replace(month=1, day=1),
    }


def sales_period_to_date(sales: DataFrame, as_of: dt.date, value: str = "value") -> DataFrame:
    """Figures for today, week, month and year to date at ``as_of``, one row per preset.

    One scan restricted to the widest range, one global aggregate with a conditional
    count and sum per preset, then an unpivot into four rows.
    """
    starts = period_starts(as_of)
    widest = min(starts.values())
    day = sale_day()
    scoped = scope_to_days(sales, widest, as_of).withColumn("_day", day)
    aggs = []
    for name in PRESETS:
        inside = F.col("_day") >= F.lit(starts[name])
        aggs += [
            F.count_if(inside).alias(f"{name}_count"),
            F.sum(F.when(inside, cents(value))).alias(f"{name}_sum"),
            F.count(F.when(inside, present(value))).alias(f"{name}_present"),
        ]
    wide = scoped.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("preset"),
                    F.lit(starts[name]).alias("start_day"),
                    F.lit(as_of).alias("end_day"),
                    F.col(f"{name}_count").alias("sales_count"),
                    from_cents(F.coalesce(F.col(f"{name}_sum"), F.lit(0))).alias("total_value"),
                    mean_of_cents(F.col(f"{name}_sum"), F.col(f"{name}_present")).alias("mean_value"),
                )
                for name in PRESETS
            ]
        )
    )
    return wide.select(stacked.alias("p")).select("p.*")


def _with_previous(per_period: DataFrame, period: str, total: str, step) -> DataFrame:
    """Each period's total beside the total of the period before it (null over a gap).

    The per-period frame is read once: every row is sent to its own period and to the
    next one, tagged, and regrouped. This keeps the log to a single scan, where a
    self-join of the aggregate would read it twice.
    """
    spread = per_period.select(
        F.explode(
            F.array(
                F.struct(F.col(period).alias("_p"), F.col(total).alias("_t"), F.lit(True).alias("_own")),
                F.struct(step(F.col(period)).alias("_p"), F.col(total).alias("_t"), F.lit(False).alias("_own")),
            )
        ).alias("s")
    ).select("s.*")
    return spread.groupBy(F.col("_p").alias(period)).agg(
        F.max(F.when(F.col("_own"), F.col("_t"))).alias(total),
        F.max(F.when(~F.col("_own"), F.col("_t"))).alias("_prev"),
        F.max(F.col("_own").cast("int")).alias("_has_own"),
    )


def month_over_month(sales: DataFrame, value: str = "value") -> DataFrame:
    """month, total_value, prev_total (previous calendar month, null over a gap), change_pct."""
    monthly = sales_by_month(sales, value).select("month", "total_value")
    both = _with_previous(monthly, "month", "total_value", lambda m: F.add_months(m, 1))
    return both.filter(F.col("_has_own") == 1).select(
        "month",
        "total_value",
        F.col("_prev").alias("prev_total"),
        _growth(F.col("total_value"), F.col("_prev")).alias("change_pct"),
    )


def sales_trend(sales: DataFrame, days: int = 7, value: str = "value") -> DataFrame:
    """day, total_value and trend = mean daily total over the days with sales in [day-days+1, day].

    Each day's total is sent to the ``days`` days whose window holds it and regrouped:
    a bounded fan-out of the per-day aggregate instead of an unpartitioned window, and a
    single scan of the log.
    """
    daily = sales_by_day(sales, value).select("day", "total_value")
    spread = daily.select(
        F.posexplode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("_k", "_d"),
        F.col("total_value").alias("_t"),
    )
    return (
        spread.groupBy(F.col("_d").alias("day"))
        .agg(
            F.max(F.when(F.col("_k") == 0, F.col("_t"))).alias("total_value"),
            F.count_if(F.col("_k") == 0).alias("_own"),
            (F.sum("_t").cast("double") / F.count(F.lit(1))).alias(f"trend_{days}d"),
        )
        .filter(F.col("_own") > 0)
        .select("day", "total_value", f"trend_{days}d")
    )


#: Months are numbered from January 2000 inside the fit, keeping the numbers small.
_MONTH_ORIGIN = 2000 * 12


def sales_forecast(sales: DataFrame, horizon: int = 3, value: str = "value") -> DataFrame:
    """Least-squares line through monthly totals, extended ``horizon`` months.

    x counts calendar months from the first month with sales; months without sales are
    not points. With one point the slope is 0. Columns: month, x, forecast. The monthly
    totals feed one aggregate (slope, intercept, first and last month), so the log is
    scanned once.
    """
    monthly = sales_by_month(sales, value).select(
        (F.year("month") * 12 + F.month("month") - 1 - _MONTH_ORIGIN).alias("m"),
        F.col("total_value").cast("double").alias("y"),
    )
    fit = monthly.agg(
        F.coalesce(F.regr_slope("y", "m"), F.lit(0.0)).alias("b"),
        F.regr_intercept("y", "m").alias("_a"),
        F.avg("y").alias("_mean_y"),
        F.min("m").alias("_first"),
        F.max("m").alias("_last"),
    )
    # With one point there is no intercept at the origin: the line is the point's value.
    a = F.coalesce(F.col("_a"), F.col("_mean_y") - F.col("b") * F.col("_first"))
    steps = fit.select(
        a.alias("a"), "b", "_first",
        F.explode(F.sequence(F.col("_last") + 1, F.col("_last") + horizon)).alias("m"),
    )
    origin = F.make_date(F.lit(2000), F.lit(1), F.lit(1))
    return steps.select(
        F.add_months(origin, F.col("m")).alias("month"),
        (F.col("m") - F.col("_first")).cast("int").alias("x"),
        (F.col("a") + F.col("b") * F.col("m")).alias("forecast"),
    )


def _growth(total: Column, prev: Column) -> Column:
    return F.when(prev != 0, (total - prev).cast("double") / prev.cast("double") * 100)


def _goal_pct(total: Column, goal: Column) -> Column:
    return F.when(goal.isNotNull() & (goal != 0), total.cast("double") / goal * 100)


def goal_attainment_by_month(sales: DataFrame, goals: DataFrame, value: str = "value") -> DataFrame:
    """Every month with sales or a goal: month, total_sales, growth_pct, goal, goal_pct."""
    monthly = sales_by_month(sales, value).select("month", F.col("total_value").alias("_total"))
    both = _with_previous(monthly, "month", "_total", lambda m: F.add_months(m, 1))
    g = goals.select("month", F.col("goal").cast("double").alias("goal"), F.lit(True).alias("_goal_row"))
    months = both.join(g, "month", "full_outer").filter(
        (F.col("_has_own") == 1) | F.col("_goal_row").isNotNull()
    )
    total = F.coalesce(F.col("_total"), F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL)
    return months.select(
        "month",
        total.alias("total_sales"),
        _growth(total, F.col("_prev")).alias("growth_pct"),
        "goal",
        _goal_pct(total, F.col("goal")).alias("goal_pct"),
    )


def executive_report(sales: DataFrame, goals: DataFrame, month: dt.date, value: str = "value") -> DataFrame:
    """One month's figures: month, total_sales, growth_pct, goal, goal_pct (always one row).

    Only the month and the one before it are scanned.
    """
    month = month.replace(day=1)
    prev_month = (month - dt.timedelta(days=1)).replace(day=1)
    next_month = (month + dt.timedelta(days=32)).replace(day=1)
    scoped = scope_to_days(sales, prev_month, next_month - dt.timedelta(days=1))
    in_month = sale_day() >= F.lit(month)
    totals = scoped.agg(
        from_cents(F.coalesce(F.sum(F.when(in_month, cents(value))), F.lit(0))).alias("total_sales"),
        from_cents(F.sum(F.when(~in_month, cents(value)))).alias("_prev"),
    )
    spark = sales.sparkSession
    one = spark.createDataFrame([(month,)], StructType([StructField("month", DateType())]))
    g = goals.filter(F.col("month") == F.lit(month)).select("month", F.col("goal").cast("double").alias("goal"))
    row = one.crossJoin(totals).join(g, "month", "left")
    return row.select(
        "month",
        "total_sales",
        _growth(F.col("total_sales"), F.col("_prev")).alias("growth_pct"),
        "goal",
        _goal_pct(F.col("total_sales"), F.col("goal")).alias("goal_pct"),
    )


def daily_summary_reconciliation(summary: DataFrame, sales: DataFrame, value: str = "value") -> DataFrame:
    """Hand-kept daily figures beside those computed from the sales log, per day in either."""
    typed = summary.groupBy("day").agg(
        F.count(F.lit(1)).alias("entries"),
        F.max("sales_count").alias("_count"),
        F.max("total_value").alias("_value"),
    )
    computed = sales_by_day(sales, value).select("day", "sales_count", "total_value")
    joined = typed.join(computed, "day", "full_outer")
    one = F.col("entries") == 1
    typed_count = F.when(one, F.col("_count"))
    typed_value = F.when(one, F.col("_value"))
    sales_count = F.coalesce(F.col("sales_count"), F.lit(0).cast("long"))
    total_value = F.coalesce(F.col("total_value"), F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL)
    return joined.select(
        "day",
        F.coalesce(F.col("entries"), F.lit(0).cast("long")).alias("entries"),
        typed_count.alias("typed_count"),
        typed_value.alias("typed_value"),
        sales_count.alias("sales_count"),
        total_value.alias("total_value"),
        (typed_count - sales_count).alias("count_diff"),
        (typed_value - total_value.cast("double")).alias("value_diff"),
    )


def pivot_category_month(sales: DataFrame, category: str = "category", value: str = "value") -> DataFrame:
    """Exact sales total per till category (rows) and month (columns 'yyyy-MM').

    A cell with no sales stays null. The month list is read from the per-cell
    aggregates, so the pivot names its columns without another pass over the log.
    """
    per = sales.groupBy(
        F.col(category).alias("category"),
        F.date_format(F.trunc(sale_day(), "month"), "yyyy-MM").alias("month"),
    ).agg(money_sum(value).alias("total"))
    # One row per (category, month): checkpointed so listing the months and pivoting
    # share a single scan of the log.
    per = materialize(per)
    months = sorted(r["month"] for r in per.select("month").distinct().collect())
    wide = per.groupBy("category").pivot("month", months).agg(F.first("total"))
    return wide.select("category", *[F.col(m).cast(MONEY_TOTAL).alias(m) for m in months])


def sales_by_channel(sales: DataFrame, value: str = "value") -> DataFrame:
    """channel, payment (null its own group), sales_count, total_value, mean_value."""
    return sales.groupBy("channel", "payment").agg(*_figures(value))


def sales_by_weekday_hour(sales: DataFrame, sold: str = "sold_at", value: str = "value") -> DataFrame:
    """weekday (1 Monday to 7 Sunday), hour (0 to 23), sales_count, total_value.

    Both are in UTC, whatever the session's time zone; hours without sales are absent.
    """
    weekday = (F.weekday(sale_day(sold)) + 1).cast("int").alias("weekday")
    hour = F.pmod(F.floor(F.unix_micros(sold) / F.lit(3_600_000_000)), F.lit(24)).cast("int").alias("hour")
    return sales.groupBy(weekday, hour).agg(
        F.count(F.lit(1)).alias("sales_count"), money_total(value).alias("total_value")
    )


def top_products(sales: DataFrame, products: DataFrame, value: str = "value") -> DataFrame:
    """Products ranked by exact sales value (ties by product id): rank, product_id,
    product, category (catalogue), sales_count, total_value.

    Sales are reduced to one row per product before meeting the catalogue, so a best
    seller holding a large share of all rows is collapsed by the partial aggregate and
    the join moves one row per product.
    """
    per = sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales_count"), money_total(value).alias("total_value")
    )
    named = per.join(products.select("product_id", "product", "category"), "product_id", "left")
    ranked = with_position(named, [F.col("total_value").desc(), F.col("product_id").asc()], "rank")
    return ranked.select("rank", "product_id", "product", "category", "sales_count", "total_value")


def category_mismatch(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Till category against catalogue category: till_category, catalogue_category,
    sales_count, for the pairs where the two texts differ (null differs from a value).

    Sales are counted per (product, till category) before the join with the catalogue.
    """
    per = sales.groupBy("product_id", F.col("category").alias("till_category")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cat = products.select("product_id", F.col("category").alias("catalogue_category"))
    joined = per.join(cat, "product_id", "left")
    return (
        joined.filter(~F.col("till_category").eqNullSafe(F.col("catalogue_category")))
        .groupBy("till_category", "catalogue_category")
        .agg(F.sum("n").alias("sales_count"))
    )


def billing_by_month(billing: DataFrame) -> DataFrame:
    """Invoices per UTC calendar month of ``billed_at``: month, invoices, units (sum of
    qty) and revenue (exact sum of present revenue, credit notes included, 0 when none)."""
    return billing.groupBy(F.trunc(sale_day("billed_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("qty").alias("units"),
        money_total("revenue").alias("revenue"),
    )
