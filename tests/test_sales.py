"""Sales figures: value column rules, periods, trends and forecasts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sweetledger.operators import sales

SALES = "sale_id long, sold_at timestamp, received_at timestamp, value double"
UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


@pytest.fixture()
def log(spark):
    rows = [
        (1, ts(2024, 3, 1, 0, 0), ts(2024, 3, 1, 0, 5), 10.5),
        (2, ts(2024, 3, 1, 23, 59, 59), ts(2024, 4, 20), 20.0),  # late row keeps its sale day
        (3, ts(2024, 3, 31, 23, 0), ts(2024, 3, 31, 23, 1), float("nan")),
        (4, ts(2024, 4, 1, 0, 0), ts(2024, 4, 1, 0, 1), None),
        (4, ts(2024, 4, 1, 0, 0), ts(2024, 4, 1, 0, 1), None),  # re-delivered copy
        (5, ts(2024, 2, 29, 23, 59), ts(2024, 3, 1, 1, 0), -3.25),
    ]
    return spark.createDataFrame(rows, SALES)


def test_first_numeric_column_rule(spark):
    df = spark.createDataFrame([("01/02/2024", 2, 10.5), ("02/02/2024", 3, 20.0)], "Data string, Qtd long, Valor double")
    assert sales.sales_total(df).collect()[0][0] == 5
    assert sales.sales_total(df, "Valor").collect()[0][0] == 30.5


def test_blank_cell_makes_column_text(spark, tmp_path):
    from sweetledger.sources.ingest import apply_types, infer_types, read_text_tab

    path = tmp_path / "sales.csv"
    path.write_text("Data,Qtd,Valor\n01/02/2024,2,10.5\n02/02/2024,,20\n")
    text = read_text_tab(spark, str(path), "csv")
    typed = apply_types(text, infer_types(text))
    assert sales.sales_total(typed).collect()[0][0] == 30.5
    text = read_text_tab(spark, str(path), "csv", blank_as_null=True)
    typed = apply_types(text, infer_types(text))
    assert sales.sales_total(typed).collect()[0][0] == 2


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "value double")
    r = sales.sales_stats(df).collect()[0]
    assert (r["sales"], r["total_value"], r["mean_value"]) == (2, Decimal("1.00"), 1.0)


def test_sales_by_day_uses_utc_sale_day(spark, log):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = {r["day"]: (r["sales_count"], r["total_value"], r["mean_value"]) for r in sales.sales_by_day(log).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[dt.date(2024, 3, 1)] == (2, Decimal("30.50"), 15.25)
    assert got[dt.date(2024, 3, 31)] == (1, Decimal("0.00"), None)
    assert got[dt.date(2024, 4, 1)] == (2, Decimal("0.00"), None)
    assert sum(v[0] for v in got.values()) == 6


def test_week_and_month_starts(log):
    weeks = {r["week_start"] for r in sales.sales_by_week(log).collect()}
    assert weeks == {dt.date(2024, 2, 26), dt.date(2024, 3, 25), dt.date(2024, 4, 1)}
    months = {r["month"]: r["total_value"] for r in sales.sales_by_month(log).collect()}
    assert months == {dt.date(2024, 2, 1): Decimal("-3.25"), dt.date(2024, 3, 1): Decimal("30.50"), dt.date(2024, 4, 1): Decimal("0.00")}


def test_closed_date_range(log):
    got = sorted(r["sale_id"] for r in sales.sales_in_date_range(log, dt.date(2024, 3, 1), dt.date(2024, 3, 31)).collect())
    assert got == [1, 2, 3]


def test_period_to_date(log):
    got = {r["preset"]: r for r in sales.sales_period_to_date(log, dt.date(2024, 3, 1)).collect()}
    assert got["today"]["sales_count"] == 2 and got["today"]["total_value"] == Decimal("30.50")
    assert got["week"]["start_day"] == dt.date(2024, 2, 26) and got["week"]["sales_count"] == 3
    assert got["year"]["sales_count"] == 3
    none = {r["preset"]: r for r in sales.sales_period_to_date(log, dt.date(2030, 1, 1)).collect()}
    assert (none["today"]["sales_count"], none["today"]["total_value"], none["today"]["mean_value"]) == (0, Decimal(0), None)


def test_month_over_month_does_not_bridge_gaps(spark):
    rows = [(1, ts(2024, 1, 5), ts(2024, 1, 5), 10.0), (2, ts(2024, 2, 5), ts(2024, 2, 5), 15.0),
            (3, ts(2024, 4, 5), ts(2024, 4, 5), 5.0)]
    got = {r["month"]: r for r in sales.month_over_month(spark.createDataFrame(rows, SALES)).collect()}
    assert got[dt.date(2024, 2, 1)]["change_pct"] == pytest.approx(50.0)
    assert got[dt.date(2024, 4, 1)]["prev_total"] is None


def test_trend_ignores_days_without_sales(spark):
    rows = [(1, ts(2024, 1, 1), ts(2024, 1, 1), 10.0), (2, ts(2024, 1, 3), ts(2024, 1, 3), 20.0),
            (3, ts(2024, 1, 10), ts(2024, 1, 10), 30.0)]
    got = {r["day"]: r["trend_7d"] for r in sales.sales_trend(spark.createDataFrame(rows, SALES), 7).collect()}
    assert got == {dt.date(2024, 1, 1): 10.0, dt.date(2024, 1, 3): 15.0, dt.date(2024, 1, 10): 30.0}


def test_forecast_line(spark):
    rows = [(i, ts(2024, m, 1), ts(2024, m, 1), v) for i, (m, v) in enumerate([(1, 10.0), (2, 20.0), (4, 40.0)])]
    got = sorted((r["month"], r["x"], r["forecast"]) for r in sales.sales_forecast(spark.createDataFrame(rows, SALES)).collect())
    assert [g[:2] for g in got] == [(dt.date(2024, 5, 1), 4), (dt.date(2024, 6, 1), 5), (dt.date(2024, 7, 1), 6)]
    assert [g[2] for g in got] == pytest.approx([50.0, 60.0, 70.0])
    one = sales.sales_forecast(spark.createDataFrame(rows[:1], SALES)).collect()
    assert {r["forecast"] for r in one} == {10.0}


def test_goals_and_executive_report(spark, log):
    goals = spark.createDataFrame([(dt.date(2024, 3, 1), 61.0), (dt.date(2024, 5, 1), None)], "month date, goal double")
    rows = {r["month"]: r for r in sales.goal_attainment_by_month(log, goals).collect()}
    assert set(rows) == {dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1)}
    assert rows[dt.date(2024, 3, 1)]["goal_pct"] == pytest.approx(50.0)
    assert rows[dt.date(2024, 5, 1)]["total_sales"] == Decimal(0) and rows[dt.date(2024, 5, 1)]["growth_pct"] is None
    one = sales.executive_report(log, goals, dt.date(2024, 3, 1)).collect()
    assert len(one) == 1 and one[0]["growth_pct"] == pytest.approx((30.5 + 3.25) / -3.25 * 100)
    empty = sales.executive_report(log, goals, dt.date(2030, 1, 1)).collect()
    assert len(empty) == 1 and empty[0]["total_sales"] == Decimal(0) and empty[0]["goal"] is None


def test_series_positions_follow_log_order(spark, log):
    got = [(r["position"], r["value"]) for r in sales.sales_series(log.repartition(4)).orderBy("position").collect()]
    assert [p for p, _ in got] == [1, 2, 3, 4, 5, 6]
    assert [v for _, v in got] == [10.5, -3.25, None, None, None, 20.0]


def test_daily_summary_reconciliation(spark, log):
    summary = spark.createDataFrame(
        [(dt.date(2024, 3, 1), 2, 30.0), (dt.date(2024, 3, 31), 1, 1.0), (dt.date(2024, 3, 31), 2, 2.0), (dt.date(2024, 5, 1), None, 9.0)],
        "day date, sales_count long, total_value double",
    )
    got = {r["day"]: r for r in sales.daily_summary_reconciliation(summary, log).collect()}
    assert got[dt.date(2024, 3, 1)]["count_diff"] == 0 and got[dt.date(2024, 3, 1)]["value_diff"] == pytest.approx(-0.5)
    assert got[dt.date(2024, 3, 31)]["entries"] == 2 and got[dt.date(2024, 3, 31)]["typed_count"] is None
    assert got[dt.date(2024, 5, 1)]["sales_count"] == 0 and got[dt.date(2024, 5, 1)]["count_diff"] is None
    assert got[dt.date(2024, 4, 1)]["entries"] == 0


def test_sales_by_weekday_hour_by_hand(spark):
    from decimal import Decimal

    from sweetledger.operators.sales import sales_by_weekday_hour

    rows = [("2024-01-01 07:59:59.9", 1.5), ("2024-01-08 07:00:00", None), ("2024-01-07 23:10:00", -2.0), ("2024-01-07 23:10:00", float("nan"))]
    log = spark.createDataFrame(rows, "t string, value double").selectExpr("cast(t as timestamp) sold_at", "value")
    found = {tuple(r) for r in sales_by_weekday_hour(log).collect()}
    assert found == {(1, 7, 2, Decimal("1.50")), (7, 23, 2, Decimal("-2.00"))}


def test_weekday_and_hour_do_not_follow_the_sessions_time_zone(spark):
    from sweetledger.operators.sales import sales_by_weekday_hour

    # Monday 2024-01-01 01:30 UTC, still Sunday evening in São Paulo; and a moment before 1970.
    log = spark.sql("SELECT timestamp_micros(1704072600000000) AS sold_at, 1D AS value UNION ALL SELECT timestamp_micros(-1), 2D")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        found = {(r.weekday, r.hour) for r in sales_by_weekday_hour(log).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {(1, 1), (3, 23)}
