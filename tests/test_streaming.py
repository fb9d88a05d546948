"""Streams and incremental refresh end equal to the batch results, across restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from sweetledger.operators.costing import cost_per_recipe_flagged
from sweetledger.operators.sales import sales_by_day
from sweetledger.plans.refresh import refresh_recipe_cost_table
from sweetledger.streaming.costs import read_recipe_costs, start_recipe_cost_stream
from sweetledger.streaming.sales import read_sales_by_day, start_sales_by_day_stream

LINES = "row_no long, recipe string, qty string, unit_price string"


def _lines(spark):
    rows = [(i, f"r{i % 5}" if i % 11 else None, str(i % 4), "1.5" if i % 13 else "bad") for i in range(1, 61)]
    return spark.createDataFrame(rows, LINES)


def _sorted(df):
    return sorted(tuple(r) for r in df.select(sorted(df.columns)).collect())


def _feed(df, folder, lo, hi):
    df.filter((F.col("row_no") >= lo) & (F.col("row_no") < hi)).coalesce(1).write.mode("append").parquet(folder)


def test_cost_stream_restarts_without_loss_or_double_count(spark, tmp_path):
    lines = _lines(spark)
    src, table, ckpt, quarantine = (str(tmp_path / n) for n in ("src", "table", "ckpt", "q"))
    _feed(lines, src, 1, 20)
    _feed(lines, src, 20, 35)
    start_recipe_cost_stream(spark, src, lines.schema, table, ckpt, quarantine).awaitTermination()
    _feed(lines, src, 35, 61)
    start_recipe_cost_stream(spark, src, lines.schema, table, ckpt, quarantine).awaitTermination()
    assert _sorted(read_recipe_costs(spark, table)) == _sorted(cost_per_recipe_flagged(lines))
    bad = lines.filter(F.col("recipe").isNotNull() & (F.col("unit_price") == "bad")).count()
    assert spark.read.parquet(quarantine).count() == bad


def test_incremental_refresh_resumes_from_progress(spark, tmp_path):
    lines = _lines(spark)
    paths = []
    for i, (lo, hi) in enumerate([(1, 15), (15, 40), (40, 61)]):
        p = str(tmp_path / f"batch{i}")
        lines.filter((F.col("row_no") >= lo) & (F.col("row_no") < hi)).write.parquet(p)
        paths.append(p)
    table = str(tmp_path / "table")
    refresh_recipe_cost_table(spark, paths[:2], table)
    refresh_recipe_cost_table(spark, paths[:2], table)  # a repeated run applies nothing twice
    result = refresh_recipe_cost_table(spark, paths, table)
    assert _sorted(result) == _sorted(cost_per_recipe_flagged(lines))


def test_sales_stream_counts_late_rows_on_their_sale_day(spark, tmp_path):
    import datetime as dt

    utc = dt.timezone.utc
    rows = [
        (1, dt.datetime(2024, 1, 1, 10, tzinfo=utc), dt.datetime(2024, 1, 1, 10, 5, tzinfo=utc), 5.0),
        (2, dt.datetime(2024, 1, 2, 10, tzinfo=utc), dt.datetime(2024, 1, 2, 10, 5, tzinfo=utc), 7.0),
        (3, dt.datetime(2024, 1, 1, 11, tzinfo=utc), dt.datetime(2024, 2, 15, 9, tzinfo=utc), 1.25),
    ]
    log = spark.createDataFrame(rows, "sale_id long, sold_at timestamp, received_at timestamp, value double")
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    log.filter("sale_id < 3").coalesce(1).write.parquet(src)
    start_sales_by_day_stream(spark, src, log.schema, table, ckpt).awaitTermination()
    log.filter("sale_id = 3").coalesce(1).write.mode("append").parquet(src)
    start_sales_by_day_stream(spark, src, log.schema, table, ckpt).awaitTermination()
    assert _sorted(read_sales_by_day(spark, table)) == _sorted(sales_by_day(log))


def test_stored_tables_are_empty_before_any_batch(spark, tmp_path):
    assert refresh_recipe_cost_table(spark, [], str(tmp_path / "t")).count() == 0
    assert read_recipe_costs(spark, str(tmp_path / "none")).count() == 0
    assert read_sales_by_day(spark, str(tmp_path / "none")).count() == 0


def test_dashboard_stream_restarts_and_matches_batch(spark, tmp_path):
    import datetime as dt

    from sweetledger.operators.reports import dashboard_kpis
    from sweetledger.streaming.sales import read_dashboard_kpis, start_dashboard_kpis_stream

    utc = dt.timezone.utc
    schema = "sale_id long, sold_at timestamp, received_at timestamp, value double"
    rows = [(i, dt.datetime(2024, 1, 1 + i % 20, tzinfo=utc), dt.datetime(2024, 2, 1, tzinfo=utc),
             float("nan") if i % 7 == 0 else i * 1.25) for i in range(40)]
    log = spark.createDataFrame(rows, schema)
    products = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "product_id long, category string")
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    log.filter("sale_id < 25").coalesce(1).write.parquet(src)
    start_dashboard_kpis_stream(spark, src, log.schema, lambda: products, table, ckpt).awaitTermination()
    log.filter("sale_id >= 25").coalesce(1).write.mode("append").parquet(src)
    start_dashboard_kpis_stream(spark, src, log.schema, lambda: products, table, ckpt).awaitTermination()
    assert _sorted(read_dashboard_kpis(spark, table)) == _sorted(dashboard_kpis(products, log))


def test_sales_stream_counts_rows_however_late(spark, tmp_path):
    import datetime as dt

    utc = dt.timezone.utc
    schema = "sale_id long, sold_at timestamp, received_at timestamp, value double"

    def row(i, sold, got, v):
        return (i, dt.datetime(*sold, tzinfo=utc), dt.datetime(*got, tzinfo=utc), v)

    first = [row(1, (2024, 3, 1, 10), (2024, 3, 1, 11), 5.0), row(2, (2024, 2, 28, 23, 30), (2024, 3, 1, 12), 2.5)]
    late = [row(3, (2024, 1, 5, 9), (2024, 3, 2), 7.0), row(4, (2024, 2, 25, 9), (2024, 3, 2), 1.0)]
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(src)
    start_sales_by_day_stream(spark, src, spark.read.parquet(src).schema, table, ckpt).awaitTermination()
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(src)
    start_sales_by_day_stream(spark, src, spark.read.parquet(src).schema, table, ckpt).awaitTermination()
    days = {r["day"]: r["sales_count"] for r in read_sales_by_day(spark, table).collect()}
    assert len(days) == 4
    assert days[dt.date(2024, 2, 28)] == 1 and days[dt.date(2024, 2, 25)] == 1
    assert days[dt.date(2024, 1, 5)] == 1


def test_two_cost_streams_share_their_tables(spark, tmp_path):
    schema = "row_no long, recipe string, qty string, unit_price string"
    table, rejects = str(tmp_path / "table"), str(tmp_path / "rejects")
    for i, rows in enumerate(([(1, "Bolo", "1", "2"), (2, "Bolo", "?", "1")], [(3, "Bolo", "1", "5"), (4, "Torta", "x", "1")])):
        src = str(tmp_path / f"src{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src)
        lines = spark.read.parquet(src).schema
        start_recipe_cost_stream(spark, src, lines, table, str(tmp_path / f"ckpt{i}"), rejects).awaitTermination()
    costs = {r["recipe"]: (r["line_count"], r["invalid_lines"]) for r in read_recipe_costs(spark, table).collect()}
    assert costs == {"Bolo": (3, 1), "Torta": (1, 1)}
    assert spark.read.parquet(rejects).count() == 2
