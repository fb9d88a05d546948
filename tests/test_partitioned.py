"""A sales log stored by sale month: same results, folders pruned."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sweetledger.plans import sales
from sweetledger.sources.workbook import Workbook, write_partitioned_tab
from tests.duckdb_check import canon


def test_date_jobs_prune_months_and_return_the_same_rows(spark, data_dir, tmp_path, capsys):
    flat = f"{data_dir}/odd"
    stored = str(tmp_path / "workbook")
    write_partitioned_tab(Workbook(spark, flat).table("daily_sales"), f"{stored}/daily_sales.parquet", "daily_sales")
    spark.read.parquet(f"{flat}/monthly_goals.parquet").write.parquet(f"{stored}/monthly_goals.parquet")

    assert Workbook(spark, stored).table("daily_sales").columns == Workbook(spark, flat).table("daily_sales").columns
    for job in (sales.sales_in_date_range, sales.sales_period_to_date, sales.executive_report, sales.sales_by_month):
        got = canon(tuple(r) for r in job(spark, stored).collect())
        assert got == canon(tuple(r) for r in job(spark, flat).collect()), job.__name__

    capsys.readouterr()
    sales.sales_in_date_range(spark, stored).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: \[[^\]]*sale_month", plan)


def test_a_hot_month_is_written_by_several_tasks(spark, tmp_path):
    month = F.make_timestamp(*map(F.lit, (2024, 12, 1, 0, 0, 0)))
    sold = F.when(F.col("id") % 10 == 0, month - F.expr("interval 40 days")).otherwise(month + F.expr("make_dt_interval(0, 0, 0, id)"))
    # Wide notes, so that small shuffle partitions are not put together again.
    note = F.repeat(F.sha2(F.col("id").cast("string"), 512), F.lit(40))
    log = spark.range(20_000).select(F.col("id").alias("sale_id"), sold.alias("sold_at"), sold.alias("received_at"), note.alias("note"))
    path = write_partitioned_tab(log, str(tmp_path / "log"), "daily_sales")
    files = spark.read.parquet(path).groupBy("sale_month", F.input_file_name().alias("file"))
    spans = files.agg(F.count(F.lit(1)).alias("rows"), F.min("sale_id").alias("first"), F.max("sale_id").alias("last")).collect()
    hot = sorted((r.first, r.last, r.rows) for r in spans if r.sale_month == "2024-12")
    assert len(hot) > 1 and sum(r[2] for r in hot) == 18_000
    assert all(a[1] < b[0] for a, b in zip(hot, hot[1:], strict=False))


def test_tabs_can_come_from_the_catalog(spark, data_dir):
    from sweetledger.plans import catalogue, costs

    folder = f"{data_dir}/sf0.001"
    for name in ("products", "recipe_lines"):
        spark.read.parquet(f"{folder}/{name}.parquet").createOrReplaceGlobalTempView(name)
    for job in (catalogue.category_counts, costs.cost_per_recipe_flagged):
        got = canon(tuple(r) for r in job(spark, "catalog:global_temp").collect())
        assert got == canon(tuple(r) for r in job(spark, folder).collect())
