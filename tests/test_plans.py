"""Physical-plan checks: pruning, pushdown, one shuffle, no Python evaluation."""

from __future__ import annotations

import re

import pytest

from sweetledger.plans import catalogue, costs, sales


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture()
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_costing_is_one_shuffle_with_partial_aggregation(spark, folder, capsys):
    plan = plan_of(costs.cost_per_recipe_flagged(spark, folder), capsys)
    assert "EvalPython" not in plan
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 1
    assert "partial_" in plan
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert "ingredient" not in read_schema


def test_category_filter_reaches_the_scan(spark, folder, capsys):
    from sweetledger.operators.catalog import filter_categories
    from sweetledger.sources.workbook import Workbook

    df = filter_categories(Workbook(spark, folder).table("products"), ["Trufas", "Bolos"])
    plan = plan_of(df, capsys)
    assert re.search(r"PushedFilters: \[[^\]]*In\(category", plan)


def test_date_range_reaches_the_scan(spark, folder, capsys):
    plan = plan_of(sales.sales_in_date_range(spark, folder), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(sold_at", plan)


def test_daily_figures_read_two_columns(spark, folder, capsys):
    plan = plan_of(sales.sales_by_day(spark, folder), capsys)
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    assert read_schema == "struct<sold_at:timestamp,value:double>"
    assert "EvalPython" not in plan


def test_search_stays_in_generated_code(spark, folder, capsys):
    plan = plan_of(catalogue.search_products(spark, folder), capsys)
    assert "EvalPython" not in plan and "* Filter" in plan


def _all_jobs():
    from sweetledger.__main__ import jobs

    return sorted(jobs().items())
