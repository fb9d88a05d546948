"""Every job that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from sweetledger.errors import InvalidNumberError
from sweetledger.plans import catalogue, costs, exports, sales
from tests.duckdb_check import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strict_costing_fails_naming_the_first_invalid_line(spark, data_dir, folder):
    from tests.duckdb_check import duck_rows

    path = f"{data_dir}/{folder}"
    _, first = duck_rows(
        path,
        f"SELECT recipe, row_no FROM ({costs.COST_LINES_SQL}) "
        "WHERE recipe IS NOT NULL AND (qty IS NULL OR unit_price IS NULL) ORDER BY row_no LIMIT 1",
    )
    recipe, row_no = first[0]
    with pytest.raises(InvalidNumberError, match="Invalid numeric value") as failure:
        costs.cost_per_recipe(spark, path)
    assert f"'{recipe}'" in str(failure.value) and f"line {row_no}" in str(failure.value)


def test_sales_csv_round_trip(spark, data_dir, out_dir):
    path = f"{data_dir}/sf0.001"
    exports.export_sales(spark, path, f"{out_dir}/csv")
    back = exports.read_sales_export(spark, f"{out_dir}/csv", f"{out_dir}/table")
    assert_matches(back, path, exports.READ_SALES_EXPORT_SQL)


def test_approx_distinct_within_five_percent(spark, data_dir):
    from tests.duckdb_check import duck_rows

    path = f"{data_dir}/sf0.01"
    got = catalogue.approx_distinct_counts(spark, path).collect()[0]
    _, exact = duck_rows(path, catalogue.APPROX_DISTINCT_COUNTS_SQL)
    for estimate, truth in zip(got, exact[0]):
        assert abs(estimate - truth) <= 0.05 * truth


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pivot_cells_equal_long_form(spark, data_dir, folder):
    from pyspark.sql import functions as F

    from tests.duckdb_check import canon, duck_rows

    path = f"{data_dir}/{folder}"
    wide = sales.pivot_category_month(spark, path)
    months = [c for c in wide.columns if c != "category"]
    long = wide.select(
        "category",
        F.explode(F.array(*[F.struct(F.lit(m).alias("month"), F.col(f"`{m}`").alias("total")) for m in months])).alias("c"),
    ).select("category", "c.month", "c.total").filter(F.col("total").isNotNull())
    _, expected = duck_rows(path, sales.PIVOT_CATEGORY_MONTH_LONG_SQL)
    assert canon(tuple(r) for r in long.collect()) == canon(r for r in expected if r[2] is not None)
