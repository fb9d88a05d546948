"""Reports on a few rows (made up for the tests) whose figures are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from sweetledger.functions.text import any_column_matches
from sweetledger.operators import catalog, quality, sales

NAN = float("nan")


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (1, dt.datetime(2024, 1, 5, 10), 1, "Trufas", 2, 10.10, "pix", "balcão", None),
        (2, dt.datetime(2024, 1, 31, 23, 59), 1, "Bolos", 1, 0.20, "pix", "balcão", "para presente"),
        (3, dt.datetime(2024, 2, 1), 2, None, -1, -5.00, None, "feira", None),
        (4, dt.datetime(2024, 2, 2, 9), 3, "Trufas", 0, None, None, "feira", ""),
        (5, dt.datetime(2024, 2, 3, 9), 2, "Bolos", 1, NAN, "pix", "feira", None),
    ]
    columns = "sale_id long, sold_at timestamp, product_id long, category string, qty long, value double"
    return spark.createDataFrame(rows, f"{columns}, payment string, channel string, note string")


@pytest.fixture(scope="module")
def products(spark):
    rows = [(1, "Trufa", "Trufas", 5.0), (2, "Bolo", "Bolos", 7.0), (4, "Pão", None, None)]
    return spark.createDataFrame(rows, "product_id long, product string, category string, price double")


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_products_rank_by_value_also_without_a_catalogue_row(log, products):
    assert [tuple(r) for r in sales.top_products(log, products).orderBy("rank").collect()] == [
        (1, 1, "Trufa", "Trufas", 2, Decimal("10.30")),
        (2, 3, None, None, 1, Decimal(0)),
        (3, 2, "Bolo", "Bolos", 2, Decimal("-5.00")),
    ]


def test_a_missing_category_differs_from_any_other(log, products):
    expected = {("Bolos", "Trufas", 1), (None, "Bolos", 1), ("Trufas", None, 1)}
    assert rows_of(sales.category_mismatch(log, products)) == expected


def test_channels_keep_sales_without_payment_or_value(log):
    assert rows_of(sales.sales_by_channel(log)) == {
        ("balcão", "pix", 2, Decimal("10.30"), 5.15),
        ("feira", None, 2, Decimal("-5.00"), -5.0),
        ("feira", "pix", 1, Decimal(0), None),
    }


def test_shares_of_value_add_up_despite_returns(log):
    found = {r.category: tuple(r)[1:] for r in sales.category_distribution_sales(log).collect()}
    assert {k: v[:2] for k, v in found.items()} == {
        "Trufas": (2, Decimal("10.10")),
        "Bolos": (2, Decimal("0.20")),
        None: (1, Decimal("-5.00")),
    }
    assert found["Trufas"][2] == pytest.approx(10.10 / 5.30 * 100)
    assert sum(v[2] for v in found.values()) == pytest.approx(100)


def test_pivot_leaves_cells_without_values_empty(log):
    found = sales.pivot_category_month(log)
    assert found.columns == ["category", "2024-01", "2024-02"]
    assert rows_of(found) == {("Trufas", Decimal("10.10"), None), ("Bolos", Decimal("0.20"), None), (None, None, Decimal("-5.00"))}


def test_invoices_without_revenue_still_bill_units(spark):
    rows = [
        (dt.datetime(2024, 1, 1), 3, 10.05),
        (dt.datetime(2024, 1, 31, 23), 1, None),
        (dt.datetime(2024, 2, 1), 2, -3.0),
    ]
    found = sales.billing_by_month(spark.createDataFrame(rows, "billed_at timestamp, qty long, revenue double"))
    assert rows_of(found) == {(dt.date(2024, 1, 1), 2, 4, Decimal("10.05")), (dt.date(2024, 2, 1), 1, 2, Decimal("-3.00"))}


def test_units_are_grouped_as_typed(spark):
    items = spark.createDataFrame([("kg", 2.0), ("kg", 4.0), ("KG", NAN), (None, 1.0)], "unit string, price double")
    assert rows_of(catalog.raw_material_units(items)) == {("kg", 2, 3.0), ("KG", 1, None), (None, 1, 1.0)}


def test_typed_categories_meet_the_catalogue(spark, products):
    typed = spark.createDataFrame([("Trufas", 3, 5.5), ("Tortas", 1, None)], "category string, product_count long, mean_price double")
    assert rows_of(catalog.category_summary_reconciliation(typed, products)) == {
        ("Trufas", 3, 5.5, 1, 5.0, 2),
        ("Tortas", 1, None, 0, None, 1),
        ("Bolos", None, None, 1, 7.0, None),
    }


def test_sales_profile(log):
    found = {r.column_name: tuple(r)[1:] for r in quality.validate_daily_sales(log).collect()}
    assert set(found) == set(log.columns)
    assert found["value"] == (1, 1, 1) and found["qty"] == (0, None, 1)
    assert found["category"] == (1, None, None) and found["note"] == (3, None, None)


def test_cost_table_profile(spark):
    lines = spark.createDataFrame([("a", "1", "2.5"), (None, " ", "x"), ("", "1,5", None)], "recipe string, qty string, unit_price string")
    assert rows_of(quality.validate_recipe_lines(lines)) == {("recipe", 1, 1, None), ("qty", 0, 1, 1), ("unit_price", 1, 0, 1)}


def test_search_reads_every_column(log, products):
    def ids(df, *args, **options):
        return {r[0] for r in df.filter(any_column_matches(df, *args, **options)).collect()}

    assert ids(log, "presente|aniversário", text_only=True) == {2}
    assert ids(products, "Pão|^7") == {2, 4}
    assert ids(products, "^7", text_only=True) == set()
