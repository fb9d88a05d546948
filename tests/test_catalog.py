"""Catalogue figures, category order and filters."""

from __future__ import annotations

import pytest

from sweetledger.errors import MissingColumnError
from sweetledger.operators import catalog
from sweetledger.operators.ordering import last_rows
from sweetledger.operators.reports import dashboard_kpis

ROWS = [(0, "g", 1.0), (1, "b", 2.0), (2, None, 3.0), (3, "g", None), (4, "", 4.0), (5, "a", 5.0), (6, "z", 6.0)]


@pytest.fixture()
def products(spark):
    return spark.createDataFrame(ROWS, "product_id long, category string, price double")


def test_stats(products):
    r = catalog.product_stats(products).collect()[0]
    assert (r["products"], r["categories"], r["mean_price"]) == (7, 5, 3.5)


def test_distinct_counts_with_and_without_null(spark, products):
    from pyspark.sql import functions as F

    r = products.agg(F.count_distinct("category").alias("a"), catalog.distinct_with_null("category").alias("b")).collect()[0]
    assert (r["a"], r["b"]) == (5, 6)


def test_category_counts(products):
    got = [(r["rank"], r["category"], r["product_count"]) for r in catalog.category_counts(products).orderBy("rank").collect()]
    assert got == [(1, "g", 2), (2, "", 1), (3, "a", 1), (4, "b", 1), (5, "z", 1)]


def test_first_seen_order(products):
    got = [r["category"] for r in catalog.categories_in_order(products).orderBy("seq").collect()]
    assert got == ["g", "b", None, "", "a", "z"]
    first = [r["category"] for r in catalog.first_categories(products).orderBy("seq").collect()]
    assert first == ["g", "b", None, "", "a"]


def test_filters(products):
    assert catalog.filter_categories(products, []).count() == 7
    assert catalog.filter_categories(products, ["g"]).count() == 2
    assert catalog.filter_categories(products, ["g", None]).count() == 3
    assert catalog.default_category_view(products).count() == 6


def test_default_view_keeps_all_when_few_categories(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "a")], "product_id long, category string")
    assert catalog.default_category_view(df).count() == 3


def test_latest_rows_in_original_order(spark):
    df = spark.createDataFrame(ROWS, "product_id long, category string, price double").repartition(3)
    got = [(r["pos"], r["product_id"]) for r in last_rows(df, ["product_id"], 5).collect()]
    assert sorted(got) == [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6)]


def test_empty_catalogue_gives_no_figures(spark):
    empty = spark.createDataFrame([], "product_id long, category string, price double")
    sales = spark.createDataFrame([(1, 2.0)], "sale_id long, value double")
    assert catalog.product_stats(empty).count() == 0
    assert dashboard_kpis(empty, sales).count() == 0


def test_price_header_lookup(spark):
    for header in ("PRECO", "PREÇO", "preço", "Preco"):
        df = spark.createDataFrame([(1.0,), (3.0,)], f"`{header}` double")
        assert catalog.mean_price(df).collect()[0][0] == 2.0
    df = spark.createDataFrame([(1.0,)], "`Preço Unitário` double")
    with pytest.raises(MissingColumnError):
        catalog.mean_price(df)


def test_mean_price_of_text_column_raises(spark):
    df = spark.createDataFrame([("1",), ("",)], "preco string")
    with pytest.raises(TypeError):
        catalog.mean_price(df)


def test_category_distribution_shares_add_up(products):
    rows = catalog.category_distribution_products(products).collect()
    assert sum(r["product_count"] for r in rows) == 7
    assert sum(r["share_pct"] for r in rows) == pytest.approx(100.0)
