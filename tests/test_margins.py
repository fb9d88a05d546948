"""Names, margins, billing against the till and purchase prices, on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sweetledger.operators import purchasing
from sweetledger.operators.costing import cost_per_recipe_flagged
from sweetledger.operators.names import unify_names

NAN = float("nan")


def at(year, month, day, hour=0):
    return dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(1, "Bolo", "flour", "2", "1.5"), (2, "Bolo", "sugar", "1", "4"), (3, "Torta", "flour", "1", "1"), (4, "Torta", "cream", "x", "1"),
            (5, "Pão", "flour", "3", "0"), (6, None, "flour", "1", "1"), (7, "Bolo", None, "1", "0.5"), (8, "Bolo", "sugar", "1", "4")]
    return spark.createDataFrame(rows, "row_no long, recipe string, ingredient string, qty string, unit_price string")


@pytest.fixture(scope="module")
def invoices(spark):
    rows = [(1, "Bolo", at(2024, 1, 31, 23), 3, 50.0), (2, "Bolo", at(2024, 1, 5), 1, -10.25), (3, "Torta", at(2024, 1, 6), 2, 7.0), (4, None, at(2024, 1, 7), 2, 1.0),
            (5, "Bolo", at(2024, 1, 8), 9, NAN), (6, "bolo", at(2024, 2, 1), 1, 5.0), (7, "Pão", at(2024, 3, 1), 4, 0.0)]
    return spark.createDataFrame(rows, "invoice_id long, recipe string, billed_at timestamp, qty long, revenue double")


def test_spellings_share_the_most_used_name(spark):
    # Both ways to write an accent: one character, or a letter and a mark.
    one, two = "P\u00e3o", "Pa\u0303o"
    texts = [one, one, two, two, "pÃo ", "Pao", "", " ", "", None, "B  C", "b c"]
    found = {r[0]: (r[1], r[2]) for r in unify_names(spark.createDataFrame([(t,) for t in texts], "recipe string")).collect()}
    assert found == {one: (two, 2), two: (two, 2), "pÃo ": (two, 1), "Pao": ("Pao", 1), "": ("", 2), " ": ("", 1), "B  C": ("B  C", 1), "b c": ("b c", 1)}
    assert sum(uses for _, uses in found.values()) == len(texts) - 1
    assert all(found[unified][0] == unified for unified, _ in found.values())


@pytest.fixture(scope="module")
def items(spark):
    rows = [("flour", 1, 2.0), ("sugar", 2, 0.0), ("cream", None, 1.0), ("salt", 3, NAN)]
    return spark.createDataFrame(rows, "ingredient string, item_id long, yield_qty double")


def test_typed_costs_beside_purchase_prices(spark, lines, items):
    materials = spark.createDataFrame([(1, 5.0), (2, 3.0), (3, NAN)], "item_id long, price double")
    found = {r.recipe: tuple(r)[1:] for r in purchasing.recipe_cost_vs_purchase(lines, items, materials).collect()}
    assert found["Bolo"] == (1, 3, 3, 5.0, pytest.approx(200 / 3))  # flour alone; a yield of 0 prices nothing
    assert found["Torta"] == (1, 0, 1, 2.5, 150.0)
    assert found["Pão"] == (1, 0, 0, 7.5, None)
    unknown = spark.createDataFrame([(1, NAN)], "item_id long, price double")
    none = purchasing.recipe_cost_vs_purchase(lines, items, unknown).filter("recipe = 'Bolo'").first()
    assert tuple(none)[1:] == (0, 4, None, None, None)


def test_a_price_that_returns_is_a_change_and_a_missing_one_is_not(spark):
    prices = [(1, 2.0), (2, 2.0), (3, None), (4, 2.0), (5, 3.0), (6, NAN), (7, 2.0), (8, 0.0), (9, 1.0)]
    rows = [(n, 1, at(2024, n, 1), p) for n, p in prices] + [(20, 2, at(2024, 1, 1), None)]
    exports = spark.createDataFrame(rows, "row_no long, item_id long, exported_at timestamp, price double")
    found = [tuple(r)[0:1] + tuple(r)[3:] for r in purchasing.price_changes(exports).orderBy("row_no").collect()]
    assert found == [(1, 2.0, None, None), (5, 3.0, 2.0, 50.0), (7, 2.0, 3.0, pytest.approx(-100 / 3)), (8, 0.0, 2.0, -100.0), (9, 1.0, 0.0, None)]
    twice = exports.unionByName(exports.withColumn("row_no", F.col("row_no") + 100))
    assert purchasing.price_changes(twice).count() == len(found)


def test_spend_takes_the_last_price_before_the_months_end(spark, lines, invoices, items):
    rows = [(1, 1, at(2024, 1, 20), 4.0), (2, 1, at(2024, 1, 31, 23), 6.0), (3, 1, at(2024, 2, 1), 8.0), (4, 1, at(2024, 3, 1), None)]
    exports = spark.createDataFrame(rows, "row_no long, item_id long, exported_at timestamp, price double")
    found = {(r.month.month, r.ingredient): tuple(r)[2:] for r in purchasing.ingredient_spend_by_month(invoices, lines, items, exports).collect()}
    # January: 3 + 9 Bolo (the credit note takes nothing) and 2 Torta, whose unit price plays no part.
    assert found[1, "flour"] == (12 * 2 + 2, 1, 13.0, 6.0, 78.0)
    assert found[1, "sugar"] == (24, 2, None, None, None) and found[1, None] == (12, None, None, None, None)
    assert found[3, "flour"] == (12, 1, 6.0, 8.0, 48.0)
    assert (1, "cream") not in found and (2, "flour") not in found


def test_cost_history_compares_only_exports_that_price_the_same_lines(spark, lines, items):
    rows = [(1, 2, at(2024, 1, 1), 9.0), (2, 1, at(2024, 2, 1), 5.0), (3, 1, at(2024, 3, 1), None), (4, 1, at(2024, 4, 1), 10.0)]
    exports = spark.createDataFrame(rows, "row_no long, item_id long, exported_at timestamp, price double")
    history = purchasing.recipe_cost_history(lines, cost_per_recipe_flagged(lines), items, exports)
    found = {(r.recipe, r.exported_at.month): tuple(r)[2:] for r in history.collect()}
    assert {recipe for recipe, _ in found} == {"Bolo", "Pão"}
    assert [found["Bolo", m] for m in (1, 2, 3, 4)] == [(4, 0, 11.5, None), (4, 1, 13.5, None), (4, 1, 13.5, 1.0), (4, 1, 18.5, pytest.approx(18.5 / 13.5))]
