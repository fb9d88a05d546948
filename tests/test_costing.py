"""Recipe costing: exact totals, validation, rejects and ranking."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sweetledger.errors import InvalidNumberError, MissingColumnError
from sweetledger.operators import costing
from sweetledger.operators.reports import recipe_cost_report

LINES = "row_no long, recipe string, qty string, unit_price string"


def lines(spark, rows, schema=LINES):
    return spark.createDataFrame(rows, schema)


def as_dict(df, key="recipe", value="total_cost"):
    return {r[key]: r[value] for r in df.collect()}


def test_reference_example(spark):
    df = spark.createDataFrame(
        [(1, "Brigadeiro", "Chocolate", 2.0, 3.5), (2, "Brigadeiro", "Leite Condensado", 1.0, 4.0),
         (3, "Beijinho", "Coco", 1.5, 2.0)],
        "row_no long, recipe string, ingredient string, qty double, unit_price double",
    )
    got = as_dict(costing.cost_per_recipe(df))
    assert got == {"Brigadeiro": Decimal("11"), "Beijinho": Decimal("3")}
    assert costing.cost_per_recipe(df).schema["total_cost"].dataType.simpleString() == "decimal(38,12)"


def test_empty_table_gives_empty_result_before_column_check(spark):
    empty = spark.createDataFrame([], "row_no long, nome string")
    assert costing.cost_per_recipe(empty).count() == 0


def test_missing_column_raises(spark):
    df = spark.createDataFrame([(1, "Brigadeiro")], "row_no long, nome string")
    with pytest.raises(MissingColumnError, match="missing required column"):
        costing.cost_per_recipe(df)


def test_headers_ignore_case_and_last_duplicate_wins(spark):
    df = spark.createDataFrame([(1, "a", "1", "2")], "row_no long, RECIPE string, Qty string, Unit_Price string")
    assert as_dict(costing.cost_per_recipe(df)) == {"a": Decimal(2)}
    dup = spark.createDataFrame([(1, "a", "1", "2", "3")], "row_no long, recipe string, qty string, QTY string, unit_price string")
    assert as_dict(costing.cost_per_recipe(dup)) == {"a": Decimal(6)}


def test_null_recipe_skipped_before_numbers_checked(spark):
    df = lines(spark, [(1, None, "x", "y"), (2, "a", "1", "2")])
    assert as_dict(costing.cost_per_recipe(df)) == {"a": Decimal(2)}


def test_recipe_text_is_exact(spark):
    df = lines(spark, [(1, "a", "1", "1"), (2, "A", "1", "1"), (3, "a ", "1", "1"), (4, "", "1", "1")])
    assert sorted(as_dict(costing.cost_per_recipe(df))) == ["", "A", "a", "a "]


def test_duplicates_zero_and_negative_count(spark):
    df = lines(spark, [(1, "a", "2", "3"), (2, "a", "2", "3"), (3, "a", "-1", "3"), (4, "a", "0", "9")])
    assert as_dict(costing.cost_per_recipe(df)) == {"a": Decimal(9)}


def test_padding_and_exponent_parse(spark):
    df = lines(spark, [(1, "a", " 1.5 ", "1e3")])
    assert as_dict(costing.cost_per_recipe(df)) == {"a": Decimal(1500)}


# Made-up malformed cells.
@pytest.mark.parametrize("bad", ["", "1,5", "R$ 3,50", None, "NaN", "Infinity", "12 un", "1_000", "1e20"])
def test_invalid_cells_fail_naming_first_recipe(spark, bad):
    df = lines(spark, [(5, "late", "x", "1"), (2, "b", bad, "1"), (1, "ok", "1", "1")])
    with pytest.raises(InvalidNumberError, match="Invalid numeric value.*'b'"):
        costing.cost_per_recipe(df)


def test_decimal_sums_are_exact_and_round_to_six_places(spark):
    df = lines(spark, [(1, "a", "1", "0.1"), (2, "a", "1", "0.2"), (3, "b", "1", "0.1234565"), (4, "c", "1", "-0.0000005")])
    got = as_dict(costing.cost_per_recipe(df))
    assert got["a"] == Decimal("0.3")
    assert got["b"] == Decimal("0.123457")  # half away from zero
    assert got["c"] == Decimal("-0.000001")


def test_flagged_marks_invalid_recipes(spark):
    df = lines(spark, [(1, "a", "1", "2"), (2, "a", "?", "2"), (3, "b", "2", "2"), (4, None, "?", "?"), (5, "b", "1", "1")])
    rows = {r["recipe"]: r for r in costing.cost_per_recipe_flagged(df).collect()}
    assert rows["a"]["total_cost"] is None and rows["a"]["invalid_lines"] == 1 and rows["a"]["line_count"] == 2
    assert rows["b"]["total_cost"] == Decimal(5) and rows["b"]["first_row"] == 3
    assert set(rows) == {"a", "b"}


def test_flagged_independent_of_partitioning(spark):
    data = [(i, f"r{i % 7}", str(i % 5), f"{i % 3}.25") for i in range(500)]
    df = lines(spark, data)
    one = sorted(costing.cost_per_recipe_flagged(df.coalesce(1)).collect())
    many = sorted(costing.cost_per_recipe_flagged(df.repartition(13)).collect())
    assert one == many


def test_rejects_reasons(spark):
    df = lines(spark, [(1, "a", "?", "1"), (2, "a", "1", "NaN"), (3, "b", "", None), (4, None, "?", "?"), (5, "b", "1", "1")])
    got = {r["row_no"]: (r["reason"], r["qty"], r["unit_price"]) for r in costing.cost_line_rejects(df).collect()}
    assert got == {1: ("qty", "?", "1"), 2: ("unit_price", "1", "NaN"), 3: ("both", "", None)}


def test_line_costs_sum_to_flagged_totals(spark):
    data = [(i, f"r{i % 4}", str(i % 5), "bad" if i % 4 == 1 and i % 9 == 0 else "0.5") for i in range(100)]
    df = lines(spark, data)
    per = costing.line_costs(df).groupBy("recipe").agg(F.sum("line_cost").alias("s"))
    flagged = costing.cost_per_recipe_flagged(df).filter("invalid_lines = 0")
    joined = flagged.join(per, "recipe").collect()
    assert len(joined) == 3 and all(r["s"] == r["total_cost"] for r in joined)


def test_rank_summary_and_report(spark):
    df = lines(spark, [(1, "b", "1", "5"), (2, "a", "1", "2"), (3, "a", "1", "3"), (4, "c", "1", "8"), (5, "d", "1", "5")])
    flagged = costing.cost_per_recipe_flagged(df)
    ranked = costing.rank_recipes(flagged).orderBy("rank").collect()
    assert [r["recipe"] for r in ranked] == ["c", "b", "a", "d"]  # a and b tie at 5: b seen first
    s = costing.recipe_cost_summary(flagged).collect()[0]
    assert (s["recipes"], s["grand_total"], s["mean_cost"]) == (4, Decimal(23), 5.75)
    report = recipe_cost_report(costing.rank_recipes(flagged)).orderBy("rank").collect()
    assert report[0]["cost_text"] == "R$ 8,00"


def test_summary_has_no_row_without_costed_recipes(spark):
    df = lines(spark, [(1, "a", "?", "1")])
    assert costing.recipe_cost_summary(costing.cost_per_recipe_flagged(df)).count() == 0


def test_normalize_brazilian_numbers(spark):
    df = lines(spark, [(1, "a", "R$ 3,50", "1.234,56"), (2, "a", " 1.5 ", "2.5E2"), (3, "a", "12 un", "?"),
                       (4, "a", "NaN", ""), (5, "a", None, "R$3,5")])
    got = {r["row_no"]: (r["qty"], r["unit_price"]) for r in costing.normalize_cost_numbers(df).collect()}
    assert got[1] == (Decimal("3.5"), Decimal("1234.56"))
    assert got[2] == (Decimal("1.5"), Decimal("250"))
    assert got[3] == (None, None) and got[4] == (None, None)
    assert got[5] == (None, Decimal("3.5"))
    per = costing.cost_per_recipe_normalized(df).collect()[0]
    assert (per["lines_used"], per["lines_skipped"]) == (2, 3)
    assert per["total_cost"] == Decimal("3.5") * Decimal("1234.56") + Decimal("375")


def test_margin_analysis(spark):
    cost = lines(spark, [(1, "a", "1", "4"), (2, "b", "?", "1")])
    billing = spark.createDataFrame(
        [(1, "a", 10.0), (2, "a", -2.0), (3, "b", 5.0), (4, "z", 3.0), (5, "y", 0.0), (6, "A", 1.0), (7, None, 9.0)],
        "invoice_id long, recipe string, revenue double",
    )
    got = {r["recipe"]: r for r in costing.margin_analysis(billing, costing.cost_per_recipe_flagged(cost)).collect()}
    assert set(got) == {"a", "b", "z", "y", "A"}
    assert got["a"]["revenue"] == Decimal("8.00") and got["a"]["margin"] == Decimal(4)
    assert got["a"]["margin_pct"] == pytest.approx(50.0)
    assert got["b"]["total_cost"] is None and got["b"]["margin_pct"] is None
    assert got["y"]["margin_pct"] is None


def test_type_inference_reports_every_column_even_when_empty(spark):
    from sweetledger.operators.quality import infer_column_types

    df = spark.createDataFrame([("1", " 2.5 ", "x", None), ("-3", "1e3", "", None)], "a string, b string, c string, d string")
    got = {r["column_name"]: (r["inferred_type"], r["cells"], r["non_numeric_cells"]) for r in infer_column_types(df).collect()}
    assert got == {"a": ("bigint", 2, 0), "b": ("double", 2, 0), "c": ("string", 2, 2), "d": ("string", 0, 0)}
    empty = infer_column_types(df.limit(0)).collect()
    assert sorted((r["column_name"], r["inferred_type"], r["cells"]) for r in empty) == [
        ("a", "string", 0), ("b", "string", 0), ("c", "string", 0), ("d", "string", 0)]
