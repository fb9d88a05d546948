"""Recipe costing: exact cost per recipe from ingredient lines.

A cost line has a recipe name, a quantity and a unit price, the last two typed as text.
The cost of a recipe is the exact sum of ``qty * unit_price`` over its lines, with both
numbers read as ``decimal(18,6)`` (see ``sweetledger.functions.numbers``); products are
``decimal(37,12)`` and totals ``decimal(38,12)``. Recipe names are compared exactly: no
trimming, case folding or Unicode normalisation, and '' is a recipe. Lines without a
recipe are skipped before their numbers are looked at. Duplicate lines all count.

Plan shape: one scan, a projection that parses both cells inside generated code, a
partial aggregate per task, one shuffle on recipe and a final aggregate. A recipe that
holds a large share of all lines costs nothing extra: the partial aggregate collapses it
to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sweetledger.errors import InvalidNumberError
from sweetledger.functions.money import money_total
from sweetledger.functions.numbers import normalize_br_number, parse_plain_decimal
from sweetledger.operators.columns import select_required
from sweetledger.operators.ordering import materialize, with_position

COST_TOTAL = DecimalType(38, 12)
LINE_COST = DecimalType(37, 12)
REQUIRED = ("recipe", "qty", "unit_price")


def cost_lines(lines: DataFrame, position: str = "row_no") -> DataFrame:
    """Canonical cost lines: position, recipe, raw qty and unit_price text, parsed values.

    Columns: row_no, recipe, qty_text, unit_price_text, qty, unit_price, qty_ok,
    unit_price_ok, line_cost. ``line_cost`` is null when either number is invalid.
    """
    df = select_required(lines, REQUIRED, keep=[position])
    qty = parse_plain_decimal("qty")
    price = parse_plain_decimal("unit_price")
    return df.select(
        F.col(position).alias("row_no"),
        "recipe",
        F.col("qty").alias("qty_text"),
        F.col("unit_price").alias("unit_price_text"),
        qty.alias("qty_value"),
        price.alias("unit_price_value"),
    ).select(
        "row_no",
        "recipe",
        "qty_text",
        "unit_price_text",
        F.col("qty_value").alias("qty"),
        F.col("unit_price_value").alias("unit_price"),
        F.col("qty_value").isNotNull().alias("qty_ok"),
        F.col("unit_price_value").isNotNull().alias("unit_price_ok"),
        (F.col("qty_value") * F.col("unit_price_value")).cast(LINE_COST).alias("line_cost"),
    )


def line_costs(lines: DataFrame, position: str = "row_no") -> DataFrame:
    """Exact cost of each valid line with a recipe: row_no, recipe, qty, unit_price, line_cost."""
    return (
        cost_lines(lines, position)
        .filter(F.col("recipe").isNotNull() & F.col("qty_ok") & F.col("unit_price_ok"))
        .select("row_no", "recipe", "qty", "unit_price", "line_cost")
    )


def cost_line_rejects(lines: DataFrame, position: str = "row_no") -> DataFrame:
    """Lines with a recipe whose qty or unit_price is not a valid number.

    Columns: row_no, recipe, qty and unit_price as the raw text, reason in
    ('qty', 'unit_price', 'both').
    """
    c = cost_lines(lines, position)
    reason = (
        F.when(~F.col("qty_ok") & ~F.col("unit_price_ok"), "both")
        .when(~F.col("qty_ok"), "qty")
        .when(~F.col("unit_price_ok"), "unit_price")
    )
    return (
        c.filter(F.col("recipe").isNotNull())
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "row_no",
            "recipe",
            F.col("qty_text").alias("qty"),
            F.col("unit_price_text").alias("unit_price"),
            "reason",
        )
    )


def _recipe_aggregate(c: DataFrame) -> DataFrame:
    invalid = ~(F.col("qty_ok") & F.col("unit_price_ok"))
    return c.filter(F.col("recipe").isNotNull()).groupBy("recipe").agg(
        F.sum("line_cost").alias("valid_cost"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(invalid).alias("invalid_lines"),
        F.min("row_no").alias("first_row"),
        F.min(F.when(invalid, F.col("row_no"))).alias("first_invalid_row"),
    )


def cost_per_recipe_flagged(lines: DataFrame, position: str = "row_no") -> DataFrame:
    """Cost per recipe over all lines, flagging recipes with invalid cells.

    Columns: recipe, total_cost (null when the recipe has an invalid line), line_count,
    invalid_lines, first_row (smallest position of its lines).
    """
    agg = _recipe_aggregate(cost_lines(lines, position))
    return agg.select(
        "recipe",
        F.when(F.col("invalid_lines") == 0, F.col("valid_cost")).cast(COST_TOTAL).alias("total_cost"),
        "line_count",
        "invalid_lines",
        "first_row",
    )


def cost_per_recipe(lines: DataFrame, position: str = "row_no") -> DataFrame:
    """Exact cost per recipe, failing on the first invalid number.

    Columns: recipe, total_cost. Empty input gives an empty result, even when columns
    are missing; otherwise a missing column raises ``MissingColumnError``. If any line
    with a recipe has an invalid qty or unit_price, raises ``InvalidNumberError`` naming
    the recipe of the invalid line with the smallest position.

    The lines are read once: the per-recipe aggregate (which also records each recipe's
    first invalid line) is checkpointed, then checked and returned.
    """
    try:
        c = cost_lines(lines, position)
    except ValueError:
        if lines.isEmpty():
            return lines.sparkSession.createDataFrame([], "recipe string, total_cost decimal(38,12)")
        raise
    agg = materialize(_recipe_aggregate(c))
    bad = (
        agg.filter(F.col("first_invalid_row").isNotNull())
        .agg(F.min_by("recipe", "first_invalid_row").alias("recipe"),
             F.min("first_invalid_row").alias("row_no"))
        .collect()[0]
    )
    if bad["row_no"] is not None:
        raise InvalidNumberError(
            f"Invalid numeric value in row for recipe '{bad['recipe']}' "
            f"(line {bad['row_no']}): quantity or unit price is not a number"
        )
    return agg.select("recipe", F.col("valid_cost").cast(COST_TOTAL).alias("total_cost"))


def costed_recipes(flagged: DataFrame) -> DataFrame:
    """The recipes of a flagged cost table whose total is known."""
    return flagged.filter(F.col("total_cost").isNotNull())


def recipe_cost_summary(flagged: DataFrame) -> DataFrame:
    """recipes, grand_total and mean_cost (per recipe) over costed recipes; no row if none."""
    costed = costed_recipes(flagged)
    return (
        costed.agg(
            F.count(F.lit(1)).alias("recipes"),
            F.sum("total_cost").cast(COST_TOTAL).alias("grand_total"),
        )
        .filter(F.col("recipes") > 0)
        .withColumn("mean_cost", (F.col("grand_total") / F.col("recipes")).cast("double"))
    )


def rank_recipes(flagged: DataFrame) -> DataFrame:
    """Costed recipes, dearest first; ties keep first-seen order. rank, recipe, total_cost."""
    costed = costed_recipes(flagged).select("recipe", "total_cost", "first_row")
    ranked = with_position(costed, [F.col("total_cost").desc(), F.col("first_row").asc()], "rank")
    return ranked.select("rank", "recipe", "total_cost")


def normalize_cost_numbers(lines: DataFrame, position: str = "row_no") -> DataFrame:
    """Cost lines with qty and unit_price cleaned from Brazilian or plain notation.

    Columns: row_no, recipe, qty, unit_price (``decimal(18,6)``, null when unreadable).
    """
    df = select_required(lines, REQUIRED, keep=[position])
    return df.select(
        F.col(position).alias("row_no"),
        "recipe",
        normalize_br_number("qty").alias("qty"),
        normalize_br_number("unit_price").alias("unit_price"),
    )


def cost_per_recipe_normalized(lines: DataFrame, position: str = "row_no") -> DataFrame:
    """Cost per recipe after number cleaning, skipping lines that stay unreadable.

    Columns: recipe, total_cost (null when no line is usable), lines_used, lines_skipped.
    """
    n = normalize_cost_numbers(lines, position).filter(F.col("recipe").isNotNull())
    used = F.col("qty").isNotNull() & F.col("unit_price").isNotNull()
    return n.groupBy("recipe").agg(
        F.sum(F.when(used, (F.col("qty") * F.col("unit_price")).cast(LINE_COST))).cast(COST_TOTAL).alias("total_cost"),
        F.count_if(used).alias("lines_used"),
        F.count_if(~used).alias("lines_skipped"),
    )


def margin_analysis(billing: DataFrame, flagged: DataFrame) -> DataFrame:
    """Billed revenue less recipe cost per billed recipe.

    Columns: recipe, revenue (exact, 0 when every revenue is null), total_cost (null when
    the recipe has no cost lines or invalid ones), margin, margin_pct. Billing is reduced
    to one row per recipe before the join, so the join shuffles aggregates, not invoices.
    """
    revenue = (
        billing.filter(F.col("recipe").isNotNull())
        .groupBy("recipe")
        .agg(money_total("revenue").alias("revenue"))
    )
    costs = flagged.select("recipe", "total_cost")
    joined = revenue.join(costs, "recipe", "left")
    # Operands narrowed so the difference keeps all 12 fraction digits (Spark would drop
    # scale to fit a 38-digit result); 24 integer digits leave ample headroom for money.
    margin = (
        F.col("revenue").cast(DecimalType(26, 2)) - F.col("total_cost").cast(DecimalType(36, 12))
    ).cast(COST_TOTAL)
    return joined.select(
        "recipe",
        "revenue",
        "total_cost",
        margin.alias("margin"),
        F.when(
            F.col("revenue") != 0,
            margin.cast("double") / F.col("revenue").cast("double") * 100,
        ).alias("margin_pct"),
    )
