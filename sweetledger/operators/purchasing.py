"""Recipe costs against purchase prices, and how those prices moved.

Cost lines name an ingredient and what it was thought to cost. A hand-kept table says which
purchased item an ingredient is and how much of it one purchase yields, so a line can be priced
anew: quantity x purchase price / yield.

Lines are summed up per recipe and ingredient before they meet the items, since a priced cost
grows with the quantity alone. What is joined then has a row for each ingredient of a recipe,
however many lines it has. Sugar is still in most recipes: where the items are too many to
broadcast, Spark's adaptive joins split such an ingredient over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweetledger.functions.money import present
from sweetledger.functions.numbers import parse_plain_decimal
from sweetledger.operators.billing import month_of
from sweetledger.operators.costing import COST_TOTAL, LINE_COST, costed_recipes


def _ingredients(lines: DataFrame) -> DataFrame:
    """(recipe, ingredient, lines, qty, line_cost): sums over the valid lines of each recipe's ingredient."""
    qty, price = parse_plain_decimal("qty"), parse_plain_decimal("unit_price")
    parsed = lines.filter(F.col("recipe").isNotNull()).select("recipe", "ingredient", qty.alias("qty"), price.alias("unit_price"))
    valid = parsed.filter("qty is not null and unit_price is not null")
    return valid.groupBy("recipe", "ingredient").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"), F.sum((F.col("qty") * F.col("unit_price")).cast(LINE_COST)).cast(COST_TOTAL).alias("line_cost")
    )


def _yielding(ingredient_items: DataFrame) -> DataFrame:
    """The ingredients of which a purchase gives something: ingredient, item_id, yield_qty."""
    usable = F.col("item_id").isNotNull() & (present("yield_qty") > 0)
    return ingredient_items.filter(usable).select("ingredient", "item_id", "yield_qty")


def recipe_cost_vs_purchase(lines: DataFrame, ingredient_items: DataFrame, raw_materials: DataFrame) -> DataFrame:
    """Each recipe's typed cost beside the cost at current purchase prices, over the same lines.

    Lines whose ingredient has no known item, yield or price are counted in ``unpriced_lines``
    and in neither cost. Columns: recipe, priced_lines, unpriced_lines, typed_cost,
    purchase_cost, diff_pct (null without priced lines or for a typed cost of 0).
    """
    prices = raw_materials.select("item_id", present("price").alias("price")).filter("price is not null")
    items = _yielding(ingredient_items).join(prices, "item_id").select("ingredient", (F.col("price") / F.col("yield_qty")).alias("unit_cost"))
    joined = _ingredients(lines).join(items, "ingredient", "left")
    priced = F.col("unit_cost").isNotNull()
    found = joined.groupBy("recipe").agg(
        F.coalesce(F.sum(F.when(priced, F.col("lines"))), F.lit(0)).alias("priced_lines"),
        F.coalesce(F.sum(F.when(~priced, F.col("lines"))), F.lit(0)).alias("unpriced_lines"),
        F.sum(F.when(priced, F.col("line_cost"))).cast(COST_TOTAL).alias("typed_cost"),
        F.sum(F.col("qty").cast("double") * F.col("unit_cost")).alias("purchase_cost"),
    )
    typed = F.col("typed_cost").cast("double")
    return found.withColumn("diff_pct", F.when(F.col("typed_cost") != 0, (F.col("purchase_cost") - typed) / typed * 100))


def price_changes(exports: DataFrame) -> DataFrame:
    """Each item's first known purchase price, and every later one that differs from the one before.

    ``exports`` holds successive exports of the raw materials. Rows without a price are passed
    over: they neither end a price nor begin one. Columns: row_no, item_id, exported_at, price,
    prev_price, change_pct (null on the first price and after a price of 0).
    """
    history = Window.partitionBy("item_id").orderBy("exported_at", "row_no")
    priced = exports.select("row_no", "item_id", "exported_at", present("price").alias("price")).filter("price is not null")
    changed = priced.withColumn("prev_price", F.lag("price").over(history)).filter("prev_price is null or price != prev_price")
    percent = F.when(F.col("prev_price") != 0, (F.col("price") - F.col("prev_price")) / F.col("prev_price") * 100)
    return changed.withColumn("change_pct", percent)


def ingredient_spend_by_month(billing: DataFrame, lines: DataFrame, ingredient_items: DataFrame, exports: DataFrame) -> DataFrame:
    """How much of each ingredient the billed recipes took per month, and what buying it cost.

    An invoice takes its quantity times the recipe's lines; credit notes take nothing. The
    price is the item's last known one from an export before the month's end. Columns: month,
    ingredient, used_qty, item_id, purchases, price, spend; what is not known is null.
    """
    credit = F.coalesce(present("revenue") < 0, F.lit(False))
    invoiced = billing.filter(F.col("recipe").isNotNull() & ~credit)
    billed = invoiced.groupBy(month_of("billed_at").alias("month"), "recipe").agg(F.sum("qty").cast("decimal(12,0)").alias("units"))
    typed = lines.filter(F.col("recipe").isNotNull()).select("recipe", "ingredient", parse_plain_decimal("qty").alias("qty")).filter("qty is not null")
    per_unit = typed.groupBy("recipe", "ingredient").agg(F.sum("qty").cast("decimal(25,6)").alias("qty"))
    used = billed.join(per_unit, "recipe").groupBy("month", "ingredient").agg(F.sum(F.col("units") * F.col("qty")).cast("decimal(38,6)").alias("used_qty"))
    items = ingredient_items.select("ingredient", "item_id", F.when(present("yield_qty") > 0, F.col("yield_qty")).alias("yield_qty"))
    bought = used.join(items, "ingredient", "left").withColumn("purchases", F.when(F.col("item_id").isNotNull(), F.col("used_qty").cast("double") / F.col("yield_qty")))

    # The last price of each month with one, and the months in which the item is used, in one order.
    known = exports.select("item_id", "exported_at", "row_no", present("price").alias("price")).filter("price is not null")
    monthly = known.groupBy("item_id", month_of("exported_at").alias("month")).agg(F.max_by("price", F.struct("exported_at", "row_no")).alias("price"))
    asked = bought.filter("item_id is not null").select("item_id", "month").distinct()
    so_far = Window.partitionBy("item_id").orderBy("month")  # rows of one month see each other
    prices = monthly.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    prices = prices.withColumn("price", F.max_by("price", F.when(F.col("price").isNotNull(), F.col("month"))).over(so_far)).filter("asked").drop("asked")
    return bought.join(prices, ["item_id", "month"], "left").select("month", "ingredient", "used_qty", "item_id", "purchases", "price", (F.col("purchases") * F.col("price")).alias("spend"))


def recipe_cost_history(lines: DataFrame, flagged: DataFrame, ingredient_items: DataFrame, exports: DataFrame) -> DataFrame:
    """Each costed recipe's ingredient cost at the purchase prices of every export.

    Lines whose ingredient has no price at an export keep their typed cost there. Columns:
    recipe, exported_at, lines, priced_lines, cost, and ratio, the cost over that of the export
    before: null on the first, after a cost of 0, and where other lines were priced then.
    """
    known = exports.select("item_id", "exported_at", "row_no", present("price").alias("price")).filter("price is not null")
    prices = known.groupBy("item_id", "exported_at").agg(F.max_by("price", "row_no").alias("price"))
    # An item's price holds until the next export that has one for it.
    held = prices.withColumn("until", F.lead("exported_at").over(Window.partitionBy("item_id").orderBy("exported_at")))
    costs = held.join(_yielding(ingredient_items), "item_id").groupBy("ingredient")
    costs = costs.agg(F.collect_list(F.struct("exported_at", "until", (F.col("price") / F.col("yield_qty")).alias("unit_cost"))).alias("costs"))
    times = F.broadcast(exports.agg(F.sort_array(F.collect_set("exported_at")).alias("times")))  # one row, a time for each export

    def cost_at(time: Column) -> Column:
        holds = F.filter("costs", lambda c: (c["exported_at"] <= time) & (c["until"].isNull() | (c["until"] > time)))
        return F.get(holds, F.lit(0))["unit_cost"]

    unit_costs = costs.crossJoin(times).select("ingredient", F.transform("times", cost_at).alias("unit_costs"))
    parts = _ingredients(lines).join(costed_recipes(flagged).select("recipe"), "recipe", "left_semi").join(unit_costs, "ingredient", "left")
    at = parts.crossJoin(times).select("*", F.posexplode("times").alias("i", "exported_at")).withColumn("unit_cost", F.get("unit_costs", "i"))
    cost = F.coalesce(F.col("qty").cast("double") * F.col("unit_cost"), F.col("line_cost").cast("double"))
    priced = F.coalesce(F.sum(F.when(F.col("unit_cost").isNotNull(), F.col("lines"))), F.lit(0))
    totals = at.groupBy("recipe", "exported_at").agg(F.sum("lines").alias("lines"), priced.alias("priced_lines"), F.sum(cost).alias("cost"))
    before = Window.partitionBy("recipe").orderBy("exported_at")
    comparable = (F.lag("cost").over(before) != 0) & (F.lag("priced_lines").over(before) == F.col("priced_lines"))
    return totals.withColumn("ratio", F.when(comparable, F.col("cost") / F.lag("cost").over(before)))

