"""Page reports: the figures each page of the shop's dashboard shows.

Each report is one fused aggregate per table, so a page's cards cost one scan of each
table they read rather than one job per card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweetledger.functions.money import brl_text, money_mean, money_total, present
from sweetledger.operators.catalog import distinct_with_null


def dashboard_kpis(products: DataFrame, sales: DataFrame, category: str = "category", value: str = "value") -> DataFrame:
    """products, sales, sales_value, categories (null counted as a value).

    No row when the catalogue is empty; an empty sales log gives 0 and 0.
    """
    p = products.agg(
        F.count(F.lit(1)).alias("products"), distinct_with_null(category).alias("categories")
    ).filter(F.col("products") > 0)
    s = sales.agg(F.count(F.lit(1)).alias("sales"), money_total(value).alias("sales_value"))
    return p.crossJoin(s).select("products", "sales", "sales_value", "categories")


def currency_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its Brazilian currency text."""
    return df.select(*[brl_text(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def recipe_cost_report(ranked: DataFrame) -> DataFrame:
    """rank, recipe, cost (double) and cost_text (Brazilian currency) from a ranking."""
    cost = F.col("total_cost").cast("double")
    return ranked.select("rank", "recipe", cost.alias("cost"), brl_text(cost).alias("cost_text"))


#: Cards per page, in display order: (page, card, figure, money?).
PAGE_CARDS = (
    ("dashboard", "products", "d_products", False),
    ("dashboard", "sales", "d_sales", False),
    ("dashboard", "sales_value", "d_sales_value", True),
    ("dashboard", "categories", "d_categories", False),
    ("products", "products", "p_products", False),
    ("products", "categories", "p_categories", False),
    ("products", "mean_price", "p_mean_price", True),
    ("raw_materials", "items", "r_items", False),
    ("raw_materials", "units", "r_units", False),
    ("raw_materials", "mean_price", "r_mean_price", True),
    ("sales", "sales", "s_sales", False),
    ("sales", "total_value", "s_total_value", True),
    ("sales", "mean_value", "s_mean_value", True),
    ("costs", "recipes", "c_recipes", False),
    ("costs", "grand_total", "c_grand_total", True),
    ("costs", "mean_cost", "c_mean_cost", True),
)


def page_figures_row(
    products: DataFrame, sales: DataFrame, raw_materials: DataFrame, flagged: DataFrame
) -> DataFrame:
    """One row holding every page's figures, each table aggregated once.

    A figure is null where its page shows nothing: the dashboard and product page without
    products, the sales page without sales, the raw-material page without items, the cost
    page without costed recipes.
    """
    p = products.agg(
        F.count(F.lit(1)).alias("_np"),
        F.count_distinct(F.col("category")).alias("_cats"),
        F.max(F.when(F.col("category").isNull(), 1).otherwise(0)).alias("_null_cat"),
        F.avg(present("price")).alias("_price"),
    )
    s = sales.agg(
        F.count(F.lit(1)).alias("_ns"),
        money_total("value").alias("_sv"),
        money_mean("value").alias("_smean"),
    )
    r = raw_materials.agg(
        F.count(F.lit(1)).alias("_nr"),
        F.count_distinct(F.col("unit")).alias("_units"),
        F.avg(present("price")).alias("_rprice"),
    )
    costed = flagged.filter(F.col("total_cost").isNotNull())
    c = costed.agg(F.count(F.lit(1)).alias("_nc"), F.sum("total_cost").alias("_ct"))
    has_p, has_s, has_r, has_c = (F.col(n) > 0 for n in ("_np", "_ns", "_nr", "_nc"))
    return p.crossJoin(s).crossJoin(r).crossJoin(c).select(
        F.when(has_p, F.col("_np")).alias("d_products"),
        F.when(has_p, F.col("_ns")).alias("d_sales"),
        F.when(has_p, F.col("_sv")).alias("d_sales_value"),
        F.when(has_p, F.col("_cats") + F.col("_null_cat")).alias("d_categories"),
        F.when(has_p, F.col("_np")).alias("p_products"),
        F.when(has_p, F.col("_cats")).alias("p_categories"),
        F.when(has_p, F.col("_price")).alias("p_mean_price"),
        F.when(has_r, F.col("_nr")).alias("r_items"),
        F.when(has_r, F.col("_units")).alias("r_units"),
        F.when(has_r, F.col("_rprice")).alias("r_mean_price"),
        F.when(has_s, F.col("_ns")).alias("s_sales"),
        F.when(has_s, F.col("_sv")).alias("s_total_value"),
        F.when(has_s, F.col("_smean")).alias("s_mean_value"),
        F.when(has_c, F.col("_nc")).alias("c_recipes"),
        F.when(has_c, F.col("_ct")).alias("c_grand_total"),
        F.when(has_c, (F.col("_ct") / F.col("_nc")).cast("double")).alias("c_mean_cost"),
    )


def page_cards(figures: DataFrame) -> DataFrame:
    """Every card as display text: page, card, value_text.

    ``figures`` is the one-row frame of ``page_figures_row``. Counts show as digits, money
    as Brazilian currency; a card whose figure is null is absent.
    """
    structs = [
        F.struct(
            F.lit(page).alias("page"),
            F.lit(card).alias("card"),
            (brl_text(F.col(src)) if is_money else F.col(src).cast("string")).alias("value_text"),
        )
        for page, card, src, is_money in PAGE_CARDS
    ]
    cards = figures.select(F.explode(F.array(*structs)).alias("c")).select("c.*")
    return cards.filter(F.col("value_text").isNotNull())
