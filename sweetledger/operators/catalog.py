"""Catalogue and raw-material figures, category filters and first-seen order.

Category text is compared exactly: no trimming, case folding or Unicode normalisation,
so 'Bolos', 'bolos', 'Bolos ' and a decomposed accent are different categories, and ''
is a category. Where null counts as a value it is said so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sweetledger.errors import MissingColumnError
from sweetledger.functions.money import present
from sweetledger.operators.ordering import first_rows, materialize, with_position


def distinct_with_null(c: str):
    """Aggregate: distinct values of ``c``, counting null as one value when present."""
    return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def category_counts(products: DataFrame, category: str = "category") -> DataFrame:
    """Rows per non-null category, most frequent first, then by binary text order.

    Columns: rank, category, product_count.
    """
    counts = (
        products.filter(F.col(category).isNotNull())
        .groupBy(F.col(category).alias("category"))
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    ranked = with_position(counts, [F.col("product_count").desc(), F.col("category").asc()], "rank")
    return ranked.select("rank", "category", "product_count")


def categories_in_order(
    products: DataFrame, category: str = "category", position: str = "product_id"
) -> DataFrame:
    """Distinct categories (null included) in order of first appearance.

    Columns: seq, category, first_product_id.
    """
    first = products.groupBy(F.col(category).alias("category")).agg(
        F.min(position).alias("first_product_id")
    )
    ordered = with_position(first, ["first_product_id"], "seq")
    return ordered.select("seq", "category", "first_product_id")


def first_categories(
    products: DataFrame, k: int = 5, category: str = "category", position: str = "product_id"
) -> DataFrame:
    """The first ``k`` categories seen (all when fewer): seq, category, first_product_id."""
    first = products.groupBy(F.col(category).alias("category")).agg(
        F.min(position).alias("first_product_id")
    )
    top = first_rows(first, ["first_product_id"], k, "seq")
    return top.select(F.col("seq").cast("long").alias("seq"), "category", "first_product_id")


def filter_categories(
    products: DataFrame, selected: Sequence[str | None], category: str = "category"
) -> DataFrame:
    """Rows whose category equals a selected value exactly; null matches a selected None.

    An empty selection keeps every row. The ``isin`` test reaches the Parquet scan.
    """
    values = [v for v in selected if v is not None]
    if not selected:
        return products
    cond = F.col(category).isin(values) if values else F.lit(False)
    if any(v is None for v in selected):
        cond = cond | F.col(category).isNull()
    return products.filter(cond)


def default_category_view(
    products: DataFrame, k: int = 5, category: str = "category", position: str = "product_id"
) -> DataFrame:
    """The rows in the first ``k`` categories seen, null matching null; rows unchanged."""
    chosen = first_categories(products, k, category, position).select(
        F.col("category").alias("_chosen")
    )
    # At most k rows, so broadcasting it is bounded by the parameter, not by the data.
    return products.join(
        F.broadcast(chosen), products[category].eqNullSafe(F.col("_chosen")), "left_semi"
    )


#: Headers that name a price column, compared ignoring case.
PRICE_HEADERS = ("preco", "preço")


def price_column(df: DataFrame) -> str | None:
    """The first column headed 'preco' or 'preço' in any case, or None."""
    for name in df.columns:
        if name.lower() in PRICE_HEADERS:
            return name
    return None


def mean_price(df: DataFrame, price: str | None = None) -> DataFrame:
    """Unweighted mean of the price column (found by header when not given).

    Missing and NaN prices are skipped. A text column raises ``TypeError``, as a column
    holding a blank or a word cannot be averaged. Column: mean_price.
    """
    name = price or price_column(df)
    if name is None:
        raise MissingColumnError("table is missing required column 'preco'")
    if not isinstance(df.schema[name].dataType, NumericType):
        raise TypeError(f"column '{name}' is not numeric")
    return df.agg(F.avg(present(F.col(f"`{name}`"))).alias("mean_price"))


def _stats(df: DataFrame, count_name: str, distinct_col: str, distinct_name: str, price: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_distinct(F.col(distinct_col)).alias(distinct_name),
        F.avg(present(price)).alias("mean_price"),
    ).filter(F.col(count_name) > 0)


def product_stats(products: DataFrame, category: str = "category", price: str = "price") -> DataFrame:
    """products, categories (distinct non-null), mean_price; no row for an empty table."""
    return _stats(products, "products", category, "categories", price)


def raw_material_stats(items: DataFrame, unit: str = "unit", price: str = "price") -> DataFrame:
    """items, units (distinct non-null, exact text), mean_price; no row for an empty table."""
    return _stats(items, "items", unit, "units", price)


def category_distribution_products(
    products: DataFrame, category: str = "category", price: str = "price"
) -> DataFrame:
    """Per category (null its own group): product_count, mean_price, share_pct of rows."""
    per = products.groupBy(F.col(category).alias("category")).agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg(present(price)).alias("mean_price"),
    )
    # Checkpointed so the total and the rows share one scan of the catalogue; it holds
    # one row per category.
    per = materialize(per)
    total = per.agg(F.sum("product_count").alias("_total"))
    return per.crossJoin(total).select(
        "category",
        "product_count",
        "mean_price",
        (F.col("product_count") / F.col("_total") * 100).alias("share_pct"),
    )


def category_summary_reconciliation(summary: DataFrame, products: DataFrame) -> DataFrame:
    """Hand-kept category figures beside those computed from the catalogue.

    One row per non-null category in either table: typed_count, typed_mean,
    product_count (0 when absent), mean_price, count_diff.
    """
    computed = category_distribution_products(products).filter(F.col("category").isNotNull())
    typed = summary.filter(F.col("category").isNotNull()).select(
        "category",
        F.col("product_count").alias("typed_count"),
        F.col("mean_price").alias("typed_mean"),
    )
    joined = typed.join(computed.drop("share_pct"), "category", "full_outer")
    return joined.select(
        "category",
        "typed_count",
        "typed_mean",
        F.coalesce("product_count", F.lit(0)).alias("product_count"),
        "mean_price",
        (F.col("typed_count") - F.coalesce("product_count", F.lit(0))).alias("count_diff"),
    )


def raw_material_units(items: DataFrame, unit: str = "unit", price: str = "price") -> DataFrame:
    """Per unit text as typed (null its own group; no conversion between units): items and
    mean purchase price over present prices."""
    return items.groupBy(F.col(unit).alias("unit")).agg(
        F.count(F.lit(1)).alias("items"), F.avg(present(price)).alias("mean_price")
    )
