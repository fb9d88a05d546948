"""One name for all spellings of a recipe.

Costs and billing name recipes as people typed them: upper or lower case, stray spaces around,
accents as one character or as a letter and a mark. Jobs that compare texts exactly take these
for different recipes; ``unify_names`` maps each spelling to the one most in use.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """The text in Unicode's composed form (NFC)."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def same_name(text: Column | str) -> Column:
    """What two spellings of one name have in common: composed, without outer spaces, lower case."""
    return F.lower(F.trim(composed(text)))


def unify_names(texts: DataFrame, column: str = "recipe") -> DataFrame:
    """(<column>, unified, uses) for each distinct text of ``column``; nulls are left out.

    ``uses`` counts its rows. ``unified`` is the text with the most uses of those that name the
    same, the first in byte order where several have as many. Only distinct texts are compared,
    so composing them costs a Python call for each spelling and not for each row.
    """
    used = texts.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("uses"))
    keyed = used.withColumn("_name", same_name(column))
    best = keyed.groupBy(F.col("_name").alias("_shared")).agg(F.min(F.struct(-F.col("uses"), column)).alias("_best"))
    # A plain equality would have Spark compose every text once more, to look for nulls.
    return keyed.join(best, F.col("_name").eqNullSafe(F.col("_shared"))).select(column, F.col(f"_best.{column}").alias("unified"), "uses")
