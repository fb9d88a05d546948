"""Resolving required columns by name, ignoring case."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweetledger.errors import MissingColumnError


def resolve_columns(df: DataFrame, required: Sequence[str]) -> dict[str, int]:
    """Map each required name to the index of the column holding it, ignoring case.

    Headers are lower-cased but not trimmed. When two headers fold to the same name the
    last one wins. Names are checked in the given order and the first missing one raises
    ``MissingColumnError`` ("missing required column").
    """
    index = {name.lower(): i for i, name in enumerate(df.columns)}
    found = {}
    for name in required:
        if name.lower() not in index:
            raise MissingColumnError(f"table is missing required column '{name}'")
        found[name] = index[name.lower()]
    return found


def select_required(df: DataFrame, required: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Project the required columns under their canonical names, plus ``keep`` columns.

    Columns are taken by position, so headers that differ only in case never make an
    ambiguous reference.
    """
    wanted = resolve_columns(df, list(required) + list(keep))
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"_c{i}").alias(name) for name, i in wanted.items()])
