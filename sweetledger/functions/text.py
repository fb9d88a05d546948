"""Text search over whole rows."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def any_column_matches(
    df: DataFrame, pattern: str, columns: Iterable[str] | None = None, text_only: bool = False
) -> Column:
    """True when the text of at least one column matches ``pattern`` (Java regex).

    The match is case-sensitive and may start anywhere in the value. Null never matches.
    Non-text columns are compared through their string rendering unless ``text_only``.
    """
    names = list(columns) if columns is not None else df.columns
    fields = {f.name: f.dataType for f in df.schema.fields}
    tests = []
    for name in names:
        if isinstance(fields[name], StringType):
            tests.append(F.coalesce(F.col(name).rlike(pattern), F.lit(False)))
        elif not text_only:
            tests.append(F.coalesce(F.col(name).cast("string").rlike(pattern), F.lit(False)))
    if not tests:
        return F.lit(False)
    return reduce(lambda a, b: a | b, tests)
