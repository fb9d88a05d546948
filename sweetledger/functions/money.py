"""Money values: exact sums and Brazilian currency text.

Sale values and prices are doubles holding amounts with two decimals. A present value is
read as a whole number of cents, ``rint(value * 100)`` (a finer digit rounds to the
nearest cent), and sums add those cents as 64-bit integers: exact, independent of how
rows are partitioned or in which order partial sums meet, and several times cheaper than
building a decimal per row. Totals become ``decimal(38,2)`` once per group. NaN counts as
missing, like null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Type of a total of money values.
MONEY_TOTAL = DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """The double value with NaN turned into null."""
    v = _col(c)
    return F.when(~F.isnan(v), v)


def cents(c: Column | str) -> Column:
    """A present money double as a whole number of cents (long); null when missing."""
    return F.rint(present(c) * 100).cast("long")


def from_cents(total: Column) -> Column:
    """A number of cents (e.g. a sum of ``cents``) as ``decimal(38,2)``."""
    return (total.cast(DecimalType(38, 0)) / F.lit(100)).cast(MONEY_TOTAL)


def money_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of present money values, null when none is present."""
    return from_cents(F.sum(cents(c)))


def money_total(c: Column | str) -> Column:
    """Aggregate: exact sum of present money values, 0 when none is present."""
    return from_cents(F.coalesce(F.sum(cents(c)), F.lit(0)))


def mean_of_cents(total_cents: Column, count: Column) -> Column:
    """Mean money value as a double from a sum of cents and a count (null when 0)."""
    # A long fits in decimal(20,0), which leaves the quotient 18 fraction digits.
    return (total_cents.cast(DecimalType(20, 0)) / count / F.lit(100)).cast("double")


def money_mean(c: Column | str) -> Column:
    """Aggregate: mean of present money values as a double, null when none is present."""
    return mean_of_cents(F.sum(cents(c)), F.count(present(c)))


def brl_text(c: Column | str) -> Column:
    """Render a number as Brazilian currency: 'R$ 1.234,50', 'R$ -1.234,50'.

    The value goes through a binary double and is rounded to cents as the double rounds,
    so 2.675 shows as 'R$ 2,67'. Null stays null.
    """
    v = _col(c).cast("double")
    return F.concat(F.lit("R$ "), F.translate(F.format_number(v, 2), ",.", ".,"))
