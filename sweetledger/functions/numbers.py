"""Reading numbers typed into spreadsheet cells.

Cost cells arrive as text. A cell is a *plain number* when its text, with surrounding
white space removed, is a decimal literal: an optional sign, digits, an optional '.'
followed by digits, and an optional e/E exponent. Blanks, NaN, Infinity, comma decimals,
currency signs and any other text are not numbers.

Plain numbers become ``decimal(18,6)``: 12 integer and 6 fraction digits. Extra fraction
digits round half away from zero; a value with more than 12 integer digits does not fit
and counts as invalid. Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Exact type of a quantity or a unit price.
COST_DECIMAL = DecimalType(18, 6)

# Decimal literal: sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Whole number: sign and digits only.
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# The same, with white space allowed at either end (tested on the raw cell).
PADDED_NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
PADDED_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A literal whose digits are all zero: zero whatever its exponent.
PADDED_ZERO_PATTERN = r"^\s*[+-]?0+(\.0+)?([eE][+-]?[0-9]+)?\s*$"
# White space at either end of a cell.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The cell text without white space at either end (null stays null)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_plain_number(c: Column | str) -> Column:
    """True when the trimmed text is a decimal literal; null for a null cell."""
    return _col(c).rlike(PADDED_NUMBER_PATTERN)


def is_plain_integer(c: Column | str) -> Column:
    """True when the trimmed text is a sign and digits only; null for a null cell."""
    return _col(c).rlike(PADDED_INTEGER_PATTERN)


def parse_plain_decimal(c: Column | str, dtype: DecimalType = COST_DECIMAL) -> Column:
    """The cell as an exact decimal, or null when it is not a plain number that fits.

    Values round half away from zero to the type's scale. The grammar is checked on the
    raw cell and Spark's decimal cast ignores the surrounding white space, so no trimmed
    copy of the cell is built.
    """
    cell = _col(c)
    # Spark counts a zero's exponent as integer digits ('0e20' overflows); a zero is zero.
    zero = F.when(cell.rlike(PADDED_ZERO_PATTERN), F.lit(0).cast(dtype))
    return F.when(cell.rlike(PADDED_NUMBER_PATTERN), F.coalesce(cell.try_cast(dtype), zero))


def normalize_br_number(c: Column | str, dtype: DecimalType = COST_DECIMAL) -> Column:
    """Read a cell written in Brazilian style ('R$ 1.234,56') or plain style ('2.5E2').

    Steps: trim white space; drop a leading 'R$' and the spaces after it; when the text
    then holds a ',', remove every '.' and read ',' as the decimal mark. The result must
    be a plain number, otherwise the value is null.
    """
    text = F.regexp_replace(trimmed(c), r"^R\$\s*", "")
    text = F.when(
        text.contains(","), F.translate(F.translate(text, ".", ""), ",", ".")
    ).otherwise(text)
    return parse_plain_decimal(text, dtype)
