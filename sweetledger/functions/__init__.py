"""Column expressions shared by the operators."""

from sweetledger.functions.money import brl_text, cents, from_cents, money_mean, money_total, present
from sweetledger.functions.numbers import (
    COST_DECIMAL,
    is_plain_integer,
    is_plain_number,
    normalize_br_number,
    parse_plain_decimal,
    trimmed,
)
from sweetledger.functions.text import any_column_matches

__all__ = [
    "COST_DECIMAL",
    "any_column_matches",
    "brl_text",
    "is_plain_integer",
    "is_plain_number",
    "cents",
    "from_cents",
    "money_mean",
    "money_total",
    "normalize_br_number",
    "parse_plain_decimal",
    "present",
    "trimmed",
]
