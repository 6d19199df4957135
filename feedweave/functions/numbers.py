"""Strict number typing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent.
DECIMAL = r"^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?$"


def parse_decimal(text: Column) -> Column:
    """Trimmed decimal text -> double; anything else (thousands commas, '-', 'N/A') -> null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def price_usd(text: Column) -> Column:
    return parse_decimal(text)


def price_irr(text: Column) -> Column:
    """Rial price: thousands commas removed, then parsed."""
    return parse_decimal(F.replace(text, F.lit(","), F.lit("")))


def delta_percentage(text: Column) -> Column:
    """Change in percent: the '%' sign removed, value not divided by 100."""
    return parse_decimal(F.replace(text, F.lit("%"), F.lit("")))
