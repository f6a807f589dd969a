"""Strict number parsing and NumPy-compatible rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A plain integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def is_decimal_text(text: Column) -> Column:
    """True when the text is a plain decimal number with no surrounding spaces."""
    return text.rlike(DECIMAL_PATTERN)


def strict_double(text: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def strict_int(text: Column) -> Column:
    """The text as an int when it is a plain integer that fits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round in double arithmetic the NumPy way: scale, round half to even, unscale.

    ``rint`` works on the scaled double, so 19.994999999999997 gives 19.99 and
    1.015 gives 1.01; exact decimal rounding (``bround``) would differ.
    """
    scale = float(10**digits)
    return F.rint(value * F.lit(scale)) / F.lit(scale)
