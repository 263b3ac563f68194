"""Numeric column helpers: missing-value rules, guarded division and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")

# Plain decimal text: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def finite(c: Column) -> Column:
    """The value when it is a finite number; NULL for NULL, NaN and infinity."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def zero_if_missing(c: Column) -> Column:
    """0.0 for NULL and NaN, the value otherwise (infinity is kept)."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def safe_div(numerator: Column, divisor: Column) -> Column:
    """numerator / divisor, NULL when the divisor is zero or NULL.

    Written as a guard rather than relying on ANSI settings, so the result is the same whether
    the session raises or returns NULL on a zero divisor.
    """
    return F.when(divisor != F.lit(0.0), numerator / divisor)


def parse_amount_text(text: Column) -> tuple[Column, Column]:
    """Convert vendor amount text to (value, bad).

    Surrounding white space is removed. Decimal text converts to its number and ``NaN`` to NaN.
    NULL stays NULL and is not bad; any other text gives NULL and is bad.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    is_number = trimmed.rlike(NUMBER_PATTERN)
    value = (
        F.when(trimmed == F.lit("NaN"), F.lit(float("nan")))
        .when(is_number, trimmed.try_cast("double"))
    )
    bad = text.isNotNull() & (trimmed != F.lit("NaN")) & ~is_number
    return value, bad


def round_half_up_ratio(numerator: Column, denominator: Column, scale: int = 100) -> Column:
    """Round numerator / denominator half away from zero to 1/scale, exactly, as a double.

    Both inputs are integers (for example a sum of scores in hundredths and a row count), so the
    result depends neither on row order nor on floating-point error, even at a .5 boundary.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    a = F.abs(n) * 2 + d
    b = d * 2
    # Integer floor division: a - a % b is an exact multiple of b, so the quotient is exact.
    units = ((a - a % b) / b).cast("decimal(38,0)")
    return (F.signum(n) * units.cast("double") / F.lit(float(scale))).cast("double")
