"""Money and exact rounding expressions.

Raw money is an integer number of micros (currency units times 1,000,000).
Reports round half away from zero ("half-up") at a fixed scale. Ratios are
rounded from exact integer arithmetic, so no intermediate decimal scale or
floating point can push a value across a rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.sources.schemas import MONEY

MICROS_PER_UNIT = 1_000_000
_WIDE_INT = T.DecimalType(38, 0)


def micros_to_currency(col: Column | str) -> Column:
    """Micros (number or integer text) to currency units, rounded half-up to cents.

    Text that is not a number becomes NULL instead of failing the job.
    """
    micros = F.col(col) if isinstance(col, str) else col
    exact = micros.try_cast(T.DecimalType(20, 0)) / F.lit(MICROS_PER_UNIT)
    return F.round(exact, 2).cast(MONEY)


def integer_text(col: Column | str, type_name: str = "int") -> Column:
    """Integer text (such as ``units_sold``) to a number; other text becomes NULL."""
    text = F.col(col) if isinstance(col, str) else col
    return text.try_cast(type_name)


def round_ratio(numerator: Column, denominator: Column, scale: int,
                result_type: T.DecimalType | None = None) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` decimals.

    Both operands must be exact (integers or decimals of a common scale); the
    quotient is formed by integer division on 38-digit decimals. A zero or NULL
    denominator gives NULL.
    """
    result_type = result_type or T.DecimalType(18, scale)
    num = numerator.cast(T.DecimalType(38, 6))
    den = denominator.cast(T.DecimalType(38, 6))
    power = 10 ** scale
    scaled = F.abs(num) * F.lit(2 * power) + F.abs(den)
    quotient = _integral_divide(scaled, F.abs(den) * F.lit(2))
    signed = F.when((num < 0) != (den < 0), -quotient).otherwise(quotient)
    value = (signed.cast(_WIDE_INT) / F.lit(power)).cast(result_type)
    return F.when(den != 0, value)


def _integral_divide(a: Column, b: Column) -> Column:
    """Exact integer part of a / b (SQL ``div``), with no rounded intermediate."""
    return F.call_function("div", a, b)


def percent(part: Column, whole: Column, scale: int) -> Column:
    """100 x part / whole, rounded half-up to ``scale`` decimals; NULL if whole is 0."""
    return round_ratio(part * F.lit(100), whole, scale)
