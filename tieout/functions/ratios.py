"""Ratios and percentages with exact rounding.

Double arithmetic rounds 23/160 to 14.37% instead of 14.38%, and decimal division adds an intermediate rounding step.
These values are compared with thresholds to assign labels, so they are computed with integer division instead.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when
from pyspark.sql.types import DecimalType

from tieout.schemas import PERCENT

WIDE_INTEGER = DecimalType(38, 0)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient of two numbers or two intervals, truncated towards zero."""
    return call_function("div", dividend, divisor)


def rounded_ratio(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Divide an integer by a non-negative integer, rounding half away from zero to ``result_type``.

    The result is null if the denominator is zero.
    """
    dividend = numerator.cast(WIDE_INTEGER)
    divisor = when(denominator != 0, denominator.cast(WIDE_INTEGER))
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    unscaled_value = integer_divide(
        dividend * (2 * 10**result_type.scale) + rounding_offset, divisor * 2
    )
    return (unscaled_value * lit(Decimal(1).scaleb(-result_type.scale))).cast(
        result_type
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage rounded to two decimal places, or null if ``denominator`` is zero."""
    return rounded_ratio(numerator.cast(WIDE_INTEGER) * 100, denominator, PERCENT)
