"""Ratios rounded with exact arithmetic, so floating-point error never affects published rates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, rint, when


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers, rounding half away from zero to `scale` decimal places. Division by zero returns null."""
    dividend, divisor = (
        F.abs(operand.cast("decimal(38,0)")) for operand in (numerator, denominator)
    )
    unscaled = call_function(
        "div", dividend * (2 * 10**scale) + divisor, when(divisor != 0, divisor * 2)
    )
    is_negative = (numerator < 0) != (denominator < 0)
    return when(is_negative, -unscaled).otherwise(unscaled) * lit(
        Decimal(1).scaleb(-scale)
    )


def percent(count_col: str, total_col: str) -> Column:
    """Return `count_col` as a percentage of `total_col`, rounded to two decimal places."""
    return rounded_ratio(col(count_col) * 100, col(total_col), 2).cast("decimal(5,2)")


def to_hundredths(column: str) -> Column:
    """Convert a value with two decimal places to integer hundredths, so sums are exact and order-independent."""
    return rint(col(column) * 100).cast("bigint")
