"""Ratios that are rounded once, half away from zero, from their exact value.

Spark's `avg` and decimal division round to an intermediate scale first, and doubles cannot represent most
cent amounts exactly. Either can change a reported value by one unit in the last place.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def truncating_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide integers or decimals, truncating the quotient toward zero."""
    return F.call_function("div", numerator, F.lit(denominator))


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Return `numerator / denominator` as decimal(precision, scale), or null if the denominator is 0.

    The quotient is truncated one digit past `scale`, which is enough to round it correctly.
    """
    scale_factor = 10 ** (scale + 1)
    scaled_quotient = F.when(
        denominator != 0, truncating_divide(numerator * scale_factor, denominator)
    )
    return (scaled_quotient * F.lit(Decimal(1) / scale_factor)).cast(
        DecimalType(precision, scale)
    )


def percent(part: Column, total: Column, precision: int = 4) -> Column:
    """Return `part` as a percentage of `total`, rounded to one decimal place."""
    return rounded_ratio(part * 100, total, precision, 1)


def growth_percent(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous` to `current`, or null if `previous` is null or zero."""
    return percent(current - previous, previous, precision=20)
