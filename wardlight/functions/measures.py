"""Measure definitions shared across reports.

Sums and means ignore nulls and return null if there are no non-null values. Rates divide by the group's
row count, so an admission without a test result still counts in the denominator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.exact import percent, rounded_ratio
from wardlight.schema import OLDEST_PLAUSIBLE_AGE, TOTAL_TYPE


def stay_days() -> Column:
    """Return the length of stay in days: null for an open stay, negative if the dates are swapped."""
    return F.datediff("discharge_date", "admission_date")


def month_start() -> Column:
    """Return the first day of the admission month."""
    return F.trunc("admission_date", "month").alias("month_start")


def clamped_age() -> Column:
    """Clamp the age to the range [0, OLDEST_PLAUSIBLE_AGE]."""
    return F.least(F.greatest("age", F.lit(0)), F.lit(OLDEST_PLAUSIBLE_AGE))


def total_billed(amount: Column | str = "billing_amount") -> Column:
    return F.sum(amount).cast(TOTAL_TYPE)


def mean_bill() -> Column:
    return rounded_ratio(F.sum("billing_amount"), F.count("billing_amount"), 10, 2)


def mean_stay(scale: int) -> Column:
    return rounded_ratio(F.sum(stay_days()), F.count(stay_days()), 10, scale)


def billing_per_day() -> Column:
    """Divide the mean bill by the mean length of stay, rounding only once. Each mean ignores its own nulls."""
    total_amount = F.sum("billing_amount")
    bill_count = F.count("billing_amount")
    total_days = F.sum(stay_days())
    stay_count = F.count(stay_days())
    return rounded_ratio(
        total_amount * stay_count, total_days.cast("decimal(19,0)") * bill_count, 20, 2
    )


def count_result(test_result: str) -> Column:
    return F.count_if(F.col("test_results") == test_result)


def count_type(admission_type: str) -> Column:
    return F.count_if(F.col("admission_type") == admission_type)


def result_rate(test_result: str) -> Column:
    return percent(count_result(test_result), F.count("*"))
