"""Monthly admissions per condition, forecast as a straight trend times a yearly wave."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.measures import month_start
from wardlight.scratch import store

# How far a condition's yearly growth is believed to stray from that of all conditions together.
_GROWTH_SPREAD = 0.03

# Waves of one year and of half a year.
_HARMONICS = (1, 2)

_DAYS_PER_MONTH = 365.25 / 12


def forecast_monthly_admissions(
    admissions: DataFrame, first_month: date, months: int = 11, years: int = 4
) -> DataFrame:
    """Forecast `months` months from `first_month` on, trained on the `years` (at least two) before it.

    The actual counts are shown alongside and never influence the forecast. Each part of the model is
    shrunk by its Poisson noise: a rare condition gets the common growth and no season, a frequent one
    its own of both. All estimates are sums over months, so a month without rows counts as 0.
    """
    span, rate = 12 * years, F.col("rate")
    offset = F.months_between("month_start", F.lit(first_month))
    month_length = F.dayofmonth(F.last_day("month_start")) / _DAYS_PER_MONTH
    # Both run from the middle of the training period. Whole years keep the season out of the slope.
    time = (offset + (span + 1) / 2) / 12
    whole_years = F.floor(offset / 12) + (years + 1) / 2
    leverage = 12 * sum((year - (years - 1) / 2) ** 2 for year in range(years))

    counts = store(
        admissions.groupBy("medical_condition", month_start())
        .agg(F.count("*").alias("actual_admissions"))
        .filter(offset.between(-span, months - 1))
        .withColumn(
            "rate", F.when(offset < 0, F.col("actual_admissions") / month_length)
        ),
        growth=F.try_divide(F.sum(rate * whole_years) / leverage, F.sum(rate) / span),
    )

    condition = Window.partitionBy("medical_condition")
    level = F.col("level")
    common_growth = F.lit(counts.metrics["growth"])
    own_growth = F.sum(rate * whole_years).over(condition) / leverage / level
    trust = _GROWTH_SPREAD**2 / (_GROWTH_SPREAD**2 + 1 / (level * leverage))
    trend = level * F.greatest(1 + F.col("growth") * time, F.lit(0.0))
    waves = {
        f"{wave.__name__}_{harmonic}": wave(
            2 * math.pi * harmonic * F.month("month_start") / 12
        )
        for harmonic in _HARMONICS
        for wave in (F.cos, F.sin)
    }
    fitted = (
        counts.frame.filter(rate.isNotNull())
        .withColumn("level", F.sum(rate).over(condition) / span)
        .withColumn("growth", common_growth + trust * (own_growth - common_growth))
        .groupBy("medical_condition", "level", "growth")
        .agg(
            *(
                (2 * F.sum(F.try_divide(rate, trend) * wave) / span).alias(name)
                for name, wave in waves.items()
            )
        )
    )

    def seasonal_swing(harmonic: int) -> Column:
        cos, sin = f"cos_{harmonic}", f"sin_{harmonic}"
        noise_share = F.try_divide(
            4 / (span * level), F.col(cos) ** 2 + F.col(sin) ** 2
        )
        return F.greatest(1 - noise_share, F.lit(0.0)) * (
            F.col(cos) * waves[cos] + F.col(sin) * waves[sin]
        )

    forecast = trend * F.greatest(1 + sum(map(seasonal_swing, _HARMONICS)), F.lit(0.0))
    return (
        fitted.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .withColumn("month_start", F.add_months(F.lit(first_month), "ahead"))
        .join(counts.frame, ["medical_condition", "month_start"], "left")
        .select(
            "medical_condition",
            "month_start",
            F.coalesce("actual_admissions", F.lit(0)).alias("actual_admissions"),
            forecast.alias("forecast_admissions"),
        )
    )
