"""Admission trends over time. Each window partition has at most one row per calendar day or month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.exact import growth_percent, percent
from wardlight.functions.measures import (
    count_type,
    mean_bill,
    month_start,
    stay_days,
    total_billed,
)

# Days per calendar month, averaged over the leap-year cycle.
_MONTH_LENGTHS = [
    31.0,
    28.25,
    31.0,
    30.0,
    31.0,
    30.0,
    31.0,
    31.0,
    30.0,
    31.0,
    30.0,
    31.0,
]


def monthly_trend(admissions: DataFrame) -> DataFrame:
    """Aggregate admissions and billing by month, with admission growth since the previous month with data."""
    monthly_totals = admissions.groupBy(month_start()).agg(
        F.count("*").alias("total_admissions"),
        total_billed().alias("total_billing"),
        mean_bill().alias("avg_billing"),
        count_type("Emergency").alias("emergency_admissions"),
    )
    return (
        monthly_totals.withColumn(
            "prev_month_admissions",
            F.lag("total_admissions").over(Window.orderBy("month_start")),
        )
        .withColumn(
            "mom_growth_pct",
            growth_percent(F.col("total_admissions"), F.col("prev_month_admissions")),
        )
        .select(
            F.year("month_start").alias("admission_year"),
            F.month("month_start").alias("admission_month"),
            F.monthname("month_start").alias("month_name"),
            "*",
        )
        .drop("month_start")
        .orderBy("admission_year", "admission_month")
    )


def monthly_revenue(admissions: DataFrame) -> DataFrame:
    """Aggregate admissions and revenue by month, with the growth of each since the previous month with data."""
    monthly_totals = admissions.groupBy(month_start()).agg(
        F.count("*").alias("admissions"), total_billed().alias("total_billing")
    )
    growth_columns = {
        "admissions_growth_pct": "admissions",
        "billing_growth_pct": "total_billing",
    }
    return monthly_totals.withColumns(
        {
            growth_column: growth_percent(
                F.col(measure), F.lag(measure).over(Window.orderBy("month_start"))
            )
            for growth_column, measure in growth_columns.items()
        }
    )


def yearly_emergency_share(admissions: DataFrame) -> DataFrame:
    """Compute the percentage of each year's admissions that were emergencies."""
    return admissions.groupBy(F.year("admission_date").alias("admission_year")).agg(
        F.count("*").alias("admissions"),
        count_type("Emergency").alias("emergency_admissions"),
        percent(count_type("Emergency"), F.count("*")).alias("emergency_pct"),
    )


def seasonality_index(admissions: DataFrame) -> DataFrame:
    """Compute each calendar month's daily admission rate relative to the year-round rate (12 rows per condition)."""
    month = F.col("admission_month")
    counts = F.struct(
        F.count("*").alias("admissions"),
        count_type("Emergency").alias("emergency_admissions"),
    )
    condition_stats = (
        admissions.groupBy(
            "medical_condition", F.month("admission_date").alias("admission_month")
        )
        .agg(counts.alias("counts"))
        .groupBy("medical_condition")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month, "counts"))).alias(
                "by_month"
            ),
            (F.sum("counts.admissions") / sum(_MONTH_LENGTHS)).alias("per_day"),
        )
    )
    daily_rate_in_month = F.col("admissions") / F.lit(_MONTH_LENGTHS)[month - 1]
    return (
        condition_stats.withColumn(
            "admission_month", F.explode(F.sequence(F.lit(1), F.lit(12)))
        )
        .withColumn("counts", F.try_element_at("by_month", month))
        .select("medical_condition", month, "counts.*", "per_day")
        .fillna(0)
        .withColumn("seasonal_index", daily_rate_in_month / F.col("per_day"))
        .drop("per_day")
    )


def admission_spikes(
    admissions: DataFrame,
    lookback_days: int = 28,
    min_ratio: int = 2,
    min_admissions: int = 3,
) -> DataFrame:
    """Find days when a condition's admissions reached `min_ratio` times its daily mean over the prior `lookback_days`."""
    daily_count = F.col("admissions")
    prior_count = F.col("prior_admissions")
    lookback_window = (
        Window.partitionBy("medical_condition")
        .orderBy(F.unix_date("admission_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        admissions.groupBy("medical_condition", "admission_date")
        .agg(F.count("*").alias("admissions"))
        .withColumn(
            "prior_admissions",
            F.coalesce(F.sum(daily_count).over(lookback_window), F.lit(0)),
        )
        .filter(
            (daily_count >= min_admissions)
            & (daily_count * lookback_days >= prior_count * min_ratio)
        )
        .withColumn(
            "spike_ratio", F.try_divide(daily_count * lookback_days, prior_count)
        )
    )


def monthly_bed_census(admissions: DataFrame) -> DataFrame:
    """Compute bed days and peak occupancy per hospital and month, excluding the day of discharge.

    To avoid exploding stays into one row per day, a running sum of daily net changes gives intervals of
    constant occupancy. Only these intervals are split at month boundaries.
    """
    daily_changes = (
        admissions.filter(stay_days() > 0)
        .select(
            "hospital",
            F.stack(F.lit(2), "admission_date", F.lit(1), "discharge_date", F.lit(-1)),
        )
        .toDF("hospital", "first_day", "change")
        .groupBy("hospital", "first_day")
        .agg(F.sum("change").alias("change"))
    )
    hospital_window = Window.partitionBy("hospital").orderBy("first_day")
    intervals = daily_changes.withColumns(
        {
            "census": F.sum("change").over(hospital_window),
            "last_day": F.date_sub(F.lead("first_day").over(hospital_window), 1),
        }
    ).filter(F.col("census") > 0)

    months_spanned = (
        (F.year("last_day") - F.year("first_day")) * 12
        + F.month("last_day")
        - F.month("first_day")
    )
    start = F.greatest("first_day", "month_start")
    end = F.least("last_day", F.last_day("month_start"))
    peak_sort_key = F.col("census") * 32 - F.dayofmonth(start)
    return (
        intervals.withColumn(
            "months_on", F.explode(F.sequence(F.lit(0), months_spanned))
        )
        .withColumn(
            "month_start", F.add_months(F.trunc("first_day", "month"), "months_on")
        )
        .groupBy("hospital", "month_start")
        .agg(
            F.sum(F.col("census") * (F.datediff(end, start) + 1)).alias("bed_days"),
            F.max("census").alias("peak_census"),
            F.max_by(start, peak_sort_key).alias(
                "peak_date"
            ),  # Ties resolve to the earliest date.
        )
    )
