"""Billing outlier detection within peer groups: admissions with the same condition and admission type."""

from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.exact import percent, truncating_divide
from wardlight.functions.measures import mean_bill
from wardlight.operators.joins import join_lookup
from wardlight.operators.ordering import sort_with_salted_ties
from wardlight.operators.quantiles import order_statistics
from wardlight.schema import STAY_KEY
from wardlight.scratch import Stored, materialize

PEER_GROUP_KEYS = ("medical_condition", "admission_type")

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_CENT = Decimal("0.01")


def peer_statistics(admissions: DataFrame, z: float = 2.0) -> DataFrame:
    """Compute the mean and sample standard deviation of each peer group with nonzero variance, along with
    `least_anomalous`, the smallest bill strictly more than `z` standard deviations above the mean.

    All statistics derive from exact sums in cents, so the result does not depend on partitioning, and
    floating-point error never flags a bill exactly at the threshold. Falls back to doubles only when
    a product exceeds 38 digits.
    """
    bill = F.col("billing_amount")
    sums = admissions.groupBy(*PEER_GROUP_KEYS).agg(
        F.count(bill).cast(_INTEGER_DECIMAL_TYPE).alias("n"),
        (F.sum(bill) * 100).cast(_INTEGER_DECIMAL_TYPE).alias("cents"),
        (F.sum(bill * bill) * 10_000).cast(_INTEGER_DECIMAL_TYPE).alias("squares"),
        mean_bill().alias("condition_avg"),
    )
    n = F.col("n")
    sum_cents = F.col("cents")
    sum_squares = F.col("squares")
    variance_numerator = F.col("scatter")
    approx_numerator = n.cast("double") * sum_squares - sum_cents.cast("double") ** 2
    moments = (
        sums.withColumn(
            "scatter",
            _exact_product(n, sum_squares) - _exact_product(sum_cents, sum_cents),
        )
        .withColumn(
            "variance",
            F.try_divide(
                F.coalesce(variance_numerator.cast("double"), approx_numerator),
                n * (n - 1),
            ),
        )
        .filter(F.col("variance") > 0)
        .withColumns(
            {"mean": sum_cents.cast("double") / n, "deviation": F.sqrt("variance")}
        )
    )

    # Only the whole-cent amount nearest the threshold could fall on either side, so only it needs an exact check.
    threshold = F.col("mean") + z * F.col("deviation")
    z_ratio = Fraction(str(z))
    nearest_cents = F.round(threshold).cast(_INTEGER_DECIMAL_TYPE)
    scaled_diff = n * nearest_cents - sum_cents
    exceeds_threshold = _exact_product(
        scaled_diff, F.abs(scaled_diff), n - 1, z_ratio.denominator**2
    ) > _exact_product(variance_numerator, n, z_ratio.numerator**2)
    min_anomalous_cents = F.when(
        F.coalesce(exceeds_threshold, nearest_cents > threshold), nearest_cents
    ).otherwise(nearest_cents + 1)
    return moments.select(
        *PEER_GROUP_KEYS,
        "condition_avg",
        _cents_to_dollars(F.col("deviation")).alias("condition_stddev"),
        (F.col("mean") / 100).alias("peer_mean"),
        (F.col("deviation") / 100).alias("peer_deviation"),
        _cents_to_dollars(min_anomalous_cents).alias("least_anomalous"),
    )


def with_z_score(df: DataFrame, peer_stats: DataFrame | Stored) -> DataFrame:
    """Return the rows with a non-null bill, adding the peer statistics, unrounded `z_score` and `is_anomaly`."""
    bill = F.col("billing_amount")
    return join_lookup(
        df.filter(bill.isNotNull()), peer_stats, PEER_GROUP_KEYS, "left"
    ).withColumns(
        {
            "z_score": (bill - F.col("peer_mean")) / F.col("peer_deviation"),
            "is_anomaly": bill >= F.col("least_anomalous"),
        }
    )


def billing_anomalies(admissions: DataFrame, z: float = 2.0) -> DataFrame:
    """Return admissions billed more than `z` standard deviations above the peer mean, highest z-score first."""
    anomalies_df = with_z_score(admissions, peer_statistics(admissions, z)).filter(
        "is_anomaly"
    )
    report = anomalies_df.select(
        "name",
        "age",
        *PEER_GROUP_KEYS,
        "insurance_provider",
        "billing_amount",
        "condition_avg",
        "condition_stddev",
        # Remove floating-point noise first so that exact ties round half up.
        F.round("z_score", 12).cast("decimal(12,2)").alias("z_score"),
        F.lit("BILLING ANOMALY").alias("flag"),
    )
    # Materialize because the sort samples its input, which would otherwise trigger a third table scan.
    return sort_with_salted_ties(materialize(report), F.desc("z_score"))


def anomalies_by_hospital(admissions: DataFrame, z: float = 2.0) -> DataFrame:
    """Summarize hospitals with billing anomalies: anomaly count, distinct doctors and excess over the peer means."""
    is_anomaly = F.col("is_anomaly")
    return (
        with_z_score(admissions, peer_statistics(admissions, z))
        .groupBy("hospital")
        .agg(
            F.count("*").alias("billed_admissions"),
            F.count_if(is_anomaly).alias("anomalies"),
            percent(F.count_if(is_anomaly), F.count("*")).alias("anomaly_rate_pct"),
            F.count_distinct(F.when(is_anomaly, F.col("doctor"))).alias(
                "doctors_involved"
            ),
            F.sum(
                F.when(is_anomaly, F.col("billing_amount") - F.col("peer_mean"))
            ).alias("excess_billing"),
        )
        .filter(F.col("anomalies") > 0)
    )


def robust_billing_outliers(
    admissions: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return bills more than `iqr_multiplier` interquartile ranges outside their peer group's exact quartiles.

    A few extreme bills can inflate the standard deviation enough to mask other outliers; quartiles are robust to them.
    """
    positions = {
        "q1": lambda n: truncating_divide(n - 1, 4),
        "q3": lambda n: truncating_divide(3 * n - 1, 4),
    }
    margin = (F.col("q3") - F.col("q1")) * Decimal(str(iqr_multiplier))
    fences = order_statistics(
        admissions, PEER_GROUP_KEYS, "billing_amount", positions
    ).withColumns(
        {"low_fence": F.col("q1") - margin, "high_fence": F.col("q3") + margin}
    )
    bill = F.col("billing_amount")
    side = F.when(bill > F.col("high_fence"), "HIGH").when(
        bill < F.col("low_fence"), "LOW"
    )
    return (
        join_lookup(admissions, fences, PEER_GROUP_KEYS)
        .select(
            *STAY_KEY,
            *PEER_GROUP_KEYS,
            "billing_amount",
            "q1",
            "q3",
            side.alias("side"),
        )
        .filter(F.col("side").isNotNull())
    )


def _exact_product(*factors: Column | int) -> Column:
    """Return the exact product, or null on overflow."""
    return reduce(F.try_multiply, map(F.lit, factors))


def _cents_to_dollars(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") * _CENT).try_cast("decimal(12,2)")
