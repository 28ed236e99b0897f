"""Test results by medication: crude rates, significance tests and case-mix-adjusted effect estimates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.exact import percent
from wardlight.functions.measures import count_result, mean_bill, mean_stay, result_rate
from wardlight.functions.scoring import age_band
from wardlight.schema import DOMAINS

# The Mantel-Haenszel weight of 20 patients per arm. Below this, the normal approximation is unreliable.
_MIN_WEIGHT = 10


def medication_outcomes(admissions: DataFrame) -> DataFrame:
    """Aggregate test outcomes, billing and length of stay per medication and condition.

    Rows are sorted by condition, then by descending normal rate.
    """
    return (
        admissions.groupBy("medication", "medical_condition")
        .agg(
            F.count("*").alias("total_prescriptions"),
            *(
                count_result(result).alias(f"{result.lower()}_outcomes")
                for result in DOMAINS["test_results"]
            ),
            result_rate("Normal").alias("normal_rate_pct"),
            mean_bill().alias("avg_billing"),
            mean_stay(1).alias("avg_los_days"),
        )
        .orderBy(
            "medical_condition",
            F.desc("normal_rate_pct"),
            F.asc_nulls_last("medication"),
        )
    )


def medication_outcome_mix(admissions: DataFrame) -> DataFrame:
    """Compute the distribution of test results per medication. Nulls form their own group in both columns."""
    medication_total = F.sum(F.count("*")).over(Window.partitionBy("medication"))
    return admissions.groupBy("medication", "test_results").agg(
        F.count("*").alias("admissions"),
        percent(F.count("*"), medication_total).alias("pct_of_medication"),
    )


def medication_significance(admissions: DataFrame, z: float = 1.96) -> DataFrame:
    """Run a two-proportion z-test of each medication's normal rate against the condition's other medications."""
    by_condition = Window.partitionBy("medical_condition")
    counts = (
        admissions.filter(F.col("medication").isNotNull())
        .groupBy("medical_condition", "medication")
        .agg(
            F.count("*").alias("prescriptions"), count_result("Normal").alias("normal")
        )
        .withColumns(
            {
                "all": F.sum("prescriptions").over(by_condition),
                "all_normal": F.sum("normal").over(by_condition),
            }
        )
    )
    treated = F.col("prescriptions")
    controls = F.col("all") - F.col("prescriptions")
    treated_rate = F.col("normal") / treated
    control_rate = F.try_divide(F.col("all_normal") - F.col("normal"), controls)
    pooled_rate = F.col("all_normal") / F.col("all")
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / treated + F.try_divide(F.lit(1), controls))
    )
    return counts.select(
        "medical_condition",
        "medication",
        "prescriptions",
        treated_rate.alias("normal_rate"),
        controls.alias("other_prescriptions"),
        control_rate.alias("other_normal_rate"),
        F.try_divide(treated_rate - control_rate, std_error).alias("z_score"),
    ).withColumn("significant", (F.abs("z_score") > z).eqNullSafe(True))


def medication_effect_estimates(admissions: DataFrame, z: float = 1.96) -> DataFrame:
    """Estimate each medication's risk difference for a normal result against the condition's other medications.

    Older and more urgent patients have worse results regardless of medication, so `crude_effect` may be
    confounded. `adjusted_effect` stratifies by age band, gender and admission type and pools the strata
    with the Mantel-Haenszel method. Its standard error (Sato, 1989) remains valid for sparse strata.
    Estimates are null if no stratum has both treated and control patients. Only admissions with a medication
    and a valid result code are included, and unmeasured confounders are not adjusted for.
    """
    strata_columns = ["medical_condition", "age_band", "gender", "admission_type"]
    by_stratum = Window.partitionBy(*strata_columns)
    by_condition = Window.partitionBy("medical_condition")
    treated = F.col("treated")
    normal = F.col("normal")
    counts = (
        admissions.filter(
            F.col("medication").isNotNull()
            & F.col("test_results").isin(*DOMAINS["test_results"])
        )
        .withColumn("age_band", age_band())
        .groupBy(*strata_columns, "medication")
        .agg(
            F.count("*").cast("double").alias("treated"),
            count_result("Normal").cast("double").alias("normal"),
        )
        .withColumns(
            {
                "all": F.sum(treated).over(by_condition),
                "all_normal": F.sum(normal).over(by_condition),
            }
        )
        .withColumns(
            {
                "size": F.sum(treated).over(by_stratum),
                "size_normal": F.sum(normal).over(by_stratum),
            }
        )
    )

    size = F.col("size")
    controls = F.col("size") - treated
    control_normal = F.col("size_normal") - normal
    weight = F.sum(treated * controls / size)
    effect = F.try_divide(
        F.sum((normal * controls - control_normal * treated) / size), weight
    )
    sato_p = F.sum(
        (
            treated**2 * control_normal
            - controls**2 * normal
            + treated * controls * (controls - treated) / 2
        )
        / size**2
    )
    sato_q = F.sum(
        (normal * (controls - control_normal) + control_normal * (treated - normal))
        / (2 * size)
    )
    treated_rate = F.sum(normal) / F.sum(treated)
    control_rate = F.try_divide(
        F.max("all_normal") - F.sum(normal), F.max("all") - F.sum(treated)
    )
    estimates = counts.groupBy("medical_condition", "medication").agg(
        F.sum(treated).cast("long").alias("prescriptions"),
        F.sum(F.when(controls > 0, treated).otherwise(0))
        .cast("long")
        .alias("compared_prescriptions"),
        treated_rate.alias("normal_rate"),
        (treated_rate - control_rate).alias("crude_effect"),
        effect.alias("adjusted_effect"),
        F.try_divide(effect * sato_p + sato_q, weight**2).alias("variance"),
        (weight >= _MIN_WEIGHT).alias("enough"),
    )

    # Zero variance only means that a small sample happened to have identical outcomes, so leave the standard error null.
    std_error = F.when(F.col("variance") > 1e-15, F.sqrt("variance"))
    low = F.col("adjusted_effect") - z * std_error
    high = F.col("adjusted_effect") + z * std_error
    verdict = (
        F.when(~F.col("enough"), "too few")
        .when(low > 0, "better")
        .when(high < 0, "worse")
        .otherwise("unclear")
    )
    return estimates.withColumns(
        {"std_error": std_error, "ci_low": low, "ci_high": high, "verdict": verdict}
    ).drop("variance", "enough")
