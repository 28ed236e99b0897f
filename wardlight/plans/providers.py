"""Doctor and hospital comparisons, both unadjusted and adjusted for case mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.measures import (
    billing_per_day,
    count_result,
    count_type,
    mean_bill,
    mean_stay,
    result_rate,
    stay_days,
    total_billed,
)
from wardlight.functions.scoring import age_band
from wardlight.operators.effects import fit_crossed_effects
from wardlight.operators.joins import join_lookup
from wardlight.operators.ordering import (
    with_count_rank,
    with_descending_rank,
    with_ntiles,
)
from wardlight.schema import DOMAINS

CASE_MIX_COLUMNS = ("medical_condition", "admission_type", "age_band")


def doctor_scorecard(admissions: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, length of stay and test outcomes per doctor, sorted by descending volume.

    Both ranks are global. `billing_rank` uses the unrounded mean bill and ranks nulls (doctors with
    no bills) first.
    """
    doctors = admissions.groupBy("doctor").agg(
        F.count("*").alias("total_patients"),
        mean_bill().alias("avg_billing_per_patient"),
        total_billed().alias("total_revenue_generated"),
        mean_stay(1).alias("avg_length_of_stay_days"),
        *(
            count_result(result).alias(f"{result.lower()}_results")
            for result in DOMAINS["test_results"]
        ),
        result_rate("Abnormal").alias("abnormal_rate_pct"),
        count_type("Emergency").alias("emergency_cases"),
        # A decimal with scale 20, enough to distinguish any two different means.
        F.try_divide(F.sum("billing_amount"), F.count("billing_amount")).alias(
            "exact_mean"
        ),
    )
    ranked = with_descending_rank(doctors, "exact_mean", "doctor", "billing_rank")
    return (
        with_count_rank(ranked, "total_patients", "volume_rank")
        .select(*doctors.drop("exact_mean").columns, "volume_rank", "billing_rank")
        .orderBy(F.desc("total_patients"), "doctor")
    )


def hospital_efficiency(admissions: DataFrame, tiles: int = 4) -> DataFrame:
    """Aggregate length of stay, billing per day and abnormal rate per hospital, sorted by descending volume.

    Quartile 1 holds the shortest stays or the lowest abnormal rates. Quartiles are computed from the
    rounded output values, with ties broken by hospital name.
    """
    hospitals = admissions.groupBy("hospital").agg(
        F.count("*").alias("total_patients"),
        mean_stay(2).alias("avg_los_days"),
        mean_bill().alias("avg_billing"),
        billing_per_day().alias("billing_per_day"),
        result_rate("Abnormal").alias("abnormal_rate_pct"),
        F.count_distinct("doctor").alias("num_doctors"),
    )
    quartiles = {
        "los_efficiency_quartile": "avg_los_days",
        "outcome_quality_quartile": "abnormal_rate_pct",
    }
    return with_ntiles(hospitals, quartiles, "hospital", tiles).orderBy(
        F.desc("total_patients"), "hospital"
    )


def hospital_stay_cost(admissions: DataFrame) -> DataFrame:
    """Compute admission count, mean length of stay and billing per day for each hospital."""
    return admissions.groupBy("hospital").agg(
        F.count("*").alias("admissions"),
        mean_stay(2).alias("avg_los_days"),
        billing_per_day().alias("billing_per_day"),
    )


def top_doctors_per_hospital(admissions: DataFrame, places: int = 3) -> DataFrame:
    """Return the top `places` doctors by revenue in each hospital, including ties.

    Spark applies the rank limit in every task before the shuffle, so even a large hospital shuffles few rows.
    """
    by_revenue = Window.partitionBy("hospital").orderBy(F.desc("revenue"))
    return (
        admissions.groupBy("hospital", "doctor")
        .agg(F.count("*").alias("admissions"), total_billed().alias("revenue"))
        .filter(F.col("revenue").isNotNull())
        .withColumn("revenue_rank", F.rank().over(by_revenue))
        .filter(F.col("revenue_rank") <= places)
    )


def case_mix_adjusted_hospitals(admissions: DataFrame) -> DataFrame:
    """Compute each hospital's observed-to-expected ratios for bed days and billing.

    Expected values use the means per condition, admission type and age band. Only completed stays with a
    positive bill are included. A ratio above 1 means the observed value exceeds what the case mix predicts.
    """
    cases = admissions.filter(
        (F.col("billing_amount") > 0) & (stay_days() >= 0)
    ).withColumn("age_band", age_band())
    baselines = cases.groupBy(*CASE_MIX_COLUMNS).agg(
        (F.sum(stay_days()) / F.count("*")).alias("usual_days"),
        (F.sum("billing_amount").cast("double") / F.count("*")).alias("usual_bill"),
    )
    return (
        join_lookup(cases, baselines, CASE_MIX_COLUMNS)
        .groupBy("hospital")
        .agg(
            F.count("*").alias("cases"),
            F.sum(stay_days()).alias("observed_days"),
            F.sum("usual_days").alias("expected_days"),
            F.try_divide(F.sum(stay_days()), F.sum("usual_days")).alias("stay_ratio"),
            total_billed().alias("observed_billing"),
            F.sum("usual_bill").alias("expected_billing"),
            F.try_divide(total_billed(), F.sum("usual_bill")).alias("billing_ratio"),
        )
    )


def risk_adjusted_doctors(admissions: DataFrame, z: float = 1.96) -> DataFrame:
    """Compare each doctor's observed and expected abnormal results, given condition, admission type and age band.

    The verdict is `worse` or `better` only if the difference exceeds `z` standard errors.
    """
    cases = admissions.withColumn("age_band", age_band())
    baselines = cases.groupBy(*CASE_MIX_COLUMNS).agg(
        (count_result("Abnormal") / F.count("*")).alias("chance")
    )
    abnormal_prob = F.col("chance")
    excess = F.col("observed_abnormal") - F.col("expected_abnormal")
    margin = z * F.col("std_error")
    return (
        join_lookup(cases, baselines, CASE_MIX_COLUMNS)
        .groupBy("doctor")
        .agg(
            F.count("*").alias("cases"),
            count_result("Abnormal").alias("observed_abnormal"),
            F.sum(abnormal_prob).alias("expected_abnormal"),
            F.sqrt(F.sum(abnormal_prob * (1 - abnormal_prob))).alias("std_error"),
        )
        .withColumn(
            "verdict",
            F.when(excess > margin, "worse")
            .when(excess < -margin, "better")
            .otherwise("as expected"),
        )
    )


def provider_billing_effects(admissions: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate hospital and doctor price multipliers, each controlling for the other and for the condition.

    Fits log(bill) = condition mean + hospital effect + doctor effect on positive bills. The ridge `penalty`
    is equivalent to adding that many average cases, which shrinks low-volume providers toward 1.
    """
    bills = admissions.filter(F.col("billing_amount") > 0).withColumn(
        "log_bill", F.log("billing_amount")
    )
    baselines = bills.groupBy("medical_condition").agg(
        F.avg("log_bill").alias("usual_log_bill")
    )
    residuals = join_lookup(bills, baselines, ["medical_condition"]).select(
        "hospital", "doctor", F.col("log_bill") - F.col("usual_log_bill")
    )
    hospitals, doctors = (
        effects.select(
            F.lit(kind).alias("provider_kind"),
            F.col("level").alias("provider"),
            "cases",
            F.exp("effect").alias("price_multiplier"),
        )
        for kind, effects in zip(
            ("hospital", "doctor"), fit_crossed_effects(residuals, penalty)
        )
    )
    return hospitals.union(doctors)
