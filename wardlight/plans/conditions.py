"""Distribution of medical conditions across demographic groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.exact import percent
from wardlight.functions.measures import mean_bill, mean_stay, result_rate
from wardlight.functions.scoring import (
    DEFAULT_AGE_BANDS,
    AgeBands,
    age_band,
    first_match,
)
from wardlight.operators.ordering import with_row_index
from wardlight.scratch import store


def condition_totals(admissions: DataFrame) -> DataFrame:
    """Count admissions per condition."""
    return admissions.groupBy("medical_condition").agg(
        F.count("*").alias("total_condition_patients")
    )


def age_gender_matrix(
    admissions: DataFrame, bands: AgeBands = DEFAULT_AGE_BANDS
) -> DataFrame:
    """Compute each condition's mean bill, mean length of stay, abnormal rate and share per age band and gender."""
    demographic_total = F.sum("patient_count").over(
        Window.partitionBy("age_band", "gender")
    )
    return (
        admissions.groupBy(
            age_band(bands).alias("age_band"), "gender", "medical_condition"
        )
        .agg(
            F.count("*").alias("patient_count"),
            mean_bill().alias("avg_billing"),
            mean_stay(1).alias("avg_los_days"),
            result_rate("Abnormal").alias("abnormal_rate_pct"),
        )
        .withColumn(
            "pct_of_demographic", percent(F.col("patient_count"), demographic_total)
        )
        .orderBy("age_band", "gender", F.desc("patient_count"), "medical_condition")
    )


def blood_type_concentration(
    admissions: DataFrame, high: float = 20, moderate: float = 15
) -> DataFrame:
    """Compute each condition's share of admissions per blood type, flagging rounded shares above the thresholds."""
    share = F.col("pct_within_blood_type")
    blood_type_total = F.sum(F.count("*")).over(Window.partitionBy("blood_type"))
    flag = first_match(
        [(share > high, "HIGH CONCENTRATION"), (share > moderate, "MODERATE")], "NORMAL"
    )
    return (
        admissions.groupBy("blood_type", "medical_condition")
        .agg(
            F.count("*").alias("observed_count"),
            percent(F.count("*"), blood_type_total).alias("pct_within_blood_type"),
            mean_bill().alias("avg_billing"),
            result_rate("Abnormal").alias("abnormal_rate_pct"),
        )
        .withColumn("concentration_flag", flag)
        .orderBy("blood_type", share.desc(), "medical_condition")
    )


def blood_type_chi_square(admissions: DataFrame) -> DataFrame:
    """Run Pearson's chi-square test of independence between blood type and condition.

    Returns one row per contingency table cell, including empty cells. The test statistics repeat on every row.
    """
    observed_counts = store(
        admissions.groupBy("blood_type", "medical_condition").agg(
            F.count("*").alias("observed")
        ),
        admissions=F.sum("observed"),
    )
    total = F.lit(observed_counts.metrics["admissions"]).cast("double")
    blood_types, num_rows = with_row_index(
        observed_counts.frame.groupBy("blood_type").agg(
            F.sum("observed").alias("row_total")
        ),
        [F.col("blood_type")],
        "row",
    )
    observed = F.col("observed")
    expected = F.col("expected")
    contingency_table = store(
        observed_counts.frame.groupBy("medical_condition")
        .agg((F.sum(observed) / total).alias("column_share"))
        .withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(num_rows - 1))))
        .join(blood_types, "row")
        .join(observed_counts.frame, ["blood_type", "medical_condition"], "left")
        .select(
            "blood_type",
            "medical_condition",
            F.coalesce(observed, F.lit(0)).alias("observed"),
            (F.col("row_total") * F.col("column_share")).alias("expected"),
        ),
        chi_square=F.sum((observed - expected) ** 2 / expected),
    )
    num_columns = contingency_table.rows // max(num_rows, 1)
    chi_square = F.lit(contingency_table.metrics["chi_square"]).cast("double")
    return contingency_table.frame.withColumns(
        {
            "chi_square": chi_square,
            "degrees_of_freedom": F.lit((num_rows - 1) * (num_columns - 1)).cast(
                "long"
            ),
            "cramers_v": F.sqrt(
                F.try_divide(chi_square, total * (min(num_rows, num_columns) - 1))
            ),
        }
    )
