"""Summary KPIs and leaderboards for the admissions table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.measures import mean_bill, mean_stay, result_rate, total_billed
from wardlight.functions.scoring import age_band
from wardlight.schema import TOTAL_TYPE


def kpi_summary(admissions: DataFrame) -> DataFrame:
    """Return one row of totals and means. For empty input, counts are 0 and all other metrics are null."""
    return admissions.agg(
        F.count("*").alias("admissions"),
        F.count_distinct("name").alias("distinct_patients"),
        total_billed().alias("total_billing"),
        mean_bill().alias("avg_billing"),
        mean_stay(1).alias("avg_los_days"),
        result_rate("Abnormal").alias("abnormal_rate_pct"),
    )


def group_leaders(admissions: DataFrame, places: int = 1) -> DataFrame:
    """Return the top `places` ranks per group for three leaderboards, including ties.

    Conditions are ranked by frequency per age band and gender. Within each condition, medications are
    ranked by normal rate and insurers by total billing.
    """

    def build_board(
        title: str, group_label: Column, ranked_column: str, measure: Column
    ) -> DataFrame:
        return (
            admissions.filter(F.col(ranked_column).isNotNull())
            .groupBy(
                F.lit(title).alias("board"),
                group_label.alias("group_label"),
                F.col(ranked_column).alias("leader"),
            )
            .agg(measure.cast(TOTAL_TYPE).alias("measure"))
        )

    boards = [
        build_board(
            "condition_by_demographic",
            F.concat_ws(" / ", age_band(), "gender"),
            "medical_condition",
            F.count("*"),
        ),
        build_board(
            "medication_by_condition",
            F.col("medical_condition"),
            "medication",
            result_rate("Normal"),
        ),
        build_board(
            "insurer_by_condition",
            F.col("medical_condition"),
            "insurance_provider",
            total_billed(),
        ),
    ]
    return (
        reduce(DataFrame.union, boards)
        .filter(F.col("measure").isNotNull())
        .withColumn(
            "place",
            F.rank().over(
                Window.partitionBy("board", "group_label").orderBy(F.desc("measure"))
            ),
        )
        .filter(F.col("place") <= places)
        .drop("place")
    )
