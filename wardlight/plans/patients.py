"""Readmission, comorbidity and treatment patterns in patient histories.

The sets collected per patient hold distinct conditions or medications, so their size is bounded by the
cardinality of those columns, regardless of how many admissions share a name.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.exact import rounded_ratio
from wardlight.functions.measures import total_billed
from wardlight.operators.skew import apply_per_group
from wardlight.scratch import materialize, store


def repeat_patients(admissions: DataFrame, min_admissions: int = 2) -> DataFrame:
    """Summarize the history of each name with at least `min_admissions` rows, by descending admission count.

    The denominator of `avg_billing_per_visit` includes unbilled visits, so it differs from the mean bill.
    """

    def concat_distinct(column: str) -> Column:
        return F.when(
            F.count(column) > 0, F.array_join(F.sort_array(F.collect_set(column)), ", ")
        )

    first_date = F.min("admission_date")
    last_date = F.max("admission_date")
    histories = _aggregate_repeat_patients(
        admissions,
        min_admissions,
        concat_distinct("medical_condition").alias("conditions_seen"),
        concat_distinct("medication").alias("medications_prescribed"),
        first_date.alias("first_admission"),
        last_date.alias("last_admission"),
        F.datediff(last_date, first_date).alias("days_as_patient"),
        total_billed().alias("lifetime_billing"),
        rounded_ratio(total_billed(), F.count("*"), 10, 2).alias(
            "avg_billing_per_visit"
        ),
    )
    # Materialize first: a global sort samples its input, which would otherwise run the aggregation twice.
    return materialize(histories).orderBy(
        F.desc("total_admissions"), F.desc_nulls_first("lifetime_billing"), "name"
    )


def readmission_summary(admissions: DataFrame) -> DataFrame:
    """Count repeat patients by number of admissions and by whether their condition stayed the same."""
    pattern = F.when(F.count_distinct("medical_condition") == 1, "same").otherwise(
        "multiple"
    )
    return (
        admissions.groupBy("name")
        .agg(F.count("*").alias("total_admissions"), pattern.alias("condition_pattern"))
        .filter(F.col("total_admissions") > 1)
        .groupBy("total_admissions", "condition_pattern")
        .agg(F.count("*").alias("patients"))
    )


def comorbidity_pairs(admissions: DataFrame) -> DataFrame:
    """Find condition pairs that co-occur in patients. `lift` is the ratio of observed to chance co-occurrence.

    Patients are pre-aggregated by their set of conditions, so each distinct set is exploded only once.
    """
    condition_sets = store(
        admissions.groupBy("name")
        .agg(F.sort_array(F.collect_set("medical_condition")).alias("conditions"))
        .groupBy("conditions")
        .count(),
        patients=F.sum("count"),
    )
    conditions_from_index = F.slice(
        "conditions", F.col("index") + 1, F.size("conditions")
    )
    pair_counts = (
        condition_sets.frame.select(
            "*", F.posexplode("conditions").alias("index", "condition_a")
        )
        .withColumn("condition_b", F.explode(conditions_from_index))
        .groupBy("condition_a", "condition_b")
        .agg(F.sum("count").alias("patients_both"))
    )
    # A condition's self-pair counts all of its patients and no other pair can exceed it, so the max is its total.
    totals = {
        f"patients_{side}": F.max("patients_both").over(
            Window.partitionBy(f"condition_{side}")
        )
        for side in "ab"
    }
    expected_count = (
        F.col("patients_a")
        / F.lit(condition_sets.metrics["patients"])
        * F.col("patients_b")
    )
    return (
        pair_counts.withColumns(totals)
        .filter(F.col("condition_a") != F.col("condition_b"))
        .withColumn("lift", F.col("patients_both") / expected_count)
    )


def condition_transitions(admissions: DataFrame) -> DataFrame:
    """Compute the count, share and mean gap of condition transitions between consecutive admission dates."""

    def pair_consecutive_visits(visits: DataFrame) -> DataFrame:
        by_patient = Window.partitionBy("name").orderBy("admission_date")
        return (
            visits.groupBy("name", "admission_date")
            .agg(F.sort_array(F.collect_set("medical_condition")).alias("before"))
            .select(
                "before",
                F.lead("before").over(by_patient).alias("after"),
                F.datediff(
                    F.lead("admission_date").over(by_patient), "admission_date"
                ).alias("gap"),
            )
        )

    visits = admissions.select("name", "admission_date", "medical_condition")
    transition_count = F.sum("steps")
    return (
        apply_per_group(
            visits,
            ["name"],
            ordinary=pair_consecutive_visits,
            hot=pair_consecutive_visits,
        )
        .filter(F.col("after").isNotNull())
        .groupBy("before", "after")
        .agg(F.count("*").alias("steps"), F.sum("gap").alias("gap"))
        .withColumn("from_condition", F.explode("before"))
        .withColumn("to_condition", F.explode("after"))
        .groupBy("from_condition", "to_condition")
        .agg(
            transition_count.alias("transitions"),
            (
                transition_count
                / F.sum(transition_count).over(Window.partitionBy("from_condition"))
            ).alias("share"),
            (F.sum("gap") / transition_count).alias("avg_gap_days"),
        )
    )


def frequent_treatment_sets(
    admissions: DataFrame, min_patients: int = 5, min_support: float = 0.01
) -> DataFrame:
    """Mine frequent itemsets of two or more conditions and medications from the histories of repeat patients."""
    items = [
        F.collect_set(F.concat(F.lit(prefix), column))
        for prefix, column in (
            ("condition:", "medical_condition"),
            ("medication:", "medication"),
        )
    ]
    histories = store(
        _aggregate_repeat_patients(
            admissions, 2, F.concat(*items).alias("items")
        ).select("items")
    )
    min_count = max(
        min_patients, math.ceil(Fraction(str(min_support)) * histories.rows)
    )
    if histories.rows < min_count:
        itemsets = histories.frame.limit(0).withColumn("freq", F.lit(0).cast("long"))
    else:
        # FPGrowth uses ceil(minSupport * rows); subtract 0.5 so rounding error cannot push it above min_count.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / histories.rows)
            .fit(histories.frame)
            .freqItemsets
        )
    return itemsets.filter(F.size("items") > 1).select(
        F.sort_array("items").alias("item_set"),
        F.col("freq").alias("patients"),
        (F.col("freq") / histories.rows).alias("support"),
    )


def _aggregate_repeat_patients(
    admissions: DataFrame, min_admissions: int, *measures: Column
) -> DataFrame:
    """Compute `total_admissions` and `measures` for each name with at least `min_admissions` rows.

    Most patients have a single admission. Filtering them out first avoids collecting their sets, which is
    the expensive step.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        patients = df.groupBy("name").agg(
            F.count("*").alias("total_admissions"), *measures
        )
        return patients.filter(F.col("total_admissions") >= min_admissions)

    def prefilter_and_aggregate(df: DataFrame) -> DataFrame:
        with_visit_counts = df.withColumn(
            "visits", F.count("*").over(Window.partitionBy("name"))
        )
        return aggregate(with_visit_counts.filter(F.col("visits") >= min_admissions))

    return apply_per_group(
        admissions, ["name"], ordinary=prefilter_and_aggregate, hot=aggregate
    )
