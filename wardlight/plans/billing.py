"""Billing aggregations by insurer, by patient and by every dashboard dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.exact import percent, truncating_divide
from wardlight.functions.measures import count_type, mean_bill, total_billed
from wardlight.operators.joins import join_lookup, prefilter_by_keys
from wardlight.operators.ordering import with_ntile
from wardlight.operators.quantiles import order_statistics
from wardlight.operators.skew import apply_per_group
from wardlight.schema import STAY_KEY
from wardlight.scratch import store

_CUBE_DIMENSIONS = (
    "admission_year",
    "insurance_provider",
    "medical_condition",
    "admission_type",
)

# Six sort orders over those dimensions. Every subset of one to three dimensions is a prefix of one of them.
_CUBE_ORDERS = ((0, 1, 2), (1, 2, 3), (2, 3, 0), (3, 0, 1), (0, 2), (1, 3))


def insurer_coverage(admissions: DataFrame) -> DataFrame:
    """Summarize billing and admission types per insurer and condition, highest total first within each insurer."""
    return (
        admissions.groupBy("insurance_provider", "medical_condition")
        .agg(
            F.count("*").alias("patient_count"),
            mean_bill().alias("avg_billing"),
            F.min("billing_amount").alias("min_billing"),
            F.max("billing_amount").alias("max_billing"),
            total_billed().alias("total_billed"),
            *(
                count_type(admission_type).alias(f"{admission_type.lower()}_count")
                for admission_type in ("Emergency", "Elective", "Urgent")
            ),
        )
        .orderBy(
            F.asc_nulls_last("insurance_provider"),
            F.desc_nulls_first("total_billed"),
            "medical_condition",
        )
    )


def insurer_billing(admissions: DataFrame) -> DataFrame:
    """Return the admission count and total billed per insurer. Null insurers form their own group."""
    return admissions.groupBy("insurance_provider").agg(
        F.count("*").alias("admissions"), total_billed().alias("total_billed")
    )


def billing_percentiles(
    admissions: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact billing percentiles per insurer and condition, using linear interpolation."""
    positions = {}
    for p in percentiles:
        positions[f"below_{p}"] = lambda n, p=p: truncating_divide((n - 1) * p, 100)
        positions[f"above_{p}"] = lambda n, p=p: truncating_divide(
            (n - 1) * p + 99, 100
        )

    def interpolate_percentile(p: int) -> Column:
        lower = F.col(f"below_{p}")
        upper = F.col(f"above_{p}")
        weight_pct = (F.col("n") - 1) * p % 100
        return (
            (lower + (upper - lower) * weight_pct / 100).cast("double").alias(f"p{p}")
        )

    keys = ["insurance_provider", "medical_condition"]
    bounds_df = order_statistics(admissions, keys, "billing_amount", positions)
    return bounds_df.select(
        *keys, F.col("n").alias("bills"), *map(interpolate_percentile, percentiles)
    )


def negative_bills(admissions: DataFrame) -> DataFrame:
    """Return admissions with a negative bill, for review as credits or errors."""
    return admissions.filter(F.col("billing_amount") < 0)


def negative_bill_matches(admissions: DataFrame) -> DataFrame:
    """Reconcile each distinct negative bill of a stay against the stay's charges.

    It is a `reversal` if a single charge offsets it exactly, an `adjustment` if the total charges cover it,
    and otherwise `unmatched`, which suggests an error.
    """
    bill = F.col("billing_amount")
    amount = F.col("amount")
    amount_counts = store(
        prefilter_by_keys(
            admissions.filter(bill != 0), negative_bills(admissions).select(*STAY_KEY)
        )
        .groupBy(*STAY_KEY, F.abs(bill).alias("amount"))
        .agg(
            F.count_if(bill < 0).alias("credit_rows"),
            F.count_if(bill > 0).alias("equal_charges"),
        )
    )
    charges = (
        amount_counts.frame.filter(F.col("equal_charges") > 0)
        .groupBy(*STAY_KEY)
        .agg(
            F.sum("equal_charges").alias("charge_rows"),
            total_billed(amount * F.col("equal_charges")).alias("charged_total"),
        )
    )
    match_status = (
        F.when(F.col("equal_charges") > 0, "reversal")
        .when(F.col("charged_total") >= amount, "adjustment")
        .otherwise("unmatched")
    )
    return join_lookup(
        amount_counts.frame.filter(F.col("credit_rows") > 0),
        amount_counts.derive(charges),
        STAY_KEY,
        "left",
    ).select(
        *STAY_KEY,
        (-amount).alias("credit_amount"),
        "credit_rows",
        F.coalesce("charge_rows", F.lit(0)).alias("charge_rows"),
        "charged_total",
        match_status.alias("verdict"),
    )


def billing_cube(admissions: DataFrame) -> DataFrame:
    """Aggregate admissions, distinct patients and billing for every subset of year, insurer, condition and type.

    `rolled_up` is the grouping ID, a bitmask of the omitted dimensions (8, 4, 2 and 1 respectively). It
    distinguishes a subtotal from the group with a null insurer.

    A distinct count inside `cube` would shuffle every name sixteen times. Instead, each patient's distinct
    cells, whose number is bounded by the cube size, are flagged where they are the patient's first in a
    group. These flags are additive, like any other measure.
    """
    dimension_bits = {
        dimension: 8 >> index for index, dimension in enumerate(_CUBE_DIMENSIONS)
    }
    flags_by_grouping_id = {0: F.lit(True)}
    for order in _CUBE_ORDERS:
        dimensions = [_CUBE_DIMENSIONS[index] for index in order]
        patient_window = Window.partitionBy("name").orderBy(*dimensions)
        grouping_id, is_first = (
            sum(dimension_bits.values()),
            F.row_number().over(patient_window) == 1,
        )
        flags_by_grouping_id[grouping_id] = is_first
        for dimension in dimensions:
            grouping_id -= dimension_bits[dimension]
            is_first = is_first | ~F.lag(dimension).over(patient_window).eqNullSafe(
                F.col(dimension)
            )
            flags_by_grouping_id[grouping_id] = is_first

    flag_columns = {
        f"opens_{grouping_id}": flags_by_grouping_id[grouping_id]
        for grouping_id in sorted(flags_by_grouping_id)
    }
    sums = F.sum("admissions").alias("admissions"), total_billed("total_billed").alias(
        "total_billed"
    )

    def aggregate_patient_cells(df: DataFrame) -> DataFrame:
        cells = df.groupBy("name", *_CUBE_DIMENSIONS)
        return cells.agg(
            F.count("*").alias("admissions"), total_billed().alias("total_billed")
        ).withColumns(flag_columns)

    with_year_df = admissions.withColumn("admission_year", F.year("admission_date"))
    return (
        apply_per_group(
            with_year_df,
            ["name"],
            ordinary=aggregate_patient_cells,
            hot=aggregate_patient_cells,
        )
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(*sums, *(F.count_if(flag).alias(flag) for flag in flag_columns))
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            *sums,
            F.grouping_id().cast("int").alias("rolled_up"),
            F.array(*map(F.sum, flag_columns)).alias("opened"),
        )
        .withColumn("patients", F.col("opened")[F.col("rolled_up")])
        .select(
            "rolled_up", *_CUBE_DIMENSIONS, "admissions", "patients", "total_billed"
        )
    )


def patient_cost_deciles(admissions: DataFrame) -> DataFrame:
    """Group billed patients into deciles by descending lifetime billing, with each decile's share of the total."""
    billed_df = admissions.filter(F.col("billing_amount").isNotNull())
    patient_totals = billed_df.groupBy("name").agg(total_billed().alias("lifetime"))
    decile_total = F.col("total_billing")
    return (
        with_ntile(patient_totals, [F.desc("lifetime"), F.col("name")], 10, "decile")
        .groupBy("decile")
        .agg(
            F.count("*").alias("patients"),
            F.min("lifetime").alias("min_billing"),
            F.max("lifetime").alias("max_billing"),
            total_billed("lifetime").alias("total_billing"),
        )
        .withColumn(
            "pct_of_billing",
            percent(
                decile_total,
                F.sum(decile_total).over(Window.partitionBy()),
                precision=20,
            ),
        )
    )
