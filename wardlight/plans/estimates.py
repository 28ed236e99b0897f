"""Low-cost approximate aggregations using bounded-size sketches, each with a stated error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.measures import mean_bill, month_start
from wardlight.schema import BILL_TYPE
from wardlight.scratch import materialize

# 2^14 registers: about 8 kB per sketch, with a relative standard error below 1%.
_HLL_BITS = 14

# Per-task sketches are first merged into this many groups, to avoid merging them all in one task.
_MERGE_GROUPS = 256


def monthly_patient_sketches(admissions: DataFrame) -> DataFrame:
    """Return the admission count and a HyperLogLog sketch of patient names per insurer and month."""
    # Hash the name first because the sketch ignores empty strings.
    return admissions.groupBy("insurance_provider", month_start()).agg(
        F.count("*").alias("admissions"),
        F.hll_sketch_agg(F.xxhash64("name"), _HLL_BITS).alias("patients"),
    )


def approx_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per insurer by month, by year and overall (`all`), using only the monthly sketches."""
    periods = F.array(
        F.date_format("month_start", "yyyy-MM"),
        F.date_format("month_start", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("insurance_provider", "period")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def approx_billing_quantiles(
    admissions: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row per hospital and percentile, with an actual bill from that hospital near the target rank."""
    cents = (F.col("billing_amount") * 100).cast("long")
    quantiles = F.percentile_approx(
        cents, [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        admissions.filter(F.col("billing_amount").isNotNull())
        .groupBy("hospital")
        .agg(
            F.count("*").alias("bills"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "hospital", "bills", F.explode("quantiles").alias("percentile", "cents")
        )
        .select(
            "hospital",
            "percentile",
            "bills",
            (F.col("cents").cast("decimal(10,0)") / 100)
            .cast(BILL_TYPE)
            .alias("approx_bill"),
        )
    )


def approx_busiest_providers(
    admissions: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Return every doctor and hospital with at least `min_share` of all admissions, and none with under half that.

    Uses frequent-items sketches to avoid a shuffle by provider. The count error is at most `min_share` / 8
    of all admissions.
    """
    max_items_tracked = F.lit(round(24 / min_share))
    k = F.lit(round(2 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", "provider", max_items_tracked)
    top_k = F.call_function(
        "approx_top_k_estimate",
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked),
        k,
    )
    return (
        admissions.unpivot([], ["doctor", "hospital"], "provider_kind", "provider")
        .groupBy("provider_kind", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("provider_kind")
        .agg(F.sum("rows").alias("rows"), top_k.alias("top"))
        .select(
            "provider_kind",
            "rows",
            F.inline("top").alias("provider", "approx_admissions"),
        )
        .filter(F.col("approx_admissions") >= 0.75 * min_share * F.col("rows"))
        .drop("rows")
    )


def approx_doctor_percentiles(
    admissions: DataFrame, num_quantiles: int = 200
) -> DataFrame:
    """Estimate each billing doctor's percentile rank by mean bill, without a global rank or sort.

    The estimate is the percentage of `num_quantiles` approximate cut points at or below the doctor's mean,
    and is within 200 / `num_quantiles` percentage points of the exact value.
    """
    doctor_stats = materialize(
        admissions.filter(F.col("billing_amount").isNotNull())
        .groupBy("doctor")
        .agg(F.count("*").alias("bills"), mean_bill().alias("avg_billing"))
        .withColumn("mean", F.col("avg_billing").cast("double"))
    )
    cut_points = doctor_stats.approxQuantile(
        "mean",
        [(index + 0.5) / num_quantiles for index in range(num_quantiles)],
        0.1 / num_quantiles,
    )
    quantile_rank = F.size(
        F.filter(
            F.lit(cut_points).cast("array<double>"),
            lambda cut_point: cut_point <= F.col("mean"),
        )
    )
    return doctor_stats.withColumn(
        "approx_percentile", quantile_rank * 100 / num_quantiles
    ).drop("mean")
