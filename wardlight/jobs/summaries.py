"""Small pre-aggregated tables that answer queries without rescanning the admissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.exact import rounded_ratio
from wardlight.functions.measures import count_type, month_start, total_billed
from wardlight.plans.constraints import select_loadable_rows
from wardlight.plans.estimates import monthly_patient_sketches
from wardlight.sources import editions

_COUNT_COLUMNS = ("admissions", "emergency_admissions", "bills")


def create_monthly_summary(admissions_df: DataFrame, summary_path: str) -> None:
    """Aggregate admissions by hospital and month. Only counts and sums are stored, because they are additive."""
    spark = admissions_df.sparkSession
    builders = {
        "totals": lambda: _totals(admissions_df),
        "deliveries": lambda: _make_delivery_df(spark, "").limit(0),
    }
    editions.publish_tables(spark, summary_path, builders)


def add_to_monthly_summary(
    clean_df: DataFrame, delivery_name: str, summary_path: str
) -> bool:
    """Add the valid rows of `clean_df` to the summary, unless `delivery_name` has already been processed.

    The new totals and the list of processed deliveries are published together. Returns whether the delivery was added.
    """
    spark = clean_df.sparkSession
    deliveries_df = editions.read_published(spark, summary_path, "deliveries")
    if not deliveries_df.filter(F.col("delivery") == delivery_name).isEmpty():
        return False
    totals_df = (
        editions.read_published(spark, summary_path, "totals")
        .unionByName(_totals(select_loadable_rows(clean_df)))
        .groupBy("hospital", "month_start")
        .agg(
            *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
            total_billed("total_billing").alias("total_billing")
        )
    )
    builders = {
        "totals": lambda: totals_df,
        "deliveries": lambda: deliveries_df.union(
            _make_delivery_df(spark, delivery_name)
        ),
    }
    editions.publish_tables(spark, summary_path, builders)
    return True


def read_monthly_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """Return admission counts, emergency counts, and total and average billing per hospital and month."""
    avg_billing = rounded_ratio(F.col("total_billing"), F.col("bills"), 10, 2)
    return (
        editions.read_published(spark, summary_path, "totals")
        .withColumn("avg_billing", avg_billing)
        .drop("bills")
    )


def publish_patient_sketches(admissions_df: DataFrame, output_path: str) -> DataFrame:
    """Publish one distinct-patient sketch per insurer and month, for `estimates.approx_distinct_patients`."""
    builders = {"patient_sketches": lambda: monthly_patient_sketches(admissions_df)}
    return editions.publish_tables(admissions_df.sparkSession, output_path, builders)[
        "patient_sketches"
    ]


def _totals(admissions_df: DataFrame) -> DataFrame:
    return admissions_df.groupBy("hospital", month_start()).agg(
        F.count("*").alias("admissions"),
        count_type("Emergency").alias("emergency_admissions"),
        F.count("billing_amount").alias("bills"),
        total_billed().alias("total_billing"),
    )


def _make_delivery_df(spark: SparkSession, delivery_name: str) -> DataFrame:
    return spark.sql("SELECT :name AS delivery", {"name": delivery_name})
