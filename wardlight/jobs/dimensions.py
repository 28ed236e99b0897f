"""The admissions table as a star schema, so that dashboard tools can filter and drill down to individual rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.scoring import risk_score, risk_tier
from wardlight.operators.joins import join_lookup
from wardlight.schema import COLUMNS
from wardlight.scratch import release, store
from wardlight.sources import editions

DIMENSIONS = {
    "patient": ("name",),
    "doctor": ("doctor",),
    "hospital": ("hospital",),
    "insurer": ("insurance_provider",),
    "case": (
        "gender",
        "blood_type",
        "medical_condition",
        "admission_type",
        "medication",
        "test_results",
    ),
}
SURROGATE_KEYS = [f"{dimension}_key" for dimension in DIMENSIONS]


def publish_star_schema(admissions: DataFrame, folder: str) -> None:
    """Publish the dimension tables and a `facts` table that references them by surrogate key.

    Null is treated as a regular dimension value. Surrogate keys are regenerated for each published version,
    and all six tables are published atomically.
    """
    dimensions = {
        dimension: store(
            admissions.select(*columns)
            .distinct()
            .withColumn(key, F.monotonically_increasing_id())
        )
        for key, (dimension, columns) in zip(SURROGATE_KEYS, DIMENSIONS.items())
    }
    facts = admissions.withColumn("risk_tier", risk_tier(risk_score()))
    # Join small dimensions first, so that rows are already narrow if a large dimension requires a shuffle.
    for dimension in sorted(dimensions, key=lambda name: dimensions[name].size):
        facts = join_lookup(facts, dimensions[dimension], DIMENSIONS[dimension])
    facts = facts.select(
        *SURROGATE_KEYS,
        "age",
        "admission_date",
        "discharge_date",
        "billing_amount",
        "risk_tier",
    )

    tables = {"facts": facts} | {
        dimension: materialized.frame for dimension, materialized in dimensions.items()
    }
    editions.publish_tables(
        admissions.sparkSession,
        folder,
        {name: partial(tables.get, name) for name in tables},
    )
    release(*dimensions.values())


def read_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest fact table and join it to all dimensions, keeping the surrogate keys."""
    version_path = editions.get_latest_version_path(spark, folder)
    if version_path is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}.")
    facts = spark.read.parquet(f"{version_path}/facts")
    for key, dimension in zip(SURROGATE_KEYS, DIMENSIONS):
        facts = join_lookup(
            facts, spark.read.parquet(f"{version_path}/{dimension}"), [key]
        )
    return facts.select(*SURROGATE_KEYS, *COLUMNS, "risk_tier")
