"""Month-end close, based on the updates received by the end of each month."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlight import folders
from wardlight.functions.measures import month_start
from wardlight.operators.joins import join_lookup, prefilter_by_keys
from wardlight.plans.updates import UPDATE_ORDER, is_void
from wardlight.schema import STAY_KEY, TOTAL_TYPE
from wardlight.scratch import materialize, release
from wardlight.sources import editions

_AGGREGATION_KEYS = ("hospital", "month_start")
_SCHEMA = (
    "close_month date, hospital string, month_start date, admissions_before bigint, admissions_after bigint, "
    "billed_before decimal(20,2), billed_after decimal(20,2)"
)


def close_months(
    admissions: DataFrame, updates: DataFrame, folder: str, through: date | None = None
) -> DataFrame:
    """Write the `restatements` of each month that is not yet closed to `<folder>/<month>`, and return all closes.

    `admissions` is the table before any updates, and `updates` is the full update feed. Closed months are never
    rewritten, so set `through` to a date in the last month whose updates have all arrived.
    """
    spark = admissions.sparkSession
    months = sorted(
        month for (month,) in updates.select(_close_month()).distinct().collect()
    )
    pending_months = [month for month in months if month <= (through or date.max)]
    pending_months = [
        month
        for month in pending_months
        if not editions.get_latest_version_path(spark, f"{folder}/{month}")
    ]
    if pending_months:
        changes = materialize(restatements(admissions, updates))
        for month in pending_months:
            get_month_changes = partial(changes.where, F.col("close_month") == month)
            editions.publish_tables(
                spark, f"{folder}/{month}", {"changes": get_month_changes}
            )
        release(changes)
    return read_monthly_closes(spark, folder)


def read_monthly_closes(spark: SparkSession, folder: str) -> DataFrame:
    paths = (
        editions.get_latest_version_path(spark, f"{folder}/{month}")
        for month in folders.list_child_names(spark, folder)
    )
    return spark.read.schema(_SCHEMA).parquet(
        *(f"{path}/changes" for path in paths if path)
    )


def restatements(admissions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return before and after counts and billing totals for each hospital and admission month that a close changes.

    No table snapshots are built. Each updated stay contributes the delta between its versions at
    successive closes, and running sums of these deltas are added to the table's baseline totals.
    """
    amount = F.coalesce(F.when(~is_void(), F.col("billing_amount")), F.lit(0))
    version = F.struct(
        *UPDATE_ORDER,
        (~is_void()).cast("long").alias("admissions"),
        amount.alias("billed"),
    )
    stay_window = Window.partitionBy(*STAY_KEY).orderBy("close_month")
    versions = updates.groupBy(*STAY_KEY, _close_month()).agg(
        F.max(version).alias("version")
    )
    latest = versions.withColumn("version", F.max("version").over(stay_window)).select(
        *STAY_KEY, "close_month", "version.*"
    )

    measures = {"admissions": F.count("*"), "billed": F.sum("billing_amount")}
    baseline_aggs = [
        F.coalesce(measure, F.lit(0)).alias(f"stored_{name}")
        for name, measure in measures.items()
    ]
    baseline_stays = (
        prefilter_by_keys(admissions, updates.select(*STAY_KEY))
        .groupBy(*STAY_KEY)
        .agg(*baseline_aggs)
    )
    deltas = {
        name: F.col(name)
        - F.coalesce(F.lag(name).over(stay_window), f"stored_{name}", F.lit(0))
        for name in measures
    }
    changes = materialize(
        latest.join(baseline_stays, list(STAY_KEY), "left")
        .withColumns(deltas)
        .groupBy("close_month", "hospital", month_start())
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter((F.col("admissions") != 0) | (F.col("billed") != 0))
    )

    affected = prefilter_by_keys(
        admissions.select("hospital", month_start(), "billing_amount"),
        changes.select(*_AGGREGATION_KEYS),
    )
    totals_window = Window.partitionBy(*_AGGREGATION_KEYS).orderBy("close_month")
    total_columns = []
    for name, dtype in zip(measures, ("long", TOTAL_TYPE)):
        after = F.coalesce(f"stored_{name}", F.lit(0)) + F.sum(name).over(totals_window)
        total_columns += [
            (after - F.col(name)).cast(dtype).alias(f"{name}_before"),
            after.cast(dtype).alias(f"{name}_after"),
        ]
    baseline_totals = affected.groupBy(*_AGGREGATION_KEYS).agg(*baseline_aggs)
    return join_lookup(changes, baseline_totals, _AGGREGATION_KEYS, "left").select(
        "close_month", *_AGGREGATION_KEYS, *total_columns
    )


def _close_month() -> Column:
    """Return the UTC month of `received_at`. Casting to date would use the session time zone instead."""
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("received_at") / 86_400).cast("int")
    )
    return F.trunc(utc_date, "month").alias("close_month")
