"""Jobs that correct the stored table or publish its history. Each is atomic: an interrupted job changes nothing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.measures import month_start, total_billed
from wardlight.plans.cleaning import dedupe_rows
from wardlight.plans.updates import (
    UPDATE_ORDER,
    apply_updates,
    get_unapplied_updates,
    stay_versions,
)
from wardlight.schema import STAY_KEY
from wardlight.scratch import materialize, release
from wardlight.sources import catalog, editions


def merge_updates(updates_df: DataFrame, table: str) -> None:
    """Idempotently merge a change feed of admissions, discharges, corrections and voids into `table`.

    A side table tracks the latest update applied to each stay, including voids, so stale updates that arrive
    in a later feed are ignored.
    """
    spark = updates_df.sparkSession
    tracking_cols = [*STAY_KEY, *UPDATE_ORDER]
    applied_df = catalog.read_side_table(
        spark, table, "applied_updates"
    ) or updates_df.select(*tracking_cols).limit(0)
    latest_df = materialize(get_unapplied_updates(updates_df, applied_df))
    applied_df = applied_df.join(latest_df, list(STAY_KEY), "left_anti").unionByName(
        latest_df.select(*tracking_cols)
    )
    catalog.replace_rows(
        apply_updates(catalog.scan_table(spark, table), latest_df),
        table,
        {"applied_updates": applied_df},
    )
    release(latest_df)


def deduplicate_table(spark: SparkSession, table: str) -> DataFrame:
    """Remove exact duplicates from `table` and return monthly row counts and billing totals before and after."""

    def aggregate_by_month(df: DataFrame, suffix: str) -> DataFrame:
        measures = F.count("*").alias(f"rows_{suffix}"), total_billed().alias(
            f"billed_{suffix}"
        )
        return df.groupBy(month_start()).agg(*measures)

    before_df = catalog.scan_table(spark, table)
    catalog.replace_rows(dedupe_rows(before_df), table)
    return (
        aggregate_by_month(before_df, "before")
        .join(
            aggregate_by_month(catalog.scan_table(spark, table), "after"), "month_start"
        )
        .select(
            "month_start", "rows_before", "rows_after", "billed_before", "billed_after"
        )
    )


def publish_history(updates_df: DataFrame, output_path: str) -> DataFrame:
    """Publish the version history of all stays as the `stay_versions` table in `output_path`, and return it."""
    tables = editions.publish_tables(
        updates_df.sparkSession,
        output_path,
        {"stay_versions": lambda: stay_versions(updates_df)},
    )
    return tables["stay_versions"]
