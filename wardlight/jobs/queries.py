"""Dry runs of the batch jobs against a dataset directory.

Each function runs the real job with its files and tables in scratch storage and returns the job's output.
The dataset is never modified, so a job can be previewed before it runs against a production table.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight import folders
from wardlight.functions.measures import total_billed
from wardlight.jobs import (
    cleaning,
    closing,
    dimensions,
    full_run,
    loading,
    maintenance,
    publishing,
    summaries,
)
from wardlight.operators.screening import validate_rows
from wardlight.plans import constraints, estimates
from wardlight.plans.cleaning import layout_rules, nullify_missing_markers
from wardlight.schema import COLUMNS, RAW_COLUMNS, STAY_KEY
from wardlight.scratch import scratch_path
from wardlight.sources import catalog, csv_files, editions
from wardlight.sources.dataset import read_admissions, read_table, table_path


def clean_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw files and return the rows of the resulting clean CSV."""
    clean_path = scratch_path(spark, "clean")
    cleaning.clean_csv_files(spark, _stage_raw_files(spark, data_dir), clean_path)
    return constraints.with_declared_types(
        csv_files.read_clean_csv(spark, clean_path)
    ).select(*COLUMNS)


def write_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored table as clean CSV and read it back as a regular delivery."""
    export_path = scratch_path(spark, "export")
    csv_files.write_clean_csv(read_admissions(spark, data_dir), export_path)
    return constraints.select_loadable_rows(
        csv_files.read_clean_csv(spark, export_path, multiline=True)
    )


def read_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the clean extract through CSV, casting to the declared types and nulling missing-value markers."""
    clean_df = csv_files.read_clean_csv(
        spark, _stage_clean_files(spark, data_dir), multiline=True
    )
    return constraints.with_declared_types(clean_df).select(*COLUMNS)


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean extract as `valid` and `rejected` tables, and return every constraint violation."""
    valid_df, rejected_df = constraints.enforce_schema(
        read_table(spark, data_dir, "clean_extract")
    )
    builders = {"valid": lambda: valid_df, "rejected": lambda: rejected_df}
    return constraints.explode_violations(
        editions.publish_tables(spark, scratch_path(spark, "screened"), builders)[
            "rejected"
        ]
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the stored table through a catalog table."""
    with _temp_table_copy(spark, data_dir) as table:
        return catalog.scan_table(spark, table)


def recreate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the stored table after dropping it, recreating it and loading the clean extract."""
    with _temp_table_copy(spark, data_dir) as table:
        catalog.recreate_table(spark, table, scratch_path(spark, "recreated"))
        catalog.append_rows(
            constraints.select_loadable_rows(
                read_table(spark, data_dir, "clean_extract")
            ),
            table,
        )
        return catalog.scan_table(spark, table)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the stored table after appending the clean extract directly, without staging it as CSV."""
    with _temp_table_copy(spark, data_dir) as table:
        loading.load_rows(
            read_table(spark, data_dir, "clean_extract"),
            table,
            scratch_path(spark, "quarantine"),
        )
        return catalog.scan_table(spark, table)


def load_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the stored table after appending the clean extract from staged CSV files."""
    with _temp_table_copy(spark, data_dir) as table:
        loading.load_csv_files(
            spark, _stage_clean_files(spark, data_dir), table, multiline=True
        )
        return catalog.scan_table(spark, table)


def load_files_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file of the clean extract atomically into an empty table, and return the per-file results."""
    work_dir = scratch_path(spark, "load")
    with catalog.trial_table(spark) as table:
        clean_df = read_table(spark, data_dir, "clean_extract")
        return loading.load_files_atomically(
            clean_df, table, f"{work_dir}/ledger", f"{work_dir}/quarantine", work_dir
        )


def append_new_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the clean extract that an idempotent load adds to a copy of the stored table."""
    with _temp_table_copy(spark, data_dir) as table:
        clean_df = read_table(spark, data_dir, "clean_extract")
        return loading.load_new_rows(clean_df, table, scratch_path(spark, "quarantine"))


def rebuild_admissions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full reload from the raw files and return the resulting table."""
    work_dir = scratch_path(spark, "rebuild")
    with catalog.trial_table(spark) as table:
        loading.rebuild_table(
            spark,
            _stage_raw_files(spark, data_dir),
            table,
            f"{work_dir}/quarantine",
            work_dir,
        )
        return catalog.scan_table(spark, table)


def raw_csv_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw files to the ten analyses, and return the row count at each stage."""
    work_dir = scratch_path(spark, "run")
    with catalog.trial_table(spark) as table:
        return full_run.run_from_raw_files(
            spark, _stage_raw_files(spark, data_dir), table, work_dir, work_dir
        )


def publish_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten analyses and return the control totals of the written output."""
    return publishing.publish_analyses(
        spark, table_path(data_dir, "admissions"), scratch_path(spark, "reports")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six dashboard panels and return the chart points of the written output."""
    return publishing.refresh_dashboard(
        spark, table_path(data_dir, "admissions"), scratch_path(spark, "dashboard")
    )


def upsert_admission_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the stored table after merging the change feed into it."""
    with _temp_table_copy(spark, data_dir) as table:
        maintenance.merge_updates(
            read_table(spark, data_dir, "admission_updates"), table
        )
        return catalog.scan_table(spark, table)


def remove_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row counts and billing before and after removing exact duplicates from a copy of the table."""
    with _temp_table_copy(spark, data_dir) as table:
        return maintenance.deduplicate_table(spark, table)


def expire_table_versions(
    spark: SparkSession, data_dir: str, keep: int = 2
) -> DataFrame:
    """Report the versions of a merged and deduplicated table copy after writing, expiring and dropping them."""

    def get_version_stats(stage: str) -> Iterator[tuple]:
        for version, path in sorted(version_paths.items()):
            if folders.exists(spark, path):
                yield stage, version, True, *catalog.scan_table(spark, path).agg(
                    F.count("*"), total_billed()
                ).first()
            else:
                yield stage, version, False, None, None

    with _temp_table_copy(spark, data_dir) as table:
        maintenance.merge_updates(
            read_table(spark, data_dir, "admission_updates"), table
        )
        maintenance.deduplicate_table(spark, table)
        version_paths = catalog.versions(spark, table)
        rows = list(get_version_stats("written"))
        catalog.expire_versions(spark, table, keep)
        rows += get_version_stats("expired")
        catalog.drop_table(spark, table, purge=True)
        rows += get_version_stats("dropped")
    schema = "stage string, version int, readable boolean, row_count bigint, total_billing decimal(20,2)"
    return spark.createDataFrame(rows, schema)


def month_end_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each month-end close and return the written restatements of monthly admissions and billing per hospital."""
    updates_df = read_table(spark, data_dir, "admission_updates")
    return closing.close_months(
        read_admissions(spark, data_dir), updates_df, scratch_path(spark, "closes")
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return each fact row with its dimension keys and attributes."""
    output_path = scratch_path(spark, "star")
    dimensions.publish_star_schema(read_admissions(spark, data_dir), output_path)
    return dimensions.read_star_schema(spark, output_path)


def stay_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stay history and return each version's validity period and commonly updated columns."""
    updates_df = read_table(spark, data_dir, "admission_updates")
    return maintenance.publish_history(
        updates_df, scratch_path(spark, "history")
    ).select(
        "update_id",
        *STAY_KEY,
        "version",
        "valid_from",
        "valid_to",
        "discharge_date",
        "billing_amount",
        "test_results",
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table's monthly summary after incrementally updating it with the clean extract."""
    summary_path = scratch_path(spark, "summary")
    summaries.create_monthly_summary(read_admissions(spark, data_dir), summary_path)
    summaries.add_to_monthly_summary(
        read_table(spark, data_dir, "clean_extract"), "clean_extract", summary_path
    )
    return summaries.read_monthly_summary(spark, summary_path)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sketches and use them to estimate distinct patients per insurer and period."""
    sketches_df = summaries.publish_patient_sketches(
        read_admissions(spark, data_dir), scratch_path(spark, "sketches")
    )
    return estimates.approx_distinct_patients(sketches_df)


def _stage_raw_files(spark: SparkSession, data_dir: str) -> str:
    raw_path = scratch_path(spark, "raw")
    csv_files.restore_archived_files(
        read_table(spark, data_dir, "raw_csv_lines"), raw_path
    )
    return raw_path


def _stage_clean_files(spark: SparkSession, data_dir: str) -> str:
    clean_path = scratch_path(spark, "clean")
    csv_files.write_clean_csv(read_table(spark, data_dir, "clean_extract"), clean_path)
    return clean_path


@contextmanager
def _temp_table_copy(spark: SparkSession, data_dir: str) -> Iterator[str]:
    with catalog.trial_table(spark) as table:
        catalog.create_table(spark, table, scratch_path(spark, "copy"))
        catalog.append_rows(read_admissions(spark, data_dir), table)
        yield table
