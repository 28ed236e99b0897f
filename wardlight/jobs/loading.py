"""Four strategies for loading rows into the stored table. Each validates constraints before writing."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight import folders
from wardlight.functions.measures import total_billed
from wardlight.jobs.cleaning import clean_csv_files
from wardlight.jobs.quarantine import set_aside
from wardlight.operators.joins import join_lookup
from wardlight.plans.cleaning import clean_admissions, dedupe_rows, normalize_dates
from wardlight.plans.constraints import enforce_schema
from wardlight.plans.quality import get_reconciliation_candidates
from wardlight.scratch import observe_row_count, materialize, store
from wardlight.sources import catalog, csv_files

_LEDGER_SCHEMA = "file_id bigint, row_count bigint, bad_rows bigint, status string, rows_loaded bigint, billed_loaded decimal(20,2)"


class LoadCounts(NamedTuple):
    load_rejects: int
    stored_rows: int


def load_rows(
    clean_df: DataFrame, table: str, quarantine_path: str, strict: bool = False
) -> LoadCounts:
    """Append the valid rows of `clean_df` to `table`. Not idempotent: a rerun appends duplicates.

    In `strict` mode nothing is appended if any row is rejected.
    """
    valid_df, rejected_df = enforce_schema(clean_df)
    rejected_count = set_aside(rejected_df, quarantine_path, strict)
    catalog.create_table(clean_df.sparkSession, table)
    return LoadCounts(rejected_count, _append(valid_df, table))


def load_csv_files(
    spark: SparkSession,
    clean_path: str,
    table: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    multiline: bool = False,
) -> LoadCounts:
    """Run `load_rows` on the CSV files under `clean_path`. `quarantine_path` defaults to `<clean_path>-unloadable`."""
    quarantine_path = quarantine_path or f"{clean_path.rstrip('/')}-unloadable"
    return load_rows(
        csv_files.read_clean_csv(spark, clean_path, multiline),
        table,
        quarantine_path,
        strict,
    )


def reload_table(
    clean_df: DataFrame,
    table: str,
    quarantine_path: str,
    table_location: str | None = None,
    strict: bool = False,
) -> LoadCounts:
    """Load rows as in `load_rows`, but drop and recreate `table` after validating them."""
    valid_df, rejected_df = enforce_schema(clean_df)
    rejected_count = set_aside(rejected_df, quarantine_path, strict)
    catalog.recreate_table(clean_df.sparkSession, table, table_location)
    return LoadCounts(rejected_count, _append(valid_df, table))


def rebuild_table(
    spark: SparkSession,
    raw_path: str,
    table: str,
    quarantine_path: str,
    table_location: str | None = None,
    strict: bool = False,
    multiline: bool = False,
    date_pattern: str | None = None,
    clean_path: str | None = None,
) -> LoadCounts:
    """Drop and recreate `table`, then load it from the raw files under `raw_path`.

    The files are cleaned and validated first, so unreadable input leaves the existing table intact. Rejected rows
    go to `<quarantine_path>/cleaning` and `<quarantine_path>/loading`. See `clean_csv_files` for the options.
    If `clean_path` is set, the clean CSV is written there and the table is loaded from it.
    """
    if clean_path:
        clean_csv_files(
            spark,
            raw_path,
            clean_path,
            f"{quarantine_path}/cleaning",
            strict,
            multiline,
            date_pattern,
        )
        clean_df = csv_files.read_clean_csv(spark, clean_path, multiline)
    else:
        raw_df = csv_files.read_raw_csv(spark, raw_path, multiline)
        clean_df, rejected_df = clean_admissions(
            normalize_dates(raw_df, date_pattern) if date_pattern else raw_df
        )
        set_aside(rejected_df, f"{quarantine_path}/cleaning", strict)
        clean_df = materialize(clean_df)
    return reload_table(
        clean_df, table, f"{quarantine_path}/loading", table_location, strict
    )


def load_new_rows(clean_df: DataFrame, table: str, quarantine_path: str) -> DataFrame:
    """Deduplicate the valid rows, then append and return those not already in `table`.

    The table itself records what has been loaded, so the job is idempotent and can be restarted at any point.
    """
    spark = clean_df.sparkSession
    valid_df, rejected_df = enforce_schema(clean_df)
    set_aside(rejected_df, quarantine_path)
    catalog.create_table(spark, table)
    deduped_df = materialize(dedupe_rows(valid_df))
    new_df = materialize(
        deduped_df.subtract(
            get_reconciliation_candidates(catalog.scan_table(spark, table), deduped_df)
        )
    )
    catalog.append_rows(new_df, table)
    return new_df


def load_files_atomically(
    clean_df: DataFrame,
    table: str,
    ledger_path: str,
    quarantine_path: str,
    table_location: str | None = None,
) -> DataFrame:
    """Load each `file_id` of `clean_df` atomically and return the ledger. One invalid row rejects its entire file.

    Each file maps to one partition of `table`, which becomes visible in the catalog only once fully written.
    Its load status is then appended to the ledger at `ledger_path`. A restart skips files in the ledger and
    overwrites the partitions of the rest, so no file is loaded twice. A rewritten CSV file gets a new ID and
    is treated as a new delivery alongside the earlier one.
    """
    spark = clean_df.sparkSession
    catalog.create_table(spark, table, table_location, by_file=True)
    folders.create(spark, ledger_path)
    pending_df = join_lookup(
        clean_df,
        read_ledger(spark, ledger_path).select("file_id"),
        ["file_id"],
        "left_anti",
    )
    valid_df, rejected_df = enforce_schema(pending_df)

    all_rows_valid = ~F.bool_or("bad")
    ledger_entries = store(
        valid_df.select("file_id", "billing_amount", F.lit(False).alias("bad"))
        .union(rejected_df.select("file_id", F.lit(None), F.lit(True)))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("bad").alias("bad_rows"),
            F.when(all_rows_valid, "loaded").otherwise("refused").alias("status"),
            F.when(all_rows_valid, F.count("*")).otherwise(0).alias("rows_loaded"),
            F.when(all_rows_valid, total_billed()).alias("billed_loaded"),
        )
    )
    if ledger_entries.rows:
        set_aside(rejected_df, quarantine_path)
        catalog.replace_files(
            join_lookup(valid_df, ledger_entries, ["file_id"]).filter(
                F.col("status") == "loaded"
            ),
            table,
        )
        ledger_entries.frame.write.parquet(ledger_path, mode="append")
    return read_ledger(spark, ledger_path)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return one row per file that `load_files_atomically` has loaded or rejected."""
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def _append(valid_df: DataFrame, table: str) -> int:
    valid_df, get_row_count = observe_row_count(valid_df)
    catalog.append_rows(valid_df, table)
    return get_row_count()
