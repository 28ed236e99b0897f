"""Batch job that converts raw CSV files into clean CSV files."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from wardlight import folders
from wardlight.jobs.quarantine import set_aside
from wardlight.plans.cleaning import clean_admissions, normalize_dates
from wardlight.scratch import observe_row_count
from wardlight.sources import csv_files


class CleaningCounts(NamedTuple):
    """Row counts for a cleaning run. `raw_records` is the sum of the other three fields."""

    raw_records: int
    clean_rejects: int
    duplicates_removed: int
    clean_rows: int


def clean_csv_files(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    multiline: bool = False,
    date_pattern: str | None = None,
) -> CleaningCounts:
    """Overwrite the folder `clean_path` with the typed, deduplicated records from the files under `raw_path`.

    Rejected records are written to `quarantine_path`, by default `<clean_path>-rejected`. All input is validated
    before writing, so an invalid header, or any rejected record in `strict` mode, leaves the output unchanged.
    `multiline` allows line breaks inside quoted fields, and `date_pattern` is an additional date format to accept.
    """
    quarantine_path = quarantine_path or f"{clean_path.rstrip('/')}-rejected"
    for other_path in (raw_path, quarantine_path):
        if folders.paths_overlap(spark, clean_path, other_path):
            raise ValueError(
                f"The clean folder is replaced whole, so it must lie apart from {other_path}."
            )

    records, get_raw_count = observe_row_count(
        csv_files.read_raw_csv(spark, raw_path, multiline)
    )
    cleaned, rejected = clean_admissions(
        normalize_dates(records, date_pattern) if date_pattern else records
    )
    rejected_count = set_aside(rejected, quarantine_path, strict)
    cleaned, get_clean_count = observe_row_count(cleaned)
    csv_files.write_clean_csv(cleaned, clean_path)
    return CleaningCounts(
        get_raw_count(),
        rejected_count,
        get_raw_count() - rejected_count - get_clean_count(),
        get_clean_count(),
    )
