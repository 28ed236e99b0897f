"""Restartable end-to-end pipeline from raw files to published analyses."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.jobs.cleaning import clean_csv_files
from wardlight.jobs.loading import reload_table
from wardlight.jobs.publishing import publish_analyses
from wardlight.sources import csv_files, editions


def run_from_raw_files(
    spark: SparkSession,
    raw_path: str,
    table: str,
    run_folder: str,
    table_folder: str | None = None,
    strict: bool = False,
    multiline: bool = False,
    date_pattern: str | None = None,
) -> DataFrame:
    """Clean the raw files, recreate and load `table`, and write the analyses. Return (item, row_count) rows.

    Writes `clean`, `quarantine`, `reports` and `progress` under `run_folder`. A stage is complete once its
    row counts are checkpointed in `progress`, and each stage overwrites its entire output. Rerunning with
    the same folder therefore resumes at the first incomplete stage, and a new delivery needs a new folder.
    See `clean_csv_files` for the options. A run that fails `strict` validation leaves the existing table unchanged.
    """
    clean_path = f"{run_folder}/clean"
    options = (strict, multiline, date_pattern)

    def clean() -> DataFrame:
        counts = clean_csv_files(
            spark, raw_path, clean_path, f"{run_folder}/quarantine/cleaning", *options
        )
        return _counts_to_df(spark, counts._asdict())

    def load() -> DataFrame:
        records = csv_files.read_clean_csv(spark, clean_path, multiline)
        counts = reload_table(
            records, table, f"{run_folder}/quarantine/loading", table_folder, strict
        )
        return _counts_to_df(spark, counts._asdict())

    def analyse() -> DataFrame:
        totals = publish_analyses(spark, table, f"{run_folder}/reports")
        return totals.select(F.col("report").alias("item"), "row_count")

    stage_counts = []
    for name, stage in {"clean": clean, "load": load, "analyse": analyse}.items():
        checkpoint_path = f"{run_folder}/progress/{name}"
        if editions.get_latest_version_path(spark, checkpoint_path):
            stage_counts.append(
                editions.read_published(spark, checkpoint_path, "counts")
            )
        else:
            stage_counts.append(
                editions.publish_tables(spark, checkpoint_path, {"counts": stage})[
                    "counts"
                ]
            )
    return reduce(DataFrame.union, stage_counts)


def _counts_to_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    counts_map = F.map_from_arrays(
        F.lit(list(counts)), F.lit(list(counts.values())).cast("array<bigint>")
    )
    return spark.range(0, 1, 1, 1).select(
        F.explode(counts_map).alias("item", "row_count")
    )
