"""The admissions table, stored as Parquet files and registered in the Spark catalog.

Data files are immutable. Each new table version is written to a new directory, and the catalog entry is then
updated to point to it. A failed job therefore leaves the old table intact, and active readers keep their
snapshot. Superseded versions are deleted only on request, and only if this process wrote them.
"""

import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight import folders
from wardlight.schema import COLUMNS, TABLE_SCHEMA
from wardlight.scratch import materialize
from wardlight.session import setting

# Sentinel id for rows that were rewritten or not loaded from a file, in tables partitioned by `file_id`.
_NO_FILE = -(1 << 63)

# Spark skips paths with a leading underscore when scanning, so these can be stored in a version's directory.
_NOTES, _FOLLOWS = "_notes", "_follows"
_VERSION_PATTERN = re.compile(r"-v(\d+)-[0-9a-f]{32}$")

_created_folders: defaultdict[str, list[str]] = defaultdict(list)
_creation_lock = threading.Lock()


def create_table(
    spark: SparkSession, table: str, folder: str | None = None, by_file: bool = False
) -> None:
    """Create an empty `table` with the admissions schema if it does not exist.

    Its files are stored under `folder`, which defaults to the database location. With `by_file`, it is
    partitioned by `file_id` for loading with `replace_files`.
    """
    if spark.catalog.tableExists(table):
        return
    database = table.rpartition(".")[0] or spark.catalog.currentDatabase()
    location = _new_version_location(
        spark,
        table,
        folder or spark.catalog.getDatabase(database).locationUri,
        version=1,
    )
    folders.create(spark, location)
    partition_clause = (
        "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (file_id BIGINT)"
        if by_file
        else ""
    )
    # Use partition discovery instead of catalog-managed partitions, so they move atomically with the table location.
    with _creation_lock, setting(
        spark, "spark.sql.hive.manageFilesourcePartitions", "false" if by_file else None
    ):
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({TABLE_SCHEMA.toDDL()}) USING parquet {partition_clause} LOCATION :location",
            {"table": table, "location": location},
        )


def drop_table(spark: SparkSession, table: str, purge: bool = False) -> list[str]:
    """Drop `table` if it exists.

    With `purge`, also delete the versions this process wrote and return the rest, as `expire_versions` does.
    """
    version_paths = (
        list(versions(spark, table).values())
        if purge and spark.catalog.tableExists(table)
        else []
    )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table})
    return _free(spark, table, version_paths, kept=[]) if purge else []


def recreate_table(spark: SparkSession, table: str, folder: str | None = None) -> None:
    """Drop `table` if it exists and recreate it empty with the admissions schema."""
    drop_table(spark, table)
    create_table(spark, table, folder)


@contextmanager
def trial_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary table name and drop the table on exit. Its files remain readable."""
    table = f"wardlight_trial_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        drop_table(spark, table)


def append_rows(rows: DataFrame, table: str) -> None:
    """Append `rows`, matching columns by name. Not idempotent: appending the same rows again duplicates them."""
    _align_columns_to_table(rows, table).write.insertInto(table)


def replace_files(rows: DataFrame, table: str) -> None:
    """Overwrite the partition of each `file_id` in `rows`. The table must have been created with `by_file`."""
    # Without dynamic partition overwrite, this write would delete all existing rows.
    if not _uses_dynamic_partition_overwrite(_describe_table(rows.sparkSession, table)):
        raise ValueError(f"{table} was not created to be loaded by file.")
    # Rebalance to avoid small Parquet files while still splitting large partitions across tasks.
    _align_columns_to_table(rows, table).hint("rebalance", "file_id").write.insertInto(
        table, overwrite=True
    )


def replace_rows(
    rows: DataFrame, table: str, side_tables: Mapping[str, DataFrame] | None = None
) -> None:
    """Atomically replace the contents of `table` with `rows`, which may be derived from `table` itself.

    `side_tables` are replaced in the same commit. Any other existing side tables are carried over unchanged.
    """
    spark = rows.sparkSession
    metadata = _describe_table(spark, table)
    if not _is_unpartitioned_parquet(metadata) or (
        "# Partition Information" in metadata
        and not _uses_dynamic_partition_overwrite(metadata)
    ):
        raise ValueError(
            f"{table} can only be replaced if it is an unpartitioned Parquet table or is loaded by file."
        )
    previous_location = metadata["Location"]
    parent, _, previous_name = previous_location.rpartition("/")
    location = _new_version_location(
        spark, table, parent, _parse_version(previous_location) + 1
    )
    _align_columns_to_table(rows, table).write.parquet(
        location,
        partitionBy="file_id" if _uses_dynamic_partition_overwrite(metadata) else None,
    )
    existing_side_tables = {
        name: read_side_table(spark, table, name)
        for name in folders.list_child_names(spark, f"{previous_location}/{_NOTES}")
    }
    for name, side_table in (existing_side_tables | dict(side_tables or {})).items():
        side_table.write.parquet(f"{location}/{_NOTES}/{name}")
    folders.create(spark, f"{location}/{_FOLLOWS}/{previous_name}")
    spark.sql(
        "ALTER TABLE IDENTIFIER(:table) SET LOCATION :location",
        {"table": table, "location": location},
    )


def read_side_table(spark: SparkSession, table: str, name: str) -> DataFrame | None:
    """Read the side table that `replace_rows` last wrote under `name`, or return None if there is none."""
    side_tables_dir = f"{_describe_table(spark, table).get('Location')}/{_NOTES}"
    return (
        spark.read.parquet(f"{side_tables_dir}/{name}")
        if name in folders.list_child_names(spark, side_tables_dir)
        else None
    )


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Return a snapshot of the 14 columns of `table` that is unaffected by later loads.

    A name containing a slash is treated as a path to Parquet files outside the catalog.
    """
    if "/" in table:
        return spark.read.schema(TABLE_SCHEMA).parquet(table).select(*COLUMNS)
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    metadata = _describe_table(spark, table)
    if not _is_unpartitioned_parquet(metadata):
        return materialize(df.select(*COLUMNS))
    # Reading by path lists the files once, whereas the catalog's file listing is refreshed by every load.
    return spark.read.schema(df.schema).parquet(metadata["Location"]).select(*COLUMNS)


def versions(spark: SparkSession, table: str) -> dict[int, str]:
    """Return the location of each retained version of `table`, keyed by version number, newest first."""
    version_paths = {}
    location = _describe_table(spark, table)["Location"]
    while folders.exists(spark, location):
        version_paths[_parse_version(location)] = location
        predecessors = folders.list_child_names(spark, f"{location}/{_FOLLOWS}")
        if not predecessors:
            break
        location = f"{location.rpartition('/')[0]}/{predecessors[0]}"
    return version_paths


def expire_versions(spark: SparkSession, table: str, keep: int = 2) -> list[str]:
    """Delete all but the latest `keep` versions of `table`, oldest first, and any partial output of failed jobs.

    Only directories created by this process are deleted. Superseded versions from other processes are left
    in place, and their paths are returned for cleanup with the storage system's own tools.
    """
    if keep < 1:
        raise ValueError("The current version must be kept.")
    version_paths = list(versions(spark, table).values())
    return _free(spark, table, version_paths[keep:], kept=version_paths[:keep])


def _free(
    spark: SparkSession, table: str, unwanted: list[str], kept: list[str]
) -> list[str]:
    owned_folders = _created_folders[_qualified_table_name(spark, table)]
    retained_names = {folder.rpartition("/")[2] for folder in kept}
    for folder in [
        folder
        for folder in owned_folders
        if folder.rpartition("/")[2] not in retained_names
    ]:
        fs, path = folders.resolve_path(spark, folder)
        fs.delete(path, True)
        owned_folders.remove(folder)
    return [folder for folder in unwanted if folders.exists(spark, folder)]


def _align_columns_to_table(rows: DataFrame, table: str) -> DataFrame:
    if "file_id" not in rows.columns:
        rows = rows.withColumn("file_id", F.lit(_NO_FILE))
    return rows.select(*rows.sparkSession.table(table).columns)


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    metadata_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table}
    )
    return {row.col_name: row.data_type for row in metadata_df.collect()}


def _is_unpartitioned_parquet(metadata: Mapping[str, str]) -> bool:
    """Return whether the table is Parquet with no catalog-managed partitions, which could be outside its location."""
    has_catalog_partitions = (
        "# Partition Information" in metadata and "Partition Provider" in metadata
    )
    return (
        metadata.get("Provider", "").lower() == "parquet" and not has_catalog_partitions
    )


def _uses_dynamic_partition_overwrite(metadata: Mapping[str, str]) -> bool:
    return "partitionOverwriteMode=dynamic" in metadata.get("Storage Properties", "")


def _qualified_table_name(spark: SparkSession, table: str) -> str:
    return ".".join([spark.catalog.currentDatabase(), *table.split(".")][-2:]).lower()


def _parse_version(location: str) -> int:
    return int(match[1]) if (match := _VERSION_PATTERN.search(location)) else 1


def _new_version_location(
    spark: SparkSession, table: str, folder: str, version: int
) -> str:
    location = f"{folders.qualify_path(spark, folder)}/{table.rpartition('.')[2]}-v{version}-{uuid.uuid4().hex}"
    _created_folders[_qualified_table_name(spark, table)].append(location)
    return location
