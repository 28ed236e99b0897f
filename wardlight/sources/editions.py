"""Versioned result tables that are published together and atomically replace the previous version.

Each run writes `<base_dir>/edition-<number>/<table>` and then marks the version complete. Readers use the
latest complete version, so they never see a partial table or tables from different runs. Older
versions are kept as history until the storage retention policy expires them.
"""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardlight import folders

_VERSION_DIR_PATTERN = re.compile(r"edition-(\d{6})")
_MAX_CONCURRENT_WRITES = 6


def publish_tables(
    spark: SparkSession,
    base_dir: str,
    table_builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write the tables concurrently as a new version, and return DataFrames that read them back."""
    version_path = (
        f"{base_dir}/edition-{max(_list_versions(spark, base_dir), default=0) + 1:06d}"
    )

    def write_table(name: str) -> DataFrame:
        df = table_builders[name]()
        df.write.parquet(f"{version_path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{version_path}/{name}")

    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_table), name)
            for name in table_builders
        }
        published_tables = {name: future.result() for name, future in futures.items()}
    folders.mark_complete(spark, version_path)
    return published_tables


def get_latest_version_path(spark: SparkSession, base_dir: str) -> str | None:
    """Return the path of the latest complete version in `base_dir`, or None if there is none."""
    version_paths = (
        f"{base_dir}/edition-{version:06d}"
        for version in reversed(_list_versions(spark, base_dir))
    )
    return next(
        (path for path in version_paths if folders.is_complete(spark, path)), None
    )


def read_published(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    version_path = get_latest_version_path(spark, base_dir)
    if version_path is None:
        raise FileNotFoundError(f"Nothing has been published in {base_dir}.")
    return spark.read.parquet(f"{version_path}/{table}")


def _list_versions(spark: SparkSession, base_dir: str) -> list[int]:
    return [
        int(match[1])
        for name in folders.list_child_names(spark, base_dir)
        if (match := _VERSION_DIR_PATTERN.fullmatch(name))
    ]
