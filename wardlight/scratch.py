"""Intermediate results, materialized as Parquet in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the optimizer
accurate size statistics. Each process writes to its own subdirectory, which is deleted on exit.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from wardlight import folders

_RUN_ID = uuid.uuid4().hex
_run_folders: set[str] = set()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = threading.Lock()


class Stored(NamedTuple):
    """A materialized DataFrame and the metrics observed while writing it. `size` is its uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any]

    def derive(self, derived_df: DataFrame) -> "Stored":
        """Reuse these statistics as upper bounds for a projection, filter or aggregation of the DataFrame."""
        return self._replace(frame=derived_df)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on a single machine may leave it unset."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(
        Path(tempfile.mkdtemp(prefix="wardlight-")).as_uri()
    )
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the process or the enclosing scope exits."""
    return (
        f"{_scope_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit, so that long-running streams do not accumulate it."""
    folder = scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, path = folders.resolve_path(spark, folder)
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once, write it to Parquet and return a DataFrame that reads it back."""
    path = scratch_path(df.sparkSession, "table")
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def read_materialized_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Read same-schema tables returned by `materialize` in a single scan, which is cheaper than a union."""
    return (
        tables[0]
        .sparkSession.read.schema(tables[0].schema)
        .parquet(*(_materialized_paths[table] for table in tables))
    )


def release(*tables: DataFrame | Stored) -> None:
    """Delete tables returned by `materialize` or `store`, ignoring any others. They must not be read afterwards."""
    for table in tables:
        df = table.frame if isinstance(table, Stored) else table
        if df in _materialized_paths:
            fs, path = folders.resolve_path(
                df.sparkSession, _materialized_paths.pop(df)
            )
            fs.delete(path, True)


def store(df: DataFrame, **metrics: Column) -> Stored:
    """Materialize `df`, collecting its row count, size and any named aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation,
            F.count("*").alias("_rows"),
            F.sum(_estimate_row_bytes(df)).alias("_size"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed_metrics = dict(observation.get)
    return Stored(
        materialized_df,
        observed_metrics.pop("_rows"),
        observed_metrics.pop("_size") or 0,
        observed_metrics,
    )


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return an observed `df` and a function that gets its row count after it is written, without a second pass."""
    observation = Observation()
    return (
        df.observe(observation, F.count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes, instead of at a later garbage collection.

    The materialized table makes them redundant. An explicit session setting is not overridden.
    """
    with _settings_lock:
        was_unset = spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        if was_unset:
            spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP)


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = F.lit(8 * (len(df.schema) + 1)).cast("long")
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


def _get_run_folder(spark: SparkSession) -> str:
    folder = f"{get_checkpoint_dir(spark)}/wardlight-{_RUN_ID}"
    if folder not in _run_folders:
        fs, path = folders.resolve_path(spark, folder)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _run_folders.add(folder)
    return folder
