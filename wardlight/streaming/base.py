"""Base class and helpers for streaming jobs: directory layout, query startup and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlight.scratch import scratch_scope
from wardlight.session import is_local

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_DEDUP_SALT_BUCKETS = 256


class StreamJob(ABC):
    """A job that stores its output and checkpoints under `folder` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers for `source`, keyed by output name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, source: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Process the available data and stop, or keep running at trigger interval `every`, such as "5 minutes"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writers = self.writers(source)
        with _use_state_store_defaults(self.spark):
            return [
                writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def run(self, source: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, await termination and return its result. If one query fails, all are stopped."""
        active_queries = self.start(source, every)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        return self.result()


def write_foreach_batch(
    stream: DataFrame, batch_handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass the new or updated rows of each micro-batch to `batch_handler`, which must be idempotent."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            batch_handler(batch, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def write_parquet_stream(stream: DataFrame, path: str) -> DataStreamWriter:
    """Append to a Parquet sink whose commit log ensures readers see each micro-batch exactly once."""
    return stream.writeStream.format("parquet").option("path", path)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side combine. A salted first stage therefore drops most duplicates
    of a hot key, so only a few reach the single task that handles that key.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id() % _DEDUP_SALT_BUCKETS)
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that queries copy them at startup."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_configs = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_configs.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_configs:
            spark.conf.unset(key)
