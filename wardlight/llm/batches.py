"""Helpers for running numeric code over texts and sorted groups in bounded-size batches within Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.llm import corpus

# Small enough that the arrays derived from a chunk fit in the CPU cache.
_CHUNK_BYTES = 1 << 19


class _PickledByValue:
    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def with_memory_cleanup(func: Callable) -> Callable:
    """Wrap a `mapInArrow` function to release unused Arrow and system allocator memory when it finishes.

    The worker outlives the task and would otherwise retain its peak memory through later stages.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def with_utf8(docs_df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Select `passthrough_cols`, followed by the text as a binary `utf8` column."""
    return docs_df.select(*passthrough_cols, corpus.text().cast("binary").alias("utf8"))


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with less than `chunk_bytes` of `utf8` data, excluding each chunk's last text."""
    for batch in batches:
        for start, end in run_bounds(
            offsets(pc.binary_length(batch["utf8"]).to_numpy())[:-1] // chunk_bytes
        ):
            yield batch.slice(start, end - start)


def map_texts(
    docs_df: DataFrame,
    passthrough_cols: Sequence[Column | str],
    func: Callable[[list[bytes]], Iterable[Sequence]],
    result_ddl: str,
    chunk_bytes: int = _CHUNK_BYTES,
    keep_utf8: bool = False,
) -> DataFrame:
    """Apply `func` to lists of texts. Returns one row per document: `passthrough_cols`, then the `result_ddl` columns."""
    texts_df = with_utf8(docs_df, *passthrough_cols)
    result_schema = StructType.fromDDL(result_ddl)
    num_passthrough = len(passthrough_cols) + keep_utf8
    schema = StructType([*texts_df.schema.fields[:num_passthrough], *result_schema])
    names = schema.names
    result_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            result_arrays = map(pa.array, func(chunk["utf8"].to_pylist()), result_types)
            yield pa.record_batch(
                [*chunk.columns[:num_passthrough], *result_arrays], names
            )

    return texts_df.mapInArrow(process_batches, schema)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by `key` to about `batch_size` rows, never splitting a key across batches."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            combined = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            keys = combined[key].to_numpy()
            last_key_start = np.searchsorted(keys, keys[-1])
            pending = [combined.slice(last_key_start)]
            if last_key_start:
                yield combined.slice(0, last_key_start)
    yield from pending


def compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and zstd-compress integers. Grouping bytes by position lets unused bytes compress to almost nothing."""
    return pa.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def decompress_ints(data: bytes | pa.Buffer, count: int, dtype: str) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(
        pa.decompress(data, itemsize * count, "zstd"), np.uint8
    ).reshape(itemsize, count)
    return np.stack(byte_planes, axis=1).view(dtype).ravel()


def offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return each item's start offset after concatenation, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of consecutive equal values."""
    return pairwise([*run_starts(values).tolist(), len(values)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])
