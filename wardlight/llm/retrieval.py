"""Exact BM25 search over a corpus: each query is scored against every shard, and the top-k results are merged."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import astuple
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.batches import (
    compress_ints,
    decompress_ints,
    with_memory_cleanup,
    offsets,
    run_bounds,
    broadcast_by_value,
)
from wardlight.llm.bm25 import Queries, ShardIndex, TermCounts
from wardlight.scratch import materialize, read_materialized_tables, release
from wardlight.session import setting

_TEXTS_PER_BATCH = 2048
_BYTES_PER_BATCH = 1 << 20
_BYTES_PER_ROW = 1 << 16
_MAX_UINT32 = (1 << 32) - 1
_INDEX_SCHEMA = (
    "shard long, text_hash array<long>, doc_tokens array<long>, index binary"
)

# Scores are text-major and sort keys are query-major. Transpose this many texts at a time to stay in the CPU cache.
_TRANSPOSE_BATCH_SIZE = 64

# Each document frequency task processes roughly this many shards' worth of terms.
_SHARDS_PER_TERM_RANGE = 8

# Join postings with frequencies in up to this many writes, so only some postings are in shuffle files at a time.
_WEIGHTING_BATCHES = 4


class Ranking(NamedTuple):
    """Document IDs, best match first. A ranking is `complete` if it omits nothing except avoided texts."""

    documents: np.ndarray
    complete: bool


class Facts(NamedTuple):
    """Document metadata: IDs in ascending order, with their token counts and text hashes."""

    documents: np.ndarray
    tokens: np.ndarray
    text_hashes: np.ndarray

    def of(self, document: int) -> tuple[int, int]:
        position = self.documents.searchsorted(document)
        return self.tokens.item(position), self.text_hashes.item(position)

    def only(self, mask: np.ndarray) -> "Facts":
        """Return the metadata of the documents selected by `mask`."""
        is_selected = mask[self.documents]
        return Facts(*(column[is_selected] for column in self))

    def joined(self, other: "Facts") -> "Facts":
        """Return this metadata merged with that of other documents, preserving ID order."""
        positions = self.documents.searchsorted(other.documents)
        return Facts(
            *(
                np.insert(column, positions, values)
                for column, values in zip(self, other)
            )
        )


def serialize_postings(postings: tuple) -> bytes:
    """Serialize (size, sorted vocabulary, *arrays). The vocabulary is delta-encoded, as raw hashes do not compress."""
    size, vocabulary, *others = postings
    arrays = np.diff(vocabulary, prepend=0), *others
    return pickle.dumps(
        (
            size,
            [(compress_ints(array), len(array), array.dtype.str) for array in arrays],
        )
    )


def single_row_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily send large rows one per batch. Spark would otherwise batch dozens and hold several copies."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BYTES_PER_BATCH)
    )


class CorpusIndex:
    """BM25 index over a materialized table with one row per `shard`. Document IDs run from 0 in shard order.

    Each row has serialized term `counts`, their sum `terms`, and its documents' `text_hash` and `doc_tokens`.
    """

    def __init__(self, shards: DataFrame):
        token_count = F.aggregate(
            "doc_tokens", F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        shard_stats = sorted(
            shards.select("shard", F.size("doc_tokens"), token_count, "terms").collect()
        )
        self.shard_ids = np.array([row[0] for row in shard_stats], np.int64)
        self.bounds = offsets([row[1] for row in shard_stats])
        self.documents = int(self.bounds[-1])
        self.tokens = sum(row[2] for row in shard_stats)
        if self.documents > _MAX_UINT32:
            raise ValueError("Document numbers must fit 32 bits.")
        self._spark = shards.sparkSession
        self._tasks = max(
            min(self._spark.sparkContext.defaultParallelism, len(shard_stats)), 1
        )
        frequencies = _compute_document_frequencies(shards, len(shard_stats))
        terms = sum(row.terms for row in shard_stats)
        batches = np.array_split(
            self.shard_ids,
            max(min(len(shard_stats) // self._tasks, _WEIGHTING_BATCHES), 1),
        )
        self._tables = [
            _build_weighted_shards(
                shards, frequencies, ids.tolist(), self.documents, terms
            )
            for ids in batches
        ]
        self._shards = read_materialized_tables(self._tables)
        release(frequencies)

    def release(self) -> None:
        """Release the materialized indexes. Only `locate` can be used afterwards."""
        release(*self._tables)

    def shrink(self, mask: np.ndarray) -> None:
        """Prune the index to reduce reads. Afterwards, only documents in `mask` can be seeds, matched or described."""

        def prune_postings(shards: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
            for row, _, positions in shards:
                yield _with_index(row, _index(row).keeping(positions))

        # Write one row per file, since a reader would load all of a file's rows into memory at once.
        with setting(self._spark, "spark.sql.files.maxRecordsPerFile", "1"):
            for i, table in enumerate(self._tables):
                self._tables[i] = materialize(
                    self._map_rows(table, mask, prune_postings, _INDEX_SCHEMA)
                )
                release(table)
        self._shards = read_materialized_tables(self._tables)

    def locate(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's shard ID and its position within that shard."""
        shard_idx = np.searchsorted(self.bounds, documents, "right") - 1
        return self.shard_ids[shard_idx], documents - self.bounds[shard_idx]

    def describe(self, mask: np.ndarray) -> Facts:
        """Return the token count and text hash of each document selected by `mask`."""

        def read_metadata(shards: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
            for row, base_id, positions in shards:
                metadata = {
                    name: row[name].values.take(positions)
                    for name in ("doc_tokens", "text_hash")
                }
                yield pa.record_batch({"document": base_id + positions} | metadata)

        schema = "document long, doc_tokens long, text_hash long"
        table = self._map(
            mask, ["doc_tokens", "text_hash"], read_metadata, schema
        ).toArrow()
        order = np.argsort(table["document"].to_numpy())
        return Facts(*(column.to_numpy()[order] for column in table.columns))

    def search(
        self,
        seeds: list[int],
        avoided: list[set[int]],
        candidate_mask: np.ndarray,
        k: int,
    ) -> list[Ranking]:
        """Return the top `k` documents in `candidate_mask` for each seed, using all its distinct terms as the query.

        Ties are broken by lowest document ID. Texts whose hash is in the seed's `avoided` set rank last.
        """
        avoided_query_ids = np.repeat(
            np.arange(len(seeds)), [len(hashes) for hashes in avoided]
        )
        avoided_hashes = np.array(
            [text_hash for hashes in avoided for text_hash in hashes], np.int64
        )
        broadcast = broadcast_by_value(
            self._spark, (self._queries(seeds), avoided_query_ids, avoided_hashes)
        )

        def search_shards(shards: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
            serialized, *avoided_arrays = broadcast.value
            queries = Queries(*_deserialize_postings(serialized))
            top_k = _TopKBuffer(queries.size, k)
            for row, base_id, positions in shards:
                index = _index(row)
                hashes = row["text_hash"].values.to_numpy()
                for chunk in np.split(
                    positions, range(_TEXTS_PER_BATCH, len(positions), _TEXTS_PER_BATCH)
                ):
                    scores = index.only(chunk).scores(queries)
                    _write_sort_keys(
                        top_k.room(len(chunk)),
                        scores,
                        base_id + chunk,
                        hashes[chunk],
                        *avoided_arrays,
                    )
            yield _build_sort_key_batch(dict(enumerate(top_k.best())))

        def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top_keys = {}
            for batch in batches:
                for query, keys in _unpack_query_arrays(batch):
                    top_keys[query] = _select_top_k(
                        np.append(top_keys.get(query, keys[:0]), keys), k
                    )
            yield _build_ranking_batch(top_keys)

        per_task = self._map(
            candidate_mask,
            ["index", "text_hash"],
            search_shards,
            "query int, keys binary",
        )
        per_query = per_task.repartitionById(self._tasks, F.col("query"))
        merged = per_query.mapInArrow(
            merge_top_k, "query int, documents binary, ends_avoided boolean"
        )
        all_candidates_fit = np.count_nonzero(candidate_mask) <= k
        rankings = {
            row.query: Ranking(
                np.frombuffer(row.documents, np.uint32),
                all_candidates_fit or row.ends_avoided,
            )
            for row in _materialize_and_collect(merged)
        }
        broadcast.destroy()
        return [rankings[query] for query in range(len(seeds))]

    def _queries(self, seeds: list[int]) -> bytes:
        """Build the seeds' serialized `Queries` on an executor, since peak memory is many times the result size."""

        def read_terms(shards: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
            for row, base_id, positions in shards:
                terms = [
                    hashes.tobytes() for hashes in _index(row).only(positions).terms()
                ]
                yield pa.record_batch({"document": base_id + positions, "terms": terms})

        def build_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms = {
                seed: hashes
                for batch in batches
                for seed, hashes in _unpack_query_arrays(batch)
            }
            serialized = serialize_postings(
                astuple(Queries.of([terms[seed] for seed in seeds]))
            )
            for start in range(0, len(serialized), _BYTES_PER_ROW):
                yield pa.record_batch(
                    {
                        "start": [start],
                        "bytes": [serialized[start : start + _BYTES_PER_ROW]],
                    }
                )

        seed_mask = np.zeros(self.documents, bool)
        seed_mask[seeds] = True
        terms = self._map(
            seed_mask, ["index"], read_terms, "document long, terms binary"
        )
        chunks = _materialize_and_collect(
            terms.repartition(1).mapInArrow(
                with_memory_cleanup(build_queries), "start long, bytes binary"
            )
        )
        return b"".join(chunk for _, chunk in sorted(chunks))

    def _map(
        self, mask: np.ndarray, input_cols: list[str], func: Callable, schema: str
    ) -> DataFrame:
        return self._map_rows(
            self._shards.select("shard", *input_cols), mask, func, schema
        )

    def _map_rows(
        self, rows: DataFrame, mask: np.ndarray, func: Callable, schema: str
    ) -> DataFrame:
        """Apply `func` to the shards with documents in `mask`, as (row, first document ID, selected positions)."""
        shard_ids = self.shard_ids
        bounds = self.bounds
        packed_mask = np.packbits(mask)

        def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            is_selected = np.unpackbits(packed_mask)
            for batch in batches:
                for row in batch.to_struct_array():
                    shard_idx = np.searchsorted(shard_ids, row["shard"].as_py())
                    if len(
                        positions := np.flatnonzero(
                            is_selected[bounds[shard_idx] : bounds[shard_idx + 1]]
                        )
                    ):
                        yield row, bounds[shard_idx], positions

        return rows.coalesce(self._tasks).mapInArrow(
            with_memory_cleanup(lambda batches: func(iter_shards(batches))), schema
        )


def _compute_document_frequencies(shards: DataFrame, num_shards: int) -> DataFrame:
    """Return the corpus-wide document `frequencies` of the terms in each `shard` and `term_range`.

    Vocabularies are sorted, so each hash range is shuffled as one block and its counts are returned without the terms.
    """
    num_ranges = max(math.ceil(num_shards / _SHARDS_PER_TERM_RANGE), 1)

    def split_vocabularies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            counts = _read_term_counts(row)
            term_range = ((counts.vocabulary >> 32) + (1 << 31)) * num_ranges >> 32
            if blocks := list(run_bounds(term_range)):
                yield pa.record_batch(
                    {
                        "shard": pa.repeat(row["shard"], len(blocks)),
                        "term_range": pa.array(
                            [term_range[start] for start, _ in blocks], pa.int32()
                        ),
                        "terms": [
                            counts.vocabulary[start:end].tobytes()
                            for start, end in blocks
                        ],
                        "holders": [
                            counts.lengths[start:end].tobytes() for start, end in blocks
                        ],
                    }
                )

    def sum_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            blocks = pa.concat_batches(all_batches)
            terms = blocks["terms"].to_pylist()
            doc_counts = blocks["holders"].to_pylist()
            _, term_idx = np.unique(
                np.frombuffer(b"".join(terms), np.int64), return_inverse=True
            )
            totals = (
                np.bincount(term_idx, np.frombuffer(b"".join(doc_counts), np.int32))
                .astype(np.uint32)[term_idx]
                .tobytes()
            )
            frequencies = [
                totals[start:end]
                for start, end in pairwise(
                    offsets([len(block) for block in doc_counts])
                )
            ]
            yield blocks.select(["shard", "term_range"]).append_column(
                "frequencies", pa.array(frequencies)
            )

    return materialize(
        shards.select("shard", "counts")
        .mapInArrow(
            split_vocabularies,
            "shard long, term_range int, terms binary, holders binary",
        )
        .repartitionById(num_ranges, F.col("term_range"))
        .mapInArrow(sum_frequencies, "shard long, term_range int, frequencies binary")
    )


def _build_weighted_shards(
    shards: DataFrame,
    frequencies: DataFrame,
    shard_ids: list[int],
    documents: int,
    terms: int,
) -> DataFrame:
    """Build an `index` weighted by document frequency for each shard in a contiguous range."""

    def apply_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            doc_frequencies = np.frombuffer(
                b"".join(row["frequencies"].as_py() or []), np.uint32
            )
            yield _with_index(
                row, _read_term_counts(row).weighted(doc_frequencies, documents, terms)
            )

    in_shard_range = F.col("shard").between(
        min(shard_ids, default=0), max(shard_ids, default=0)
    )
    num_partitions = max(len(shard_ids), 1)
    ordered_frequencies = F.sort_array(
        F.collect_list(F.struct("term_range", "frequencies"))
    )["frequencies"]
    per_shard = (
        frequencies.filter(in_shard_range)
        .repartition(num_partitions, "shard")
        .groupBy("shard")
    )
    return materialize(
        shards.filter(in_shard_range)
        .select("shard", "text_hash", "doc_tokens", "counts")
        .repartition(num_partitions, "shard")
        .join(
            per_shard.agg(ordered_frequencies.alias("frequencies")).hint("merge"),
            "shard",
            "left",
        )
        .mapInArrow(apply_weights, _INDEX_SCHEMA)
    )


def _deserialize_postings(data: bytes | pa.Buffer) -> tuple:
    size, arrays = pickle.loads(data)
    deltas, *others = (decompress_ints(*encoded) for encoded in arrays)
    return size, np.cumsum(deltas), *others


def _materialize_and_collect(rows: DataFrame) -> list[Row]:
    """Collect `rows` through a temporary table so that shuffle files are cleaned up immediately."""
    table = materialize(rows)
    collected = table.collect()
    release(table)
    return collected


def _read_term_counts(row: pa.StructScalar) -> TermCounts:
    return TermCounts(*_deserialize_postings(row["counts"].as_buffer()))


def _index(row: pa.StructScalar) -> ShardIndex:
    return ShardIndex(*pickle.loads(row["index"].as_buffer()))


def _with_index(row: pa.StructScalar, index: ShardIndex) -> pa.RecordBatch:
    passthrough = {
        name: pa.repeat(row[name], 1) for name in ("shard", "text_hash", "doc_tokens")
    }
    return pa.record_batch(passthrough | {"index": [pickle.dumps(tuple(index))]})


class _TopKBuffer:
    """Tracks the `k` largest keys per query. The buffer fills from the right and is pruned in place when full."""

    def __init__(self, num_queries: int, k: int):
        self._keys = np.empty((num_queries, k + _TEXTS_PER_BATCH), np.int64)
        self._depth = k
        self._free = self._keys.shape[1]

    def room(self, num_texts: int) -> np.ndarray:
        """Reserve space for the keys of `num_texts` more texts and return a writable view of it."""
        if num_texts > self._free:
            self.best()
        self._free -= num_texts
        return self._keys[:, self._free : self._free + num_texts]

    def best(self) -> np.ndarray:
        if self._free < _TEXTS_PER_BATCH:
            self._keys[:, self._free :].partition(-self._depth)
            self._free = _TEXTS_PER_BATCH
        return self._keys[:, self._free :]


def _write_sort_keys(
    keys: np.ndarray,
    scores: np.ndarray,
    documents: np.ndarray,
    hashes: np.ndarray,
    avoided_query_ids: np.ndarray,
    avoided_hashes: np.ndarray,
) -> None:
    """Write one integer sort key per match, higher being better. Non-negative floats sort like their bit patterns."""
    for start in range(0, len(documents), _TRANSPOSE_BATCH_SIZE):
        block = slice(start, start + _TRANSPOSE_BATCH_SIZE)
        keys[:, block] = scores[:, block].view(np.int32) + 1
    in_batch = np.isin(avoided_hashes, hashes)
    for query, text_hash in zip(avoided_query_ids[in_batch], avoided_hashes[in_batch]):
        keys[query, hashes == text_hash] = 0
    keys <<= 32
    keys |= _MAX_UINT32 - documents


def _select_top_k(keys: np.ndarray, k: int) -> np.ndarray:
    return keys if keys.shape[-1] <= k else np.partition(keys, -k)[..., -k:]


def _build_sort_key_batch(top_keys: dict[int, np.ndarray]) -> pa.RecordBatch:
    keys = pa.array(
        [query_keys.tobytes() for query_keys in top_keys.values()], pa.binary()
    )
    return pa.record_batch(
        {"query": pa.array(list(top_keys), pa.int32()), "keys": keys}
    )


def _build_ranking_batch(top_keys: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Return each query's document IDs, best match first, and whether the last one is an avoided text."""
    ranked = [np.sort(keys)[::-1] for keys in top_keys.values()]
    return pa.record_batch(
        {
            "query": pa.array(list(top_keys), pa.int32()),
            "documents": pa.array(
                [(~keys & _MAX_UINT32).astype(np.uint32).tobytes() for keys in ranked],
                pa.binary(),
            ),
            "ends_avoided": pa.array(
                [bool(keys[-1] <= _MAX_UINT32) for keys in ranked], pa.bool_()
            ),
        }
    )


def _unpack_query_arrays(rows: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    return zip(
        rows[0].to_pylist(),
        (np.frombuffer(packed, np.int64) for packed in rows[1].to_pylist()),
    )
