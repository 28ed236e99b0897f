"""Sequence packing that fills each training sequence with the BM25 nearest neighbours of a seed document.

The corpus is stored as size-bounded shards, each with a BM25 index. Each pass queries all shards with a batch
of seeds, then greedily assigns each seed its top-ranked unused neighbours. A seed that exhausts its candidates
is queried again in the next pass, so every selection is the best remaining match in the whole corpus. The cost
is quadratic in corpus size. Texts and scoring stay on the executors; the driver holds one pass's rankings, a
flag per document, and the token count and text hash of a bounded number of unused documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm import corpus
from wardlight.llm.batches import (
    compress_ints,
    decompress_ints,
    with_memory_cleanup,
    offsets,
    run_bounds,
    broadcast_by_value,
    with_utf8,
)
from wardlight.llm.bm25 import TermCounts
from wardlight.llm.retrieval import (
    CorpusIndex,
    Facts,
    Ranking,
    serialize_postings,
    single_row_batches,
)
from wardlight.llm.tokenizing import Encoder
from wardlight.scratch import materialize, release

# Overhead in bytes added to each document's size, which limits the number of short texts in a shard.
_DOCUMENT_WEIGHT = 256

# These limit memory use per pass. Smaller values need more passes but never select a worse neighbour.
_SEEDS_AT_ONCE = 1024
_NEIGHBOURS_AT_ONCE = 1024
_PIECE_BATCH_SIZE = 100_000

# Number of unused documents whose metadata (24 bytes each) is cached across passes. The rest is fetched on demand.
_FACTS_KEPT = 1 << 22

# Prune used documents from the index once only this fraction of its tokens remains, if enough passes are left to benefit.
_SHRINK_THRESHOLD = 2 / 3
_BREAK_EVEN_PASSES = 8

_PIECES_SCHEMA = "doc_id long, occurrence long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class _Piece(NamedTuple):
    occurrence: int
    start: int
    length: int
    sequence_id: int
    offset: int


@dataclass
class _Window:
    sequence_id: int
    seed: int
    room: int
    texts: set[int] = field(default_factory=set)


def pack_pieces(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces packed into sequences of `window` tokens.

    Returns one row per piece: doc_id, `occurrence` (unique per input row), start and length within the document,
    doc_tokens, sequence_id, the offset in that sequence, and the token `ids` as little-endian uint32 values.
    Sequence ids are unique but not contiguous. At most one sequence is partially filled.

    A null or empty text is encoded as just `end_id`. A text longer than a window spans as many windows as it
    needs. Duplicate rows are each packed, and identical texts share a window only if no other document remains.
    Neighbours come from the whole corpus regardless of `shard_bytes`. Score ties go to the lower occurrence.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token.")
    shards = _build_shard_indexes(
        corpus.with_valid_text(docs), encoder, end_id, shard_bytes
    )
    with single_row_batches(docs.sparkSession):
        index = CorpusIndex(shards)
        if not index.documents:
            index.release()
            release(shards)
            return docs.sparkSession.createDataFrame([], _PIECES_SCHEMA)
        plan = _materialize_plan(
            docs.sparkSession, index, _PackingPlanner(index, window).pieces()
        )
    index.release()
    num_partitions = len(index.shard_ids)
    shard_pieces = F.collect_list(F.struct("position", *_Piece._fields)).alias("pieces")
    return (
        shards.select("shard", "doc_id", "doc_tokens", "ids")
        .repartition(num_partitions, "shard")
        .join(
            plan.repartition(num_partitions, "shard")
            .groupBy("shard")
            .agg(shard_pieces)
            .hint("merge"),
            "shard",
        )
        .mapInArrow(with_memory_cleanup(_slice_pieces), _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence: doc_ids, their `lengths` for attention masks, and `ids` padded to `window`.

    Sequences whose length is a power of two are not padded.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    num_tokens = F.col("tokens")
    pad_length = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(window - num_tokens)
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("tokens"))
        .select("sequence_id", "parts.doc_id", "parts.length", F.concat(ids, padding))
        .toDF("sequence_id", "doc_ids", "lengths", "ids")
    )


def _build_shard_indexes(
    docs: DataFrame, encoder: Encoder, end_id: int, shard_bytes: int
) -> DataFrame:
    """Build the table backing a `CorpusIndex`, with each shard's `doc_id` list and concatenated, compressed `ids`."""
    broadcast_encoder = broadcast_by_value(docs.sparkSession, encoder)

    def index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Grouping rows in a separate step would double the Python workers, and each would eventually hold a tokenizer.
        for chunk_id, chunk in enumerate(
            _split_oversized_shards(batches, 2 * shard_bytes)
        ):
            texts = chunk["utf8"].to_pylist()
            encoded = broadcast_encoder.value.encode(texts)
            term_counts = TermCounts.of(texts)
            bounds = encoded.id_bounds[encoded.text_bounds].astype(np.int64)
            yield pa.record_batch(
                {
                    "shard": [(chunk["shard"][0].as_py() << 32) + chunk_id],
                    "doc_id": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["doc_id"].combine_chunks()
                    ),
                    "text_hash": [chunk["text_hash"].to_numpy()],
                    "doc_tokens": [np.diff(bounds) + 1],
                    "ids": [
                        compress_ints(
                            np.insert(encoded.ids, bounds[1:], end_id).astype(
                                "<u4", copy=False
                            )
                        )
                    ],
                    "counts": [serialize_postings(term_counts)],
                    "terms": [int(term_counts.counts.sum())],
                }
            )
        # The worker outlives the task and would otherwise retain its peak memory through later stages.
        pa.default_memory_pool().release_unused()

    array_fields = "doc_id array<long>, text_hash array<long>, doc_tokens array<long>"
    schema = f"shard long, {array_fields}, ids binary, counts binary, terms long"
    shards = materialize(
        _shard_texts(docs, shard_bytes).mapInArrow(index_shards, schema)
    )
    broadcast_encoder.destroy()
    return shards


def _shard_texts(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Hash texts into one sorted partition per `shard`, so that no file holds many of the large index rows."""
    texts = with_utf8(docs, corpus.doc_id()).withColumn("text_hash", F.xxhash64("utf8"))
    num_shards = (
        texts.agg(F.sum(F.length("utf8") + _DOCUMENT_WEIGHT)).first()[0] or 0
    ) // shard_bytes + 1
    return (
        texts.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(num_shards))
        )
        .repartitionById(num_shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "doc_id", "utf8")
    )


def _split_oversized_shards(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield one table per shard, splitting shards over `max_bytes` into chunks that are indexed separately."""
    buffered = []
    current_key = (None, 0)
    running_size = 0
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        sizes = (
            pc.binary_length(batch["utf8"]).to_numpy().astype(np.int64)
            + _DOCUMENT_WEIGHT
        )
        for first, end in run_bounds(shard_ids):
            cum_sizes = (
                running_size if shard_ids[first] == current_key[0] else 0
            ) + np.cumsum(sizes[first:end])
            chunk_ids = (cum_sizes - sizes[first:end]) // max_bytes
            running_size = cum_sizes[-1]
            for start, stop in run_bounds(chunk_ids):
                if buffered and current_key != (shard_ids[first], chunk_ids[start]):
                    yield pa.Table.from_batches(buffered)
                    buffered = []
                current_key = shard_ids[first], chunk_ids[start]
                buffered.append(batch.slice(first + start, stop - start))
    if buffered:
        yield pa.Table.from_batches(buffered)


class _PackingPlanner:
    """Assigns pieces to windows. A document that overflows a window opens the next one and becomes its seed.

    Windows chained this way share the upper 32 bits of their sequence ids. Once the open windows need all
    remaining tokens, no more are opened, and the remainder of a split document is a candidate like any unused one.
    """

    def __init__(self, index: CorpusIndex, window: int):
        self._index, self._window = index, window
        self._unused = np.ones(index.documents, bool)
        self._unclaimed_tokens = index.tokens
        self._chains = 0
        self._open: dict[int, _Window] = {}
        self._rest_starts: dict[int, int] = {}
        self._facts = Facts(*np.empty((3, 0), np.int64))

    def pieces(self) -> Iterator[_Piece]:
        """Yield all pieces in assignment order."""
        indexed_tokens = self._index.tokens
        while self._unused.any():
            if (
                _BREAK_EVEN_PASSES * _SEEDS_AT_ONCE * self._window
                <= self._unclaimed_tokens
                <= _SHRINK_THRESHOLD * indexed_tokens
            ):
                keep_mask = self._unused.copy()
                indexed_tokens = self._unclaimed_tokens
                keep_mask[[window.seed for window in self._open.values()]] = True
                self._index.shrink(keep_mask)
            yield from self._one_pass()

    def _one_pass(self) -> Iterator[_Piece]:
        """Query one batch of seeds and fill their windows. The rankings are freed before the next pass queries."""
        open_windows = list(self._open.values())
        free_slots = min(_SEEDS_AT_ONCE - len(open_windows), self._windows_to_open())
        new_seeds = np.flatnonzero(self._unused)[:free_slots].tolist()
        seeds = [window.seed for window in open_windows] + new_seeds
        seen_hashes = [window.texts for window in open_windows] + [
            set() for _ in new_seeds
        ]
        rankings = self._index.search(
            seeds, seen_hashes, self._unused, _NEIGHBOURS_AT_ONCE
        )

        candidate_mask = np.zeros_like(self._unused)
        for documents in (seeds, *(ranking.documents for ranking in rankings)):
            candidate_mask[documents] = True
        self._update_facts(candidate_mask)

        for window, ranking in zip(open_windows, rankings):
            yield from self._fill(window, ranking)
        for seed, ranking in zip(new_seeds, rankings[len(open_windows) :]):
            if self._unused[seed] and self._windows_to_open():
                first_window = self._open_window(self._chains << 32, seed)
                self._chains += 1
                yield from (seed_pieces := list(self._place(seed, first_window)))
                if last_window := self._open.get(seed_pieces[-1].sequence_id):
                    yield from self._fill(last_window, ranking)

    def _update_facts(self, candidate_mask: np.ndarray) -> None:
        """Refresh the metadata cache. Candidates largely overlap between passes, so only cache misses are fetched."""
        required_mask = candidate_mask & self._unused
        required_mask[np.flatnonzero(self._unused)[:_FACTS_KEPT]] = True
        self._facts = self._facts.only(required_mask)
        required_mask[self._facts.documents] = False
        if required_mask.any():
            self._facts = self._facts.joined(self._index.describe(required_mask))

    def _windows_to_open(self) -> int:
        return max(self._unclaimed_tokens // self._window, 0 if self._open else 1)

    def _open_window(self, sequence_id: int, seed: int) -> _Window:
        self._unclaimed_tokens -= self._window
        self._open[sequence_id] = _Window(sequence_id, seed, self._window)
        return self._open[sequence_id]

    def _fill(self, window: _Window, ranking: Ranking) -> Iterator[_Piece]:
        # Duplicates are a last resort: a copy of the seed would rank first and only teach the model to copy.
        for allow_duplicates in (False, True) if ranking.complete else (False,):
            for document in ranking.documents[self._unused[ranking.documents]].tolist():
                if allow_duplicates or self._facts.of(document)[1] not in window.texts:
                    yield from self._place(document, window)
                    if not window.room:
                        return

    def _place(self, document: int, window: _Window) -> Iterator[_Piece]:
        (num_tokens, text_hash), start = self._facts.of(
            document
        ), self._rest_starts.pop(document, 0)
        while start < num_tokens:
            if not window.room:
                if not self._windows_to_open():
                    self._rest_starts[document] = start
                    return
                window = self._open_window(window.sequence_id + 1, document)
            length = min(window.room, num_tokens - start)
            yield _Piece(
                document, start, length, window.sequence_id, self._window - window.room
            )
            start, window.room = start + length, window.room - length
            window.texts.add(text_hash)
            if not window.room:
                del self._open[window.sequence_id]
        self._unused[document] = False


def _materialize_plan(
    spark: SparkSession, index: CorpusIndex, pieces: Iterator[_Piece]
) -> DataFrame:
    """Materialize the pieces in bounded batches, adding each document's `shard` and `position`."""
    batch_dfs = []
    while len(
        batch := np.fromiter(
            islice(pieces, _PIECE_BATCH_SIZE), (np.int64, len(_Piece._fields))
        )
    ):
        columns = dict(zip(_Piece._fields, batch.T))
        columns["shard"], columns["position"] = index.locate(columns["occurrence"])
        batch_dfs.append(materialize(spark.createDataFrame(pa.table(columns))))
    return reduce(DataFrame.unionByName, batch_dfs)


def _slice_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        pieces = pa.RecordBatch.from_struct_array(row["pieces"].values)
        position, start, length = (
            pieces[name].to_numpy() for name in ("position", "start", "length")
        )
        doc_tokens = row["doc_tokens"].values.to_numpy()
        ids = decompress_ints(row["ids"].as_buffer(), int(doc_tokens.sum()), "<u4")
        id_starts = offsets(doc_tokens)[position] + start
        yield pa.record_batch(
            {
                "doc_id": row["doc_id"].values.take(position),
                "occurrence": pieces["occurrence"],
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[position],
                "sequence_id": pieces["sequence_id"],
                "offset": pieces["offset"],
                "ids": pa.array(
                    [
                        ids[lo:hi].tobytes()
                        for lo, hi in zip(id_starts, id_starts + length)
                    ],
                    pa.binary(),
                ),
            }
        )
