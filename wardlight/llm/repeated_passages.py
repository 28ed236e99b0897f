"""Exact substring deduplication of a corpus using a distributed suffix array.

A window is the first `min_bytes` of a suffix. It is a duplicate if it equals an adjacent window in the suffix
array. The full array is never built on a single node:

1. Each window has an anchor (minimizer): its minimum-hash substring of a third of its length. Equal windows have
   equal anchors at equal offsets, so anchors partition the array into buckets that can be sorted independently.
2. Adjacent windows usually share an anchor and are shuffled together as one piece of text. Anchors are counted
   first, so pieces are only extracted from their documents if their anchor occurs more than once.
3. Identical pieces are aggregated into one row with a count. Buckets that are still skewed are split by context.
4. Tasks run a deep-shallow suffix sort on their buckets, and duplicates are joined back to the documents as spans.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm import corpus
from wardlight.llm.batches import (
    split_batches,
    map_texts,
    offsets,
    concat_ranges,
    run_starts,
    rebatch_by_key,
    with_utf8,
)
from wardlight.llm.lexical import GOLDEN_RATIO_64
from wardlight.llm.suffix_sort import compute_suffix_ranks
from wardlight.operators.joins import join_lookup
from wardlight.scratch import materialize, release, store

_WINDOW_HASH_BATCH_SIZE = 1 << 15
_PIECE_BATCH_SIZE = 2000

# Bin size for the range join: a piece is only compared with spans in its own segment, regardless of text length.
_SEGMENT_BYTES = 1 << 14


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_pieces: int = 256,
    passage_words: int | None = None,
) -> DataFrame:
    """Return doc_id, n_bytes, the maximal `spans` (start, end) of repeated bytes, and `kept_bytes` for each row.

    Texts are read as UTF-8, with null treated as empty. A byte is repeated if it is in a substring of `min_bytes`
    that also starts at another position in any document. Every occurrence counts, including the first, so
    duplicate rows keep no bytes, while texts shorter than `min_bytes` keep all of them. Long texts are never
    truncated. `bucket_pieces` is the size threshold for splitting a bucket and does not affect the result.

    Many words can fit in fewer than `min_bytes`. If `passage_words` is set, a second search uses the minimum
    byte length of that many words. A final column, `passages`, then contains the maximal repeated spans with
    at least `passage_words` words or `min_bytes` bytes. These cover all `spans`.
    """
    spans = _find_repeated_spans(docs, min_bytes, bucket_pieces)
    annotated = with_utf8(docs, corpus.text_key()).join(spans, "doc", "left")
    extra_columns = []
    if passage_words is not None:
        short_spans = _find_repeated_spans(
            docs, min(2 * passage_words - 1, min_bytes), bucket_pieces, known=spans
        )
        annotated = annotated.join(
            short_spans.withColumnRenamed("spans", "shorter"), "doc", "left"
        )
        annotated = annotated.withColumn("repeats", _union_spans("spans", "shorter"))
        extra_columns = [
            _filter_spans(
                "utf8", "repeats", _make_passage_predicate(passage_words, min_bytes)
            ).alias("passages")
        ]
    return annotated.select(
        "doc.doc_id",
        F.length("utf8").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(_remove_spans(F.col("utf8"), as_text=False), "utf8").alias(
            "kept_bytes"
        ),
        *extra_columns,
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    min_words: int = 0,
    bucket_pieces: int = 256,
    long_bytes: int = 400,
) -> DataFrame:
    """Return all rows and columns of `docs`, with the spans from `find_repeats` removed from the texts.

    Characters that partially overlap a span are also removed, so the text stays valid UTF-8. It may end up
    empty. Rows without repeats, including those with null text, are unchanged.

    A span with fewer than `min_words` words is treated as a common phrase and kept, unless it is at least
    `long_bytes` long, which can happen in languages written without spaces.
    """
    packed = docs.select(corpus.text_key(), corpus.document_struct())
    annotated = packed.join(
        _find_repeated_spans(docs, min_bytes, bucket_pieces), "doc", "left"
    )
    is_passage = _make_passage_predicate(min_words, long_bytes)
    return corpus.unpack_with_text(
        annotated,
        _remove_spans(F.col("document.text").cast("binary"), True, is_passage),
    )


def _make_passage_predicate(min_words: int, long_bytes: int) -> Callable[[bytes], bool]:
    return lambda span: len(span) >= long_bytes or len(span.split()) >= min_words


def _find_repeated_spans(
    docs: DataFrame, width: int, bucket_pieces: int, known: DataFrame | None = None
) -> DataFrame:
    """Return (doc, spans) for documents with repeats. Repeats already covered by `known` spans may be omitted."""
    if width < 1:
        raise ValueError("A passage must be at least one byte long.")
    candidates = _pieces_with_shared_anchors(docs, width, known)
    pieces = _split_skewed_buckets(candidates, width, bucket_pieces)
    pieces = pieces.withColumn("piece", F.xxhash64("lead", "bytes"))

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in rebatch_by_key(batches, "bucket", _PIECE_BATCH_SIZE):
            yield _find_duplicate_windows(buckets, width)

    duplicates = store(
        pieces.groupBy("bucket", "piece", "lead", "bytes")
        .agg(_count_occurrences().alias("occurrences"))
        .repartition("bucket")
        .sortWithinPartitions("bucket", "piece")
        .mapInArrow(sort_buckets, "bucket long, piece long, first long, last long")
    )
    span = F.struct(
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last") + F.col("recurs") + width).alias("end"),
    )
    spans = materialize(
        join_lookup(pieces, duplicates, ["bucket", "piece"])
        .groupBy("doc")
        .agg(F.collect_set(span).alias("spans"))
        .select("doc", _union_spans("spans").alias("spans"))
    )
    release(candidates, duplicates)
    return spans


def _pieces_with_shared_anchors(
    docs: DataFrame, width: int, known: DataFrame | None = None
) -> DataFrame:
    """Return (doc, start, lead, bucket, recurs, bytes) for pieces whose anchor occurs more than once.

    `lead` is the anchor's offset in the piece. In periodic text, consecutive copies of a piece are collapsed
    into the first one, and `recurs` is the number of windows in the omitted copies.
    """
    fields = ["start", "windows", "lead", "bucket", "recurs"]
    schema = ", ".join(f"{field} array<long>" for field in fields)
    metadata = materialize(
        map_texts(
            docs,
            [corpus.text_key()],
            lambda texts: zip(*map(_AnchorFinder(width).pieces, texts)),
            schema,
        ).select("doc", F.inline(F.arrays_zip(*fields)))
    )
    shared_buckets = store(
        metadata.groupBy("bucket")
        .agg(_count_occurrences().alias("n"))
        .filter(F.col("n") > 1)
        .select("bucket")
    )
    if known is not None:
        unfiltered = metadata
        metadata = materialize(
            join_lookup(metadata, shared_buckets, ["bucket"], "left_semi")
        )
        release(unfiltered, shared_buckets)
        shared_buckets = store(_find_uncovered_buckets(metadata, known, width))
    candidates_by_doc = materialize(
        join_lookup(metadata, shared_buckets, ["bucket"], "left_semi")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set(F.struct(*fields))).alias("pieces"))
    )
    release(metadata, shared_buckets)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield from _extract_pieces(chunk, width)

    doc_type = candidates_by_doc.schema["doc"].dataType.simpleString()
    schema = (
        f"doc {doc_type}, start long, lead long, bucket long, recurs long, bytes binary"
    )
    pieces = materialize(
        with_utf8(docs, corpus.text_key())
        .join(candidates_by_doc, "doc")
        .mapInArrow(extract_candidates, schema)
    )
    release(candidates_by_doc)
    return pieces


def _find_uncovered_buckets(
    metadata: DataFrame, known: DataFrame, width: int
) -> DataFrame:
    """Return buckets with a piece not fully covered by a `known` span. Other buckets cannot yield new repeats."""
    start, span = F.col("start"), F.col("span")
    segments = F.sequence(
        F.floor(span["start"] / _SEGMENT_BYTES), F.floor(span["end"] / _SEGMENT_BYTES)
    )
    spans = known.select(F.col("doc").alias("holder"), F.explode("spans").alias("span"))
    join_conditions = [
        F.col("doc") == F.col("holder"),
        F.floor(start / _SEGMENT_BYTES) == F.col("stretch"),
        span["start"] <= start,
        start + F.col("windows") + F.col("recurs") + width - 1 <= span["end"],
    ]
    uncovered = metadata.join(
        spans.withColumn("stretch", F.explode(segments)).hint("merge"),
        join_conditions,
        "left_anti",
    )
    return uncovered.select("bucket").distinct()


def _extract_pieces(docs: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Slice pieces from their texts in Python, since Spark's substring would copy the full text for each piece."""
    texts = docs["utf8"].to_pylist()
    doc_indices = pc.list_parent_indices(docs["pieces"])
    metadata = docs["pieces"].flatten()
    for offset in range(0, len(metadata), _PIECE_BATCH_SIZE):
        batch_doc_indices, batch_metadata = doc_indices.slice(
            offset, _PIECE_BATCH_SIZE
        ), metadata.slice(offset, _PIECE_BATCH_SIZE)
        starts = batch_metadata.field("start").to_numpy()
        byte_ranges = zip(
            batch_doc_indices.to_numpy(),
            starts,
            starts + batch_metadata.field("windows").to_numpy() + width - 1,
        )
        yield pa.record_batch(
            {"doc": docs["doc"].take(batch_doc_indices)}
            | {
                name: batch_metadata.field(name)
                for name in ("start", "lead", "bucket", "recurs")
            }
            | {
                "bytes": [
                    texts[doc_idx][start:end] for doc_idx, start, end in byte_ranges
                ]
            }
        )


def _count_occurrences() -> Column:
    return F.sum(F.when(F.col("recurs") > 0, 2).otherwise(1))


def _split_skewed_buckets(
    pieces: DataFrame, width: int, bucket_pieces: int
) -> DataFrame:
    """Split buckets that are skewed because many documents contain the same passage in different contexts.

    Each pass only processes buckets that are still skewed, at the two ends of the passage. After the third
    pass a bucket is a single window, whose occurrences aggregate into one row. Identical pieces are matched
    in full in a separate bucket, so only one copy is split for comparison with other pieces.
    """
    finalized, fan_out = [], round(width ** (1 / 3))
    for stride in (fan_out**2, fan_out, 1):
        distinct_count = F.count_distinct(F.xxhash64("lead", "bytes")).alias("n")
        skewed_buckets = store(
            pieces.groupBy("bucket")
            .agg(distinct_count)
            .filter(F.col("n") > bucket_pieces)
            .select("bucket")
        )
        if not skewed_buckets.rows:
            break
        finalized.append(join_lookup(pieces, skewed_buckets, ["bucket"], "left_anti"))
        skewed_pieces = join_lookup(pieces, skewed_buckets, ["bucket"], "left_semi")
        finalized.append(
            skewed_pieces.withColumn(
                "bucket", F.xxhash64(F.lit("whole"), "bucket", "lead", "bytes")
            )
        )
        pieces = materialize(
            _split_by_context(
                skewed_pieces.dropDuplicates(["bucket", "lead", "bytes"]), width, stride
            )
        )
    return reduce(DataFrame.unionByName, finalized, pieces)


def _split_by_context(pieces: DataFrame, width: int, stride: int) -> DataFrame:
    """Rebucket windows by anchor offset, in bands of `stride`, and by the bytes shared by a band's windows."""
    anchor_offset = F.col("lead")
    last_window = F.length("bytes") - width
    bands = F.sequence(
        F.floor((anchor_offset - last_window) / stride), F.floor(anchor_offset / stride)
    )
    band_end = anchor_offset - F.col("band") * stride
    first = F.greatest(band_end - stride + 1, F.lit(0))
    last = F.least(band_end, last_window)
    return pieces.withColumn("band", F.explode(bands)).select(
        "doc",
        (F.col("start") + first).alias("start"),
        (anchor_offset - first).alias("lead"),
        F.xxhash64(
            "bucket", "band", F.substring("bytes", band_end + 1, width - stride + 1)
        ).alias("bucket"),
        "recurs",
        F.substring("bytes", first + 1, last - first + width).alias("bytes"),
    )


def _find_duplicate_windows(pieces: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Sort the suffixes of complete buckets and return the runs of duplicate windows in each piece."""
    texts = pieces["bytes"].to_pylist()
    bounds = offsets([len(text) for text in texts])
    window_counts = np.diff(bounds) - width + 1
    piece_idx = np.repeat(np.arange(len(texts)), window_counts)
    starts = concat_ranges(bounds[:-1], window_counts)
    window_idx = starts - bounds[piece_idx]

    _, bucket_idx = np.unique(pieces["bucket"].to_numpy(), return_inverse=True)
    group_keys = (bucket_idx * width + pieces["lead"].to_numpy())[
        piece_idx
    ] - window_idx
    ranks = compute_suffix_ranks(b"".join(texts), starts, group_keys, width)
    is_duplicate = (
        np.bincount(ranks, pieces["occurrences"].to_numpy()[piece_idx])[ranks] > 1
    )

    first_idx = run_starts(2 * piece_idx + is_duplicate)
    last_idx = np.append(first_idx[1:], len(is_duplicate)) - 1
    first_idx, last_idx = (
        first_idx[is_duplicate[first_idx]],
        last_idx[is_duplicate[first_idx]],
    )
    runs = pieces.select(["bucket", "piece"]).take(piece_idx[first_idx])
    return runs.append_column("first", pa.array(window_idx[first_idx])).append_column(
        "last", pa.array(window_idx[last_idx])
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    opening = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i - 1)["end"] < span["start"], F.lit(True)
        ),
    )
    closing = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i + 1)["start"] > span["end"], F.lit(True)
        ),
    )
    return F.zip_with(
        opening, closing, lambda first, last: first.withField("end", last["end"])
    )


def _union_spans(*span_cols: str) -> Column:
    """Union nullable span arrays into maximal spans. Sorting starts and ends separately preserves coverage."""
    spans = F.flatten(F.array_compact(F.array(*span_cols)))
    return _merge_spans(
        F.arrays_zip(
            *(F.sort_array(spans[field]).alias(field) for field in ("start", "end"))
        )
    )


def _filter_spans(
    utf8_col: str, spans_col: str, predicate: Callable[[bytes], bool]
) -> Column:
    """Keep the spans whose bytes satisfy `predicate`. Only texts that have spans are sent to Python."""

    def filter_row(text: bytes | None, row_spans: list[dict]) -> list[dict]:
        return [
            span for span in row_spans if predicate(text[span["start"] : span["end"]])
        ]

    def filter_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        filtered = [
            filter_row(text.as_py(), row_spans)
            for text, row_spans in zip(texts, span_lists.to_pylist())
        ]
        return pa.array(
            filtered, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    udf = F.arrow_udf(
        filter_batch, "array<struct<start: long, end: long>>"
    ).asNondeterministic()
    return udf(F.when(F.size(spans_col) > 0, F.col(utf8_col)), spans_col)


def _remove_spans(
    utf8: Column, as_text: bool, should_remove: Callable[[bytes], bool] = bool
) -> Column:
    """Remove the `spans` matching `should_remove`. Texts without spans yield null and are not sent to Python."""

    def remove_from_text(text: bytes, spans: list[dict]) -> bytes | str:
        removed = (
            span.values()
            for span in spans
            if should_remove(text[span["start"] : span["end"]])
        )
        bounds = [0, *chain.from_iterable(removed), len(text)]
        gaps = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        return (
            "".join(gap.decode(errors="ignore") for gap in gaps)
            if as_text
            else b"".join(gaps)
        )

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned = (
            spans and remove_from_text(text.as_py(), spans)
            for text, spans in zip(texts, span_lists.to_pylist())
        )
        return pa.array(cleaned, pa.string() if as_text else pa.binary())

    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and rerun it in a second worker.
    udf = F.arrow_udf(
        remove_from_batch, "string" if as_text else "binary"
    ).asNondeterministic()
    return udf(F.when(F.isnotnull("spans"), utf8), "spans")


class _AnchorFinder:
    """Finds the anchor (minimizer) of each window using a polynomial rolling hash and a sliding minimum."""

    def __init__(self, width: int):
        self.width = width
        self.anchor_bytes = max(width // 3, 1)
        max_length = _WINDOW_HASH_BATCH_SIZE + width
        self.powers = np.cumprod(np.full(max_length, GOLDEN_RATIO_64, np.uint64))
        self.inverse_powers = np.cumprod(
            np.full(max_length, pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
        )
        self.positions = np.arange(max_length, dtype=np.uint64)
        self.position_mask = np.uint64((1 << max_length.bit_length()) - 1)

    def pieces(self, text: bytes) -> tuple[np.ndarray, ...]:
        """Return each piece's start, window count, anchor offset, bucket and recurring window count."""
        batch_starts = range(0, len(text) - self.width + 1, _WINDOW_HASH_BATCH_SIZE)
        if not batch_starts:
            return (np.empty(0, np.int64),) * 5
        start, anchor_offset, bucket = map(
            np.concatenate,
            zip(*(self._anchor_changes(text, offset) for offset in batch_starts)),
        )
        end = np.append(start[1:], batch_starts.stop)
        windows = end - start

        is_copy = np.zeros(len(start), bool)
        for i in np.flatnonzero(
            (bucket[1:] == bucket[:-1]) & (windows[1:] == windows[:-1])
        ).tolist():
            piece_start = start[i]
            next_start = end[i]
            size = windows[i] + self.width - 1
            is_copy[i + 1] = (
                text[piece_start : piece_start + size]
                == text[next_start : next_start + size]
            )
        keep_idx = np.flatnonzero(~is_copy)
        return (
            start[keep_idx],
            windows[keep_idx],
            anchor_offset[keep_idx],
            bucket[keep_idx],
            np.add.reduceat(windows, keep_idx) - windows[keep_idx],
        )

    def _anchor_changes(
        self, text: bytes, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(
            b"\0" + text[offset : offset + _WINDOW_HASH_BATCH_SIZE + self.width - 1],
            np.uint8,
        )
        prefix_sums = np.cumsum(data * self.powers[: len(data)])
        hashes = prefix_sums[self.anchor_bytes :] - prefix_sums[: -self.anchor_bytes]
        hashes *= self.inverse_powers[: len(hashes)]

        # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
        minima = (hashes & ~self.position_mask) | self.positions[: len(hashes)]
        covered = 1
        while step := min(covered, self.width - self.anchor_bytes + 1 - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        starts = run_starts(minima)
        anchors = (minima[starts] & self.position_mask).view(np.int64)
        return offset + starts, anchors - starts, hashes[anchors].view(np.int64)
