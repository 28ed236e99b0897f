"""Fuzzy string matching within blocks, without an all-pairs comparison."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.exact import truncating_divide
from wardlight.functions.text import bigrams
from wardlight.operators.joins import join_lookup
from wardlight.operators.skew import find_hot_keys, with_split_counts
from wardlight.scratch import materialize

# A skewed hash bucket is split into tiles of about this many strings, with one task per pair of tiles.
_TILE_TEXTS = 2000

# The LSH band width is 2 for blocks of up to 16 times this many strings, plus 1 for each further factor of 4.
_TEXTS_PER_BAND_VALUE = 250

_BIT_COLUMNS = ("low_bits", "high_bits")


def find_one_edit_edges(
    df: DataFrame, blocking_keys: Sequence[str], text: str
) -> DataFrame:
    """Link the distinct strings in each block that differ by one inserted, deleted or substituted code point.

    Two such strings share a prefix and a suffix with a gap of at most one code point between them, and all
    strings with that prefix and suffix are one edit apart. Each is therefore linked only to the smallest of
    them, `linked_to`, which preserves the connected components without enumerating every pair.

    Either the prefix or the suffix always covers half of the shared code points. Halves are matched first,
    which prunes most strings before every gap position is tried.
    """
    value = F.col(text)
    shared_length = F.col("kept")
    gap = F.col("gap")
    midpoint = truncating_divide(shared_length, 2).cast("int")
    half = F.when(F.col("by_head"), F.left(value, midpoint)).otherwise(
        F.right(value, shared_length - midpoint)
    )
    halves = (
        df.withColumn("kept", F.explode(F.array(F.length(value), F.length(value) - 1)))
        .where(shared_length >= 0)
        .withColumn("by_head", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn("half", F.xxhash64(*blocking_keys, shared_length, "by_head", half))
    )
    has_candidates = (F.count("*") > 1) & F.bool_or(F.length(value) > shared_length)
    shared_halves = (
        halves.groupBy("half")
        .agg(has_candidates.alias("promising"))
        .where("promising")
        .select("half")
    )

    gap_positions = F.when(
        F.col("by_head"), F.sequence(midpoint, shared_length)
    ).otherwise(F.sequence(F.lit(0), midpoint))
    match_keys = ["half", F.left(value, gap), F.right(value, shared_length - gap)]
    # Lead with the hash so the sort compares integers instead of strings.
    match_window = Window.partitionBy(
        F.xxhash64(*match_keys), *match_keys, *blocking_keys
    )
    return (
        join_lookup(halves, shared_halves, ["half"], "left_semi")
        .withColumn("gap", F.explode(gap_positions))
        .select(
            *blocking_keys, text, F.min(value).over(match_window).alias("linked_to")
        )
        .where(value != F.col("linked_to"))
    )


def find_similar_pairs(
    df: DataFrame,
    blocking_key: str,
    text: str,
    threshold: float,
    miss_rate: float = 0.02,
) -> DataFrame:
    """Find pairs among the distinct strings in each block with bigram Jaccard similarity >= `threshold`.

    Strings must have at least two code points. Returns (blocking key, text_a, text_b, similarity). Candidates
    come from MinHash LSH and are verified exactly, so there are no false positives. A pair exactly at the
    threshold is missed with probability `miss_rate`, a more similar one far less often. Band width grows with
    the logarithm of the block size, which keeps collisions rare in large blocks without slowing down small ones.
    """
    signatures_df = materialize(
        _with_signatures(df, blocking_key, text, threshold, miss_rate)
    )
    tiled_df = _assign_tile_pairs(signatures_df)

    # Each differing bit implies a bigram that only one string has, so this prefilter adds no false negatives.
    hamming_distance = sum(
        F.bit_count(F.col(f"a.{bit_col}").bitwiseXOR(F.col(f"b.{bit_col}")))
        for bit_col in _BIT_COLUMNS
    )
    passes_prefilter = hamming_distance <= (F.col("a.size") + F.col("b.size")) * (
        (1 - threshold) / (1 + threshold) + 1e-9
    )
    # The self-join shuffles only numeric columns. Strings and blocking keys are joined back and compared
    # for the few remaining candidates.
    candidates = materialize(
        tiled_df.alias("a")
        .join(tiled_df.alias("b").hint("merge"), "meeting")
        .where((F.col("a.id") < F.col("b.id")) & passes_prefilter)
        .select("a.id", F.col("b.id").alias("other_id"))
        .distinct()
    )
    text_lookup = signatures_df.select("id", blocking_key, text)
    bigrams_a = bigrams(F.col(text))
    bigrams_b = bigrams(F.col("other_text"))
    return (
        candidates.join(text_lookup, "id")
        .join(text_lookup.toDF("other_id", "other_block", "other_text"), "other_id")
        .where(F.col(blocking_key) == F.col("other_block"))
        .select(
            blocking_key,
            F.least(text, "other_text").alias("text_a"),
            F.greatest(text, "other_text").alias("text_b"),
            (
                F.size(F.array_intersect(bigrams_a, bigrams_b))
                / F.size(F.array_union(bigrams_a, bigrams_b))
            ).alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )


def _with_signatures(
    df: DataFrame, blocking_key: str, text: str, threshold: float, miss_rate: float
) -> DataFrame:
    width = F.greatest(
        F.ceil(F.log(4.0, F.count("*") / _TEXTS_PER_BAND_VALUE)), F.lit(2)
    ).cast("int")
    with_width_df = join_lookup(
        df, df.groupBy(blocking_key).agg(width.alias("width")), [blocking_key]
    )
    signature = _compute_minhash_signatures(
        F.col(text), F.xxhash64(blocking_key), F.col("width"), threshold, miss_rate
    )
    signatures_df = with_width_df.select(
        blocking_key, text, signature.alias("signature")
    ).select(blocking_key, text, "signature.*")
    return signatures_df.withColumns(
        {"id": F.monotonically_increasing_id(), "size": F.length(text) - 1}
    )


def _assign_tile_pairs(signatures_df: DataFrame) -> DataFrame:
    """Split skewed buckets into tiles and replicate each row once per tile in its bucket.

    The join key `meeting` identifies the bucket and the unordered pair of tiles.
    """
    bucketed_df = signatures_df.withColumn("bucket", F.explode("bands"))
    tile = F.pmod(F.xxhash64("id"), F.col("_splits"))
    other_tile = F.col("other_tile")
    return (
        with_split_counts(
            bucketed_df, ["bucket"], find_hot_keys(bucketed_df, ["bucket"], _TILE_TEXTS)
        )
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("_splits") - 1)))
        .withColumn(
            "meeting",
            F.xxhash64(
                "bucket", F.least(tile, other_tile), F.greatest(tile, other_tile)
            ),
        )
        .select("meeting", "id", *_BIT_COLUMNS, "size")
    )


def _compute_minhash_signatures(
    text: Column, seed: Column, width: Column, threshold: float, miss_rate: float
) -> Column:
    """Compute `bands` (one hash per band of `width` MinHash values) and a 128-bit bigram bitmap for each string.

    Each `seed` selects its own hash functions, which keeps blocks separate and their false negatives independent.
    """

    def compute_batch_signatures(
        texts: list[str], seeds: np.ndarray, band_width: int
    ) -> pa.StructArray:
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), dtype=np.uint32
        ).astype(np.uint64)
        shingle_counts = np.array([len(text) - 1 for text in texts])
        shingles = np.delete(
            code_points[:-1] << np.uint64(32) | code_points[1:],
            np.cumsum(shingle_counts + 1)[:-1] - 1,
        )
        shingles = pd.util.hash_array(shingles ^ np.repeat(seeds, shingle_counts))
        starts = np.cumsum(shingle_counts) - shingle_counts

        match_probability = threshold**band_width
        num_bands = (
            math.ceil(math.log(miss_rate) / math.log1p(-match_probability))
            if match_probability < 1
            else 1
        )
        multipliers = np.random.default_rng(0).integers(
            0, 2**64, (num_bands, band_width), dtype=np.uint64
        ) | np.uint64(1)
        band_hashes = np.zeros((num_bands, len(texts)), dtype=np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            band_hashes[band] += np.minimum.reduceat(shingles * multiplier, starts)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_bands

        bit_masks = np.uint64(1) << (shingles & np.uint64(63))
        word_indices = shingles >> np.uint64(63)
        bitmap_words = [
            np.bitwise_or.reduceat(bit_masks * (word_indices == index), starts).view(
                np.int64
            )
            for index in (0, 1)
        ]
        band_lists = pa.ListArray.from_arrays(
            offsets, band_hashes.T.ravel().view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [band_lists, *bitmap_words], ["bands", *_BIT_COLUMNS]
        )

    @F.arrow_udf("bands array<bigint>, low_bits bigint, high_bits bigint")
    def minhash_udf(texts: pa.Array, seeds: pa.Array, widths: pa.Array) -> pa.Array:
        seeds, widths = seeds.to_numpy().view(np.uint64), widths.to_numpy()
        indices_by_width = {
            int(band_width): np.flatnonzero(widths == band_width)
            for band_width in np.unique(widths)
        }
        batches = [
            compute_batch_signatures(
                texts.take(indices).to_pylist(), seeds[indices], band_width
            )
            for band_width, indices in indices_by_width.items()
        ]
        return pa.concat_arrays(batches).take(
            np.argsort(np.concatenate(list(indices_by_width.values())))
        )

    return minhash_udf(text, seed, width)
