"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven bytes selects chunk boundaries, on average once per block size, and each
chunk contributes one character to a signature. An edit changes only the chunks it touches, so the edit
distance between two signatures measures how similar the texts are. The fingerprint format is
`block size:signature:signature at twice that size`, which allows comparing texts of different lengths.
"""

import string
import zlib
from collections.abc import Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm import corpus
from wardlight.llm.lexical import GOLDEN_RATIO_64, sliding_word64_view

_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_MIN_BLOCK_SIZE = 3
_FEWEST_PIECES = 32
_USUAL_PIECES = 64
_MOST_PIECES = 128
_MAX_RUN_LENGTH = 3
_MIN_COMMON_SUBSTRING = 5
_HASH_BATCH_BYTES = 1 << 16


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return the doc_id and text `fingerprint` of each row, in a single scan with no shuffle."""
    return docs.select(corpus.doc_id(), fingerprint(F.col("text")).alias("fingerprint"))


def fingerprint(text: Column) -> Column:
    """Fingerprint a full text of any length. Equal texts have equal fingerprints; null is treated as empty."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (hash_text(value.as_py() or b"") for value in texts), pa.string()
        )

    return F.arrow_udf(fingerprint_batch, "string")(text.cast("binary"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity from two fingerprints, from 0 to 1. Return null if either is null."""

    def compare_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            (None if None in pair else compare_fingerprints(*pair) for pair in pairs),
            pa.float64(),
        )

    return F.arrow_udf(compare_batch, "double")(left, right)


def hash_text(text: bytes) -> str:
    """Compute a fingerprint, adjusting the block size to reach a useful signature length without truncation."""
    block_size = _MIN_BLOCK_SIZE
    while block_size * _USUAL_PIECES < len(text):
        block_size *= 2
    fine = _signature(text, block_size)
    coarse = _signature(text, 2 * block_size)
    while max(len(fine), len(coarse)) > _MOST_PIECES:
        block_size, fine, coarse = (
            2 * block_size,
            coarse,
            _signature(text, 4 * block_size),
        )
    while block_size > _MIN_BLOCK_SIZE and len(fine) < _FEWEST_PIECES:
        finer = _signature(text, block_size // 2)
        if len(finer) > _MOST_PIECES:
            break
        block_size, fine, coarse = block_size // 2, finer, fine
    return f"{block_size}:{fine}:{coarse}"


def compare_fingerprints(left: str, right: str) -> float:
    """Return 1 for equal fingerprints, otherwise the best score at a shared block size, or 0 if there is none."""
    if left == right:
        return 1.0
    left_sigs = _signatures_by_block_size(left)
    right_sigs = _signatures_by_block_size(right)
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in left_sigs.keys() & right_sigs.keys()
        ),
        default=0.0,
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion distance using a bit-parallel longest common subsequence algorithm."""
    position_masks: dict[str, int] = {}
    for index, character in enumerate(left):
        position_masks[character] = position_masks.get(character, 0) | 1 << index
    unmatched = full_mask = (1 << len(left)) - 1
    for character in right:
        matches = unmatched & position_masks.get(character, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _chunk_boundaries(text: bytes, block_size: int) -> Iterator[int]:
    windows = sliding_word64_view(bytes(7) + text[:-1])
    for start in range(0, len(windows), _HASH_BATCH_BYTES):
        rolling_hashes = ~(windows[start : start + _HASH_BATCH_BYTES] >> 8) * np.uint64(
            GOLDEN_RATIO_64
        )
        yield from (
            np.flatnonzero(rolling_hashes < (1 << 64) // block_size) + (start + 1)
        ).tolist()
    if text:
        yield len(text)


def _signature(text: bytes, block_size: int) -> str:
    """Hash each chunk to one character, capping runs of equal characters since they carry little information."""
    chunk_bounds = pairwise([0, *_chunk_boundaries(text, block_size)])
    characters = (
        _ALPHABET[zlib.crc32(text[start:end]) % len(_ALPHABET)]
        for start, end in chunk_bounds
    )
    return "".join(
        character
        for _, run in groupby(characters)
        for character in islice(run, _MAX_RUN_LENGTH)
    )


def _signatures_by_block_size(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _signature_similarity(left: str, right: str) -> float:
    """Score by edit distance. Require a common substring, since unrelated signatures share characters by chance."""
    min_length = min(_MIN_COMMON_SUBSTRING, max(len(left), len(right)) // 2 + 1)
    if not any(
        left[start : start + min_length] in right
        for start in range(len(left) - min_length + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))
