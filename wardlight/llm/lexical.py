"""Vectorized tokenization and term hashing for retrieval and classification.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Its hash covers
its length and its first and last eight bytes, so long terms that differ only in the middle collide.
This is acceptable for statistics and features; operators that need exact results hash whole words instead.
"""

import string
from typing import NamedTuple

import numpy as np

from wardlight.llm.batches import offsets

# 2^64 divided by the golden ratio: an odd multiplier that spreads every input bit over the higher bits.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_TERM_BYTES = bytes(
    code if code > 127 or chr(code) in string.ascii_letters + string.digits else 0
    for code in range(256)
).lower()


class Terms(NamedTuple):
    """Parallel arrays with one entry per term, in text order. `start` is a byte offset in the text at index `owner`."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    head: np.ndarray
    hash: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit integers, so every output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * np.uint64(GOLDEN_RATIO_64)
    values = (values ^ (values >> 29)) * np.uint64(GOLDEN_RATIO_64)
    return values ^ (values >> 32)


def sliding_word64_view(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return a zero-copy view of `data` with one integer per sliding eight-byte window."""
    return np.ndarray((max(len(data) - 7, 0),), dtype, data, strides=(1,))


def terms(texts: list[bytes]) -> Terms:
    data = b"\0".join([b"", *texts, bytes(7)]).translate(_TERM_BYTES)
    is_term_byte = np.frombuffer(data, np.uint8) != 0
    boundaries = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1]) + 1
    start = boundaries[::2]
    length = boundaries[1::2] - boundaries[::2]

    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)[
        np.minimum(length, 8)
    ]
    head = sliding_word64_view(data)[start] & masks
    tail = sliding_word64_view(data)[start + np.maximum(length - 8, 0)] & masks
    hashes = mix64(
        mix64(head) + tail * np.uint64(GOLDEN_RATIO_64) + length.view(np.uint64)
    )

    text_starts = offsets([len(text) + 1 for text in texts]) + 1
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_starts))
    )
    return Terms(text_indices, start - text_starts[text_indices], length, head, hashes)


def count_distinct(
    text_indices: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, leading `bits` of hash) pairs and their counts, as three arrays."""
    pairs, counts = np.unique(
        (text_indices << bits) | (hashes >> (64 - bits)).view(np.int64),
        return_counts=True,
    )
    return pairs >> bits, pairs & ((1 << bits) - 1), counts
