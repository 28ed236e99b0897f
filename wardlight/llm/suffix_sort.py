"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for many small buckets within a single task.

Multikey quicksort orders the suffixes by their first few bytes. It needs an extra pass for each word of a
long common prefix, so remaining ties are resolved with blind tries, which read each suffix in full only
once. Every step is vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wardlight.llm.batches import offsets, run_starts
from wardlight.llm.lexical import sliding_word64_view

_COMPARISON_CHUNK_SIZE = 1024


def compute_suffix_ranks(
    data: bytes,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = 24,
) -> np.ndarray:
    """Return the zero-based rank of each suffix, ordered by bucket and then by its first `depth` bytes.

    Sorting by rank gives the suffix array, and equal ranks mean a common prefix of `depth` bytes. Every
    suffix must be at least `depth` bytes long. The quicksort stops after `shallow_depth` bytes.
    """
    shallow_depth = min(shallow_depth, depth - 1) // 8 * 8
    ranks = _multikey_quicksort(data, starts, buckets, shallow_depth)
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied):
        tied = tied[np.argsort(ranks[tied], kind="stable")]
        ranks[tied] += _BlindTries(
            data,
            starts[tied] + shallow_depth,
            run_starts(ranks[tied]),
            depth - shallow_depth,
        ).ranks()
    return ranks


def _multikey_quicksort(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, max_depth: int
) -> np.ndarray:
    """Rank suffixes by three-way partitioning on 8-byte keys; only the equal partition advances to the next key."""
    words = sliding_word64_view(data, ">u8")
    ranks = np.empty(len(starts), np.int64)
    active = np.arange(len(starts))
    group_ids = buckets
    sizes = np.bincount(buckets)
    first_ranks = offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    while len(active):
        ranks[active] = first_ranks[group_ids]
        unsorted = (sizes > 1) & (depths < max_depth)
        remaining = unsorted[group_ids]
        active = active[remaining]
        group_ids = (np.cumsum(unsorted) - 1)[group_ids[remaining]]
        first_ranks = first_ranks[unsorted]
        depths = depths[unsorted]

        keys = words[starts[active] + depths[group_ids]].astype(np.uint64)
        pivots = np.empty(len(depths), np.uint64)
        pivots[group_ids] = keys
        pivots = pivots[group_ids]
        group_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)

        sizes = np.bincount(group_ids, minlength=3 * len(depths))
        n_less, n_equal = sizes[0::3], sizes[1::3]
        first_ranks = np.column_stack(
            [first_ranks, first_ranks + n_less, first_ranks + n_less + n_equal]
        ).ravel()
        depths = np.column_stack([depths, depths + 8, depths]).ravel()
    return ranks


class _BlindTries:
    """One binary blind trie per group of strings. An internal node stores only the bit position it branches on.

    `links` holds two child slots for the internal node that each string may add, followed by the roots. A
    link is either an internal node's index or, for a leaf, the bitwise complement of a string's index.
    """

    def __init__(
        self, data: bytes, starts: np.ndarray, group_starts: np.ndarray, length: int
    ):
        self.data = np.frombuffer(data, np.uint8)
        self.starts = starts
        self.bits = 8 * length
        self.strings = sliding_window_view(self.data, length)
        sizes = np.diff(group_starts, append=len(starts))
        self.roots = 2 * len(starts) + np.repeat(np.arange(len(sizes)), sizes)
        self.links = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~group_starts]
        )
        self.branch_bits = np.zeros(len(starts), np.int64)
        for member_index in range(1, sizes.max()):
            group_starts = group_starts[sizes > member_index]
            sizes = sizes[sizes > member_index]
            self._insert(group_starts + member_index)

    def ranks(self) -> np.ndarray:
        """Return each string's rank within its group by summing left-subtree sizes wherever its path goes right."""
        left_counts = np.zeros(len(self.starts), np.int64)
        right_branches = []
        string_ids = np.arange(len(self.starts))
        nodes = self.links[self.roots]
        while (is_internal := nodes >= 0).any():
            string_ids = string_ids[is_internal]
            nodes = nodes[is_internal]
            is_right = self._bit(string_ids, self.branch_bits[nodes]) == 1
            np.add.at(left_counts, nodes[~is_right], 1)
            right_branches.append((string_ids[is_right], nodes[is_right]))
            nodes = self.links[2 * nodes + is_right]
        ranks = np.zeros(len(self.starts), np.int64)
        for string_ids, nodes in right_branches:
            ranks[string_ids] += left_counts[nodes]
        return ranks

    def _insert(self, string_ids: np.ndarray) -> None:
        """Insert one string into each of several tries. Duplicate strings share a leaf."""
        leaves = ~self.links[
            self._descend(string_ids, np.full(len(string_ids), self.bits))
        ]
        mismatch = self._first_mismatch(string_ids, leaves)
        string_ids = string_ids[mismatch < self.bits]
        mismatch = mismatch[mismatch < self.bits]
        slots = self._descend(string_ids, mismatch)
        side = self._bit(string_ids, mismatch)
        self.branch_bits[string_ids] = mismatch
        self.links[2 * string_ids + side] = ~string_ids
        self.links[2 * string_ids + 1 - side] = self.links[slots]
        self.links[slots] = string_ids

    def _descend(self, string_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Traverse by branch bits only, returning the link slot of a leaf or of a node at or past the stop bit."""
        slots = self.roots[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.branch_bits[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(
                string_ids[active], self.branch_bits[nodes]
            )
        return slots

    def _bit(self, string_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[string_ids] + (positions >> 3)]
            >> (7 - (positions & 7))
        ) & 1

    def _first_mismatch(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first differing bit position for each pair of strings, or their bit length if equal."""
        left, right, byte_offsets = (
            self.starts[left],
            self.starts[right],
            np.empty(len(left), np.int64),
        )
        for chunk_start in range(0, len(left), _COMPARISON_CHUNK_SIZE):
            chunk = slice(chunk_start, chunk_start + _COMPARISON_CHUNK_SIZE)
            byte_offsets[chunk] = (
                self.strings[left[chunk]] != self.strings[right[chunk]]
            ).argmax(axis=1)
        diff_bits = self.data[left + byte_offsets] ^ self.data[right + byte_offsets]
        _, bit_length = np.frexp(diff_bits.astype(np.float32))
        return np.where(diff_bits, 8 * byte_offsets + 8 - bit_length, self.bits)
