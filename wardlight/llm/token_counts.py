"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document is split into leaves of a few whole pre-tokens, and a segment tree stores the character and token
counts of every subtree. An edit locates its leaves by the character sums, re-encodes only those leaves, and updates
their ancestors. Trees are ordinary columns, so they can be persisted and updated with each later batch of edits.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm import corpus
from wardlight.llm.batches import (
    split_batches,
    offsets,
    concat_ranges,
    broadcast_by_value,
    with_utf8,
)
from wardlight.llm.tokenizing import Encoder, find_safe_boundaries
from wardlight.operators.joins import join_lookup

EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"

_SUM_COLUMNS = ("char_sums", "token_sums")
_TREE_SCHEMA = (
    "doc_id long, text string, n_tokens long, char_sums array<int>, token_sums array<int>, "
    "former_tokens long, reencoded_chars long"
)
_ENCODE_BATCH_SIZE = 4 << 20
_UNITS_PER_LEAF = 24


class SegmentTree:
    """A text and its count sums in heap layout: node n has children 2n and 2n + 1, and leaves fill the second half."""

    def __init__(self, text: str, char_sums: np.ndarray, token_sums: np.ndarray):
        self.text = text
        self.chars = char_sums.copy()
        self.tokens = token_sums.copy()
        self.reencoded_chars = 0

    @property
    def n_tokens(self) -> int:
        return int(self.tokens[1])

    def edit(self, start: int, length: int, replacement: str, encoder: Encoder) -> None:
        """Replace `length` characters at `start` and update the counts.

        The re-encoded region includes the character on each side of the edit. The characters adjacent to the
        region's outer boundaries are therefore unchanged, so both remain valid pre-token boundaries.
        """
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        first_leaf, region_start = self._leaf_at(start - 1)
        last_leaf, last_leaf_start = self._leaf_at(min(end, len(self.text) - 1))
        region_end = (
            last_leaf_start
            + int(self.chars[last_leaf])
            + len(replacement)
            - (end - start)
        )
        self.text = self.text[:start] + replacement + self.text[end:]
        self.reencoded_chars += region_end - region_start

        parts = _split_into_leaves(
            self.text[region_start:region_end], last_leaf - first_leaf + 1
        )
        leaves = [(len(part), encoder.count(part)) for part in parts]
        if len(leaves) > last_leaf - first_leaf + 1:
            self._splice(first_leaf, last_leaf, leaves)
        else:
            for node, (n_chars, n_tokens) in enumerate(leaves, first_leaf):
                self._set_leaf(node, n_chars, n_tokens)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing `position` and its start offset. Negative positions map to the first leaf."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            left_end = start + int(self.chars[2 * node])
            node, start = (
                (2 * node, start) if position < left_end else (2 * node + 1, left_end)
            )
        return node, start

    def _set_leaf(self, node: int, n_chars: int, n_tokens: int) -> None:
        path = node >> np.arange(node.bit_length())
        self.chars[path] += n_chars - self.chars[node]
        self.tokens[path] += n_tokens - self.tokens[node]

    def _splice(
        self, first_leaf: int, last_leaf: int, leaves: list[tuple[int, int]]
    ) -> None:
        """Rebuild the tree to fit a large insertion. Other leaves keep their counts; only the sums are recomputed."""
        nodes = np.column_stack([self.chars, self.tokens])
        spliced = np.concatenate(
            [nodes[len(nodes) // 2 : first_leaf], leaves, nodes[last_leaf + 1 :]]
        )
        self.chars, self.tokens = _build_sum_trees(spliced[spliced[:, 0] > 0].T)


def build_trees(
    docs: DataFrame, encoder: Encoder, edits: Column | None = None
) -> DataFrame:
    """Return each row's doc_id, text, exact n_tokens and segment tree (char_sums, token_sums) without a shuffle.

    Null text is treated as empty and has no tokens. Texts are never truncated, and duplicate rows each get
    their own tree. Any pending `edits` are applied in the same pass, as in `apply_edits`.
    """
    docs = corpus.with_valid_text(docs)
    return _build_and_update_trees(
        with_utf8(
            docs, corpus.doc_id(), F.lit(edits).cast(EDITS_SCHEMA).alias("edits")
        ),
        encoder,
    )


def apply_edits(trees: DataFrame, edits: Column, encoder: Encoder) -> DataFrame:
    """Apply `edits` and return the updated trees, with `former_tokens` (the previous count) and `reencoded_chars`.

    `edits` is an array of (start, length, replacement) in zero-based code points. Edits are applied
    sequentially and clamped to the text bounds. A null array, edit or start is a no-op; a null length is
    treated as 0 and a null replacement as an empty string.
    """
    return _build_and_update_trees(
        with_utf8(
            trees, "doc_id", *_SUM_COLUMNS, edits.cast(EDITS_SCHEMA).alias("edits")
        ),
        encoder,
    )


def apply_edit_log(
    trees: DataFrame, edit_log: DataFrame, encoder: Encoder
) -> DataFrame:
    """Run `apply_edits` on a table of (doc_id, revision, start, length, replacement), in revision order.

    Log rows are deduplicated, ties are broken by the remaining columns, and edits with unknown or null ids
    are ignored. Edits apply to every row with a matching id. A document's edits, like its text, must fit in
    one task. The trees are shuffled only if the log is too large to broadcast.
    """
    entries = F.sort_array(
        F.collect_set(F.struct("revision", "start", "length", "replacement"))
    )
    ordered_edits = F.transform(entries, lambda entry: entry.dropFields("revision"))
    edits = (
        edit_log.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(ordered_edits.alias("edits"))
    )
    trees_with_edits = join_lookup(
        trees.select("doc_id", "text", *_SUM_COLUMNS), edits, ["doc_id"], "left"
    )
    return apply_edits(trees_with_edits, F.col("edits"), encoder)


def _build_and_update_trees(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Build segment trees unless `df` already contains them, then apply each row's edits."""
    broadcast_encoder = broadcast_by_value(df.sparkSession, encoder)
    has_trees = _SUM_COLUMNS[0] in df.columns

    def update_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _ENCODE_BATCH_SIZE):
            texts = batch["utf8"].to_pylist()
            if has_trees:
                tree_arrays = zip(
                    *(
                        batch[name].to_numpy(zero_copy_only=False)
                        for name in _SUM_COLUMNS
                    )
                )
            else:
                tree_arrays = _build_tree_arrays(texts, broadcast_encoder.value)
            yield _apply_batch_edits(
                batch,
                [
                    SegmentTree(text.decode(), *sums)
                    for text, sums in zip(texts, tree_arrays)
                ],
                broadcast_encoder.value,
            )

    return df.mapInArrow(update_trees, _TREE_SCHEMA)


def _build_tree_arrays(texts: list[bytes], encoder: Encoder) -> Iterator[np.ndarray]:
    encoded = encoder.encode(texts)
    leaf_counts = -(-np.diff(encoded.text_bounds) // _UNITS_PER_LEAF)
    first_units = np.repeat(
        encoded.text_bounds[:-1], leaf_counts
    ) + _UNITS_PER_LEAF * concat_ranges(0, leaf_counts)
    unit_bounds = np.append(first_units, encoded.text_bounds[-1])

    byte_bounds = encoded.byte_bounds[unit_bounds]
    continuation_offsets = np.flatnonzero(
        np.frombuffer(b"".join(texts), np.uint8) >> 6 == 0b10
    )
    char_bounds = byte_bounds - np.searchsorted(continuation_offsets, byte_bounds)
    leaves = np.diff([char_bounds, encoded.id_bounds[unit_bounds]])
    return (
        _build_sum_trees(leaves[:, start:end])
        for start, end in pairwise(offsets(leaf_counts))
    )


def _build_sum_trees(leaves: np.ndarray) -> np.ndarray:
    """Build one sum tree per row of leaf values."""
    level_size = 1 << max(leaves.shape[1] - 1, 0).bit_length()
    sums = np.zeros((len(leaves), 2 * level_size), np.int32)
    sums[:, level_size : level_size + leaves.shape[1]] = leaves
    while level_size := level_size // 2:
        sums[:, level_size : 2 * level_size] = (
            sums[:, 2 * level_size : 4 * level_size : 2]
            + sums[:, 2 * level_size + 1 : 4 * level_size : 2]
        )
    return sums


def _split_into_leaves(region: str, n_slots: int) -> list[str]:
    """Split the region's units evenly across `n_slots` leaves, or more if the leaves would be too large."""
    data = region.encode()
    boundaries = [0, *np.flatnonzero(find_safe_boundaries(data)).tolist(), len(data)]
    n_units = len(boundaries) - 1
    n_leaves = (
        n_slots
        if n_units <= 3 * _UNITS_PER_LEAF * n_slots
        else n_units // _UNITS_PER_LEAF
    )
    return [
        data[start:end].decode()
        for start, end in pairwise(
            boundaries[n_units * i // n_leaves] for i in range(n_leaves + 1)
        )
    ]


def _apply_batch_edits(
    batch: pa.RecordBatch, trees: list[SegmentTree], encoder: Encoder
) -> pa.RecordBatch:
    previous_counts = [tree.n_tokens for tree in trees]
    for tree, edits in zip(trees, batch["edits"].to_pylist()):
        for edit in edits or ():
            if edit and edit["start"] is not None:
                tree.edit(
                    edit["start"],
                    edit["length"] or 0,
                    edit["replacement"] or "",
                    encoder,
                )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": [tree.text for tree in trees],
            "n_tokens": [tree.n_tokens for tree in trees],
            "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
            "token_sums": pa.array(
                [tree.tokens for tree in trees], pa.list_(pa.int32())
            ),
            "former_tokens": previous_counts,
            "reencoded_chars": [tree.reencoded_chars for tree in trees],
        }
    )
