"""Sharded BM25 retrieval. Each shard has an inverted index weighted by corpus-wide term statistics."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardlight.llm import lexical
from wardlight.llm.batches import offsets, concat_ranges, run_starts, run_bounds

_K1, _B = 1.2, 0.75

# Terms that match more than this fraction of all query-document pairs are faster to score by matrix multiplication.
_DENSE_FRACTION = 1 / 400
_DENSE_TERMS = 4096
_POSTINGS_PER_PART = 1024
_MATCH_BATCH_SIZE = 1 << 16


@dataclass
class Queries:
    """An inverted index of queries: per term hash in `vocabulary`, the query count (`askers`) and IDs (`owners`)."""

    size: int
    vocabulary: np.ndarray
    askers: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, hashes: list[np.ndarray]) -> "Queries":
        terms = np.concatenate(hashes)
        query_ids = np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
        order = np.argsort(terms)
        starts = run_starts(terms[order])
        query_counts = np.diff(starts, append=len(terms)).astype(np.int32)
        return cls(
            len(hashes),
            terms[order[starts]],
            query_counts,
            np.repeat(query_ids, [len(query) for query in hashes])[order],
        )

    def owners_of(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated IDs of the queries containing each term. `term_ids` index into the vocabulary."""
        return np.frombuffer(
            self._owner_lists.take(term_ids).buffers()[2], self.owners.dtype
        )

    @cached_property
    def most_asked(self) -> tuple[np.ndarray, np.ndarray]:
        """A term-to-row lookup (-1 if absent) and the term-query incidence matrix for the most frequent terms."""
        term_ids = np.argsort(self.askers, kind="stable")[-_DENSE_TERMS:]
        term_rows = np.full(len(self.askers), -1, np.int32)
        incidence = np.zeros((len(term_ids), self.size), np.float32)
        term_rows[term_ids] = np.arange(len(term_ids))
        incidence[
            np.repeat(term_rows[term_ids], self.askers[term_ids]),
            self.owners_of(term_ids),
        ] = 1
        return term_rows, incidence

    @cached_property
    def _owner_lists(self) -> pa.Array:
        """Query IDs per term. Arrow copies each list as contiguous bytes, whereas NumPy needs an index per element."""
        buffers = [
            None,
            pa.py_buffer(offsets(self.askers) * self.owners.itemsize),
            pa.py_buffer(self.owners),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.askers), buffers)


class ShardIndex(NamedTuple):
    """The inverted index of one shard. `documents` and `corpus_terms` are corpus-wide document and term counts.

    Stores term frequencies (`counts`) and corpus-wide document `frequencies`, which are far smaller than the weights.
    """

    size: int
    vocabulary: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    counts: np.ndarray
    frequencies: np.ndarray
    documents: int
    corpus_terms: int

    def only(self, doc_indices: np.ndarray) -> "ShardIndex":
        """Return the index restricted to the documents at `doc_indices`, renumbered from 0."""
        old_to_new = np.full(self.size, -1, np.int32)
        old_to_new[doc_indices] = np.arange(len(doc_indices))
        posting_docs = old_to_new.take(self.holders)
        is_selected = posting_docs >= 0
        lengths = np.add.reduceat(
            is_selected, offsets(self.lengths)[:-1], dtype=np.int32
        )
        posting_ids = np.flatnonzero(is_selected)
        term_ids = np.flatnonzero(lengths)
        postings = (
            self.vocabulary[term_ids],
            lengths[term_ids],
            posting_docs[posting_ids],
            self.counts[posting_ids],
        )
        return ShardIndex(
            len(doc_indices),
            *postings,
            self.frequencies[term_ids],
            self.documents,
            self.corpus_terms
        )

    def keeping(self, doc_indices: np.ndarray) -> "ShardIndex":
        """Return the index with postings only for `doc_indices`, preserving its size and document numbering."""
        subset = self.only(doc_indices)
        return subset._replace(
            size=self.size,
            holders=doc_indices.astype(np.min_scalar_type(self.size)).take(
                subset.holders
            ),
        )

    def weights(self) -> np.ndarray:
        """Return each posting's contribution to the BM25 score of a query containing its term."""
        idf = np.log1p(
            (self.documents - self.frequencies + 0.5) / (self.frequencies + 0.5)
        )
        posting_docs = self.holders.astype(np.intp)
        tf = self.counts.astype(np.float64)
        relative_length = (
            np.bincount(posting_docs, tf) * self.documents / max(self.corpus_terms, 1)
        )
        saturation = (
            tf
            * (_K1 + 1)
            / (tf + (_K1 * (1 - _B + _B * relative_length)).take(posting_docs))
        )
        return (np.repeat(idf, self.lengths) * saturation).astype(np.float32)

    def terms(self) -> list[np.ndarray]:
        """Return the distinct term hashes of each document."""
        hashes_by_doc = np.repeat(self.vocabulary, self.lengths)[
            np.argsort(self.holders, kind="stable")
        ]
        return np.split(
            hashes_by_doc,
            np.cumsum(np.bincount(self.holders, minlength=self.size))[:-1],
        )

    def scores(self, queries: Queries) -> np.ndarray:
        """Return the BM25 score matrix, with one row per query and one column per document."""
        if not len(self.vocabulary) or not len(queries.vocabulary):
            return np.zeros((queries.size, self.size), np.float32)
        query_term_ids = np.searchsorted(queries.vocabulary[:-1], self.vocabulary)
        weights = self.weights()
        query_counts = np.where(
            queries.vocabulary.take(query_term_ids) == self.vocabulary,
            queries.askers.take(query_term_ids),
            0,
        )
        term_rows, incidence = queries.most_asked
        is_dense = (
            query_counts / queries.size * self.lengths > self.size * _DENSE_FRACTION
        ) & (term_rows.take(query_term_ids) >= 0)

        dense_terms = np.flatnonzero(is_dense)
        dense_postings = concat_ranges(
            offsets(self.lengths)[dense_terms], self.lengths[dense_terms]
        )
        dense_weights = np.zeros((len(dense_terms), self.size), np.float32)
        dense_weights[
            np.repeat(np.arange(len(dense_terms)), self.lengths[dense_terms]),
            self.holders[dense_postings],
        ] = weights[dense_postings]
        scores = dense_weights.T @ incidence[term_rows[query_term_ids[dense_terms]]]

        term_ids = np.repeat(
            np.where(is_dense | (query_counts == 0), -1, query_term_ids).astype(
                np.int32
            ),
            self.lengths,
        )
        sparse_postings = np.flatnonzero(term_ids >= 0)
        packed_keys = np.sort(
            self.holders.take(sparse_postings).astype(np.int64) << 32 | sparse_postings
        )
        sparse_postings = packed_keys & 0xFFFFFFFF
        doc_bounds = np.searchsorted(packed_keys, np.arange(self.size + 1) << 32)
        _add_postings(
            scores,
            queries,
            term_ids.take(sparse_postings),
            weights.take(sparse_postings).astype(np.float64),
            doc_bounds,
        )
        return scores.T


def _add_postings(
    scores: np.ndarray,
    queries: Queries,
    term_ids: np.ndarray,
    weights: np.ndarray,
    doc_bounds: np.ndarray,
) -> None:
    """Add each posting's weight to its document's row of `scores`, for every query containing its term.

    Accumulating per document keeps the sums in the CPU cache. Long documents are split to bound the matches per part.
    """
    part_counts = -(-np.diff(doc_bounds) // _POSTINGS_PER_PART)
    part_docs = np.repeat(np.arange(len(part_counts)), part_counts)
    part_bounds = np.append(
        doc_bounds[part_docs]
        + concat_ranges(np.zeros_like(part_counts), part_counts) * _POSTINGS_PER_PART,
        len(term_ids),
    )
    query_counts = queries.askers.take(term_ids)
    match_offsets = offsets(query_counts)[part_bounds]
    for start_part, end_part in run_bounds(match_offsets[:-1] // _MATCH_BATCH_SIZE):
        batch = slice(part_bounds[start_part], part_bounds[end_part])
        query_ids = queries.owners_of(term_ids[batch])
        match_weights = np.repeat(weights[batch], query_counts[batch])
        spans = pairwise(
            (
                match_offsets[start_part : end_part + 1] - match_offsets[start_part]
            ).tolist()
        )
        for doc_index, (start, stop) in zip(
            part_docs[start_part:end_part].tolist(), spans
        ):
            doc_scores = scores[doc_index]
            doc_scores += np.bincount(
                query_ids[start:stop], match_weights[start:stop], queries.size
            ).astype(np.float32)


class TermCounts(NamedTuple):
    """Posting lists for a set of documents.

    Each term hash in `vocabulary` has `lengths` postings: document indices (`holders`) and term frequencies (`counts`).
    """

    size: int
    vocabulary: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "TermCounts":
        tokens = lexical.terms(texts)
        vocabulary, term_ids = np.unique(
            tokens.hash.view(np.int64), return_inverse=True
        )
        term_doc_keys, counts = np.unique(
            term_ids * len(texts) + tokens.owner, return_counts=True
        )
        term_ids, posting_docs = np.divmod(term_doc_keys, len(texts))
        posting_docs, counts = (
            arr.astype(np.min_scalar_type(arr.max(initial=0)))
            for arr in (posting_docs, counts)
        )
        return cls(
            len(texts),
            vocabulary,
            np.bincount(term_ids).astype(np.int32),
            posting_docs,
            counts,
        )

    def weighted(
        self, doc_frequencies: np.ndarray, num_docs: int, num_terms: int
    ) -> ShardIndex:
        """Build a shard index using corpus-wide document frequencies and total document and term counts."""
        return ShardIndex(*self, doc_frequencies.astype(np.uint32), num_docs, num_terms)
