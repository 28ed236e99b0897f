"""Quality scoring using multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels apply to whole documents, but quality problems are often local, so each document is treated as a bag of
passages. The model encodes each passage independently, learns an attention weight for it, and scores the
attention-weighted mean of the encodings. The passage with the highest attention is the one to inspect.
"""

import string
import warnings
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wardlight.llm import corpus, lexical
from wardlight.llm.batches import map_texts, offsets, concat_ranges
from wardlight.llm.training import (
    Parameters,
    SampleLimits,
    optimize_with_adam,
    sample_labelled_documents,
    load_arrays,
    save_arrays,
    sigmoid,
)

_PASSAGE_BYTES = 512

# Character classes. Two more are implicit: one for all other ASCII bytes (symbols) and one for non-ASCII bytes.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\t\n\r",
    ".,;:'\"()-",
    "!?",
]
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(code) in chars
        ),
        len(_CHAR_CLASSES) + (code > 127),
    )
    for code in range(256)
)
_KIND_COUNT = len(_CHAR_CLASSES) + 2
_TERM_LENGTHS = 12
_TERM_BUCKETS = 32
_NUM_FEATURES = _KIND_COUNT**2 + _TERM_LENGTHS + _TERM_BUCKETS + 3

_HIDDEN, _GATES = 32, 16
_STEPS = 800
_BAGS_PER_STEP = 48
_WEIGHT_DECAY = 2e-4


class _ForwardPass(NamedTuple):
    """Forward pass activations. Fields through `attention` have one row per passage, the rest one per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass
class AttentionModel:
    """Gated attention classifier with a few thousand weights, regardless of training set size."""

    weights: Parameters

    @classmethod
    def untrained(cls, seed: int = 0) -> "AttentionModel":
        """Return a newly initialized model that scores every document 0.5."""
        rng = np.random.default_rng(seed)
        layer_shapes = {
            "encode": (_NUM_FEATURES, _HIDDEN),
            "content": (_HIDDEN, _GATES),
            "gate": (_HIDDEN, _GATES),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in layer_shapes.items()
        }
        vector_sizes = {
            "encode_bias": _HIDDEN,
            "attend": _GATES,
            "score": _HIDDEN,
            "score_bias": 1,
        }
        return cls(
            weights | {name: np.zeros(size) for name, size in vector_sizes.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AttentionModel":
        return cls(dict(load_arrays(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, list(self.weights.items()), path)

    def forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> _ForwardPass:
        weights = self.weights
        bag_starts = offsets(bag_sizes)[:-1]
        encoded = np.tanh(features @ weights["encode"] + weights["encode_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        attn_logits = (content * gate) @ weights["attend"]
        attention = np.exp(
            attn_logits
            - np.repeat(np.maximum.reduceat(attn_logits, bag_starts), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        score = sigmoid(pooled @ weights["score"] + weights["score_bias"])
        return _ForwardPass(encoded, content, gate, attention, pooled, score)

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Parameters:
        """Compute the gradients of the mean log loss over a batch of bags."""
        weights = self.weights
        encoded, content, gate, attention, pooled, score = self.forward(
            features, bag_sizes
        )
        error = (score - labels) / len(labels)
        passage_error = np.repeat(error, bag_sizes) * attention
        d_attn_logits = passage_error * (
            (encoded - np.repeat(pooled, bag_sizes, axis=0)) @ weights["score"]
        )
        d_gated = np.outer(d_attn_logits, weights["attend"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(passage_error, weights["score"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return {
            "encode": features.T @ d_preactivation,
            "encode_bias": d_preactivation.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attend": d_attn_logits @ (content * gate),
            "score": error @ pooled,
            "score_bias": error.sum(keepdims=True),
        }


def train(
    docs: DataFrame,
    labels: DataFrame,
    target: str = "quality",
    limits: SampleLimits = SampleLimits(),
    seed: int = 0,
) -> AttentionModel:
    """Fit a model to the binary `target` column of `labels`, using a sample capped by `limits`.

    Features are extracted on the executors. If no document is labelled, warn and return the untrained model.
    """

    def featurize(texts: list[bytes]) -> list[list[bytes]]:
        features, bag_sizes = passage_features(texts)
        return [
            [
                bag.tobytes()
                for bag in np.split(features.astype("<f2"), np.cumsum(bag_sizes)[:-1])
            ]
        ]

    sample = sample_labelled_documents(docs, labels, [target], limits)
    feature_table = (
        map_texts(sample, ["draw", "labels"], featurize, "bag binary")
        .toArrow()
        .sort_by("draw")
    )
    bags = [
        np.frombuffer(bag, "<f2").reshape(-1, _NUM_FEATURES)
        for bag in feature_table["bag"].to_pylist()
    ]
    bag_labels = np.ravel(feature_table["labels"].to_pylist())
    model = AttentionModel.untrained(seed)
    rng = np.random.default_rng(seed)
    if not bags:
        warnings.warn("No document is labelled, so every score is 0.5.", stacklevel=2)
        return model

    def compute_batch_gradients() -> Parameters:
        batch_indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
        features = np.concatenate([bags[i] for i in batch_indices], dtype=np.float64)
        gradients = model.gradients(
            features,
            np.array([len(bags[i]) for i in batch_indices]),
            bag_labels[batch_indices],
        )
        return {
            name: gradient + _WEIGHT_DECAY * model.weights[name]
            for name, gradient in gradients.items()
        }

    optimize_with_adam(model.weights, compute_batch_gradients, _STEPS, rate=0.02)
    return model


def score_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return each row's doc_id, score, n_passages, and the index and weight of its highest-attention passage.

    The score is the probability of label 1 and depends only on the text. Long texts are not truncated, and a
    null or empty text is treated as one empty passage. Requires no shuffle.
    """

    def score_batch(texts: list[bytes]) -> tuple:
        features, bag_sizes = passage_features(texts)
        result = model.forward(features, bag_sizes)
        bag_attention = np.split(result.attention, np.cumsum(bag_sizes)[:-1])
        return (
            result.score,
            bag_sizes,
            [bag.argmax() for bag in bag_attention],
            [bag.max() for bag in bag_attention],
        )

    schema = "score double, n_passages long, top_passage long, top_attention double"
    return map_texts(docs, [corpus.doc_id()], score_batch, schema)


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into equal-length passages. Return a feature row per passage and the passage count per text.

    Features are the square roots of the relative frequencies of character class bigrams, term lengths, hashed
    terms, terms repeated within the passage, and term trigrams repeated within the text. The last feature is
    the square root of the normalized passage length.
    """
    lengths = np.array([len(text) for text in texts])
    bag_sizes = np.maximum(-(-lengths // _PASSAGE_BYTES), 1)
    text_ids = np.repeat(np.arange(len(texts)), bag_sizes)
    positions = concat_ranges(0, bag_sizes)
    bounds = np.append(
        offsets(lengths)[text_ids]
        + positions * lengths[text_ids] // bag_sizes[text_ids],
        lengths.sum(),
    )
    passages = np.arange(len(text_ids))
    sizes = np.diff(bounds)

    def histogram(
        passage_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            passage_ids * num_bins + bin_ids, minlength=len(passages) * num_bins
        ).reshape(-1, num_bins)

    classes = np.frombuffer(
        b"".join([b" ", *texts, b" "]).translate(_BYTE_TO_CLASS), np.uint8
    )
    prev_classes = classes[:-1].copy()
    prev_classes[bounds] = classes[0]
    bigrams = histogram(
        np.repeat(passages, sizes),
        (prev_classes * _KIND_COUNT + classes[1:])[:-1],
        _KIND_COUNT**2,
    )

    terms = lexical.terms(texts)
    term_counts = np.diff(
        np.searchsorted(offsets(lengths)[terms.owner] + terms.start, bounds)
    )
    passage_ids = np.repeat(passages, term_counts)
    term_features = np.column_stack(
        [
            histogram(
                passage_ids, np.minimum(terms.length, _TERM_LENGTHS) - 1, _TERM_LENGTHS
            ),
            histogram(
                passage_ids,
                terms.hash.view(np.int64) & (_TERM_BUCKETS - 1),
                _TERM_BUCKETS,
            ),
            term_counts
            - np.bincount(
                lexical.count_distinct(passage_ids, terms.hash, 32)[0],
                minlength=len(passages),
            ),
            np.bincount(
                passage_ids[_find_repeated_trigrams(terms)], minlength=len(passages)
            ),
        ]
    )
    frequencies = [
        bigrams / np.maximum(sizes, 1)[:, None],
        term_features / np.maximum(term_counts, 1)[:, None],
    ]
    return np.sqrt(np.column_stack([*frequencies, sizes / _PASSAGE_BYTES])), bag_sizes


def _find_repeated_trigrams(terms: lexical.Terms) -> np.ndarray:
    """Return the start indices of term trigrams that occur more than once in the same text."""
    hashes = terms.owner[2:].view(np.uint64)
    for offset in range(3):
        hashes = (
            hashes * np.uint64(lexical.GOLDEN_RATIO_64)
            + terms.hash[offset : offset + len(hashes)]
        )
    starts = np.flatnonzero(terms.owner[:-2] == terms.owner[2:])
    sorted_hashes = np.sort(hashes[starts])
    duplicates = np.append(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]],
        np.iinfo(np.uint64).max,
    )
    return starts[
        duplicates[np.searchsorted(duplicates, hashes[starts])] == hashes[starts]
    ]
