"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2009).

Categories are predicted sequentially, and each classifier receives the probabilities of the preceding
categories alongside the text features. Training uses out-of-fold probabilities, so that later classifiers
learn how reliable the earlier ones are on unseen text.
"""

import re
import warnings
from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm import corpus, lexical
from wardlight.llm.batches import map_texts
from wardlight.llm.training import (
    Parameters,
    SampleLimits,
    optimize_with_adam,
    sample_labelled_documents,
    load_arrays,
    save_arrays,
    sigmoid,
)

# Common abusive words in English, grouped by the category they usually indicate.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("kill", "murder", "shoot", "stab", "strangle"),
}

_FEATURE_BITS = 22
_STEM_BYTES = (4, 6)

# Critical value of the G-test at a significance level of about 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8

# A feature that is only slightly more frequent in toxic texts reflects their language or topic, not abuse.
_MIN_FREQUENCY_RATIO = 4.0

_RIDGE, _STEPS = 0.05, 200


class Features(NamedTuple):
    """A sparse matrix in coordinate (COO) format with `rows` rows."""

    rows: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def narrowed(self, columns: np.ndarray) -> "Features":
        """Select `columns`, which must be sorted, and reindex them from 0."""
        selected = np.flatnonzero(np.isin(self.column, columns, kind="table"))
        return Features(
            self.rows,
            self.row[selected],
            np.searchsorted(columns, self.column[selected]),
            self.value[selected],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.row, self.value * weights[self.column], minlength=self.rows
        )


class CategoryClassifier(NamedTuple):
    """A logistic regression model with weights for its sorted feature `columns` and for the preceding categories."""

    columns: np.ndarray
    weights: np.ndarray
    earlier_weights: np.ndarray
    bias: np.ndarray

    def predict(self, features: Features, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(
            features.narrowed(self.columns).times(self.weights)
            + earlier @ self.earlier_weights
            + self.bias
        )


class Chain(NamedTuple):
    """One classifier per category, in prediction order. The model size is bounded by its training sample."""

    links: dict[str, CategoryClassifier]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Chain":
        by_category = groupby(load_arrays(spark, path), lambda entry: entry[0])
        return cls(
            {
                category: CategoryClassifier(*(array for _, array in arrays))
                for category, arrays in by_category
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(
            spark,
            [
                (category, array)
                for category, classifier in self.links.items()
                for array in classifier
            ],
            path,
        )

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return probabilities with one row per text and one column per category."""
        features = extract_text_features(texts)
        probabilities = np.empty((len(texts), len(self.links)))
        for position, classifier in enumerate(self.links.values()):
            probabilities[:, position] = classifier.predict(
                features, probabilities[:, :position]
            )
        return probabilities


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limits: SampleLimits = SampleLimits(),
    n_folds: int = 4,
) -> Chain:
    """Fit a chain on the binary `categories` columns of `labels`, in that order, using a sample within `limits`.

    A null label excludes the row from training for that category only. If no document is labelled, emit a
    warning and return a chain that always predicts 0.5.
    """
    return _fit_sample(
        sample_labelled_documents(docs, labels, categories, limits), categories, n_folds
    )


def train_from_flag(
    docs: DataFrame,
    labels: DataFrame,
    flag_column: str = "toxic",
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    limits: SampleLimits = SampleLimits(),
    n_folds: int = 4,
) -> Chain:
    """Like `train`, for data annotated with only an overall `flag_column`, which is predicted last in the chain.

    The preceding categories use weak labels: a flagged text belongs to each category whose seed words it
    contains. If it contains none, for example because it is in another language, its category labels are null.
    """
    flag_label = F.col("labels")[0]
    seed_matches = [
        F.col("text").rlike(rf"(?i)\b({'|'.join(map(re.escape, words))})\b")
        for words in seed_words.values()
    ]
    seed_labels = F.when(
        flag_label > 0, F.array(*seed_matches).cast("array<double>")
    ).otherwise(F.lit([0.0] * len(seed_matches)))
    is_known = (flag_label == 0) | (F.array_max("found") > 0)
    weak_labels = F.array_append(
        F.transform("found", lambda label: F.when(is_known, label)), flag_label
    )
    sample = (
        sample_labelled_documents(docs, labels, [flag_column], limits)
        .withColumn("found", seed_labels)
        .withColumn("labels", weak_labels)
    )
    return _fit_sample(sample, [*seed_words, flag_column], n_folds)


def score_documents(docs: DataFrame, chain: Chain) -> DataFrame:
    """Return each row's doc_id and category probabilities, based only on its full text, without a shuffle.

    Null or empty text has no features and receives the chain's baseline probabilities.
    """
    schema = ", ".join(f"`{category}` double" for category in chain.links)
    return map_texts(
        docs, [corpus.doc_id()], lambda texts: chain.predict(texts).T, schema
    )


def extract_text_features(texts: list[bytes]) -> Features:
    """Return hashed term and stem features, weighted by the square root of their relative term frequency."""
    terms = lexical.terms(texts)
    text_indices, hashes = [terms.owner], [terms.hash]
    for stem_length in _STEM_BYTES:
        has_stem = terms.length >= stem_length
        text_indices.append(terms.owner[has_stem])
        hashes.append(lexical.mix64(terms.head[has_stem] << (64 - 8 * stem_length)))
    row, column, counts = lexical.count_distinct(
        np.concatenate(text_indices), np.concatenate(hashes), _FEATURE_BITS
    )
    return Features(
        len(texts), row, column, np.sqrt(counts / np.bincount(terms.owner)[row])
    )


def fit_chain(
    features: Features,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    categories: Sequence[str],
) -> Chain:
    """Fit a chain on one label column (0, 1 or NaN) per category. `fold_ids` assigns each row to a fold."""
    classifiers = {}
    out_of_fold = np.empty(labels.shape)
    for position, category in enumerate(categories):
        targets = labels[:, position]
        earlier = out_of_fold[:, :position]
        classifiers[category] = _fit_link(features, earlier, targets)
        if category != categories[-1]:
            for holdout_mask in (
                fold_ids == fold_id for fold_id in np.unique(fold_ids)
            ):
                classifier = _fit_link(
                    features, earlier, np.where(holdout_mask, np.nan, targets)
                )
                out_of_fold[holdout_mask, position] = classifier.predict(
                    features, earlier
                )[holdout_mask]
    return Chain(classifiers)


def _fit_sample(sample: DataFrame, categories: Sequence[str], n_folds: int) -> Chain:
    def featurize(texts: list[bytes]) -> list[list[np.ndarray]]:
        batch_features = extract_text_features(texts)
        row_splits = np.searchsorted(batch_features.row, np.arange(1, len(texts)))
        return [
            np.split(batch_features.column.astype(np.int32), row_splits),
            np.split(batch_features.value.astype(np.float32), row_splits),
        ]

    # Assign duplicate texts to the same fold to prevent leakage into the out-of-fold predictions.
    passthrough_columns = [
        "draw",
        "labels",
        F.pmod(F.xxhash64("text"), F.lit(n_folds)).alias("fold"),
    ]
    table = (
        map_texts(
            sample,
            passthrough_columns,
            featurize,
            "columns array<int>, values array<float>",
        )
        .toArrow()
        .sort_by("draw")
    )
    if not len(table):
        warnings.warn(
            "No document is labelled, so every probability is 0.5.", stacklevel=3
        )
    row_indices = np.repeat(
        np.arange(len(table), dtype=np.int32),
        pc.list_value_length(table["columns"]).to_numpy(),
    )
    features = Features(
        len(table),
        row_indices,
        *(pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")),
    )
    labels = np.array(table["labels"].to_pylist(), float).reshape(-1, len(categories))
    return fit_chain(features, labels, table["fold"].to_numpy(), categories)


def _fit_link(
    features: Features, earlier: np.ndarray, labels: np.ndarray
) -> CategoryClassifier:
    """Select predictive features and fit an L2-regularized logistic regression on the labelled rows."""
    columns, log_ratios = _select_features(features, labels)
    selected = features.narrowed(columns)
    is_labelled = ~np.isnan(labels)
    weights = {
        "signals": np.zeros(len(columns)),
        "earlier": np.zeros(earlier.shape[1]),
        "bias": np.zeros(1),
    }

    def compute_gradients() -> Parameters:
        logits = (
            selected.times(weights["signals"] * log_ratios)
            + earlier @ weights["earlier"]
            + weights["bias"]
        )
        error = np.where(is_labelled, sigmoid(logits) - labels, 0)
        feature_gradients = np.bincount(
            selected.column,
            selected.value * error[selected.row],
            minlength=len(columns),
        )
        loss_gradients = {
            "signals": feature_gradients * log_ratios,
            "earlier": error @ earlier,
            "bias": error.sum(keepdims=True),
        }
        return {
            name: gradient + _RIDGE * weights[name]
            for name, gradient in loss_gradients.items()
        }

    optimize_with_adam(weights, compute_gradients, _STEPS, rate=0.3)
    return CategoryClassifier(
        columns, weights["signals"] * log_ratios, weights["earlier"], weights["bias"]
    )


def _select_features(
    features: Features, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that pass the G-test and are much more frequent in positives, with their log ratios.

    Only a few words in a large vocabulary indicate toxicity. Scaling by the log frequency ratio (Wang and
    Manning, 2012) concentrates the weight on those words, rather than on the many that only overfit the sample.
    """
    class_masks = [labels == 1, labels == 0]
    doc_frequencies = [
        np.bincount(features.column[mask[features.row]], minlength=1 << _FEATURE_BITS)
        for mask in class_masks
    ]
    columns = np.flatnonzero(doc_frequencies[0] > 1)
    totals = np.array([[mask.sum()] for mask in class_masks])
    feature_counts = np.array([counts[columns] for counts in doc_frequencies])
    observed = np.array([feature_counts, totals - feature_counts])
    expected = observed.sum(axis=1, keepdims=True) * totals / max(totals.sum(), 1)
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    rates = (feature_counts + 0.5) / (totals + 1)
    is_predictive = (g_statistic > _SIGNIFICANCE_THRESHOLD) & (
        rates[0] > _MIN_FREQUENCY_RATIO * rates[1]
    )
    return columns[is_predictive], np.log(rates[0] / rates[1])[is_predictive]
