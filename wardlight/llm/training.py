"""Shared classifier training utilities: bounded sampling, a holdout split, an optimizer and model persistence."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm import corpus
from wardlight.scratch import materialize

Parameters = dict[str, np.ndarray]


class SampleLimits(NamedTuple):
    """Maximum document count and total text bytes for a training sample. Its features must fit on one machine.

    Texts larger than 1/16 of the byte limit are excluded, since a few of them would fill the whole sample.
    """

    documents: int = 12_000
    bytes: int = 40 << 20


def is_held_out() -> Column:
    """Return a predicate matching the third of doc_ids held out from training for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, targets: Sequence[str], limits: SampleLimits
) -> DataFrame:
    """Return a seeded random sample of (draw, text, labels), where `labels` is an array in `targets` order.

    Conflicting labels for an id resolve to the maximum. Rows with a null id or no labels are dropped, as are
    labels with no matching document. Documents are deduplicated.
    """
    sampled_labels = (
        labels.filter(F.coalesce(*targets).isNotNull())
        .groupBy(corpus.doc_id())
        .agg(
            F.array(*(F.max(target).cast("double") for target in targets)).alias(
                "labels"
            )
        )
        .join(docs.select(corpus.doc_id()).distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limits.documents)
    )
    texts = docs.select(
        corpus.doc_id(), corpus.random_sort_key(0), corpus.text().alias("text")
    )
    text_bytes = F.octet_length("text")
    eligible_docs = texts.join(F.broadcast(sampled_labels), "doc_id").filter(
        text_bytes <= limits.bytes // 16
    )
    candidates = materialize(eligible_docs.dropDuplicates(["draw"]))

    sizes = (
        candidates.select("draw", text_bytes)
        .orderBy("draw")
        .limit(limits.documents)
        .collect()
    )
    n_selected = np.searchsorted(
        np.cumsum([size for _, size in sizes]), limits.bytes, side="right"
    )
    within_limits = (
        F.col("draw") <= sizes[n_selected - 1].draw if n_selected else F.lit(False)
    )
    return candidates.filter(within_limits).select("draw", "text", "labels")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def optimize_with_adam(
    parameters: Parameters,
    compute_gradients: Callable[[], Parameters],
    steps: int,
    rate: float,
) -> None:
    """Update `parameters` in place using Adam, with the learning rate decaying linearly towards zero."""
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in parameters.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        for name, gradient in compute_gradients().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            direction = (
                first_moments[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8)
            )
            parameters[name] -= rate * (1 - (step - 1) / steps) * direction


def save_arrays(
    spark: SparkSession, arrays: Sequence[tuple[str, np.ndarray]], path: str
) -> None:
    """Write named arrays as Parquet, preserving their order. `path` must not already exist."""
    rows = [
        (position, name, array.dtype.str, array.shape, array.tobytes())
        for position, (name, array) in enumerate(arrays)
    ]
    schema = "position int, name string, type string, shape array<long>, data binary"
    spark.createDataFrame(rows, schema).repartition(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> list[tuple[str, np.ndarray]]:
    rows = sorted(spark.read.parquet(path).collect())
    return [
        (row.name, np.frombuffer(row.data, row.type).reshape(row.shape)) for row in rows
    ]
