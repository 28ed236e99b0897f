"""Sample an exact number of words from each source to build a corpus with a target mixture.

Each source is sorted in a seeded random order and consumed until its word budget is reached, repeating for
more epochs if the budget exceeds its size. Document offsets come from prefix sums over range partitions,
so a source of any size is distributed across the cluster.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.exact import truncating_divide
from wardlight.llm import corpus
from wardlight.llm.batches import offsets
from wardlight.llm.corpus import WORD
from wardlight.operators.joins import join_lookup
from wardlight.operators.ordering import long_array, with_row_index
from wardlight.scratch import materialize, release

# Adds a `weight` column to a DataFrame that has one row per `source`, with its `source_size` in words.
Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. None matches the null source, and unlisted sources count as weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return join_lookup(sources, weight_lookup, ["source"], "left")

    return add_weights


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed_sources, _ = with_row_index(
            sources, [F.asc_nulls_last("source")], "turn"
        )
        weight = F.lit([float(weight) for weight in weights])[
            F.col("turn") % len(weights)
        ]
        return indexed_sources.withColumn("weight", weight).drop("turn")

    return add_weights


def mixture_plan(
    docs: DataFrame,
    weighting: Weighting,
    words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return doc_id, size (in words), source_size, target, taken (words sampled), source and row_key for each row.

    The `words` budget, which defaults to the corpus size, is split into per-source targets by weight. Each
    target is capped at `max_epochs` times the source size, and the excess is redistributed; if all sources
    are capped, the mixture is smaller. Sources without a positive weight are not sampled. Each source yields
    exactly its target rounded to a whole word, so at most one of its documents is truncated, however long.

    Texts that are null or have no words have size 0 and are never sampled. Null is treated as its own source,
    and duplicate rows count as separate documents. The plan depends on the seed and rows, not on partitioning.
    """
    doc_sizes = materialize(
        docs.select(
            F.col("source").cast("string"),
            corpus.random_sort_key(seed),
            corpus.row_key(docs),
            F.spark_partition_id().alias("origin"),
            F.regexp_count(corpus.text(), F.lit(WORD)).cast("long").alias("size"),
        )
    )
    # Break ties by input partition ID so that even heavily duplicated rows spread across range partitions.
    doc_offsets = _with_prefix_sum(doc_sizes, ["source", "draw", "row_key", "origin"])
    release(doc_sizes)
    sources = doc_offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("before").alias("source_start")
    )
    targets = _with_targets(
        materialize(weighting(materialize(sources))), words, max_epochs
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    last_epoch_remaining = budget % epoch_size - (
        F.col("before") - F.col("source_start")
    )
    sampled_words = truncating_divide(budget, epoch_size) * F.col("size") + F.least(
        F.greatest(last_epoch_remaining, F.lit(0)), "size"
    )
    return join_lookup(doc_offsets, targets, ["source"]).select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "row_key",
    )


def mix_documents(
    docs: DataFrame,
    weighting: Weighting,
    words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Execute `mixture_plan`, returning the columns of `docs` with one row per sampled copy of a document.

    The copy that exhausts a source's budget is truncated after its last sampled word. Its bytes are
    preserved, including invalid UTF-8.
    """
    plan = mixture_plan(docs, weighting, words, max_epochs, seed).filter(
        F.col("taken") > 0
    )
    size = F.col("size")
    sampled_words = F.col("taken")
    full_docs = corpus.attach_documents(plan.filter(sampled_words >= size), docs)
    full_docs = full_docs.select(
        "document",
        F.explode(F.sequence(F.lit(1), truncating_divide(sampled_words, size))),
    )

    truncations = plan.select(
        "row_key", (sampled_words % F.greatest(size, F.lit(1))).alias("words")
    ).filter(F.col("words") > 0)
    partial_docs = join_lookup(
        docs.select(corpus.row_key(docs), corpus.document_struct()),
        truncations,
        ["row_key"],
    )
    prefix = F.arrow_udf(_truncate_to_words, "binary")(
        F.col("document.text").cast("binary"), "words"
    ).cast("string")
    return full_docs.select("document.*").union(
        corpus.unpack_with_text(partial_docs.dropDuplicates(["row_key"]), prefix)
    )


def _with_prefix_sum(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `size`. Only one total per partition is collected to the driver."""

    def sum_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            prefix_sums = total + offsets(batch["size"].to_numpy())
            total = prefix_sums[-1]
            yield batch.append_column("before", pa.array(prefix_sums[:-1]))

    partitioned = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("slice", F.spark_partition_id())
    )
    local_sums = materialize(
        partitioned.mapInArrow(
            sum_within_partition, partitioned.withColumn("before", F.col("size")).schema
        )
    )
    totals = dict(local_sums.groupBy("slice").sum("size").collect())
    partition_offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return local_sums.withColumn(
        "before", F.col("before") + long_array(partition_offsets)[F.col("slice")]
    ).drop("slice")


def _with_targets(sources: DataFrame, words: int | None, max_epochs: int) -> DataFrame:
    """Add each source's `target`, raising the words per unit weight to cover the shortfall from capped sources.

    Every iteration except the last caps at least one more source, and each scans only the `sources` table.
    """
    weight = F.greatest("weight", F.lit(0.0))
    limit = F.col("source_size") * max_epochs
    if words is None:
        words = sources.agg(F.sum("source_size")).first()[0] or 0
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > limit
        capped_count, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, limit.cast("double"))
            )
        words_per_weight = (words - (capped_words or 0)) / uncapped_weight
        prev_capped_count = capped_count


def _truncate_to_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    def truncate(text: bytes, count: int) -> bytes:
        return text[
            : next(islice(re.finditer(WORD.encode(), text), count - 1, None)).end()
        ]

    return pa.array(map(truncate, texts.to_pylist(), counts.to_pylist()), pa.binary())
