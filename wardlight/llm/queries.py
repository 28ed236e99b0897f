"""Queries that run each operator with its production settings on the `documents` table of a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm import (
    mixing,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    toxicity,
)
from wardlight.llm.corpus import read_documents, read_labels
from wardlight.llm.minhash import MinHash
from wardlight.llm.tokenizing import Encoder
from wardlight.llm.training import is_held_out
from wardlight.scratch import scratch_path

PASSAGE_BYTES = 400
PASSAGE_WORDS = 51
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SHARDS = 24
WINDOW = 2048
END_ID = 1


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 400-byte passages, with a digest of the remainder.

    The last two columns also count duplicated passages that have fewer bytes but more than 50 words.
    """
    docs = read_documents(spark, data_dir)
    repeats = repeated_passages.find_repeats(
        docs, PASSAGE_BYTES, passage_words=PASSAGE_WORDS
    )
    covered_bytes = F.aggregate(
        "passages",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        covered_bytes.alias("n_passage_bytes"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored metrics and its results under the base and standard policies."""
    ledger = quality_rules.write_ledger(
        read_documents(spark, data_dir), scratch_path(spark, "ledger")
    )
    return quality_rules.apply_policy(ledger, quality_rules.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes_policy(quality_rules.BASE_POLICY)).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third of the labels."""
    docs = read_documents(spark, data_dir)
    model = quality_classifier.train(
        docs, read_labels(spark, data_dir).filter(~is_held_out())
    )
    return _with_prediction(quality_classifier.score_documents(docs, model))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's overall and per-category toxicity probabilities. Training excludes the held-out third."""
    docs = read_documents(spark, data_dir)
    model = toxicity.train_from_flag(
        docs, read_labels(spark, data_dir).filter(~is_held_out())
    )
    return _with_prediction(
        toxicity.score_documents(docs, model).withColumnRenamed("toxic", "score")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of equal row count. `size` is text bytes plus the 8-byte id."""
    return sharding.shard_manifest(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.col("n_bytes") + 8).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and a 0.85 similarity threshold."""
    minhash = MinHash(shingle_words=3, similarity=0.85)
    return near_duplicates.near_duplicate_groups(
        read_documents(spark, data_dir), minhash
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return packing.pack_pieces(
        read_documents(spark, data_dir), Encoder(), END_ID, WINDOW
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mixture, with source weights cycling through 1, 2, 3."""
    weighting = mixing.cycling_weights(SOURCE_WEIGHTS)
    return mixing.mixture_plan(
        read_documents(spark, data_dir), weighting, max_epochs=MAX_EPOCHS
    ).drop("row_key")


def _with_prediction(scores: DataFrame) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    extra_cols = [name for name in scores.columns if name not in ("doc_id", "score")]
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
