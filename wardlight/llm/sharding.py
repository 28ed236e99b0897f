"""Stratified sharding: split a corpus into shards that each preserve its source distribution.

Rows are shuffled within their source and assigned evenly spaced fractional ranks between 0 and 1. Sorting all
rows by fractional rank interleaves the sources proportionally, so any contiguous range preserves the
distribution, including every shard and every shard prefix. Both sorts are range-partitioned, so no source or
shard is forced through a single task, and neither sort shuffles the texts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.exact import truncating_divide
from wardlight.llm import corpus
from wardlight.operators.joins import join_lookup
from wardlight.operators.ordering import with_row_index
from wardlight.scratch import materialize, release


def shard_manifest(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Return doc_id, source, n_bytes and text_crc32 of the UTF-8 text, shard, slot and row_key for each row.

    Shards are numbered from 0 and their row counts differ by at most one; some are empty if there are fewer
    rows than shards. Slots are consecutive from 0. Null text has 0 bytes and checksum 0. Text length does not
    affect balancing, a null source is treated as a separate source, and each duplicate row gets its own slot.
    The manifest is deterministic for the same seed and rows, regardless of input order or partitioning.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    entries = materialize(
        docs.select(
            corpus.doc_id(),
            F.col("source").cast("string"),
            F.octet_length(corpus.text()).cast("long").alias("n_bytes"),
            F.crc32(corpus.text().cast("binary")).alias("text_crc32"),
            corpus.row_key(docs),
            corpus.random_sort_key(seed),
            F.spark_partition_id().alias("origin"),
        )
    )
    # Use the input partition ID as the final sort key to spread heavily duplicated rows across range partitions.
    shuffled, _ = with_row_index(
        entries,
        [F.col(name) for name in ("source", "draw", "row_key", "origin")],
        "place",
    )
    source_stats = shuffled.groupBy("source").agg(
        F.min("place").alias("first_place"), F.count("*").alias("source_rows")
    )
    # Give each source its own offset; otherwise all very small sources would end up in the same shard.
    source_offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (
        1 << 20
    )
    fractional_rank = (F.col("place") - F.col("first_place") + source_offset) / F.col(
        "source_rows"
    )
    ranked = join_lookup(shuffled, source_stats, ["source"]).withColumn(
        "fraction", fractional_rank
    )
    interleaved, num_rows = with_row_index(
        ranked, [F.col("fraction"), F.col("place")], "position"
    )
    release(entries)

    shard = truncating_divide(F.col("position") * num_shards, max(num_rows, 1))
    slot = F.col("position") - truncating_divide(
        shard * num_rows + num_shards - 1, num_shards
    )
    return interleaved.select(
        "doc_id",
        "source",
        "n_bytes",
        "text_crc32",
        shard.cast("int").alias("shard"),
        slot.alias("slot"),
        "row_key",
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write `shard=N` Parquet partitions to the new directory `path` and return the manifest.

    Each row contains its `slot` and the full `document` as a struct. Large shards are written by multiple
    tasks, and each file contains consecutive slots in order.
    """
    manifest = shard_manifest(docs, num_shards, seed)
    sharded_docs = materialize(
        corpus.attach_documents(manifest, docs).select("shard", "slot", "document")
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
    release(sharded_docs)
    return manifest
