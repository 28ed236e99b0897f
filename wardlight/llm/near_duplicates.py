"""Near-duplicate detection using MinHash LSH banding, candidate verification and connected components.

Documents with identical shingle sets become one node. Nodes whose signatures match in a band share a
bucket, and every similar pair within a bucket ends up connected, without enumerating all pairs:

1. Each node is verified against its bucket's leader (the minimum node ID). This takes linear work and
   resolves most buckets, regardless of size.
2. A bucket that still spans multiple components is resolved exactly. Nodes that share too few shingles with
   other components to match any are pruned, which eliminates candidates that only share boilerplate. The rest
   are compared in bounded-size tiles (pairs of blocks), which emit only edges that merge two components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm import corpus
from wardlight.llm.batches import map_texts, offsets, concat_ranges
from wardlight.llm.minhash import MinHash
from wardlight.llm.stars import star_components
from wardlight.operators.joins import join_lookup
from wardlight.scratch import Stored, materialize, release, store

# Fixed overhead added to each node's shingle count, which bounds the number of short texts in a block.
_NODE_WEIGHT = 500


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = 500_000
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the minimum doc_id in the connected component) and kept for each row.

    Words are split on ASCII whitespace and A-Z are lowercased; texts are never truncated. A text that is
    null or has no words has no shingles and matches nothing. `kept` marks the rows whose doc_id equals the
    component_id, so duplicate rows get the same value. component_id is null only if all its doc_ids are null.
    `block_shingles` bounds the tile size and never affects the result.
    """
    return _compute_duplicate_groups(docs, minhash, block_shingles).select(
        "doc.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = 500_000
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row per near-duplicate group and preserving all columns.

    The row with the minimum doc_id is kept, with ties broken by row hash. Texts with no words are all kept,
    except that exact duplicate rows are kept only once.
    """
    groups = _compute_duplicate_groups(docs, minhash, block_shingles)
    singleton_key = F.when(F.col("component").isNull(), F.col("row_key"))
    representatives = (
        groups.filter("kept")
        .groupBy("component", singleton_key)
        .agg(F.min("row_key").alias("row_key"))
    )
    return corpus.attach_documents(representatives.select("row_key"), docs).select(
        "document.*"
    )


def _compute_duplicate_groups(
    docs: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    def compute_sketch(text: bytes) -> tuple[int, bytes, bytes]:
        shingles = minhash.shingles(text)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            minhash.signature(shingles),
        )

    keys = [corpus.text_key(), corpus.row_key(docs)]
    schema = "n_shingles long, digest binary, signature binary"
    sketches = materialize(
        map_texts(docs, keys, lambda texts: zip(*map(compute_sketch, texts)), schema)
    )
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "signature", "n_shingles")
        .agg(F.min("doc").alias("doc"), F.min("doc.doc_id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _bucket_members(nodes, minhash)
    sets = _shingle_sets(
        docs, nodes.join(members.select("node").distinct(), "node"), minhash
    )

    roots = star_components(_links_to_leaders(members, sets, minhash))
    unresolved = _store_unresolved_buckets(
        _relabel_components(
            members.drop("leader").withColumn("component", F.col("node")), roots
        )
    )
    merged_roots = star_components(
        _find_remaining_edges(unresolved, sets, minhash, block_shingles)
    )

    labelled = nodes.select("digest", "least_id", F.col("node").alias("component"))
    labelled = materialize(
        _relabel_components(_relabel_components(labelled, roots), merged_roots)
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    digest_components = join_lookup(
        labelled.drop("least_id"), component_ids, ["component"]
    )
    component_id = F.coalesce("component_id", "doc.doc_id")
    groups = join_lookup(sketches, digest_components, ["digest"], "left").withColumns(
        {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("doc.doc_id")),
        }
    )
    release(nodes, members, sets, unresolved, labelled)
    return groups


def _bucket_members(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (bucket, node) for multi-node buckets, with the minimum node (`leader`) and set size (`smallest`)."""
    band_bytes = 2 * minhash.band_rows
    band_starts = range(1, 2 * minhash.hashes - band_bytes + 2, band_bytes)
    band_hashes = [
        F.xxhash64(F.lit(start), F.substring("signature", start, band_bytes))
        for start in band_starts
    ]
    node_buckets = nodes.select(
        F.explode(F.array(*band_hashes)).alias("bucket"), "node", "n_shingles"
    )
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        F.min("n_shingles").alias("smallest"),
        F.count("*").alias("n"),
    )
    leaders = store(bucket_stats.filter(F.col("n") > 1).drop("n"))
    members = materialize(
        join_lookup(node_buckets.drop("n_shingles"), leaders, ["bucket"])
    )
    release(leaders)
    return members


def _shingle_sets(docs: DataFrame, nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Materialize (node, signature, n_shingles, shingles) for candidates only, since sets are larger than texts."""
    texts = (
        docs.select(corpus.text_key(), "text")
        .join(nodes, "doc")
        .dropDuplicates(["node"])
    )
    passthrough_cols = ["node", "signature", "n_shingles"]
    return materialize(
        map_texts(
            texts,
            passthrough_cols,
            lambda batch: [list(map(minhash.shingles, batch))],
            "shingles array<long>",
        )
    )


def _links_to_leaders(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the (node, leader) pairs that pass the signature check and then the exact Jaccard check."""

    @F.arrow_udf("boolean")
    def signatures_agree(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            minhash.signatures_agree(
                minhash.unpack(left.to_pylist()), minhash.unpack(right.to_pylist())
            )
        )

    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        values = sets.select("node", column)
        return pairs.join(values.toDF("node", "own"), "node").join(
            values.toDF("leader", "leaders"), "leader"
        )

    pairs = (
        members.filter(F.col("node") != F.col("leader"))
        .select("node", "leader")
        .distinct()
    )
    candidates = (
        join_pair_values(pairs, "signature")
        .filter(signatures_agree("own", "leaders"))
        .select("node", "leader")
    )
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (F.array_intersect("own", "leaders"), "own", "leaders")
    )
    return (
        join_pair_values(candidates, "shingles")
        .filter(minhash.is_similar(*sizes))
        .select("node", "leader")
    )


def _relabel_components(rows: DataFrame, roots: Stored) -> DataFrame:
    """Replace each `component` with its root, if it has one."""
    joined = join_lookup(
        rows, roots.derive(roots.frame.toDF("component", "root")), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("root", "component")).drop("root")


def _filter_multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in more than one component."""
    key_flags = rows.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    return join_lookup(rows, key_flags.filter("mixed").select(key), [key], "left_semi")


def _store_unresolved_buckets(members: DataFrame) -> Stored:
    return store(_filter_multi_component_keys(members, "bucket"))


def _find_remaining_edges(
    unresolved: Stored, sets: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return edges between components that are connected by a similar pair of nodes within a bucket."""
    if not unresolved.rows:
        return unresolved.frame.select("node", "component")
    unresolved_sets = materialize(
        sets.join(unresolved.frame.select("node", "component").distinct(), "node")
    )
    shingles = unresolved_sets.select(
        "node", "component", "n_shingles", F.explode("shingles").alias("shingle")
    )
    overlaps = (
        _filter_multi_component_keys(shingles, "shingle")
        .groupBy("node", "n_shingles")
        .count()
    )
    # Prune by best-case similarity: a match has all the node's cross-component shingles and the bucket's smallest set.
    overlap = F.col("count")
    size = F.col("n_shingles")
    members = materialize(
        unresolved.frame.join(overlaps, "node")
        .filter(minhash.is_similar(overlap, size, F.greatest(overlap, "smallest")))
        .select("bucket", "node", "component", (size + _NODE_WEIGHT).alias("weight"))
    )

    def build_edge_table(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_find_tile_edges(tile, minhash)), np.int64).reshape(-1, 2)
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    return (
        _assign_tiles(members, block_shingles)
        .join(unresolved_sets, "node")
        .groupBy("company", "low", "high")
        .applyInArrow(build_edge_table, "one long, other long")
    )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition buckets into blocks and replicate each node to the tiles (company, low, high) of its block.

    The largest component of a bucket gets dedicated blocks, which are never paired with each other. Buckets
    with identical members share a membership hash (`company`) and are tiled only once.
    """

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / block_shingles)

    total_weight = F.sum("weight")
    max_weight = F.max("weight")
    layouts = (
        members.groupBy("bucket", "component")
        .agg(
            F.sum("weight").alias("weight"),
            F.bit_xor(F.xxhash64("node")).alias("company"),
        )
        .groupBy("bucket")
        .agg(
            F.bit_xor("company").alias("company"),
            F.max_by("component", "weight").alias("core"),
            count_blocks(total_weight - max_weight).alias("outer"),
            F.when(total_weight > block_shingles, count_blocks(max_weight))
            .otherwise(0)
            .alias("inner"),
        )
        .filter(F.col("outer") > 0)
        .dropDuplicates(["company"])
    )
    outer_blocks = F.col("outer")
    core_blocks = F.col("inner")
    node_hash = F.xxhash64("node")
    in_core = (F.col("component") == F.col("core")) & (core_blocks > 0)
    assignments = join_lookup(members, layouts, ["bucket"]).select(
        "company",
        "node",
        F.when(in_core, outer_blocks + F.pmod(node_hash, core_blocks))
        .otherwise(F.pmod(node_hash, outer_blocks))
        .alias("block"),
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1,
            )
        ).alias("partner"),
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return assignments.withColumns(tile_keys).drop("partner")


def _find_tile_edges(tile: pa.Table, minhash: MinHash) -> Iterator[tuple[int, int]]:
    """Compare a tile's low and high blocks and yield component edges, skipping pairs that are already connected."""
    block = tile["block"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    low_nodes, high_nodes = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    component = tile["component"].to_numpy().copy()
    signatures = minhash.unpack(tile["signature"].to_pylist())
    distinct_shingles, shingle_ids = np.unique(
        tile["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True
    )
    bounds = offsets(sizes)
    shingle_mask = np.zeros(len(distinct_shingles), bool)
    for node in low_nodes:
        high_nodes = high_nodes[high_nodes != node]
        candidates = high_nodes[component[high_nodes] != component[node]]
        candidates = candidates[
            minhash.signatures_agree(signatures[candidates], signatures[node])
        ]
        if not len(candidates):
            continue
        node_shingle_ids = shingle_ids[bounds[node] : bounds[node + 1]]
        shingle_mask[node_shingle_ids] = True
        overlaps = np.add.reduceat(
            shingle_mask[
                shingle_ids[concat_ranges(bounds[candidates], sizes[candidates])]
            ],
            offsets(sizes[candidates])[:-1],
        )
        shingle_mask[node_shingle_ids] = False
        matched_components = np.unique(
            component[
                candidates[minhash.is_similar(overlaps, sizes[candidates], sizes[node])]
            ]
        )
        yield from ((component[node], matched) for matched in matched_components)
        component[np.isin(component, matched_components)] = component[node]
