"""Connected components by iterative graph contraction.

Each iteration range-partitions and sorts the edges by node, which co-locates a node's edges and splits
high-degree nodes across partitions. Each chunk of edges is then contracted to one root per local component.
A node that appears in several chunks connects their roots, and these edges form the smaller graph for the
next iteration. Roots are chosen by a hash that is reseeded in each iteration, so even a long chain shrinks
by a constant factor each time.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.operators.joins import join_lookup
from wardlight.scratch import materialize, store


def connected_components(edges: DataFrame, chunk_links: int = 500_000) -> DataFrame:
    """Return (node, component) labels for the undirected graph given by `edges` (two string columns).

    The component ID is an arbitrary node in that component. Nodes with only self-loops are excluded.
    Each task holds about `chunk_links` edges in memory at a time.
    """
    edges = materialize(edges.toDF("a", "b").where(F.col("a") != F.col("b")))
    levels = []
    while True:
        contracted = store(
            edges.union(edges.select("b", "a"))
            .distinct()
            .repartitionByRange("a", "b")
            .sortWithinPartitions("a", "b")
            .mapInPandas(
                _make_chunk_contractor(len(levels), chunk_links),
                "node string, root string",
            )
            .withColumn("component", F.min("root").over(Window.partitionBy("node")))
            .distinct(),
            open_links=F.count(F.when(F.col("root") != F.col("component"), 1)),
        )
        levels.append(
            contracted.frame.where(F.col("root") == F.col("component")).drop("root")
        )
        if not contracted.metrics["open_links"]:
            break
        edges = (
            contracted.frame.where(F.col("root") != F.col("component"))
            .select("root", "component")
            .toDF("a", "b")
        )

    labels = levels.pop()
    for level in reversed(levels):
        merged = join_lookup(
            level, labels.toDF("component", "merged_into"), ["component"], "left"
        )
        labels = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _make_chunk_contractor(
    seed: int, chunk_links: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the `mapInPandas` contraction function as a closure, so executors need pandas but not this package."""

    def find_local_roots(edges: pd.DataFrame) -> pd.DataFrame:
        nodes = pd.unique(edges[["a", "b"]].to_numpy().ravel())
        nodes = pd.Index(
            nodes[
                np.argsort(
                    pd.util.hash_array(nodes, hash_key=f"{seed:016d}"), kind="stable"
                )
            ]
        )
        src = nodes.get_indexer(edges["a"])
        dst = nodes.get_indexer(edges["b"])
        root = np.arange(len(nodes))
        while not np.array_equal(root[src], root[dst]):
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        return pd.DataFrame({"node": nodes, "root": nodes[root]})

    def contract_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_links:
                yield find_local_roots(pd.concat(chunk))
                chunk = []
        if chunk:
            yield find_local_roots(pd.concat(chunk))

    return contract_chunks
