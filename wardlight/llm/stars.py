"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count. Together they reduce each component to a star rooted at its minimum node,
in a number of iterations that is logarithmic in practice. Adjacency lists are never collected: each
neighbourhood's minimum is aggregated and joined back to the edges, with high-degree nodes spread across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import join_lookup
from wardlight.scratch import Stored, release, store

_EDGES_PER_TASK = 500_000


def star_components(edges_df: DataFrame) -> Stored:
    """Return (node, root) for each non-root node of an undirected graph. A component's root is its minimum node."""
    src, dst = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = store(oriented_df.filter(F.col("node") != F.col("root")).distinct())
    unchanged_steps, is_large_star = 0, True
    while edges.rows and unchanged_steps < 2:
        edges = _star_step(edges, is_large_star)
        unchanged_steps = 0 if edges.metrics["moved"] else unchanged_steps + 1
        is_large_star = not is_large_star
    return edges.derive(edges.frame.select("node", "root"))


def _star_step(edges: Stored, is_large_star: bool) -> Stored:
    """Connect each node's larger (large-star) or smaller (small-star) neighbours to its neighbourhood's minimum."""
    num_partitions = edges.rows // _EDGES_PER_TASK + 1
    edges_df = edges.frame.select("node", "root").coalesce(num_partitions)
    join_key = "root" if is_large_star else "node"
    min_neighbours = store(
        edges_df.groupBy("node")
        .agg(F.min("root"))
        .toDF(join_key, "least")
        .coalesce(num_partitions)
    )
    has_smaller_root = F.coalesce(F.col("least") < F.col("root"), F.lit(False))
    node = (
        F.col("node")
        if is_large_star
        else F.when(has_smaller_root, F.col("root")).otherwise(F.col("node"))
    )
    updated_edges = store(
        join_lookup(edges_df, min_neighbours, [join_key], "left")
        .select(
            node.alias("node"),
            F.least("least", "root").alias("root"),
            has_smaller_root.alias("moved"),
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
        .coalesce(num_partitions),
        moved=F.max("moved"),
    )
    release(edges, min_neighbours)
    return updated_edges
