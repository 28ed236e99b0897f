"""Weighted PageRank whose convergence criterion is a proven bound on every node's relative error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import salted_join
from wardlight.operators.skew import find_hot_keys
from wardlight.scratch import release, store

_ITERATIONS_PER_CHECKPOINT = 5
_MAX_CHECKPOINTS = 500


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return (node, rank) for `nodes` (one column) over `edges` (source, target, weight; no self-loops).

    Ranks sum to 1. The rank of a dangling node (no outgoing edges) is distributed uniformly over all nodes.

    At the fixed point, every node's rank exceeds its incoming edge contributions by the same amount.
    The ratio between the largest and the smallest such excess bounds every rank's relative error.
    """
    # A zero-weight self-loop keeps each node in every iteration and carries its previous rank forward.
    self_loops = nodes.toDF("node").select(
        "node", F.col("node").alias("target"), F.lit(0).alias("weight")
    )
    graph = store(edges.toDF("node", "target", "weight").unionByName(self_loops))
    hot_keys = find_hot_keys(graph, ["node"])
    rank = F.col("rank")
    is_self_loop = F.col("node") == F.col("target")
    rank_metrics = {
        "total": F.sum(rank),
        "stranded": F.sum(F.when(F.col("out_weight") == 0, rank).otherwise(0.0)),
    }

    incoming_rank = damping * F.sum(
        F.when(is_self_loop, 0.0).otherwise(
            rank * F.col("weight") / F.col("out_weight")
        )
    )
    out_weight = F.max(F.when(is_self_loop, F.col("out_weight"))).alias("out_weight")
    excess = (F.max(F.when(is_self_loop, rank)) - incoming_rank).alias("excess")

    out_degrees = graph.frame.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    state = store(out_degrees.withColumn("rank", F.lit(1.0)), **rank_metrics)
    if not state.rows:
        return state.frame.select("node", "rank")
    for _ in range(_MAX_CHECKPOINTS):
        teleport_rank = (
            (1 - damping) * state.metrics["total"] + damping * state.metrics["stranded"]
        ) / state.rows
        ranks = state.frame
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            # Without the hint, Spark would broadcast the much larger graph, because its files compress well.
            contributions = salted_join(
                graph.frame, ranks.hint("shuffle_hash"), ["node"], hot_keys
            )
            by_target = contributions.groupBy(F.col("target").alias("node"))
            ranks = by_target.agg(
                out_weight, excess, (incoming_rank + teleport_rank).alias("rank")
            )
        prev_state = state
        state = store(
            ranks, least=F.min("excess"), greatest=F.max("excess"), **rank_metrics
        )
        release(prev_state)
        if state.metrics["greatest"] <= state.metrics["least"] * (1 + tolerance):
            release(graph)
            return state.frame.select(
                "node", (rank / state.metrics["total"]).alias("rank")
            )
    raise RuntimeError(
        f"The ranks did not settle within {_MAX_CHECKPOINTS * _ITERATIONS_PER_CHECKPOINT} steps."
    )
