"""Community detection by modularity: the Louvain method with synchronous moves (Hamann et al., 2018).

In each sweep, nodes move to the neighbouring community with the largest modularity gain. When modularity stops
improving, each community is contracted into one node of a smaller graph and the sweeps restart. Modularity
discounts the edges expected from a node's degree alone, so a high-degree node does not pull all others into
its community, as it does under label propagation.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import join_lookup, salted_join
from wardlight.operators.skew import find_hot_keys
from wardlight.scratch import Stored, materialize, release, store

_EDGES_PER_TASK = 500_000

# Each node skips exactly one sweep in three, so that neighbours do not oscillate between communities.
_SWEEP_SKIP_INTERVAL = 3


def modularity_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return (node, community) labels for the undirected `edges` (node, other node, integer weight).

    A community's ID is an arbitrary node ID. A level ends when two consecutive sweeps raise modularity by
    less than `tolerance`, and the algorithm ends when a whole level does. Modularity is at most 1, so
    both loops terminate without an iteration limit. The result is deterministic.
    """
    if tolerance <= 0:
        raise ValueError(
            "The tolerance must be positive, or the search may never settle."
        )
    edges = edges.toDF("node", "other", "weight")
    graph = _aggregate_edges(edges.union(edges.select("other", "node", "weight")))
    nodes = _init_singleton_communities(graph)
    labels = nodes.frame.select("node", "community")
    modularity = _modularity(graph, nodes)
    while graph.rows:
        hot_keys = find_hot_keys(graph, ["node"])
        best_state = _move_nodes(graph, nodes, hot_keys, tolerance)
        assignments = best_state.frame.select(
            "node", F.col("community").alias("merged")
        )
        labelled_edges = salted_join(graph.frame, assignments, ["node"], hot_keys)
        labelled_edges = salted_join(
            labelled_edges,
            assignments.toDF("other", "other_merged"),
            ["other"],
            hot_keys,
        )
        prev_graph = graph
        graph = _aggregate_edges(
            labelled_edges.select("merged", "other_merged", "weight")
        )
        release(prev_graph)
        nodes = _init_singleton_communities(graph)
        gain = _modularity(graph, nodes) - modularity
        if gain > 0:
            relabelled = join_lookup(
                labels,
                best_state.derive(assignments.toDF("community", "merged")),
                ["community"],
            )
            labels = relabelled.select("node", F.col("merged").alias("community"))
            modularity = modularity + gain
        if gain < tolerance:
            break
    return labels


def _aggregate_edges(edges: DataFrame) -> Stored:
    return store(
        edges.toDF("node", "other", "weight")
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight")),
        total=F.sum("weight"),
        inside=F.sum(
            F.when(F.col("node") == F.col("other"), F.col("weight")).otherwise(0)
        ),
    )


def _init_singleton_communities(graph: Stored) -> Stored:
    degrees = graph.frame.groupBy("node").agg(
        F.sum("weight").cast("double").alias("degree")
    )
    return store(
        degrees.withColumn("community", F.col("node")),
        squares=F.sum(F.col("degree") ** 2),
    )


def _modularity(graph: Stored, nodes: Stored) -> float:
    """Compute the modularity of `graph` with each node in its own community."""
    total_weight = graph.metrics["total"]
    return (
        graph.metrics["inside"] / total_weight
        - nodes.metrics["squares"] / total_weight**2
        if total_weight
        else 0.0
    )


def _move_nodes(
    graph: Stored, nodes: Stored, hot_keys: Stored | None, tolerance: float
) -> Stored:
    """Run sweeps until modularity converges and return the best (node, community) assignment found."""
    num_tasks = graph.rows // _EDGES_PER_TASK + 1
    total_weight = graph.metrics["total"]
    # A zero-weight self-loop makes a node's current community one of its candidates.
    self_loops = nodes.frame.select("node", "node", F.lit(0))
    edges = graph.frame.filter(F.col("node") != F.col("other")).union(self_loops)
    edges = materialize(
        salted_join(edges, nodes.frame.select("node", "degree"), ["node"], hot_keys)
    )

    initial_cols = {
        "inside": F.lit(0).cast("long"),
        "moved": F.lit(False),
        "waiting": F.lit(True),
    }
    best_state = state = nodes.derive(nodes.frame.withColumns(initial_cols))
    best_scores = []
    for sweep in count():
        next_state = _sweep(
            edges.coalesce(num_tasks),
            state.derive(state.frame.coalesce(num_tasks)),
            hot_keys,
            total_weight,
            sweep,
        )
        modularity = (
            next_state.metrics["inside"] / total_weight
            - next_state.metrics["squares"] / total_weight**2
        )
        best_state, discarded_state = (
            (state, best_state)
            if not best_scores or modularity > best_scores[-1]
            else (best_state, state)
        )
        if discarded_state is not best_state:
            release(discarded_state)
        best_scores.append(max([modularity, *best_scores[-1:]]))
        if not next_state.metrics["restless"] or (
            sweep >= _SWEEP_SKIP_INTERVAL
            and best_scores[-1] - best_scores[-3] < tolerance
        ):
            release(edges, next_state)
            return best_state
        state = next_state


def _sweep(
    edges: DataFrame,
    state: Stored,
    hot_keys: Stored | None,
    total_weight: int,
    sweep: int,
) -> Stored:
    """Run one round of local moves for the active nodes: those still pending or with a neighbour that moved.

    The modularity metrics describe the assignment before these moves. Each node caches its intra-community
    weight in `inside`, which only moves in its neighbourhood can change.
    """
    node, degree, candidate, volume, is_current = map(
        F.col, ("node", "degree", "option", "volume", "stays")
    )
    gain = (
        F.col("weight")
        - degree * (volume - degree * is_current.cast("int")) / total_weight
    )
    sort_key = F.struct(gain, is_current, candidate)
    # A singleton only joins a larger community (ties broken by ID), or two singletons would swap instead of merging.
    is_singleton = F.bool_or(is_current & (volume == degree))
    is_eligible = (
        is_current | (volume > degree) | ((volume == degree) & (candidate < node))
    )
    best_candidate = F.when(
        is_singleton, F.max(F.when(is_eligible, sort_key))
    ).otherwise(F.max(sort_key))

    if sweep:
        moved_nodes = state.derive(
            state.frame.filter("moved").select(node.alias("other"))
        )
        affected_nodes = join_lookup(edges, moved_nodes, ["other"], "left_semi").select(
            "node"
        )
        active_nodes = affected_nodes.union(
            state.frame.filter("waiting").select("node")
        ).distinct()
        edges = join_lookup(edges, state.derive(active_nodes), ["node"], "left_semi")
    volumes = state.frame.groupBy("community").agg(F.sum(degree).alias("volume"))
    members = join_lookup(
        state.frame.drop("volume"), state.derive(volumes), ["community"]
    )
    candidates = members.select("node", "community", "volume").toDF(
        "other", "option", "volume"
    )
    proposed_moves = (
        salted_join(edges, candidates, ["other"], hot_keys)
        .groupBy("node", "degree", "option", "volume")
        .agg(
            F.sum("weight").alias("weight"),
            F.bool_or(node == F.col("other")).alias("stays"),
        )
        .groupBy("node")
        .agg(
            best_candidate["option"].alias("wanted"),
            F.max(F.when(is_current, F.col("weight"))).alias("inside_now"),
        )
    )

    cycle, phase = divmod(sweep, _SWEEP_SKIP_INTERVAL)
    is_skipped = (
        F.pmod(F.xxhash64(node, F.lit(cycle)), F.lit(_SWEEP_SKIP_INTERVAL)) == phase
    )
    has_move = F.coalesce("wanted", "community") != F.col("community")
    return store(
        join_lookup(members, state.derive(proposed_moves), ["node"], "left").select(
            "node",
            "degree",
            "volume",
            F.when(has_move & ~is_skipped, F.col("wanted"))
            .otherwise(F.col("community"))
            .alias("community"),
            F.coalesce("inside_now", "inside").alias("inside"),
            (has_move & ~is_skipped).alias("moved"),
            (has_move & is_skipped).alias("waiting"),
        ),
        inside=F.sum("inside"),
        squares=F.sum(degree * volume),
        restless=F.max(F.col("moved") | F.col("waiting")),
    )
