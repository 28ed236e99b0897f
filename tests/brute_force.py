"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np


def groups(labels: dict) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in labels.items():
        members[label].add(node)
    return set(map(frozenset, members.values()))


def components(edges) -> dict:
    members = {}
    for a, b in edges:
        merged = members.get(a, {a}) | members.get(b, {b})
        members.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in members.items()}


def pagerank(nodes: list, edges: dict, damping: float = 0.85) -> dict:
    index = {node: position for position, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edges.items():
        adjacency[index[target], index[source]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(system, np.full(len(nodes), (1 - damping) / len(nodes))),
        )
    )


def ridge_effects(rows: list[tuple], penalty: float) -> tuple[dict, dict]:
    levels = sorted({(factor, row[factor]) for row in rows for factor in (0, 1)})
    index = {level: position for position, level in enumerate(levels)}
    system = penalty * np.eye(len(levels))
    totals = np.zeros(len(levels))
    for first, second, y in rows:
        level_indices = [index[0, first], index[1, second]]
        system[np.ix_(level_indices, level_indices)] += 1
        totals[level_indices] += y
    effects = dict(zip(levels, np.linalg.solve(system, totals)))
    return tuple(
        {
            level: effect
            for (level_factor, level), effect in effects.items()
            if level_factor == factor
        }
        for factor in (0, 1)
    )


def count_patient_transfers(admissions: list[dict]) -> Counter:
    stays = sorted(
        {(row["name"], row["admission_date"], row["hospital"]) for row in admissions}
    )
    return Counter(
        (a[2], b[2]) for a, b in pairwise(stays) if a[0] == b[0] and a[2] != b[2]
    )


def modularity(edges: dict, labels: dict) -> float:
    volumes = Counter()
    for edge, weight in edges.items():
        for node in edge:
            volumes[labels[node]] += weight
    internal_weight = sum(
        2 * weight for (a, b), weight in edges.items() if labels[a] == labels[b]
    )
    return internal_weight / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


def louvain(edges: dict) -> dict:
    """Move nodes one at a time while modularity improves, aggregate the communities, and repeat until convergence."""
    adjacency = defaultdict(Counter)
    for (a, b), weight in edges.items():
        adjacency[a][b] += weight
        adjacency[b][a] += weight
    degrees = {node: edge_weights.total() for node, edge_weights in adjacency.items()}
    labels = {node: node for node in adjacency}
    volumes = dict(degrees)
    total = sum(degrees.values())
    moved = True
    while moved:
        moved = False
        for node in sorted(adjacency):
            volumes[labels[node]] -= degrees[node]
            community_weights = Counter({labels[node]: 1e-9})
            for neighbour in adjacency[node].keys() - {node}:
                community_weights[labels[neighbour]] += adjacency[node][neighbour]
            best = max(
                sorted(community_weights),
                key=lambda label: community_weights[label]
                - degrees[node] * volumes[label] / total,
            )
            moved, labels[node] = moved or best != labels[node], best
            volumes[best] += degrees[node]
    if len(set(labels.values())) == len(labels):
        return labels
    coarse_edges = Counter()
    for (a, b), weight in edges.items():
        coarse_edges[labels[a], labels[b]] += weight
    coarse_labels = louvain(coarse_edges)
    return {node: coarse_labels[label] for node, label in labels.items()}


def normalize_name(name: str) -> str:
    return re.sub(
        r"\s+", " ", unicodedata.normalize("NFC", name).lower(), flags=re.ASCII
    ).strip(" ")


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def identity_clusters(admissions: list[dict]) -> set[tuple]:
    def get_profile(row: dict) -> tuple:
        return row["name"], row["gender"], row["blood_type"]

    normalized_names = {
        get_profile(row): normalize_name(row["name"]) for row in admissions
    }
    exact_matches = defaultdict(set)
    candidate_blocks = defaultdict(set)
    for row in admissions:
        exact_matches[
            normalized_names[get_profile(row)], row["gender"], row["blood_type"]
        ].add(get_profile(row))
        candidate_blocks[row["hospital"], row["gender"], row["blood_type"]].add(
            get_profile(row)
        )
    edges = [
        (member, min(group)) for group in exact_matches.values() for member in group
    ]
    for block in candidate_blocks.values():
        edges += [
            (a, b)
            for a, b in combinations(block, 2)
            if is_one_edit_apart(normalized_names[a], normalized_names[b])
        ]
    return {
        (*member, min(cluster)[0], len(cluster))
        for cluster in groups(components(edges))
        for member in cluster
    }


def similar_names(admissions: list[dict], threshold: float = 0.7) -> dict:
    bigrams_by_hospital = defaultdict(dict)
    for row in admissions:
        if len(name := normalize_name(row["name"])) > 1:
            bigrams_by_hospital[row["hospital"]][name] = set(pairwise(name))
    return {
        (hospital, a, b): similarity
        for hospital, bigrams in bigrams_by_hospital.items()
        for a, b in combinations(sorted(bigrams), 2)
        if (similarity := len(bigrams[a] & bigrams[b]) / len(bigrams[a] | bigrams[b]))
        >= threshold
    }
