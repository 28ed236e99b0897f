"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def find_repeated_spans(
    texts: list[str | None], width: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[offset : offset + width])
        for data in encoded
        for offset in range(len(data) - width + 1)
    )
    all_spans = []
    for data in encoded:
        spans = []
        for offset in range(len(data) - width + 1):
            if window_counts[hash(data[offset : offset + width])] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + width))
        all_spans.append(spans)
    return all_spans


def find_repeated_passages(
    texts: list[str | None], min_words: int, long_bytes: int
) -> list[list[tuple[int, int]]]:
    def is_long_enough(span: bytes) -> bool:
        return (
            len(span) >= long_bytes
            or len(split_words(span.decode("latin-1"))) >= min_words
        )

    repeated_spans = find_repeated_spans(texts, min(2 * min_words - 1, long_bytes))
    return [
        [span for span in spans if is_long_enough(text.encode()[slice(*span)])]
        for text, spans in zip(texts, repeated_spans)
    ]


def segments_outside_spans(
    text: str | None, spans: list[tuple[int, int]]
) -> list[bytes]:
    data = (text or "").encode()
    bounds = [0, *(bound for span in spans for bound in span), None]
    return [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def connected_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    labels = list(range(num_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_near_duplicate_groups(
    texts: list[str | None], width: int, threshold_percent: int
) -> list[int]:
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (left, right)
        for (left, left_shingles), (right, right_shingles) in combinations(
            enumerate(shingle_sets), 2
        )
        if left_shingles
        and 100 * len(left_shingles & right_shingles)
        >= threshold_percent * len(left_shingles | right_shingles)
    ]
    return connected_components(len(texts), edges)


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def source_targets(sizes: dict, weights: dict, total: int, max_epochs: int) -> dict:
    targets = {source: 0 for source in sizes if not weights.get(source)}
    while remaining := [source for source in sizes if source not in targets]:
        budget_per_weight = Fraction(
            total - sum(targets.values()), sum(weights[source] for source in remaining)
        )
        exhausted = [
            source
            for source in remaining
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        if not exhausted:
            return targets | {
                source: budget_per_weight * weights[source] for source in remaining
            }
        targets |= {source: max_epochs * sizes[source] for source in exhausted}
    return targets


def indel_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(row[-1], prev_row[j + 1])
            )
    return row[-1]


def group_rows(rows: list, group_key: str, sort_key: str) -> dict:
    sorted_rows = sorted(rows, key=lambda row: (row[group_key], row[sort_key]))
    return {
        value: list(group)
        for value, group in groupby(sorted_rows, lambda row: row[group_key])
    }
