import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
)
from tests.support import frame, values
from wardlight.llm import near_duplicates
from wardlight.llm.minhash import MinHash
from wardlight.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wardlight.llm.stars import star_components

STRICT_MINHASH = MinHash(shingle_words=3, similarity=0.85)


def generate_text_variants() -> list[str]:
    """Generate variants above and below the similarity threshold, a chain of cumulative edits, and texts sharing boilerplate."""
    texts = [perturb_text(generate_text("form", 120), 1 + n % 5, n) for n in range(90)]
    texts += [generate_text("chain", 100)]
    for step in range(25):
        texts.append(perturb_text(texts[-1], 2, step))
    texts += [
        f"{generate_text('terms of use', 100)} {generate_text(n, 25)}"
        for n in range(40)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_counts(width):
    for text in [*EDGE_CASE_TEXTS, "a b", "a b a b a b", "É é"]:
        assert len(MinHash(width).shingles((text or "").encode())) == len(
            brute_force.shingles(text, width)
        )


def test_signatures_estimate_jaccard_similarity():
    errors = []
    for seed in range(100):
        texts = generate_text(seed, 300), perturb_text(
            generate_text(seed, 300), 8, seed
        )
        left_shingles, right_shingles = (
            brute_force.shingles(text, 3) for text in texts
        )
        left_sig, right_sig = STRICT_MINHASH.unpack(
            [
                STRICT_MINHASH.signature(STRICT_MINHASH.shingles(text.encode()))
                for text in texts
            ]
        )
        errors.append(
            np.mean(left_sig == right_sig)
            - len(left_shingles & right_shingles) / len(left_shingles | right_shingles)
        )
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03


def test_band_size_is_derived_from_miss_rate():
    assert (
        STRICT_MINHASH.band_miss_rate(STRICT_MINHASH.band_rows)
        <= 1e-5
        < STRICT_MINHASH.band_miss_rate(STRICT_MINHASH.band_rows + 1)
    )
    with pytest.raises(ValueError, match="too few hashes"):
        MinHash(hashes=4)


def test_star_components_on_path_hub_and_random_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((159, leaf) for leaf in range(60, 160)), (7, 7)]
    edges += [(rng.randrange(160, 300), rng.randrange(160, 300)) for _ in range(90)]
    expected = [
        (node, root)
        for node, root in enumerate(brute_force.connected_components(300, edges))
        if node != root
    ]
    assert (
        sorted(values(star_components(frame(spark, edges, "a long, b long")).frame))
        == expected
    )


def test_groups_match_brute_force(spark, at_scale):
    texts = generate_text_variants()
    expected = brute_force.find_near_duplicate_groups(texts, 3, 85)
    assert (
        values(
            near_duplicate_groups(documents(spark, texts), STRICT_MINHASH).orderBy(
                "doc_id"
            ),
            "component_id",
        )
        == expected
    )
    assert 40 < len(set(expected)) < len(texts) - 40


@pytest.mark.parametrize("leader_links", ["false", "node % 2 = 0"])
def test_small_tiles_find_all_edges_missed_by_leader_pass(
    spark, monkeypatch, leader_links
):
    original = near_duplicates._links_to_leaders
    monkeypatch.setattr(
        near_duplicates,
        "_links_to_leaders",
        lambda *args: original(*args).filter(leader_links),
    )
    texts = generate_text_variants()
    groups = near_duplicate_groups(
        documents(spark, texts), STRICT_MINHASH, block_shingles=3000
    )
    assert values(
        groups.orderBy("doc_id"), "component_id"
    ) == brute_force.find_near_duplicate_groups(texts, 3, 85)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{stem}{n}" for n in range(count + 2))
        for stem, count in zip("aabb", (100, 85, 100, 84))
    ]
    groups = near_duplicate_groups(documents(spark, texts), STRICT_MINHASH)
    assert values(groups.orderBy("doc_id"), "component_id") == [0, 0, 2, 3]


def test_edge_case_rows(odd):
    duplicate_of = {5: 4, 11: 6}
    expected = [
        (
            doc_id,
            len(brute_force.shingles(text, 5)),
            duplicate_of.get(doc_id, doc_id),
            doc_id not in duplicate_of,
        )
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(values(near_duplicate_groups(odd))) == Counter(expected)


def test_keeps_exactly_one_row_per_group(odd):
    deduplicated = drop_near_duplicates(odd)
    assert deduplicated.columns == COLUMNS
    expected = {row for row in EDGE_CASE_ROWS if row[0] not in (5, 11)}
    assert Counter(values(deduplicated, "doc_id", "text", "source")) == Counter(
        expected
    )


def test_empty_table(empty):
    assert (
        near_duplicate_groups(empty).collect()
        == drop_near_duplicates(empty).collect()
        == []
    )
