from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    generate_text,
    perturb_text,
)
from tests.support import frame, values
from wardlight.llm import fingerprints
from wardlight.llm.fingerprints import (
    compare_fingerprints,
    edit_distance,
    fingerprint_documents,
    hash_text,
    fingerprint_similarity,
)


def alike(one: str, other: str) -> float:
    return compare_fingerprints(hash_text(one.encode()), hash_text(other.encode()))


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=130), st.text("abcd", max_size=130))
def test_edit_distance_matches_brute_force(one, other):
    assert edit_distance(one, other) == brute_force.indel_distance(one, other)


def test_chunk_boundaries_match_bytewise_rolling_hash():
    text = generate_text(1, 20_000).encode()
    window = 0
    expected = []
    for position, byte in enumerate(text):
        if ~window * 0x9E3779B97F4A7C15 % 2**64 < 2**64 // 96:
            expected.append(position)
        window = window >> 8 | byte << 48
    assert list(fingerprints._chunk_boundaries(text, 96)) == [*expected, len(text)]


def test_similarity_decreases_as_more_words_change():
    texts = [generate_text(seed, 400 + 37 * seed) for seed in range(30)]
    means = [
        np.mean([alike(text, perturb_text(text, num_changes, 0)) for text in texts])
        for num_changes in (0, 1, 5, 20)
    ]
    assert (
        means[0] == 1
        and means == sorted(means, reverse=True)
        and means[1] > 0.95
        and means[3] > 0.4
    )
    assert max(map(alike, texts, texts[1:])) == 0


def test_shifted_and_longer_texts_are_compared_at_a_common_block_size():
    text = generate_text(1, 700)
    longer = f"{generate_text(2, 500)} {text}"
    assert (
        hash_text(text.encode()).split(":")[0]
        != hash_text(longer.encode()).split(":")[0]
    )
    assert alike(text, longer) == alike(longer, text) > 0.5
    assert alike(text, text + generate_text(3, 20_000)) == 0


def test_signatures_have_bounded_length_and_cover_entire_text():
    prefix = generate_text(1, 30_000)
    assert (
        0.5
        < alike(prefix + generate_text(2, 5000), prefix + generate_text(3, 5000))
        < 1
    )
    for text in [*EDGE_CASE_TEXTS, "\0" * 9000, generate_text(1, 30) * 2000]:
        assert max(map(len, hash_text((text or "").encode()).split(":"))) <= 128


def test_edge_case_rows(odd):
    expected = [
        (doc_id, hash_text((text or "").encode())) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert Counter(values(fingerprint_documents(odd))) == Counter(expected)
    assert expected[0][1] == expected[1][1] == "3::"


def test_similarity_of_empty_and_null_fingerprints(spark):
    pairs = frame(
        spark,
        [("3::", "3::"), ("3::", "3:AB:C"), (None, "3::")],
        "one string, other string",
    )
    assert values(
        pairs.select(fingerprint_similarity(F.col("one"), F.col("other")))
    ) == [(1.0,), (0.0,), (None,)]


def test_empty_table(empty):
    assert fingerprint_documents(empty).collect() == []
