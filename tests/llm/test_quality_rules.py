import random
from collections import Counter

from tests.llm import brute_force
from tests.llm.samples import COLUMNS, EDGE_CASE_ROWS, documents, generate_text
from tests.support import values
from wardlight.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    Policy,
    compute_ablations,
    apply_policy,
    build_ledger,
    filter_documents,
    rule_bit,
    write_ledger,
)

# Synthetic texts, each corrupted so that it fails one rule.
WORDS = brute_force.split_words(generate_text(1, 100))
FAILING_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_words": " ".join(WORDS[:74] + WORDS[:26]),
    "repeated_lines": "\n".join(
        f"{first} {second}\nadvertisement"
        for first, second in zip(WORDS[:50], WORDS[50:])
    ),
    "symbols": " ".join(WORDS) + "#" * 11,
    "word_length": " ".join(word * 3 for word in WORDS),
    "shouting": " ".join(WORDS).upper(),
    "few_letters": " ".join(WORDS[:79] + [str(number) for number in range(21)]),
}
BORDERLINE_TEXTS = [
    " ".join(WORDS[:50]),
    " ".join(WORDS[:75] + WORDS[:25]),
    " ".join(WORDS) + "#" * 10,
]


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "🙂",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
    ]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choices(fragments, k=n)), "web") for n in range(200)
    ]
    ledger = build_ledger(documents(spark, rows))
    actual = values(
        ledger,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert Counter(actual) == Counter(
        (doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text, _ in rows
    )


def test_each_rule_sets_its_failure_bit_only_beyond_threshold(spark):
    ledger = build_ledger(
        documents(spark, [*FAILING_TEXTS.values(), *BORDERLINE_TEXTS, None, ""])
    )
    assert values(ledger.orderBy("doc_id"), "failures") == [
        1,
        2,
        4,
        8,
        16,
        32,
        64,
        0,
        0,
        0,
        1,
        1,
    ]
    assert list(FAILING_TEXTS) == list(RULES)


def test_ablations_match_toggling_each_rule_on_stored_ledger(spark, tmp_path):
    texts = [*FAILING_TEXTS.values(), *BORDERLINE_TEXTS, "A B C", "NOW THIS ###"]
    ledger = write_ledger(documents(spark, texts), str(tmp_path / "ledger"))
    entries = values(ledger, "failures", "n_words")
    policies = {"v1": BASE_POLICY, "v2": STANDARD_POLICY}
    assert [
        apply_policy(ledger, policy).filter("kept").count()
        for policy in policies.values()
    ] == [8, 3]

    rows = compute_ablations(ledger).collect()
    assert len(rows) == 2 * len(RULES)
    for row in rows:
        policy = policies[row.policy]
        toggled_policy = Policy("trial", tuple(set(policy.rules) ^ {row.rule}))
        passing_word_counts = [
            n_words
            for failures, n_words in entries
            if not failures & toggled_policy.mask
        ]
        assert (row.enabled, row.kept_if_switched, row.words_kept_if_switched) == (
            row.rule in policy.rules,
            len(passing_word_counts),
            sum(passing_word_counts),
        )
        assert row.failing == sum(
            failures & rule_bit(row.rule) > 0 for failures, _ in entries
        )
    assert {(row.overlaps, row.implies) for row in rows if row.rule == "symbols"} == {
        (1 | 8 | 32 | 64, 8)
    }


def test_filter_preserves_passing_rows_and_computes_metrics_once(odd):
    filtered_df = filter_documents(odd)
    assert filtered_df.columns == COLUMNS
    assert Counter(values(filtered_df, "doc_id")) == Counter([6, 6, 7, 7, None, -8, 11])
    plan = filtered_df._jdf.queryExecution().optimizedPlan().toString()
    # A single evaluation of the metrics hashes the n-grams once and sorts them twice: by hash, then by words.
    assert (plan.count("xxhash64"), plan.count("sort_array")) == (1, 2)
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(empty):
    assert (
        filter_documents(empty).collect()
        == compute_ablations(build_ledger(empty)).collect()
        == []
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct n-grams, about ten pairs collide on 32 bits of their hash.
    text = " ".join(f"w{number}" for number in range(300_000))
    (entry,) = build_ledger(documents(spark, [text])).collect()
    assert (entry.n_words, entry.n_repeat_words) == (300_000, 0)
