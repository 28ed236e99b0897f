import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import COLUMNS, EDGE_CASE_ROWS, documents, generate_text
from tests.support import values
from wardlight.llm.mixing import (
    cycling_weights,
    fixed_weights,
    mix_documents,
    mixture_plan,
)
from wardlight.llm.sharding import shard_manifest, write_shards

SOURCES = (
    ["web"] * 400 + ["books"] * 130 + ["Zines"] * 50 + ["éditions"] * 3 + [None] * 24
)
ROWS = [
    (doc_id, generate_text(doc_id, doc_id % 40), source)
    for doc_id, source in enumerate(SOURCES)
]


def words_by_source(pairs) -> Counter:
    totals = Counter()
    for source, n_words in pairs:
        totals[source] += n_words
    return totals


def test_each_shard_and_its_first_half_are_stratified_by_source(spark, at_scale):
    shards = brute_force.group_rows(
        shard_manifest(documents(spark, ROWS), 7).collect(), "shard", "slot"
    )
    assert list(shards) == list(range(7)) and {
        len(rows) for rows in shards.values()
    } == {86, 87}
    assert sorted(row.doc_id for rows in shards.values() for row in rows) == list(
        range(len(ROWS))
    )
    for rows in shards.values():
        assert [row.slot for row in rows] == list(range(len(rows)))
        for prefix in (rows, rows[:43]):
            actual = Counter(row.source for row in prefix)
            assert all(
                abs(actual[source] - len(prefix) * n / len(ROWS)) < 2
                for source, n in Counter(SOURCES).items()
            )


def test_shard_assignments_depend_on_seed_not_partitioning(spark):
    def get_assignments(docs, seed):
        return sorted(values(shard_manifest(docs, 7, seed), "doc_id", "shard", "slot"))

    docs = documents(spark, ROWS)
    assert (
        get_assignments(docs, 1)
        != get_assignments(docs, 0)
        == get_assignments(docs.repartition(5).drop("size"), 0)
    )


def test_written_shards_contain_all_edge_case_rows(spark, odd, tmp_path):
    manifest = write_shards(odd, str(tmp_path / "shards"), 24)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(values(written_df.select("document.*"))) == Counter(values(odd))
    assert len(set(values(written_df, "shard"))) == len(EDGE_CASE_ROWS)
    contents = [
        (row.shard, row.slot, (row.document.text or "").encode())
        for row in written_df.collect()
    ]
    expected = {
        (shard, slot, len(data), zlib.crc32(data)) for shard, slot, data in contents
    }
    assert set(values(manifest, "shard", "slot", "n_bytes", "text_crc32")) == expected


@pytest.mark.parametrize("rows", [ROWS, EDGE_CASE_ROWS], ids=["skewed", "odd"])
def test_each_source_contributes_its_target_word_count(spark, at_scale, rows):
    sizes = words_by_source(
        (source, len(brute_force.split_words(text))) for _, text, source in rows
    )
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = brute_force.source_targets(sizes, weights, sizes.total(), 3)

    plan = mixture_plan(documents(spark, rows), cycling_weights([1, 2, 3])).collect()
    assert Counter(row.doc_id for row in plan) == Counter(row[0] for row in rows)
    assert words_by_source((row.source, row.taken) for row in plan) == {
        source: math.floor(target + 0.5) for source, target in targets.items()
    }
    for row in plan:
        epochs = targets[row.source] / max(sizes[row.source], 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= math.ceil(epochs) * row.size
            <= 3 * row.size
        )
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def test_mixture_plan_depends_on_seed_not_partitioning(spark):
    def collect_plan(docs, seed):
        return sorted(
            values(
                mixture_plan(docs, cycling_weights([1]), words=3000, seed=seed),
                "doc_id",
                "taken",
            )
        )

    docs = documents(spark, ROWS)
    assert (
        collect_plan(docs, 1)
        != collect_plan(docs, 0)
        == collect_plan(docs.repartition(5).drop("size"), 0)
    )


def test_oversized_budget_is_capped_at_max_epochs(spark):
    plan = mixture_plan(
        documents(spark, ROWS),
        fixed_weights({"books": 1, None: 2, "web": 0}),
        10**9,
        max_epochs=2,
    )
    assert all(
        row.taken == 2 * row.size * (row.source in ("books", None))
        for row in plan.collect()
    )


@pytest.mark.parametrize("rows", [ROWS, EDGE_CASE_ROWS], ids=["skewed", "odd"])
def test_mixture_word_counts_match_plan(spark, rows):
    docs = documents(spark, rows)
    weighting = cycling_weights([1, 2, 3])
    mixed_df = mix_documents(docs, weighting)
    mixed_rows = mixed_df.collect()
    assert mixed_df.columns == COLUMNS
    expected = words_by_source(values(mixture_plan(docs, weighting), "doc_id", "taken"))
    assert (
        words_by_source(
            (row.doc_id, len(brute_force.split_words(row.text))) for row in mixed_rows
        )
        == expected
    )
    for row in mixed_rows:
        assert row.n_chars == len(row.text)
        assert any(
            doc_id == row.doc_id and text.startswith(row.text)
            for doc_id, text, _ in rows
            if text
        )


def test_truncation_preserves_invalid_utf8_bytes(spark):
    # The corrupted text is synthetic test data.
    docs = documents(spark, [""]).withColumn(
        "text", F.lit(b"one tw\xffo three").cast("string")
    )
    mixed_df = mix_documents(docs, cycling_weights([1]), words=2)
    assert mixed_df.select(F.col("text").cast("binary")).collect() == [
        (b"one tw\xffo",)
    ]


def test_empty_table(empty):
    assert (
        shard_manifest(empty, 24).collect()
        == mix_documents(empty, cycling_weights([1, 2, 3])).collect()
        == []
    )
