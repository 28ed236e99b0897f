"""Tests for the corpus queries and the pipeline against a realistic dataset."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.llm import brute_force
from tests.llm.samples import documents
from tests.support import assert_same_rows, run_sql, values
from wardlight.llm import queries, sql
from wardlight.scratch import materialize
from wardlight.sources.dataset import table_path


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(table_path(folder, "documents")).sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_rule_verdicts, sql.QUALITY_RULE_VERDICTS),
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["quality rules", "near duplicates"],
)
def test_query_matches_sql(spark, folder, query, statement):
    view_ddl = f"CREATE VIEW documents AS FROM '{table_path(folder, 'documents')}';"
    assert_same_rows(query(spark, folder), run_sql(folder, view_ddl + statement))


def test_repeated_passages_match_brute_force(spark, folder, texts):
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), brute_force.find_repeated_spans(list(texts.values()), 400)
    ):
        n_bytes = len(text.encode())
        deduplicated = b"".join(brute_force.segments_outside_spans(text, spans))
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    passages = brute_force.find_repeated_passages(list(texts.values()), 51, 400)
    expected = [
        (*row, sum(end - start for start, end in ranges), len(ranges))
        for row, ranges in zip(expected, passages)
    ]
    assert sorted(values(queries.repeated_passage_report(spark, folder))) == expected


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_held_out_recall_of_both_classes(spark, data_root, query, label, least_recall):
    folder = f"{data_root}/sf0.1"
    scored = {row.doc_id: row for row in query(spark, folder).collect()}
    assert len(scored) == pq.read_metadata(table_path(folder, "documents")).num_rows
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored.items()
    )
    holdout = [
        row
        for row in pq.read_table(table_path(folder, "labels")).to_pylist()
        if scored[row["doc_id"]].held_out
    ]
    for true_class in (0, 1):
        is_correct = [
            scored[row["doc_id"]].predicted == true_class
            for row in holdout
            if row[label] == true_class
        ]
        assert np.mean(is_correct) > least_recall


def test_piece_checksums_match_token_ids(spark, folder, texts, whole_text_ids):
    pieces = queries.packed_pieces(spark, folder).collect()
    ids = {
        doc_id: np.array([*whole_text_ids(text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    assert all(
        zlib.crc32(ids[row.doc_id][row.start : row.start + row.length]) == row.ids_crc32
        for row in pieces
    )
    n_tokens = sum(map(len, ids.values()))
    assert (
        sum(row.length for row in pieces)
        == n_tokens
        > 0.99 * 2048 * len({row.sequence_id for row in pieces})
    )


def test_shards_are_balanced_and_mixture_matches_corpus_size(spark, folder, texts):
    assignments = queries.shard_assignments(spark, folder).collect()
    counts = Counter(row.shard for row in assignments)
    assert len(counts) == 24 and max(counts.values()) - min(counts.values()) <= 1
    assert all(row.size == len(texts[row.doc_id].encode()) + 8 for row in assignments)
    sampled_words = sum(values(queries.source_mixture(spark, folder), "taken"))
    assert sampled_words == pytest.approx(
        sum(len(brute_force.split_words(text)) for text in texts.values()), abs=10
    )
