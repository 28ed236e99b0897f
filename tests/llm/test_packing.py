import math
import random
import re
import tracemalloc
from collections import Counter
from functools import partial
from itertools import accumulate, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import frame, values
from wardlight.llm import packing, retrieval
from wardlight.llm.batches import with_memory_cleanup
from wardlight.llm.bm25 import Queries, TermCounts
from wardlight.llm.packing import assemble_sequences, pack_pieces
from wardlight.llm.retrieval import CorpusIndex
from wardlight.scratch import materialize

EOS_ID = 1
TOPICS = ["bd", "fg", "kl", "mn", "pr", "st"]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def bm25_scores(texts: list[str]) -> np.ndarray:
    """Compute reference scores from the BM25 formula. Row i uses text i as the query."""
    term_freqs = [Counter(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def term_weight(term, tf):
        idf = math.log(
            1 + (len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    return np.array(
        [
            [
                sum(term_weight(term, tf) for term in query if term in tf)
                for tf in term_freqs
            ]
            for query in term_freqs
        ]
    )


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        " ".join(f"w{rng.randrange(200)}" for _ in range(rng.randrange(5, 30)))
        for _ in range(count)
    ]


def index_scores(spark, encoder, texts: list[str], shard_bytes: int) -> np.ndarray:
    """Compute BM25 scores from a multi-shard index. Row i uses text i as the query."""
    shards = packing._build_shard_indexes(
        documents(spark, texts), encoder, EOS_ID, shard_bytes
    )
    shard_table = CorpusIndex(shards)._shards.orderBy("shard").toArrow()
    indexes = [retrieval._index(row) for row in shard_table.to_struct_array()]
    assert len(indexes) > 1
    queries = Queries.of(
        [doc_terms for index in indexes for doc_terms in index.terms()]
    )
    doc_order = np.argsort(
        [doc_id for row in shards.orderBy("shard").collect() for doc_id in row.doc_id]
    )
    return np.hstack([index.scores(queries) for index in indexes])[
        np.ix_(doc_order, doc_order)
    ]


def measure_peak_bytes(func) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while `func` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_index_scores_match_bm25_formula(spark, encoder):
    texts = [
        " ".join(f"w{(n * step) % (3 + step)}" for step in range(1, 2 + n % 40))
        for n in range(60)
    ]
    texts += ["", "W1, w1!"]
    assert index_scores(spark, encoder, texts, 8000) == pytest.approx(
        bm25_scores(texts), rel=1e-5
    )


def test_rare_terms_keep_their_weight_in_a_large_vocabulary(spark, encoder):
    texts = [
        " ".join(f"w{term}" for term in range(start, start + 2100))
        for start in range(0, 60_000, 2000)
    ]
    assert index_scores(spark, encoder, texts, 200_000) == pytest.approx(
        bm25_scores(texts), rel=1e-5
    )


def test_packs_corpus_without_terms(spark, encoder):
    pieces = pack_pieces(documents(spark, ["", "?!", "..."]), encoder, EOS_ID)
    assert sorted(values(pieces, "doc_id")) == [0, 1, 2]


def test_seed_query_ranks_documents_across_all_shards(spark, encoder):
    texts = generate_random_texts(60)
    pieces = pack_pieces(documents(spark, texts), encoder, EOS_ID, 10_000, 3000)
    seed, *neighbours = values(pieces.orderBy("sequence_id", "offset"), "doc_id")
    assert (
        len(neighbours) == 59
        and np.diff(bm25_scores(texts)[seed, neighbours]).max() < 1e-4
    )


def test_planner_picks_best_unused_document_when_candidate_lists_are_exhausted(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr(packing, "_SEEDS_AT_ONCE", 5)
    monkeypatch.setattr(packing, "_NEIGHBOURS_AT_ONCE", 4)
    texts = generate_random_texts(40) + generate_random_texts(1) * 5 + [""]
    shards = packing._build_shard_indexes(
        documents(spark, texts), encoder, EOS_ID, 3000
    )
    doc_ids = [
        doc_id for row in shards.orderBy("shard").collect() for doc_id in row.doc_id
    ]
    pieces = list(packing._PackingPlanner(CorpusIndex(shards), 300).pieces())
    last_pieces = {doc_ids[piece.occurrence]: piece for piece in pieces}
    scores = bm25_scores(texts)
    unused = set(doc_ids)
    windows = {}
    for piece in pieces:
        chosen, members = doc_ids[piece.occurrence], windows.setdefault(
            piece.sequence_id, []
        )
        candidates = [
            doc_id
            for doc_id in unused
            if all(texts[doc_id] != texts[member] for member in members)
        ]
        if members and candidates:
            assert chosen in candidates
            assert scores[members[0], chosen] == pytest.approx(
                scores[members[0], candidates].max(), rel=1e-5
            )
        members.append(chosen)
        if piece == last_pieces[chosen]:
            unused.remove(chosen)
    assert not unused and shards.count() >= 5


@pytest.mark.parametrize("shard_bytes", [1500, 1 << 22])
def test_edge_case_rows_round_trip(odd, at_scale, encoder, whole_text_ids, shard_bytes):
    pieces = pack_pieces(odd, encoder, EOS_ID, 256, shard_bytes).collect()
    restored = []
    for group in brute_force.group_rows(pieces, "occurrence", "start").values():
        assert [*(piece.start for piece in group), group[0].doc_tokens] == [
            0,
            *accumulate(piece.length for piece in group),
        ]
        restored.append(
            (group[0].doc_id, *unpacked(b"".join(piece.ids for piece in group)))
        )
    assert Counter(restored) == Counter(
        (doc_id, *whole_text_ids(text), EOS_ID) for doc_id, text, _ in EDGE_CASE_ROWS
    )

    lengths = []
    for group in brute_force.group_rows(pieces, "sequence_id", "offset").values():
        *offsets, length = accumulate((piece.length for piece in group), initial=0)
        assert [piece.offset for piece in group] == offsets
        lengths.append(length)
    assert max(lengths) == 256
    assert sum(length < 256 for length in lengths) <= (
        1 if shard_bytes > 1500 else len(EDGE_CASE_ROWS)
    )


def test_windows_are_filled_with_neighbours_of_their_seed(spark, encoder):
    docs = documents(
        spark, [generate_text(doc_id, 40, TOPICS[doc_id % 6]) for doc_id in range(600)]
    )
    pieces = pack_pieces(docs, encoder, EOS_ID, 512).collect()
    sequences = brute_force.group_rows(pieces, "sequence_id", "offset").values()
    assert (
        np.mean(
            [
                prev.doc_id % 6 == curr.doc_id % 6
                for seq in sequences
                for prev, curr in pairwise(seq)
            ]
        )
        > 0.85
    )
    assert sum(piece.length for piece in pieces) > 0.95 * 512 * len(sequences)


def test_related_documents_share_a_shard_more_often_than_random(spark, encoder):
    rng = random.Random(0)
    topic_words = [
        brute_force.split_words(generate_text(topic, 40)) for topic in range(100)
    ]
    texts = [
        " ".join(rng.sample(topic_words[doc_id // 6], 30))
        + f" {generate_text(-doc_id, 10)}"
        for doc_id in range(600)
    ]
    pieces = pack_pieces(
        documents(spark, texts), encoder, EOS_ID, 512, 30_000
    ).collect()
    shard_by_doc = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    assert len(set(shard_by_doc.values())) >= 10
    assert (
        np.mean(
            [
                shard_by_doc[doc_id] == shard_by_doc[doc_id + 1]
                for doc_id in range(0, 600, 2)
            ]
        )
        > 0.4
    )


def test_planner_picks_best_unused_neighbour_and_defers_duplicates(spark, encoder):
    texts = [
        "red fox den",
        "red fox den",
        "blue whale",
        "red fox",
        "red fox",
        "red wine",
    ]
    shards = packing._build_shard_indexes(
        documents(spark, texts), encoder, EOS_ID, 1 << 22
    )
    index = CorpusIndex(
        shards.withColumn("doc_tokens", F.lit([4] * 6).cast("array<long>"))
    )
    pieces = (piece[:3] for piece in packing._PackingPlanner(index, 14).pieces())
    assert list(pieces) == [
        (0, 0, 4),
        (3, 0, 4),
        (5, 0, 4),
        (2, 0, 2),
        (2, 2, 2),
        (1, 0, 4),
        (4, 0, 4),
    ]


def test_heavy_duplication_does_not_skew_shards(spark, encoder):
    docs = documents(
        spark, [generate_text(doc_id * (doc_id % 2), 40) for doc_id in range(600)]
    )
    pieces = (
        pack_pieces(docs, encoder, EOS_ID, 512, 30_000).filter("start = 0").collect()
    )
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 100


def test_encoding_task_uses_one_python_worker(spark, encoder, monkeypatch, capsys):
    monkeypatch.setattr(packing, "materialize", lambda shards: shards.explain())
    packing._build_shard_indexes(
        documents(spark, generate_random_texts(5)), encoder, EOS_ID, 3000
    )
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_shard_index_batch_size_is_bounded(spark, encoder, monkeypatch):
    docs = documents(
        spark,
        [
            " ".join(f"w{doc_id}x{term}" for term in range(10_000))
            for doc_id in range(40)
        ],
    )
    map_in_arrow = type(docs).mapInArrow
    coalesce = type(docs).coalesce
    index_batches = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)

    def record_batch(batch):
        if "index" in batch.column_names:
            index_batches.add(1)
            oversized_batches.add(int(batch.nbytes > 3 << 20))
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(type(docs), "coalesce", lambda df, _: coalesce(df, 1))
    pack_pieces(docs, encoder, EOS_ID, 1 << 30, 400_000)
    assert index_batches.value and not oversized_batches.value


def test_stored_ids_and_indexes_are_compact(spark, encoder, whole_text_ids):
    texts = generate_random_texts(1000)
    shards = packing._build_shard_indexes(
        documents(spark, texts), encoder, EOS_ID, 1 << 22
    )
    n_tokens = sum(len(whole_text_ids(text)) + 1 for text in texts)
    n_postings = sum(len(set(text.split())) for text in texts)
    assert sum(map(len, values(shards, "ids"))) < 2 * n_tokens
    assert sum(map(len, values(CorpusIndex(shards)._shards, "index"))) < 4 * n_postings


def test_stored_term_counts_are_smaller_than_raw_hashes(spark, encoder):
    texts = [
        " ".join(f"w{doc_id}x{term}" for term in range(5000)) for doc_id in range(10)
    ]
    shards = packing._build_shard_indexes(
        documents(spark, texts), encoder, EOS_ID, 1 << 22
    )
    assert sum(map(len, values(shards, "counts"))) < 8 * 50_000


def test_postings_are_shuffled_in_batches(spark, encoder, monkeypatch):
    texts = generate_random_texts(8 * spark.sparkContext.defaultParallelism + 40)
    row_counts = []

    def materialize_spy(df):
        table = materialize(df)
        if "index" in table.columns:
            row_counts.append(table.count())
        return table

    monkeypatch.setattr(retrieval, "materialize", materialize_spy)
    assert index_scores(spark, encoder, texts, 1000) == pytest.approx(
        bm25_scores(texts), rel=1e-5
    )
    assert max(row_counts) < 0.6 * sum(row_counts)


def test_driver_memory_per_document_and_piece_is_bounded(spark, encoder):
    n_docs = 50_000
    docs = spark.range(n_docs).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    index = CorpusIndex(packing._build_shard_indexes(docs, encoder, EOS_ID, 1 << 22))

    def store_plan(size):
        packing._materialize_plan(
            spark,
            index,
            (packing._Piece(n, 0, 300 + n, n << 32, 400 + n) for n in range(size)),
        )

    store_plan(1)
    assert (
        measure_peak_bytes(lambda: index.describe(np.ones(n_docs, bool))) < 120 * n_docs
    )
    assert measure_peak_bytes(lambda: store_plan(n_docs)) < 120 * n_docs


def test_driver_memory_per_seed_term_is_bounded(spark, encoder):
    n_docs, n_terms = 200, 5000
    texts = [
        " ".join(f"w{term}" for term in range(50 * doc_id, 50 * doc_id + n_terms))
        for doc_id in range(n_docs)
    ]
    index = CorpusIndex(
        packing._build_shard_indexes(documents(spark, texts), encoder, EOS_ID, 1 << 21)
    )
    rankings = []

    def search():
        rankings.extend(
            index.search(
                list(range(n_docs)), [set()] * n_docs, np.ones(n_docs, bool), 1
            )
        )

    assert measure_peak_bytes(search) < 8 * n_docs * n_terms
    assert [ranking.documents.tolist() for ranking in rankings] == [
        [seed] for seed in range(n_docs)
    ]


def test_task_releases_unused_memory_after_last_batch(monkeypatch):
    events = []
    for name in ("default_memory_pool", "system_memory_pool"):
        monkeypatch.setattr(
            pa,
            name,
            partial(SimpleNamespace, release_unused=partial(events.append, name)),
        )
    events.extend(with_memory_cleanup(iter)(["first", "last"]))
    assert events == ["first", "last", "default_memory_pool", "system_memory_pool"]


def test_pruning_used_documents_shrinks_index_without_changing_plan(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr(packing, "_SEEDS_AT_ONCE", 1)
    shards = packing._build_shard_indexes(
        documents(spark, [*generate_random_texts(300), "", "?!"]),
        encoder,
        EOS_ID,
        40_000,
    )
    pruned = CorpusIndex(shards)
    full = CorpusIndex(shards)
    full.shrink = lambda needed: None
    window = pruned.tokens // 16
    assert list(packing._PackingPlanner(pruned, window).pieces()) == list(
        packing._PackingPlanner(full, window).pieces()
    )

    def count_postings(corpus_index):
        return sum(
            len(retrieval._index(row).holders)
            for row in corpus_index._shards.toArrow().to_struct_array()
        )

    assert count_postings(pruned) < 0.75 * count_postings(full)


def test_document_metadata_is_fetched_once_across_passes(spark, encoder, monkeypatch):
    monkeypatch.setattr(packing, "_SEEDS_AT_ONCE", 2)
    index = CorpusIndex(
        packing._build_shard_indexes(
            documents(spark, generate_random_texts(60)), encoder, EOS_ID, 10_000
        )
    )
    describe, fetched_docs = index.describe, []

    def describe_spy(mask):
        fetched_docs.extend(np.flatnonzero(mask).tolist())
        return describe(mask)

    index.describe = describe_spy
    pieces = list(packing._PackingPlanner(index, index.tokens // 6).pieces())
    assert sum(piece.length for piece in pieces) == index.tokens
    assert sorted(fetched_docs) == list(range(60))


def test_metadata_cache_stays_bounded_without_changing_plan(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr(packing, "_SEEDS_AT_ONCE", 2)
    monkeypatch.setattr(packing, "_NEIGHBOURS_AT_ONCE", 6)
    index = CorpusIndex(
        packing._build_shard_indexes(
            documents(spark, generate_random_texts(15) * 2), encoder, EOS_ID, 5000
        )
    )
    expected = list(packing._PackingPlanner(index, index.tokens // 5).pieces())
    pieces = []
    monkeypatch.setattr(packing, "_FACTS_KEPT", 4)
    planner = packing._PackingPlanner(index, index.tokens // 5)
    for piece in planner.pieces():
        assert len(planner._facts.documents) <= 4 + 2 * (1 + 6)
        pieces.append(piece)
    assert pieces == expected


def test_index_scores_match_bm25_formula_when_most_terms_are_rare(spark, encoder):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{int(3000 ** rng.random())}" for _ in range(doc_id % 90))
        for doc_id in range(300)
    ]
    assert index_scores(spark, encoder, texts, 60_000) == pytest.approx(
        bm25_scores(texts), rel=1e-5
    )


def test_seeds_that_share_many_terms_are_scored_in_bounded_memory():
    counts = TermCounts.of(
        [" ".join(f"w{term}" for term in range(40_000)).encode()] * 2
    )
    index = counts.weighted(counts.lengths, 2, 80_000)
    queries = Queries.of(index.terms() * 100)
    assert measure_peak_bytes(lambda: index.scores(queries)) < 30 << 20
    assert index.scores(queries) == pytest.approx(
        np.full((200, 2), 40_000 * math.log(1.2)), rel=1e-5
    )


@pytest.mark.parametrize("widths", [[], [3], [5, 2048, 1, 1500, 700, 2048]])
def test_top_k_buffer_retains_largest_keys_across_compactions(widths):
    keys = np.random.default_rng(0).integers(1 << 62, size=(3, sum(widths)))
    top_k = retrieval._TopKBuffer(3, 10)
    for start, end in pairwise(accumulate(widths, initial=0)):
        top_k.room(end - start)[:] = keys[:, start:end]
    assert np.sort(top_k.best()).tolist() == np.sort(keys)[:, -10:].tolist()


def test_token_ids_preserve_all_32_bits(spark, encoder, whole_text_ids):
    pieces = pack_pieces(documents(spark, ["red fox"]), encoder, 0xFEDCBA98)
    assert list(map(unpacked, values(pieces, "ids"))) == [
        [*whole_text_ids("red fox"), 0xFEDCBA98]
    ]


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [(0, 2, 8, [5]), (0, 0, 7, [3, 4]), (1, 0, 9, [6, 1])]
    pieces = frame(
        spark,
        [(*row[:3], len(row[3]), np.array(row[3], "<u4").tobytes()) for row in rows],
        "sequence_id long, offset long, doc_id long, length long, ids binary",
    )
    sequences = sorted(values(assemble_sequences(pieces, pad_id=300, window=8)))
    assert [(*row[:3], unpacked(row[3])) for row in sequences] == [
        (0, [7, 8], [2, 1], [3, 4, 5, 300, 300, 300, 300, 300]),
        (1, [9], [2], [6, 1]),
    ]


def test_empty_table(empty, encoder):
    assert assemble_sequences(pack_pieces(empty, encoder, EOS_ID), 0).collect() == []
