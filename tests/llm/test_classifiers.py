import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import frame, values
from wardlight.llm import quality_classifier, toxicity
from wardlight.llm.quality_classifier import AttentionModel, passage_features
from wardlight.llm.training import SampleLimits, sample_labelled_documents

# Synthetic spam and toxic terms for these tests.
SPAM = "BUY NOW!!! $$$ WIN 100% " * 30
TOXIC_TERMS = {
    "insult": ["idiot", "moron", "blorfhead"],
    "threat": ["stab", "strangle", "zapzap"],
}


def spoiled_in_one_place(doc_id: int) -> str:
    """Generate a ten-part text. For odd IDs, insert spam after the first `doc_id % 10` parts."""
    parts = [generate_text((doc_id, part), 70) for part in range(10)]
    return " ".join([*parts[: doc_id % 10], SPAM * (doc_id % 2), *parts[doc_id % 10 :]])


def abusive(doc_id: int) -> tuple[str, int, int]:
    rng = random.Random(doc_id)
    category_flags = (doc_id % 4 == 0, doc_id % 6 == 0)
    words = generate_text(doc_id, 120).split(" ")
    for present, terms in zip(category_flags, TOXIC_TERMS.values()):
        words += rng.choices(terms, k=3 * present)
    rng.shuffle(words)
    return " ".join(words), *map(int, category_flags)


@pytest.fixture(scope="module")
def quality_model(spark):
    labels = frame(
        spark,
        [(doc_id, 1 - doc_id % 2) for doc_id in range(120)],
        "doc_id long, quality int",
    )
    return quality_classifier.train(
        documents(spark, list(map(spoiled_in_one_place, range(120)))), labels
    )


@pytest.fixture(scope="module")
def abusive_docs(spark):
    return documents(spark, [abusive(doc_id)[0] for doc_id in range(600)])


@pytest.fixture(scope="module")
def abuse_labels(spark):
    rows = [
        (doc_id, *abusive(doc_id)[1:], max(abusive(doc_id)[1:]))
        for doc_id in range(400)
    ]
    rows += [(400, None, None, 1), (None, 1, 1, 1)]
    return frame(spark, rows, "doc_id long, insult int, threat int, toxic int")


@pytest.fixture(scope="module")
def chain(abusive_docs, abuse_labels):
    return toxicity.train(abusive_docs, abuse_labels, ["insult", "threat", "toxic"])


def test_sample_respects_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [generate_text(seed, 20) for seed in range(200)])
    labels = frame(
        spark, [(doc_id, 1) for doc_id in range(1000)], "doc_id long, quality int"
    )
    assert (
        sample_labelled_documents(
            docs, labels, ["quality"], SampleLimits(documents=30)
        ).count()
        == 30
    )
    samples = [
        sorted(
            values(
                sample_labelled_documents(
                    df, labels, ["quality"], SampleLimits(bytes=5000)
                ),
                "text",
            )
        )
        for df in (docs, docs.repartition(5))
    ]
    assert samples[0] == samples[1] and 4500 < len("".join(samples[0]).encode()) <= 5000


def test_sample_handles_null_conflicting_and_unmatched_labels(spark, odd):
    labels = frame(
        spark,
        [(1, 0), (4, None), (6, 0), (6, 1), (None, 1), (99, 1)],
        "doc_id long, quality int",
    )
    sample = sample_labelled_documents(odd, labels, ["quality"], SampleLimits())
    assert sorted(values(sample, "text", "labels")) == [
        ("", [0.0]),
        (EDGE_CASE_ROWS[5][1], [1.0]),
    ]


def test_passage_features_do_not_depend_on_other_texts():
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    batch_features, bag_sizes = passage_features(texts)
    assert np.array_equal(
        batch_features, np.concatenate([passage_features([text])[0] for text in texts])
    )
    assert bag_sizes.tolist() == [max(-(-len(text) // 512), 1) for text in texts]


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = AttentionModel.untrained()
    labels = np.array([1.0, 0.0, 1.0])
    for weights in model.weights.values():
        weights += rng.normal(0, 0.3, weights.shape)
    features, bag_sizes = passage_features(
        [b"", spoiled_in_one_place(3).encode(), generate_text(1, 200).encode()]
    )

    def loss(name, step):
        scores = (
            AttentionModel(model.weights | {name: model.weights[name] + step})
            .forward(features, bag_sizes)
            .score
        )
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in model.gradients(features, bag_sizes, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-4, abs=1e-14
        )


def test_attention_learns_to_locate_spam_passage_from_document_labels(
    spark, quality_model
):
    held_out = [
        (doc_id, spoiled_in_one_place(doc_id), "web") for doc_id in range(200, 260)
    ]
    scored = (
        quality_classifier.score_documents(documents(spark, held_out), quality_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored] == [
        row.doc_id % 2 == 0 for row in scored
    ]
    for row, (_, text, _) in zip(scored[1::2], held_out[1::2]):
        data = text.encode()
        start, end = (
            len(data) * (row.top_passage + offset) // row.n_passages
            for offset in (0, 1)
        )
        assert b"BUY NOW" in data[start:end] and row.top_attention > 2 / row.n_passages


def test_chain_predicts_categories_for_unlabelled_rows(abusive_docs, chain):
    scored = (
        toxicity.score_documents(abusive_docs, chain).filter("doc_id > 400").collect()
    )
    for row in scored:
        _, insult, threat = abusive(row.doc_id)
        assert (round(row.insult), round(row.threat), round(row.toxic)) == (
            insult,
            threat,
            max(insult, threat),
        )
    assert len(scored) == 199 and (chain.links["toxic"].earlier_weights > 0.5).all()


def test_train_from_flag_learns_categories_and_generalizes_beyond_seed_words(
    abusive_docs, abuse_labels
):
    chain = toxicity.train_from_flag(
        abusive_docs, abuse_labels.select("doc_id", "toxic")
    )
    assert list(chain.links) == ["insult", "contempt", "threat", "toxic"]
    texts = [
        generate_text("new", 60) + f" {word}" * 6
        for word in ("blorfhead", "zapzap", "kind")
    ]
    assert chain.predict([text.encode() for text in texts]).round().tolist() == [
        [1, 0, 0, 1],
        [0, 0, 1, 1],
        [0] * 4,
    ]


def test_later_chain_links_are_trained_on_out_of_fold_predictions(monkeypatch):
    texts, *label_columns = zip(*map(abusive, range(200)))
    features = toxicity.extract_text_features([text.encode() for text in texts])
    fold = np.arange(200) % 5
    original, captured_inputs = toxicity._fit_link, []
    monkeypatch.setattr(
        toxicity,
        "_fit_link",
        lambda *args: captured_inputs.append(args[1].copy()) or original(*args),
    )

    def capture_upstream_predictions(labels):
        toxicity.fit_chain(features, labels, fold, ["insult", "threat"])
        return captured_inputs[-1][:, 0]

    labels = np.array(label_columns, float).T
    flipped = np.where((fold == 0)[:, None], 1 - labels, labels)
    assert np.array_equal(
        capture_upstream_predictions(labels) == capture_upstream_predictions(flipped),
        fold == 0,
    )


def test_edge_case_row_scores_depend_only_on_text(odd, quality_model, chain):
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    quality_scores = [
        quality_model.forward(*passage_features([text])).score[0] for text in texts
    ]
    toxicity_scores = [chain.predict([text])[0, -1] for text in texts]
    for scored, expected in (
        (
            values(
                quality_classifier.score_documents(odd, quality_model),
                "doc_id",
                "score",
            ),
            quality_scores,
        ),
        (
            values(toxicity.score_documents(odd, chain), "doc_id", "toxic"),
            toxicity_scores,
        ),
    ):
        assert all(0 <= score <= 1 for score in expected)
        assert Counter(
            (doc_id, round(score, 9)) for doc_id, score in scored
        ) == Counter(
            (row[0], round(float(score), 9))
            for row, score in zip(EDGE_CASE_ROWS, expected)
        )


def test_save_and_load_preserve_model_scores(spark, tmp_path, quality_model, chain):
    texts = [abusive(0)[0].encode(), SPAM.encode()]
    chain.save(spark, str(tmp_path / "chain"))
    assert np.array_equal(
        toxicity.Chain.load(spark, str(tmp_path / "chain")).predict(texts),
        chain.predict(texts),
    )
    quality_model.save(spark, str(tmp_path / "attention"))
    models = quality_model, AttentionModel.load(spark, str(tmp_path / "attention"))
    assert np.array_equal(
        *(model.forward(*passage_features(texts)).score for model in models)
    )


def test_scores_are_neutral_without_labelled_documents(odd, empty, abuse_labels):
    with pytest.warns(UserWarning, match="No document is labelled"):
        model = quality_classifier.train(empty, abuse_labels, "toxic")
    with pytest.warns(UserWarning, match="No document is labelled"):
        chain = toxicity.train_from_flag(odd, abuse_labels.limit(0))
    assert set(values(quality_classifier.score_documents(odd, model), "score")) == {0.5}
    assert set(values(toxicity.score_documents(odd, chain), "toxic")) == {0.5}
    assert quality_classifier.score_documents(empty, model).collect() == []
    assert toxicity.score_documents(empty, chain).collect() == []
