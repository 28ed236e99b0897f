import random
import sys
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import frame, values
from wardlight.llm import token_counts, tokenizing
from wardlight.llm.packing import pack_pieces
from wardlight.llm.token_counts import (
    SegmentTree,
    apply_edit_log,
    apply_edits,
    build_trees,
)
from wardlight.llm.tokenizing import Encoder

WHITESPACE_CHARS = [
    chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
]
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *" \n.,'" * 4,
    "  ",
    "a",
    "Z",
    "'s",
    "'ll",
    "12",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "ω",
    "я",
    "×",
    "日本",
    "🙂",
    "\x00",
    "\x7f",
    "<|endoftext|>",
    "word",
]
EDIT_LOG_SCHEMA = (
    "doc_id long, revision long, start long, length long, replacement string"
)


def generate_edge_case_text(rng: random.Random, fragment_limit: int) -> str:
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(fragment_limit)))


@pytest.mark.parametrize("memory", [0, 1 << 20])
def test_chunked_encoding_matches_whole_text_encoding(
    encoder, whole_text_ids, monkeypatch, memory
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", memory)
    rng = random.Random(0)
    for texts in (
        [text or "" for text in EDGE_CASE_TEXTS],
        [generate_edge_case_text(rng, 30) for _ in range(5000)],
        [""],
    ):
        encoded = encoder.encode([text.encode() for text in texts])
        actual = [
            encoded.ids[start:end].tolist()
            for start, end in pairwise(encoded.id_bounds[encoded.text_bounds])
        ]
        assert actual == list(map(whole_text_ids, texts))


def test_special_tokens_can_be_encoded_as_plain_text(tokenizer_path):
    assert Encoder(tokenizer_path).encode([b"<|endoftext|>"]).ids.tolist() == [50256]
    assert (
        Encoder(tokenizer_path, specials_as_text=True)
        .encode([b"<|endoftext|>"])
        .ids.max()
        < 50256
    )


def test_rejects_non_byte_level_bpe_tokenizer(tokenizer_path):
    with pytest.raises(ValueError, match="byte-level BPE"):
        Encoder(str(Path(tokenizer_path).with_name("word_bpe_49k.json")))


def test_token_counts_stay_exact_after_random_edits(encoder, whole_text_ids):
    rng = random.Random(1)
    for text in [
        "",
        generate_text(1, 400),
        *(generate_edge_case_text(rng, 900) for _ in range(30)),
    ]:
        tree = SegmentTree(
            text, *next(token_counts._build_tree_arrays([text.encode()], encoder))
        )
        for _ in range(60):
            start = rng.randrange(len(text) + 1)
            length = rng.choice([0, 1, 1, 2, 5, 200])
            replacement = generate_edge_case_text(
                rng, rng.choice([1, 2, 3, 3, 3, 3, 600])
            )
            text = text[:start] + replacement + text[start + length :]
            tree.edit(start, length, replacement, encoder)
            assert (tree.text, tree.chars[1], tree.tokens[1]) == (
                text,
                len(text),
                len(whole_text_ids(text)),
            )
        assert (
            tree.tokens[1 : len(tree.tokens) // 2]
            == tree.tokens[2::2] + tree.tokens[3::2]
        ).all()


def test_edge_case_token_counts_match_whole_text_encoding(odd, encoder, whole_text_ids):
    expected = Counter(
        (doc_id, text or "", len(whole_text_ids(text)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        Counter(values(build_trees(odd, encoder), "doc_id", "text", "n_tokens"))
        == expected
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, encoder, whole_text_ids
):
    docs = documents(spark, ["one two"]).withColumn(
        "text", F.expr("concat(text, cast(X'FF' AS string))")
    )
    n_tokens = len(whole_text_ids("one two\ufffd"))
    assert values(build_trees(docs, encoder), "text", "n_tokens") == [
        ("one two\ufffd", n_tokens)
    ]
    assert values(pack_pieces(docs, encoder, end_id=1), "doc_tokens") == [n_tokens + 1]


def test_edit_log_updates_stored_trees_incrementally(
    spark, encoder, whole_text_ids, tmp_path
):
    long_text = generate_text(1, 30_000)
    build_trees(
        documents(spark, [long_text, "one two", None, "untouched"]), encoder
    ).write.parquet(str(tmp_path / "trees"))
    edit_log = [
        (0, 1, 100_000, 4, "an edit"),
        (1, 2, 99, 5, " four"),
        (1, 1, -3, 3, "three"),
        (1, 1, -3, 3, "three"),
        (1, 3, None, 1, "skipped"),
        (2, 1, 0, None, "new"),
        (2, 2, 0, 1, None),
        (None, 1, 0, 0, "lost"),
    ]
    edited_df = apply_edit_log(
        spark.read.parquet(str(tmp_path / "trees")),
        frame(spark, edit_log, EDIT_LOG_SCHEMA),
        encoder,
    )
    rows = edited_df.orderBy("doc_id").collect()
    expected = [
        long_text[:100_000] + "an edit" + long_text[100_004:],
        "three two four",
        "ew",
        "untouched",
    ]
    assert [(row.text, row.n_tokens) for row in rows] == [
        (text, len(whole_text_ids(text))) for text in expected
    ]
    assert rows[0].former_tokens == len(whole_text_ids(long_text))
    assert 0 < rows[0].reencoded_chars < 500 and rows[3].reencoded_chars == 0

    cleared_df = apply_edits(
        edited_df, F.expr("array(struct(0, 1000000, ''))"), encoder
    )
    assert values(cleared_df, "n_tokens") == [0] * 4


def test_empty_table(empty, encoder):
    assert (
        apply_edits(build_trees(empty, encoder), F.lit(None), encoder).collect() == []
    )
