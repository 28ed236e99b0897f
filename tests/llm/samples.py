"""Small test corpora. All texts are synthetic, including the deliberately corrupted ones."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

# Extra columns whose names collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "size",
    "doc",
    "utf8",
    "document",
    "row_key",
    "kept",
    "failures",
    "shard",
    "spans",
    "score",
    "a.b",
]
COLUMNS = ["doc_id", "text", "source", "n_chars", *CONFLICTING_COLUMNS]
_SCHEMA = "doc_id long, text string, source string, n_chars long, " + ", ".join(
    f"`{name}` string" for name in CONFLICTING_COLUMNS
)


def generate_text(seed: object, num_words: int, letters: str = "bdfgklmnprstvz") -> str:
    """Generate random pseudo-words mixed with a few stop words, in lines of about twenty words."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.2:
            return rng.choice(["the", "and", "with", "from"])
        return "".join(
            rng.choice(letters) + rng.choice("aeiouéü")
            for _ in range(rng.randint(2, 4))
        )

    return "".join(
        generate_word() + rng.choices([" ", ", ", ".\n"], [17, 2, 1])[0]
        for _ in range(num_words)
    ).rstrip()


def perturb_text(text: str, num_changes: int, seed: object) -> str:
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_changes):
        words[index] = generate_text((seed, index), 1) + "x"
    return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, source) tuples or from texts, whose index becomes the doc_id."""
    base_rows = [
        row if isinstance(row, tuple) else (index, row, "web")
        for index, row in enumerate(rows)
    ]
    full_rows = [
        (*row, None if row[1] is None else len(row[1]), *CONFLICTING_COLUMNS)
        for row in base_rows
    ]
    return frame(spark, full_rows, _SCHEMA).repartition(3, "doc_id")


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\n\v\f\r ", None),
    (4, "word", None),
    (5, "WORD", "books"),
    (6, generate_text("repeated row", 120), "books"),
    (6, generate_text("repeated row", 120), "books"),
    (7, generate_text("shared id", 90), "web"),
    (7, generate_text("shared id, other text", 90), "web"),
    (None, generate_text("no id", 100), "web"),
    (None, None, None),
    (-8, generate_text("very long", 30_000), "Émile"),
    (2**62 + 1, "a" * 5000, "web"),
    (9, "tick tock " * 300, "web"),
    (
        10,
        "日本語のテキスト 🙂   naïve ſ İ\x00 <|endoftext|> it's 12,5.\r\n\r\n  end "
        * 3,
        "",
    ),
    (11, perturb_text(generate_text("repeated row", 120), 1, 0), "web"),
]
EDGE_CASE_TEXTS = [text for _, text, _ in EDGE_CASE_ROWS]
