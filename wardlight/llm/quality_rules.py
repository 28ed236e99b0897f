"""Rule-based quality filtering through a ledger, in built-in functions alone.

Reading the texts is the expensive part, so it happens once: the ledger stores each document's measurements
and one failure bit per rule. A policy is a versioned mask over those bits. Applying one, comparing two, or
asking what each rule contributes then reads a few bytes per document.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm import corpus

# When each rule fails. A rule's bit is its position here, so stored ledgers need new rules added at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * word_chars",
    "symbols": "100 * n_symbols > 10 * n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
}


class Policy(NamedTuple):
    """The rules that reject a document. A published version never changes."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(map(rule_bit, set(self.rules)))


BASE_POLICY = Policy("v1", ("too_short", "repeated_words"))
STANDARD_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "symbols",
        "word_length",
        "shouting",
        "few_letters",
    ),
)


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def build_ledger(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the measurements of its whole text, and the bits of the rules it fails as `failures`.

    A null or empty text measures zero throughout and fails only `too_short`. Repeated rows get an entry
    each. The cost of a text of n words is n log n.
    """
    return _evaluate_rules(docs, corpus.doc_id())


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Store the ledger as Parquet in the new folder `path`, and return it as read from there."""
    ledger = build_ledger(docs)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def passes_policy(policy: Policy) -> Column:
    """Whether a ledger entry fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(policy.mask) == 0


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """The ledger with the verdict `kept` and the `policy` version that gave it."""
    return ledger.withColumns(
        {"kept": passes_policy(policy), "policy": F.lit(policy.version)}
    )


def filter_documents(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """The rows of `docs`, with all columns, that the policy keeps. It takes one scan and no shuffle."""
    return (
        _evaluate_rules(docs, corpus.document_struct())
        .filter(passes_policy(policy))
        .select("document.*")
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, STANDARD_POLICY)
) -> DataFrame:
    """Per policy and rule, what would be kept if that one rule were switched off, or on if it is off.

    `overlaps` has the bits of all rules that ever fail together with this one, and `implies` those that
    always do; both are null for a rule that never fails. An empty ledger gives no rows.
    """
    cases = F.array(
        *(
            F.struct(*map(F.lit, (policy.version, policy.mask, rule, rule_bit(rule))))
            for policy in policies
            for rule in RULES
        )
    ).cast("array<struct<policy: string, mask: long, rule: string, bit: long>>")
    failures = F.col("failures")
    mask = F.col("mask")
    bit = F.col("bit")
    fails = failures.bitwiseAND(bit) != 0
    kept = failures.bitwiseAND(mask) == 0
    kept_if_switched = failures.bitwiseAND(mask.bitwiseXOR(bit)) == 0

    def total(condition: Column, amount: str) -> Column:
        return F.sum(F.when(condition, F.col(amount)).otherwise(0))

    return (
        ledger.groupBy("failures")
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("*", F.inline(cases))
        .groupBy("policy", "rule", (mask.bitwiseAND(bit) != 0).alias("enabled"))
        .agg(
            total(fails, "documents").alias("failing"),
            total(kept, "documents").alias("kept"),
            total(kept_if_switched, "documents").alias("kept_if_switched"),
            total(kept, "words").alias("words_kept"),
            total(kept_if_switched, "words").alias("words_kept_if_switched"),
            F.bit_or(F.when(fails, failures)).alias("overlaps"),
            F.bit_and(F.when(fails, failures)).alias("implies"),
        )
    )


def _evaluate_rules(docs: DataFrame, carried: Column) -> DataFrame:
    # Filters are not pushed below a generator. Below a projection, each would measure the text again.
    measured = docs.select(carried, F.inline(F.array(_text_metrics(corpus.text()))))
    bits = (
        F.when(F.expr(condition), rule_bit(rule)).otherwise(0)
        for rule, condition in RULES.items()
    )
    return measured.withColumn("failures", sum(bits, F.lit(0).cast("long")))


def _text_metrics(text: Column) -> Column:
    def characters(strings: Column) -> Column:
        return F.length(F.array_join(strings, ""))

    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": characters(words),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "dup_line_chars": characters(lines) - characters(F.array_distinct(lines)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_letterless_words": F.size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(corpus.WORD), 0)
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(corpus.WORD))
    return _let(
        all_words, lambda words: _let(worded_lines, lambda lines: measure(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """The number of words in three-word windows that occur twice.

    Windows are first sorted as numbers, with a hash in the high half and their place in the low one. Only the
    few that share a hash are then spelled out and compared by their words.
    """

    def hashed(word: Column, at: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(word, words[at + 1], words[at + 2]), 32
        ).bitwiseOR(at)

    def spelled(key: Column) -> Column:
        at = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", words[at], words[at + 1], words[at + 2]).alias("words"),
            at.alias("at"),
        )

    openers = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    suspects = _filter_duplicate_prefixes(
        F.transform(openers, hashed), lambda key: F.shiftright(key, 32)
    )
    repeated = _filter_duplicate_prefixes(
        F.transform(suspects, spelled), lambda window: window["words"]
    )
    places = F.transform(
        repeated, lambda window: F.sequence(window["at"], window["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(places)))


def _filter_duplicate_prefixes(
    entries: Column, leading_part: Callable[[Column], Column]
) -> Column:
    """The entries whose leading part another one has too. Sorting puts such entries side by side."""

    def beside_a_twin(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            before, after = (
                leading_part(F.get(ordered, i + step)) == leading_part(entry)
                for step in (-1, 1)
            )
            return before | after

        return F.filter(ordered, has_twin)

    return _let(F.sort_array(entries), beside_a_twin)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. An expression used inside a lambda is otherwise evaluated per element."""
    return F.transform(F.array(value), body)[0]
