"""Expressions for comparing names and whole records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column) -> Column:
    """Normalize a name to Unicode NFC, lowercase it, collapse ASCII whitespace and trim it.

    Spark has no NFC function, but it bundles ICU for its collations. ICU is only called for non-ASCII
    names, to limit the overhead.
    """
    nfc_name = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(False)
    )
    name = F.when(F.octet_length(name) > F.length(name), nfc_name).otherwise(name)
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def bigrams(text: Column) -> Column:
    """Return the distinct character bigrams of `text`, which must have at least two code points."""
    positions = F.sequence(F.lit(1), F.length(text) - 1)
    return F.array_distinct(
        F.transform(positions, lambda position: F.substring(text, position, 2))
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return the 32-byte SHA-256 hash of `columns`, used in place of a wide record in shuffles and state."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
