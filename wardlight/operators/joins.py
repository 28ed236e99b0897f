"""Lookup joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.operators.skew import find_hot_keys, with_split_counts
from wardlight.scratch import Stored, store
from wardlight.session import broadcast_limit


def join_lookup(
    df: DataFrame, lookup: DataFrame | Stored, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup that has few rows per key. The join is null-safe: null keys match each other.

    The lookup is materialized and measured first. It is broadcast if it fits the session's broadcast
    threshold. Otherwise both sides are shuffled and the hot keys of `df` are salted; detecting them
    takes an extra scan of the keys of `df`, so pass a scan or a materialized DataFrame.
    `how` is inner, left, left_semi or left_anti.
    """
    stored = lookup if isinstance(lookup, Stored) else store(lookup)
    if not stored.rows or stored.size <= broadcast_limit(df.sparkSession):
        lookup = F.broadcast(stored.frame)
    else:
        hot_keys = None if df.isStreaming else find_hot_keys(df, keys)
        df, lookup, keys = _salt_hot_keys(df, stored.frame, keys, hot_keys)
        # Without the hint, Spark could still broadcast the lookup based on its compressed size.
        lookup = lookup.hint("merge")
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        "_salt", *aliases.values()
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: Stored | None
) -> DataFrame:
    """Run a salted inner join without materializing, for iterative algorithms that compute `hot_keys` once."""
    df, lookup, keys = _salt_hot_keys(df, lookup, keys, hot_keys)
    return df.join(lookup, list(keys)).drop("_salt")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows that match a row of `keys_df` on all its columns, with very rare false positives.

    Only hashes are compared, so the lookup can be broadcast at far higher row counts than the keys
    themselves could. Use it to reduce the input of a subsequent exact step.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    return _filter_by_hashes(
        df, key_hash, keys_df.select(key_hash.alias("_hash")).distinct()
    )


def prefilter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows with duplicate keys. As in `prefilter_by_keys`, hash collisions can add false positives."""
    key_hash = F.xxhash64(*keys)
    duplicate_hashes = (
        df.groupBy(key_hash.alias("_hash"))
        .count()
        .filter(F.col("count") > 1)
        .select("_hash")
    )
    return _filter_by_hashes(df, key_hash, duplicate_hashes)


def _filter_by_hashes(df: DataFrame, key_hash: Column, hashes: DataFrame) -> DataFrame:
    return join_lookup(
        df.withColumn("_hash", key_hash), hashes, ["_hash"], "left_semi"
    ).drop("_hash")


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: Stored | None
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Salt each hot key to spread its rows over several tasks, and replicate its lookup rows for every salt.

    The salt comes from the input partition ID rather than a hash or a random number: it separates even
    identical rows, and is deterministic across task retries.
    """
    if hot_keys is None:
        return df, lookup, keys
    # Equal keys only hash to the same value if their data types match.
    lookup = lookup.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    salts = F.sequence(F.lit(0), F.col("_splits") - 1)
    salted = with_split_counts(
        df.withColumn("_salt", F.spark_partition_id()), keys, hot_keys
    )
    salted = salted.withColumn("_salt", F.col("_salt") % F.col("_splits"))
    replicated_lookup = with_split_counts(lookup, keys, hot_keys).withColumn(
        "_salt", F.explode(salts)
    )
    return salted.drop("_splits"), replicated_lookup.drop("_splits"), [*keys, "_salt"]
