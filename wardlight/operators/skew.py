"""Data skew handling: detect hot keys that have too many rows for one task and process them separately."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.scratch import Stored, store
from wardlight.session import broadcast_limit, hot_key_rows, task_rows

# A list of hot keys up to this size is broadcast even if the session's threshold is lower.
_SMALL_LIST_BYTES = 2 << 20

# A larger list uses a salted shuffle join, which spreads each key's rows over this many salt values.
_LANES = 64

# The sample is sized so that a key at the threshold is expected to appear this many times.
_SAMPLED_ROWS_PER_HOT_KEY = 200


def find_hot_keys(
    rows: DataFrame | Stored, keys: Sequence[str], threshold: int | None = None
) -> Stored | None:
    """Return the keys estimated by sampling to have more than `threshold` rows, or None if there are none.

    Keys are stored as hashes. A collision only causes an extra key to be treated as hot.
    """
    df = rows.frame if isinstance(rows, Stored) else rows
    threshold = threshold or hot_key_rows(df.sparkSession)
    if isinstance(rows, Stored) and rows.rows <= threshold:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    hot_keys = store(
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .agg(F.ceil(F.count("*") / (fraction * threshold)).alias("_splits"))
        .filter(F.col("_splits") > 1)
    )
    return hot_keys if hot_keys.rows else None


def with_split_counts(
    df: DataFrame, keys: Sequence[str], hot: Stored | None
) -> DataFrame:
    """Add `_splits`, the number of tasks to spread the row's key across (1 unless the key is hot)."""
    if hot is None:
        return df.withColumn("_splits", F.lit(1))
    hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
    if hot.size <= max(broadcast_limit(df.sparkSession), _SMALL_LIST_BYTES):
        joined_df = hashed_df.join(F.broadcast(hot.frame), "_key_hash", "left")
    else:
        replicated_keys = hot.frame.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), F.lit(_LANES - 1)))
        ).hint("merge")
        salted_df = hashed_df.withColumn("_lane", F.spark_partition_id() % _LANES)
        joined_df = salted_df.join(replicated_keys, ["_key_hash", "_lane"], "left")
    return joined_df.drop("_key_hash", "_lane").fillna({"_splits": 1})


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run per-group logic with a single shuffle, handling groups that are too large for one task separately.

    `ordinary` receives rows already partitioned by `keys`, so its windows and aggregations on those
    keys need no further shuffle. `hot` receives the hot-key rows without repartitioning, and must produce
    the same result without moving a whole group into one task. `df` is counted and sampled first, so pass
    a scan or a materialized DataFrame.
    """
    row_count = df.count()
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return ordinary(_repartition_by_keys(df, keys, row_count))
    flagged_df = with_split_counts(df, keys, hot_keys)
    is_hot = F.col("_splits") > 1
    ordinary_df = _repartition_by_keys(
        flagged_df.filter(~is_hot).drop("_splits"), keys, row_count
    )
    return ordinary(ordinary_df).unionByName(
        hot(flagged_df.filter(is_hot).drop("_splits"))
    )


def _repartition_by_keys(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the row count to keep task size bounded.

    Spark sizes tasks by compressed input, but each window and aggregation holds an uncompressed copy.
    """
    num_partitions = math.ceil(rows / task_rows(df.sparkSession))
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )
