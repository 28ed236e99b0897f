"""Exact order statistics of monetary amounts per group, without sorting the rows.

Spark's `percentile` holds all distinct values of a group in the memory of one task. Here the first pass
builds a histogram with bands of width 500 to locate the band containing each requested position. The second
pass counts the exact amounts within those bands only. Both passes use partial aggregation before the shuffle,
and the column type bounds both windows: a decimal(10,2) has 400,000 bands, and a band has 50,000 amounts.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.operators.joins import join_lookup
from wardlight.scratch import store

_BAND_WIDTH = 500


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row per group with non-null amounts: the keys, the non-null count `n`, and one column per position.

    Each function in `positions` maps `n` to a zero-based position in ascending order.
    """
    banded_df = df.filter(F.col(amount_col).isNotNull()).select(
        *keys,
        amount_col,
        F.floor(F.col(amount_col).cast("double") / _BAND_WIDTH).alias("band")
    )
    band_keys = [*keys, "band"]
    row_count = F.col("count")

    def contains_position(position: Callable[[Column], Column]) -> Column:
        return position(F.col("n")).between(
            F.col("start"), F.col("start") + row_count - 1
        )

    group_window = Window.partitionBy(*keys)
    target_bands = store(
        banded_df.groupBy(*band_keys)
        .count()
        .withColumns(
            {
                "n": F.sum(row_count).over(group_window),
                "start": F.sum(row_count).over(group_window.orderBy("band"))
                - row_count,
            }
        )
        .filter(
            F.array_contains(F.array(*map(contains_position, positions.values())), True)
        )
        .drop("count")
    )
    amount_counts = (
        join_lookup(banded_df, target_bands, band_keys)
        .groupBy(*band_keys, "n", "start", amount_col)
        .count()
    )
    offset_in_band = (
        F.sum(row_count).over(Window.partitionBy(*band_keys).orderBy(amount_col))
        - row_count
    )
    return (
        amount_counts.withColumn("start", F.col("start") + offset_in_band)
        .groupBy(*keys, "n")
        .agg(
            *(
                F.max(F.when(contains_position(position), F.col(amount_col))).alias(
                    name
                )
                for name, position in positions.items()
            )
        )
    )
