"""Distributed rank, ntile and lead for ordered data that is too large for one task.

Spark processes each window partition in a single task. These operators range-partition the data instead,
compute results within each partition, and adjust them using a summary that has one row per partition.
The partitioned rows are materialized once, so they are always consistent with the summary.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wardlight.functions.exact import truncating_divide
from wardlight.operators.joins import join_lookup
from wardlight.operators.skew import apply_per_group
from wardlight.scratch import Stored, materialize, store

_PARTITION_ID_COLUMN = "_slice"

# The size of a row that holds the widest decimal and a row index.
_TIE_BYTES = 40


def sort_with_salted_ties(df: DataFrame, *order_by: Column) -> DataFrame:
    """Sort rows that have no unique key, salting ties so that they are not all sent to the same task."""
    return df.orderBy(*order_by, F.spark_partition_id())


def with_row_index(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index ordered by `order_by`, which must have no ties. Also returns the row count."""
    indexed = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _PARTITION_ID_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partitions = sorted(
        indexed.groupBy(_PARTITION_ID_COLUMN)
        .agg(F.count("*").alias("rows"), F.min(output_col).alias("first_id"))
        .collect()
    )
    starts = list(accumulate((partition.rows for partition in partitions), initial=0))
    offsets = {
        partition[_PARTITION_ID_COLUMN]: start - partition.first_id
        for partition, start in zip(partitions, starts)
    }
    return (
        indexed.withColumn(
            output_col, F.col(output_col) + _lookup_by_partition(offsets)
        ).drop(_PARTITION_ID_COLUMN),
        starts[-1],
    )


def with_ntile(
    df: DataFrame, order_by: Sequence[Column], num_tiles: int, output_col: str
) -> DataFrame:
    """Add a global SQL NTILE. Tiles are numbered from 1 and differ in size by at most one, larger ones first."""
    indexed, row_count = with_row_index(df, order_by, output_col)
    tile_size, remainder = divmod(row_count, num_tiles)
    row_index = F.col(output_col)
    tile = F.when(
        row_index < remainder * (tile_size + 1),
        truncating_divide(row_index, tile_size + 1),
    ).otherwise(truncating_divide(row_index - remainder, max(tile_size, 1)))
    return indexed.withColumn(output_col, (tile + 1).cast("int"))


def with_ntiles(
    df: DataFrame, measures: Mapping[str, str], key: str, num_tiles: int
) -> DataFrame:
    """Like `with_ntile` for several measures, each sorted ascending with nulls last, then by the unique `key`.

    `measures` maps output columns to measure columns. Only the measures and keys are sorted, to find each
    tile's lower boundary; the full rows are then compared with those boundaries without a shuffle.
    """
    stored = store(df)
    measure_cols = list(measures.values())
    unpivoted = stored.frame.select(
        F.posexplode(F.array(*measure_cols)).alias("measure", "value"),
        F.col(key).alias("key"),
    )
    indexed, _ = with_row_index(
        unpivoted,
        [F.col("measure"), F.asc_nulls_last("value"), F.col("key")],
        "position",
    )
    tile_size, remainder = divmod(stored.rows, num_tiles)
    tile_starts = [
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    ]
    boundaries = indexed.filter(
        (F.col("position") % max(stored.rows, 1)).isin(tile_starts)
    ).collect()

    def is_at_or_after(value: Column, boundary: Row) -> Column:
        is_after = (
            F.lit(False)
            if boundary.value is None
            else value.isNull() | (value > boundary.value)
        )
        return (
            is_after | (value.eqNullSafe(boundary.value) & (F.col(key) >= boundary.key))
        ).cast("int")

    def assign_tile(index: int) -> Column:
        return sum(
            (
                is_at_or_after(F.col(measure_cols[index]), row)
                for row in boundaries
                if row.measure == index
            ),
            F.lit(1),
        )

    return stored.frame.withColumns(
        {name: assign_tile(index) for index, name in enumerate(measures)}
    )


def with_descending_rank(
    df: DataFrame, value_col: str, key: str, output_col: str
) -> DataFrame:
    """Add a global SQL RANK by the numeric `value_col`, descending with nulls first. Ties share a rank and leave a gap.

    The unique `key` lets a large group of ties span several partitions. A row's rank is its position, or for a
    tied value the position of its first row.
    """
    indexed, row_count = with_row_index(
        df, [F.desc_nulls_first(value_col), F.col(key)], output_col
    )
    value_stats = indexed.groupBy(value_col).agg(
        F.min(output_col).alias("_first"), F.count("*").alias("rows")
    )
    ties = Stored(
        value_stats.filter(F.col("rows") > 1).drop("rows"),
        row_count // 2,
        row_count // 2 * _TIE_BYTES,
        {},
    )
    return (
        join_lookup(indexed, ties, [value_col], "left")
        .withColumn(output_col, F.coalesce("_first", output_col) + 1)
        .drop("_first")
    )


def with_count_rank(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add a SQL RANK by a column of row counts, descending, without shuffling the full rows. Reads `df` twice.

    Counts that sum to N have at most sqrt(2N) distinct values, 1.4 million for a trillion rows. That
    bounds the size of both the window and the broadcast.
    """
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = df.groupBy(count_col).agg(
        (F.coalesce(F.sum(F.count("*")).over(preceding_window), F.lit(0)) + 1).alias(
            output_col
        )
    )
    return df.join(F.broadcast(ranks), count_col)


def with_leads_and_running_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    leads: Mapping[str, str],
    running_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate rows and add lead values and running counts per group. Only duplicates may tie on `order_by`.

    `leads` maps output columns to the non-null columns whose next value they take. `running_counts` maps output
    columns to conditions that are counted up to and including the current row. Non-skewed groups cost one
    shuffle; only hot groups are range-partitioned.
    """
    counts = running_counts or {}
    return apply_per_group(
        df,
        keys,
        ordinary=lambda rows: _apply_group_windows(
            rows.distinct(), keys, order_by, leads, counts
        ),
        hot=lambda rows: _apply_range_partitioned_windows(
            rows.distinct(), keys, order_by, leads, counts
        ),
    )


def _apply_group_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    leads: Mapping[str, str],
    counts: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns(
        {name: F.lead(column).over(window) for name, column in leads.items()}
        | {
            name: F.count_if(condition).over(running_window)
            for name, condition in counts.items()
        }
    )


def _apply_range_partitioned_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    leads: Mapping[str, str],
    counts: Mapping[str, Column],
) -> DataFrame:
    partition_keys = [*keys, _PARTITION_ID_COLUMN]
    local_results = materialize(
        _apply_group_windows(
            _partition_by_range(df, [*keys, *order_by]),
            partition_keys,
            order_by,
            leads,
            counts,
        )
    )
    window = Window.partitionBy(*keys).orderBy(_PARTITION_ID_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_values = local_results.groupBy(*partition_keys).agg(
        *(
            F.lead(F.min_by(column, F.struct(*order_by))).over(window).alias(f"_{name}")
            for name, column in leads.items()
        ),
        *(
            F.coalesce(F.sum(F.max(name)).over(preceding_window), F.lit(0)).alias(
                f"_{name}"
            )
            for name in counts
        ),
    )
    return (
        join_lookup(local_results, boundary_values, partition_keys)
        .withColumns({name: F.coalesce(name, f"_{name}") for name in leads})
        .withColumns({name: F.col(name) + F.col(f"_{name}") for name in counts})
        .select(*df.columns, *leads, *counts)
    )


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn(
        _PARTITION_ID_COLUMN, F.spark_partition_id()
    )


def find_range_index(value: Column, starts: Sequence[int]) -> Column:
    """Binary search the ascending `starts` for the index of the last entry <= `value`, or 0 if there is none."""
    steps = F.lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(long_array(starts), idx + step) <= value, idx + step
        ).otherwise(idx),
    )


def long_array(numbers: Iterable[int]) -> Column:
    """Build a constant array of longs. Parsing one SQL expression is far faster than building a literal per number."""
    return F.expr(f"array({', '.join(f'{number}L' for number in numbers)})")


def _lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up a value by partition ID, from a constant array with one entry per shuffle partition."""
    return long_array(
        values.get(index, 0) for index in range(max(values, default=0) + 1)
    )[F.col(_PARTITION_ID_COLUMN)]
