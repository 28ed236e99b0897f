"""Tests for the distributed operators against simple single-task reference implementations."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import LARGE_SCALE_CONF, assert_same_rows, frame, settings, values
from wardlight.functions.exact import truncating_divide
from wardlight.operators import skew
from wardlight.operators.components import connected_components
from wardlight.operators.effects import fit_crossed_effects
from wardlight.operators.joins import join_lookup
from wardlight.operators.ordering import (
    sort_with_salted_ties,
    with_leads_and_running_counts,
    with_descending_rank,
    with_ntile,
    with_ntiles,
)
from wardlight.operators.pagerank import pagerank
from wardlight.operators.quantiles import order_statistics
from wardlight.session import HOT_KEY_ROWS


@pytest.fixture(autouse=True)
def at_scale(spark):
    with settings(spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "8"}):
        yield


@pytest.fixture
def scores(spark):
    """Return scores where about half the rows tie, so the tied value spans several range partitions."""
    rng = random.Random(0)
    rows = [
        (key, rng.choice([None, 5, 5, 5, rng.randrange(10), rng.randrange(1000)]))
        for key in range(203)
    ]
    return frame(spark, rows, "key int, score int")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows are duplicates of a single hot key."""
    return spark.range(0, 16_000, 1, 16).select(
        F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key")
    )


def largest_partition_fraction(df):
    sizes = values(
        df.withColumn("task", F.spark_partition_id()).groupBy("task").count(), "count"
    )
    return max(sizes) / sum(sizes)


def test_rank_matches_window_function(scores):
    expected = scores.withColumn(
        "place", F.rank().over(Window.orderBy(F.desc_nulls_first("score")))
    )
    assert_same_rows(with_descending_rank(scores, "score", "key", "place"), expected)


@pytest.mark.parametrize("tiles", [1, 4, 300])
def test_ntile_matches_window_function(scores, tiles):
    order = [F.asc_nulls_last("score"), F.col("key")]
    expected = scores.withColumn("tile", F.ntile(tiles).over(Window.orderBy(*order)))
    assert_same_rows(with_ntile(scores, order, tiles, "tile"), expected)


@pytest.mark.parametrize(("tiles", "rows"), [(1, 203), (4, 203), (10, 203), (4, 3)])
def test_ntiles_over_multiple_measures_match_window_function(scores, tiles, rows):
    df = scores.filter(F.col("key") < rows).withColumn("negated", -F.col("score") / 4)
    measures = {"up": "score", "down": "negated"}
    windows = {
        name: Window.orderBy(F.asc_nulls_last(measure), "key")
        for name, measure in measures.items()
    }
    expected = df.withColumns(
        {name: F.ntile(tiles).over(window) for name, window in windows.items()}
    )
    assert_same_rows(with_ntiles(df, measures, "key", tiles), expected)


def test_leads_and_running_counts_match_window_functions(scores):
    window = Window.partitionBy("score").orderBy("key")
    is_even = F.col("key") % 2 == 0
    expected = scores.withColumns(
        {"next": F.lead("key").over(window), "evens": F.count_if(is_even).over(window)}
    )
    assert_same_rows(
        with_leads_and_running_counts(
            scores.union(scores),
            ["score"],
            ["key"],
            {"next": "key"},
            {"evens": is_even},
        ),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_null_safe_join(spark, scores, how):
    lookup = frame(
        spark,
        [(None, "none"), (5, "five"), (5, "again"), (7, "seven")],
        "score bigint, word string",
    )
    expected = scores.join(
        lookup.toDF("other", "word"), F.col("score").eqNullSafe(F.col("other")), how
    ).drop("other")
    assert_same_rows(join_lookup(scores, lookup, ["score"], how), expected)


@pytest.mark.parametrize(
    "small_list", [1 << 20, 0], ids=["hot keys broadcast", "hot keys shuffled"]
)
def test_join_distributes_hot_key_across_partitions(
    spark, skewed, monkeypatch, small_list
):
    monkeypatch.setattr(skew, "_SMALL_LIST_BYTES", small_list)
    with settings(spark, {HOT_KEY_ROWS: "400"}):
        joined = join_lookup(
            skewed, skewed.distinct().withColumn("word", F.lit("x")), ["key"]
        )
        assert largest_partition_fraction(joined) < 0.3 and joined.count() == 16_000


def test_sort_distributes_ties_across_partitions(skewed):
    assert (
        largest_partition_fraction(sort_with_salted_ties(skewed, F.desc("key"))) < 0.3
    )


def test_lookup_is_broadcast_only_if_uncompressed_size_is_within_threshold(
    spark, scores
):
    def has_broadcast_hint(text):
        lookup = scores.select("key", F.lit(text).alias("text"))
        return (
            "broadcast"
            in join_lookup(scores, lookup, ["key"])
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        assert has_broadcast_hint("short")
        assert not has_broadcast_hint("long" * 1000)


def test_order_statistics_match_full_sort(spark):
    rng = random.Random(1)
    cents = [0, 49_999, 50_000, -50_000, -1, 9_999_999_999]
    groups = {
        key: sorted(
            Decimal(rng.choice([*cents, rng.randrange(-(10**6), 10**6)])) / 100
            for _ in range(size)
        )
        for key, size in (("one", 1), ("two", 2), (None, 77), ("many", 500))
    }
    rows = [
        (key, amount) for key, amounts in groups.items() for amount in [*amounts, None]
    ] + [("unbilled", None)]
    positions = {
        "least": lambda n: n * 0,
        "middle": lambda n: truncating_divide(n, 2),
        "greatest": lambda n: n - 1,
    }
    actual = order_statistics(
        frame(spark, rows, "key string, amount decimal(10,2)"),
        ["key"],
        "amount",
        positions,
    )
    assert set(values(actual)) == {
        (key, len(a), a[0], a[len(a) // 2], a[-1]) for key, a in groups.items()
    }


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(2)
    chain = [f"n{i}" for i in rng.sample(range(5000), 1500)]
    edges = list(zip(chain, chain[1:])) + [("hub", f"leaf{i}") for i in range(700)]
    edges += [
        (f"s{rng.randrange(300)}", f"s{rng.randrange(300)}") for _ in range(120)
    ] + [("", "\U0001d49c")]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        labels = values(
            connected_components(
                frame(spark, edges, "a string, b string"), chunk_links=200
            )
        )
    expected = brute_force.components((a, b) for a, b in edges if a != b)
    assert len(labels) == len(dict(labels))
    assert brute_force.groups(dict(labels)) == brute_force.groups(expected)


def test_pagerank_with_hub_cycle_dangling_and_isolated_nodes(spark):
    edges = {(f"leaf{i}", "hub"): i + 1 for i in range(8)}
    edges |= {("hub", f"leaf{i}"): 1 for i in range(6)}
    edges |= {("hub", "dead end"): 3, ("a", "b"): 1, ("b", "a"): 9, ("b", "hub"): 9}
    nodes = sorted({node for edge in edges for node in edge} | {"island"})
    ranks = pagerank(
        frame(spark, [(node,) for node in nodes], "node string"),
        frame(
            spark,
            [(*edge, weight) for edge, weight in edges.items()],
            "a string, b string, weight bigint",
        ),
    )
    assert dict(values(ranks)) == pytest.approx(
        brute_force.pagerank(nodes, edges), rel=1e-3
    )


def test_crossed_effects_with_one_dominant_pair(spark):
    rng = np.random.default_rng(3)
    rows = [
        (f"h{rng.integers(6)}", f"d{rng.integers(25)}", rng.normal())
        for _ in range(300)
    ]
    rows += (
        [("h0", "d0", 2.0)] * 3000
        + [("h1", "d0", -1.0)] * 2000
        + [("alone", "solo", 5.0)]
    )
    effects_a, effects_b = fit_crossed_effects(
        frame(spark, rows, "a string, b string, y double"), penalty=10
    )
    expected_a, expected_b = brute_force.ridge_effects(rows, penalty=10)
    assert dict(values(effects_a, "level", "effect")) == pytest.approx(
        expected_a, abs=2e-3
    )
    assert dict(values(effects_b, "level", "effect")) == pytest.approx(
        expected_b, abs=2e-3
    )
