"""Test the generic operators against built-in Spark operations or hand-computed results."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    last,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallyhouse.operators import graphs, maps, tokens
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.neighbours import nearest_by_cosine
from tallyhouse.operators.ordered import (
    next_non_null,
    previous_non_null,
    row_number,
    running_sum,
    with_window_measures,
    sort_by_key,
)
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.session import session_settings
from tests.support import assert_same_rows, get_final_plan, to_tuples


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_builtin_window_functions(table, as_on_a_cluster, keys):
    rng = random.Random(3)
    groups = ["hot"] * 9 + [None, None, "a", "z"]
    data = [
        (rng.choice(groups), n, rng.choice([None] * 40 + [-3, 5])) for n in range(300)
    ]
    df = table(data, "key string, n int, value int")

    actual_df = with_window_measures(
        df,
        keys,
        [desc("n")],
        position=row_number(),
        total=running_sum("value"),
        before=previous_non_null("value"),
        after=next_non_null("value"),
    )

    window = Window.partitionBy(*keys).orderBy(desc("n"))
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        zeroifnull(F.sum("value").over(window)),
        last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(actual_df, expected_df)


def test_sort_by_key_orders_by_bytes(table):
    df = table(
        [(text,) for text in ["😀", "～", "a", "B", "2,", "10,", ""]], "key string"
    )
    assert [row.key for row in sort_by_key(df, "key").collect()] == [
        *("", "10,", "2,", "B", "a", "～", "😀")
    ]


def test_sort_by_key_spreads_duplicate_keys_across_partitions(spark, as_on_a_cluster):
    duplicates_df = spark.range(8000, numPartitions=8).select(
        (col("id") < 0).alias("key")
    )
    partition_sizes = Counter(
        to_tuples(sort_by_key(duplicates_df, "key").select(spark_partition_id()))
    )
    assert max(partition_sizes.values()) <= 2000


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("key", col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [desc("id")], 2)
    assert_same_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "Partial" in get_final_plan(top_df).split("Exchange")[-1]


def test_top_n_per_group_with_large_limit(spark):
    top_df = top_n_per_group(
        spark.range(1500).withColumn("key", lit(0)), ["key"], ["id"], 1200
    )
    assert_same_rows(top_df, [(n, 0, n + 1) for n in range(1200)])


def test_join_aggregate_uses_skew_join_when_broadcast_is_disabled(
    spark, as_on_a_cluster
):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_settings):
        assert "skew=true" in get_final_plan(
            join_aggregate(df, df.groupBy("key").count(), ["key"])
        )


def test_merged_maps_can_be_merged_again(table):
    partial_totals = [
        {"drinks": 10.1},
        {"chips": 11.1},
        {"chips": 12.1},
        {"drinks": 13.1},
        {},
        None,
    ]
    df = table(
        [("shop1", totals) for totals in partial_totals],
        "shop string, totals map<string, double>",
    )
    merged_df = maps.merge_sum_maps(df, "shop", "totals")
    assert to_tuples(merged_df) == [("shop1", {"chips": 23.2, "drinks": 23.2})]
    remerged_df = maps.merge_sum_maps(merged_df.union(df), "shop", "totals")
    assert to_tuples(remerged_df) == [("shop1", {"chips": 46.4, "drinks": 46.4})]


def test_merge_sum_maps_preserves_bigint_values(table):
    df = table(
        [("w", {"a": 2**53}), ("w", {"a": 1, "b": 1})],
        "k string, m map<string, bigint>",
    )
    assert to_tuples(maps.merge_sum_maps(df, "k", "m")) == [
        ("w", {"a": 2**53 + 1, "b": 1})
    ]


def test_canonical_map_key_ignores_entry_order(table):
    data = [({"Hello": 1.3, "GoodBye": 1.4},), ({"GoodBye": 1.4, "Hello": 1.3},), ({},)]
    keys_df = maps.with_canonical_map_key(
        table(data, "m map<string, double>"), "m"
    ).drop("m")
    assert_same_rows(keys_df.distinct(), [("{{GoodBye:1.4},{Hello:1.3}}",), ("{}",)])


def test_chunked_map_rendering_matches_unchunked_result(table, as_on_a_cluster):
    entries = [("wide", f"{{{number}}}", number) for number in range(25)] + [
        ("narrow", "", 1)
    ]
    df = table(entries, "k string, entry string, n int")
    expected_df = maps.render_sorted_map(
        maps.nest_entries(df, "k", "entry", "n", "m"), "m", "m"
    )
    assert_same_rows(
        maps.render_entries(df, "k", "entry", "n", "m", per_part=2), expected_df
    )


def test_tokenize_removes_stop_words_and_preserves_order(table):
    lines_df = table(
        [(1, "The cat, the dog"), (2, "the"), (3, "b a b")], "line_no int, line string"
    )
    stop_words_df = table([("the",), ("Dog",)], "word string")
    sequences_df = tokens.tokenize_without_stop_words(lines_df, stop_words_df)
    assert_same_rows(sequences_df, [(["cat", "dog"],), (["b", "a", "b"],)])


def test_connected_components_of_long_path_star_and_self_loop(table):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(599, n) for n in range(500, 550)]
        + [(900, 900)]
    )
    expected = [(n, 0, 201) for n in range(201)] + [
        (n, 500, 51) for n in [*range(500, 550), 599]
    ]
    components_df = graphs.connected_components(table(edges, "source int, target int"))
    assert_same_rows(components_df, [*expected, (900, 900, 1)])


@pytest.mark.parametrize("edges_per_part", [1, 100])
def test_page_rank_of_star_graph_with_and_without_hub_splitting(
    table, monkeypatch, edges_per_part
):
    monkeypatch.setattr(graphs, "_EDGES_PER_PART", edges_per_part)
    edges_df = table(
        [("hub", leaf, 1) for leaf in "abc"], "source string, target string, weight int"
    )
    expected = [("hub", 3, 0.375), *((leaf, 1, 0.625 / 3) for leaf in "abc")]
    assert_same_rows(graphs.page_rank(edges_df, iterations=2, damping=0.5), expected)


def test_page_rank_iterations_do_not_shuffle_or_sort_edges(table, monkeypatch):
    original_materialize = graphs.materialize
    plans = []

    def spy_materialize(df):
        plans.append(get_final_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(graphs, "materialize", spy_materialize)
    graphs.page_rank(
        table([("a", "b", 1)], "source string, target string, weight int"), 1
    )
    edge_side_plan = plans[-1].split("SortMergeJoin")[1].split("InMemoryRelation")[0]
    assert "InMemoryTableScan" in edge_side_plan
    assert "Exchange" not in edge_side_plan and "Sort" not in edge_side_plan


def test_forest_roots_of_deep_chain(table):
    nodes = [(0, None), *((n, n - 1) for n in range(1, 300)), (-1, None)]
    roots_df = graphs.find_forest_roots(table(nodes, "node int, parent int"))
    assert_same_rows(roots_df, [*((n, 0, n) for n in range(300)), (-1, -1, 0)])


def test_earliest_arrivals_follow_edges_in_time_order(table):
    start_nodes_df = table([("a", 5)], "node string, reached_at int")
    # The direct edge reaches c too late to continue to d; the path via b arrives in time.
    edges = [("a", "c", 9), ("a", "b", 5), ("b", "c", 6), ("c", "d", 7)]
    edges += [("a", "e", 4), ("d", "a", 8)]
    edges_df = table(edges, "source string, target string, time int")
    arrivals_df = graphs.compute_earliest_arrivals(start_nodes_df, edges_df)
    assert_same_rows(arrivals_df, [("a", 5), ("b", 5), ("c", 6), ("d", 7)])


def test_earliest_arrivals_use_shortcut_edges_on_long_chain(table):
    edges = [(n, n + 1, n // 2) for n in range(120)] + [(120, 121, 3), (121, 122, 500)]
    start_nodes_df = table([(0, 0)], "node int, reached_at int")
    arrivals_df = graphs.compute_earliest_arrivals(
        start_nodes_df, table(edges, "source int, target int, time int"), 1
    )
    assert_same_rows(arrivals_df, [(0, 0), *((n + 1, n // 2) for n in range(120))])


def test_nearest_by_cosine_finds_neighbours_not_top_ranked_on_any_feature(table):
    rng = random.Random(5)
    vectors = {item: [rng.random() + 0.1 for _ in range(4)] for item in range(12)}
    rows = [
        (item, *entry)
        for item, vector in vectors.items()
        for entry in enumerate(vector)
    ]

    def cosine_similarity(item: int, other: int) -> float:
        dot = sum(left * right for left, right in zip(vectors[item], vectors[other]))
        return dot / math.hypot(*vectors[item]) / math.hypot(*vectors[other])

    weights_df = table(rows, "item int, feature int, weight double")
    neighbours_df = nearest_by_cosine(weights_df, limit=1)
    expected = [
        max((cosine_similarity(a, b), a, b) for b in vectors if b != a) for a in vectors
    ]
    assert_same_rows(neighbours_df.select("similarity", "item", "other"), expected)
