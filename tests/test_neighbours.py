"""Tests of nearest-neighbour search across multiple blocks and with skewed (hot) features."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import collect_list, sort_array

from tallyhouse.operators import neighbours
from tests.support import assert_same_rows, shuffle_sizes, to_tuples

VECTORS_SCHEMA = "item int, feature int, weight double"


def test_hot_feature_does_not_shuffle_all_item_pairs(spark, table):
    rows = [
        row
        for item in range(2000)
        for row in [(item, -1, 1.0), (item, item, 1 + item / 100)]
    ]
    with shuffle_sizes(spark) as sizes:
        actual = to_tuples(
            neighbours.nearest_by_cosine(table(rows, VECTORS_SCHEMA), limit=1)
        )
    assert sorted(row[:2] for row in actual) == [
        (item, int(item == 0)) for item in range(2000)
    ]
    assert 0 < sizes.total() < 2_000_000


def test_multiple_blocks_with_duplicates_and_ties_match_brute_force(table, monkeypatch):
    monkeypatch.setattr(neighbours, "_ITEMS_PER_BLOCK", 50)
    rng = np.random.default_rng(3)
    matrix = (rng.random((200, 150)) < 1 / np.arange(2, 152)) * rng.integers(
        1, 3, (200, 150)
    )
    matrix = matrix[matrix.any(axis=1)]
    matrix = np.vstack([matrix, *[matrix[:2]] * 9])
    rows = [(int(i), int(j), float(matrix[i, j])) for i, j in zip(*matrix.nonzero())]

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)
    expected = [
        (item, int(neighbour), float(similarities[neighbour]), rank)
        for item, similarities in enumerate(cosines)
        for rank, neighbour in enumerate(
            np.argsort(-similarities.round(12), kind="stable")[:3], 1
        )
        if similarities[neighbour] > 0
    ]
    assert_same_rows(
        neighbours.nearest_by_cosine(table(rows, VECTORS_SCHEMA), limit=3), expected
    )


def test_vector_entries_are_shuffled_once(spark, table, as_on_a_cluster):
    weights = np.random.default_rng(8).random((100, 1000)) + 0.1
    rows = [(*index, float(weight)) for index, weight in np.ndenumerate(weights)]
    with shuffle_sizes(spark) as sizes:
        assert (
            neighbours.nearest_by_cosine(table(rows, VECTORS_SCHEMA), limit=2).count()
            == 200
        )
    assert sum(size > weights.nbytes / 2 for size in sizes.values()) == 1


def test_materialized_candidates_are_bounded_by_item_count(table, monkeypatch):
    monkeypatch.setattr(neighbours, "_ITEMS_PER_BLOCK", 10)
    monkeypatch.setattr(neighbours, "_BLOCKS_PER_PASS", 2, raising=False)
    candidate_counts = []
    original_fn = neighbours._best_of_block_pairs

    def record_candidate_count(*args):
        pairs_df = original_fn(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(neighbours, "_best_of_block_pairs", record_candidate_count)
    weights = np.random.default_rng(9).random((80, 6)) + 0.1
    rows = [(*index, float(weight)) for index, weight in np.ndenumerate(weights)]
    assert (
        neighbours.nearest_by_cosine(table(rows, VECTORS_SCHEMA), limit=3).count()
        == 80 * 3
    )
    assert max(candidate_counts) <= 4 * 80 * 3


def test_only_scalar_multiples_are_grouped_as_duplicates(table):
    vectors = [(scale, 2.0 * scale) for scale in (1.0, 2.0, 3.0, 7.0)] + [
        (2.0, 1.0),
        (1.0, 2.000001),
    ]
    rows = [
        (item, *entry)
        for item, vector in enumerate(vectors)
        for entry in enumerate(vector)
    ]
    summaries_df = neighbours._summarize_vectors(table(rows, VECTORS_SCHEMA))
    groups = (
        summaries_df.groupBy("shape").agg(sort_array(collect_list("item"))).collect()
    )
    assert sorted(items for _, items in groups) == [[0, 1, 2, 3], [4], [5]]
