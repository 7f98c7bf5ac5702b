"""Tests for the topic model's matrix factorization across multiple blocks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tallyhouse.plans.text import FILE_KEY_COLUMNS, topics
from tests.support import shuffle_sizes


@pytest.fixture
def counts(spark) -> DataFrame:
    """Return word counts for 300 files that share the same 300 words at varying frequencies."""
    return spark.range(300 * 300).selectExpr(
        "string(id % 300) as word",
        "'shelf' as folder",
        "string(id div 300) as file_name",
        "1 + pmod(xxhash64(id), 1000) as n",
    )


def compute_word_factors(counts: DataFrame) -> np.ndarray:
    _, word_factors_df = topics.factorize(
        counts, counts.select(*FILE_KEY_COLUMNS).distinct(), topics=2, iterations=2
    )
    return np.array([row.factors for row in sorted(word_factors_df.collect())])


def test_postings_are_shuffled_at_most_once(spark, counts, as_on_a_cluster):
    with shuffle_sizes(spark) as sizes:
        assert compute_word_factors(counts).shape == (300, 2)
    assert sizes and sum(size > 200_000 for size in sizes.values()) <= 1


def test_factors_are_independent_of_postings_chunk_size(counts, monkeypatch):
    baseline_factors = compute_word_factors(counts)
    monkeypatch.setattr(topics, "_POSTINGS_PER_PART", 70)
    assert np.allclose(compute_word_factors(counts), baseline_factors)
