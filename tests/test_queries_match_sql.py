"""Test that every query with an exact result returns the same rows as its reference SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

import tallyhouse
from tallyhouse.catalog import discover_queries
from tallyhouse.plain_sql import load_sql
from tallyhouse.session import session_settings
from tests.support import assert_matches_sql, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(
    path.stem
    for path in Path(tallyhouse.__file__).parent.rglob("*.sql")
    if path.stem in QUERIES
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), load_sql(name), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_non_default_settings(
    spark, awkward_dir, as_on_a_cluster, name
):
    assert run_sql(
        load_sql(name), awkward_dir
    ).num_rows, "the rows must exercise the query"
    non_default_settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, non_default_settings):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), load_sql(name), awkward_dir
        )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_estimates_and_models_handle_empty_tables(spark, empty_dir, name):
    expected_row_count = 1 if name == "approx_vocabulary_size" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_count
