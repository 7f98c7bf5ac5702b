"""Test cross-cutting properties: mergeable partial results and scalable query plans."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import xxhash64

from tallyhouse.catalog import discover_queries
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.operators.maps import merge_sum_maps
from tallyhouse.plans.sales.totals import sales_totals
from tallyhouse.plans.text.index import (
    build_all_postings,
    build_inverted_index,
    format_index,
)
from tallyhouse.sources.tables import read_table
from tests.support import get_final_plan, to_tuples

QUERIES = discover_queries()


def assert_merged_halves_match_full_result(
    transform, lines_df, key: str, map_column: str
) -> None:
    in_first_half = xxhash64("line_no") > 0
    partials_df = transform(lines_df.filter(in_first_half)).union(
        transform(lines_df.filter(~in_first_half))
    )
    assert dict(to_tuples(merge_sum_maps(partials_df, key, map_column))) == dict(
        to_tuples(transform(lines_df))
    )


def test_merged_partial_sales_totals_match_full_result(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "shop_feed_lines")
    compute_decimal_totals = partial(sales_totals, amount_type=MONEY_TYPE)
    assert_merged_halves_match_full_result(
        compute_decimal_totals, lines_df, "shop", "totals"
    )


def test_merged_partial_indexes_match_full_result(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "text_lines")
    stop_words_df = read_table(spark, awkward_dir, "stop_list")

    def build_index(df):
        return build_inverted_index(df, stop_words_df).drop("part")

    assert_merged_halves_match_full_result(build_index, lines_df, "word", "postings")


@pytest.mark.parametrize("name", ["word_count", "word_count_alnum", "count_by_element"])
def test_counts_use_partial_aggregation_one_shuffle_and_no_python_udfs(
    spark, data_dir, name
):
    plan = get_final_plan(QUERIES[name](spark, data_dir))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_count" in before_shuffle
    assert "Python" not in plan and "Arrow" not in plan


def test_sales_totals_parse_once_and_shuffle_once(spark, data_dir):
    plan = get_final_plan(QUERIES["sales_totals"](spark, data_dir))
    assert plan.count("split(") == plan.count("Exchange") == 1


def test_oversized_posting_list_is_chunked_or_rejected_before_formatting(table):
    lines_df = table([("x", name, 1, "cat") for name in "abcde"], "text_lines")
    index_df = build_inverted_index(lines_df, table([], "stop_list"), max_postings=2)
    assert {
        row.part: "".join(sorted(row.postings)) for row in index_df.collect()
    } == dict(enumerate(["ab", "cd", "e"]))
    assert (
        len(format_index(build_all_postings(lines_df), max_bytes=31).first().postings)
        == 31
    )
    with pytest.raises(ValueError, match="'cat' would take 31 bytes.*--max-postings"):
        format_index(build_all_postings(lines_df), max_bytes=30)


def test_sales_lines_are_parsed_once_with_column_pruning(spark, data_dir):
    plan = get_final_plan(QUERIES["sales_daily_trend"](spark, data_dir))
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_search_filters_to_query_terms_before_shuffle(spark, data_dir):
    plan = get_final_plan(QUERIES["search_all_words"](spark, data_dir))
    first_stage = plan.split("text_lines.parquet")[0].rsplit("Exchange", 1)[1]
    assert "BroadcastHashJoin" in first_stage and "LeftSemi" in first_stage
