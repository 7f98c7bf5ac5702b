"""Compare queries with reference SQL and check the edge-case behavior shared by all operators."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import bpe, queries
from tallyhouse.llm.boilerplate import remove_boilerplate, strip_boilerplate
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.plain_sql import load_sql
from tests.llm.texts import generate_text
from tests.support import assert_same_rows, get_final_plan

CONFLICTING_COLUMN_NAMES = (
    "key row copy seed value size words site n_words N_TOKENS ids score a.b `c".split()
)
OPERATORS = [
    "passages",
    "lines",
    "strip",
    "bpe",
    "licenses",
    "leaks",
    "quality",
    "near",
    "counts",
]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, "substring_dedup"),
        (queries.line_dedup, "line_dedup"),
        (queries.benchmark_leaks, "benchmark_leaks"),
        (queries.license_scan, "base_license_phrases"),
        (queries.quality_rules, "base_quality_rules"),
    ],
)
def test_query_matches_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(load_sql(statement)))
    actual = query(spark, data_dir).toArrow().select(range(expected.num_columns))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(expected) > 0
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def operators(table, byte_bpe, piece_rules) -> dict:
    items_df = table([(1, generate_text(20, "item"))], "item_id long, text string")
    labels_df = table([(0, 1)], "doc_id long, quality int")
    return {
        "passages": remove_repeated_passages,
        "lines": remove_boilerplate,
        "strip": strip_boilerplate,
        "bpe": lambda df: bpe.decode(bpe.encode(df, byte_bpe), byte_bpe),
        "licenses": scan_licenses,
        "leaks": lambda df: drop_contaminated(df, items_df),
        "quality": lambda df: filter_by_quality(df, labels_df),
        "near": drop_near_duplicates,
        "counts": lambda df: count_tokens(df, piece_rules),
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(documents, operators, name):
    assert operators[name](documents([]).withColumn("source", lit("s"))).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_unless_they_collide_with_output_columns(
    documents, operators, name
):
    rows = [
        (0, generate_text(60, 0)),
        (None, generate_text(60, 1)),
        (0, generate_text(60, 2)),
    ]
    base_df = documents(rows).withColumn("source", lit(None).cast("string"))
    wide_df = base_df.select(
        "*", *(lit("extra").alias(column) for column in CONFLICTING_COLUMN_NAMES)
    )
    expected, actual = (operators[name](df).toArrow() for df in (base_df, wide_df))
    assert len(expected) == len(rows)
    assert_same_rows(actual.select(expected.column_names), expected)
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMN_NAMES
        if column.lower() not in expected.column_names
    ]
    assert actual.drop_columns(expected.column_names).to_pylist() == [
        dict.fromkeys(passthrough_columns, "extra")
    ] * len(rows)


@pytest.mark.parametrize(
    ("name", "python_steps"), [("bpe", 2), ("licenses", 0), ("counts", 1)]
)
def test_row_operators_avoid_shuffles_and_evaluate_udfs_once(
    documents, operators, name, python_steps
):
    result_df = operators[name](documents(["some text", "some text"]))
    plan = get_final_plan(result_df.filter(col(result_df.columns[-1]).isNotNull()))
    assert "Exchange" not in plan and plan.count("EvalPython") == python_steps
