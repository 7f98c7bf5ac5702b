"""Build an inverted index from text files and write `word<TAB>{{file:n},...}` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import JobResult, collect_counters
from tallyhouse.operators.ordered import sort_by_key
from tallyhouse.operators.tokens import drop_stop_words
from tallyhouse.plans.text.index import (
    build_all_postings,
    compute_index_counters,
    format_index,
)
from tallyhouse.sinks.text import sink_key_value_text
from tallyhouse.sources import Paths
from tallyhouse.sources.text import scan_stop_list, scan_text_with_file
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import materialize


def write_inverted_index(
    lines_df: DataFrame,
    stop_words_df: DataFrame,
    output: str,
    max_postings: int | None = None,
) -> JobResult:
    """Index (file_name, line) rows in one pass and write the index sorted by word in byte order.

    Posting lists longer than `max_postings`, if set, are split across consecutive lines.
    """
    Location(lines_df.sparkSession, output).require_absent()
    postings_df = materialize(build_all_postings(lines_df))
    index_df = materialize(
        format_index(drop_stop_words(postings_df, stop_words_df), max_postings)
    )
    sort_cols = ["word", "part"] if max_postings else ["word"]
    sink_key_value_text(sort_by_key(index_df, *sort_cols), "word", "postings", output)
    counters = collect_counters(compute_index_counters(postings_df, stop_words_df))
    return JobResult(index_df.select("word", "postings"), counters)


def run_inverted_index(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    stop_list_path: str | None = None,
    max_postings: int | None = None,
) -> JobResult:
    """Index text files, identifying each by its base name and excluding stop words."""
    lines_df = scan_text_with_file(spark, inputs)
    stop_words_df = scan_stop_list(spark, stop_list_path)
    return write_inverted_index(lines_df, stop_words_df, output, max_postings)
