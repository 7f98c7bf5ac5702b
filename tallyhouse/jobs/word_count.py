"""Word count jobs for text files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.jobs import JobResult
from tallyhouse.operators.ordered import sort_by_key
from tallyhouse.plans.text.counts import word_count, word_count_alnum, word_count_alpha
from tallyhouse.sinks.text import sink_key_value_text, sink_tuple_text
from tallyhouse.sources import Paths
from tallyhouse.sources.text import scan_text_lines
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import materialize


def run_word_count(spark: SparkSession, inputs: Paths, output: str) -> JobResult:
    """Count raw tokens and write `word<TAB>n` lines sorted in byte order."""
    Location(spark, output).require_absent()
    counts_df = materialize(word_count(scan_text_lines(spark, inputs)))
    sink_key_value_text(sort_by_key(counts_df, "word"), "word", "n", output)
    return JobResult(counts_df)


def run_normalized_word_count(
    spark: SparkSession, inputs: Paths, output: str, keep_digits: bool = True
) -> JobResult:
    """Count uppercased words with punctuation removed and write unsorted `(WORD,n)` lines."""
    Location(spark, output).require_absent()
    count_fn = word_count_alnum if keep_digits else word_count_alpha
    counts_df = materialize(count_fn(scan_text_lines(spark, inputs)))
    sink_tuple_text(counts_df, "word", "n", output)
    return JobResult(counts_df)
