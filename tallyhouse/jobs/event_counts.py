"""Count XML log records by an element's value and write `value<TAB>n` lines."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.jobs import JobResult, collect_counters
from tallyhouse.operators.ordered import sort_by_key
from tallyhouse.plans.logs.records import count_by_element, compute_event_counters
from tallyhouse.sinks.text import sink_key_value_text
from tallyhouse.sources import Paths
from tallyhouse.sources.tagged import scan_tagged_records
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import materialize


def run_event_counts(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    start_tag: str,
    end_tag: str,
    element: str,
    strict: bool = False,
) -> JobResult:
    """Count tag-delimited records by the text of `element` and write the counts sorted by value.

    Records missing the element are counted but not written. With `strict`, they fail the job.
    """
    Location(spark, output).require_absent()
    records_df = scan_tagged_records(spark, inputs, start_tag, end_tag)
    counts_df = materialize(
        count_by_element(records_df, element, "fail" if strict else "null")
    )
    sink_key_value_text(sort_by_key(counts_df.dropna(), "value"), "value", "n", output)
    return JobResult(counts_df, collect_counters(compute_event_counters(counts_df)))
