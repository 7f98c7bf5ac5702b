"""Aggregate sales files into a report of `shop<TAB>{{category:total},...}` lines."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyhouse.jobs import JobResult, collect_counters
from tallyhouse.plans.sales.parsing import DOUBLE
from tallyhouse.plans.sales.totals import (
    select_category_totals,
    count_lines_by_status,
    aggregate_sales_lines,
    write_sales_report,
)
from tallyhouse.sources import Paths
from tallyhouse.sources.text import scan_text_lines
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import materialize


def run_sales_totals(
    spark: SparkSession, inputs: Paths, output: str, amount_type: str = DOUBLE
) -> JobResult:
    """Sum sales by shop and category and count rejected lines in a single pass."""
    Location(spark, output).require_absent()
    aggregated_df = materialize(
        aggregate_sales_lines(scan_text_lines(spark, inputs), amount_type)
    )
    write_sales_report(aggregated_df, output)
    return JobResult(
        select_category_totals(aggregated_df),
        collect_counters(count_lines_by_status(aggregated_df)),
    )
