"""Sales totals by shop and category, and reporting on rejected input lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from tallyhouse.functions.numbers import repeatable_sum
from tallyhouse.operators.maps import nest_entries, render_entries
from tallyhouse.operators.ordered import sort_by_key
from tallyhouse.plans.sales.parsing import (
    ACCEPTED,
    BAD_LINE,
    DOUBLE,
    MAP_EXCEPTION,
    is_accepted,
    parse_and_validate_lines,
)
from tallyhouse.sinks.text import sink_key_value_text


def aggregate_sales_lines(lines: DataFrame, amount_type: str = DOUBLE) -> DataFrame:
    """Compute totals and counters in one pass, as (status, shop, category, n_lines, total) rows.

    Rejected lines have a null shop and category, so they aggregate to one row per rejection reason.
    """
    sum_fn = repeatable_sum if amount_type == DOUBLE else F.sum
    group_keys = [
        when(is_accepted(), col(name)).alias(name) for name in ("shop", "category")
    ]
    return (
        parse_and_validate_lines(lines, amount_type)
        .groupBy("status", *group_keys)
        .agg(count("*").alias("n_lines"), sum_fn("amount").alias("total"))
    )


def select_category_totals(aggregates: DataFrame) -> DataFrame:
    """Select the accepted (shop, category, total) rows from the sales aggregates."""
    return aggregates.filter(is_accepted()).select("shop", "category", "total")


def sales_totals(lines: DataFrame, amount_type: str = DOUBLE) -> DataFrame:
    """Return one row per shop, with a `totals` map from category to total."""
    totals = select_category_totals(aggregate_sales_lines(lines, amount_type))
    return nest_entries(totals, "shop", "category", "total", "totals")


def write_sales_report(aggregates: DataFrame, output_path: str) -> DataFrame:
    """Write materialized aggregates as `shop<TAB>report` lines sorted by shop; return the rows."""
    report = render_entries(
        select_category_totals(aggregates), "shop", "category", "total", "report"
    )
    sink_key_value_text(sort_by_key(report, "shop"), "shop", "report", output_path)
    return report


def count_lines_by_status(aggregates: DataFrame) -> DataFrame:
    """Pivot (status, n_lines) rows into a single row with one line count per status."""
    counters = [
        zeroifnull(F.sum(when(col("status") == status, col("n_lines")))).alias(
            status.lower()
        )
        for status in (ACCEPTED, BAD_LINE, MAP_EXCEPTION)
    ]
    return aggregates.agg(*counters)


def select_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return rejected lines with their source and `reason`, so the sender can correct them."""
    reason = col("status").alias("reason")
    return validated_lines.filter(~is_accepted()).select(
        "delivery_id", "line_no", "feed", "line", reason
    )
