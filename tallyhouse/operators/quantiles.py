"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import running_sum, with_window_measures


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, **percents: int
) -> DataFrame:
    """Return the row count `n` and the values at ranks ceil(n * percent / 100) per non-null key.

    Spark's `percentile` buffers all of a group's values in one task. This builds a histogram
    instead, and uses the cumulative counts to find the ranks that each value covers.
    """
    histogram = df.groupBy(*keys, value).count()
    cumulative = with_window_measures(
        histogram, keys, [value], up_to=running_sum("count")
    )
    group_sizes = cumulative.groupBy(*keys).agg(F.sum("count").alias("n"))

    def percentile(name: str, percent: int) -> Column:
        reaches_rank = col("up_to") * 100 >= col("n") * percent
        return F.min(when(reaches_rank, col(value))).alias(name)

    grouped = join_aggregate(cumulative, group_sizes, keys).groupBy(*keys, "n")
    return grouped.agg(
        *(percentile(name, percent) for name, percent in percents.items())
    )
