"""Sessionization: grouping events into sessions separated by inactivity gaps.

A span is a row with `first_at` and `last_at`. Events are pre-aggregated to one span per time bucket
as wide as the maximum gap. The rows per key are then bounded by the time range rather than the
event count, so a standard window can merge them even for skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.times import interval, time_bucket


def bucket_into_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Aggregate events into one span per key and time bucket, with the event count `n`."""
    buckets = events.groupBy(*keys, time_bucket(time_col, max_gap).alias("_slot"))
    spans = buckets.agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        count("*").alias("n"),
    )
    return spans.drop("_slot")


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, **measures: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap` apart, aggregating `measures`."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_after_pause", col("first_at") > previous_end + interval(max_gap)
        )
        .withColumn("_pauses", count_if("_after_pause").over(window))
        .groupBy(*keys, "_pauses")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .drop("_pauses")
    )
