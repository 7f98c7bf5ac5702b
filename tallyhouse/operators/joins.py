"""Joins that tolerate key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.storage.scratch import materialize


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate that has one row per join key.

    In a direct join the aggregate would keep its partitioning, preventing adaptive query execution
    from splitting a hot key in `df`, so it is materialized first. If it is small, Spark broadcasts
    it and `df` is not shuffled; otherwise both sides are shuffled and skewed partitions are split.
    """
    return df.join(materialize(aggregate_df), list(keys), how)
