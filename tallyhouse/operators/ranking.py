"""Operators for selecting the top N rows or the latest row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct

from tallyhouse.operators.ordered import row_number, with_window_measures


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group by `order`, with a 1-based rank in `place`.

    No task processes a whole group: Spark's window group limit optimization trims each group to
    `limit` rows before the shuffle. Limits above its threshold use a range-partitioned window.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        window = Window.partitionBy(*keys).orderBy(*order)
        ranked = df.withColumn("place", F.row_number().over(window))
    else:
        ranked = with_window_measures(df, keys, order, place=row_number())
    return ranked.filter(col("place") <= limit).withColumn(
        "place", col("place").cast("int")
    )


def argmax(column: str, score: str) -> Column:
    """Aggregate to the `column` value with the highest `score`; ties go to the smallest value."""
    return min_by(column, struct(-col(score), column))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `version` for each key, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*version)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def filter_new_or_updated(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return rows that are missing from, or newer than, `existing_df`, which must be unique by key."""
    existing_version = col("known_version")
    versions = existing_df.select(*keys, struct(*version).alias("known_version"))
    return (
        df.join(versions, list(keys), "left")
        .filter(existing_version.isNull() | (struct(*version) > existing_version))
        .drop("known_version")
    )
