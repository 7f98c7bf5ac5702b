"""Helpers to avoid recomputing expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown through it.

    Catalyst inlines a column's expression into every filter it pushes down, so expensive work such
    as parsing would run once per reference. Filters on a generator's output cannot be pushed down.
    """
    return df.withColumn(name, explode(array(expr)))
