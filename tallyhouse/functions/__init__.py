"""Column expressions. All run inside the JVM and work with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column
