"""Text file sinks.

Every sink fails if the output directory exists. It writes to a hidden staging directory and renames
it on success, so an interrupted run leaves no output directory and can safely be retried. Sort
order is preserved across part files when they are read in name order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from tallyhouse.storage.files import Location


def sink_text_lines(
    df: DataFrame, line: Column | str, path: str, line_sep: str = "\n"
) -> None:
    """Write one `line` per row, each terminated by `line_sep`."""
    with Location(df.sparkSession, path).created_atomically() as staging_dir:
        df.select(line).write.text(str(staging_dir), lineSep=line_sep)


def _to_text(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit("null"))


def sink_key_value_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write one `key<TAB>value` line per row."""
    sink_text_lines(df, concat(_to_text(key), lit("\t"), _to_text(value)), path)


def sink_tuple_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write one `(key,value)` line per row."""
    line = concat(lit("("), _to_text(key), lit(","), _to_text(value), lit(")"))
    sink_text_lines(df, line, path)
