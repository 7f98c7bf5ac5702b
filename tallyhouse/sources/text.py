"""Readers for plain or compressed line-oriented text files. Directories are read recursively."""

from __future__ import annotations

import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyhouse.functions.paths import decode_path
from tallyhouse.operators.delimited import PLAIN, Dialect, parse_delimited_records
from tallyhouse.operators.ordered import (
    concat_in_order,
    next_non_null,
    running_sum,
    with_window_measures,
)
from tallyhouse.session import session_settings
from tallyhouse.sources import Paths, to_path_list
from tallyhouse.storage.scratch import materialize

# Compression formats that Spark has no codec for and would otherwise read as plain text.
_UNSUPPORTED_COMPRESSION_PATTERN = r"(?i)\.(xz|lzma|lzo|zip|7z|br)$"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
# Materializing small files only pays off if packing cuts the task count by more than this factor.
_MIN_PACKING_FACTOR = 4


def small_file_packing(spark: SparkSession) -> AbstractContextManager:
    """Pack many small files into each task for scans that run inside this context.

    Spark's default file open cost is 4 MB, so it launches a task for every few files no matter how
    small they are. An open cost explicitly set on the session takes precedence.
    """
    return session_settings(
        spark, {_OPEN_COST_KEY: spark.conf.get(_OPEN_COST_KEY, "64k")}
    )


def _materialize_if_small_files(df: DataFrame) -> DataFrame:
    """Eagerly materialize a scan of many small files; return any other scan unchanged."""
    num_partitions = df.rdd.getNumPartitions()
    with small_file_packing(df.sparkSession):
        packed_df = df.select("*")
        should_materialize = (
            num_partitions > _MIN_PACKING_FACTOR * packed_df.rdd.getNumPartitions()
        )
        return materialize(packed_df) if should_materialize else df


def _read(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.text(to_path_list(paths), recursiveFileLookup=True)


def scan_text_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, directories or globs into one row per `line`."""
    return _read(spark, paths).select(col("value").alias("line"))


def scan_text_with_file(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one row per `line`, with the source file's base name as `file_name`."""
    file_name = decode_path("_metadata.file_name").alias("file_name")
    return _materialize_if_small_files(
        _read(spark, paths).select(file_name, col("value").alias("line"))
    )


def scan_stop_list(spark: SparkSession, path: str | None) -> DataFrame:
    """Read each line of a stop word list verbatim as `word`. Return no rows if `path` is None."""
    if path is None:
        return spark.range(0).select(col("id").cast("string").alias("word"))
    return scan_text_lines(spark, path).withColumnRenamed("line", "word")


def scan_text_chunks(
    spark: SparkSession, paths: Paths, separator: str | None
) -> DataFrame:
    """Read one row per separator-delimited chunk, or per file if `separator` is None.

    Each row has the file `path`, the chunk's position (`place`) and its text (`piece`). `place` is
    a struct of the input `split` offset and a `row` number that is consecutive within the split.
    Raises a ValueError naming the file if its compression format is unsupported.
    """
    raw_df = spark.read.text(
        to_path_list(paths),
        wholetext=separator is None,
        lineSep=separator,
        recursiveFileLookup=True,
    )
    if unsupported_files := [
        path
        for path in raw_df.inputFiles()
        if re.search(_UNSUPPORTED_COMPRESSION_PATTERN, path)
    ]:
        raise ValueError(f"there is no codec for {min(unsupported_files)}")
    split_offset = col("_metadata.file_block_start").alias("split")
    return raw_df.select(
        decode_path("_metadata.file_path").alias("path"),
        struct(split_offset, monotonically_increasing_id().alias("row")).alias("place"),
        col("value").alias("piece"),
    )


def scan_record_texts(
    spark: SparkSession, paths: Paths, dialect: Dialect = PLAIN
) -> DataFrame:
    """Read each delimited record as `line`, without splitting on quoted or escaped terminators.

    Files are still read in parallel: a running count of quote characters determines whether each
    record terminator falls inside a quoted field.
    """
    if not dialect.protects and dialect.record_end == PLAIN.record_end:
        return scan_text_lines(spark, paths)
    chunks_df = scan_text_chunks(spark, paths, dialect.record_end)
    chunk = col("piece")
    if not dialect.protects:
        return chunks_df.select(chunk.alias("line"))

    file_window = (["path"], ["place"])
    quote_count = running_sum(dialect.enclosing_marks(chunk))
    counted_df = with_window_measures(
        materialize(chunks_df), *file_window, marks=quote_count
    )
    end_position = when(
        (col("marks") % 2 == 0) & ~dialect.escapes_its_end(chunk), col("place")
    )
    return (
        with_window_measures(
            counted_df, *file_window, next_end=next_non_null(end_position)
        )
        .groupBy("path", coalesce(end_position, "next_end"))
        .agg(concat_in_order("piece", "place", dialect.record_end).alias("line"))
        .select("line")
    )


def scan_delimited_records(
    spark: SparkSession,
    paths: Paths,
    schema: str,
    dialect: Dialect = PLAIN,
    strict: bool = True,
) -> DataFrame:
    """Read delimited files using `schema`. See `parse_delimited_records` for the parsing rules."""
    return parse_delimited_records(
        scan_record_texts(spark, paths, dialect), schema, dialect, strict
    )
