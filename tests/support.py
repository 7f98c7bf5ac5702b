"""Helpers for comparing results and reading job output."""

from __future__ import annotations

import fnmatch
import math
import os
import threading
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plain_sql import load_sql
from tallyhouse.storage import scratch

# Disable partition coalescing and auto-broadcast joins so even tiny inputs are fully shuffled.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def run_named_sql(name: str, data_dir: str) -> pd.DataFrame:
    """Run one of the library's SQL queries by name to get input for a brute-force check."""
    return run_sql(load_sql(name), data_dir).to_pandas()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert rows to plain tuples, preserving order."""
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(actual, expected)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of a text output, concatenating its part files in name order."""
    text = b"".join(
        part.read_bytes() for part in sorted(Path(output_dir).glob("part-*"))
    ).decode()
    assert not text or text.endswith("\n")
    return text.split("\n")[:-1]


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    """Write text files at paths relative to `base_dir` and return the directory path."""
    for name, text in files.items():
        path = base_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(base_dir)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_file_sizes(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each shuffle file currently on disk, keyed by file name."""
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for root in manager.localDirsString():
        for directory, _, names in os.walk(root):
            for name in fnmatch.filter(names, "shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[name] = os.path.getsize(f"{directory}/{name}")
    return sizes


@contextmanager
def shuffle_sizes(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is filled on exit with the bytes on disk of each shuffle in the block.

    Deleted shuffles are included. Shuffle file cleanup is disabled for materialized intermediate
    results, and the disk is polled because Spark removes unused shuffles on garbage collection.
    """
    existing = get_shuffle_file_sizes(spark)
    seen = {}
    sizes = Counter()
    finished = threading.Event()

    def poll_shuffle_files() -> None:
        while not finished.wait(0.02):
            seen.update(get_shuffle_file_sizes(spark))

    no_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"
    }
    with patch.dict(scratch._SCRATCH_SETTINGS, no_cleanup_conf), ThreadPoolExecutor(
        1
    ) as pool:
        poller = pool.submit(poll_shuffle_files)
        try:
            yield sizes
        finally:
            finished.set()
        poller.result()
    for name, size in (seen | get_shuffle_file_sizes(spark)).items():
        if name not in existing:
            sizes[name.split("_")[1]] += size
