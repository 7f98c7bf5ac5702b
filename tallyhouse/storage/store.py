"""Parquet tables that an incremental job updates atomically, one batch at a time.

    <root>/<table>/[<partition>=<value>/]version=<id>/part-*.parquet
    <root>/_commits/<number>.json

A batch only adds directories. It becomes visible when its commit file, which lists the active
directories, is renamed into place. A run that stops before then leaves the previous snapshot
readable. A store supports only one writer at a time.

Most updates are appends, whose cost scales with the batch size rather than the table size. A
table's `fold` function merges rows from multiple batches on read and during compaction.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

# A partition is eligible for compaction once it has more version directories than this.
_MAX_FOLDERS = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table definition: its DDL schema, key columns and partition column.

    Rows are shuffled by the partition column before a write, so that tasks do not each write a file
    to every partition. Set `few_partitions` to skip the shuffle for low-cardinality columns.

    `fold` merges rows from any consecutive batches into an equivalent result, e.g. by summing.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partition: str | None = None
    few_partitions: bool = False
    fold: Callable[[Table, DataFrame], DataFrame] | None = None

    @cached_property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.fields.names


@dataclass(frozen=True)
class Append:
    """Append `rows` to a table."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite the given partitions with `rows`, or the whole table by default."""

    table: Table
    rows: DataFrame
    partitions: Collection | None = None


Change = Append | Replace


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    last_batch: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)


class Store:
    """The tables under `root`, as of the latest commit when the store was opened."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._current = _Commit()
        if commit_number := self._latest_number():
            self._current = _Commit(
                **json.loads(self._commit_file(commit_number).read_text())
            )

    @property
    def commits(self) -> int:
        """The number of commits so far."""
        return self._current.number

    @property
    def last_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._current.last_batch

    def holds(self, table: Table) -> bool:
        """Return whether the table has ever been committed, even if empty."""
        return table.name in self._current.folders

    def partitions(self, table: Table) -> set[str]:
        """Return the values of the table's non-empty partitions as strings."""
        return {path.split("/")[0].partition("=")[2] for path in self._folders(table)}

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read a table's committed rows, optionally limited to the given partitions."""
        return self._read(table, self._folders(table, partitions))

    def commit(self, *changes: Change, batch: int | None = None) -> None:
        """Write the changes, at most one per table, and commit them atomically."""
        if len({change.table.name for change in changes}) < len(changes):
            raise ValueError("a commit takes one change per table")

        def apply_change(change: Change) -> list[str]:
            return self._apply(change)

        with ThreadPoolExecutor() as pool:
            with_session = inheritable_thread_target(self.spark)
            futures = {
                change.table.name: pool.submit(with_session(apply_change), change)
                for change in changes
            }
        table_dirs = self._current.folders | {
            name: future.result() for name, future in futures.items()
        }

        commit = _Commit(
            self.commits + 1, self.last_batch if batch is None else batch, table_dirs
        )
        with self._commit_file(commit.number).created_atomically() as staging_path:
            staging_path.write_text(json.dumps(asdict(commit)))
        self._current = commit
        log.info("commit %d in %s: %s", commit.number, self.root, list(futures))

    def compact(self, table: Table) -> None:
        """Rewrite the whole table as one directory per partition for the fastest reads."""
        self.commit(Replace(table, self.read(table)))

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned data directories, excluding in-progress writes."""
        active_dirs = {
            f"{table_name}/{path}"
            for table_name, dirs in self._current.folders.items()
            for path in dirs
        }

        def is_at_or_before_commit(path: str) -> bool:
            return (
                int(path.rpartition("version=")[2].split("-")[0])
                <= self._current.number
            )

        all_dirs = self.root.glob("*/version=*") + self.root.glob("*/*/version=*")
        return [
            f"{self.root}/{path}"
            for path in all_dirs
            if path not in active_dirs and is_at_or_before_commit(path)
        ]

    def _commit_file(self, commit_number: int) -> Location:
        return self.root / f"_commits/{commit_number:012d}.json"

    def _latest_number(self) -> int:
        """Find the latest commit by binary search; numbers have no gaps, so no listing is needed."""

        def is_missing(commit_number: int) -> bool:
            return not self._commit_file(commit_number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _folders(self, table: Table, partitions: Collection | None = None) -> list[str]:
        dirs = self._current.folders.get(table.name, [])
        if partitions is None:
            return dirs
        values = (_NULL_PARTITION if value is None else value for value in partitions)
        partition_dirs = {f"{table.partition}={value}" for value in values}
        return [path for path in dirs if path.split("/")[0] in partition_dirs]

    def _read(self, table: Table, dirs: list[str]) -> DataFrame:
        if not dirs:
            null_cols = [
                lit(None).cast(col.dataType).alias(col.name) for col in table.fields
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        table_dir = self.root / table.name
        reader = self.spark.read.schema(table.schema).option("basePath", str(table_dir))
        prefix = table_dir.escaped
        df = reader.parquet(*(f"{prefix}/{path}" for path in dirs)).select(
            table.columns
        )
        return table.fold(table, df).to(table.fields) if table.fold else df

    def _apply(self, change: Change) -> list[str]:
        """Write a change and return the table's directories, oldest first within each partition."""
        table = change.table
        replaced_dirs = set(
            self._folders(table, change.partitions)
            if isinstance(change, Replace)
            else ()
        )
        dirs_by_partition = defaultdict(list)
        for path in self._folders(table) + self._write(table, change.rows):
            if path not in replaced_dirs:
                dirs_by_partition[path.rpartition("/")[0]].append(path)
        return [
            path
            for dirs in dirs_by_partition.values()
            for path in self._compacted(table, dirs)
        ]

    def _compacted(self, table: Table, dirs: list[str]) -> list[str]:
        """Apply size-tiered compaction to a partition and return its resulting directories.

        Finds the first directory that is no larger than all newer ones combined and merges it with
        them, so a large directory is only rewritten once as much new data has arrived. Sizes fall
        geometrically, which keeps the directory count and write amplification logarithmic.
        """
        if len(dirs) <= _MAX_FOLDERS:
            return dirs
        sizes = [(self.root / f"{table.name}/{path}").size() for path in dirs]
        for i, size in enumerate(sizes[:-1]):
            if size <= sum(sizes[i + 1 :]):
                return dirs[:i] + self._write(table, self._read(table, dirs[i:]))
        return dirs

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        version = f"{self.commits + 1:08d}-{uuid.uuid4().hex[:8]}"
        table_dir = self.root / table.name
        df = df.select(*table.columns).to(table.fields)
        partition_cols = [table.partition] if table.partition else []
        if partition_cols and not table.few_partitions:
            # Rebalance to coalesce small partitions and split skewed ones across tasks.
            df = df.hint("rebalance", *partition_cols)
        writer = df.withColumn("version", lit(version)).write.mode("append")
        writer.partitionBy(*partition_cols, "version").parquet(str(table_dir))
        return table_dir.glob("*/" * len(partition_cols) + f"version={version}")


def open_store(spark: SparkSession, root: str | None) -> Store:
    """Open the store at `root`, or a new one in the scratch directory if no root is given."""
    return Store(spark, root or new_scratch_path(spark, "store"))
