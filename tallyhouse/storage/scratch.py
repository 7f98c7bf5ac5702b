"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import atexit
import functools
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import session_settings
from tallyhouse.storage.files import Location

_SCRATCH_SETTINGS = {
    # Every step ends in a stored table, after which its shuffle files are of no more use.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_application_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    on_one_machine = context.master.startswith("local")
    if shared := spark.conf.get("spark.checkpoint.dir", None):
        if not on_one_machine and str(Location(spark, shared)).startswith("file:"):
            warnings.warn(
                f"spark.checkpoint.dir is {shared}, which every machine must have mounted"
            )
        return f"{shared.rstrip('/')}/{context.applicationId}"
    if context.getCheckpointDir() is None:
        if not on_one_machine:
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.TemporaryDirectory(
            prefix="tallyhouse-", ignore_cleanup_errors=True
        )
        atexit.register(folder.cleanup)
        context.setCheckpointDir(folder.name)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path in this application's part of the shared folder."""
    return f"{_scope.get() or _get_application_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch tables made inside the block when it ends.

    Incremental jobs wrap each batch in this, so that a long run does not fill the shared folder.
    """
    with Location(spark, _get_application_dir(spark)).temporary_child(
        "batch"
    ) as folder:
        token = _scope.set(str(folder))
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Compute `rows` once, store them, and return the stored table, read with `spark` if given.

    The result survives the loss of executors and has no lineage. Spark also knows its true size,
    so a join broadcasts it only if it is under `spark.sql.autoBroadcastJoinThreshold`. A filter on
    the column `partition_by` reads only the rows that it keeps.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """A block of stored steps, whose tables and shuffle files are gone when it ends."""
    with scratch_scope(spark), session_settings(spark, _SCRATCH_SETTINGS):
        yield


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame store its result in the shared folder, and nothing else."""

    @functools.wraps(step)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, step.__name__.strip("_"))
        with working_tables(spark):
            result = step(rows, *arguments, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
