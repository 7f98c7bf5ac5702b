"""Shuffle partition sizing based on the estimated in-memory size of the data."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull

from tallyhouse.session import session_settings

_BYTES_PER_TASK = 64 << 20
_BYTES_PER_FIELD = 24


def scoped_shuffle_partitions(df: DataFrame) -> AbstractContextManager:
    """Return a context manager that sets enough shuffle partitions to sort the materialized `df`.

    Adaptive query execution coalesces partitions by compressed size. Repetitive text such as XML
    compresses 10x or more, so a partition of the advisory size would take nearly 1 GB in memory.
    """
    spark = df.sparkSession
    string_sizes = (
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    row_size = sum(string_sizes, lit(_BYTES_PER_FIELD * len(df.columns)).cast("long"))
    num_tasks = ceil(df.agg(zeroifnull(F.sum(row_size))).first()[0] / _BYTES_PER_TASK)
    if num_tasks <= 1:
        return nullcontext()
    num_partitions = str(max(num_tasks, spark.sparkContext.defaultParallelism))
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)
