"""Helpers for running Python functions in Spark tasks with bounded memory."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 512 * 2**10
_SLICE_BYTES = 2 * 2**20
_MAX_SLICE_ROWS = 4096
_MAX_CACHE_KEY_LENGTH = 48
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    The default 64 MB batch is held off-heap by both the JVM and each Python worker. The setting
    cannot be restored afterwards because Spark reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def _slice_batches(batches: Iterable[pa.Array | pa.RecordBatch]) -> Iterator:
    """Split potentially large Arrow batches into slices of about 2 MB."""
    for batch in batches:
        n_slices = max(round(batch.nbytes / _SLICE_BYTES), 1)
        step = min(len(batch) // n_slices + 1, _MAX_SLICE_ROWS)
        for offset in range(0, len(batch), step):
            yield batch.slice(offset, step)


def _coalesce_batches(batches: Batches) -> Batches:
    """Coalesce small batches into batches of up to about 2 MB."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(b.nbytes for b in buffer) > _SLICE_BYTES - _BATCH_BYTES / 2:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def map_slices(
    func_factory: Callable[[], Callable[..., Iterable]], result_type: str, *cols: Column
) -> Column:
    """Compute a column with an Arrow UDF that processes one slice of rows at a time.

    `func_factory` is called once per task. The function it returns takes one Arrow array per
    column in `cols` and returns one value per row.
    """
    _limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch_slice in _slice_batches(batches):
            yield pa.array(list(func(*batch_slice.flatten())), arrow_type)

    return compute(struct(*cols))


def map_rows(
    func_factory: Callable[[], Callable], result_type: str, *cols: Column
) -> Column:
    """Like `map_slices`, but the function is called once per row with Python values."""

    def apply_per_row(func: Callable, *arrays: pa.Array) -> Iterable:
        return map(func, *(array.to_pylist() for array in arrays))

    return map_slices(
        lambda: partial(apply_per_row, func_factory()), result_type, *cols
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition through a generator function, in record batches of bounded size."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(_slice_batches(_coalesce_batches(batches))), schema
    )


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream the rows of each partition through a generator function that yields tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        buffer, buffer_bytes = [], 0
        for result in func(input_rows):
            buffer.append(result)
            buffer_bytes += sum(map(sys.getsizeof, result))
            if buffer_bytes >= _SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return map_batches(df, process_partition, schema)


class BoundedCache(dict):
    """Memoize `func` for the first `capacity` keys, with no eviction: common words appear early."""

    def __init__(self, func: Callable, capacity: int) -> None:
        self._function, self._capacity = func, capacity

    def __missing__(self, key: str | bytes) -> object:
        result = self._function(key)
        if len(self) < self._capacity and len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result
