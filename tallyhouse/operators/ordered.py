"""Skew-resistant sorting and window functions for groups of any size.

A standard window sends each group to a single task. Here rows are sorted by group and ordering
columns into range partitions ("slices") of roughly equal size, so a skewed group spans many slices.
Each slice evaluates its own window and exchanges only partial aggregates for the groups it shares
with adjacent slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions import as_column
from tallyhouse.storage.scratch import materialize

_SLICE, _ROW, _GROUP = "_slice", "_row", "_group"


def sort_by_key(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort globally across partitions; strings are compared by their UTF-8 bytes.

    Ties are broken by source partition ID so that a heavily repeated sort key is spread across
    tasks.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    return tagged.orderBy(*order, "_origin").drop("_origin")


def concat_in_order(value: Column | str, position: str, separator: str) -> Column:
    """Concatenate a group's strings in `position` order. The caller must bound the group size."""
    structs = collect_list(struct(position, as_column(value).alias("piece")))
    return array_join(sort_array(structs).getField("piece"), separator)


@dataclass(frozen=True)
class _RunningSum:
    value: Column

    def of_slice(self) -> Column:
        return F.sum(self.value)

    def from_other_slices(self, partial_agg: Column, window: WindowSpec) -> Column:
        return F.sum(partial_agg).over(
            window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_row(self, carry_over: Column, window: WindowSpec) -> Column:
        running_window = window.orderBy(_ROW).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return zeroifnull(carry_over) + F.sum(zeroifnull(self.value)).over(
            running_window
        )


@dataclass(frozen=True)
class _NearestNonNull:
    value: Column
    direction: int

    def of_slice(self) -> Column:
        return max_by(
            self.value, when(self.value.isNotNull(), col(_ROW) * self.direction)
        )

    def from_other_slices(self, partial_agg: Column, window: WindowSpec) -> Column:
        return self._last_passed(partial_agg, window, _SLICE)

    def of_row(self, carry_over: Column, window: WindowSpec) -> Column:
        return coalesce(self._last_passed(self.value, window, _ROW), carry_over)

    def _last_passed(self, value: Column, window: WindowSpec, position: str) -> Column:
        order = asc(position) if self.direction > 0 else desc(position)
        preceding_window = window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return last(value, ignorenulls=True).over(preceding_window)


Measure = _RunningSum | _NearestNonNull


def running_sum(value: Column | str) -> Measure:
    """Return the cumulative sum of `value` through the current row, treating nulls as zero."""
    return _RunningSum(as_column(value))


def row_number() -> Measure:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return _RunningSum(lit(1))


def previous_non_null(value: Column | str) -> Measure:
    """Return the nearest non-null `value` before the current row."""
    return _NearestNonNull(as_column(value), direction=1)


def next_non_null(value: Column | str) -> Measure:
    """Return the nearest non-null `value` after the current row."""
    return _NearestNonNull(as_column(value), direction=-1)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, over a window partitioned by `keys` and ordered by `order`.

    With no keys, the whole DataFrame is one group. Null keys form a group like any other value.
    """
    if conflicts := set(measures) & set(df.columns):
        raise ValueError(f"measures cannot replace the columns {sorted(conflicts)}")
    # The lower 33 bits of monotonically_increasing_id are the zero-based row index in a partition.
    row_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    group_key = struct(*keys) if keys else lit(0)
    numbered = sort_by_key(df, *keys, *order).withColumns(
        {_SLICE: spark_partition_id(), _ROW: row_index, _GROUP: group_key}
    )
    # Range partition boundaries are sampled, so materialize before reading the result twice.
    sliced = materialize(numbered)

    if len(sliced.inputFiles()) > 1:
        sliced = _with_carry_over(sliced, keys, measures)
    else:
        sliced = sliced.withColumns({name: lit(None) for name in measures})
    window = Window.partitionBy(_SLICE, *keys)
    measure_cols = [
        measure.of_row(col(name), window).alias(name)
        for name, measure in measures.items()
    ]
    return sliced.select(*df.columns, *measure_cols)


def _with_carry_over(
    sliced: DataFrame, keys: Sequence[str], measures: dict[str, Measure]
) -> DataFrame:
    """Add one column per measure with the value carried over from the group's other slices."""
    # A group that spans slices holds the first row of at least one. Each slice therefore yields at
    # most one such group and two partial aggregates, so both tables can be broadcast at any scale.
    boundary_groups = sliced.filter(col(_ROW) == 0).select(_GROUP)
    boundary_df = (
        sliced.join(broadcast(boundary_groups), _GROUP, "left_semi") if keys else sliced
    )
    partial_aggs = boundary_df.groupBy(_SLICE, _GROUP).agg(
        *(measure.of_slice().alias(name) for name, measure in measures.items())
    )
    window = Window.partitionBy(_GROUP)
    carry_over = partial_aggs.withColumns(
        {
            name: measure.from_other_slices(col(name), window)
            for name, measure in measures.items()
        }
    )
    return sliced.join(broadcast(carry_over), [_SLICE, _GROUP], "left")
