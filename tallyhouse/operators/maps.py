"""Operators for building, merging, rendering and comparing map columns.

A map column may be a Spark map or an array of two-field (key, value) structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    desc,
    floor,
    inline,
    length,
    lit,
    map_entries,
    map_from_entries,
    octet_length,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import DataType, DoubleType, MapType

from tallyhouse.functions.numbers import double_text, repeatable_sum
from tallyhouse.operators.ordered import (
    concat_in_order,
    row_number,
    with_window_measures,
)
from tallyhouse.storage.scratch import materialize

# Maximum number of entries sorted and rendered together in a single task.
ENTRIES_PER_PART = 100_000
# A task holds several copies of a string while concatenating and writing it; none may reach 2 GB.
MAX_TEXT_BYTES = 256 * 2**20


class MapTooLargeError(ValueError):
    """Raised when a rendered map would exceed the maximum string size."""


def _non_null_entries(df: DataFrame, map_column: str) -> tuple[Column, DataType]:
    """Return the entries whose `key` and `value` are both non-null, along with the value type."""
    data_type = df.schema[map_column].dataType
    if isinstance(data_type, MapType):
        entries = map_entries(map_column)
        key_type = data_type.keyType
        value_type = data_type.valueType
    else:
        entries = col(map_column)
        key_type, value_type = (field.dataType for field in data_type.elementType)
    renamed = entries.cast(
        f"array<struct<key:{key_type.simpleString()},value:{value_type.simpleString()}>>"
    )
    non_null = F.filter(
        renamed, lambda entry: entry.key.isNotNull() & entry.value.isNotNull()
    )
    return non_null, value_type


def nest_entries(
    df: DataFrame, key: str | list[str], entry: str, value: str, map_column: str
) -> DataFrame:
    """Collect one row per (key, entry) into one row per key, with a map from entry to value.

    Each map must fit in a single row. Aggregate first, and keep the data flat if it might not fit.
    """
    entries = sort_array(collect_list(struct(entry, value)))
    return df.groupBy(key).agg(map_from_entries(entries).alias(map_column))


def merge_sum_maps(df: DataFrame, key: str, map_column: str) -> DataFrame:
    """Merge the maps for each `key`, summing the values that share a map key.

    The output is valid input, so partial results can be merged again. Entries are exploded and
    summed first, so skewed keys benefit from map-side aggregation.
    """
    entries, value_type = _non_null_entries(df, map_column)
    sum_func = repeatable_sum if isinstance(value_type, DoubleType) else F.sum
    sums = (
        df.select(key, inline(entries).alias("_entry", "_value"))
        .groupBy(key, "_entry")
        .agg(sum_func("_value").alias("_value"))
    )
    return nest_entries(sums, key, "_entry", "_value", map_column)


def _wrap_in_braces(*cols: Column) -> Column:
    return concat(lit("{"), *cols, lit("}"))


def _render_entry(entry: Column, value: Column, value_type: DataType) -> Column:
    text = (
        double_text(value)
        if isinstance(value_type, DoubleType)
        else value.cast("string")
    )
    return _wrap_in_braces(entry, lit(":"), text)


def render_sorted_map(
    df: DataFrame, map_column: str, name: str = "rendered"
) -> DataFrame:
    """Add the map as an unescaped `{{key:value},{key:value}}` string, sorted by key, then value."""
    entries, value_type = _non_null_entries(df, map_column)

    def add_text_field(entry: Column) -> Column:
        return entry.withField(
            "text", _render_entry(entry.key, entry.value, value_type)
        )

    rendered_entries = sort_array(transform(entries, add_text_field)).getField("text")
    return df.withColumn(name, _wrap_in_braces(array_join(rendered_entries, ",")))


def with_canonical_map_key(
    df: DataFrame, map_column: str, name: str = "map_key"
) -> DataFrame:
    """Add a canonical key for grouping, joining or sorting on a map, which Spark does not support.

    Equality and ordering follow the rendered string form of the map.
    """
    return render_sorted_map(df, map_column, name)


def _render_whole_map(
    df: DataFrame, keys: list[str], entry: str, value: str, name: str
) -> DataFrame:
    text = _render_entry(col(entry), col(value), df.schema[value].dataType)
    return df.groupBy(*keys).agg(
        _wrap_in_braces(concat_in_order(text, entry, ",")).alias(name)
    )


def with_part_number(
    df: DataFrame, key: str, entry: str, per_part: int = ENTRIES_PER_PART
) -> DataFrame:
    """Add a zero-based `part` column that splits each key's sorted entries into chunks of `per_part`.

    `df` is scanned more than once. Entries are sorted only for keys that need multiple parts.
    """
    first_part = lit(0).cast("long")
    key_counts = df.groupBy(col(key).alias("_wide_key")).count()
    large_keys = key_counts.filter(col("count") > per_part).select("_wide_key")
    if large_keys.isEmpty():
        return df.withColumn("part", first_part)
    large_keys = materialize(large_keys)
    join_condition = col(key).eqNullSafe(col("_wide_key"))
    small_df = df.join(large_keys, join_condition, "left_anti").withColumn(
        "part", first_part
    )
    large_df = df.join(large_keys, join_condition, "left_semi")
    return small_df.unionByName(_assign_sorted_parts(large_df, key, entry, per_part))


def _assign_sorted_parts(
    df: DataFrame, key: str, entry: str, per_part: int
) -> DataFrame:
    numbered = with_window_measures(df, [key], [entry], part=row_number())
    return numbered.withColumn("part", floor((col("part") - 1) / per_part))


def render_entries_in_parts(
    df: DataFrame,
    key: str,
    entry: str,
    value: str,
    name: str,
    per_part: int = ENTRIES_PER_PART,
) -> DataFrame:
    """Render each key's entry rows as map strings of up to `per_part` entries, numbered by `part`."""
    return _render_whole_map(
        with_part_number(df, key, entry, per_part), [key, "part"], entry, value, name
    )


def render_entries(
    df: DataFrame,
    key: str,
    entry: str,
    value: str,
    name: str,
    per_part: int = ENTRIES_PER_PART,
    max_bytes: int = MAX_TEXT_BYTES,
) -> DataFrame:
    """Render each non-null key's entry rows as one map string. `df` is scanned more than once.

    A first pass computes the map sizes and raises `MapTooLargeError` if any would exceed
    `max_bytes`. Keys with more than `per_part` entries are sorted and rendered across multiple
    tasks, and only the rendered parts are concatenated in a single task.
    """
    text = _render_entry(col(entry), col(value), df.schema[value].dataType)
    sizes = df.groupBy(key).agg(
        count("*").alias("_entries"),
        (F.sum(octet_length(text) + 1) + 1).alias("_bytes"),
    )
    large_keys = sizes.filter(
        (col("_entries") > per_part) | (col("_bytes") > max_bytes)
    )
    largest = large_keys.orderBy(desc("_bytes")).first()
    if largest is None:
        return _render_whole_map(df, [key], entry, value, name)
    if largest["_bytes"] > max_bytes:
        raise MapTooLargeError(
            f"the {name} of {largest[key]!r} would take {largest['_bytes']} bytes"
        )

    large_keys = materialize(large_keys)
    small_maps = _render_whole_map(
        df.join(large_keys, key, "left_anti"), [key], entry, value, name
    )
    large_df = _assign_sorted_parts(
        df.join(large_keys, key, "left_semi"), key, entry, per_part
    )
    parts = _render_whole_map(large_df, [key, "part"], entry, value, name)
    without_braces = col(name).substr(lit(2), length(name) - 2)
    concatenated = _wrap_in_braces(concat_in_order(without_braces, "part", ","))
    return small_maps.unionByName(parts.groupBy(key).agg(concatenated.alias(name)))
