"""Shared helpers for the corpus operators: building row keys and adding result columns."""

from __future__ import annotations

from collections.abc import Callable, Container

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir` with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def row_key(id_column: str = "doc_id") -> Column:
    """Build a compact (id, text hash) join key that distinguishes rows with null or equal ids."""
    return struct(col(id_column).alias("id"), xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def quoted_columns(df: DataFrame, without: Container[str] = ()) -> list[Column]:
    """Return the columns of `df` not in `without`, backtick-quoted to allow special characters."""
    names = (name for name in df.columns if name.lower() not in without)
    return [col("`{}`".format(name.replace("`", "``"))) for name in names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, no matter how many filters and columns use its fields.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(
        *quoted_columns(df, without=field_names), inline(array(struct_col))
    )


def join_annotations(
    docs: DataFrame,
    key: Column,
    annotations_df: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left-join annotations to `docs` and add the fields of `build_result(annotation)` as columns.

    `annotations_df` has two columns: a unique key and an annotation. Unmatched documents get a null
    annotation. Annotations grow with the corpus, so they are never broadcast and the query plan is
    the same at any scale.
    """
    temp_column = "_" * max(map(len, docs.columns)) + "found"
    nested_df = annotations_df.toDF("key", "finding").select(
        struct("*").alias(temp_column)
    )
    joined_df = docs.join(
        nested_df.hint("merge"), key == col(temp_column)["key"], "left"
    )
    return with_struct_fields(
        joined_df, build_result(col(temp_column)["finding"])
    ).drop(temp_column)


def filter_by_key(docs: DataFrame, keys_df: DataFrame, keep: bool) -> DataFrame:
    """Keep (semi join) or drop (anti join) documents by `row_key`; `keys_df` has one column."""
    temp_column = "_" * max(map(len, docs.columns)) + "key"
    lookup_df = keys_df.toDF(temp_column).hint("merge")
    return docs.join(
        lookup_df, row_key() == col(temp_column), "semi" if keep else "anti"
    )
