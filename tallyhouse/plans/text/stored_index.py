"""Persisted inverted indexes that can be updated or merged without rereading the source text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    format_string,
    lit,
    regexp_replace,
    struct,
    xxhash64,
)

from tallyhouse.functions.words import text_lines
from tallyhouse.operators.ranking import argmax, latest_per_key
from tallyhouse.plans.text import FILE_KEY_COLUMNS
from tallyhouse.plans.text.counts import count_indexed_words, with_shelf
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.store import Append, Change, Replace, Store, Table

_VERSION_COLUMNS = ["changed_at", "revision_id", "applied_in"]


def _drop_outdated(table: Table, rows: DataFrame) -> DataFrame:
    """Drop rows that are older than their file's latest version marker."""
    version = struct(*_VERSION_COLUMNS)
    markers = rows.filter(col("word").isNull()).groupBy(
        struct(*FILE_KEY_COLUMNS).alias("file")
    )
    is_outdated = (struct(*FILE_KEY_COLUMNS) == col("file")) & (version < col("latest"))
    return rows.join(
        markers.agg(F.max(version).alias("latest")), is_outdated, "left_anti"
    )


# Postings are stored per file, so one file can be removed from a multi-file document. A revision
# appends its postings and a version marker (a row with a null word). Original files have a null
# version.
FILE_POSTINGS = Table(
    "file_postings",
    "word string, folder string, file_name string, n bigint, changed_at timestamp_ntz,"
    " revision_id bigint, applied_in bigint",
    fold=_drop_outdated,
)
SHELF_INDEXES = Table(
    "shelf_indexes",
    "shelf string, word string, file_name string, n bigint, shelf_label string",
    partition="shelf_label",
)
MERGED_INDEX = Table("merged_index", "word string, file_name string, n bigint")


def _sum_postings_by_document(postings: DataFrame) -> DataFrame:
    return postings.groupBy("word", "file_name").agg(F.sum("n").alias("n"))


def build_index(lines: DataFrame, stop_list: DataFrame, store: Store) -> None:
    """Build and store the index of the original files, unless an index already exists."""
    if not store.holds(FILE_POSTINGS):
        postings = count_indexed_words(lines, stop_list, *FILE_KEY_COLUMNS)
        store.commit(
            Replace(
                FILE_POSTINGS,
                postings.withColumns(dict.fromkeys(_VERSION_COLUMNS, lit(None))),
            )
        )


def compute_revision_changes(
    revisions: DataFrame, stop_list: DataFrame, store: Store
) -> list[Change]:
    """Return the changes that apply file upserts and deletes to the stored index.

    No stored data is read. Only a file's latest revision takes effect, and among duplicates the
    last one applied, so late and duplicate revisions are safe. A null `file_text` deletes the file.
    """
    versioned = revisions.withColumn("applied_in", lit(store.commits))
    latest = materialize(latest_per_key(versioned, FILE_KEY_COLUMNS, _VERSION_COLUMNS))
    lines = latest.withColumn("line", explode(text_lines("file_text")))
    postings = count_indexed_words(
        lines, stop_list, *FILE_KEY_COLUMNS, *_VERSION_COLUMNS
    )
    markers = latest.select(*FILE_KEY_COLUMNS, *_VERSION_COLUMNS)
    return [
        Append(FILE_POSTINGS, postings.unionByName(markers, allowMissingColumns=True))
    ]


def apply_revisions(revisions: DataFrame, stop_list: DataFrame, store: Store) -> None:
    """Merge revisions into the stored index in a single commit."""
    with scratch_scope(store.spark):
        store.commit(*compute_revision_changes(revisions, stop_list, store))


def read_index(store: Store) -> DataFrame:
    """Read the stored index as postings per document."""
    return _sum_postings_by_document(
        store.read(FILE_POSTINGS).filter(col("word").isNotNull())
    )


def build_shelf_indexes(lines: DataFrame, stop_list: DataFrame, store: Store) -> None:
    """Build and store one index per shelf, each in its own partition."""
    # A shelf name may be empty, too long or otherwise invalid as a partition directory name.
    label = format_string(
        "%.40s-%x", regexp_replace("shelf", r"\W", "_"), xxhash64("shelf")
    )
    postings = count_indexed_words(with_shelf(lines), stop_list, "shelf", "file_name")
    store.commit(Replace(SHELF_INDEXES, postings.withColumn("shelf_label", label)))


def merge_shelf_indexes(store: Store) -> None:
    """Merge the shelf indexes into one stored index, summing counts per word and document."""
    store.commit(
        Replace(MERGED_INDEX, _sum_postings_by_document(store.read(SHELF_INDEXES)))
    )


def summarize_merged_index(store: Store) -> DataFrame:
    """Return each word's shelf, document and occurrence counts, and the document that uses it most."""
    shelf_count = count_distinct("shelf").alias("shelves")
    postings_by_word = store.read(MERGED_INDEX).groupBy("word")
    word_stats = postings_by_word.agg(
        count("*").alias("documents"),
        F.sum("n").alias("n"),
        argmax("file_name", "n").alias("top_file"),
        F.max("n").alias("top_n"),
    )
    return (
        store.read(SHELF_INDEXES)
        .groupBy("word")
        .agg(shelf_count)
        .join(word_stats, "word")
    )
