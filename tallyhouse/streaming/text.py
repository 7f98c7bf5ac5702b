"""Streaming word counts, index updates and saved-search alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, shiftright
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.words import text_lines
from tallyhouse.plans.text.counts import word_count_alnum
from tallyhouse.plans.text.search import match_all_words, extract_search_terms
from tallyhouse.plans.text.stored_index import compute_revision_changes
from tallyhouse.storage.merges import add_up, not_yet_in
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.store import Append, Change, Store, Table
from tallyhouse.streaming.runner import commit_each_batch

WORD_COUNTS = Table("word_counts", "word string, n bigint", keys=("word",), fold=add_up)
# Partitioned by revision ID range, so that a batch only checks its own partitions for duplicates.
ALERTS = Table(
    "alerts",
    "revision_id bigint, search_id bigint, file_name string, revision_range bigint",
    keys=("revision_id", "search_id"),
    partition="revision_range",
)
_RANGE_BITS = 22


def keep_word_counts(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain cumulative normalized word counts in `WORD_COUNTS` without streaming state."""

    def build_changes(batch_df: DataFrame) -> list[Change]:
        return [Append(WORD_COUNTS, word_count_alnum(batch_df))]

    return commit_each_batch(lines, store, build_changes)


def keep_index(
    revisions: DataFrame, store: Store, stop_list: DataFrame
) -> DataStreamWriter:
    """Apply saves and deletions to the store's index, tolerating out-of-order arrival."""

    def build_changes(batch_df: DataFrame) -> list[Change]:
        return compute_revision_changes(batch_df, stop_list, store)

    return commit_each_batch(revisions, store, build_changes)


def raise_search_alerts(
    revisions: DataFrame, store: Store, stop_list: DataFrame, searches: DataFrame
) -> DataStreamWriter:
    """Append one row to `ALERTS` per revision and saved search whose terms all appear in it."""
    terms_df = extract_search_terms(searches, stop_list)

    def build_changes(lines_df: DataFrame) -> list[Change]:
        matches_df = match_all_words(lines_df, terms_df, ["revision_id", "file_name"])
        alerts_df = matches_df.withColumn(
            "revision_range", shiftright("revision_id", _RANGE_BITS)
        )
        return [Append(ALERTS, not_yet_in(store, ALERTS, materialize(alerts_df)))]

    line = explode(text_lines("file_text")).alias("line")
    return commit_each_batch(
        revisions.select("revision_id", "file_name", line), store, build_changes
    )
