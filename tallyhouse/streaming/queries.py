"""Queries that replay a table in `data_dir` through a streaming job and return the final result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.sales.loading import TOTALS
from tallyhouse.plans.text.stored_index import read_index
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.store import Store, open_store
from tallyhouse.streaming import events, sales, text
from tallyhouse.streaming.replay import replay


def _replay_into_store(
    df: DataFrame,
    arrival_col: Column | str,
    job: Callable[..., DataStreamWriter],
    *lookup_dfs: DataFrame,
) -> Store:
    store = open_store(df.sparkSession, None)
    replay(df, arrival_col, lambda stream_df: job(stream_df, store, *lookup_dfs))
    return store


def _replay_messages(
    spark: SparkSession, data_dir: str, job: Callable[..., DataStreamWriter]
) -> Store:
    return _replay_into_store(
        read_table(spark, data_dir, "forwarded_events"), "received_at", job
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized word counts, updated incrementally as lines are appended to the files."""
    lines_df = read_table(spark, data_dir, "text_lines")
    return _replay_into_store(lines_df, "line_no", text.keep_word_counts).read(
        text.WORD_COUNTS
    )


def stream_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact sales totals, updated incrementally as feed deliveries arrive."""
    lines_df = read_table(spark, data_dir, "shop_feed_lines")
    return _replay_into_store(lines_df, "received_at", sales.keep_sales_totals).read(
        TOTALS
    )


def stream_index_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index of recently saved files, updated as saves and deletions arrive."""
    revisions_df = read_table(spark, data_dir, "text_revisions")
    stop_list_df = read_table(spark, data_dir, "stop_list")
    return read_index(
        _replay_into_store(revisions_df, "revision_id", text.keep_index, stop_list_df)
    )


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when a new revision matches a saved search."""
    revisions_df = read_table(spark, data_dir, "text_revisions")
    lookup_dfs = (
        read_table(spark, data_dir, name) for name in ("stop_list", "saved_searches")
    )
    store = _replay_into_store(
        revisions_df, "revision_id", text.raise_search_alerts, *lookup_dfs
    )
    return store.read(text.ALERTS).drop("revision_range")


def stream_event_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per code in one-hour windows that slide every 30 minutes."""
    store = _replay_messages(spark, data_dir, events.keep_window_counts)
    return store.read(events.WINDOW_COUNTS).drop("week")


def stream_logon_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logons paired with logoffs up to 24 hours later, regardless of arrival order."""
    return _replay_messages(spark, data_dir, events.pair_logons).read(
        events.LOGON_PAIRS
    )


def stream_host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's spans of continuous activity; gaps between spans indicate inactivity."""
    store = _replay_messages(spark, data_dir, events.keep_host_activity)
    return store.read(events.ACTIVITY_SPANS).drop("week")


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of on-time events and of events received after the window closed."""
    return _replay_messages(spark, data_dir, events.route_late_events).read(
        events.HOURLY_COUNTS
    )
