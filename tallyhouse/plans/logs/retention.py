"""Event retention: expired events are rolled up into daily counts, which preserves totals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from tallyhouse.functions.markup import element_text
from tallyhouse.plans.logs.events import LOG_CLEARED, filter_valid_events
from tallyhouse.plans.logs.records import EVENT_ID_ELEMENT
from tallyhouse.storage.merges import add_up, partitions_of
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.store import Append, Replace, Store, Table

_DAILY_COUNT_KEYS = ("host", "event_date", "code")

RAW_EVENTS = Table(
    "whole_events",
    "host string, event_time timestamp_ntz, code string, event_xml string, event_date date",
    partition="event_date",
)
DAILY_COUNTS = Table(
    "daily_counts",
    "host string, event_date date, code string, n bigint",
    keys=_DAILY_COUNT_KEYS,
    fold=add_up,
)


def store_raw_events(messages: DataFrame, store: Store) -> None:
    """Write deduplicated raw events, partitioned by day, unless the store already has events."""
    if not store.holds(RAW_EVENTS):
        events = filter_valid_events(messages.select("host", "event_xml").distinct())
        code = element_text("event_xml", EVENT_ID_ELEMENT)
        event_date = col("event_time").cast("date")
        store.commit(
            Append(
                RAW_EVENTS, events.withColumns({"code": code, "event_date": event_date})
            )
        )


def roll_up_expired_events(
    store: Store, cutoff: date, keep_codes: Sequence[str] = (LOG_CLEARED,)
) -> None:
    """Replace events dated before `cutoff` with daily counts, except those in `keep_codes`.

    Both tables are updated in one commit, so an event is always either retained or rolled up. Only
    partitions with expired events are rewritten. Their old directories then appear in the store's
    `unused_folders` and still contain the removed XML until their owner deletes them.
    """
    is_exempt = coalesce(col("code").isin(list(keep_codes)), lit(False))
    with scratch_scope(store.spark):
        expired = store.read(RAW_EVENTS).filter(
            (col("event_date") < cutoff) & ~is_exempt
        )
        counts = materialize(
            expired.groupBy(*_DAILY_COUNT_KEYS).agg(count("*").alias("n"))
        )
        if affected_dates := partitions_of(counts, "event_date"):
            retained = store.read(RAW_EVENTS, affected_dates).filter(is_exempt)
            store.commit(
                Replace(RAW_EVENTS, retained, affected_dates),
                Append(DAILY_COUNTS, counts),
            )


def retained_counts(store: Store) -> DataFrame:
    """Count raw (`kept`) and rolled-up (`summarized`) events per host, day and code."""
    raw_events = store.read(RAW_EVENTS).select(
        *_DAILY_COUNT_KEYS, lit(1).alias("whole")
    )
    combined = raw_events.unionByName(
        store.read(DAILY_COUNTS), allowMissingColumns=True
    )
    return combined.groupBy(*_DAILY_COUNT_KEYS).agg(
        count("whole").alias("kept"), zeroifnull(F.sum("n")).alias("summarized")
    )
