"""Incremental loading of messages into the typed events table, partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.markup import data_fields, element_text
from tallyhouse.plans.logs.events import event_digest, with_event_time
from tallyhouse.plans.logs.records import EVENT_ID_ELEMENT, record_number
from tallyhouse.storage.merges import merge, not_yet_in
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.store import Append, Store, Table

EVENTS = Table(
    "events",
    "host string, event_time timestamp_ntz, code string, channel string, record_no bigint,"
    " first_received_at timestamp_ntz, messages bigint, fields map<string, string>, digest binary,"
    " event_date date",
    keys=("host", "digest"),
    partition="event_date",
)
UNREADABLE_MESSAGES = Table(
    "unreadable_messages",
    "message_id bigint, host string, received_at timestamp_ntz, event_xml string, reason string",
)
LOADED_MESSAGES = Table(
    "loaded_messages",
    "message_id bigint, received_on date",
    keys=("message_id",),
    partition="received_on",
)


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into typed columns, keeping the raw XML only if there is no valid event time."""
    timestamped = with_event_time(messages)
    return timestamped.withColumns(
        {
            "event_date": col("event_time").cast("date"),
            "code": element_text("event_xml", EVENT_ID_ELEMENT),
            "channel": element_text("event_xml", "Channel"),
            "record_no": record_number("event_xml"),
            "fields": data_fields("event_xml"),
            "digest": event_digest(),
            "event_xml": when(col("event_time").isNull(), col("event_xml")),
        }
    )


def _merge_duplicate_events(copies: DataFrame) -> DataFrame:
    aggregations = {"first_received_at": F.min, "messages": F.sum}
    group_columns = [name for name in EVENTS.columns if name not in aggregations]
    return copies.groupBy(*group_columns).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def load_events(messages: DataFrame, store: Store) -> None:
    """Upsert new messages into `EVENTS` and quarantine unparseable ones in `UNREADABLE_MESSAGES`.

    A duplicate resent under a new message ID increments its event's `messages` count instead of
    adding a row. Only the date partitions in which the batch has events are rewritten.
    """
    with scratch_scope(store.spark):
        dated_messages = messages.withColumn(
            "received_on", col("received_at").cast("date")
        )
        new_messages = not_yet_in(store, LOADED_MESSAGES, dated_messages)
        parsed = materialize(
            _parse_messages(new_messages).dropDuplicates(["message_id"])
        )

        is_valid = col("event_time").isNotNull()
        initial_metrics = {"first_received_at": col("received_at"), "messages": lit(1)}
        reason = when(col("event_xml").isNull(), "NO_XML").otherwise("NO_VALID_TIME")
        store.commit(
            merge(
                store,
                EVENTS,
                parsed.filter(is_valid).withColumns(initial_metrics),
                _merge_duplicate_events,
            ),
            Append(
                UNREADABLE_MESSAGES,
                parsed.filter(~is_valid).withColumn("reason", reason),
            ),
            Append(LOADED_MESSAGES, parsed),
        )
