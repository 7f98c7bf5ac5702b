"""Streaming analytics on forwarded event messages.

By default, each event is counted exactly once no matter how late it arrives, so the state retains a
small row per event indefinitely. To bound the state, pass `max_delay`: a watermark then evicts
events that lag the latest event time by more than that delay and drops equally late arrivals.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    make_interval,
    min_by,
    spark_partition_id,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.times import (
    hour_start,
    interval,
    time_bucket,
    ntz_to_utc_timestamp,
    week_start,
)
from tallyhouse.operators.spans import merge_spans, bucket_into_spans
from tallyhouse.plans.logs.events import extract_event_fields, event_digest
from tallyhouse.plans.logs.logons import session_marks
from tallyhouse.storage.merges import add_up
from tallyhouse.storage.store import Append, Change, Replace, Store, Table
from tallyhouse.streaming.runner import commit_each_batch

WINDOW_COUNTS = Table(
    "window_counts",
    "window_start timestamp_ntz, code string, n bigint, week date",
    keys=("window_start", "code"),
    partition="week",
    fold=add_up,
)
ACTIVITY_SPANS = Table(
    "activity_spans",
    "host string, first_at timestamp_ntz, last_at timestamp_ntz, n bigint, week date",
    partition="week",
)
HOURLY_COUNTS = Table(
    "hourly_counts",
    "hour_start timestamp_ntz, on_time bigint, late bigint",
    keys=("hour_start",),
    fold=add_up,
)
LATE_EVENTS = Table(
    "late_events",
    "message_id bigint, host string, event_time timestamp_ntz, code string,"
    " received_at timestamp_ntz",
)
LOGON_PAIRS = Table(
    "logon_pairs",
    "host string, logon_id string, started_at timestamp_ntz, ended_at timestamp_ntz",
)


def _with_watermark(df: DataFrame, time_col: str, max_delay: str | None) -> DataFrame:
    """Add `<time_col>_instant` for the optional watermark, which cannot use `timestamp_ntz`."""
    instant_col = f"{time_col}_instant"
    df = df.withColumn(instant_col, ntz_to_utc_timestamp(time_col))
    return df.withWatermark(instant_col, max_delay) if max_delay else df


def deduplicate_events(messages: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Emit each event once, using its earliest message in the first micro-batch that contains it.

    `dropDuplicates` would keep an arbitrary row and shuffle all duplicates of an event to one task,
    whereas an aggregation combines them before the shuffle. The aggregation re-emits an event when
    a later batch contains a duplicate; those rows are dropped because their batch times differ.
    """
    return (
        _with_watermark(extract_event_fields(messages), "event_time", max_delay)
        .withColumn("batch_time", current_timestamp())
        .groupBy("host", "event_time", "event_time_instant", "code", event_digest())
        .agg(
            F.min("received_at").alias("received_at"),
            min_by("message_id", "received_at").alias("message_id"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("message_id", "host", "event_time", "code", "received_at")
    )


def keep_window_counts(
    messages: DataFrame,
    store: Store,
    length: str = "60 minutes",
    slide: str = "30 minutes",
    max_delay: str | None = None,
) -> DataStreamWriter:
    """Maintain event counts per code over sliding event-time windows in `WINDOW_COUNTS`."""

    def build_changes(events_df: DataFrame) -> list[Change]:
        grouped = events_df.groupBy(window("event_time", length, slide), "code")
        counts_df = grouped.agg(
            col("window.start").alias("window_start"), count("*").alias("n")
        )
        return [
            Append(
                WINDOW_COUNTS, counts_df.withColumn("week", week_start("window_start"))
            )
        ]

    return commit_each_batch(
        deduplicate_events(messages, max_delay), store, build_changes, stateful=True
    )


def keep_host_activity(
    messages: DataFrame,
    store: Store,
    max_gap: timedelta = timedelta(minutes=30),
    max_delay: str | None = None,
) -> DataStreamWriter:
    """Sessionize each host's events into `ACTIVITY_SPANS`. A late event may merge two spans.

    Spans are partitioned by the week in which they end. Spans that ended more than `max_gap` before
    a batch's earliest event cannot change, so partitions for earlier weeks are not read.
    """

    def build_changes(events_df: DataFrame) -> list[Change]:
        lookback_start = F.min("event_time") - interval(max_gap)
        first_week = events_df.agg(week_start(lookback_start).cast("string")).first()[0]
        if first_week is None:
            return []
        affected_weeks = [
            week for week in store.partitions(ACTIVITY_SPANS) if week >= first_week
        ]
        existing_df = store.read(ACTIVITY_SPANS, affected_weeks).drop("week")
        spans_df = existing_df.unionByName(
            bucket_into_spans(events_df, ["host"], "event_time", max_gap)
        )
        merged_df = merge_spans(spans_df, ["host"], max_gap, n=F.sum("n"))
        return [
            Replace(
                ACTIVITY_SPANS,
                merged_df.withColumn("week", week_start("last_at")),
                affected_weeks,
            )
        ]

    return commit_each_batch(
        deduplicate_events(messages, max_delay), store, build_changes, stateful=True
    )


def route_late_events(
    messages: DataFrame,
    store: Store,
    closes_after: timedelta = timedelta(hours=2),
    max_delay: str | None = None,
) -> DataStreamWriter:
    """Count events per hour in `HOURLY_COUNTS` and append late arrivals to `LATE_EVENTS`.

    Each hourly window closes at its start time plus `closes_after`. Lateness is based on
    `received_at` rather than a watermark, so it is independent of batch boundaries. As long as
    batches arrive in `received_at` order, a closed window's `on_time` count is final.
    """

    def build_changes(events_df: DataFrame) -> list[Change]:
        event_hour = hour_start("event_time")
        is_late = col("received_at") >= event_hour + interval(closes_after)
        counts_df = events_df.groupBy(event_hour.alias("hour_start")).agg(
            count_if(~is_late).alias("on_time"), count_if(is_late).alias("late")
        )
        return [
            Append(HOURLY_COUNTS, counts_df),
            Append(LATE_EVENTS, events_df.filter(is_late)),
        ]

    return commit_each_batch(
        deduplicate_events(messages, max_delay), store, build_changes, stateful=True
    )


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate per input partition and then globally, so that hot keys do not cause skew."""
    partially_deduped_df = df.withColumn(
        "origin", spark_partition_id()
    ).dropDuplicates()
    return partially_deduped_df.drop("origin").dropDuplicates()


def pair_logons(
    messages: DataFrame,
    store: Store,
    max_length: timedelta = timedelta(hours=24),
    max_delay: str | None = None,
) -> DataStreamWriter:
    """Join logons to logoffs with the same host and logon ID, and append them to `LOGON_PAIRS`.

    A logon matches every such logoff up to `max_length` later. Whichever side arrives first is
    buffered in the stream-stream join state. The join key includes a time bucket, so an ID that is
    reused for months is only compared with events in the same or an adjacent bucket.
    """
    session_events_df = session_marks(messages)

    def build_join_side(is_logoff: bool, time_col: str) -> DataFrame:
        filtered_df = session_events_df.filter(col("is_logoff") == is_logoff)
        times_df = filtered_df.select(
            "host", "logon_id", col("event_time").alias(time_col)
        )
        return _deduplicate_rows(_with_watermark(times_df, time_col, max_delay))

    start_bucket = time_bucket("started_at", max_length)
    buckets = explode(array(start_bucket, start_bucket + 1))
    logons_df = (
        build_join_side(False, "started_at").withColumn("slot", buckets).alias("logon")
    )
    logoffs_df = build_join_side(True, "ended_at").withColumn(
        "slot", time_bucket("ended_at", max_length)
    )
    # Use seconds, because a calendar day is shorter or longer across a DST transition.
    max_interval = make_interval(secs=lit(max_length.total_seconds()))
    logon_time = col("started_at_instant")
    join_conditions = [
        *(
            col(f"logon.{key}") == col(f"logoff.{key}")
            for key in ("host", "logon_id", "slot")
        ),
        col("ended_at_instant").between(logon_time, logon_time + max_interval),
    ]
    pairs_df = logons_df.join(logoffs_df.alias("logoff"), join_conditions).select(
        "logon.*", "ended_at"
    )

    def build_changes(batch_df: DataFrame) -> list[Change]:
        return [Append(LOGON_PAIRS, batch_df)]

    return commit_each_batch(pairs_df, store, build_changes, stateful=True).outputMode(
        "append"
    )
