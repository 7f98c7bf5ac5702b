"""Health checks for hosts and their log forwarding."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from tallyhouse.functions.markup import element_text
from tallyhouse.functions.times import hour_start, time_bucket
from tallyhouse.operators.columns import with_column_no_pushdown
from tallyhouse.operators.ordered import (
    next_non_null,
    previous_non_null,
    with_window_measures,
)
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.plans.logs.events import (
    SERVICE_CHANGED,
    extract_event_fields,
    deduplicate_events,
    event_digest,
    event_field,
    filter_valid_events,
)
from tallyhouse.plans.logs.records import record_number


def detect_hourly_spikes(
    messages: DataFrame, min_events: int = 20, factor: int = 5, prior_hours: int = 24
) -> DataFrame:
    """Find hours in which a host's event count exceeds `factor` times its trailing hourly mean.

    Events are counted per hour first, so the window holds one row per hour regardless of volume.
    """
    hour_bucket = time_bucket("hour_start", timedelta(hours=1))
    trailing_window = (
        Window.partitionBy("host").orderBy(hour_bucket).rangeBetween(-prior_hours, -1)
    )
    return (
        deduplicate_events(filter_valid_events(messages))
        .groupBy("host", hour_start("event_time").alias("hour_start"))
        .agg(count("*").alias("n"))
        .withColumn("prior_n", zeroifnull(F.sum("n").over(trailing_window)))
        .filter(
            (col("n") >= min_events)
            & (col("n") * prior_hours > col("prior_n") * factor)
        )
    )


def compute_forwarding_delays(messages: DataFrame) -> DataFrame:
    """Compute exact per-host percentiles of the delay to first receipt, in whole seconds.

    A negative `p01` indicates a host clock that runs ahead; a large `p99` indicates late forwarding.
    """
    delay_seconds = (
        (F.min("received_at") - col("event_time")).cast("bigint").alias("seconds")
    )
    delays = (
        filter_valid_events(messages)
        .groupBy("host", "event_time", event_digest())
        .agg(delay_seconds)
    )
    percentiles = exact_percentiles(delays, ["host"], "seconds", p01=1, p50=50, p99=99)
    return percentiles.withColumnRenamed("n", "events")


def find_record_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing record numbers between received records, per host and channel."""
    parsed = with_column_no_pushdown(
        messages, "channel", element_text("event_xml", "Channel")
    )
    parsed = with_column_no_pushdown(parsed, "number", record_number("event_xml"))
    record_numbers = parsed.select("host", "channel", "number").dropna().distinct()
    lagged = with_window_measures(
        record_numbers,
        ["host", "channel"],
        ["number"],
        before=previous_non_null("number"),
    )
    return lagged.select(
        "host",
        "channel",
        (col("before") + 1).alias("first_missing"),
        (col("number") - 1).alias("last_missing"),
        (col("number") - col("before") - 1).alias("missing"),
    ).filter(col("missing") > 0)


def service_outages(messages: DataFrame) -> DataFrame:
    """Find outages from a service's first `stopped` event to its next `running` event, if any."""
    fields = {"service": event_field("ServiceName"), "state": event_field("State")}
    states = (
        extract_event_fields(messages, SERVICE_CHANGED, **fields)
        .filter(col("service").isNotNull() & col("state").isin("stopped", "running"))
        .select(
            "host", "service", "event_time", (col("state") == "running").alias("runs")
        )
        .distinct()
    )
    transitions = with_window_measures(
        states,
        keys=["host", "service"],
        order=["event_time", "runs"],
        ran_before=previous_non_null("runs"),
        restored_at=next_non_null(when(col("runs"), col("event_time"))),
    )
    is_outage_start = ~col("runs") & coalesce("ran_before", lit(True))
    return transitions.filter(is_outage_start).select(
        "host", "service", col("event_time").alias("stopped_at"), "restored_at"
    )
