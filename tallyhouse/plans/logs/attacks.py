"""Detection of brute-force and password-spraying attacks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lead, max_by, when

from tallyhouse.functions.times import hour_start, interval, time_bucket
from tallyhouse.operators.spans import merge_spans
from tallyhouse.plans.logs.events import (
    FAILED_LOGON,
    LOGON,
    extract_event_fields,
    deduplicate_events,
    event_field,
    target_account,
)


def failed_logon_bursts(
    messages: DataFrame,
    min_failures: int = 5,
    max_gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find bursts of failed logons per host and account, flagging any success within `max_gap`.

    Attempts are pre-aggregated into time buckets of width `max_gap`. This does not affect the
    result: all failures in a bucket belong to one burst, and a success within `max_gap` of the last
    failure falls in the same bucket or the next.
    """
    keys = ["host", "account"]
    attempts = extract_event_fields(
        messages, FAILED_LOGON, LOGON, account=target_account()
    )
    failed_at = when(col("code") == FAILED_LOGON, col("event_time"))
    succeeded_at = when(col("code") == LOGON, col("event_time"))
    buckets = (
        deduplicate_events(attempts.dropna(subset="account"), "code", "account")
        .groupBy(*keys, time_bucket("event_time", max_gap).alias("slot"))
        .agg(
            F.min(failed_at).alias("first_at"),
            F.max(failed_at).alias("last_at"),
            count(failed_at).alias("failures"),
            F.min(succeeded_at).alias("first_success"),
            F.max(succeeded_at).alias("last_success"),
        )
    )
    next_success = lead("first_success").over(Window.partitionBy(*keys).orderBy("slot"))
    success_follows = (col("last_success") >= col("last_at")) | (
        next_success <= col("last_at") + interval(max_gap)
    )
    failure_spans = buckets.withColumn(
        "followed", success_follows.eqNullSafe(True)
    ).filter(col("failures") > 0)
    bursts = merge_spans(
        failure_spans,
        keys,
        max_gap,
        failures=F.sum("failures"),
        succeeded=max_by("followed", "last_at"),
    )
    return bursts.filter(col("failures") >= min_failures)


def detect_password_sprays(messages: DataFrame, min_accounts: int = 10) -> DataFrame:
    """Find IP addresses with failed logons to at least `min_accounts` accounts in one clock hour."""
    failed_logons = extract_event_fields(
        messages,
        FAILED_LOGON,
        address=event_field("IpAddress"),
        account=target_account(),
    )
    return (
        deduplicate_events(
            failed_logons.dropna(subset=["address", "account"]), "address", "account"
        )
        .groupBy("address", hour_start("event_time").alias("hour_start"))
        .agg(
            count_distinct("account").alias("accounts"),
            count_distinct("host").alias("hosts"),
            count("*").alias("failures"),
        )
        .filter(col("accounts") >= min_accounts)
    )
