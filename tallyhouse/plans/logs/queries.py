"""Event log queries. Each reads its input tables from `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.logs import (
    archive,
    attacks,
    health,
    loading,
    patterns,
    records,
    retention,
)
from tallyhouse.plans.logs.anomalies import score_host_days
from tallyhouse.plans.logs.records import EVENT_ID_ELEMENT, split_records
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.store import open_store


def _read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log_files")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forwarded_events")


def extract_element_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the event ID from every record in the log files."""
    event_ids = records.extract_element_text(
        split_records(_read_log_files(spark, data_dir)), EVENT_ID_ELEMENT
    )
    return event_ids.select("file_id", "value")


def count_by_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records per event ID."""
    return records.count_by_element(
        split_records(_read_log_files(spark, data_dir)), EVENT_ID_ELEMENT
    )


def event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log records, distinct event IDs, and records with no event ID."""
    return records.compute_event_counters(count_by_element(spark, data_dir))


def log_element_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per value of four elements. Splitting on `<System>` includes namespaced events."""
    headers = split_records(_read_log_files(spark, data_dir), "<System>", "</System>")
    return records.profile_elements(
        headers, [EVENT_ID_ELEMENT, "Level", "Channel", "Computer"]
    )


def log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log file's record count and whether it is truncated or has unmatched tags."""
    return records.audit_files(_read_log_files(spark, data_dir))


def log_archive_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge new log files into the archive and return each archived record's key and metadata."""
    store = open_store(spark, root)
    archive.merge_log_files(_read_log_files(spark, data_dir), store)
    return store.read(archive.ARCHIVE).select(
        *archive.ARCHIVE.keys, "copies", "file_id", "code"
    )


def event_load_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load new messages and return the typed events table, which is partitioned by day."""
    store = open_store(spark, root)
    loading.load_events(_read_messages(spark, data_dir), store)
    return store.read(loading.EVENTS).drop("fields", "digest", "event_date")


def event_hourly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a host's hourly event count relative to the preceding day."""
    return health.detect_hourly_spikes(_read_messages(spark, data_dir))


def event_forwarding_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forwarding latency per host, which reveals clock skew and backlogs."""
    return health.compute_forwarding_delays(_read_messages(spark, data_dir))


def event_record_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in record numbers, which indicate lost or deleted events."""
    return health.find_record_gaps(_read_messages(spark, data_dir))


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outage intervals of each service."""
    return health.service_outages(_read_messages(spark, data_dir))


def failed_logon_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed logons per account and whether a successful logon followed."""
    return attacks.failed_logon_bursts(_read_messages(spark, data_dir))


def password_spray_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source addresses that attempted logons to many accounts within an hour."""
    return attacks.detect_password_sprays(_read_messages(spark, data_dir))


def frequent_event_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of event codes that frequently co-occur on a host within an hour."""
    return patterns.find_frequent_code_sets(_read_messages(spark, data_dir))


def next_event_model(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 3, 14)
) -> DataFrame:
    """Return the actual and predicted code of each event from `first_day` onward."""
    return patterns.predict_next_codes(_read_messages(spark, data_dir), first_day)


def host_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores per host from event codes, active hours and accounts."""
    return score_host_days(_read_messages(spark, data_dir))


def event_retention_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: tuple[date, ...] = (date(2024, 3, 8), date(2024, 3, 11)),
) -> DataFrame:
    """Apply each retention cutoff and return the counts of raw and rolled-up events."""
    store = open_store(spark, root)
    retention.store_raw_events(_read_messages(spark, data_dir), store)
    for cutoff in cutoffs:
        retention.roll_up_expired_events(store, cutoff)
    return retention.retained_counts(store)
