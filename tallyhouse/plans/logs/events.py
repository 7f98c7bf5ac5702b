"""Parse forwarded messages into events and deduplicate them.

A message is an *event* if its XML contains a valid timestamp, even if the XML is malformed. Hosts
resend messages, so messages with the same host and XML are duplicates of one event.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, sha2, unhex

from tallyhouse.functions.markup import attribute_text, data_field, first_element_text
from tallyhouse.functions.times import parse_utc_time
from tallyhouse.operators.columns import with_column_no_pushdown
from tallyhouse.plans.logs.records import EVENT_ID_ELEMENT

# Event codes used by the analyses.
LOG_CLEARED = "1102"
LOGON = "4624"
FAILED_LOGON = "4625"
LOGOFF = "4634"
PRIVILEGES_ASSIGNED = "4672"
PRIVILEGE_USED = "4673"
PROCESS_STARTED = "4688"
SERVICE_CHANGED = "7036"


def event_field(name: str) -> Column:
    """Extract a named Data field from the event XML."""
    return data_field("event_xml", name)


def target_account() -> Column:
    """Return the event's target account, lowercased because hosts use inconsistent casing."""
    return lower(event_field("TargetUserName"))


def event_digest() -> Column:
    """Return the message's SHA-256, used in place of the much larger XML in shuffles and state."""
    return unhex(sha2("event_xml", 256)).alias("digest")


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add `event_time` in UTC, or null if the message has no valid timestamp."""
    event_time = parse_utc_time(attribute_text("event_xml", "SystemTime"))
    return with_column_no_pushdown(messages, "event_time", event_time)


def filter_valid_events(messages: DataFrame) -> DataFrame:
    """Add `event_time` and keep the messages where it is valid. Duplicates are not removed."""
    return with_event_time(messages).filter(col("event_time").isNotNull())


def extract_event_fields(
    messages: DataFrame, *codes: str, **fields: Column
) -> DataFrame:
    """Apply `filter_valid_events`, add `code` and `fields`, and filter to `codes` if given."""
    if codes:
        # Prefilter with a cheap substring check so that most messages skip regex matching.
        code_filters = (
            col("event_xml").contains(f">{code}</{EVENT_ID_ELEMENT}>") for code in codes
        )
        messages = messages.filter(reduce(operator.or_, code_filters))
    event_code = first_element_text("event_xml", EVENT_ID_ELEMENT)
    events = with_column_no_pushdown(filter_valid_events(messages), "code", event_code)
    if codes:
        events = events.filter(col("code").isin(*codes))
    for name, value in fields.items():
        events = with_column_no_pushdown(events, name, value)
    return events


def deduplicate_events(messages: DataFrame, *columns: str) -> DataFrame:
    """Return `host`, `event_time` and `columns` once per event, for analyses that count events."""
    return (
        messages.select("host", "event_time", *columns, event_digest())
        .distinct()
        .drop("digest")
    )


def get_account_logons(messages: DataFrame) -> DataFrame:
    """Return one row per logon event with a non-null `account`."""
    logons = extract_event_fields(messages, LOGON, account=target_account())
    return deduplicate_events(logons.dropna(subset="account"), "account")
