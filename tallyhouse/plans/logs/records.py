"""Record counts and integrity checks for exported log files."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    raise_error,
    regexp_extract,
    size,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from tallyhouse.functions.markup import (
    count_literal,
    element_text,
    extract_tagged_records,
)

START_TAG = "<Event>"
END_TAG = "</Event>"
EVENT_ID_ELEMENT = "EventID"

OnMissing = Literal["null", "fail"]


def split_records(
    files: DataFrame, start_tag: str = START_TAG, end_tag: str = END_TAG
) -> DataFrame:
    """Explode `file_text` into one row per `record`, as `scan_tagged_records` does for paths."""
    records = explode(extract_tagged_records("file_text", start_tag, end_tag))
    return files.withColumn("record", records).drop("file_text")


def extract_element_text(
    records: DataFrame, element: str, on_missing: OnMissing = "null"
) -> DataFrame:
    """Add the element's raw text as `value`. A missing element yields null or fails the job."""
    if on_missing not in ("null", "fail"):
        raise ValueError("on_missing must be 'null' or 'fail'")
    value = element_text("record", element)
    if on_missing == "fail":
        error_message = concat(lit(f"no element {element} in record: "), "record")
        value = coalesce(value, raise_error(error_message))
    return records.withColumn("value", value)


def count_by_element(
    records: DataFrame, element: str, on_missing: OnMissing = "null"
) -> DataFrame:
    """Return the record count `n` for each `value` of the element."""
    values = extract_element_text(records, element, on_missing)
    return values.groupBy("value").agg(count("*").alias("n"))


def compute_event_counters(counts: DataFrame) -> DataFrame:
    """Aggregate `count_by_element` output into record, distinct-value and null-value counts."""
    return counts.agg(
        zeroifnull(F.sum("n")).alias("num_events"),
        count("value").alias("num_event_ids"),
        zeroifnull(F.sum(when(col("value").isNull(), col("n")))).alias("without_id"),
    )


def profile_elements(records: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Count records per value of several elements in one pass, as (element, value, n) rows."""
    element_structs = [
        struct(lit(name), element_text("record", name)) for name in elements
    ]
    values = records.select(inline(array(*element_structs)).alias("element", "value"))
    return values.groupBy("element", "value").agg(count("*").alias("n"))


def audit_files(files: DataFrame) -> DataFrame:
    """Count parseable records and tags per file, and flag files that are truncated mid-record."""

    def count_records(records: Column) -> Column:
        return size(records).cast("bigint")

    records = extract_tagged_records("file_text", START_TAG, END_TAG)
    without_id = F.filter(
        records, lambda record: element_text(record, EVENT_ID_ELEMENT).isNull()
    )
    return files.select(
        "file_id",
        count_records(records).alias("records"),
        count_records(without_id).alias("without_id"),
        count_literal("file_text", START_TAG).alias("start_tags"),
        count_literal("file_text", END_TAG).alias("end_tags"),
        substring_index("file_text", END_TAG, -1).contains(START_TAG).alias("cut_off"),
    )


def record_number(record: Column | str) -> Column:
    """Parse the record's sequence number per host and channel; null unless it is 1 to 18 digits."""
    text = element_text(record, "EventRecordID")
    return regexp_extract(text, r"^\d{1,18}\z", 0).try_cast("bigint")
