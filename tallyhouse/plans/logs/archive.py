"""A deduplicated archive of records from overlapping log exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, lit, struct

from tallyhouse.functions.markup import element_text
from tallyhouse.functions.times import week_start
from tallyhouse.plans.logs.records import EVENT_ID_ELEMENT, split_records, record_number
from tallyhouse.storage.merges import not_yet_in, partitions_of
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.store import Append, Store, Table


def _deduplicate_records(table: Table, copies: DataFrame) -> DataFrame:
    """Count each record's copies and keep the one from the latest file, then the lowest code."""
    age = expr("TIMESTAMP_NTZ '1970-01-01'") - col("collected_at")
    sort_keys = (age, bitwise_not("file_id"), col("code").isNull())
    value_cols = ["code", "record", "file_id", "collected_at"]
    return (
        copies.groupBy(*table.keys)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct(*sort_keys, *value_cols)).alias("best"),
        )
        .withColumns({name: col("best")[name] for name in value_cols})
    )


ARCHIVE = Table(
    "archive",
    "host string, channel string, record_no bigint, copies bigint, file_id bigint, code string,"
    " collected_at timestamp_ntz, record string",
    keys=("host", "channel", "record_no"),
    fold=_deduplicate_records,
)
UNIDENTIFIED_RECORDS = Table(
    "unidentified_records", "file_id bigint, host string, record string"
)
MERGED_FILES = Table("merged_files", "file_id bigint", keys=("file_id",))


def merge_log_files(files: DataFrame, store: Store) -> None:
    """Upsert the records from files that have not been merged yet.

    Files are parsed once and committed one collection week at a time, so an interrupted run loses
    little work. Records without a channel or record number cannot be deduplicated, and are
    quarantined in `UNIDENTIFIED_RECORDS`.
    """
    parsed_cols = {
        "channel": element_text("record", "Channel"),
        "record_no": record_number("record"),
        "code": element_text("record", EVENT_ID_ELEMENT),
        "copies": lit(1),
    }
    has_key = col("channel").isNotNull() & col("record_no").isNotNull()
    with scratch_scope(store.spark):
        new_files = not_yet_in(store, MERGED_FILES, files).withColumn(
            "week", week_start("collected_at")
        )
        file_ids = materialize(new_files.select("file_id", "week"), partition_by="week")
        records = materialize(
            split_records(new_files).withColumns(parsed_cols), partition_by="week"
        )
        for week in sorted(partitions_of(file_ids, "week")):
            in_week = col("week") == week
            store.commit(
                Append(ARCHIVE, records.filter(in_week & has_key)),
                Append(UNIDENTIFIED_RECORDS, records.filter(in_week & ~has_key)),
                Append(MERGED_FILES, file_ids.filter(in_week)),
            )
