"""Schemas and reader for the input tables, each stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "shop_feed_lines": (
        "delivery_id bigint, feed string, file_name string, received_at timestamp_ntz,"
        " line_no bigint, line string"
    ),
    "till_summaries": (
        "summary_id bigint, shop string, closed_at timestamp_ntz,"
        " totals array<struct<category string, amount double>>"
    ),
    "text_lines": "folder string, file_name string, line_no bigint, line string",
    "text_revisions": (
        "revision_id bigint, folder string, file_name string, changed_at timestamp_ntz,"
        " file_text string"
    ),
    "stop_list": "line_no bigint, word string",
    "saved_searches": "search_id bigint, terms string",
    "event_log_files": "file_id bigint, host string, collected_at timestamp_ntz, file_text string",
    "forwarded_events": (
        "message_id bigint, host string, received_at timestamp_ntz, event_xml string"
    ),
    "user_accounts": "id bigint, username string, regdate date",
    "user_avro_rows": "file_path string, id bigint, username string",
    "user_dump_lines": "file_name string, line_no bigint, line string",
    "user_changes": (
        "change_id bigint, id bigint, changed_at timestamp_ntz, deleted boolean,"
        " username string, regdate date"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
