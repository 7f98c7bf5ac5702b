"""Convert XML log exports to JSON Lines with decoded values."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    left,
    length,
    lit,
    regexp_extract,
    struct,
    substr,
    to_json,
    when,
)

from tallyhouse.functions import event_xml
from tallyhouse.jobs import JobResult, collect_counters
from tallyhouse.operators.columns import with_column_no_pushdown
from tallyhouse.operators.ordered import row_number, with_window_measures
from tallyhouse.operators.sizing import scoped_shuffle_partitions
from tallyhouse.plans.logs.records import END_TAG
from tallyhouse.sources import Paths
from tallyhouse.sources.tagged import scan_tagged_records
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import materialize

# Pickle the UDF module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(event_xml)


def _read_event_records(spark: SparkSession, inputs: Paths) -> DataFrame:
    """Read each `record` starting with `<Event>` or `<Event `, with its in-file sort key `place`."""
    raw_df = scan_tagged_records(spark, inputs, "<Event", END_TAG)
    # A match may start before the actual record, at `<Events>` or inside a corrupt record.
    trimmed_df = with_column_no_pushdown(
        raw_df, "record", regexp_extract("record", r"(?s)<Event[> ].*", 0)
    )
    return materialize(trimmed_df.filter(col("record") != ""))


def _convert_records(records_df: DataFrame) -> DataFrame:
    """Return each record's `position` in its file and its parsed fields, or raw text if malformed."""
    parse_udf = arrow_udf(event_xml.parse_events, event_xml.PARSED_EVENT_SCHEMA)
    is_well_formed = col("parsed").isNotNull()
    with scoped_shuffle_partitions(records_df):
        numbered_df = with_window_measures(
            records_df, ["path"], ["place"], position=row_number()
        )
        return materialize(
            with_column_no_pushdown(numbered_df, "parsed", parse_udf("record")).select(
                "path",
                "position",
                is_well_formed.alias("well_formed"),
                "parsed.*",
                when(~is_well_formed, col("record")).alias("record"),
            )
        )


def run_log_conversion(spark: SparkSession, inputs: Paths, output: str) -> JobResult:
    """Write well-formed records to `<output>/events` and malformed ones to `<output>/quarantine`.

    Both outputs are JSON Lines and include each record's `path` and `position`. Events contain
    their System elements and Data fields, while quarantined records retain their raw text. The two
    directories are committed together atomically.
    """
    target = Location(spark, output)
    target.require_absent()
    converted_df = _convert_records(_read_event_records(spark, inputs))
    source_json = to_json(struct("path", "position"))
    json_line = concat(
        left(source_json, length(source_json) - 1), lit(","), substr("json", lit(2))
    )
    with target.created_atomically() as staging_dir:
        converted_df.filter("well_formed").select(json_line).write.text(
            str(staging_dir / "events")
        )
        malformed_df = converted_df.filter("not well_formed").select(
            "path", "position", "record"
        )
        malformed_df.write.json(str(staging_dir / "quarantine"))
    counters_df = converted_df.agg(
        count("json").alias("converted"), count("record").alias("quarantined")
    )
    return JobResult(converted_df.drop("json", "record"), collect_counters(counters_df))
