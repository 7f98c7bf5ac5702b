"""Read multi-line records delimited by literal tags, such as the events of an XML log export.

Spark's XML source reads each file in a single task and requires well-formed input. The text source,
with the start tag as delimiter, reads a file in parallel and supports all of the session's file
systems and codecs. A chunk that contains an end tag is a record. The few that do not either continue
in the next chunk or are a file's truncated tail, and only those and their neighbours are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    posexplode,
    substring_index,
    when,
)

from tallyhouse.functions.markup import extract_tagged_records
from tallyhouse.operators.ordered import (
    concat_in_order,
    next_non_null,
    previous_non_null,
    with_window_measures,
)
from tallyhouse.operators.sizing import scoped_shuffle_partitions
from tallyhouse.sources import Paths
from tallyhouse.sources.text import small_file_packing, scan_text_chunks
from tallyhouse.storage.scratch import materialize


def _tags_are_unambiguous(start_tag: str, end_tag: str) -> bool:
    """Return whether the tags parse the same way from any starting offset.

    Tags that can overlap are ambiguous and can only be resolved by scanning from the start of the
    file. XML tags never overlap.
    """
    tags = (start_tag, end_tag)
    suffixes = (tag[offset:] for tag in tags for offset in range(1, len(tag)))
    has_overlap = any(tag.startswith(suffix) for suffix in suffixes for tag in tags)
    return not (has_overlap or start_tag in end_tag or end_tag in start_tag)


def scan_tagged_records(
    spark: SparkSession, paths: Paths, start_tag: str, end_tag: str
) -> DataFrame:
    """Return one row per `record`, tags included, with its file `path` and position (`place`).

    A record runs from a start tag to the first end tag after it. Other text and an unterminated
    tail are skipped in linear time. `place` increases within a file. The records do not depend on
    how files are split or compressed. If the tags can overlap, each file is read whole.
    """
    if not start_tag or not end_tag:
        raise ValueError("the start and end tags must not be empty")
    if _tags_are_unambiguous(start_tag, end_tag):
        records = _assemble_records(
            scan_text_chunks(spark, paths, start_tag), start_tag, end_tag
        )
    else:
        extracted = posexplode(
            extract_tagged_records("piece", start_tag, end_tag)
        ).alias("place", "record")
        records = scan_text_chunks(spark, paths, None).select("path", extracted)
    return records.withColumn("record", make_valid_utf8("record"))


def _assemble_records(chunks: DataFrame, start_tag: str, end_tag: str) -> DataFrame:
    has_end_tag = col("piece").contains(end_tag)
    body = substring_index("piece", end_tag, 1)
    record = concat(lit(start_tag), body, when(has_end_tag, end_tag).otherwise(""))
    # Row IDs are not stable across scans, so materialize the chunks before reusing them.
    with small_file_packing(chunks.sparkSession):
        chunks = materialize(
            chunks.withColumns({"record": record, "closed": has_end_tag}).drop("piece")
        )
    with scoped_shuffle_partitions(chunks):
        return materialize(_records(chunks))


def _records(chunks: DataFrame) -> DataFrame:
    # A chunk needs its neighbours if it is unclosed, follows an unclosed chunk, or starts a split.
    row_id = col("place.row")
    split_start_ids = (
        chunks.groupBy("path", "place.split")
        .agg(F.min(row_id).alias("edge"))
        .select("edge")
    )
    fragment_ids = chunks.filter(~col("closed")).select(
        explode(array(row_id, row_id + 1))
    )
    boundary_ids = materialize(split_start_ids.union(fragment_ids))
    complete, fragments = (
        chunks.join(boundary_ids, row_id == col("edge"), how)
        for how in ("anti", "semi")
    )

    end_position = when(col("closed"), col("place"))
    reassembled = (
        with_window_measures(
            fragments,
            ["path"],
            ["place"],
            before=previous_non_null("place"),
            end=next_non_null(end_position),
        )
        # Drop each file's first chunk, which is the text before the first start tag.
        .filter(col("before").isNotNull())
        .withColumn("end", coalesce(end_position, "end"))
        .dropna(subset="end")
        .groupBy("path", "end")
        .agg(concat_in_order("record", "place", ""))
    )
    return complete.select("path", "place", "record").union(reassembled)
