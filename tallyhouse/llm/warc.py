"""Write web pages as sharded WARC archives, and read them back.

The output is deterministic regardless of input order, partitioning or cluster. Id range boundaries
come from exact running sums instead of Spark's sampling, and every header is derived from the
page. Payloads are deduplicated by hash, so the HTML itself is shuffled only once.
"""

from __future__ import annotations

import itertools
import string
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    isnull,
    length,
    lit,
    sha2,
    struct,
    zeroifnull,
)

from tallyhouse.llm.shards import SHARD_CHUNK_SCHEMA, read_shards, write_shards
from tallyhouse.llm.tasks import map_partition_rows
from tallyhouse.llm.warc_format import (
    compress_record,
    digest,
    format_fields,
    build_http_header,
    read_records,
    split_http_response,
)
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import running_sum, with_window_measures
from tallyhouse.storage.scratch import materialize, working_tables

WARC_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
    " payload_digest string, html string, record_id string, file string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_BYTES = 512
_MIN_PAGE_ID = -(2**63)


def write_warc(
    pages: DataFrame,
    path: str,
    max_file_bytes: int = 64 * 2**20,
    range_bytes: int = 2**30,
    min_ranges: int = 16,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> dict:
    """Write one record per (page_id, url, html) row to a new directory and return the manifest.

    Sorted by name, the files contain the pages in ascending id order. Each task writes one range of
    about `range_bytes` uncompressed, or less if needed to reach `min_ranges`, and rolls over to a
    new file before exceeding `max_file_bytes`. An oversized record gets its own file. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the lowest id becomes the response
    record and the others become revisit records.

    A null html is an empty payload, a null url becomes `about:blank`, and invalid URI characters
    are percent-encoded. Null ids sort first but have the lowest priority in deduplication. For
    duplicate rows, later occurrences are revisits. Other columns are ignored. Empty input produces
    a manifest and no data files.
    """
    payload = coalesce("html", lit("")).cast("binary")
    records_df = pages.select(
        col("page_id").cast("long"),
        sha2(payload, 256).alias("identity"),
        "url",
        payload.alias("payload"),
    )
    with working_tables(pages.sparkSession):
        index_df = materialize(
            records_df.withColumn("size", length("payload")).drop("payload")
        )
        range_starts = _compute_range_boundaries(index_df, range_bytes, min_ranges)
        originals_df = _find_revisit_originals(
            index_df.filter(col("size") >= min_revisit_bytes)
        )
        # The row referencing a page's original, if any, sorts directly before the page, which
        # avoids a join on the payload rows.
        sorted_df = (
            records_df.unionByName(originals_df, allowMissingColumns=True)
            .withColumn("range", _range_index(range_starts))
            .repartitionById(max(len(range_starts), 1), "range")
            .sortWithinPartitions("page_id", "identity", isnull("original"), "url")
        )
        writer = _WarcWriter(max_file_bytes, date)
        chunks_df = map_partition_rows(sorted_df, writer.pieces, SHARD_CHUNK_SCHEMA)
        return write_shards(
            chunks_df, path, {"format": "WARC/1.1", "pages": index_df.count()}
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_warc` as `WARC_RECORD_SCHEMA` rows, verifying all digests.

    `payload_bytes` and the base32 SHA-1 `payload_digest` describe the full payload. A revisit has
    a null `html`, and `refers_to` is the `page_id` of its response record.
    """
    return map_partition_rows(
        read_shards(spark, path)[1], _read_pages, WARC_RECORD_SCHEMA
    )


def _find_revisit_originals(index_df: DataFrame) -> DataFrame:
    """Map each page with a duplicated payload to the id and url of the `original` that stores it."""
    page = struct(isnull("page_id").alias("lacks_id"), "page_id", "url")
    groups_df = index_df.groupBy("identity").agg(
        F.min(page).alias("original"), count("*").alias("n")
    )
    duplicates_df = join_aggregate(
        index_df, groups_df.filter(col("n") > 1), ["identity"]
    )
    return duplicates_df.select("page_id", "identity", "original")


def _page_sort_key() -> Column:
    return coalesce("page_id", lit(_MIN_PAGE_ID))


def _compute_range_boundaries(
    index_df: DataFrame, range_bytes: int, min_ranges: int
) -> np.ndarray:
    """Return the first id of each range in ascending order. Collects only one value per task."""
    weights_df = index_df.select(
        _page_sort_key().alias("id"), (col("size") + _HEADER_BYTES).alias("weight")
    )
    total_bytes = weights_df.agg(zeroifnull(F.sum("weight"))).first()[0]
    target_bytes = min(range_bytes, total_bytes // min_ranges + 1)
    cumulative_df = with_window_measures(
        weights_df, [], ["id", "weight"], end=running_sum("weight")
    )
    ranges = cumulative_df.groupBy(floor((col("end") - col("weight")) / target_bytes))
    return np.unique(
        ranges.agg(F.min("id").alias("start")).toArrow()["start"].to_numpy()
    )


def _range_index(range_starts: np.ndarray) -> Column:
    @arrow_udf("int")
    def find_range(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(range_starts[1:], ids.to_numpy(), "right"), pa.int32()
        )

    return find_range(_page_sort_key())


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def _to_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


@dataclass(frozen=True)
class _WarcWriter:
    max_file_bytes: int
    date: str

    def pieces(self, rows: Iterable[dict]) -> Iterator[tuple[str, int, bytes]]:
        """Yield (file, offset, content) chunks for sorted rows. Each file starts with a warcinfo."""
        for range_id, range_rows in itertools.groupby(rows, itemgetter("range")):
            file_names = (
                f"pages-{range_id:06d}-{n:05d}.warc.gz" for n in itertools.count()
            )
            file_name, file_size = None, 0
            for record in self._records(range_rows):
                if file_name is None or file_size + len(record) > self.max_file_bytes:
                    file_name = next(file_names)
                    warcinfo = self._description(file_name)
                    yield file_name, 0, warcinfo
                    file_size = len(warcinfo)
                yield file_name, file_size, record
                file_size += len(record)

    def _records(self, rows: Iterable[dict]) -> Iterator[bytes]:
        for _, group_rows in itertools.groupby(rows, itemgetter("page_id", "identity")):
            original, occurrences = None, itertools.count()
            for row in group_rows:
                if row["original"]:
                    original = row["original"]
                else:
                    yield self._record(row, next(occurrences), original)

    def _record(self, page: dict, occurrence: int, original: dict | None) -> bytes:
        payload = page["payload"]
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page["page_id"], page["identity"], occurrence),
            "WARC-Date": self.date,
            "WARC-Target-URI": _to_target_uri(page["url"]),
            "WARC-Payload-Digest": digest(payload),
            "Content-Type": "application/http;msgtype=response",
            "Page-ID": page["page_id"],
        }
        if original is None or (original["page_id"], 0) == (
            page["page_id"],
            occurrence,
        ):
            return compress_record(fields, build_http_header(payload) + payload)
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], page["identity"], 0),
            "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": original["page_id"],
        }
        return compress_record(fields, build_http_header(payload))

    def _description(self, file_name: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(file_name, self.date),
            "WARC-Date": self.date,
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        metadata = {"software": "tallyhouse", "format": "WARC File Format 1.1"}
        return compress_record(fields, format_fields(metadata))


def _read_pages(files: Iterable[dict]) -> Iterator[tuple]:
    for file in files:
        records = read_records(file["content"])
        file_name = next(records)[0]["WARC-Filename"]
        for fields, block in records:
            http_fields, payload = split_http_response(block)
            is_response = fields["WARC-Type"] == "response"
            if is_response and digest(payload) != fields["WARC-Payload-Digest"]:
                raise ValueError(
                    f"the payload of {fields['WARC-Record-ID']} is damaged"
                )
            page_id, refers_to = (
                fields.get(field) for field in ("Page-ID", "Refers-To-Page-ID")
            )
            yield (
                page_id and int(page_id),
                fields["WARC-Target-URI"],
                fields["WARC-Type"],
                refers_to and int(refers_to),
                int(http_fields["Content-Length"]),
                fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                payload.decode(errors="replace") if is_response else None,
                fields["WARC-Record-ID"],
                file_name,
            )
