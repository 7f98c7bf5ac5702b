from __future__ import annotations

import base64
import gzip
import hashlib
import json

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.shards import MANIFEST_FILE
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.llm.warc_format import compress_record, read_records
from tallyhouse.storage.files import Location
from tests.llm.texts import EDGE_CASE_TEXTS, index_by_id, generate_text
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def expected_rows(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, results = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        results.append((page_id, len(payload), digest, *type_and_ref))
    return results


def test_query_matches_brute_force(spark, data_dir):
    pages = pq.read_table(
        f"{data_dir}/pages.parquet", columns=["page_id", "url", "html"]
    )
    expected = expected_rows(list(zip(*pages.to_pydict().values())))
    assert_same_rows(queries.warc_round_trip(spark, data_dir), expected)


def test_edge_case_pages_round_trip(spark, table, tmp_path):
    # Inject a fake WARC record and header to verify that they are treated as data.
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"]
    urls = [None, "http://a.example/é b\r\nPage-ID: 5", "http://a.example/?q=%20"]
    pages = [(n - 3, urls[n % 3], html) for n, html in enumerate(texts * 2)]
    write_warc(table(pages, PAGES_SCHEMA), f"{tmp_path}/out")
    records_df = read_warc(spark, f"{tmp_path}/out")
    metadata_df = records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(metadata_df, expected_rows(pages))
    records_by_id = index_by_id(records_df)
    assert [records_by_id[n - 3].html for n in range(len(texts))] == [
        "",
        None,
        *texts[2:],
    ]
    assert [records_by_id[n].url for n in range(3)] == [
        "about:blank",
        "http://a.example/%C3%A9%20b%0D%0APage-ID:%205",
        "http://a.example/?q=%20",
    ]


def test_null_ids_duplicate_rows_and_small_payloads(spark, table, tmp_path):
    pages = [
        (None, "u", "shared"),
        (5, "u", "shared"),
        (5, "u", "shared"),
        (5, "v", "other"),
    ]
    pages += [
        (None, "u", "nameless"),
        (None, "v", "nameless"),
        (6, "u", "x"),
        (7, "u", "x"),
    ]
    pages_df = table(pages, PAGES_SCHEMA).selectExpr(
        "*", "1 AS identity", "2 AS range", "3 AS payload"
    )
    write_warc(pages_df, f"{tmp_path}/out", min_revisit_bytes=2)
    records_df = read_warc(spark, f"{tmp_path}/out")
    responses = [(page_id, "response", None) for page_id in (5, 5, None, 6, 7)]
    revisits = [(None, "revisit", 5), (5, "revisit", 5), (None, "revisit", None)]
    assert_same_rows(
        records_df.select("page_id", "record_type", "refers_to"), responses + revisits
    )
    assert records_df.select("record_id").distinct().count() == len(pages)


def test_files_are_sorted_size_bounded_and_deterministic(
    spark, table, tmp_path, request
):
    pages = [
        (n * n, f"http://a.example/{n}", generate_text(200, max(n, 100)))
        for n in range(300)
    ]
    options = {"max_file_bytes": 20_000, "min_ranges": 3}
    manifest = write_warc(table(pages, PAGES_SCHEMA), f"{tmp_path}/a", **options)
    request.getfixturevalue("as_on_a_cluster")
    reordered_df = table(pages[::-1], PAGES_SCHEMA).repartition(5)
    assert write_warc(reordered_df, f"{tmp_path}/b", **options) == manifest

    assert json.loads((tmp_path / "a" / MANIFEST_FILE).read_text()) == manifest
    assert len(manifest["files"]) > 9
    page_ids, record_ids = [], set()
    for file in manifest["files"]:
        content = (tmp_path / "a" / file["name"]).read_bytes()
        assert (
            len(content) <= 20_000
            and hashlib.sha256(content).hexdigest() == file["sha256"]
        )
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        for headers, _ in list(read_records(content))[1:]:
            page_ids.append(int(headers["Page-ID"]))
            record_ids.add(headers["WARC-Record-ID"])
            assert (
                headers["WARC-Type"] == "response"
                or headers["WARC-Refers-To"] in record_ids
            )
    assert page_ids == [page[0] for page in pages]


def test_failed_commit_cleans_up_and_existing_output_is_not_overwritten(
    table, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    pages_df = table([(1, "u", "text")], PAGES_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Location, "write_text", raise_disk_full)
        write_warc(pages_df, f"{tmp_path}/out")
    assert not list(tmp_path.iterdir())
    write_warc(pages_df, f"{tmp_path}/out")
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/out")


def test_empty_input_writes_no_warc_files_and_unlisted_file_is_detected(
    spark, table, tmp_path
):
    assert write_warc(table([], PAGES_SCHEMA), f"{tmp_path}/out")["files"] == []
    assert read_warc(spark, f"{tmp_path}/out").isEmpty()
    (tmp_path / "out" / "stray.warc.gz").write_bytes(b"x")
    with pytest.raises(ValueError, match="stray"):
        read_warc(spark, f"{tmp_path}/out")


def test_large_record_ends_with_zero_byte_and_truncation_is_detected():
    block = b"x" * 2**24
    record = compress_record({}, block)
    assert record.endswith(b"\0")
    assert [parsed_block for _, parsed_block in read_records(record * 2)] == [block] * 2
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(gzip.compress(gzip.decompress(record)[:-9])))
