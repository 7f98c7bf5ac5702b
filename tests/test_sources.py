"""Readers over small files and databases. The damaged files are made up for the tests."""

from __future__ import annotations

import gzip
import json
import random
import re

import pytest

from tallyhouse.plans.logs.records import split_records
from tallyhouse.session import session_settings
from tallyhouse.sources import text
from tallyhouse.sources.tagged import scan_tagged_records
from tests.support import assert_same_rows, to_tuples, write_files

# Synthetic log covering every kind of malformed record.
MALFORMED_LOG = (
    '<Events><Event xmlns="x">skipped</Event>\n<<Event>é\r\n/Event></Event> stray </Event>'
    "<Event>cut<Event>short</Event><Event></Event><Event>tail<"
)
MALFORMED_LOG_RECORDS = [
    "<Event>é\r\n/Event></Event>",
    "<Event>cut<Event>short</Event>",
    "<Event></Event>",
]


def test_reads_text_lines_from_directories_globs_and_compressed_files(spark, tmp_path):
    write_files(
        tmp_path, {"in/a.txt": "1\r\n\n2", "in/deep/b.txt": "3\r4\n", "c.log": "5"}
    )
    (tmp_path / "in/d.gz").write_bytes(gzip.compress(b"6\n"))
    lines_df = text.scan_text_lines(spark, [f"{tmp_path}/in", f"{tmp_path}/*.log"])
    assert_same_rows(lines_df, [(line,) for line in ["", *"123456"]])


def test_lines_include_url_decoded_file_basename(spark, tmp_path):
    names = ["a b.txt", "a+b.txt", "a%20b.txt", "é,1"]
    input_dir = write_files(tmp_path, {f"x/{name}": name for name in names})
    assert_same_rows(
        text.scan_text_with_file(spark, input_dir), [(name, name) for name in names]
    )


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {f"{number}.txt": str(number) for number in range(400)}
    )
    open_cost_key = "spark.sql.files.openCostInBytes"
    with session_settings(
        spark, {open_cost_key: "4m", "spark.sql.files.minPartitionNum": "2"}
    ):
        spark.conf.unset(open_cost_key)
        lines_df = text.scan_text_with_file(spark, input_dir)
        assert (
            lines_df.rdd.getNumPartitions() <= 3
            and spark.conf.get(open_cost_key, None) is None
        )
    assert_same_rows(
        lines_df, [(f"{number}.txt", str(number)) for number in range(400)]
    )


def test_reads_delimited_files(spark, tmp_path):
    input_dir = write_files(tmp_path, {"users.csv": "null,null\n,al\n1,a,b\n2,\n"})
    users_df = text.scan_delimited_records(
        spark, input_dir, "id bigint, username string"
    )
    assert_same_rows(
        users_df.drop("status"), [(None, None), (None, "al"), (1, "a"), (2, "")]
    )


def with_split_size(spark, n_bytes: int):
    return session_settings(spark, {"spark.sql.files.maxPartitionBytes": str(n_bytes)})


@pytest.mark.parametrize("split_bytes", [151, 10**6])
def test_reading_in_splits_matches_sequential_read(
    spark, tmp_path, as_on_a_cluster, split_bytes
):
    rng = random.Random(1)
    fragments = ["<E>", "</E>", "<", "<E", "/E>", "</E", "é", "\r\n"]
    files = {
        str(n): "".join(rng.choices(fragments, k=rng.randrange(500))) for n in range(6)
    }
    with with_split_size(spark, split_bytes):
        records_df = scan_tagged_records(
            spark, write_files(tmp_path, files), "<E>", "</E>"
        )
    assert to_tuples(records_df.orderBy("path", "place").select("path", "record")) == [
        (f"file:{tmp_path}/{name}", record)
        for name, content in sorted(files.items())
        for record in re.findall("(?s)<E>.*?</E>", content)
    ]


def test_tagged_records_from_files_and_from_column_match(spark, table, tmp_path):
    input_dir = write_files(tmp_path, {"a b+%20.xml": MALFORMED_LOG, "empty.xml": ""})
    expected = [(record,) for record in MALFORMED_LOG_RECORDS]
    with with_split_size(spark, 50):
        records_df = scan_tagged_records(spark, input_dir, "<Event>", "</Event>")
    assert_same_rows(records_df.select("record"), expected)
    assert_same_rows(
        split_records(table([(MALFORMED_LOG,)], "file_text string")), expected
    )


def test_tagged_reader_supports_all_codecs_and_session_file_systems(
    spark, table, tmp_path
):
    codecs = ["gzip", "bzip2", "deflate", "lz4", "snappy"]
    for codec in codecs:
        table([(MALFORMED_LOG,)], "value string").write.text(
            f"{tmp_path}/{codec}", compression=codec
        )
    # This mount exists only in the session's Hadoop configuration, so only Spark can open it.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.logs.link./in", f"file://{tmp_path}"
    )
    records_df = scan_tagged_records(spark, "viewfs://logs/in", "<Event>", "</Event>")
    assert_same_rows(
        records_df.select("record"),
        [(record,) for record in MALFORMED_LOG_RECORDS] * len(codecs),
    )


@pytest.mark.parametrize("name", ["log.xml.xz", "log.xml.gz"])
def test_decode_error_includes_file_name(spark, tmp_path, name):
    with pytest.raises(Exception, match=name):
        scan_tagged_records(
            spark, write_files(tmp_path, {name: MALFORMED_LOG}), "<Event>", "</Event>"
        )


def test_long_unterminated_record_is_skipped(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a": "<E>kept</E>" + f"<E>{'x' * 300}</e>" * 100_000}
    )
    records_df = scan_tagged_records(spark, input_dir, "<E>", "</E>")
    assert to_tuples(records_df.select("record")) == [("<E>kept</E>",)]


def test_large_file_is_read_in_multiple_splits(spark, tmp_path):
    records = [f"«{number}»" for number in range(300)]
    with with_split_size(spark, 333):
        records_df = scan_tagged_records(
            spark, write_files(tmp_path, {"big": "\n".join(records)}), "«", "»"
        )
    rows = to_tuples(records_df.select("record", "place.split"))
    assert sorted(record for record, _ in rows) == sorted(records)
    assert len({split for _, split in rows}) > 1


def test_identical_start_and_end_tags_are_paired_from_file_start(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a": "$$one$$ between $$two$$ $$tail"})
    records_df = scan_tagged_records(spark, input_dir, "$$", "$$")
    assert_same_rows(records_df.select("record"), [("$$one$$",), ("$$two$$",)])
