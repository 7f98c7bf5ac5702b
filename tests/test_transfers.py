"""Tests for quoted user files, query imports and log conversion. Malformed input is synthetic."""

from __future__ import annotations

import itertools
import json
import re
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col, substring_index

from tallyhouse.cli import main
from tallyhouse.jobs.log_conversion import run_log_conversion
from tallyhouse.plans.users.record import USER_SCHEMA
from tallyhouse.sources.tables import read_table
from tests.support import assert_same_rows, to_tuples, write_files, read_output_lines

NAMES = [
    "".join(chars)
    for n in range(4)
    for chars in itertools.product('a,"\\\n\r|', repeat=n)
]
USERS = list(enumerate([None, " é 😀 ", "Null", *NAMES]))


def test_only_fields_containing_a_delimiter_are_quoted(spark, table, tmp_path):
    users = [(1, "a,b"), (2, 'say "hi" \\'), (3, None), (4, "null"), (5, "")]
    table(users, USER_SCHEMA).write.parquet(f"{tmp_path}/users")
    options = ["--enclosing", '"', "--escape", "\\"]
    assert (
        main(
            ["write-delimited-users", f"{tmp_path}/users", f"{tmp_path}/text", *options]
        )
        == 0
    )
    expected_lines = ['1,"a,b"', r"2,say \"hi\" \\", "3,null", "4,null", "5,"]
    assert sorted(read_output_lines(tmp_path / "text")) == expected_lines
    assert (
        main(["read-delimited-users", f"{tmp_path}/text", f"{tmp_path}/back", *options])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/back"), [*users[:3], (4, None), (5, "")]
    )


def test_records_are_parsed_or_quarantined(spark, tmp_path):
    records = [
        '<Event xmlns="urn:x"><System><EventID Q="1">&#52;6 </EventID><EventID>7</EventID></System>'
        "<EventData><Data>x</Data><Data Name='Message'>a&lt;\r\nb</Data></EventData></Event>",
        "<Event><System><Event>cut off</Event>",
        '<Event xmlns:p="urn:p"><System><p:EventID>1</p:EventID><EventID/></System></Event>',
        "<Event><q:unbound/></Event>",
        "<Event></Event>",
    ]
    input_path = write_files(
        tmp_path / "in", {"a.xml": f"<Events>{' <EventID> '.join(records)}<Event><"}
    )
    result = run_log_conversion(spark, input_path, f"{tmp_path}/out")
    assert result.counters == {"CONVERTED": 3, "QUARANTINED": 2}
    assert sorted(to_tuples(result.rows.drop("path"))) == [
        (1, True, "46 ", 2, "a<\nb"),
        (2, False, None, None, None),
        (3, True, "", 0, None),
        (4, False, None, None, None),
        (5, True, None, 0, None),
    ]
    events, quarantine = (
        {
            row["position"]: row
            for row in map(json.loads, read_output_lines(tmp_path / "out" / subdir))
        }
        for subdir in ("events", "quarantine")
    )
    assert events[1]["system"][0] == {
        "name": "EventID",
        "value": "46 ",
        "attributes": {"Q": "1"},
    }
    quarantined_records = {
        position: row["record"] for position, row in quarantine.items()
    }
    assert quarantined_records == {2: records[1], 4: records[3]}
    assert main(["convert-logs", input_path, f"{tmp_path}/out"]) == 1


def test_sample_log_conversion_matches_reference_parser(spark, data_dir, tmp_path):
    files_df = read_table(spark, data_dir, "event_log_files").select(
        col("file_id").cast("string"), "file_text"
    )
    expected = []
    for file_name, text in to_tuples(files_df):
        for position, record in enumerate(
            re.findall("(?s)<Event[> ].*?</Event>", text), 1
        ):
            try:
                root = ElementTree.fromstring(record)
            except ElementTree.ParseError:
                expected.append((file_name, position, False, None, None, None))
                continue
            event_code = root.findtext("{*}System/{*}EventID")
            data_xpath = "{*}EventData/{*}Data"
            message = root.findtext(f"{data_xpath}[@Name='Message']")
            expected.append(
                (
                    file_name,
                    position,
                    True,
                    event_code,
                    len(root.findall(data_xpath)),
                    message,
                )
            )

    input_path = write_files(tmp_path / "in", dict(to_tuples(files_df)))
    actual_df = run_log_conversion(spark, input_path, f"{tmp_path}/out").rows
    assert_same_rows(
        actual_df.withColumn("path", substring_index("path", "/", -1)), expected
    )
