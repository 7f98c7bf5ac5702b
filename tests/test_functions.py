"""Column functions on edge cases. The broken records and numbers are made up for the tests."""

from __future__ import annotations

import math
import random
import struct
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, isnan, lit, repeat

from tallyhouse.functions import markup, numbers, paths, times, words
from tallyhouse.session import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, table):
    """Assert that a column function maps the keys of a dict to its values."""

    def assert_cases(function, cases: dict, input_type: str = "string") -> None:
        with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            input_df = table([(value,) for value in cases], f"x {input_type}")
            results = [result for (result,) in input_df.select(function("x")).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_whitespace_tokens_preserve_case_and_punctuation(check):
    cases = {
        "Hello, hello  World!": ["Hello,", "hello", "World!"],
        "": [],
        " \t\f": [],
        "a\tb\fc": ["a", "b", "c"],
        "a\x0bb\xa0c": ["a\x0bb\xa0c"],
    }
    check(words.whitespace_tokens, cases)


def test_normalized_tokens_strip_special_characters_without_splitting(check):
    cases = {
        "don't re-use R2D2": ["dont", "reuse", "r2d2"],
        "a\tb": ["ab"],
        "café 42": ["caf", "42"],
        "\N{KELVIN SIGN}x": ["x"],
    }
    check(words.normalized_tokens, cases)
    check(
        lambda x: words.normalized_tokens(x, "upper", False), {"k9-b 42 z": ["KB", "Z"]}
    )


def test_empty_lines_and_leading_spaces_produce_empty_token(check):
    cases = {
        "": [""],
        "!!!": [""],
        " ": [],
        "! !": [],
        "  a  b ": ["", "a", "b"],
        None: None,
    }
    check(words.normalized_tokens, cases)
    check(words.search_words, {"": [], "  a  b ": ["a", "b"]})


def test_parse_double(check):
    accepted = {
        "1.5": 1.5,
        " -2e1\x0b": -20.0,
        ".5f": 0.5,
        "0x1.8p3": 12.0,
        "+Infinity": math.inf,
    }
    rejected = [
        "",
        " ",
        "inf",
        "nan",
        "1.2.3",
        "0x10",
        "Infinityd",
        "1_0",
        "１",
        "1\xa0",
    ]
    check(numbers.parse_double, {**accepted, **dict.fromkeys(rejected)})
    check(lambda x: isnan(numbers.parse_double(x)), {"NaN": True, "-NaN": True})


def test_parse_cents(check):
    accepted = {
        " +1.005 ": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999999": "1.00",
        "0" * 50 + "7": "7",
        "5e-3": "0.01",
        "1e-999999999": "0",
        "0e999999999": "0",
        "9999999999999999.99": "9999999999999999.99",
    }
    rejected = [
        "9999999999999999.995",
        "1e16",
        "1e999999999",
        "NaN",
        "1d",
        "0x1p0",
        "\x0b1",
        ".",
    ]
    cases = {text: Decimal(value) for text, value in accepted.items()}
    check(numbers.parse_cents, {**cases, **dict.fromkeys(rejected)})


def test_double_text(check):
    cases = {
        12.0: "12.0",
        1.5e7: "1.5E7",
        1e-4: "1.0E-4",
        0.001: "0.001",
        2e23: "2.0E23",
    }
    check(numbers.double_text, {**cases, -math.inf: "-Infinity"}, "double")


def test_double_text_uses_shortest_round_trip_representation(table):
    rng = random.Random(1)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    values += [
        float(f"{rng.randrange(1, 9999)}e{rng.randrange(-30, 30)}") for _ in range(3000)
    ]
    df = table(
        [(value,) for value in values if 1e-300 < abs(value) < math.inf], "x double"
    )

    def count_digits(text: str) -> int:
        return len(Decimal(text).normalize().as_tuple().digits)

    for value, text in df.select("x", numbers.double_text("x")).collect():
        assert float(text) == value and count_digits(text) == count_digits(repr(value))


def test_repeatable_sum_is_order_independent(table):
    amounts = [round(random.Random(seed).uniform(-500, 500), 2) for seed in range(500)]
    exact_sum = float(sum(Decimal(str(amount)) for amount in amounts))
    for ordering in (amounts, sorted(amounts)):
        df = table([(amount,) for amount in ordering], "x double")
        assert df.agg(numbers.repeatable_sum("x")).first()[0] == exact_sum


def test_parse_day_first_date(check):
    rejected = ["30/02/2024", "1/1/2024", "01/01/2024 ", "01/01/0000", "2024-01-01", ""]
    check(
        times.parse_day_first_date,
        {"29/02/2024": date(2024, 2, 29), **dict.fromkeys(rejected)},
    )


def test_parse_utc_time(check):
    rejected = [
        *("2024-03-05T24:00:00.000000Z", "2024-03-05T23:59:60.000000Z"),
        *("2024-03-05T09:48:57.007Z", "2024-03-05T09:48:57.007184Z\n", "tick 5", ""),
    ]
    cases = {"2024-03-05T09:48:57.007184Z": datetime(2024, 3, 5, 9, 48, 57, 7184)}
    check(times.parse_utc_time, {**cases, **dict.fromkeys(rejected)})


def test_element_text_returns_raw_content(check):
    cases = {
        "<Event><System><EventID>4672</EventID></System></Event>": "4672",
        "<EventID>1</EventID><EventID>2</EventID>": "1",
        "<EventID></EventID>": "",
        "<EventID> 7&amp;\n</EventID>": " 7&amp;\n",
        '<EventID Q="1">7036</EventID>': "7036",
        "<EventID /><EventID>3</EventID>": "3",
        "<EventIDs>1</EventID>": None,
        "<eventid>1</eventid>": None,
        "<EventID>1": None,
    }
    check(lambda x: markup.element_text(x, "EventID"), cases)


def test_many_unclosed_tags_are_parsed_in_one_pass(spark):
    text = repeat(lit('<Event><EventID><Data Name="A">'), 200_000)
    parsed_df = spark.range(1).select(
        markup.extract_tagged_records(text, "<Event>", "</Event>"),
        markup.element_text(text, "EventID"),
        markup.data_field(text, "A"),
    )
    assert tuple(parsed_df.first()) == ([], None, None)


def test_attribute_text_requires_exact_name_and_matching_quotes(check):
    cases = {
        """<a Old_T="1" T='x"y'/>""": 'x"y',
        '<a T=""/>': "",
        """<a T="1'/>""": None,
    }
    check(lambda x: markup.attribute_text(x, "T"), cases)


def test_data_fields_keep_first_occurrence_of_each_name(check):
    record = (
        """<Data Name="A">-</Data><Data Name="A">2</Data><Data Name="E"/>"""
        """<Data Type="t" Name='B'> b\n</Data><Data Name="AB"></Data><Data Name="C">cut"""
    )
    check(
        markup.data_fields,
        {record: {"A": None, "B": " b\n", "AB": None, "C": None}, "": {}},
    )
    check(
        lambda x: array(*(markup.data_field(x, name) for name in "ABCE")),
        {record: [None, " b\n", None, None]},
    )


def test_extract_partition_year_uses_only_first_matching_key(check):
    rejected = ["/y=20115/f", "/y=2011", "/y=x/y=2011/f", "/other/f"]
    check(
        lambda x: paths.extract_partition_year(x, "y"),
        {"/a/y=2011/f": 2011, **dict.fromkeys(rejected)},
    )
