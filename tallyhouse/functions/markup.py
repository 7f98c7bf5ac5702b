"""Regex-based extraction of raw values from XML-like text.

Log records are often truncated or malformed, and their values must be counted verbatim. An XML
parser would reject such records and trim and decode the values, so regexes are used instead.
Each pattern ends with a fallback alternative that consumes the remaining text when a closing tag is
missing. Without it, that text would be rescanned from every later opening tag, in quadratic time.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    concat,
    get,
    lit,
    map_from_entries,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    transform,
    when,
)


def _data_element_pattern(name_pattern: str) -> str:
    """Build a `<Data Name="...">` regex. Group 2 is the name; group 3 is the text, unless `-`."""
    start_tag_pattern = (
        rf"""<Data\s(?:[^>]*?\s)??Name=(["'])({name_pattern})\1[^>]*(?<!/)>"""
    )
    return rf"(?s){start_tag_pattern}(?:-</Data>|(.*?)</Data>|.*)"


def extract_tagged_records(text: Column | str, start_tag: str, end_tag: str) -> Column:
    """Extract each substring from a start tag to the next end tag, including both tags."""
    if not start_tag or not end_tag:
        raise ValueError("the start and end tags must not be empty")
    pattern = f"(?s){re.escape(start_tag)}(?:(.*?{re.escape(end_tag)})|.*)"
    suffixes = array_remove(regexp_extract_all(text, lit(pattern), 1), "")
    return transform(suffixes, lambda suffix: concat(lit(start_tag), suffix))


def count_literal(text: Column | str, literal: str) -> Column:
    """Count the occurrences of `literal` in `text`."""
    return regexp_count(text, lit(re.escape(literal))).cast("bigint")


def element_text(record: Column | str, element: str) -> Column:
    """Return the raw text of the first matching element that is not self-closing, or null."""
    escaped_name = re.escape(element)
    # Capture the preceding `>` with the text to distinguish an empty element from a missing one.
    match = regexp_extract(
        record,
        rf"(?s)<{escaped_name}(?:\s[^>]*+)?(?<!/)(?:(>.*?)</{escaped_name}>|>.*)",
        1,
    )
    return substr(nullif(match, lit("")), lit(2))


def first_element_text(record: Column | str, element: str) -> Column:
    """Like `element_text`, but return null if the first matching element is self-closing."""
    escaped_name = re.escape(element)
    pattern = (
        rf"(?s)<{escaped_name}(?:\s[^>]*+|/)?(?:(?<!/)(>.*?)</{escaped_name}>|>.*)"
    )
    return substr(nullif(regexp_extract(record, pattern, 1), lit("")), lit(2))


def attribute_text(record: Column | str, attribute: str) -> Column:
    """Return the raw value of the first matching attribute (single- or double-quoted), or null."""
    escaped_name = re.escape(attribute)
    pattern = rf"""(?s){escaped_name}=(?<![\w:.-]{escaped_name}=)(["'])(.*?)\1"""
    return get(regexp_extract_all(record, lit(pattern), 2), 0)


def data_field(record: Column | str, name: str) -> Column:
    """Return the text of the first Data element with this Name, or null if missing, empty or `-`."""
    return nullif(
        regexp_extract(record, _data_element_pattern(re.escape(name)), 3), lit("")
    )


def data_fields(record: Column | str) -> Column:
    """Return all named Data elements as a map, with the same values as `data_field`."""
    pattern = lit(_data_element_pattern("""[^"'>]*"""))
    names = regexp_extract_all(record, pattern, 2).alias("names")
    texts = regexp_extract_all(record, pattern, 3).alias("texts")

    def build_map(matches: Column) -> Column:
        def build_entry(name: Column) -> Column:
            text = get(
                matches.texts, (array_position(matches.names, name) - 1).cast("int")
            )
            return struct(name, when(text != "", text))

        return map_from_entries(transform(array_distinct(matches.names), build_entry))

    # Bind both regex results via a single-element array so each is evaluated once, not per name.
    return get(transform(array(struct(names, texts)), build_map), 0)
