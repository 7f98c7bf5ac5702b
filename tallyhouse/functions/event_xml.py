"""Strict XML event parsing on executors. This module has no intra-package imports."""

from __future__ import annotations

import json
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa

PARSED_EVENT_SCHEMA = "code string, n_fields int, message string, json string"
_PARSED_EVENT_ARROW_TYPE = pa.struct(
    [
        ("code", pa.string()),
        ("n_fields", pa.int32()),
        ("message", pa.string()),
        ("json", pa.string()),
    ]
)
# Delimits the namespace URI, local name and prefix. Safe because this character is illegal in XML.
_NAMESPACE_SEPARATOR = "\x01"


def _qualified_name(name: str) -> str:
    """Return `prefix:name`, or just the local name if unprefixed, ignoring any default namespace."""
    return ":".join(name.split(_NAMESPACE_SEPARATOR)[:0:-1]) or name


def _parse_xml(record: str) -> Element:
    builder = TreeBuilder()
    parser = expat.ParserCreate(namespace_separator=_NAMESPACE_SEPARATOR)

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        builder.start(
            _qualified_name(name),
            {_qualified_name(key): attributes[key] for key in attributes},
        )

    parser.namespace_prefixes = True
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda name: builder.end(_qualified_name(name))
    parser.CharacterDataHandler = builder.data
    parser.Parse(record, True)
    return builder.close()


def _parse_event_record(record: str) -> tuple | None:
    try:
        event = _parse_xml(record)
    except expat.ExpatError:
        return None
    system_entries = [
        {
            "name": element.tag,
            "value": "".join(element.itertext()),
            "attributes": element.attrib,
        }
        for element in event.iterfind("System/*")
    ]
    data_entries = [
        {"name": element.get("Name"), "value": "".join(element.itertext())}
        for element in event.iterfind("EventData/Data")
    ]

    def find_value(entries: list[dict], name: str) -> str | None:
        return next(
            (entry["value"] for entry in entries if entry["name"] == name), None
        )

    event_json = json.dumps(
        {"system": system_entries, "data": data_entries},
        ensure_ascii=False,
        separators=(",", ":"),
    )
    return (
        find_value(system_entries, "EventID"),
        len(data_entries),
        find_value(data_entries, "Message"),
        event_json,
    )


def parse_events(records: pa.Array) -> pa.Array:
    """Parse records into `PARSED_EVENT_SCHEMA` structs of decoded values; malformed XML is null."""
    return pa.array(
        [_parse_event_record(record.as_py()) for record in records],
        _PARSED_EVENT_ARROW_TYPE,
    )
