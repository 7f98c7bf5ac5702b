"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

_VERSION_LINE = b"WARC/1.1\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_fields(fields: dict[str, object]) -> bytes:
    """Serialize fields as header lines, skipping None values."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def _parse_fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name: value.strip() for name, _, value in pairs}


def build_http_header(payload: bytes) -> bytes:
    """Build the HTTP status line and response headers for an HTML `payload`."""
    fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return b"HTTP/1.1 200 OK\r\n" + format_fields(fields) + b"\r\n"


def split_http_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP response into its header fields and body."""
    header, _, body = block.partition(_HEADER_TERMINATOR)
    return _parse_fields(header.split(b"\r\n")[1:]), body


def compress_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize and gzip one record deterministically, adding its length and block digest.

    The output always ends in a zero byte, the high byte of gzip's length field. That byte can be
    nonzero for records of 16 MiB or more, in which case an empty gzip member is appended.
    """
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    record = b"".join(
        (_VERSION_LINE, format_fields(fields), b"\r\n", block, _HEADER_TERMINATOR)
    )
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record, raising on a corrupt record."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)), 1 << 16)
    while version := stream.readline():
        fields = _parse_fields(
            list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        )
        block = stream.read(int(fields.get("Content-Length", 0)))
        has_valid_framing = (
            version == _VERSION_LINE
            and stream.read(len(_HEADER_TERMINATOR)) == _HEADER_TERMINATOR
        )
        if not has_valid_framing or digest(block) != fields.get("WARC-Block-Digest"):
            raise ValueError(f"the record {fields.get('WARC-Record-ID')} is damaged")
        yield fields, block
