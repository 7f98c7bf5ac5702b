"""Locate and load tokenizer files. They are read once and shipped to executors with the job."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of `file_name` in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return f"{directory}/{file_name}"


def read_vocabulary_file(spark: SparkSession, path: str) -> bytes:
    """Read a file from a local path or from any URI that the Spark session can access."""
    if urlsplit(path).scheme:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    return Path(path).read_bytes()
