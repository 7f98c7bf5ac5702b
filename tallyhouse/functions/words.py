"""Column expressions for text tokenization and normalization."""

from __future__ import annotations

import string
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    upper,
)

Case = Literal["lower", "upper"]

# Matches a run of non-delimiter characters. The delimiters are space, tab, LF, CR and form feed.
_TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# Matches a word, or an empty token for an empty line or for leading spaces before the first word.
_WORD_OR_EMPTY_PATTERN = r"[^ ]+|^(?=\z| ++[^ ])"


def whitespace_tokens(line: Column | str) -> Column:
    """Tokenize a line on whitespace, preserving case and punctuation."""
    return regexp_extract_all(line, lit(_TOKEN_PATTERN), 0)


def normalize(
    text: Column | str, case: Case = "lower", keep_digits: bool = True
) -> Column:
    """Keep only ASCII letters, digits and spaces, and normalize case: `Re-use` becomes `reuse`."""
    convert_case = {"lower": lower, "upper": upper}[case]
    # Java regexes use a lookup table for explicitly listed characters, over 10x faster than ranges.
    allowed_chars = string.ascii_letters + (string.digits if keep_digits else "")
    return convert_case(regexp_replace(text, f"[^{allowed_chars} ]", ""))


def normalized_tokens(
    line: Column | str,
    case: Case = "lower",
    keep_digits: bool = True,
    drop_empty: bool = False,
) -> Column:
    """Normalize a line and split it into tokens.

    Unless `drop_empty` is set, a line that is empty after normalization produces one empty token,
    as do leading spaces before the first word. Trailing spaces and space-only lines produce none.
    """
    normalized = normalize(line, case, keep_digits)
    if drop_empty:
        return array_remove(split(normalized, " "), "")
    return regexp_extract_all(normalized, lit(_WORD_OR_EMPTY_PATTERN), 0)


def search_words(line: Column | str) -> Column:
    """Return a line's non-empty, lowercase tokens for indexing and search."""
    return normalized_tokens(line, drop_empty=True)


def text_lines(text: Column | str) -> Column:
    """Split text into lines on LF, CRLF or CR."""
    return split(text, r"\r\n?|\n")


def top_level_folder(folder: Column | str) -> Column:
    """Return the top-level directory, which is used to group a collection by subject."""
    return substring_index(folder, "/", 1)
