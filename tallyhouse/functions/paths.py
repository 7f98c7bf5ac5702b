"""Column expressions that extract values from a row's source file path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace, split_part, url_decode


def decode_path(encoded_path: Column | str) -> Column:
    """Percent-decode a Spark `_metadata` path, treating `+` as a literal rather than a space."""
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def extract_partition_year(path: Column | str, key: str) -> Column:
    """Extract the year after the first `<key>=` in a path; null unless it has the form `yyyy/`."""
    after_key = split_part(path, lit(f"{key}="), lit(2))
    return regexp_extract(after_key, r"^(\d{4})/", 1).try_cast("int")
