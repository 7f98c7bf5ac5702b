"""Readers for text, tagged records, Avro, databases and the Parquet input tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

Paths = str | Sequence[str]


def to_path_list(paths: Paths) -> list[str]:
    """Normalize one or more files, directories or globs to a list."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    if not path_list:
        raise ValueError("at least one input path is needed")
    return path_list


def union_inputs(inputs: Sequence[DataFrame]) -> DataFrame:
    """Union the inputs by column name, keeping duplicates.

    For inputs of the same format, passing all paths to a single reader gives a smaller query plan.
    """
    if not inputs:
        raise ValueError("at least one input is needed")
    return reduce(DataFrame.unionByName, inputs)
