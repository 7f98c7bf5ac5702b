"""Remove boilerplate lines that appear on many sites, such as cookie notices and share buttons.

Raw line frequency is a poor signal because one large site repeats its own lines, so this module
counts distinct sites instead. Each line hash gets a bounded-size HyperLogLog sketch that supports
partial aggregation, so even a line in a third of all documents costs one sketch per task. Exact
counts are computed only for estimates close to the threshold. All steps run in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.documents import quoted_columns, let, row_key, join_annotations
from tallyhouse.storage.scratch import materialize, stored

_WHITESPACE = " \t\x0b\x0c\r"
_STANDARD_ERRORS = 6


def hash_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return (key, site, line_no, line_hash) for each non-blank line, trimmed before hashing."""
    lines = posexplode(split("text", "\n")).alias("line_no", "line")
    keyed_df = docs.select(row_key().alias("key"), col(site).alias("site"), "text")
    trimmed_line = btrim("line", lit(_WHITESPACE))
    return (
        keyed_df.select("key", "site", lines)
        .filter(trimmed_line != "")
        .select("key", "site", "line_no", xxhash64(trimmed_line).alias("line_hash"))
    )


@stored
def widespread_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return the line hashes found on at least `min_sites` sites; null counts as one site.

    The result has `line_hash`, `first_id` (the lowest id containing the line), `n_sites`, and
    `exact` (false if `n_sites` is an estimate). Each sketch has 2 ** `sketch_bits` registers.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    error_margin = math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    sketch = hll_sketch_agg(xxhash64("site"), sketch_bits)
    estimates_df = materialize(
        lines.groupBy("line_hash")
        .agg(
            F.min("key.id").alias("first_id"),
            hll_sketch_estimate(sketch).alias("n_sites"),
        )
        .filter(col("n_sites") >= min_sites - error_margin)
        .withColumn("exact", col("n_sites") <= min_sites + error_margin)
    )
    exact_counts_df = (
        lines.join(estimates_df.filter("exact"), "line_hash")
        .select("line_hash", "first_id", "exact", "site")
        .distinct()
        .groupBy("line_hash", "first_id", "exact")
        .agg(count("*").alias("n_sites"))
    )
    site_counts_df = estimates_df.filter(~col("exact")).unionByName(exact_counts_df)
    return site_counts_df.filter(col("n_sites") >= min_sites)


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` distinct sites from each `text`.

    With `keep_first`, each such line is kept in the lowest-id document that contains it, so one
    copy of a widely mirrored article remains. Adds `n_lines` (before removal) and `n_removed`.

    Lines are split on LF, and blank lines are always kept. A null text has no lines and stays null;
    a text with all lines removed becomes empty. Duplicate rows do not affect site counts and get
    the same result. A row with a null id never counts as the first. Runtime is linear in text
    length. Empty input gives empty output. Other columns pass through unless an output column has
    the same name.
    """
    boilerplate_df = _boilerplate_positions(
        docs, min_sites, site, keep_first, sketch_bits
    )
    return join_annotations(docs, row_key(), boilerplate_df, _remove_lines)


def strip_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Like `remove_boilerplate`, but return only the columns of `docs`, in their original order."""
    boilerplate_df = _boilerplate_positions(
        docs, min_sites, site, keep_first, sketch_bits
    )
    return join_annotations(
        docs,
        row_key(),
        boilerplate_df,
        lambda lines: struct(_remove_lines(lines)["text"].alias("text")),
    ).select(quoted_columns(docs))


def _remove_lines(line_numbers: Column) -> Column:
    removed_indices = coalesce(line_numbers, array())

    def build_result(lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), removed_indices
        )
        return struct(
            array_join(
                transform(kept_indices, lambda line_no: lines[line_no]), "\n"
            ).alias("text"),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            size(removed_indices).cast("long").alias("n_removed"),
        )

    return let(split("text", "\n"), build_result)


@stored
def _boilerplate_positions(
    docs: DataFrame, min_sites: int, site: str, keep_first: bool, sketch_bits: int
) -> DataFrame:
    lines = materialize(hash_lines(docs, site))
    matched_df = lines.join(
        widespread_lines(lines, min_sites, sketch_bits), "line_hash"
    )
    if keep_first:
        matched_df = matched_df.filter(
            col("key.id").isNull() | (col("key.id") > col("first_id"))
        )
    return matched_df.groupBy("key").agg(collect_set("line_no").alias("line_numbers"))
