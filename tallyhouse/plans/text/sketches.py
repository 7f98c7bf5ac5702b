"""Approximate word statistics from fixed-size, mergeable sketches, without shuffling the words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
    zeroifnull,
)

from tallyhouse.functions.sketches import distinct_sketch, estimate_distinct
from tallyhouse.operators.tokens import tokenize_normalized, tokenize_whitespace
from tallyhouse.plans.text.counts import with_shelf
from tallyhouse.storage.store import Replace, Store, Table

SHELF_SKETCHES = Table("shelf_sketches", "shelf string, n bigint, words binary")

# Map-side sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def store_shelf_sketches(lines: DataFrame, store: Store) -> None:
    """Store each shelf's total word count and a sketch of its distinct words."""
    words_by_shelf = tokenize_normalized(with_shelf(lines), drop_empty=True).groupBy(
        "shelf"
    )
    sketches = words_by_shelf.agg(
        count("*").alias("n"), distinct_sketch("word").alias("words")
    )
    store.commit(Replace(SHELF_SKETCHES, sketches))


def estimate_vocabulary(store: Store) -> DataFrame:
    """Estimate `distinct_words` per shelf and overall (null shelf) from the stored sketches."""
    sketches = store.read(SHELF_SKETCHES)
    aggregates = [
        zeroifnull(F.sum("n")).alias("n"),
        estimate_distinct("words").alias("distinct_words"),
    ]
    per_shelf = sketches.groupBy("shelf").agg(*aggregates)
    return per_shelf.unionByName(sketches.agg(*aggregates), allowMissingColumns=True)


def estimate_frequent_tokens(lines: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return tokens with a relative frequency of at least `1 / one_in` and their estimated count `n`.

    The frequent-items sketch never underestimates. With `10 * one_in` tracked items it
    overestimates by less than 30% of the threshold, so a few tokens just below may be reported.
    """
    max_tracked = lit(10 * one_in)
    top_k = lit(math.ceil(one_in / 0.7))
    partial_sketches = (
        tokenize_whitespace(
            lines.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        )
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", col("word"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), top_k)
    candidates = merged.select("total", inline(estimates).alias("word", "n"))
    return candidates.filter(col("n") * one_in >= col("total")).drop("total")
