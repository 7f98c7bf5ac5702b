"""Topic modeling with non-negative matrix factorization (NMF).

The file-word weight matrix is approximated as the product of a file-topic and a topic-word matrix.
Both factors are DataFrames, with one row per file and per word. Each is solved in turn with the
other fixed (alternating non-negative least squares: Kim and Park, 2008), using one join with all
postings. Only the topics-by-topics Gram matrix is collected to the driver during a step.

Postings are partitioned into blocks by file once and never reshuffled. A step shuffles only factors
and partial sums, one row per block that contains the file or word. Spark recomputes lost blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sqrt,
    try_divide,
    xxhash64,
)

from tallyhouse.operators.ordered import concat_in_order
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.plans.text import FILE_KEY_COLUMNS
from tallyhouse.plans.text.counts import count_indexed_words
from tallyhouse.storage.scratch import materialize

_COORDINATE_DESCENT_SWEEPS = 40
_EPSILON = 1e-9
_POSTINGS_PER_BLOCK = 4_000_000
_POSTINGS_PER_PART = 50_000


@dataclass(frozen=True)
class _BlockedRows:
    """A DataFrame with one partition per `block`."""

    rows: DataFrame
    count: int

    def join(self, copies: DataFrame, *keys: str) -> DataFrame:
        """Join with `copies`, which has one row per block and key. Only `copies` is shuffled."""
        copartitioned = copies.repartitionById(self.count, "block").hint("shuffle_hash")
        return self.rows.join(copartitioned, ["block", *keys])


@contextmanager
def _persist_blocks(rows: DataFrame, count: int) -> Iterator[_BlockedRows]:
    try:
        # The planner only uses a cached DataFrame's partitioning once the cache is materialized.
        rows.persist(StorageLevel.DISK_ONLY).count()
        yield _BlockedRows(rows, count)
    finally:
        rows.unpersist()


def _assign_blocks(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return `counts` partitioned into blocks by file, and the block count. Large files are salted."""
    n_postings = counts.count()
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    n_blocks = ceil(
        max(
            1,
            n_postings / _POSTINGS_PER_BLOCK,
            min(parallelism, n_postings / _POSTINGS_PER_PART),
        )
    )
    part_counts = counts.groupBy(*FILE_KEY_COLUMNS).agg(
        F.ceil(F.count("*") / _POSTINGS_PER_PART).alias("parts")
    )
    # Safe to broadcast: each large file fills at least one part, so they number at most 80 per block.
    large_files = broadcast(materialize(part_counts.filter(col("parts") > 1)))
    with_parts = counts.join(large_files, FILE_KEY_COLUMNS, "left")
    salt = pmod(xxhash64("word"), "parts")
    block = pmod(F.hash(*FILE_KEY_COLUMNS, salt), lit(n_blocks)).alias("block")
    return (
        with_parts.select(block, *counts.columns).repartitionById(n_blocks, "block"),
        n_blocks,
    )


def _assign_key_ids(
    holders: DataFrame, keys: list[str], name: str, total: Column
) -> DataFrame:
    """Return each (block, key) with a surrogate ID in `name` and the key's `total` across blocks."""
    holders = materialize(holders)
    totals = (
        holders.groupBy(*keys)
        .agg(total)
        .withColumn(name, monotonically_increasing_id())
    )
    return materialize(holders.select("block", *keys).join(materialize(totals), keys))


def _compute_tfidf_weights(
    counts: _BlockedRows, n_files: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute TF-IDF weights, L2-normalized per file. Common words are down-weighted, not dropped.

    Returns the postings keyed by `file_id` and `word_id`, then the files and words of each block.
    """
    idf = log((n_files + 1) / F.sum("count")).alias("rarity")
    words = _assign_key_ids(
        counts.rows.groupBy("block", "word").count(), ["word"], "word_id", idf
    )
    tfidf = counts.join(words, "word").withColumn(
        "weight", (1 + log("n")) * col("rarity")
    )
    squared_sums = tfidf.groupBy("block", *FILE_KEY_COLUMNS).agg(
        F.sum(F.pow("weight", 2)).alias("square")
    )
    files = _assign_key_ids(
        squared_sums, FILE_KEY_COLUMNS, "file_id", sqrt(F.sum("square")).alias("length")
    )
    normalized_weight = (col("weight") / col("length")).alias("weight")
    postings = _BlockedRows(tfidf, counts.count).join(files, *FILE_KEY_COLUMNS)
    return (
        postings.select("block", "file_id", "word_id", normalized_weight),
        files,
        words,
    )


def _solve_nnls(gram: np.ndarray, rhs: Column) -> Column:
    """For each row, find the x >= 0 that minimizes x' gram x - 2 x' rhs by coordinate descent."""

    @arrow_udf("array<double>")
    def solve(rows: pa.Array) -> pa.Array:
        targets = rows.flatten().to_numpy().reshape(-1, len(gram)).T
        solution = np.zeros(targets.shape)
        for topic in np.tile(
            np.flatnonzero(gram.diagonal()), _COORDINATE_DESCENT_SWEEPS
        ):
            step = (targets[topic] - gram[topic] @ solution) / gram[topic, topic]
            solution[topic] = np.maximum(solution[topic] + step, 0)
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * len(gram), solution.T.ravel()
        )

    return solve(rhs)


def _solve_factors(
    postings: _BlockedRows,
    fixed_factors: DataFrame,
    holders: DataFrame,
    target_key: str,
    topics: int,
) -> DataFrame:
    """Solve for the `factors` of each `target_key` that best fit the postings, given `fixed_factors`.

    `holders` maps each key of `fixed_factors` to the blocks that need its factors.
    """
    factor_exprs = [f"factors[{topic}]" for topic in range(topics)]
    gram_entries = fixed_factors.selectExpr(
        *(f"zeroifnull(sum({a} * {b}))" for a in factor_exprs for b in factor_exprs)
    )
    gram = np.reshape(gram_entries.first(), (topics, topics))
    rhs = expr(
        f"array({', '.join(f'sum(weight * {factor})' for factor in factor_exprs)})"
    )
    join_key = fixed_factors.columns[0]
    replicated_factors = holders.select("block", join_key).join(fixed_factors, join_key)
    totals = (
        postings.join(replicated_factors, join_key)
        .groupBy(target_key)
        .agg(rhs.alias("sums"))
    )
    solution = _solve_nnls(gram, col("sums"))
    return materialize(totals.select(target_key, solution.alias("factors")))


def factorize(
    counts: DataFrame, files: DataFrame, topics: int, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Return file and word `factors`, one value per topic. Files without words are omitted."""
    with _persist_blocks(*_assign_blocks(counts)) as blocked_counts:
        weighted, block_files, block_words = _compute_tfidf_weights(
            blocked_counts, files.count()
        )
        file_lookup = block_files.select("file_id", *FILE_KEY_COLUMNS).distinct()
        # Initialize with skewed pseudo-random weights to break the symmetry between topics.
        random_weights = (
            F.pow(xxhash64(*FILE_KEY_COLUMNS, lit(topic)) / 2.0**63, 8)
            for topic in range(topics)
        )
        initial_factors = array(*random_weights).alias("factors")
        file_factors = materialize(
            files.join(file_lookup, FILE_KEY_COLUMNS, "left").select(
                "file_id", initial_factors
            )
        )
        with _persist_blocks(weighted, blocked_counts.count) as postings:
            for _ in range(iterations):
                word_factors = _solve_factors(
                    postings, file_factors, block_files, "word_id", topics
                )
                file_factors = _solve_factors(
                    postings, word_factors, block_words, "file_id", topics
                )
    word_lookup = block_words.select("word_id", "word").distinct()
    return (
        file_lookup.join(file_factors, "file_id").drop("file_id"),
        materialize(word_lookup.join(word_factors, "word_id").drop("word_id")),
    )


def learn_topics(
    lines: DataFrame,
    stop_list: DataFrame,
    topics: int = 8,
    iterations: int = 10,
    n_top_words: int = 10,
) -> DataFrame:
    """Return one row per file and `topic`, with the topic's mixture `weight` and `leading_words`.

    All files and indexed words are included. A file without words gets a uniform mixture.
    """
    if min(topics, iterations) < 1:
        raise ValueError("topics and iterations must be positive")
    files = materialize(lines.select(*FILE_KEY_COLUMNS).distinct())
    counts = materialize(count_indexed_words(lines, stop_list, *FILE_KEY_COLUMNS))
    file_factors, word_factors = factorize(counts, files, topics, iterations)

    word_weights = word_factors.select(
        "word", posexplode("factors").alias("topic", "weight")
    )
    word_weights = word_weights.filter(col("weight") > _EPSILON)
    topic_norms = dict(
        word_weights.groupBy("topic").agg(sqrt(F.sum(F.pow("weight", 2)))).collect()
    )
    top_words = top_n_per_group(
        word_weights, ["topic"], [desc("weight"), "word"], n_top_words
    )
    labels = dict(
        top_words.groupBy("topic").agg(concat_in_order("word", "place", " ")).collect()
    )

    scores = [
        col("factors")[topic] * topic_norms.get(topic, 0.0) for topic in range(topics)
    ]
    mixture = [
        coalesce(try_divide(score, sum(scores)), lit(1 / topics)) for score in scores
    ]
    weights = files.join(file_factors, FILE_KEY_COLUMNS, "left").select(
        *FILE_KEY_COLUMNS, posexplode(array(*mixture)).alias("topic", "weight")
    )
    all_labels = lit([labels.get(topic, "") for topic in range(topics)])
    return weights.withColumn("leading_words", get(all_labels, "topic"))
