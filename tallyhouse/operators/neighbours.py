"""Exact k-nearest-neighbour search over sparse vectors using cosine similarity.

Vectors are (item, feature, weight) rows. They are hash-partitioned into blocks of bounded size and
materialized once. Each pair of blocks is multiplied in a single task, which emits only the top k
neighbours per item. Compute is quadratic in the number of items, but pairs that share a feature
are never expanded into rows, so a hot feature needs no extra disk or memory.

The entries are shuffled once. Block pairs are processed in passes, each reduced to the top k per
item before the next starts, so disk usage scales with the number of entries rather than pairs.

Duplicate vectors are capped at the number needed to fill one item's top k.
"""

from __future__ import annotations

from math import ceil

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions import vector_blocks
from tallyhouse.operators.ordered import row_number, with_window_measures
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.session import session_settings
from tallyhouse.storage.scratch import materialize, stored

# Serialize the task code with the job so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(vector_blocks)

_ENTRY_COLUMNS = ("item", "feature", "weight")
_NUM_PROJECTIONS = 4
_ITEMS_PER_BLOCK = 8192
_ENTRIES_PER_BLOCK = 1_000_000
_BLOCKS_PER_PASS = 8
# Each block is a single row of several megabytes, so process one row per batch.
_SINGLE_ROW_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


@stored
def nearest_by_cosine(vectors: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` nearest neighbours of each item as (item, other, similarity, place).

    Weights must be positive. Items with no feature in common are never neighbours, and
    tie-breaking is unspecified.
    """
    vectors = materialize(vectors)
    # Rank pairs on numeric IDs, which is much faster than ranking on item names.
    items = materialize(
        with_window_measures(
            _summarize_vectors(vectors), [], ["item"], number=row_number()
        )
    )
    neighbours = _find_nearest_neighbours(vectors, items, limit)
    for side in ("item", "other"):
        id_lookup = items.select("number", col("item").alias(side))
        neighbours = (
            neighbours.withColumnRenamed(side, "number")
            .join(id_lookup, "number")
            .drop("number")
        )
    return neighbours.select("item", "other", "similarity", "place")


def _summarize_vectors(vectors: DataFrame) -> DataFrame:
    """Compute each item's L2 norm (`length`), `entries`, self-similarity (`square`) and `shape`.

    `shape` fingerprints the vector's direction: a hash of its features plus the unit vector's
    projections onto a few hashed axes. Projections are sums, so they can be normalized afterwards
    without first joining the entries to their vector's norm.
    """
    norm = sqrt(F.sum(col("weight") * col("weight")))
    weight = when(col("feature").isNotNull(), col("weight"))
    axes = (
        xxhash64(lit(seed), "feature") / 2.0**63 for seed in range(_NUM_PROJECTIONS)
    )
    projections = (
        F.round(F.sum(weight * axis) / norm, vector_blocks.DIGITS) for axis in axes
    )
    feature_hash = bit_xor(xxhash64("feature")).alias("features")
    summaries = vectors.groupBy("item").agg(
        norm.alias("length"),
        count(weight).alias("entries"),
        (F.sum(weight * weight) / norm / norm).alias("square"),
        struct(feature_hash, array(*projections).alias("products")).alias("shape"),
    )
    return summaries.dropna()


def _find_nearest_neighbours(
    vectors: DataFrame, items: DataFrame, limit: int
) -> DataFrame:
    # Keep `limit` + 1 duplicates of each vector, since one of them may be the query item itself.
    candidates = materialize(top_n_per_group(items, ["shape"], ["number"], limit + 1))
    representatives = candidates.filter(col("place") <= limit).select(
        "shape", col("number").alias("other")
    )
    duplicates = items.join(candidates, "number", "left_anti").join(
        representatives, "shape"
    )

    num_entries = items.agg(zeroifnull(F.sum("entries"))).first()[0]
    num_blocks = ceil(
        max(1, candidates.count() / _ITEMS_PER_BLOCK, num_entries / _ENTRIES_PER_BLOCK)
    )
    pairs = _best_of_passes(
        _write_vector_blocks(vectors, candidates, num_blocks, limit),
        range(num_blocks),
        limit,
    )
    return _top_k_per_item(
        pairs.union(duplicates.select("number", "other", "square")), limit
    )


def _top_k_per_item(pairs: DataFrame, limit: int) -> DataFrame:
    order = [F.round("similarity", vector_blocks.DIGITS).desc(), "other"]
    return top_n_per_group(pairs, ["item"], order, limit)


def _write_vector_blocks(
    vectors: DataFrame, candidates: DataFrame, num_blocks: int, limit: int
) -> DataFrame:
    """Pack and materialize the vectors of `candidates` as one row and one file per `block`."""
    # Union each item's ID and norm with its entries so they share one shuffle. Joining on item
    # would shuffle all entries a second time.
    metadata = candidates.select("item", "number", "length")
    entries = vectors.select(*_ENTRY_COLUMNS)
    bucketed = entries.unionByName(metadata, allowMissingColumns=True).withColumn(
        "block", pmod(xxhash64("item"), lit(num_blocks))
    )
    item_window = Window.partitionBy("block", "item")
    numbered = bucketed.repartition("block").select(
        "block",
        F.max("number").over(item_window).alias("number"),
        F.max("length").over(item_window).alias("length"),
        "feature",
        "weight",
    )
    feature_type = vectors.schema["feature"].dataType.simpleString()
    schema = (
        f"block long, features array<{feature_type}>, {vector_blocks.PACKED_ARRAYS}"
    )
    blocks = numbered.dropna().withColumnRenamed("number", "item").groupBy("block")
    packed = blocks.applyInArrow(lambda table: vector_blocks.pack(table, limit), schema)
    return materialize(packed, partition_by="block")


@stored
def _best_of_passes(blocks: DataFrame, numbers: range, limit: int) -> DataFrame:
    """Return each item's top neighbours over block pairs whose higher block ID is in `numbers`."""
    if len(numbers) <= _BLOCKS_PER_PASS:
        pairs = _best_of_block_pairs(blocks, numbers, limit)
    else:
        midpoint = len(numbers) // 2
        first_half = _best_of_passes(blocks, numbers[:midpoint], limit)
        pairs = first_half.union(_best_of_passes(blocks, numbers[midpoint:], limit))
    return _top_k_per_item(pairs, limit).drop("place")


def _best_of_block_pairs(blocks: DataFrame, numbers: range, limit: int) -> DataFrame:
    """Return the top neighbours per task. Tasks read their blocks directly, avoiding a shuffle."""
    eligible_blocks = blocks.filter(col("block") < numbers.stop)
    left = eligible_blocks.select(struct("*").alias("left"))
    right = eligible_blocks.filter(col("block") >= numbers.start).select(
        struct("*").alias("right")
    )
    join_condition = col("left.block") <= col("right.block")
    top_pairs = left.join(
        right.hint("shuffle_replicate_nl"), join_condition
    ).mapInArrow(
        lambda batches: vector_blocks.best_pairs(batches, limit),
        "item long, other long, similarity double",
    )
    with session_settings(blocks.sparkSession, _SINGLE_ROW_BATCH_CONF):
        return materialize(top_pairs)
