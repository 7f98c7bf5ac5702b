"""Cluster near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes
one count by one, so the Manhattan distance between embeddings is a lower bound on the Hamming
distance. Narrow segments keep the bound tight; popcounts of wide ones concentrate around the mean.

The range join uses multiple grids of unit cells, because a cell in 32 dimensions has too many
neighbours to probe. Points within Manhattan distance d differ in at most d coordinates. The
coordinates are assigned round-robin to bands and each grid omits d bands, so such points share a
cell in at least one grid. Candidate pairs are filtered by Manhattan, then Hamming distance.

Fingerprints are deduplicated first, skewed cells are split into tiles of bounded size, and each
tile emits a spanning forest rather than all pairs. Connected components then merges the forests.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.documents import row_key, text_bytes
from tallyhouse.llm.tasks import map_rows
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.storage.scratch import materialize, stored

_HASH_SEED = 42
_HASH_BATCH_SIZE = 32_768
_NUM_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random segments have the same popcount.
_EQUAL_COUNT_PROBABILITY = 3 / 8
_TARGET_CELL_SIZE = 128


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of the `text` column as a signed long (Charikar, 2002).

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_words`
    words, or the whole text if shorter, is hashed with XXH64. A bit is 1 if it is set in more than
    half of the hashes, counting duplicates. Null or blank text has fingerprint 0.
    """
    return map_rows(lambda: partial(_simhash, shingle_words), "long", text_bytes())


def _simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), "u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the minimum ID in the connected component. Rows with blank text, null text or
    a null ID are clustered like any other; `component_id` is null if all IDs in the component are.
    Duplicate rows are counted separately. Empty input gives empty output, and other columns are
    ignored regardless of their names.
    """
    return _groups(docs, shingle_words, max_distance).select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("leader.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, the one with the minimum ID, per `find_near_duplicate_groups` group.

    Rows are returned unchanged. Ties between null or equal IDs are broken by a hash of the text.
    """
    groups = _groups(docs, shingle_words, max_distance)
    canonical_keys = groups.filter(col("key") == col("leader")).select("key")
    key = row_key().cast(canonical_keys.schema["key"].dataType)
    keyed = docs.select(key.alias("key"), struct("*").alias("row"))
    rows = keyed.join(canonical_keys.hint("merge"), "key", "semi")
    # The join already co-locates duplicate rows, so this window needs no extra shuffle.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("copy", row_number).filter(col("copy") == 1).select("row.*")


@stored
def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `key`, `fingerprint`, canonical key (`leader`) and `component_size`."""
    fingerprints = materialize(
        docs.select(
            row_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("key.id").isNull().alias("lacks_id"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(link_fingerprints(distinct, max_distance))
    members = materialize(
        distinct.join(components, col("fingerprint") == col("node"), "left")
        .filter(col("node").isNotNull() | (col("n") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    stats = members.groupBy("component").agg(
        F.min("first")["key"].alias("leader"), F.sum("n").alias("size")
    )
    clusters = join_aggregate(members, stats, ["component"]).select(
        "fingerprint", "leader", "size"
    )
    return join_aggregate(fingerprints, clusters, ["fingerprint"], "left").select(
        "key",
        "fingerprint",
        coalesce("leader", "key").alias("leader"),
        coalesce("size", lit(1)).alias("component_size"),
    )


@stored
def link_fingerprints(
    prints: DataFrame, max_distance: int, tile_side: int = 2048
) -> DataFrame:
    """Return (source, target) edges that span the similarity graph of distinct fingerprints.

    The edges give the same connected components as the full set of matching pairs. A cell with
    more than `tile_side` points is hashed into buckets of about that size, and each pair of buckets
    forms a tile, so no task has to hold an entire skewed cell and no match is missed.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must lie between 0 and 8")
    masks = lit(
        np.array(grid_masks(prints.count(), max_distance), np.uint64).view(np.int64)
    )
    points = prints.select(
        "fingerprint", posexplode(masks).alias("grid", "mask")
    ).select(
        "fingerprint",
        "grid",
        _segment_counts("fingerprint").bitwiseAND(col("mask")).alias("cell"),
    )
    cells = points.groupBy("grid", "cell").agg(
        ceil(count("*") / tile_side).alias("parts")
    )
    n_buckets = coalesce("parts", lit(1))
    bucket = pmod(xxhash64("fingerprint"), n_buckets)
    tiles = (
        join_aggregate(points, cells.filter(col("parts") > 1), ["grid", "cell"], "left")
        .withColumn("other_part", explode(sequence(lit(0), n_buckets - 1)))
        .groupBy(
            "grid", "cell", least(bucket, "other_part"), greatest(bucket, "other_part")
        )
        .agg(collect_list("fingerprint").alias("prints"))
        .filter(size("prints") > 1)
        .select("prints", transform("prints", _segment_counts).alias("counts"))
    )
    return tiles.mapInArrow(
        partial(_spanning_forests, max_distance), "source long, target long"
    )


def _segment_counts(bits: Column | str) -> Column:
    """Encode each segment's popcount in unary, so a XOR's popcount is the Manhattan distance."""
    low, high = (
        shiftrightunsigned(bits, shift).bitwiseAND(_LOW_BITS_MASK) for shift in (0, 1)
    )
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return a bit mask of each grid's coordinates. Larger inputs get more and finer grids."""
    for n_bands in range(max_distance + 2, _NUM_SEGMENTS // 2 + 1):
        bands = [
            sum(0b11 << 2 * segment for segment in range(band, _NUM_SEGMENTS, n_bands))
            for band in range(n_bands)
        ]
        masks = list(map(sum, itertools.combinations(bands, n_bands - max_distance)))
        p_collision = np.mean(
            [_EQUAL_COUNT_PROBABILITY ** (mask.bit_count() // 2) for mask in masks]
        )
        if n_points * p_collision <= _TARGET_CELL_SIZE:
            break
    return masks


def _spanning_forests(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each tile and yield spanning forest edges, vectorized per batch."""
    for tiles in batches:
        hashes, counts = (
            column.flatten().to_numpy().view(np.uint64) for column in tiles.columns
        )
        sizes = tiles["prints"].value_lengths().to_numpy()
        tile_ends = np.repeat(sizes.cumsum(), sizes)
        roots = np.arange(len(hashes))
        left = np.arange(len(hashes))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < tile_ends[left]]
            candidates = left[
                np.bitwise_count(counts[left] ^ counts[left + offset]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(hashes[candidates] ^ hashes[candidates + offset])
                <= max_distance
            ]
            _union_roots(roots, matches, matches + offset)
        non_roots = np.flatnonzero(roots != np.arange(len(hashes)))
        endpoints = hashes[non_roots].view(np.int64), hashes[roots[non_roots]].view(
            np.int64
        )
        yield pa.record_batch(list(endpoints), ["source", "target"])


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (left, right) pair in place, compressing paths so every node maps to its root."""
    while (disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[disjoint]], roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while (roots != (compressed := roots[roots])).any():
            roots[:] = compressed
