from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    grid_masks,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, load_sample_texts
from tests.support import assert_same_rows, get_final_plan, to_tuples


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxhash.xxh64(b" ".join(words[start : start + 4]), seed=42).intdigest()
        for start in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_edges(fingerprints: dict, max_distance: int) -> list[tuple]:
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: plain_fingerprint(text)
        for doc_id, text in load_sample_texts(data_dir).items()
    }
    component_ids = brute_force_components(
        fingerprints, brute_force_edges(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_same_rows(
        queries.simhash_groups(spark, data_dir).drop("component_size"), expected
    )


@pytest.mark.parametrize(
    ("distance", "tile_side"), [(4, 2048), (4, 5), (1, 5), (6, 50)]
)
def test_grid_join_preserves_connected_components(
    table, as_on_a_cluster, distance, tile_side
):
    rng, points = random.Random(distance), set()
    for _ in range(40):
        cluster = [rng.getrandbits(64)]
        for _ in range(15):
            flipped_bits = rng.sample(
                range(64), rng.randint(distance - 1, distance + 1)
            )
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        points.update(cluster)
    points.update(rng.getrandbits(9) for _ in range(200))
    signed_points = {point - (point >> 63 << 64) for point in points}

    fingerprints_df = table([(point,) for point in signed_points], "fingerprint long")
    actual_edges = to_tuples(link_fingerprints(fingerprints_df, distance, tile_side))
    expected_edges = brute_force_edges(
        {point: point for point in signed_points}, distance
    )
    assert brute_force_components(
        signed_points, actual_edges
    ) == brute_force_components(signed_points, expected_edges)


def test_dense_cluster_emits_spanning_forest_instead_of_all_pairs(table):
    fingerprints_df = table([(point,) for point in range(1024)], "fingerprint long")
    assert (
        link_fingerprints(fingerprints_df, 4).count() < len(grid_masks(1024, 4)) * 1024
    )


@pytest.mark.parametrize("n_points", [0, 10**7, 10**10])
def test_any_four_segments_are_excluded_by_some_grid_mask(n_points):
    masks = np.array(grid_masks(n_points, 4), np.uint64)
    for segments in itertools.combinations(range(32), 4):
        assert not (
            masks & np.uint64(sum(3 << 2 * segment for segment in segments))
        ).all()


def test_handles_edge_case_texts(documents):
    groups = (
        find_near_duplicate_groups(documents(EDGE_CASE_TEXTS))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in groups] == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )
    assert [row.component_id for row in groups] == [
        0,
        0,
        0,
        0,
        *range(4, len(EDGE_CASE_TEXTS)),
    ]


def test_keeps_one_row_per_near_duplicate_group(documents, as_on_a_cluster):
    long_text = generate_text(5000, 1)
    short_text = generate_text(50, 2)
    null_id_text = generate_text(50, 3)
    rows = [
        (None, long_text),
        (9, long_text),
        (4, f"{long_text} more"),
        (4, f"{long_text} more"),
        (9, short_text),
    ]
    rows += [
        (None, null_id_text),
        (None, null_id_text),
        *((n, short_text.upper()) for n in range(10, 400)),
    ]
    deduped_df = drop_near_duplicates(documents(rows))
    assert_same_rows(
        deduped_df, [(4, f"{long_text} more"), (9, short_text), (None, null_id_text)]
    )
    assert get_final_plan(deduped_df).count("Exchange") == 2
