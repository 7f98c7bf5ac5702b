from __future__ import annotations

import random
from fractions import Fraction

import pytest
import regex

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_overlaps(
    docs: list[tuple], items: list[tuple], threshold: float
) -> list[tuple]:
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in set(docs)]
    return [
        (doc_id, item_id, len(item_shingles), n_shared, n_shared / len(item_shingles))
        for item_id, text in set(items)
        if (item_shingles := shingles(text))
        for doc_id, doc_shingles in shingled_docs
        if (n_shared := len(item_shingles & doc_shingles))
        >= Fraction(str(threshold)) * len(item_shingles)
    ]


def test_threshold_is_inclusive_in_long_documents(documents, table):
    item_words = generate_text(14, 1).split()
    texts = [
        f"{generate_text(20_000, n)} {', '.join(item_words[:n]).upper()}!"
        for n in (11, 12, 14)
    ]
    leaks_df = find_leaks(
        documents(texts), table([(7, " ".join(item_words))], ITEMS_SCHEMA)
    )
    assert_same_rows(leaks_df, [(1, 7, 10, 8, 0.8), (2, 7, 10, 10, 1.0)])


@pytest.mark.parametrize(("threshold", "broadcast_limit"), [(0.8, 10**6), (0.5, 0)])
def test_matches_brute_force_for_items_of_all_sizes(
    documents, table, as_on_a_cluster, monkeypatch, threshold, broadcast_limit
):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_VALUES", broadcast_limit)
    rng = random.Random(0)
    template = generate_text(7, "template")
    items = [
        (n, generate_text(size, n))
        for n, size in enumerate([3, 5, 6, 9, 14, 20, 37, 68, 150, 600])
    ]
    items += [(20 + n, f"{template} {generate_text(12, -n)}") for n in range(1, 6)]

    def perturb(text: str) -> str:
        edit_rate = rng.choice([0, 0.01, 0.03, 0.05, 0.1, 0.2])
        return " ".join(
            "edit" if rng.random() < edit_rate else word for word in text.split()
        )

    docs = [
        (
            n,
            f"{generate_text(rng.choice([0, 5, 400]), 100 + n)} {perturb(rng.choice(items)[1])}",
        )
        for n in range(300)
    ]
    expected = brute_force_overlaps(docs, items, threshold)
    assert 100 < len(expected) < 290
    assert_same_rows(
        find_leaks(documents(docs), table(items, ITEMS_SCHEMA), threshold), expected
    )


def test_handles_nulls_and_duplicate_rows(documents, table):
    leaked_text = generate_text(30, 1)
    clean_text = generate_text(30, 2)
    docs = [
        (None, leaked_text),
        (None, clean_text),
        (50, leaked_text),
        (50, leaked_text),
        (50, clean_text),
        (51, None),
        (52, ""),
    ]
    items = [
        (None, leaked_text),
        (1, leaked_text),
        (1, leaked_text),
        (2, None),
        (3, "..."),
        (4, EDGE_CASE_TEXTS[-1]),
    ]
    leaks_df = find_leaks(documents(docs), table(items, ITEMS_SCHEMA))
    assert_same_rows(leaks_df, brute_force_overlaps(docs, items, 0.8))
    clean_df = drop_contaminated(documents(docs), table(items, ITEMS_SCHEMA))
    assert_same_rows(clean_df, [row for row in docs if row[1] != leaked_text])


def test_empty_benchmark_returns_no_leaks(documents, table):
    assert find_leaks(documents(EDGE_CASE_TEXTS), table([], ITEMS_SCHEMA)).isEmpty()
