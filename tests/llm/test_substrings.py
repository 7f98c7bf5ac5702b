from __future__ import annotations

import random

import pytest

from tallyhouse.llm.substrings import (
    _SubstringMatcher,
    _seeded_matches,
    remove_repeated_passages,
)
from tests.llm.texts import EDGE_CASE_TEXTS, index_by_id, generate_text
from tests.support import assert_same_rows


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return (doc_id, n_words, n_removed, remaining words) per row, using an index of all n-grams."""
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - length + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + length]), doc_id)
    results = []
    for doc_id, words in tokenized_docs:
        removed_positions = set()
        for start in range(len(words) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tuple(words[start : start + length])] < doc_id
            ):
                removed_positions.update(range(start, start + length))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return results


def assert_matches_brute_force(
    documents, rows: list[tuple], length: int = 13, anchor: int = 6
) -> None:
    deduped = remove_repeated_passages(documents(rows), length, anchor).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split())
        for r in deduped
    ]
    assert_same_rows(actual, brute_force_dedup(rows, length))


def test_removes_only_repeats_of_at_least_thirteen_words(documents):
    words = generate_text(200, 1).split()
    twelve_words, thirteen_words, passage = (" ".join(words[:n]) for n in (12, 13, 200))
    texts = [
        passage,
        f"p {twelve_words} q",
        f"a\n{thirteen_words}\n\nb\tc\n",
        f"x y {passage} z",
    ]
    deduped = index_by_id(remove_repeated_passages(documents(texts)))
    assert [deduped[n].text for n in range(4)] == [
        passage,
        texts[1],
        "a\nb\tc\n",
        "x y z",
    ]
    assert [deduped[n].repeats for n in range(4)] == [[], [], [(1, 13)], [(2, 200)]]
    assert [deduped[n].source_ids for n in range(4)] == [[], [], [0], [0]]


def test_finds_repeat_when_anchors_first_occur_in_other_contexts(documents):
    words = generate_text(13, 2).split()
    fragments = " ".join(
        " ".join([*words[start : start + 6], f"gap{start}"]) for start in range(8)
    )
    assert_matches_brute_force(
        documents,
        [(0, fragments), (1, " ".join(words)), (2, " ".join(["new", *words]))],
    )


@pytest.mark.parametrize(
    ("alphabet", "length", "anchor"),
    [("ab", 13, 6), ("abcdef", 5, 3), ("abcd", 4, 4), ("abc", 8, 1)],
)
def test_matches_brute_force_on_small_vocabulary(
    documents, as_on_a_cluster, alphabet, length, anchor
):
    rng = random.Random(length)
    rows = [
        (n, " ".join(rng.choices(alphabet, k=rng.randrange(220)))) for n in range(40)
    ]
    assert_matches_brute_force(documents, rows, length, anchor)


def test_matches_brute_force_on_spliced_passages_with_null_and_duplicate_ids(documents):
    rng = random.Random(3)
    source_words = generate_text(3000, 3).split()

    def make_spliced_text() -> str:
        starts = rng.choices(range(3000), k=6)
        return " ".join(
            word
            for start in starts
            for word in source_words[start : start + rng.randrange(8, 90)]
        )

    rows = [
        (rng.choice([None, *range(-5, 20)]), make_spliced_text()) for _ in range(40)
    ]
    assert_matches_brute_force(documents, rows + rows[:5])


def test_handles_edge_case_texts_and_many_duplicates(documents):
    duplicates = [generate_text(30, 4)] * 500 + ["same " * 4000] * 3
    assert_matches_brute_force(
        documents, list(enumerate(EDGE_CASE_TEXTS * 2 + duplicates))
    )


def test_duplicate_source_rows_produce_one_seed_match(documents):
    passage = generate_text(40, "repeated")
    docs_df = documents([(0, passage)] * 300 + [(1, passage)])
    (row,) = _seeded_matches(
        docs_df, _SubstringMatcher(min_words=13, anchor_words=6)
    ).collect()
    assert (row.doc_id, len(row.matches)) == (1, 1)
