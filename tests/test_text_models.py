"""Test text estimates and models against brute-force results or held-out data."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, when

from tallyhouse.plans.text import queries
from tallyhouse.plans.text.classifier import classify_files
from tallyhouse.plans.text.search import suggest_spellings
from tallyhouse.plans.text.sketches import estimate_frequent_tokens
from tallyhouse.plans.text.topics import learn_topics
from tests.support import assert_same_rows, run_named_sql, to_tuples


@pytest.fixture
def two_subjects(table) -> tuple[DataFrame, DataFrame]:
    """Return a corpus of single-subject files plus one stop-word-only file, and its stop list."""
    rng = random.Random(2)
    rows = [("sea", "blank", 1, "the")]
    for subject in ("sea", "ore"):
        vocabulary = [f"{subject}{number}" for number in range(15)]
        for file_id in range(20):
            lines = [" the ".join(rng.choices(vocabulary, k=6)) for _ in range(3)]
            rows += [(subject, str(file_id), *line) for line in enumerate(lines)]
    return table(rows, "text_lines"), table([(1, "the")], "stop_list")


def test_word_graph_rank_matches_reference_page_rank(spark, any_dir):
    occurrences_pdf = run_named_sql("indexed_words", any_dir).sort_values(
        "place_in_line"
    )
    weights = Counter()
    for words in occurrences_pdf.groupby(["folder", "file_name", "line_no"]).word.agg(
        list
    ):
        weights.update(pair for pair in pairwise(words) if pair[0] != pair[1])
        weights.update(pair for pair in pairwise(reversed(words)) if pair[0] != pair[1])
    edges_pdf = pd.DataFrame(
        [(*pair, n) for pair, n in weights.items()], columns=["a", "b", "n"]
    )
    transition_probs = (
        edges_pdf.n / edges_pdf.groupby("a").n.transform("sum")
    ).to_numpy()
    degrees = edges_pdf.groupby("a").size()
    scores = pd.Series(1 / len(degrees), degrees.index)
    for _ in range(20):
        contributions = (
            (scores[edges_pdf.a] * transition_probs)
            .groupby(edges_pdf.b.to_numpy())
            .sum()
        )
        scores = 0.15 / len(degrees) + 0.85 * contributions

    assert_same_rows(
        queries.word_graph_rank(spark, any_dir), zip(scores.index, degrees, scores)
    )


def assert_top_five_neighbours(neighbours_df: DataFrame, vectors: pd.DataFrame) -> None:
    """Assert that the (item, other, similarity) rows are each item's exact top five by cosine."""
    unit_vectors = vectors.div(np.linalg.norm(vectors, axis=1), axis=0)
    pairs_pdf = neighbours_df.toDF("item", "other", "similarity").toPandas()
    expected = (
        unit_vectors.loc[pairs_pdf["item"]].to_numpy()
        * unit_vectors.loc[pairs_pdf.other].to_numpy()
    ).sum(axis=1)
    assert (
        np.allclose(pairs_pdf.similarity, expected)
        and not pairs_pdf.duplicated(["item", "other"]).any()
    )
    scores_by_item = pairs_pdf.groupby("item").similarity.agg(sorted).to_dict()
    matrix = unit_vectors.to_numpy()
    for start in range(0, len(matrix), 1000):
        for row_idx, cosines in enumerate(
            matrix[start : start + 1000] @ matrix.T, start
        ):
            cosines[row_idx] = 0
            top_scores = np.sort(cosines[cosines > 0])[-5:].tolist()
            assert scores_by_item.get(unit_vectors.index[row_idx], []) == pytest.approx(
                top_scores, abs=1e-9
            )


@cache
def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_spelling_suggestions_include_all_words_within_edit_distance_two(table):
    rng = random.Random(6)
    words = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 8))) for _ in range(400)}
    )
    query_terms = words[::4]
    vocabulary = sorted(set(words) - set(words[::4]))
    lines_df = table([("x", "f", 1, " ".join(vocabulary))], "text_lines")
    searches_df = table([(1, " ".join(query_terms))], "saved_searches")

    suggestions_df = suggest_spellings(
        lines_df, table([], "stop_list"), searches_df, limit=len(vocabulary)
    )
    pairs = [
        (term, word, edit_distance(term, word))
        for term in query_terms
        for word in vocabulary
    ]
    assert_same_rows(
        suggestions_df.drop("place", "n"), [pair for pair in pairs if pair[2] <= 2]
    )


def test_vocabulary_size_estimates_are_within_tolerance(spark, any_dir):
    occurrences_pdf = run_named_sql("word_occurrences", any_dir)
    groups = {None: occurrences_pdf, **dict(list(occurrences_pdf.groupby("shelf")))}
    estimates = to_tuples(queries.approx_vocabulary_size(spark, any_dir))
    assert len(estimates) == len(groups)
    for shelf, n, distinct_words in estimates:
        assert n == len(groups[shelf])
        assert distinct_words == pytest.approx(
            groups[shelf].word.nunique(), rel=0.05, abs=2
        )


def assert_frequent_tokens(
    estimates_df: DataFrame, exact_counts: dict[str, int]
) -> None:
    estimated_counts = dict(to_tuples(estimates_df))
    total = sum(exact_counts.values())
    assert {word for word, n in exact_counts.items() if n >= total / 1000} <= set(
        estimated_counts
    )
    for word, n in estimated_counts.items():
        assert (
            exact_counts[word] >= total / 2000
            and abs(n - exact_counts[word]) <= total / 2000
        )


def test_frequent_token_estimates_are_within_error_bounds(spark, any_dir):
    exact_counts = run_named_sql("word_count", any_dir).set_index("word").n.to_dict()
    assert_frequent_tokens(queries.approx_frequent_words(spark, any_dir), exact_counts)


def test_frequent_tokens_at_threshold_are_found_among_many_rare_tokens(spark):
    row_id = col("id")
    frequent_token = format_string("é%d", row_id % 1000)
    line = when(row_id % 1000 < 300, frequent_token).otherwise(F.hex(row_id))
    lines_df = spark.range(400_000).select(line.alias("line"))
    assert_frequent_tokens(
        estimate_frequent_tokens(lines_df), Counter(lines_df.toArrow()[0].to_pylist())
    )


def test_classifier_predicts_shelf_of_held_out_files(spark, data_dir):
    line_counts = (
        run_named_sql("line_words", data_dir)
        .groupby(["folder", "file_name", "shelf"])
        .size()
    )
    expected_files = [
        key
        for key, n_lines in line_counts.items()
        if key[2] == "inbox" or n_lines % 5 == 0
    ]
    predictions = to_tuples(queries.file_shelf_classifier(spark, data_dir))
    assert_same_rows([row[:3] for row in predictions], expected_files)
    assert (
        np.mean([row[2] == row[3] for row in predictions if row[2] != "inbox"]) >= 0.7
    )


def test_classifier_uses_words_without_leaking_held_out_labels(table, two_subjects):
    lines_df, stop_words_df = two_subjects
    mislabelled_rows = [
        ("sea", "misplaced", line_no, "ore1 unheard") for line_no in range(5)
    ]
    test_df = table(
        [*mislabelled_rows, ("inbox", "new", 1, "sea3"), ("inbox", "mute", 1, "")],
        "text_lines",
    )
    predictions_df = classify_files(lines_df.union(test_df), stop_words_df).select(
        "file_name", "predicted"
    )
    assert_same_rows(
        predictions_df, [("misplaced", "ore"), ("new", "sea"), ("mute", "sea")]
    )


@pytest.mark.parametrize("ore_files", [20, 8])
def test_default_topic_model_recovers_both_subjects(two_subjects, ore_files):
    lines_df, stop_words_df = two_subjects
    lines_df = lines_df.where(
        f"folder = 'sea' or try_cast(file_name as int) < {ore_files}"
    )
    mixtures_pdf = learn_topics(lines_df, stop_words_df).toPandas()
    weight_sums = mixtures_pdf.groupby(["folder", "file_name"]).weight.sum()
    assert len(weight_sums) == 21 + ore_files and np.allclose(weight_sums, 1)

    non_blank_pdf = mixtures_pdf[mixtures_pdf.file_name != "blank"]
    subjects = non_blank_pdf.leading_words.map(
        lambda words: "".join({word[:3] for word in words.split()[:3]})
    )
    true_subject_weights = (
        non_blank_pdf[subjects == non_blank_pdf.folder]
        .groupby(["folder", "file_name"])
        .weight.sum()
    )
    assert (
        len(true_subject_weights) == 20 + ore_files
        and (true_subject_weights > 0.95).all()
    )


def test_dominant_topics_align_with_shelves_on_sample_tables(spark, data_dir):
    mixtures_pdf = queries.text_topics(spark, data_dir).toPandas().sort_values("weight")
    dominant_pdf = mixtures_pdf.drop_duplicates(["folder", "file_name"], keep="last")
    contingency_table = pd.crosstab(
        dominant_pdf.topic, dominant_pdf.folder.str.split("/").str[0]
    ).drop(columns="inbox")
    assert (
        contingency_table.max(axis=1).sum() >= 0.65 * contingency_table.to_numpy().sum()
    )
