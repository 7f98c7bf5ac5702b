from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm.documents import read_corpus_table
from tallyhouse.llm.isolation_forest import IsolationForest, average_path_length
from tallyhouse.llm.quality import (
    assess_quality,
    filter_by_quality,
    with_rule_statistics,
)
from tests.llm.texts import EDGE_CASE_TEXTS, index_by_id, generate_text
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_rule_statistics_match_hand_computed_values(documents):
    texts = ["a b c é\n\n \n\na b c é\na b c é \n<#> Z.", None, "x x x x"]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assert_same_rows(
        with_rule_statistics(documents(texts)).select(columns),
        [(14, 17, 3, 4, 1, 12), (0, 0, 0, 0, 0, 0), (4, 4, 0, 1, 0, 4)],
    )


def test_base_rules_at_threshold_boundaries(documents):
    def make_repetitive_text(repeat_length: int, n_words: int) -> str:
        return f"{generate_text(repeat_length, 0)} {generate_text(n_words - 2 * repeat_length, 1)} {generate_text(repeat_length, 0)}"

    texts = [
        generate_text(49, 0),
        generate_text(50, 0),
        make_repetitive_text(25, 100),
        make_repetitive_text(25, 99),
    ]
    result = index_by_id(with_rule_statistics(documents(texts)))
    assert [result[n].base_failed for n in range(4)] == [True, False, False, True]


def test_outliers_score_higher_even_on_constant_feature():
    points = np.column_stack(
        [np.random.default_rng(0).normal(size=(2000, 2)), np.zeros(2000)]
    )
    forest = IsolationForest.grow(points, n_trees=100, points_per_tree=256, seed=0)
    center_score, edge_score, outlier_score, off_plane_score = forest.scores(
        np.array([[0, 0, 0], [2, 0, 0], [9, 9, 0], [0, 0, 1]])
    )
    assert (
        center_score < edge_score < min(outlier_score, off_plane_score)
        and max(outlier_score, off_plane_score) <= 1
    )
    assert [average_path_length(n) for n in (1, 2, 3)] == pytest.approx([0, 1, 5 / 3])


def test_held_out_accuracy(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    predictions_df = assess_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = predictions_df.filter("not base_failed").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_handles_nulls_and_duplicates_in_documents_and_labels(documents, table):
    good_rows = [(n, generate_text(80 + n, n)) for n in range(40)]
    bad_rows = [(40 + n, generate_text(80, -n).replace(" ", "### ")) for n in range(4)]
    edge_rows = [
        (None, generate_text(90, "a")),
        (None, bad_rows[0][1]),
        (3, bad_rows[1][1]),
        good_rows[5],
        (70, None),
    ]
    labels = [(n, 1) for n in range(4, 40)] + [
        (40, 0),
        (41, 0),
        (42, None),
        (None, 1),
        (5, 0),
    ]
    filtered_df = filter_by_quality(
        documents(good_rows + bad_rows + edge_rows), table(labels, LABELS_SCHEMA)
    )
    assert_same_rows(filtered_df, [*good_rows, edge_rows[0], good_rows[5]])


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1), (2, 1)], [(0, 0), (1, 0)]])
def test_falls_back_to_base_rules_when_a_label_class_is_missing(
    documents, table, labels
):
    texts = [
        *(generate_text(60, n) for n in range(3)),
        generate_text(60, 3).upper(),
        *EDGE_CASE_TEXTS,
    ]
    predictions = assess_quality(
        documents(texts), table(labels, LABELS_SCHEMA)
    ).collect()
    assert len(predictions) == len(texts) and all(
        row.kept != row.base_failed for row in predictions
    )
