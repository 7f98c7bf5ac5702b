"""Classify files by shelf, using files that already have a shelf as training data.

The model is multinomial naive Bayes, with each shelf's word distribution smoothed by equal-weight
interpolation with the corpus distribution. A word then contributes only to shelves where it was
observed, so the model is a sparse table that can be joined regardless of vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, log1p, when, zeroifnull

from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ranking import argmax
from tallyhouse.plans.text import FILE_KEY_COLUMNS
from tallyhouse.plans.text.counts import count_indexed_words, with_shelf
from tallyhouse.storage.scratch import materialize

UNLABELED_SHELF = "inbox"


def count_shelf_words(postings: DataFrame) -> DataFrame:
    """Build the model: word counts per shelf (`on_shelf`), with shelf, word and corpus totals."""
    counts = materialize(
        postings.groupBy("shelf", "word").agg(F.sum("n").alias("on_shelf"))
    )
    total = F.sum("on_shelf")
    return materialize(
        join_aggregate(
            counts, counts.groupBy("shelf").agg(total.alias("shelf_size")), ["shelf"]
        )
        .join(counts.groupBy("word").agg(total.alias("overall")), "word")
        .withColumn("overall_size", counts.agg(total).scalar())
    )


def _score_shelves(postings_with_model: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the per-word log-likelihood scores for each file and candidate shelf."""
    lift = (col("on_shelf") / col("shelf_size")) / (
        col("overall") / col("overall_size")
    )
    score = F.round(F.sum(col("n") * log1p(lift)), 6).alias("score")
    return postings_with_model.groupBy(*FILE_KEY_COLUMNS, *extra_keys, "shelf").agg(
        score
    )


def predict_shelves(postings: DataFrame, model: DataFrame) -> DataFrame:
    """Return the `predicted` shelf for each file with at least one in-vocabulary word."""
    scores = _score_shelves(
        postings.select(*FILE_KEY_COLUMNS, "word", "n").join(model, "word")
    )
    return scores.groupBy(*FILE_KEY_COLUMNS).agg(
        argmax("shelf", "score").alias("predicted")
    )


def classify_files(
    lines: DataFrame, stop_list: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Predict a shelf for unlabeled files and for a holdout set used to evaluate the model.

    A labeled file is held out if its line count is divisible by `holdout_modulus`. A file with no
    in-vocabulary words falls back to the shelf with the most training files.
    """
    is_training = (col("shelf") != UNLABELED_SHELF) & (
        col("count") % holdout_modulus != 0
    )
    files = materialize(
        with_shelf(lines.groupBy(*FILE_KEY_COLUMNS).count()).withColumn(
            "trains", is_training
        )
    )
    postings = materialize(
        count_indexed_words(lines, stop_list, *FILE_KEY_COLUMNS).join(
            files, FILE_KEY_COLUMNS
        )
    )

    model = count_shelf_words(postings.filter("trains"))
    predictions = predict_shelves(postings.filter(~col("trains")), model)
    shelf_file_counts = (
        files.filter("trains").groupBy("shelf").agg(count("*").alias("n"))
    )
    majority_shelf = shelf_file_counts.agg(argmax("shelf", "n")).scalar()
    return (
        files.filter(~col("trains"))
        .join(predictions, FILE_KEY_COLUMNS, "left")
        .select(
            *FILE_KEY_COLUMNS,
            "shelf",
            coalesce("predicted", majority_shelf).alias("predicted"),
        )
    )


def find_mislabeled_files(
    lines: DataFrame, stop_list: DataFrame, min_margin: float = 5.0
) -> DataFrame:
    """Find labeled files where another shelf's log-likelihood is higher by at least `min_margin`.

    Scoring is leave-one-out: each file's own word counts are subtracted from the model's counts.
    """
    labeled_lines = with_shelf(lines).filter(col("shelf") != UNLABELED_SHELF)
    postings = materialize(
        count_indexed_words(labeled_lines, stop_list, *FILE_KEY_COLUMNS, "shelf")
    )
    file_lengths = postings.groupBy(*FILE_KEY_COLUMNS).agg(F.sum("n").alias("length"))
    file_postings = join_aggregate(
        postings, file_lengths, FILE_KEY_COLUMNS
    ).withColumnRenamed("shelf", "present")

    is_current_shelf = col("shelf") == col("present")
    file_contributions = {
        "on_shelf": when(is_current_shelf, col("n")).otherwise(0),
        "shelf_size": when(is_current_shelf, col("length")).otherwise(0),
        "overall": col("n"),
        "overall_size": col("length"),
    }
    leave_one_out_counts = (
        file_postings.join(count_shelf_words(postings), "word")
        .withColumns(
            {
                name: col(name) - contribution
                for name, contribution in file_contributions.items()
            }
        )
        .filter(col("on_shelf") > 0)
    )
    margin = F.max("score") - zeroifnull(F.max(when(is_current_shelf, col("score"))))
    return (
        _score_shelves(leave_one_out_counts, "present")
        .groupBy(*FILE_KEY_COLUMNS, "present")
        .agg(argmax("shelf", "score").alias("suggested"), margin.alias("margin"))
        .filter(col("margin") >= min_margin)
        .withColumnRenamed("present", "shelf")
    )
