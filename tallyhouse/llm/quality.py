"""Filter out low-quality documents using rule statistics and an isolation forest.

Two fixed base rules reject very short and very repetitive texts. An isolation forest scores all
other texts on ratios of their statistics, so no feature needs a hand-tuned limit. The rejection
threshold is chosen to minimize classification errors on the labelled documents.
"""

from __future__ import annotations

import itertools
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.llm.documents import (
    filter_by_key,
    row_key,
    text_bytes,
    with_struct_fields,
)
from tallyhouse.llm.isolation_forest import IsolationForest
from tallyhouse.llm.tasks import map_rows
from tallyhouse.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Characters are classified by the leading byte of their UTF-8 encoding.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_plain_letters": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
}
_CHARACTER_CLASS_MASKS = np.array(
    [
        [byte in members for byte in range(256)]
        for members in _CHARACTER_CLASSES.values()
    ],
    int,
)
_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)
_SCORE_STEPS = 1000


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over each full text, and a `base_failed` flag for the base rules.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_lines` counts
    non-blank lines, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts
    words covered by a repeated trigram. `n_symbols`, `n_capitals` and `n_punctuation` count ASCII
    characters, while `n_plain_letters` counts a-z and all non-ASCII characters.

    A null text has no words and fails the base rules. Runtime is linear in text length.
    """
    result_schema = ", ".join(f"{name} long" for name in _STATISTIC_COLUMNS)
    stats_df = with_struct_fields(
        docs, map_rows(lambda: _compute_text_statistics, result_schema, text_bytes())
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return stats_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def _compute_text_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_trigrams = {
        trigram for trigram, count in Counter(trigrams).items() if count > 1
    }
    repeat_starts = itertools.compress(
        itertools.count(), map(repeated_trigrams.__contains__, trigrams)
    )
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(lines),
        len(lines) - len(set(lines)),
        (
            len({start + offset for start in repeat_starts for offset in range(3)})
            if repeated_trigrams
            else 0
        ),
        *(_CHARACTER_CLASS_MASKS @ byte_counts).tolist(),
    )


def _feature_columns() -> list[Column]:
    """Return the model's features as ratios that are independent of text length."""
    ratios = [
        ("word_chars", "n_words"),
        ("n_repeat_words", "n_words"),
        ("n_dup_lines", "n_lines"),
        *((name, "word_chars") for name in _CHARACTER_CLASSES),
    ]
    return [
        col(numerator) / greatest(denominator, lit(1))
        for numerator, denominator in ratios
    ]


def _anomaly_score(forest: IsolationForest | None) -> Column:
    if forest is None:
        return lit(None).cast("double")

    @arrow_udf("double")
    def score(*features: pa.Array) -> pa.Array:
        return pa.array(forest.scores(np.column_stack(features)))

    return score(*_feature_columns())


@dataclass(frozen=True)
class QualityModel:
    """A forest and the maximum accepted anomaly score. With no forest, only base rules apply."""

    forest: IsolationForest | None = None
    threshold: float = 1.0

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add `anomaly_score` and a `kept` flag to the output of `with_rule_statistics`."""
        score_struct = struct(_anomaly_score(self.forest).alias("anomaly_score"))
        is_anomalous = coalesce(col("anomaly_score") > self.threshold, lit(False))
        is_kept = ~col("base_failed") & ~is_anomalous
        return with_struct_fields(stats_df, score_struct).withColumn("kept", is_kept)


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    n_trees: int = 100,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on rule statistics and (doc_id, quality) labels, where 1 is good and 0 is junk.

    Only labelled documents that pass the base rules are used. The forest is trained on at most
    `sample_rows` good documents, sampled by id hash, and the threshold is calibrated on the full
    labelled set. Null labels and ids are ignored, and conflicting labels resolve to good. With fewer
    than two good documents, or no labelled junk, the model rejects by the base rules alone.
    """
    doc_labels_df = labels.groupBy("doc_id").agg(
        (F.max("quality").cast("int") > 0).alias("good")
    )
    eligible_df = stats_df.filter(~col("base_failed")).select(
        "doc_id", *_STATISTIC_COLUMNS
    )
    labelled_df = materialize(
        eligible_df.join(doc_labels_df.filter(col("good").isNotNull()), "doc_id")
    )
    sample = (
        _sample_rows(labelled_df.filter("good"), sample_rows, seed)
        .select(_feature_columns())
        .collect()
    )
    if len(sample) < 2:
        return QualityModel()
    forest = IsolationForest.grow(np.array(sample), n_trees, rows_per_tree, seed)
    return QualityModel(forest, _find_best_threshold(labelled_df, forest))


def _sample_rows(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Deterministically sample the `sample_size` rows with the lowest seeded id hashes.

    A prefilter limits the total output of all tasks to about twice the sample size.
    """
    uniform_hash = xxhash64("doc_id", lit(seed)) / 2.0**64 + 0.5
    candidates_df = df.filter(uniform_hash * df.count() <= 2 * sample_size + 50)
    return candidates_df.orderBy(uniform_hash, *_STATISTIC_COLUMNS).limit(sample_size)


def _find_best_threshold(labelled_df: DataFrame, forest: IsolationForest) -> float:
    """Return the median of the thresholds that minimize errors, or 1.0 if it is among them."""
    score_bin = ceil(_anomaly_score(forest) * _SCORE_STEPS).alias("step")
    junk_counts, good_counts = histogram = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for row in (
        labelled_df.select("good", score_bin).groupBy("good", "step").count().collect()
    ):
        histogram[int(row["good"]), row["step"]] = row["count"]
    errors = junk_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_bins = np.flatnonzero(errors == errors.min())
    return (
        1.0
        if best_bins[-1] == _SCORE_STEPS
        else float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)
    )


def _fit_and_score(docs: DataFrame, labels: DataFrame, options: dict) -> DataFrame:
    keyed_df = docs.select("doc_id", row_key().alias("key"), "text")
    stats_df = materialize(with_rule_statistics(keyed_df).drop("text"))
    return fit_quality_model(stats_df, labels, **options).judge(stats_df)


def assess_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return `doc_id`, the rule statistics, `anomaly_score` and `kept` for each input row.

    Texts are read once, and `options` are passed to `fit_quality_model`. Predictions depend only on
    the text, so rows with null ids are scored normally and duplicate rows get the same result. A
    document whose score equals the threshold is kept. A null or empty text fails the base rules.
    Empty input gives empty output. Other columns are ignored, regardless of name.
    """
    return _fit_and_score(docs, labels, options).drop("key")


def filter_by_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that `assess_quality` marks as `kept`, unchanged."""
    rejected_keys_df = (
        _fit_and_score(docs, labels, options).filter(~col("kept")).select("key")
    )
    return filter_by_key(docs, materialize(rejected_keys_df), keep=False)
