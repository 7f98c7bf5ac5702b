"""Tokenization, stop word removal and bigram extraction for lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    posexplode,
    sort_array,
    struct,
)

from tallyhouse.functions.words import (
    Case,
    normalized_tokens,
    search_words,
    whitespace_tokens,
)


def tokenize_whitespace(lines: DataFrame) -> DataFrame:
    """Split each `line` on whitespace into one row per `word`, without normalization."""
    return lines.withColumn("word", explode(whitespace_tokens("line"))).drop("line")


def tokenize_normalized(
    lines: DataFrame,
    case: Case = "lower",
    keep_digits: bool = True,
    drop_empty: bool = False,
) -> DataFrame:
    """Split each `line` into one row per `word`, stripping punctuation and normalizing case."""
    words = normalized_tokens("line", case, keep_digits, drop_empty)
    return lines.withColumn("word", explode(words)).drop("line")


def drop_stop_words(
    df: DataFrame, stop_list: DataFrame, column: str = "word"
) -> DataFrame:
    """Remove rows whose `column` exactly matches a `word` in the stop list.

    Apply this after counting. The optimizer pushes the join below the aggregation if the list is
    under the broadcast threshold; a larger list is joined to the counts, not to every occurrence.
    """
    stop_words = stop_list.select(col("word").alias("_stop_word"))
    return df.join(stop_words, col(column) == col("_stop_word"), "left_anti")


def tokenize_without_stop_words(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Return an ordered `words` array per line without stop words, dropping lines left empty.

    Words are exploded, anti-joined to the stop list and regrouped by the other columns of `lines`,
    so those columns must uniquely identify a line.
    """
    key_cols = [name for name in lines.columns if name != "line"]
    exploded = lines.select(
        *key_cols, posexplode(search_words("line")).alias("position", "word")
    )
    ordered_words = sort_array(collect_list(struct("position", "word"))).getField(
        "word"
    )
    regrouped = (
        drop_stop_words(exploded, stop_list)
        .groupBy(*key_cols)
        .agg(ordered_words.alias("words"))
    )
    return regrouped.select("words")


def explode_bigrams(sequences: DataFrame) -> DataFrame:
    """Return one (`first_word`, `second_word`) row for each pair of adjacent `words`."""
    exploded = sequences.select(
        "words", posexplode("words").alias("position", "first_word")
    )
    next_word = get("words", col("position") + 1).alias("second_word")
    return exploded.select("first_word", next_word).dropna()
