"""Word counts and vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    octet_length,
    posexplode_outer,
    when,
    zeroifnull,
)

from tallyhouse.functions.words import (
    normalize,
    search_words,
    top_level_folder,
    whitespace_tokens,
)
from tallyhouse.operators.columns import with_column_no_pushdown
from tallyhouse.operators.graphs import page_rank
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import row_number, running_sum, with_window_measures
from tallyhouse.operators.ranking import argmax, top_n_per_group
from tallyhouse.operators.tokens import (
    explode_bigrams,
    drop_stop_words,
    tokenize_without_stop_words,
    tokenize_normalized,
    tokenize_whitespace,
)
from tallyhouse.plans.text import FILE_KEY_COLUMNS
from tallyhouse.storage.scratch import materialize


def _count_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("n"))


def _total_count(counts: DataFrame) -> Column:
    return counts.agg(F.sum("n")).scalar()


def with_shelf(df: DataFrame) -> DataFrame:
    """Add a `shelf` column containing each row's top-level folder."""
    return df.withColumn("shelf", top_level_folder("folder"))


def word_count(lines: DataFrame) -> DataFrame:
    """Count the occurrences `n` of each raw, whitespace-delimited token."""
    return _count_by(tokenize_whitespace(lines), "word")


def word_count_alnum(lines: DataFrame) -> DataFrame:
    """Count the occurrences `n` of each uppercased alphanumeric word, including the empty word."""
    return _count_by(tokenize_normalized(lines, case="upper"), "word")


def word_count_alpha(lines: DataFrame) -> DataFrame:
    """Count words like `word_count_alnum`, but also strip digits."""
    return _count_by(
        tokenize_normalized(lines, case="upper", keep_digits=False), "word"
    )


def count_search_words(
    lines: DataFrame, *keys: str, drop_empty: bool = True
) -> DataFrame:
    """Count the occurrences `n` of each lowercased `word` by `keys`, including stop words."""
    return _count_by(tokenize_normalized(lines, drop_empty=drop_empty), "word", *keys)


def count_indexed_words(
    lines: DataFrame, stop_list: DataFrame, *keys: str
) -> DataFrame:
    """Count words like `count_search_words`, but exclude stop words."""
    return drop_stop_words(count_search_words(lines, *keys), stop_list)


def compute_file_stats(lines: DataFrame) -> DataFrame:
    """Compute line, token, distinct token and byte counts per file in one pass."""
    tokens = lines.select(
        *FILE_KEY_COLUMNS,
        octet_length("line").alias("line_bytes"),
        posexplode_outer(whitespace_tokens("line")).alias("position", "token"),
    )
    # Count each line once: on its first token's row, or on the null row of a blank line.
    is_line_start = zeroifnull("position") == 0
    token_stats = tokens.groupBy(*FILE_KEY_COLUMNS, "token").agg(
        count_if(is_line_start).alias("n_lines"),
        count_if(col("token").isNull()).alias("blank_lines"),
        count("token").alias("tokens"),
        F.sum(when(is_line_start, col("line_bytes"))).alias("n_bytes"),
    )
    return token_stats.groupBy(*FILE_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("n_lines", "blank_lines", "tokens")),
        count("token").alias("distinct_tokens"),
        F.sum("n_bytes").alias("n_bytes"),
    )


def top_words_per_shelf(
    lines: DataFrame, stop_list: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each shelf's most frequent words, with `lift` as shelf share over corpus share."""
    counts = materialize(count_indexed_words(with_shelf(lines), stop_list, "shelf"))
    lift = (col("n") / col("on_shelf")) / (col("of_word") / _total_count(counts))
    return (
        top_n_per_group(counts, ["shelf"], [desc("n"), "word"], limit)
        .join(counts.groupBy("shelf").agg(F.sum("n").alias("on_shelf")), "shelf")
        .join(counts.groupBy("word").agg(F.sum("n").alias("of_word")), "word")
        .select("shelf", "place", "word", "n", lift.alias("lift"))
    )


def rank_vocabulary(lines: DataFrame) -> DataFrame:
    """Rank all words by frequency, with `coverage` as the cumulative share of occurrences."""
    ranked = with_window_measures(
        count_search_words(lines),
        keys=[],
        order=[desc("n"), "word"],
        place=row_number(),
        covered=running_sum("n"),
    )
    coverage = col("covered") / _total_count(ranked)
    return ranked.select("word", "n", "place", coverage.alias("coverage"))


def summarize_surface_forms(lines: DataFrame) -> DataFrame:
    """Count the surface forms of each normalized word and report the most frequent one."""
    forms = word_count(lines).withColumnRenamed("word", "form")
    return forms.groupBy(normalize("form", case="upper").alias("word")).agg(
        F.sum("n").alias("n"),
        count("*").alias("forms"),
        argmax("form", "n").alias("top_form"),
        F.max("n").alias("top_n"),
    )


def find_collocations(
    lines: DataFrame, stop_list: DataFrame, min_count: int = 5
) -> DataFrame:
    """Find frequent bigrams, with `lift` as the ratio of observed to expected frequency.

    Bigrams containing a stop word contribute to the expected frequency but are not returned.
    """
    tokenized_lines = with_column_no_pushdown(lines, "words", search_words("line"))
    bigram_counts = materialize(
        _count_by(explode_bigrams(tokenized_lines), "first_word", "second_word")
    )
    collocations = bigram_counts.filter(col("n") >= min_count)
    for word_col in ("first_word", "second_word"):
        marginal_counts = bigram_counts.groupBy(word_col).agg(
            F.sum("n").alias(f"with_{word_col}")
        )
        collocations = join_aggregate(
            drop_stop_words(collocations, stop_list, word_col),
            marginal_counts,
            [word_col],
        )
    lift = (col("n") / col("with_first_word")) / (
        col("with_second_word") / _total_count(bigram_counts)
    )
    return collocations.select("first_word", "second_word", "n", lift.alias("lift"))


def rank_words_by_centrality(
    lines: DataFrame, stop_list: DataFrame, iterations: int = 20
) -> DataFrame:
    """Run PageRank on the word co-occurrence graph, with edges weighted by bigram count."""
    word_cols = ("first_word", "second_word")
    edges = (
        explode_bigrams(tokenize_without_stop_words(lines, stop_list))
        .filter(col("first_word") != col("second_word"))
        .groupBy(
            least(*word_cols).alias("source"), greatest(*word_cols).alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "word")
