"""Run a table of search queries, each a `search_id` and its raw `terms`, in a single pass.

Queries are joined to the tokenized text. Spark broadcasts them while they are under the broadcast
join threshold, so only words that match a search term are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    length,
    levenshtein,
    lit,
    log1p,
    posexplode,
    sequence,
)

from tallyhouse.functions.words import search_words
from tallyhouse.operators.columns import with_column_no_pushdown
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.tokens import drop_stop_words, tokenize_normalized
from tallyhouse.plans.text import FILE_KEY_COLUMNS
from tallyhouse.plans.text.counts import count_indexed_words, count_search_words
from tallyhouse.storage.scratch import materialize

# Standard BM25 parameters: k1 controls term frequency saturation, b controls length normalization.
_BM25_K1 = 1.2
_BM25_B = 0.75


def extract_search_terms(searches: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Return one row per `search_id` and distinct `word` in its query, excluding stop words."""
    words = explode(array_distinct(search_words("terms"))).alias("word")
    return drop_stop_words(searches.select("search_id", words), stop_list)


def match_all_words(
    lines: DataFrame, terms: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the texts, keyed by `key_columns`, that contain all terms of a search, with `hits`."""
    term_counts = terms.groupBy("search_id").agg(count("*").alias("n_words"))
    # The semi-join does not affect the result, but the optimizer can push it below the count's shuffle.
    return (
        count_search_words(lines, *key_columns)
        .join(terms, "word", "left_semi")
        .join(terms, "word")
        .groupBy("search_id", *key_columns)
        .agg(count("*").alias("n_words"), F.sum("n").alias("hits"))
        .join(term_counts, ["search_id", "n_words"], "left_semi")
        .select("search_id", *key_columns, "hits")
    )


def match_phrases(lines: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the files that contain a search's exact phrase within a line, stop words included."""
    phrases = searches.select("search_id", search_words("terms").alias("phrase"))
    max_phrase_length = phrases.agg(F.max(array_size("phrase"))).scalar()
    positions = (
        with_column_no_pushdown(lines, "words", search_words("line"))
        .select(
            *FILE_KEY_COLUMNS,
            "line_no",
            "words",
            posexplode("words").alias("index", "word"),
        )
        .withColumn("ahead", F.slice("words", col("index") + 1, max_phrase_length))
    )
    is_phrase_start = (col("word") == get("phrase", 0)) & (
        F.slice("ahead", 1, array_size("phrase")) == col("phrase")
    )
    return (
        positions.join(phrases, is_phrase_start)
        .groupBy("search_id", *FILE_KEY_COLUMNS)
        .agg(count("*").alias("hits"), F.min("line_no").alias("first_line_no"))
    )


def rank_documents(
    lines: DataFrame, stop_list: DataFrame, searches: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top `limit` documents by BM25 `score` for each search."""
    terms = extract_search_terms(searches, stop_list)
    distinct_terms = terms.select("word", col("word").alias("wanted")).distinct()
    # Words that match no search term only affect document length, so they are grouped under null.
    counts = materialize(
        drop_stop_words(tokenize_normalized(lines, drop_empty=True), stop_list)
        .join(distinct_terms, "word", "left")
        .groupBy("file_name", col("wanted").alias("word"))
        .agg(count("*").alias("n"))
    )
    doc_lengths = counts.groupBy("file_name").agg(F.sum("n").alias("length"))
    n_docs = doc_lengths.agg(count("*")).scalar()
    avg_length = doc_lengths.agg(avg("length")).scalar()

    doc_freq, tf = col("count"), col("n")
    idf = log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    tf_norm = (
        (_BM25_K1 + 1)
        * tf
        / (tf + _BM25_K1 * (1 - _BM25_B + _BM25_B * col("length") / avg_length))
    )
    scores = (
        join_aggregate(counts, counts.groupBy("word").count(), ["word"])
        .join(doc_lengths, "file_name")
        .select("word", "file_name", (idf * tf_norm).alias("score"))
        .join(terms, "word")
        .groupBy("search_id", "file_name")
        .agg(F.sum("score").alias("score"))
    )
    top_docs = top_n_per_group(
        scores, ["search_id"], [F.round("score", 6).desc(), "file_name"], limit
    )
    return top_docs.select("search_id", "place", "file_name", "score")


def add_snippets(results: DataFrame, lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the line that matches the most search terms to each (search_id, file_name) result.

    `matched` counts the distinct search terms in the line, and ties go to the first line. Only
    documents in `results` are tokenized, and line text is joined back after the lines are ranked.
    """
    results = materialize(results)
    result_key = ["search_id", "file_name"]
    line_key = [*FILE_KEY_COLUMNS, "line_no"]
    words = lines.join(results, "file_name", "left_semi").select(
        *line_key, explode(array_distinct(search_words("line"))).alias("word")
    )
    matches = (
        words.join(
            results.select(result_key).join(terms, "search_id"), ["file_name", "word"]
        )
        .groupBy("search_id", *line_key)
        .agg(count("*").alias("matched"))
    )
    top_lines = top_n_per_group(
        matches, result_key, [desc("matched"), *line_key], 1
    ).drop("place")
    return join_aggregate(lines, results.join(top_lines, result_key), line_key).select(
        *results.columns, "folder", "line_no", "matched", "line"
    )


def suggest_spellings(
    lines: DataFrame,
    stop_list: DataFrame,
    searches: DataFrame,
    max_distance: int = 2,
    limit: int = 3,
) -> DataFrame:
    """Suggest indexed words for out-of-vocabulary terms, ranked by edit distance, then frequency."""
    vocabulary = materialize(count_indexed_words(lines, stop_list))
    unmatched_terms = extract_search_terms(searches, stop_list).join(
        vocabulary, "word", "left_anti"
    )
    misspellings = unmatched_terms.select(col("word").alias("typed")).distinct()
    candidates = _join_within_edit_distance(misspellings, vocabulary, max_distance)
    suggestions = top_n_per_group(
        candidates, ["typed"], ["distance", desc("n"), "word"], limit
    )
    return suggestions.select(
        "typed", "place", col("word").alias("suggestion"), "distance", "n"
    )


def _join_within_edit_distance(
    terms: DataFrame, vocabulary: DataFrame, max_edits: int
) -> DataFrame:
    """Return all (`typed`, `word`) pairs with a Levenshtein distance of at most `max_edits`.

    Each term is split into `max_edits + 1` segments, so some segment i is unchanged, with at most
    i edits before it and the rest after it (Li et al., "Pass-Join", 2011). That leaves a fixed
    number of offsets to probe in each vocabulary word, which allows an equi-join.
    """
    term_length = col("typed_length")
    segment_index = col("number")

    def extract_segment(column: str, shift: Column | int) -> Column:
        start = floor(term_length * segment_index / (max_edits + 1)).cast("int")
        end = floor(term_length * (segment_index + 1) / (max_edits + 1)).cast("int")
        return col(column).substr(start + shift + 1, end - start)

    segments = (
        terms.withColumn("typed_length", length("typed"))
        .withColumn("number", explode(sequence(lit(0), lit(max_edits))))
        .withColumn("piece", extract_segment("typed", 0))
    )
    offsets_sql = ", ".join(
        f"({index}, {prefix_delta}, {prefix_delta + suffix_delta})"
        for index in range(max_edits + 1)
        for prefix_delta in range(-index, index + 1)
        for suffix_delta in range(index - max_edits, max_edits - index + 1)
    )
    probes = (
        vocabulary.select(
            "*", expr(f"inline(array({offsets_sql})) AS (number, shift, growth)")
        )
        .withColumn("typed_length", length("word") - col("growth"))
        .withColumn("piece", extract_segment("word", col("shift")))
    )
    return (
        probes.join(segments, ["typed_length", "number", "piece"])
        .select("typed", *vocabulary.columns)
        .withColumn("distance", levenshtein("typed", "word", max_edits))
        .filter(col("distance") >= 0)
        .distinct()
    )
