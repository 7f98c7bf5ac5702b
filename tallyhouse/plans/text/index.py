"""Build the inverted index and the statistics derived from it.

The index is processed as a flat table with one *posting* (word, file_name, n) per word and
document. Postings are nested by word only for output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tallyhouse.functions.words import search_words
from tallyhouse.operators import maps
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import (
    concat_in_order,
    running_sum,
    with_window_measures,
)
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.tokens import drop_stop_words
from tallyhouse.plans.text import FILE_KEY_COLUMNS
from tallyhouse.plans.text.counts import count_indexed_words, count_search_words
from tallyhouse.storage.scratch import materialize

# Column names for the grouping key, map key, map value and output map.
_POSTINGS_MAP_COLUMNS = ("word", "file_name", "n", "postings")
_LINES_PER_BLOCK = 4096


def build_all_postings(lines: DataFrame) -> DataFrame:
    """Build postings for every word, including stop words and the empty word."""
    return count_search_words(lines, "file_name", drop_empty=False)


def build_inverted_index(
    lines: DataFrame, stop_list: DataFrame, max_postings: int = maps.ENTRIES_PER_PART
) -> DataFrame:
    """Return one row per word and `part`, with a `postings` map from document to term frequency.

    Posting lists are split into parts of up to `max_postings` entries to bound the size of a row.
    """
    postings = materialize(drop_stop_words(build_all_postings(lines), stop_list))
    chunked_postings = maps.with_part_number(
        postings, "word", "file_name", max_postings
    )
    return maps.nest_entries(
        chunked_postings, ["word", "part"], "file_name", "n", "postings"
    )


def format_index(
    postings: DataFrame,
    max_postings: int | None = None,
    max_bytes: int = maps.MAX_TEXT_BYTES,
) -> DataFrame:
    """Return one row per word, with its `postings` formatted as `{{file:n},{file:n}}`.

    If `max_postings` is set, posting lists are split across rows in document order and numbered by
    `part`. Otherwise, raise `ValueError` before formatting if any word's text would exceed
    `max_bytes`.
    """
    if max_postings:
        return maps.render_entries_in_parts(
            postings, *_POSTINGS_MAP_COLUMNS, per_part=max_postings
        )
    try:
        return maps.render_entries(
            postings, *_POSTINGS_MAP_COLUMNS, max_bytes=max_bytes
        )
    except maps.MapTooLargeError as error:
        raise ValueError(
            f"{error}; let it continue on further lines with --max-postings"
        ) from None


def _distinct_stop_words(stop_list: DataFrame) -> DataFrame:
    return stop_list.select("word", lit(True).alias("listed")).distinct()


def compute_index_counters(word_counts: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Count indexed and skipped occurrences in (word, n) rows, plus the stop list's row count."""
    is_stop_word = col("listed").isNotNull()
    return (
        word_counts.join(_distinct_stop_words(stop_list), "word", "left")
        .agg(
            zeroifnull(F.sum(when(~is_stop_word, col("n")))).alias("counted"),
            zeroifnull(F.sum(when(is_stop_word, col("n")))).alias("skipped"),
        )
        .withColumn("words_loaded", stop_list.agg(count("*")).scalar())
    )


def review_stop_list(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Label stop words as `USED` or `UNUSED` and suggest new ones.

    Any other word that occurs in at least half of all documents is labeled `CANDIDATE`.
    """
    word_stats = (
        count_search_words(lines, "file_name")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), count("*").alias("documents"))
    )
    document_count = lines.agg(count_distinct("file_name")).scalar()
    is_stop_word = col("listed").isNotNull()
    label = (
        when(~is_stop_word, "CANDIDATE").when(col("n") > 0, "USED").otherwise("UNUSED")
    )
    return (
        word_stats.join(_distinct_stop_words(stop_list), "word", "full")
        .fillna(0, ["n", "documents"])
        .filter(is_stop_word | (col("documents") * 2 >= document_count))
        .select("word", "n", "documents", label.alias("verdict"))
    )


def build_positional_index(
    lines: DataFrame, stop_list: DataFrame, lines_per_block: int = _LINES_PER_BLOCK
) -> DataFrame:
    """Return the comma-separated, one-based `positions` of each word in each file.

    Stop words occupy a position but are not returned. Positions are computed and formatted per
    block of lines to spread large files across tasks; only the formatted strings are concatenated
    at the end.
    """
    block_keys = [*FILE_KEY_COLUMNS, "block"]
    lines_with_block = lines.withColumn(
        "block", floor(col("line_no") / lines_per_block)
    )
    block_sizes = lines_with_block.groupBy(*block_keys).agg(
        F.sum(size(search_words("line"))).alias("size")
    )
    block_offsets = with_window_measures(
        block_sizes, FILE_KEY_COLUMNS, ["block"], end=running_sum("size")
    ).select(*block_keys, (col("end") - col("size")).alias("block_start"))

    line_end = F.sum(size("words")).over(
        Window.partitionBy(*block_keys).orderBy("line_no")
    )
    word_offsets = (
        lines_with_block.join(block_offsets, block_keys)
        .withColumn("words", search_words("line"))
        .withColumn("line_start", col("block_start") + line_end - size("words"))
        .select(*block_keys, "line_start", posexplode("words").alias("index", "word"))
    )
    positions = sort_array(collect_list(col("line_start") + col("index") + 1))
    block_postings = (
        drop_stop_words(word_offsets, stop_list)
        .groupBy("word", *block_keys)
        .agg(count("*").alias("n"), array_join(positions, ",").alias("piece"))
    )
    return block_postings.groupBy("word", *FILE_KEY_COLUMNS).agg(
        F.sum("n").alias("n"), concat_in_order("piece", "block", ",").alias("positions")
    )


def compute_tfidf_postings(lines: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Return postings with their TF-IDF `score`: n * ln(document count / document frequency)."""
    postings = materialize(count_indexed_words(lines, stop_list, "file_name"))
    document_count = postings.agg(count_distinct("file_name")).scalar()
    idf = log(document_count / col("count")).alias("rarity")
    idf_by_word = postings.groupBy("word").count().select("word", idf)
    score = (col("n") * col("rarity")).alias("score")
    return join_aggregate(postings, idf_by_word, ["word"]).select(
        "word", "file_name", "n", score
    )


def extract_document_keywords(
    lines: DataFrame, stop_list: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top `limit` words by TF-IDF score for each document."""
    # Round so that scores differing only by floating-point error are treated as ties.
    order = [F.round("score", 6).desc(), "word"]
    keywords = top_n_per_group(
        compute_tfidf_postings(lines, stop_list), ["file_name"], order, limit
    )
    return keywords.select("file_name", "place", "word", "n", "score")
