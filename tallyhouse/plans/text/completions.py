"""Build the autocomplete table for indexed words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, left, length, lit, sequence

from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.plans.text.counts import count_indexed_words
from tallyhouse.storage.store import Replace, Store, Table

COMPLETIONS = Table(
    "completions", "typed string, place int, word string, documents bigint, n bigint"
)


def store_completions(
    lines: DataFrame, stop_list: DataFrame, store: Store, limit: int = 5
) -> None:
    """Store the top `limit` words by document frequency for every prefix of an indexed word.

    Each task keeps only its top words per prefix, so single-letter prefixes do not become hot keys.
    """
    by_word = count_indexed_words(lines, stop_list, "file_name").groupBy("word")
    word_stats = by_word.agg(count("*").alias("documents"), F.sum("n").alias("n"))
    prefix_lengths = word_stats.withColumn(
        "length", explode(sequence(lit(1), length("word")))
    )
    candidates = prefix_lengths.withColumn("typed", left("word", "length"))
    order = [desc("documents"), desc("n"), "word"]
    store.commit(
        Replace(COMPLETIONS, top_n_per_group(candidates, ["typed"], order, limit))
    )
