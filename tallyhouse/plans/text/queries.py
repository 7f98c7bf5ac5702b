"""Text query entry points. Each query reads its input tables from `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import maps, ordered, tokens
from tallyhouse.plans.text import counts, index, search, sketches, stored_index
from tallyhouse.plans.text.classifier import find_mislabeled_files, classify_files
from tallyhouse.plans.text.completions import COMPLETIONS, store_completions
from tallyhouse.plans.text.topics import learn_topics
from tallyhouse.sinks import text as text_sinks
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.text import scan_text_lines
from tallyhouse.storage.scratch import materialize, new_scratch_path
from tallyhouse.storage.store import open_store


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _read_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_list")


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_searches")


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw token with its source line."""
    return tokens.tokenize_whitespace(_read_lines(spark, data_dir))


def tokenize_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every normalized word with its source line."""
    return tokens.tokenize_normalized(_read_lines(spark, data_dir))


def drop_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every normalized word that is not on the stop list."""
    return tokens.drop_stop_words(
        tokenize_normalized(spark, data_dir), _read_stop_list(spark, data_dir)
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw token."""
    return counts.word_count(_read_lines(spark, data_dir))


def word_count_alnum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each uppercased alphanumeric word."""
    return counts.word_count_alnum(_read_lines(spark, data_dir))


def word_count_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each uppercased alphabetic word."""
    return counts.word_count_alpha(_read_lines(spark, data_dir))


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts sorted by token in byte order."""
    return ordered.sort_by_key(word_count(spark, data_dir), "word")


def sink_key_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sorted word counts as `word<TAB>n` lines and read them back."""
    output_path = new_scratch_path(spark, "word-counts")
    sorted_counts = ordered.sort_by_key(word_count_alnum(spark, data_dir), "word")
    text_sinks.sink_key_value_text(sorted_counts, "word", "n", output_path)
    return scan_text_lines(spark, output_path)


def sink_tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts as `(WORD,n)` lines and read them back."""
    output_path = new_scratch_path(spark, "word-counts")
    text_sinks.sink_tuple_text(
        word_count_alnum(spark, data_dir), "word", "n", output_path
    )
    return scan_text_lines(spark, output_path)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's formatted posting list, split into parts of bounded size."""
    postings = index.build_all_postings(_read_lines(spark, data_dir))
    filtered_postings = tokens.drop_stop_words(
        postings, _read_stop_list(spark, data_dir)
    )
    return index.format_index(materialize(filtered_postings), maps.ENTRIES_PER_PART)


def index_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed and skipped word counts and the size of the stop list."""
    word_counts = counts.count_search_words(
        _read_lines(spark, data_dir), drop_empty=False
    )
    return index.compute_index_counters(word_counts, _read_stop_list(spark, data_dir))


def index_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each indexed word in each file."""
    return index.build_positional_index(
        _read_lines(spark, data_dir), _read_stop_list(spark, data_dir)
    )


def index_file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords per document by TF-IDF score."""
    return index.extract_document_keywords(
        _read_lines(spark, data_dir), _read_stop_list(spark, data_dir)
    )


def stop_list_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report used and unused stop words, and candidates with a high document frequency."""
    return index.review_stop_list(
        _read_lines(spark, data_dir), _read_stop_list(spark, data_dir)
    )


def index_apply_revisions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the stored index, apply file inserts, updates and deletes, and return the result."""
    store = open_store(spark, root)
    stop_list = _read_stop_list(spark, data_dir)
    stored_index.build_index(_read_lines(spark, data_dir), stop_list, store)
    stored_index.apply_revisions(
        read_table(spark, data_dir, "text_revisions"), stop_list, store
    )
    return stored_index.read_index(store)


def index_merge_shelves(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build one stored index per shelf, merge them and return a summary per word."""
    store = open_store(spark, root)
    stored_index.build_shelf_indexes(
        _read_lines(spark, data_dir), _read_stop_list(spark, data_dir), store
    )
    stored_index.merge_shelf_indexes(store)
    return stored_index.summarize_merged_index(store)


def search_all_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that contain all terms of each saved search."""
    terms = search.extract_search_terms(
        _read_searches(spark, data_dir), _read_stop_list(spark, data_dir)
    )
    return search.match_all_words(_read_lines(spark, data_dir), terms, ["file_name"])


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that contain each saved search as an exact phrase."""
    return search.match_phrases(
        _read_lines(spark, data_dir), _read_searches(spark, data_dir)
    )


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant documents for each saved search."""
    return search.rank_documents(
        _read_lines(spark, data_dir),
        _read_stop_list(spark, data_dir),
        _read_searches(spark, data_dir),
    )


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked results of each saved search, with the best-matching line as a snippet."""
    terms = search.extract_search_terms(
        _read_searches(spark, data_dir), _read_stop_list(spark, data_dir)
    )
    results = search_ranked(spark, data_dir).drop("score")
    return search.add_snippets(results, _read_lines(spark, data_dir), terms)


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three indexed words for each out-of-vocabulary search term."""
    return search.suggest_spellings(
        _read_lines(spark, data_dir),
        _read_stop_list(spark, data_dir),
        _read_searches(spark, data_dir),
    )


def search_completions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store and return the top five autocomplete suggestions for each prefix."""
    store = open_store(spark, root)
    store_completions(
        _read_lines(spark, data_dir), _read_stop_list(spark, data_dir), store
    )
    return store.read(COMPLETIONS)


def text_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line, token, distinct token and byte counts per file."""
    return counts.compute_file_stats(_read_lines(spark, data_dir))


def word_top_per_shelf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shelf's twenty most frequent words, with their lift over the whole corpus."""
    return counts.top_words_per_shelf(
        _read_lines(spark, data_dir), _read_stop_list(spark, data_dir)
    )


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vocabulary by frequency, with cumulative coverage of the corpus."""
    return counts.rank_vocabulary(_read_lines(spark, data_dir))


def word_written_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the surface forms of each normalized word."""
    return counts.summarize_surface_forms(_read_lines(spark, data_dir))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent bigrams with their lift over the frequency expected by chance."""
    return counts.find_collocations(
        _read_lines(spark, data_dir), _read_stop_list(spark, data_dir)
    )


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by PageRank on the co-occurrence graph of adjacent words."""
    return counts.rank_words_by_centrality(
        _read_lines(spark, data_dir), _read_stop_list(spark, data_dir)
    )


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate the number of distinct words per shelf and overall."""
    store = open_store(spark, root)
    sketches.store_shelf_sketches(_read_lines(spark, data_dir), store)
    return sketches.estimate_vocabulary(store)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that make up at least 0.1% of the corpus, with estimated counts."""
    return sketches.estimate_frequent_tokens(_read_lines(spark, data_dir))


def file_shelf_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely shelf for each unlabeled or held-out file."""
    return classify_files(
        _read_lines(spark, data_dir), _read_stop_list(spark, data_dir)
    )


def file_shelf_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labeled files that score clearly higher for another shelf than for their own."""
    return find_mislabeled_files(
        _read_lines(spark, data_dir), _read_stop_list(spark, data_dir)
    )


def text_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's distribution over eight learned topics, with each topic's top words."""
    return learn_topics(_read_lines(spark, data_dir), _read_stop_list(spark, data_dir))
