"""Queries that run each corpus operator on a data directory with its production parameters.

When an operator's output is as large as the corpus, the query returns checksums instead.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tallyhouse.llm import bpe
from tallyhouse.llm.boilerplate import remove_boilerplate
from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.documents import read_corpus_table, text_or_empty
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.tasks import map_slices
from tallyhouse.llm.token_counts import count_tokens, load_piece_rules
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.vocabularies import (
    BYTE_BPE_FILE,
    PIECE_BPE_FILE,
    WORD_BPE_FILE,
    vocabulary_path,
)
from tallyhouse.llm.warc import read_warc, write_warc
from tallyhouse.storage.scratch import new_scratch_path

_EOS_TOKEN_ID = 2
_CONTEXT_LENGTH = 4096


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences found in an earlier document and hash the remaining text."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s\s+|[\t-\r]", " "))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources from each document."""
    deduped = remove_boilerplate(
        read_corpus_table(spark, data_dir, "documents"), min_sites=10
    )
    return deduped.select("doc_id", "n_lines", "n_removed", "text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's byte-level BPE token IDs and their decoded text."""
    model = bpe.load_model(spark, vocabulary_path(BYTE_BPE_FILE))
    return bpe.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(_pack_uint32_le("ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the documents as token files to the new directory `root` and return their index."""
    root = root or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, root, vocabulary_path(WORD_BPE_FILE), _EOS_TOKEN_ID)
    return read_token_files(spark, root).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions of the three base phrases."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_hits = F.filter("detections", lambda detection: detection["kind"] == "base")
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_hits).cast("long").alias("n_base"),
        array_min(base_hits["first_word"]).alias("first_word"),
        array_max(base_hits["first_word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_hits["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to benchmark items when they contain 80% of the item's 5-word shingles."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items, threshold=0.8, shingle_words=5)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics, anomaly score and keep/drop decision."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = assess_quality(docs, labels)
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    first_cols += ["base_failed", "kept"]
    return scored.select(
        *first_cols, *(name for name in scored.columns if name not in first_cols)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 4."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def warc_round_trip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to the new directory `root` and read the records back."""
    root = root or new_scratch_path(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), root)
    return read_warc(spark, root).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count SentencePiece tokens per document and flag those over the 4,096-token context."""
    rules = load_piece_rules(spark, vocabulary_path(PIECE_BPE_FILE))
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), rules)
    over_limit = col("n_tokens") > _CONTEXT_LENGTH
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def _pack_uint32_le(ids_col: str) -> Column:
    """Pack an array column of token IDs into binary as little-endian uint32 values."""

    def pack(id_lists: pa.ListArray) -> list[bytes]:
        return [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]

    return map_slices(lambda: pack, "binary", col(ids_col))
