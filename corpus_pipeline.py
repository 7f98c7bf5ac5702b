"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes a SparkSession, the previous stage's output and the data directory, which also
contains `labels` and `benchmark`. All stages except the last preserve the input columns, regardless
of their names. No stage truncates its input text, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tallyhouse.llm import bpe
from tallyhouse.llm.boilerplate import strip_boilerplate
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.documents import read_corpus_table
from tallyhouse.llm.quality import filter_by_quality
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.vocabularies import BYTE_BPE_FILE, vocabulary_path
from tallyhouse.session import build_session
from tallyhouse.storage.scratch import stored, working_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rules or the isolation forest.

    Null and empty texts are dropped. Rows with null IDs and duplicate rows are evaluated on their
    text like any other row.
    """
    return filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, then drop documents left blank.

    The first document containing a shared line retains it. Otherwise, an article with ten mirrors
    would be removed entirely before the next stage could keep one copy. Null and blank texts are
    dropped, null sources count as a single source, and duplicate rows are treated identically.
    """
    stripped_df = strip_boilerplate(docs, min_sites=10, keep_first=True)
    if "n_chars" in docs.columns:
        stripped_df = stripped_df.withColumn("n_chars", length("text").cast("long"))
    return stripped_df.filter(col("text").rlike(r"\S"))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Duplicate rows are reduced to one, null IDs sort last, and null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are retained. Rows with null IDs and duplicate rows are evaluated on their
    text like any other row.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark_df, threshold=0.8, shingle_words=5)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `ids`, `n_tokens` and an encode/decode round-trip flag for each `doc_id`.

    Produces one output row per input row, including duplicates and rows with null IDs. Null or
    empty text produces no token IDs.
    """
    model = bpe.load_model(spark, vocabulary_path(BYTE_BPE_FILE))
    return bpe.encode_and_decode(docs, model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


@stored
def _stage(docs: DataFrame, function, sf_dir: str) -> DataFrame:
    return function(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = _stage(docs, stage_fn, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the Parquet result")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with working_tables(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
