"""Find benchmark items in training documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's distinct word shingles that appear in a document. Jaccard
similarity is tiny when the document is long, so fixed-length signatures would miss these pairs. As
in LSH Ensemble (Zhu et al., 2016), the sets are therefore partitioned by size, and each partition
is tuned to its own bounds:

- An item's signature is its bottom-k shingle hashes. k is derived from the partition's upper bound
  and exceeds the number of shingles a leak may be missing, so part of the signature must appear in
  the document.
- A document's signature is all its hashes up to the maximum signature hash of the partitions whose
  items it is large enough to contain. Longer items therefore give shorter document signatures.

Candidate pairs with enough signature matches are verified against the actual shingles, so there are
no false negatives or false positives. All steps run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    size,
    xxhash64,
)

from tallyhouse.llm.documents import filter_by_key, row_key, text_or_empty
from tallyhouse.operators.columns import with_column_no_pushdown
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.storage.scratch import materialize, stored

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Require several signature matches so that one common phrase does not produce a candidate pair.
_MIN_SIGNATURE_MATCHES = 3
_MAX_BROADCAST_VALUES = 2_000_000


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the (document, item) pairs whose containment is at least `threshold`.

    `items` has the columns `item_id` and `text`. The result has `doc_id`, `item_id`, `n_shingles`
    (in the item), `n_shared` (also in the document) and `containment` (`n_shared / n_shingles`).

    Words are lowercased runs of letters and digits. A text shorter than `shingle_words` words forms
    one shingle; a text that is null or has no words has no shingles and never matches. Null ids are
    reported as null, and duplicate rows are reported once. Runtime is linear in text length.
    Empty input gives empty output. Other columns are ignored, regardless of name.
    """
    return _leaks(docs, items, threshold, shingle_words).select(
        col("doc.id").alias("doc_id"),
        col("item.id").alias("item_id"),
        "n_shingles",
        "n_shared",
        (col("n_shared") / col("n_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Drop the documents flagged by `find_leaks` and return the remaining rows unchanged."""
    leaks_df = _leaks(docs, items, threshold, shingle_words)
    return filter_by_key(docs, leaks_df.select("doc"), keep=False)


@stored
def _leaks(
    docs: DataFrame, items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    docs = docs.select("doc_id", "text")
    item_shingles_df = materialize(
        _explode_shingles(items, "item", shingle_words)
        .select("item", "shingle", "value")
        .distinct()
    )
    item_sizes_df = materialize(
        item_shingles_df.groupBy("item")
        .agg(count("*").alias("n_shingles"))
        .withColumn("needed", _min_shared_shingles(col("n_shingles"), threshold))
    )
    signatures_df = materialize(
        _build_item_signatures(item_shingles_df, item_sizes_df, threshold)
    )
    candidates_df = materialize(
        _find_candidate_pairs(
            _explode_shingles(docs, "doc", shingle_words), signatures_df
        )
    )

    candidate_docs_df = filter_by_key(docs, candidates_df.select("doc"), keep=True)
    doc_shingles_df = _explode_shingles(candidate_docs_df, "doc", shingle_words)
    return (
        candidates_df.join(item_shingles_df, "item")
        .join(doc_shingles_df, ["doc", "shingle"], "semi")
        .groupBy("doc", "item")
        .agg(count("*").alias("n_shared"))
        .join(item_sizes_df, "item")
        .filter(col("n_shared") >= col("needed"))
    )


def _min_shared_shingles(n_shingles: Column, threshold: float) -> Column:
    """Return the shingle count needed to reach `threshold`, avoiding floating-point error."""
    return ceil(n_shingles * lit(threshold).cast("decimal(10,9)")).cast("long")


def _explode_shingles(texts: DataFrame, kind: str, shingle_words: int) -> DataFrame:
    """Return one row per `shingle`, with its hash in `value`.

    Each row also has the source row's key, in a column named by `kind`, and shingle count `size`.
    """
    keyed_df = texts.select(row_key(f"{kind}_id").alias(kind), "text")
    words = regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    n_shingles = greatest(size("words") - shingle_words + 1, lit(1))
    word_columns = [f"word_{offset}" for offset in range(shingle_words)]
    shifted_words = (
        F.slice("words", offset + 1, col("size")).alias(name)
        for offset, name in enumerate(word_columns)
    )
    return (
        with_column_no_pushdown(keyed_df, "words", words)
        .withColumn("size", n_shingles)
        .select(kind, "size", inline(arrays_zip(*shifted_words)))
        .withColumns(
            {"shingle": concat_ws(" ", *word_columns), "value": xxhash64(*word_columns)}
        )
    )


def _build_item_signatures(
    item_shingles_df: DataFrame, item_sizes_df: DataFrame, threshold: float
) -> DataFrame:
    """Return one row per item and signature `value`; `agreements` is the required match count.

    Hashes shared by several items rank last. Otherwise a question template would pair every
    document that uses its wording with every item generated from it.
    """
    hashes_df = item_shingles_df.select("item", "value").distinct()
    hash_counts_df = hashes_df.groupBy("value").agg(count("*").alias("n_items"))
    upper_bound = F.pow(2, ceil(log2("n_shingles"))).cast("long")
    signature_length = (
        upper_bound
        - _min_shared_shingles(upper_bound, threshold)
        + _MIN_SIGNATURE_MATCHES
    )
    item_window = Window.partitionBy("item")
    max_missing = col("n_shingles") - col("needed")
    return (
        join_aggregate(hashes_df, hash_counts_df, ["value"])
        .join(item_sizes_df, "item")
        .withColumn("place", row_number().over(item_window.orderBy("n_items", "value")))
        .filter(col("place") <= signature_length)
        .select(
            upper_bound.alias("partition"),
            "needed",
            "value",
            "item",
            (count("*").over(item_window) - max_missing).alias("agreements"),
        )
    )


def _find_candidate_pairs(
    doc_shingles_df: DataFrame, signatures_df: DataFrame
) -> DataFrame:
    """Return the (doc, item) pairs with enough signature matches to be a possible leak."""
    # Safe to collect: size bounds double from one partition to the next, so there are at most 32.
    partitions = (
        signatures_df.groupBy("partition")
        .agg(
            F.min("needed").alias("size"),
            F.max("value").alias("top"),
            count("*").alias("n"),
        )
        .collect()
    )
    in_signature = lit(False)
    for partition in partitions:
        in_signature |= (col("size") >= partition.size) & (
            col("value") <= partition.top
        )
    index_df = signatures_df.select("value", "item", "agreements")
    if sum(partition.n for partition in partitions) <= _MAX_BROADCAST_VALUES:
        index_df = broadcast(index_df)
    return (
        with_column_no_pushdown(doc_shingles_df, "value", col("value"))
        .filter(in_signature)
        .join(index_df, "value")
        .groupBy("doc", "item", "agreements")
        .agg(count_distinct("value").alias("agreed"))
        .filter(col("agreed") >= col("agreements"))
        .select("doc", "item")
    )
