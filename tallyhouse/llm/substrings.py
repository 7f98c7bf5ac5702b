"""Remove passages duplicated from an earlier document, using seed-and-extend matching.

1. In each window of `min_words` words, the `anchor_words`-gram with the minimum hash is selected as
   the anchor (winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows select identical
   anchors, so joining on anchors finds every duplicate with about a fifth of the rows.
2. A shared anchor is a seed, and is paired only with the earliest document containing it. If an
   anchor occurs more than twice, that document may diverge from all the others, so the seed is
   first replaced by the full windows that selected it. No group is ever expanded into all pairs.
3. Each document is joined with the source excerpts around its seeds. Seeds are extended word by
   word in both directions, and matches of at least `min_words` words are kept. Overlapping matches
   are merged into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    floor,
    inline,
    min_by,
    struct,
)

from tallyhouse.llm.documents import text_bytes, with_struct_fields, join_annotations
from tallyhouse.llm.tasks import map_rows
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.storage.scratch import materialize, stored

# Source text is shuffled in blocks, sized so that a block's seed positions fit in a 64-bit mask.
_BLOCK_WORDS = 64
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long,"
    " repeats array<struct<first_word long, n_words long>>, source_ids array<long>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared verbatim, always against the input texts.
    `text` is replaced by the remaining text, with its whitespace preserved. Adds `n_words` (before
    removal), `n_removed`, the maximal `repeats` (0-based word offsets) and their `source_ids`.

    Null text has zero words and stays null. Repeats within a document, or across rows with the same
    ID, are kept. Rows with a null ID are neither deduplicated nor used as sources. Runtime is
    linear in text length. Empty input gives empty output, and other columns pass through unless
    their name collides with an output column.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    matcher = _SubstringMatcher(min_words, anchor_words)
    texts = docs.filter(col("doc_id").isNotNull()).select("doc_id", "text")

    def deduplicate(matches: Column) -> Column:
        return map_rows(
            lambda: matcher.cut, _RESULT_SCHEMA, col("text").cast("binary"), matches
        )

    return join_annotations(
        docs, col("doc_id"), _seeded_matches(texts, matcher), deduplicate
    )


@stored
def _seeded_matches(texts: DataFrame, matcher: _SubstringMatcher) -> DataFrame:
    """Collect each document's seeds and source excerpts, at most one entry per document word."""
    pairs = _pair_with_earliest(texts, matcher)
    source_blocks = pairs.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set("block").alias("blocks")
    )
    excerpts = _explode_text(
        texts.join(source_blocks, "doc_id"),
        matcher.excerpts,
        "blocks",
        block="int",
        excerpt="binary",
    ).withColumnRenamed("doc_id", "source_id")
    match = struct("source_id", "shift", "block", "seeds", "excerpt")
    # Deduplicate the excerpts so that duplicate source rows do not fan out the join.
    matches = join_aggregate(pairs, excerpts.distinct(), ["source_id", "block"])
    return matches.groupBy("doc_id").agg(collect_list(match).alias("matches"))


@stored
def _pair_with_earliest(texts: DataFrame, matcher: _SubstringMatcher) -> DataFrame:
    """Pair each seed with the earliest document that contains it.

    `seeds` is a bit mask of the positions in `block` of `source_id` that also occur in `doc_id`,
    offset by `shift` words.
    """
    seeds = _seeds(texts, matcher)
    earliest = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"),
        min_by("word", "doc_id").alias("source_word"),
        count("*").alias("holders"),
    )
    return (
        join_aggregate(seeds, earliest.filter(col("holders") > 1), ["seed"])
        .filter(col("doc_id") > col("source_id"))
        .groupBy(
            "doc_id",
            "source_id",
            (col("word") - col("source_word")).alias("shift"),
            floor(col("source_word") / _BLOCK_WORDS).cast("int").alias("block"),
        )
        .agg(
            bit_or(expr(f"shiftleft(1L, source_word % {_BLOCK_WORDS})")).alias("seeds")
        )
    )


@stored
def _seeds(texts: DataFrame, matcher: _SubstringMatcher) -> DataFrame:
    """Return (doc_id, seed, word) for anchors seen twice and for windows of more frequent ones."""
    anchors = materialize(
        _explode_text(texts, matcher.anchors, seed="long", word="int", times="int")
    )
    totals = anchors.groupBy("seed").agg(F.sum("times").alias("total"))
    shared = materialize(
        join_aggregate(anchors.drop("times"), totals.filter(col("total") > 1), ["seed"])
    )
    frequent = shared.filter(col("total") > 2)
    frequent = frequent.groupBy("doc_id").agg(collect_set("seed").alias("anchors"))
    window_seeds = _explode_text(
        texts.join(frequent, "doc_id"),
        matcher.windows,
        "anchors",
        seed="long",
        word="int",
    )
    return window_seeds.unionByName(shared.filter(col("total") == 2).drop("total"))


def _explode_text(
    texts: DataFrame, func, *arg_cols: str, **field_types: str
) -> DataFrame:
    """Apply `func` to each text and explode the parallel arrays it returns, keeping `doc_id`."""
    result_type = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in field_types.items()
    )
    arrays = map_rows(lambda: func, result_type, text_bytes(), *map(col, arg_cols))
    return with_struct_fields(texts, arrays).select(
        "doc_id", inline(arrays_zip(*field_types))
    )


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")


def _rolling_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each window of `length` consecutive words."""
    powers = np.cumprod(np.full(length, 0x9E3779B97F4A7C15, np.uint64))
    return np.correlate(word_hashes, powers, "valid").view(np.int64)


def _remove_word_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove the (start, end) word spans and their trailing whitespace from `text`."""
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
    offsets = [0, *word_starts[spans.ravel()].tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _isin(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Like `np.isin`, but sorts only `targets`, which is usually much smaller."""
    targets = np.sort(targets)
    return targets.take(targets.searchsorted(hashes), mode="clip") == hashes


@dataclass(frozen=True)
class _SubstringMatcher:
    """Per-document steps of the seed-and-extend algorithm."""

    min_words: int
    anchor_words: int

    def _winnow(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and position of each window's anchor."""
        ngram_hashes = _rolling_hashes(word_hashes, self.anchor_words)
        candidates = sliding_window_view(
            ngram_hashes, self.min_words - self.anchor_words + 1
        )
        positions = candidates.argmin(axis=1) + np.arange(len(candidates))
        return ngram_hashes[positions], positions.astype(np.int32)

    def anchors(self, text: bytes) -> tuple:
        """Return the distinct anchor hashes with their first positions and occurrence counts."""
        words = text.split()
        if len(words) < self.min_words:
            return [], [], []
        hashes, positions = self._winnow(_hash_words(words))
        is_new = np.append(True, positions[1:] != positions[:-1])
        distinct, first, counts = np.unique(
            hashes[is_new], return_index=True, return_counts=True
        )
        return distinct, positions[is_new][first], counts.astype(np.int32)

    def windows(self, text: bytes, anchors: list[int]) -> tuple:
        """Return the hash and first position of each distinct window anchored in `anchors`."""
        word_hashes = _hash_words(text.split())
        if len(word_hashes) < self.min_words:
            return [], []
        starts = np.flatnonzero(_isin(self._winnow(word_hashes)[0], np.array(anchors)))
        hashes = _rolling_hashes(word_hashes, self.min_words)[starts]
        distinct, first = np.unique(hashes, return_index=True)
        return distinct, starts[first].astype(np.int32)

    def _reach(self, block: int) -> slice:
        """Return the word range covered by all windows that overlap `block`."""
        start = block * _BLOCK_WORDS
        margin = self.min_words - 1
        return slice(max(start - margin, 0), start + _BLOCK_WORDS + margin)

    def excerpts(self, text: bytes, blocks: list[int]) -> tuple:
        words = text.split()
        return blocks, [b" ".join(words[self._reach(block)]) for block in blocks]

    def _extend(self, words: list[bytes], match: dict) -> Iterator[tuple[int, int]]:
        """Extend the seeds and yield the (start, end) spans in `words` of at least `min_words`."""
        source_words = match["excerpt"].split()
        offset = self._reach(match["block"]).start + match["shift"]
        low = max(offset, 0)
        high = min(offset + len(source_words), len(words))
        seed_mask = match["seeds"] % 2**64
        block_start = match["block"] * _BLOCK_WORDS + match["shift"]
        while seed_mask:
            start = end = block_start + seed_mask.bit_length() - 1
            if low <= start < high:
                while (
                    start > low and words[start - 1] == source_words[start - 1 - offset]
                ):
                    start -= 1
                while end < high and words[end] == source_words[end - offset]:
                    end += 1
            if end - start >= self.min_words:
                yield start, end
            # Skip seeds covered by this match, since they would produce the same span.
            seed_mask %= 2 ** max(start - block_start, 0)

    def cut(self, text: bytes | None, matches: list[dict] | None) -> tuple:
        """Remove the matched passages from one text and return a `_RESULT_SCHEMA` tuple."""
        if text is None:
            return None, 0, 0, [], []
        words = text.split()
        hits = [
            (match, span)
            for match in matches or ()
            for span in self._extend(words, match)
        ]
        if not hits:
            return text.decode(errors="replace"), len(words), 0, [], []

        window_hashes = _rolling_hashes(_hash_words(words), self.min_words)
        matched = [
            window_hashes[start : end - self.min_words + 1] for _, (start, end) in hits
        ]
        # Only the first occurrence of a window in a text is seeded, so find the rest by hash.
        is_duplicate = _isin(window_hashes, np.concatenate(matched))
        is_removed = np.convolve(is_duplicate, np.ones(self.min_words, bool))
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        return (
            _remove_word_spans(text, spans).decode(errors="replace"),
            len(words),
            int(is_removed.sum()),
            [(start, end - start) for start, end in spans.tolist()],
            sorted({match["source_id"] for match, _ in hits}),
        )
