"""Compute exact SentencePiece token counts without materializing the tokens.

Texts are split into fixed-length chunks, and the counting transducer processes all chunks in
lockstep. Each chunk is summarized as a map from entry state to exit state and number of tokens
emitted. Composition of these maps is associative, so a parallel prefix scan (Hillis and Steele,
1986) computes all running totals in O(log n) steps.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.documents import text_bytes, with_struct_fields
from tallyhouse.llm.tasks import map_slices
from tallyhouse.llm.transducer import PADDING, START_STATE, PieceRules, Transducer
from tallyhouse.llm.vocabularies import read_vocabulary_file

_LOOKBACK_LENGTH = 24
_MAX_TABLE_BYTES = 128 * 1024 * 1024
# Detects unsupported models: those that normalize, trim spaces, lack byte fallback or are not BPE.
_PROBE_TEXT = "  Counting\tthe ﬁrst ① tokens,  unmistakably: é͸\U00010fff 2024\n "


def load_piece_rules(spark: SparkSession, path: str) -> PieceRules:
    """Load a SentencePiece BPE model, which must have byte fallback and no normalization."""
    model = SentencePieceProcessor(model_proto=read_vocabulary_file(spark, path))
    reserved_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        i for i in range(model.vocab_size()) if not any(f(i) for f in reserved_checks)
    ]
    rules = PieceRules({model.id_to_piece(i): -model.get_score(i) for i in normal_ids})
    if count_tokens_batch(Transducer(rules), [_PROBE_TEXT])[0] != len(
        model.encode(_PROBE_TEXT)
    ):
        raise ValueError(
            "only BPE models with byte fallback and no normalization are supported"
        )
    return rules


def count_tokens(
    docs: DataFrame, rules: PieceRules, chunk_length: int = 256
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` (excluding BOS and EOS) for each full text.

    Null text is treated as empty and has zero tokens. Special tokens such as `<s>` are treated as
    plain text. Rows are counted independently with no shuffle, so null IDs and duplicate rows need
    no special handling. Empty input gives empty output, and other columns pass through unless
    their name collides with an output column.
    """

    def make_counter() -> Callable[[pa.Array], Iterable]:
        transducer = Transducer(rules)

        def count_slice(text_slice: pa.Array) -> Iterable:
            nonlocal transducer
            if transducer.table_bytes > _MAX_TABLE_BYTES:
                transducer = Transducer(rules)
            encoded = text_slice.to_pylist()
            texts = [text.decode(errors="replace") for text in encoded]
            return zip(
                map(len, encoded),
                count_tokens_batch(transducer, texts, chunk_length).tolist(),
            )

        return count_slice

    return with_struct_fields(
        docs, map_slices(make_counter, "n_bytes long, n_tokens long", text_bytes())
    )


def count_tokens_batch(
    transducer: Transducer, texts: Sequence[str], chunk_length: int = 256
) -> np.ndarray:
    """Return the token count of each text. `texts` must not be empty."""
    offsets = np.cumsum([0, *(len(text) // chunk_length + 1 for text in texts)])
    chunks = np.full((offsets[-1], chunk_length), PADDING, np.uint16)
    for first_chunk, symbols in zip(offsets, map(transducer.symbols, texts)):
        chunks[first_chunk:].ravel()[: len(symbols)] = symbols
    running_totals = _prefix_scan(
        *_build_state_maps(transducer, chunks, openers=offsets[:-1])
    )
    return np.diff(running_totals[offsets[1:] - 1], prepend=0)


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, openers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next chunk's entry index and the token count for each chunk and entry state.

    `openers` holds the index of each text's first chunk. A map only needs to cover the states
    reachable from the previous map. The first entry state is guessed by running the tail of the
    previous chunk, which almost always synchronizes the transducer. Missing entries are added until
    all maps compose. Each pass tries a missing state on twice as many subsequent chunks, so even a
    long run of one character, which never synchronizes, needs only a few passes.
    """
    index = np.arange(len(chunks))
    lookback = np.roll(chunks[:, -_LOOKBACK_LENGTH:], 1, axis=0)
    candidates, _ = transducer.run(lookback, np.full(len(chunks), START_STATE))
    candidates[openers] = START_STATE
    entry_states, exit_states, counts = [], [], []
    for iteration in itertools.count():
        rows = np.flatnonzero(candidates)
        entry_states.append(candidates)
        exit_states.append(np.zeros(len(chunks), np.int32))
        counts.append(np.zeros(len(chunks), np.int64))
        exit_states[-1][rows], counts[-1][rows] = transducer.run(
            chunks[rows], candidates[rows]
        )

        incoming = np.roll(np.column_stack(exit_states), 1, axis=0)
        incoming[openers] = START_STATE
        transitions = np.where(incoming == 0, 0, -1)
        for column, states in enumerate(entry_states):
            transitions[incoming == states[:, None]] = column
        missing = np.where(transitions < 0, incoming, 0).max(axis=1)
        if not missing.any():
            return np.roll(transitions, -1, axis=0), np.column_stack(counts)
        last_missing = np.maximum.accumulate(np.where(missing, index, 0))
        candidates = np.where(
            index - last_missing < 2**iteration, missing[last_missing], 0
        )


def _prefix_scan(transitions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count per chunk. Each step doubles the chunks a map covers."""
    stride = 1
    while stride < len(transitions):
        previous = transitions[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], previous, 1
        )
        transitions[stride:] = np.take_along_axis(transitions[stride:], previous, 1)
        stride *= 2
    return counts[:, 0]
