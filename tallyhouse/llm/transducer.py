"""Compile a SentencePiece BPE model into a deterministic transducer that counts tokens.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of that pair's text (Berglund, Martens and van der Merwe, 2024). The state therefore only
needs the last piece and the partial matches of longer pieces that may still be completed. A
transition consumes one character and emits the change in token count, which is zero or negative
when the character completes a piece that replaces shorter ones.

The state space is finite, but a corpus reaches only a small part of it. Each transition is
therefore compiled lazily on first use and cached in a lookup table.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_left
from collections import defaultdict
from typing import NamedTuple

import numpy as np

START_STATE = 1
# Symbol 0 is padding. Symbols 1 to 4 are characters that never merge and emit that many tokens.
PADDING = 0
_FIRST_MERGING_SYMBOL = 5
_SPACE_MARKER = "▁"
_MAX_UNICODE_CHAR = "\U0010ffff"


class _PartialPiece(NamedTuple):
    """A partially matched piece: the prefix read so far and a bitmask of candidate completions."""

    prefix: str
    candidates: int
    tokens_before: int


class _State(NamedTuple):
    last_piece: str = ""
    open_pieces: tuple[_PartialPiece, ...] = ()


class PieceRules:
    """Piece adjacency rules for a vocabulary given as merge ranks; lower ranks merge first.

    A set of pieces is represented as a bitmask over the pieces that share a first character.
    """

    def __init__(self, ranks: dict[str, float]) -> None:
        splits = {
            piece: _find_last_merge(piece, ranks) for piece in ranks if len(piece) > 1
        }
        self._splits = {piece: split for piece, split in splits.items() if split}
        self._ranks = {piece: ranks[piece] for piece in self._splits}
        self.characters = [piece for piece in ranks if len(piece) == 1]
        self.merging_characters = sorted(set("".join(self._splits)))
        self._pieces = sorted([*self.merging_characters, *self._splits])
        if not set(self.merging_characters) <= set(self.characters) or any(
            self._ranks.get(part, -math.inf) > self._ranks[piece]
            for piece, parts in self._splits.items()
            for part in parts
        ):
            raise ValueError("every piece must be made of pieces that rank before it")

        # Iterating in reverse merge order, `extensions[piece]` holds the piece and everything later
        # merges on its right extend it to. Merging it with its left neighbour first preempts those.
        extensions = {piece: 1 << self._span(piece)[0] for piece in self._pieces}
        self._forestalled = defaultdict(list)
        pieces_by_rank_desc = sorted(
            self._splits, key=lambda p: (self._ranks[p], len(p)), reverse=True
        )
        for rank, group in itertools.groupby(pieces_by_rank_desc, self._ranks.get):
            tied_merges = [(piece, *self._splits[piece]) for piece in group]
            for piece, left, _ in tied_merges:
                extensions[left] |= extensions[piece]
            for _, left, right in tied_merges:
                self._forestalled[left, right[0]].append((rank, extensions[right]))

    def _span(self, prefix: str) -> tuple[int, int]:
        """Return the half-open bit range of the pieces that start with `prefix`."""
        base, low, high = (
            bisect_left(self._pieces, text)
            for text in (prefix[0], prefix, prefix + _MAX_UNICODE_CHAR)
        )
        return low - base, high - base

    def _followers(self, piece: str, character: str) -> int:
        """Return the bitmask of pieces starting with `character` that can follow `piece` unmerged."""
        excluded_mask, parent_rank = 0, math.inf
        while True:
            for rank, mask in self._forestalled.get((piece, character), ()):
                if rank < parent_rank:
                    excluded_mask |= mask
            if piece not in self._splits:
                return ~excluded_mask
            parent_rank = self._ranks[piece]
            piece = self._splits[piece][1]

    def step(self, state: _State, character: str) -> tuple[_State, int]:
        """Consume a merging character and return the next state and the change in token count."""
        new_partial = _PartialPiece("", self._followers(state.last_piece, character), 0)
        open_pieces = []
        for prefix, candidates, tokens_before in (*state.open_pieces, new_partial):
            prefix += character
            low, high = self._span(prefix)
            candidates &= (1 << high) - (1 << low)
            # The encoding of a text is unique, so exactly one open piece is completed.
            if candidates >> low & 1 and (len(prefix) == 1 or prefix in self._splits):
                completed, token_delta = prefix, tokens_before + 1
                candidates ^= 1 << low
            if candidates:
                open_pieces.append((prefix, candidates, tokens_before))
        rebased = (
            _PartialPiece(text, mask, offset - token_delta)
            for text, mask, offset in open_pieces
        )
        return _State(completed, tuple(rebased)), token_delta


def _find_last_merge(piece: str, ranks: dict[str, float]) -> tuple[str, str] | None:
    """Return the pair that BPE merges to produce `piece`, or None if the piece is unreachable."""
    parts = list(piece)
    while len(parts) > 2:
        pairs = enumerate(itertools.pairwise(parts))
        rank, index = min(
            (ranks.get(left + right, math.inf), i) for i, (left, right) in pairs
        )
        if rank == math.inf:
            return None
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts[0], parts[1]


class Transducer:
    """Lazy transition tables. State ids start at `START_STATE`; target 0 means not yet compiled."""

    def __init__(self, rules: PieceRules) -> None:
        self._rules = rules
        self._width = _FIRST_MERGING_SYMBOL + len(rules.merging_characters)
        self._states: list[_State | None] = [None, _State()]
        self._numbers = {_State(): START_STATE}
        self._targets = np.zeros(1024 * self._width, np.int32)
        self._emitted = np.zeros(1024 * self._width, np.int16)

        # An out-of-vocabulary character falls back to one token per UTF-8 byte.
        utf8_range_sizes = np.diff([0, 0x80, 0x800, 0x10000, 0x110000])
        self._symbols = np.repeat(np.arange(1, 5, dtype=np.uint16), utf8_range_sizes)
        self._symbols[list(map(ord, rules.characters))] = 1
        merging_code_points = list(map(ord, rules.merging_characters))
        self._symbols[merging_code_points] = np.arange(
            _FIRST_MERGING_SYMBOL, self._width
        )
        self._symbols[ord(" ")] = self._symbols[ord(_SPACE_MARKER)]

    @property
    def table_bytes(self) -> int:
        return self._targets.nbytes + self._emitted.nbytes

    def symbols(self, text: str) -> np.ndarray:
        """Convert a text to input symbols, including the leading space that SentencePiece adds."""
        code_points = np.frombuffer(
            (text and _SPACE_MARKER + text).encode("utf-32-le"), "<u4"
        )
        return self._symbols.take(code_points)

    def run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from their `states`; return final states and token counts."""
        counts = np.zeros(len(chunks), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            transitions = states.astype(np.intp) * self._width + symbols
            states = self._targets.take(transitions)
            if not states.all():
                for transition in np.unique(transitions[states == 0]).tolist():
                    self._compile(transition)
                states = self._targets.take(transitions)
            counts += self._emitted.take(transitions)
        return states, counts

    def _compile(self, transition: int) -> None:
        state_id, symbol = divmod(transition, self._width)
        if symbol == PADDING:
            target, token_delta = self._states[state_id], 0
        elif symbol < _FIRST_MERGING_SYMBOL:
            target, token_delta = _State(), symbol
        else:
            character = self._rules.merging_characters[symbol - _FIRST_MERGING_SYMBOL]
            target, token_delta = self._rules.step(self._states[state_id], character)
        if target not in self._numbers:
            self._numbers[target] = len(self._states)
            self._states.append(target)
            if len(self._states) * self._width > len(self._targets):
                self._targets = np.pad(self._targets, (0, len(self._targets) // 2))
                self._emitted = np.pad(self._emitted, (0, len(self._emitted) // 2))
        self._targets[transition], self._emitted[transition] = (
            self._numbers[target],
            token_delta,
        )
