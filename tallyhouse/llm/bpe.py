"""Byte-level byte-pair encoding (BPE) and decoding, matching the `tokenizers` library's ids.

Text is pre-tokenized into words, and each word starts as a doubly linked list with one symbol per
byte. A priority queue orders adjacent pairs by merge rank. Each merge unlinks one symbol and pushes
the two new pairs; stale entries stay in the queue and are skipped when popped. A word of n bytes
therefore takes O(n log n) steps. Encoding and decoding run in the scan's tasks, without a shuffle.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from tokenizers import Regex, pre_tokenizers

from tallyhouse.llm.documents import text_bytes, with_struct_fields
from tallyhouse.llm.tasks import BoundedCache, map_rows, map_slices
from tallyhouse.llm.vocabularies import BYTE_TO_UNICODE, read_vocabulary_file

# Byte-level pre-tokenization regex, with placeholders for the letter, number and space classes.
_PRETOKENIZE_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\s+"}
_MAX_BMP_CODE_POINT = 0xFFFF
# Higher Unicode planes contain no letters, numbers or whitespace.
_MAX_CLASSIFIED_CODE_POINT = 0x3FFFF
_NO_SYMBOL = -1
# A queue entry packs a pair into one integer: rank in the high bits, left node in the low bits.
_NODE_BITS = 32
_NODE_MASK = 2**_NODE_BITS - 1
_WORD_CACHE_SIZE = 500_000


def load_model(spark: SparkSession, path: str) -> ByteBpe:
    """Load a `tokenizers` JSON file, raising ValueError unless it is plain byte-level BPE."""
    config = json.loads(read_vocabulary_file(spark, path))
    _validate_byte_level_bpe(config)
    token_to_id = config["model"]["vocab"]
    unicode_to_byte = {
        character: byte for byte, character in enumerate(BYTE_TO_UNICODE)
    }
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        token_id: bytes(map(unicode_to_byte.get, token))
        for token, token_id in token_to_id.items()
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in special_ids.items()}
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    vocab_size = max(id_to_bytes) + 1
    priorities = [{} for _ in range(vocab_size + 1)]
    for rank, (left, right) in enumerate(merges):
        priorities[token_to_id[left]][token_to_id[right]] = rank << _NODE_BITS
    return ByteBpe(
        vocabulary=[id_to_bytes.get(token_id, b"") for token_id in range(vocab_size)],
        byte_ids=[token_to_id[character] for character in BYTE_TO_UNICODE],
        priorities=priorities,
        merged_ids=[token_to_id[left + right] for left, right in merges],
        special_ids=special_ids,
        basic_word=_compile_word_pattern(_MAX_BMP_CODE_POINT),
        any_word=_compile_word_pattern(_MAX_CLASSIFIED_CODE_POINT),
    )


def encode(docs: DataFrame, model: ByteBpe) -> DataFrame:
    """Add the token `ids` of each text, without inserting special tokens, padding or truncating.

    A null text is treated as empty and yields no ids. Special tokens in a text map to their own
    ids. Rows are encoded independently, so null ids and duplicate rows need no special handling.
    Empty input gives empty output. Other columns pass through unless an output column has the same
    name.
    """
    ids = map_rows(model.encoder, "array<int>", text_bytes())
    return with_struct_fields(docs, struct(ids.alias("ids")))


def decode(df: DataFrame, model: ByteBpe) -> DataFrame:
    """Add a `decoded` text column by concatenating the vocabulary entries for `ids`.

    Special tokens are kept. Null lists, null ids and unknown ids decode to the empty string, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    decoded = map_slices(
        functools.partial(_make_decoder, model.vocabulary), "string", col("ids")
    )
    return with_struct_fields(df, struct(decoded.alias("decoded")))


def encode_and_decode(docs: DataFrame, model: ByteBpe) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""

    def init_task() -> Callable[[pa.Array], Iterator[tuple]]:
        encode_text = model.encoder()
        decode_batch = _make_decoder(model.vocabulary)

        def round_trip(texts: pa.Array) -> Iterator[tuple]:
            ids = list(map(encode_text, texts.to_pylist()))
            return zip(ids, decode_batch(pa.array(ids, pa.list_(pa.int32()))))

        return round_trip

    return with_struct_fields(
        docs, map_slices(init_task, "ids array<int>, decoded string", text_bytes())
    )


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary and its merge rules.

    `priorities[left][right]` is a pair's merge rank, shifted left by `_NODE_BITS` for the queue.
    The last entry of `priorities` belongs to `_NO_SYMBOL`, which never merges.
    """

    vocabulary: list[bytes]
    byte_ids: list[int]
    priorities: list[dict[int, int]]
    merged_ids: list[int]
    special_ids: dict[str, int]
    basic_word: re.Pattern
    any_word: re.Pattern

    def merge(self, word: bytes) -> list[int]:
        """Return a word's token ids, merging the lowest rank first and the leftmost pair on ties."""
        priorities = self.priorities
        merged_ids = self.merged_ids
        # The last node is a sentinel that both ends of the list point to.
        symbols = [*map(self.byte_ids.__getitem__, word), _NO_SYMBOL]
        prev_node = [*range(-1, len(word))]
        next_node = [*range(1, len(word) + 2)]
        queue = [
            priority + node
            for node in range(len(word))
            if (priority := priorities[symbols[node]].get(symbols[node + 1]))
            is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            node = entry & _NODE_MASK
            successor = next_node[node]
            if priorities[symbols[node]].get(symbols[successor]) != entry - node:
                continue
            merged_id = symbols[node] = merged_ids[entry >> _NODE_BITS]
            symbols[successor] = _NO_SYMBOL
            left = prev_node[node]
            right = next_node[successor]
            next_node[node], prev_node[right] = right, node
            if (priority := priorities[symbols[left]].get(merged_id)) is not None:
                heappush(queue, priority + left)
            if (priority := priorities[merged_id].get(symbols[right])) is not None:
                heappush(queue, priority + node)
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def words(self, text: str) -> list[str]:
        """Pre-tokenize text that has no special tokens into words, which are merged independently.

        Text within the Basic Multilingual Plane (BMP) uses a faster pattern: BMP-only character
        classes compile to bitmaps, while wider ones are searched linearly.
        """
        is_bmp = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        return (self.basic_word if is_bmp else self.any_word).findall(text)

    def encoder(self) -> Callable[[bytes], np.ndarray]:
        """Return a function that encodes a text to token ids, caching the result for each word."""
        word_cache = BoundedCache(
            lambda word: array("i", self.merge(word.encode())).tobytes(),
            _WORD_CACHE_SIZE,
        )
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def encode_text(text: bytes) -> np.ndarray:
            chunks = []
            for part in special_pattern.split(text.decode(errors="replace")):
                if part in self.special_ids:
                    chunks.append(array("i", [self.special_ids[part]]))
                else:
                    chunks += map(word_cache.__getitem__, self.words(part))
            return np.frombuffer(b"".join(chunks), np.int32)

        return encode_text


def _make_decoder(vocabulary: list[bytes]) -> Callable[[pa.ListArray], Iterator[str]]:
    id_to_bytes = pa.array([*vocabulary, b""])
    unknown_id = len(vocabulary)

    def decode_batch(id_lists: pa.ListArray) -> Iterator[str]:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = id_to_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return (text.decode(errors="replace") for text in texts.to_pylist())

    return decode_batch


@functools.cache
def _compile_word_pattern(last_character: int) -> re.Pattern:
    """Compile `_PRETOKENIZE_TEMPLATE` with the character classes used by `tokenizers`.

    That library's Unicode version may differ from Python's.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, last_character + 1)]))

    def build_ranges(pattern: str) -> str:
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        runs = splitter.pre_tokenize_str(characters)
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)

    return re.compile(
        _PRETOKENIZE_TEMPLATE.format(
            **{
                name: build_ranges(pattern)
                for name, pattern in _CHARACTER_CLASSES.items()
            }
        )
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
