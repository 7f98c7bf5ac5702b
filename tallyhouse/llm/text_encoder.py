"""Batch-encode texts with the `tokenizers` library, caching the token IDs of each word."""

from __future__ import annotations

import codecs
import re
from array import array

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.tasks import BoundedCache
from tallyhouse.llm.vocabularies import BYTE_TO_UNICODE

# About 160 MB. A slightly higher limit would trigger a resize that doubles the hash table.
_WORD_CACHE_SIZE = 1_300_000
_LETTERS = "".join(
    letter for letter in map(chr, range(0x41, 0x100)) if letter.isalpha()
)
_PUNCTUATION = ".,;:!?)*#%$&"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_PROBE_TEXT = f" It's one,  Two\t{_LETTERS}{_PUNCTUATION} \n\n4 five.\r\n\x0bSIX\x0c "


class TextEncoder:
    """Encode texts as token IDs packed as `id_type`, without adding special tokens.

    If a tokenizer drops whitespace, lowercases and splits off punctuation, a word's IDs do not
    depend on its context. Each word is then encoded once and cached, and alphabetic words are
    passed directly to the tokenizer's model. A probe text detects whether the tokenizer supports
    this fast path; otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer_json: bytes, id_type: str) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._id_type = id_type
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenize = self._tokenizer.model.tokenize
        self._known = BoundedCache(self._one_word, _WORD_CACHE_SIZE)
        self._by_words = self._word_by_word(pa.array([_PROBE_TEXT])) == [
            self._as_a_whole(_PROBE_TEXT.encode())
        ]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        if self._by_words:
            return self._word_by_word(texts)
        return list(map(self._as_a_whole, texts.cast(pa.binary()).to_pylist()))

    def close(self) -> None:
        """Clear the word cache to free memory, since the Python worker outlives the task."""
        self._known.clear()

    def _as_a_whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(text.decode(), add_special_tokens=False)
        return array(self._id_type, encoding.ids).tobytes()

    def _word_by_word(self, texts: pa.StringArray) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.cast(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        word_ids = pa.array(
            list(map(self._known.__getitem__, distinct_words)), pa.binary()
        )
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, word_ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _one_word(self, word: bytes) -> bytes:
        if not (word.isalpha() and word.islower()):
            if not (match := _PLAIN_WORD_PATTERN.fullmatch(word.decode())):
                return self._as_a_whole(word)
            if (normalized := match[1].lower().encode()) != word:
                return self._known[normalized] + self._known[match[2].encode()]
        tokens = self._tokenize(
            codecs.charmap_decode(word, "strict", BYTE_TO_UNICODE)[0]
        )
        return array(self._id_type, [token.id for token in tokens]).tobytes()
