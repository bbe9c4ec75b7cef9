"""Encode texts with the `tokenizers` library, caching token ids per word."""

import json
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardbook.llm.support.arrays import byte_parts, list_array
from wardbook.llm.tokens.definition import BYTE_TO_CHAR, TokenizerDefinition

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32


class LibraryEncoder:
    """Matches the ids of `Tokenizer.encode` with no added special tokens, truncation or padding."""

    def __init__(self, definition: TokenizerDefinition):
        self._definition = definition
        self._packed_ids = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in definition.special_ids.items()
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        config = self._definition.parsed() | {"truncation": None, "padding": None}
        return Tokenizer.from_str(json.dumps(config))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._definition.can_split:
            return self._definition.split(texts).encode(self._encode_words)
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        cache = self._packed_ids
        tokenize = self._tokenizer.model.tokenize

        def encode_and_cache(word: bytes) -> bytes:
            tokens = tokenize(word.decode("latin-1").translate(BYTE_TO_CHAR))
            packed = array("i", [token.id for token in tokens]).tobytes()
            if len(word) <= _MAX_CACHED_WORD_BYTES:
                cache[word] = packed
            return packed

        packed = [
            cache.get(word) or encode_and_cache(word)
            for word in words.to_numpy(False).tolist()
        ]
        # Frequent words tend to be cached early, so evict the newest entries first.
        if len(cache) > _MAX_CACHED_WORDS:
            for _ in range(len(cache) - _MAX_CACHED_WORDS * 3 // 4):
                cache.popitem()
        offsets, data = byte_parts(pa.array(packed, pa.binary()))
        return list_array(offsets // 4, data.view(np.int32))
