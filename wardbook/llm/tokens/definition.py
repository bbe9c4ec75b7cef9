"""Load `tokenizers` library files and pre-tokenize texts exactly as the library does.

A BPE tokenizer encodes each word independently. Splitting a whole batch at once and encoding each
distinct word only once is many times faster than encoding one text at a time.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardbook.llm.support.arrays import (
    byte_parts,
    concat_adjacent_lists,
    list_array,
    list_parts,
    offsets_from_sizes,
    ranges,
)
from wardbook.llm.support.words import CharacterClassifier, Words

DEFAULT_FILE_NAME = "word_bpe_49k.json"

# The serialised preprocessing steps of a lowercasing BPE tokenizer with end-of-word suffixes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CHAR = [
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
]
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}

_SPACE, _LETTER, _DIGIT, _SIGN, _CONTEXTUAL = range(5)
_HANGUL_JAMO = range(0x1100, 0x1200)


@dataclass(frozen=True)
class PreTokenizedTexts:
    """Dictionary-encoded texts. Text i has the piece indices `sequence[offsets[i]:offsets[i + 1]]`.

    Each distinct piece is stored once as a list of normalised words, almost always of length one.
    """

    pieces: pa.ListArray
    sequence: np.ndarray
    offsets: np.ndarray

    def word_counts(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return words and their counts. A word found in several pieces has an entry for each."""
        offsets, words = list_parts(self.pieces)
        counts = np.bincount(self.sequence, minlength=len(self.pieces))
        return words, np.repeat(counts, np.diff(offsets))

    def encode(
        self, encode_words: Callable[[pa.BinaryArray], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each text, encoding its words with `encode_words`."""
        offsets, words = list_parts(self.pieces)
        piece_token_ids = concat_adjacent_lists(encode_words(words), offsets)
        return concat_adjacent_lists(piece_token_ids.take(self.sequence), self.offsets)


class TokenizerDefinition:
    """The content of a tokenizer file. It is pickled as text, so executors don't need the file."""

    def __init__(self, content: str):
        self.content = content

    def __reduce__(self) -> tuple:
        return TokenizerDefinition, (self.content,)

    @classmethod
    def load(cls, path: str | Path | None = None) -> "TokenizerDefinition":
        """Load a tokenizer file, defaulting to `DEFAULT_FILE_NAME` in `$TOKENIZER_DIR`."""
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE_NAME)
        return cls(Path(path).read_text(encoding="utf-8"))

    def parsed(self) -> dict:
        return json.loads(self.content)

    @cached_property
    def _steps(self) -> dict:
        """The tokenizer config with an empty vocabulary and no merges."""
        return self.parsed() | {"model": {"type": "BPE", "vocab": {}, "merges": []}}

    @cached_property
    def special_ids(self) -> dict[bytes, int]:
        return {
            token["content"].encode(): token["id"]
            for token in self._steps["added_tokens"]
        }

    @property
    def can_split(self) -> bool:
        """Whether `split` supports this tokenizer's preprocessing steps."""
        return (
            (self._steps["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (self._steps["pre_tokenizer"] or {}).get("pretokenizers")
            == _PRE_TOKENIZERS
            and all(
                re.fullmatch(r"<\S*[a-z]\S*", token["content"])
                and not any(token[option] for option in _ADDED_TOKEN_OPTIONS)
                for token in self._steps["added_tokens"]
            )
        )

    def split(self, texts: pa.Array) -> PreTokenizedTexts:
        """Pre-tokenize texts into the model's input words. Each special token is a separate word.

        Most characters are context-independent. Whitespace-delimited spans with a context-dependent
        character, such as a combining mark or an apostrophe, fall back to the library.
        """
        text_offsets, data = byte_parts(texts)
        classes = self._classes.of_bytes(data)
        contextual = np.flatnonzero(classes == _CONTEXTUAL)
        if len(contextual):
            spans = Words.split(text_offsets, data, classes != _SPACE)
            fallback_spans = np.unique(np.searchsorted(spans.ends, contextual, "right"))
            classes[
                ranges(spans.starts[fallback_spans], spans.sizes[fallback_spans])
            ] = _CONTEXTUAL

        pieces = Words.split(text_offsets, data, classes, single=_DIGIT)
        encoded = pieces.as_binary().dictionary_encode()
        distinct = encoded.dictionary.view(pa.string())
        sequence = encoded.indices.to_numpy()
        words = list_array(
            np.arange(len(distinct) + 1), pc.utf8_lower(distinct).view(pa.binary())
        )
        if len(contextual):
            fallback_indices = np.unique(
                sequence[classes[pieces.starts] == _CONTEXTUAL]
            )
            fallback_words = [
                self._words_in_context(piece)
                for piece in distinct.take(fallback_indices).to_pylist()
            ]
            take_indices = np.arange(len(distinct))
            take_indices[fallback_indices] = len(distinct) + np.arange(
                len(fallback_indices)
            )
            words = pa.concat_arrays(
                [words, pa.array(fallback_words, words.type)]
            ).take(take_indices)
        return PreTokenizedTexts(words, sequence, pieces.offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to space-separated tokens, skipping unknown and null ids."""
        offsets, ids = list_parts(id_lists)
        unsigned_ids = ids.fill_null(-1).to_numpy().view(np.uint32)
        tokens = self._spellings.take(
            np.minimum(unsigned_ids, len(self._spellings) - 1)
        )
        if tokens.null_count:
            offsets = offsets_from_sizes(tokens.is_valid().to_numpy(False))[offsets]
        return pc.binary_join(list_array(offsets, tokens.drop_null()), " ")

    @cached_property
    def _spellings(self) -> pa.StringArray:
        """The id-to-token lookup table, with a trailing null for out-of-range ids."""
        tokens = {
            token_id: token
            for token, token_id in self.parsed()["model"]["vocab"].items()
        }
        tokens |= {
            token_id: token.decode() for token, token_id in self.special_ids.items()
        }
        return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.string())

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(json.dumps(self._steps | {"added_tokens": []}))

    @cached_property
    def _special_tokens(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = "|".join(re.escape(token.decode()) for token in longest_first)
        return re.compile(f"({pattern or '(?!)'})")

    def _words_in_context(self, text: str) -> list[bytes]:
        words = []
        for i, part in enumerate(self._special_tokens.split(text)):
            if i % 2:
                words.append(part.encode())
                continue
            normalised = self._library.normalizer.normalize_str(part)
            for pre_token, _ in self._library.pre_tokenizer.pre_tokenize_str(
                normalised
            ):
                words.append(pre_token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"))
        return words

    @cached_property
    def _classes(self) -> CharacterClassifier:
        return CharacterClassifier(self._class_of)

    def _class_of(self, char: str) -> int:
        """Classify `char` by probing the library, whose Unicode version may differ from Python's."""
        may_combine = unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")
        if may_combine or ord(char) in _HANGUL_JAMO or char in "'<":
            return _CONTEXTUAL
        if char in "0123456789":
            return _DIGIT
        lower = pc.utf8_lower(char).as_py().encode()
        class_by_split = {
            (b"a", b"!"): _SPACE,
            (b"a" + 2 * lower, b"!"): _LETTER,
            (b"a", 2 * lower + b"!"): _SIGN,
        }
        return class_by_split.get(
            tuple(self._words_in_context(f"a{2 * char}!")), _CONTEXTUAL
        )
