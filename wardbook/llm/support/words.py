"""Vectorised word splitting on the UTF-8 bytes of a batch of texts."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardbook.llm.support.arrays import (
    binary_array,
    byte_parts,
    splitmix64,
    offsets_from_sizes,
    ranges,
)

_MAX_CODE_POINT = 0x10FFFF
_UNCLASSIFIED = 255
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-byte lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read one `dtype` integer at every byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


class CharacterClassifier:
    """Maps characters to classes 0 to 254 with `classify`, caching the result per character."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._ascii = bytes(classify(chr(code)) for code in range(128)).ljust(
            256, b"\0"
        )
        self._known = np.full(_MAX_CODE_POINT + 1, _UNCLASSIFIED, np.uint8)

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character each byte belongs to. The data must be valid UTF-8."""
        classes = translate_bytes(data, self._ascii)
        non_ascii = np.flatnonzero(data >= 0x80)
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code in set(codes[self._known[codes] == _UNCLASSIFIED].tolist()):
            self._known[code] = self._classify(chr(code))
        classes[non_ascii] = np.repeat(
            self._known[codes], 2 + (codes > 0x7FF) + (codes > 0xFFFF)
        )
        return classes


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word k is `data[starts[k]:ends[k]]`, and text i contains words `offsets[i]:offsets[i + 1]`.
    """

    data: np.ndarray
    classes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls,
        text_offsets: np.ndarray,
        data: np.ndarray,
        classes: np.ndarray,
        single: int | None = None,
    ) -> "Words":
        """Split the texts delimited by `text_offsets` into byte runs of the same non-zero class.

        Each byte of class `single` becomes a separate word.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        if single is not None:
            is_boundary[:-1] |= classes == single
        is_boundary[text_offsets] = True
        is_word_byte = classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        return cls(data, classes, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts

    def as_binary(self) -> pa.BinaryArray:
        return binary_array(
            offsets_from_sizes(self.sizes), self.data.compress(self.classes != 0)
        )

    def positions_in(self, vocabulary: pa.BinaryArray) -> np.ndarray:
        """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
        return pc.index_in(self.as_binary(), vocabulary).fill_null(-1).to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, in eight-byte chunks."""
        windows = byte_windows(self.data, "<u8")
        sizes = self.sizes
        hashes = splitmix64(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )

        long_words = np.flatnonzero(sizes > 8)
        num_extra_chunks = (sizes[long_words] - 1) // 8
        chunk_indices = ranges(1, num_extra_chunks)
        word_indices = np.repeat(long_words, num_extra_chunks)
        chunks = windows[self.starts[word_indices] + 8 * chunk_indices]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(sizes[word_indices] - 8 * chunk_indices, 8)
        ]
        hashes[long_words] += np.add.reduceat(
            splitmix64(chunks + splitmix64(chunk_indices)),
            offsets_from_sizes(num_extra_chunks)[:-1],
        )
        return splitmix64(hashes + sizes.astype(np.uint64))


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split the texts on the given ASCII separators."""
    text_offsets, data = byte_parts(pc.ascii_lower(texts))
    is_word_byte = bytes(byte not in separators for byte in range(256))
    return Words.split(text_offsets, data, translate_bytes(data, is_word_byte))


_ALPHANUMERIC = CharacterClassifier(lambda char: unicodedata.category(char)[0] in "LMN")


def alphanumeric_words(texts: pa.Array) -> Words:
    """Lowercase the texts and extract runs of letters and digits in any script."""
    text_offsets, data = byte_parts(pc.utf8_lower(texts))
    return Words.split(text_offsets, data, _ALPHANUMERIC.of_bytes(data))
