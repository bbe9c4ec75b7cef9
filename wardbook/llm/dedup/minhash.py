"""Word shingling, MinHash signatures, and exact Jaccard comparison within a batch of texts."""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wardbook.llm.support.arrays import (
    binary_array,
    differs_from_previous,
    list_array,
    splitmix64,
    offsets_from_sizes,
    parent_indices,
    ranges,
    struct_array,
)
from wardbook.llm.support.words import split_words

TREES = 16
LABEL_DIGITS = 8
SIGNATURE_TYPE = "n_shingles long, set_key binary, labels array<long>, sketch binary"

_NUM_HASHES = TREES * LABEL_DIGITS
_HASH_MULTIPLIERS = splitmix64(np.arange(1, _NUM_HASHES + 1)).astype(
    np.uint32
) | np.uint32(1)
_WORD_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_WHITE_SPACE = b" \t\n\v\f\r"
_LOW_BIT_OF_NIBBLES = np.uint64(0x1111111111111111)
# Margin, in standard deviations, against rejecting a pair exactly at the similarity threshold.
_SKETCH_MARGIN = 4.5
_CELLS_PER_PRODUCT = 2**22
_PARITY_BITS = 1024


@dataclass(frozen=True)
class Similarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least `min_percent` percent.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words`
    consecutive words, or the whole text if it has fewer, and is identified by a 64-bit hash.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the percentage is 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and the sorted, distinct shingle hashes of each text."""
        words = split_words(texts, _WHITE_SPACE)
        # Zero-pad each text so that a short text's only shingle does not run into the next text.
        padding = self.shingle_words - 1
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        rolling_hashes = np.zeros(max(len(hashes) - padding, 0), np.uint64)
        for i in range(self.shingle_words):
            rolling_hashes = (
                rolling_hashes * _WORD_HASH_MULTIPLIER
                + hashes[i : i + len(rolling_hashes)]
            )
        counts = np.maximum(words.counts - padding, words.counts > 0)
        text_starts = words.offsets[:-1] + padding * np.arange(len(texts))
        offsets = offsets_from_sizes(counts)
        shingles = splitmix64(rolling_hashes[ranges(text_starts, counts)])

        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = differs_from_previous(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return offsets_from_sizes(is_first)[offsets], shingles[is_first]

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        offsets, shingles = self.shingle_sets(texts)
        return list_array(offsets, shingles.view(np.int64))

    def parities(self, texts: pa.Array) -> pa.BinaryArray:
        """Return a parity bitmap per text, in which each shingle toggles one bit.

        The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
        """
        offsets, shingles = self.shingle_sets(texts)
        bits = np.zeros((len(texts), _PARITY_BITS), np.uint8)
        np.bitwise_xor.at(bits, (parent_indices(offsets), shingles % _PARITY_BITS), 1)
        return binary_array(
            np.arange(len(texts) + 1) * (_PARITY_BITS // 8), np.packbits(bits)
        )

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit set digest, per-tree labels and sketch.

        A label packs one byte from each of eight MinHash values; the sketch, four bits from all.
        """
        offsets, shingles = self.shingle_sets(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        shingles32 = shingles.astype(np.uint32)
        min_hashes = np.zeros((len(texts), _NUM_HASHES), np.uint32)
        for i, multiplier in enumerate(_HASH_MULTIPLIERS):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                shingles32 * multiplier, offsets[non_empty]
            )
        hashes = splitmix64(min_hashes).ravel()
        labels = hashes.astype(np.uint8).view(">i8").astype(np.int64)
        nibbles = (hashes >> np.uint64(60)).astype(np.uint8)
        set_keys = [
            hashlib.sha256(shingles[a:b]).digest()[:16]
            for a, b in pairwise(offsets.tolist())
        ]
        row_offsets = np.arange(len(texts) + 1)
        return struct_array(
            n_shingles=np.diff(offsets),
            set_key=pa.array(set_keys, pa.binary()),
            labels=list_array(row_offsets * TREES, labels),
            sketch=binary_array(
                row_offsets * (_NUM_HASHES // 2), nibbles[::2] << 4 | nibbles[1::2]
            ),
        )

    def may_be_alike(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs that may match, given two 64-bit sketch matrices."""
        diff_bits = left ^ right
        diff_bits |= diff_bits >> np.uint64(2)
        diff_bits |= diff_bits >> np.uint64(1)
        p_diff = (1 - self.min_percent / 100) * 15 / 16
        max_diffs = _NUM_HASHES * p_diff + _SKETCH_MARGIN * math.sqrt(
            _NUM_HASHES * p_diff * (1 - p_diff)
        )
        return (
            np.bitwise_count(diff_bits & _LOW_BIT_OF_NIBBLES).sum(axis=1) <= max_diffs
        )

    def alike(self, texts: pa.Array, probes: np.ndarray) -> np.ndarray:
        """Return a matrix whose entry (i, j) is true if text `probes[i]` matches text j.

        Compares the full shingle sets, all of which must be non-empty.
        """
        offsets, shingles = self.shingle_sets(texts)
        order = np.argsort(shingles)
        is_first = differs_from_previous(shingles[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = parent_indices(offsets)[order[is_shared]]
        columns = np.cumsum(is_first[is_shared]) - 1

        overlap = np.zeros((len(probes), len(texts)), np.int64)
        chunk_size = max(_CELLS_PER_PRODUCT // len(texts), 1)
        n_columns = columns.max(initial=-1) + 1
        for start in range(0, n_columns, chunk_size):
            entries = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            incidence = np.zeros(
                (len(texts), min(chunk_size, n_columns - start)), np.float32
            )
            incidence[rows[entries], columns[entries] - start] = 1
            overlap += (incidence[probes] @ incidence.T).astype(np.int64)
        sizes = np.diff(offsets)
        return 100 * overlap >= self.min_percent * (
            sizes[probes, None] + sizes - overlap
        )
