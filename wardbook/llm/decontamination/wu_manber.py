"""Multi-pattern matching (Wu and Manber, 1994) for equal-length patterns over any alphabet.

The last few symbols of the search window form a block. The shift table gives the distance that the
window can advance without skipping a match. When the shift is 0, the block's hash bucket lists the
candidate patterns, which are filtered by prefix hash and then verified by direct comparison.
"""

import numpy as np

from wardbook.llm.support.arrays import differs_from_previous, splitmix64, ranges

# The text is split into lanes so that all their cursors advance in one vectorised operation.
_LANE_SYMBOLS = 128
_MAX_BLOCK = 3
_MAX_TABLE_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """A searchable set of the patterns of `length` symbols that begin at `starts` in `symbols`.

    Patterns are deduplicated. `numbers` maps each entry of `starts` to the pattern id that `search`
    returns for it.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.length, self._symbols = length, symbols
        self._block = min(_MAX_BLOCK, (length + 1) // 2)
        self._bits = min((16 * length * len(starts)).bit_length(), _MAX_TABLE_BITS)

        max_shift = length - self._block + 1
        self._shifts = np.full(2**self._bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[self._buckets(symbols, starts - shift)] = shift

        keys = self._keys_at(symbols, starts)
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        is_new = differs_from_previous(keys)
        is_new[1:] |= ~self._equal(symbols, starts[1:], starts[:-1])
        self._keys = keys[is_new]
        self._starts = starts[is_new]
        self.numbers = np.empty(len(order), np.int32)
        self.numbers[order] = np.cumsum(is_new) - 1

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern id of every match, including overlapping matches."""
        candidate_starts = self._stops(text)
        keys = self._keys_at(text, candidate_starts)
        lower_bounds = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - lower_bounds
        starts = np.repeat(candidate_starts, counts)
        pattern_ids = ranges(lower_bounds, counts)
        is_match = self._equal(text, starts, self._starts[pattern_ids])
        return starts[is_match], pattern_ids[is_match]

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate start offsets, where the shift is 0."""
        n_windows = len(text) - self.length + 1
        cursors = np.arange(0, n_windows, _LANE_SYMBOLS)
        lane_ends = np.minimum(cursors + _LANE_SYMBOLS, n_windows)
        candidate_starts = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._buckets(text, cursors)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidate_starts)

    def _buckets(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the hash bucket of the last block of each window beginning at `starts`."""
        hashes = _hash_windows(symbols, starts + self.length - self._block, self._block)
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)

    def _keys_at(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the bucket and prefix hash into one key, so sorting keeps each bucket contiguous."""
        prefix_hashes = splitmix64(
            _hash_windows(symbols, starts, self.length - self._block)
        ).astype(np.uint32)
        return self._buckets(symbols, starts) << 32 | prefix_hashes

    def _equal(
        self, text: np.ndarray, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(starts), bool)
        for i in range(self.length):
            is_equal &= text[starts + i] == self._symbols[pattern_starts + i]
        return is_equal


def _hash_windows(
    symbols: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(window_size):
        hashes = (hashes + symbols[starts + i].astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes
