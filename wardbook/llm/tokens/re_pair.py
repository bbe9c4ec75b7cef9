"""Re-Pair compression (Larsson and Moffat, 1999): replace frequent symbol pairs with new symbols.

Each round counts all adjacent pairs and replaces a batch of the most frequent. Where two overlap,
the more frequent takes precedence, as it would if they were replaced sequentially.
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardbook.llm.support.arrays import offsets_from_sizes, value_counts

# Storing a rule costs as much as four symbols, and each use of it saves one.
_MIN_PAIR_FREQUENCY = 5
_PAIRS_PER_ROUND = 8192
_MIN_SAVING_PER_ROUND = 0.02
_SYMBOLS_PER_SEEK_POINT = 256
_SLOT_BITS = 17
_HASH_FACTOR = 0x9E3779B97F4A7C15

# Bytes per symbol, then the counts of seek points, terminals, rules and symbols.
_HEADER = struct.Struct("<5Q")


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of symbols that expands to a list of token ids.

    Symbol s is either the terminal `alphabet[s]` or the pair `rules[s - len(alphabet)]`, and
    expands to `lengths[s]` ids. `marks` holds the seek points: the uncompressed offset of every
    256th symbol of the sequence, followed by the total number of ids.
    """

    marks: np.ndarray
    alphabet: np.ndarray
    lengths: np.ndarray
    rules: np.ndarray
    sequence: np.ndarray

    def __len__(self) -> int:
        return int(self.marks[-1])

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in [`start`, `stop`), reading only between the enclosing seek points."""
        first = np.searchsorted(self.marks, start, "right") - 1
        last = np.searchsorted(self.marks, stop)
        symbols = self.sequence[
            first * _SYMBOLS_PER_SEEK_POINT : last * _SYMBOLS_PER_SEEK_POINT
        ]
        offsets = offsets_from_sizes(self.lengths.take(symbols))
        terminals = np.empty(offsets[-1], symbols.dtype)
        positions = offsets[:-1]
        while len(symbols):
            terminals[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= len(self.alphabet))
            left, right = self.rules.take(
                symbols[nonterminal_idx] - len(self.alphabet), axis=0
            ).T
            positions = positions[nonterminal_idx]
            positions = np.concatenate([positions, positions + self.lengths.take(left)])
            symbols = np.concatenate([left, right])
        return self.alphabet.take(
            terminals[start - self.marks[first] : stop - self.marks[first]]
        )

    def to_bytes(self) -> bytes:
        """Serialise as a header followed by the five arrays, all little-endian."""
        counts = (
            len(self.marks),
            len(self.alphabet),
            len(self.rules),
            len(self.sequence),
        )
        arrays = (self.marks, self.alphabet, self.lengths, self.rules, self.sequence)
        buffers = (
            array.astype(array.dtype.newbyteorder("<")).tobytes() for array in arrays
        )
        return b"".join([_HEADER.pack(self.sequence.itemsize, *counts), *buffers])

    @classmethod
    def from_bytes(cls, content: bytes | memoryview) -> "Grammar":
        width, n_marks, n_terminals, n_rules, n_symbols = _HEADER.unpack_from(content)
        layout = [
            ("marks", "<i8", (n_marks,)),
            ("alphabet", "<i4", (n_terminals,)),
            ("lengths", "<u4", (n_terminals + n_rules,)),
            ("rules", f"<u{width}", (n_rules, 2)),
            ("sequence", f"<u{width}", (n_symbols,)),
        ]
        return cls(*np.frombuffer(content, layout, 1, _HEADER.size)[0])


def compress(ids: np.ndarray) -> Grammar:
    """Compress non-negative ids into a grammar until a round saves little or symbols run out."""
    is_used = np.zeros(ids.max(initial=0) + 1, bool)
    is_used[ids] = True
    alphabet = np.flatnonzero(is_used).astype(np.int32)
    symbol_type = np.dtype("<u2" if len(alphabet) <= 2**15 else "<u4")
    sequence = (np.cumsum(is_used) - 1).astype(symbol_type)[ids]

    rules = np.zeros((0, 2), symbol_type)
    lengths = np.ones(len(alphabet), np.uint32)
    while len(sequence) > _MIN_PAIR_FREQUENCY:
        prev_length = len(sequence)
        sequence, new_rules = _replace_frequent_pairs(sequence, rules, len(alphabet))
        rules = np.vstack([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
        )
        if len(sequence) > (1 - _MIN_SAVING_PER_ROUND) * prev_length:
            break
    offsets = offsets_from_sizes(lengths.take(sequence))
    seek_points = np.append(offsets[:-1:_SYMBOLS_PER_SEEK_POINT], offsets[-1])
    return Grammar(seek_points, alphabet, lengths, rules, sequence)


def _replace_frequent_pairs(
    sequence: np.ndarray, rules: np.ndarray, n_terminals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement round and return the shortened sequence and the new rules."""
    pair_type = np.dtype(f"<u{2 * sequence.itemsize}")
    width = sequence.itemsize
    pairs = np.ndarray(len(sequence) - 1, pair_type, sequence, strides=(width,)).copy()
    values, counts = value_counts(pairs)
    frequent = np.flatnonzero(counts >= _MIN_PAIR_FREQUENCY)
    max_pairs = min(_PAIRS_PER_ROUND, 256**width - n_terminals - len(rules))
    top_pairs = values[
        frequent[np.argsort(-counts[frequent], kind="stable")[:max_pairs]]
    ]
    positions, ranks = _disjoint_occurrences(pairs, top_pairs)

    # Reuse the existing rule for a pair left unreplaced by an overlap in an earlier round.
    existing_pairs = pa.array(rules.view(pair_type).ravel())
    rule_ids = pc.index_in(top_pairs, existing_pairs).fill_null(-1).to_numpy().copy()
    is_new = (rule_ids < 0) & (np.bincount(ranks, minlength=len(top_pairs)) > 0)
    rule_ids[is_new] = len(rules) + np.arange(is_new.sum())

    sequence[positions] = (n_terminals + rule_ids).astype(sequence.dtype).take(ranks)
    keep = np.ones(len(sequence), bool)
    keep[1:][positions] = False
    return sequence.compress(keep), top_pairs[is_new].view(sequence.dtype).reshape(
        -1, 2
    )


def _disjoint_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of `top_pairs` matches that outrank both overlapping pairs."""
    # On a hash collision, the less frequent pair is deferred to the next round.
    table = np.full(2**_SLOT_BITS, len(top_pairs), np.uint16)
    np.minimum.at(
        table, _hash_slots(top_pairs), np.arange(len(top_pairs), dtype=np.uint16)
    )
    ranks = table.take(_hash_slots(pairs))
    is_top_pair = np.append(top_pairs, pairs[:1]).take(ranks) == pairs
    is_top_pair &= ranks < len(top_pairs)

    # All pairs in a run of one symbol have the same rank; break ties in favour of even positions.
    order = np.full(len(pairs) + 2, 2**16 - 1, np.uint16)
    order[1:-1] = ranks * np.uint16(2) | ~is_top_pair * np.uint16(2**16 - 1)
    order[2::2] |= 1
    positions = np.flatnonzero((order[1:-1] < order[:-2]) & (order[1:-1] < order[2:]))
    return positions, ranks[positions]


def _hash_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(_HASH_FACTOR >> (64 - bits)) >> (bits - _SLOT_BITS)
