"""Map words to token ids with a minimal acyclic transducer (Mihov and Maurel, 2000).

A word is a path with one arc per byte plus an end-of-word arc, and its ids are the arcs' outputs.
Each id is emitted as soon as the prefix determines it. States that map the same suffixes to the
same remaining ids are then merged, so words share both prefixes and suffixes.

The file is an Arrow table of arcs, sorted by state and label. It is memory-mapped, so all Python
workers on an executor share one copy.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from wardbook.llm.support.arrays import (
    byte_parts,
    concat_adjacent_lists,
    offsets_from_sizes,
    ranges,
)

MAX_WORD_BYTES = 64

_END_OF_WORD = 256
_LABELS = 257
_FINAL_STATE = 0
_ARCS = pa.schema(
    {"key": pa.int64(), "target": pa.int32(), "output": pa.list_(pa.int32())}
)

_Ids = tuple[int, ...]
_Arc = tuple[int, int, _Ids]


def compile_transducer(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile (word, ids) entries to file bytes. Words must be unique and fit `MAX_WORD_BYTES`."""
    states: dict[tuple[_Arc, ...], int] = {(): _FINAL_STATE}

    def build_arcs(depth: int, words: Iterable[tuple[bytes, _Ids]]) -> list[_Arc]:
        """Build (label, target, common id prefix) arcs for words sharing a `depth`-byte prefix."""
        arcs = []
        for byte, group in groupby(words, lambda entry: entry[0][depth : depth + 1]):
            if not byte:
                arcs.append((_END_OF_WORD, _FINAL_STATE, next(group)[1]))
                continue
            child_arcs = build_arcs(depth + 1, list(group))
            prefix = commonprefix([ids for _, _, ids in child_arcs])
            state = tuple(
                (label, target, ids[len(prefix) :]) for label, target, ids in child_arcs
            )
            arcs.append((byte[0], states.setdefault(state, len(states)), prefix))
        return arcs

    start_arcs = build_arcs(0, sorted((word, tuple(ids)) for word, ids in entries))
    rows = [
        (state_id * _LABELS + label, target, ids)
        for state_id, arcs in enumerate([*states, start_arcs])
        for label, target, ids in sorted(arcs)
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARCS) as writer:
        writer.write_batch(
            pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_ARCS)))
        )
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled, memory-mapped transducer from words to token ids."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]
        self.states = int(self._keys[-1]) // _LABELS + 1 if len(arcs) else 0

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found, and their ids. Traversal is vectorised across words."""
        offsets, data = byte_parts(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_OF_WORD)
        starts = offsets[:-1] + np.arange(len(words))
        path_lengths = np.diff(offsets) + 1

        arc_taken = np.full(len(labels), -1, np.int32)
        pos = starts if self.states else starts[:0]
        states = np.full(len(pos), self.states - 1, np.int64)
        while len(pos):
            keys = states * _LABELS + labels[pos]
            arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            exists = self._keys[arcs] == keys
            pos, arcs = pos[exists], arcs[exists]
            arc_taken[pos] = arcs
            states = self._targets[arcs].astype(np.int64)
            pos = pos[states != _FINAL_STATE] + 1
            states = states[states != _FINAL_STATE]

        found = arc_taken[starts + path_lengths - 1] >= 0
        outputs = self._outputs.take(
            arc_taken[ranges(starts[found], path_lengths[found])]
        )
        return found, concat_adjacent_lists(
            outputs, offsets_from_sizes(path_lengths[found])
        )
