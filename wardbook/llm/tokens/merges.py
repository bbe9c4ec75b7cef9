"""Exact BPE merging: repeatedly merge a word's lowest-rank pair, taking the leftmost on ties."""

import heapq

import numpy as np
import pyarrow as pa

from wardbook.llm.support.arrays import (
    byte_parts,
    list_array,
    offsets_from_sizes,
    ranges,
)
from wardbook.llm.tokens.definition import BYTE_TO_CHAR

# Bulk merging is quadratic in word length, so longer words are merged with a heap.
_MAX_BULK_BYTES = 128
_NO_TOKEN = 2**31 - 1


class MergeRules:
    """Merge rules of a byte-level BPE model, parsed from a tokenizer file's model definition."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        alphabet = {char + end for char in BYTE_TO_CHAR for end in ("", suffix)}
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported))
            or alphabet - set(vocabulary)
        ):
            raise ValueError(
                "only plain BPE models with a token for every byte are supported"
            )
        self._inner_ids = np.array(
            [vocabulary[byte] for byte in BYTE_TO_CHAR], np.int32
        )
        self._final_ids = np.array(
            [vocabulary[byte + suffix] for byte in BYTE_TO_CHAR], np.int32
        )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._results = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._no_rank = len(pairs)
        keys = sorted(self._rank_of)
        self._keys = np.array([*keys, 2**63 - 1])
        self._ranks = np.array([*map(self._rank_of.get, keys), self._no_rank], np.int32)

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word. Words may have any length but must not be empty."""
        offsets, data = byte_parts(words)
        starts, sizes = offsets[:-1], np.diff(offsets)
        ids = self._inner_ids[data]
        ids[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]

        long_word_indices = np.flatnonzero(sizes > _MAX_BULK_BYTES)
        self._merge_in_bulk(ids, starts, sizes)
        for i in long_word_indices:
            merged = self._merge_with_heap(ids[offsets[i] : offsets[i + 1]].tolist())
            ids[starts[i] : starts[i] + len(merged)], sizes[i] = merged, len(merged)
        return list_array(offsets_from_sizes(sizes), ids[ranges(starts, sizes)])

    def _merge_in_bulk(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge the short words, updating `ids` and `sizes` in place.

        Words with the same token count form a matrix. Each iteration applies one merge per row and
        carries the merged rows into the next narrower matrix.
        """
        max_width = sizes.max(initial=0, where=sizes <= _MAX_BULK_BYTES)
        active_words = np.zeros(0, np.int64)
        tokens = ranks = np.zeros((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(sizes == width)
            new_tokens = ids[starts[new_words, None] + np.arange(width)]
            new_ranks = np.full(new_tokens.shape, self._no_rank, np.int32)
            new_ranks[:, :-1] = self._ranks_of(new_tokens[:, :-1], new_tokens[:, 1:])
            active_words = np.concatenate([active_words, new_words])
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack([ranks, new_ranks])

            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_pos)), merge_pos] == self._no_rank
            ids[starts[active_words[done], None] + np.arange(width)] = tokens[done]
            sizes[active_words[done]] = width
            active_words = active_words[~done]
            tokens, ranks = self._merged_once(
                tokens[~done], ranks[~done], merge_pos[~done]
            )

    def _merged_once(
        self, tokens: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's pair at `pos`. `ranks` holds the merge rank of each adjacent pair."""
        rows = np.arange(len(pos))
        width = tokens.shape[1] - 1
        tokens[rows, pos] = merged = self._results[ranks[rows, pos]]
        keep = np.arange(width + 1) != pos[:, None] + 1
        tokens = tokens[keep].reshape(len(pos), width)
        ranks = ranks[keep].reshape(len(pos), width)
        next_ids = np.where(
            pos + 1 < width, tokens[rows, np.minimum(pos + 1, width - 1)], _NO_TOKEN
        )
        ranks[rows, pos] = self._ranks_of(merged, next_ids)
        rows = rows[pos > 0]
        ranks[rows, pos[rows] - 1] = self._ranks_of(
            tokens[rows, pos[rows] - 1], merged[rows]
        )
        return tokens, ranks

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], self._no_rank
        )

    def _merge_with_heap(self, ids: list[int]) -> list[int]:
        tokens = [_NO_TOKEN, *ids, _NO_TOKEN]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(left: int) -> int | None:
            return self._rank_of.get(tokens[left] << 32 | tokens[next_pos[left]])

        heap = [
            (rank, i)
            for i in range(1, len(ids))
            if (rank := get_pair_rank(i)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._results[rank]), _NO_TOKEN
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (rank := get_pair_rank(left)) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token != _NO_TOKEN]
