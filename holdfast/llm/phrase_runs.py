"""Sorted runs of keys and counts: the shuffle format for phrase counts.

A key is a language followed by words, encoded as ids and padded with the empty word. Ids follow the
byte order of the words, so a run stays sorted when remapped to a larger vocabulary. Each run stores
its own vocabulary, so none is shared between tasks.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.llm.arrays import sizes_to_offsets, from_binary, to_binary
from holdfast.llm.words import build_vocabulary

# Header fields: word count, total word bytes, key count, and ids per key.
_HEADER = struct.Struct("<4I")
_CODEC = "zstd"


class SortedRun(NamedTuple):
    """Keys in ascending order, encoded as indices into ``words``, with their counts.

    ``shared`` is the number of each key's prefixes that also occur in other partitions.
    """

    words: pa.Array
    keys: np.ndarray
    counts: np.ndarray
    shared: np.ndarray

    def part(self, indices: np.ndarray) -> SortedRun:
        """Return the keys at ``indices``, with the vocabulary reduced to the words they use."""
        keys = self.keys.take(indices, axis=0)
        is_used = np.zeros(len(self.words), bool)
        is_used[keys] = True
        used_ids = np.flatnonzero(is_used)
        id_map = np.empty(len(self.words), np.uint32)
        id_map[used_ids] = np.arange(len(used_ids))
        return SortedRun(
            self.words.take(used_ids),
            id_map.take(keys),
            self.counts[indices],
            self.shared[indices],
        )

    def packed(self) -> bytes:
        """Serialize the run to compressed bytes."""
        word_bytes, offsets = from_binary(self.words, np.uint8)
        columns = [np.diff(offsets), *self.keys.T, self.counts, self.shared]
        values = np.concatenate(columns, dtype="<u4", casting="unsafe")
        # Split the values into byte planes to compress better: the high bytes are nearly all zero.
        byte_planes = values.view(np.uint8).reshape(-1, 4).T.tobytes()
        header = _HEADER.pack(len(self.words), len(word_bytes), *self.keys.shape)
        return header + pa.compress(
            byte_planes + word_bytes.tobytes(), _CODEC, asbytes=True
        )

    @classmethod
    def unpacked(cls, data: bytes) -> SortedRun:
        """Deserialize a run from bytes produced by ``packed``."""
        num_words, num_word_bytes, num_keys, key_width = _HEADER.unpack_from(data)
        words_offset = 4 * (num_words + num_keys * (key_width + 2))
        decompressed = pa.decompress(
            data[_HEADER.size :], words_offset + num_word_bytes, _CODEC
        )
        payload = np.frombuffer(decompressed, np.uint8)
        values = np.column_stack(payload[:words_offset].reshape(4, -1)).view("<u4")[
            :, 0
        ]
        columns = values[num_words:].reshape(key_width + 2, num_keys)
        words = to_binary(
            payload[words_offset:].copy(), sizes_to_offsets(values[:num_words])
        )
        return cls(words, columns[:key_width].T, *columns[key_width:])


def merge_runs(
    runs: Sequence[SortedRun], min_count: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Merge a partition's runs and yield the decoded prefixes of each length with their totals.

    A prefix below ``min_count`` is pruned with its whole subtree, unless it also occurs in other
    partitions. Runs are merged one key position at a time, so most keys are pruned by the third.
    """
    vocabulary, id_maps = build_vocabulary([run.words for run in runs])
    keys = np.concatenate([id_map.take(run.keys) for id_map, run in zip(id_maps, runs)])
    counts = np.concatenate([run.counts for run in runs], dtype=np.int64)
    shared_depths = np.concatenate([run.shared for run in runs])
    active_rows = np.arange(len(keys))
    parent_ids = np.zeros(len(keys), np.int64)
    for depth in range(keys.shape[1]):
        sort_keys = parent_ids << 32 | keys[active_rows, depth]
        # The stable sort detects already sorted runs and merges them.
        order = np.argsort(sort_keys, kind="stable")
        active_rows = active_rows[order]
        is_first = np.diff(sort_keys[order], prepend=-1) != 0
        first_rows = active_rows[is_first]
        totals = np.add.reduceat(counts[active_rows], np.flatnonzero(is_first))
        keep_mask = (totals >= min_count) | (shared_depths[first_rows] > depth)
        if depth:
            keep_mask &= keys[first_rows, depth] != 0
        if not keep_mask.any():
            return
        prefixes = keys[first_rows[keep_mask], : depth + 1]
        offsets = np.arange(0, prefixes.size + 1, depth + 1, dtype=np.int32)
        yield pa.ListArray.from_arrays(
            offsets, vocabulary.take(prefixes.ravel())
        ), totals[keep_mask]
        node_ids = np.cumsum(is_first) - 1
        active_rows = active_rows[keep_mask[node_ids]]
        parent_ids = node_ids[keep_mask[node_ids]]
