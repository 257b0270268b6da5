"""A vectorized HAT-trie for counting fixed-width rows of word ids in batches.

As in Askitis and Sinha, "HAT-trie: A Cache-conscious Trie-based Data Structure for Strings" (2007),
keys are stored under a shallow trie, in hash containers small enough to fit in the CPU cache. A
full container bursts: one that covers a range of ids is split into narrower ranges, and one that
covers a single id becomes a node that branches on the next id. Sorting each container therefore
sorts the whole trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

CONTAINER_CAPACITY = 1 << 13

_ID_UPPER_BOUND = 1 << 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Rows of unsigned 32-bit ids, and a count for each.
KeyCounts = tuple[np.ndarray, np.ndarray]


class HatTrie:
    """Counter for keys of ``width`` ids. ``container_capacity`` must be a power of two."""

    def __init__(
        self, width: int, container_capacity: int = CONTAINER_CAPACITY
    ) -> None:
        self._root = _Node(
            0, 0, [_Container(0, _ID_UPPER_BOUND, 0, width, container_capacity)]
        )

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        """Increment each key's count by ``counts`` (default 1). Totals must stay below 2^32."""
        self._root.add(
            keys, np.ones(len(keys), np.uint32) if counts is None else counts
        )

    def subtrees(self) -> Iterator[KeyCounts]:
        """Yield each container's keys and counts, in ascending key order across containers."""
        return self._root.subtrees()


class _Node:
    """Range-partitions keys by their id at ``depth``. Each child's range starts at its ``low``."""

    def __init__(
        self, low: int, depth: int, children: list[_Node | _Container]
    ) -> None:
        self.low = low
        self.depth = depth
        self.children = children

    def add(self, keys: np.ndarray, counts: np.ndarray) -> list[_Node]:
        ids = keys[:, self.depth]
        order = np.argsort(ids)
        split_points = np.searchsorted(
            ids[order], [child.low for child in self.children[1:]]
        )
        self.children = [
            new_child
            for child, rows in zip(self.children, np.split(order, split_points))
            for new_child in child.add(keys.take(rows, axis=0), counts[rows])
        ]
        return [self]

    def subtrees(self) -> Iterator[KeyCounts]:
        for child in self.children:
            yield from child.subtrees()


class _Container:
    """A linear-probing hash table for the keys whose id at ``depth`` is in ``[low, high)``."""

    def __init__(self, low: int, high: int, depth: int, width: int, limit: int) -> None:
        self.low = low
        self._high = high
        self._depth = depth
        self._limit = limit
        self._keys = np.zeros((2 * limit, width), np.uint32)
        self._counts = np.zeros(2 * limit, np.uint32)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> list[_Node | _Container]:
        """Count the keys and return this container, or its replacements if it bursts."""
        batch_size = self._limit // 2
        for start in range(0, len(keys), batch_size):
            if np.count_nonzero(self._counts) >= self._limit:
                return self._burst(keys[start:], counts[start:])
            self._insert(
                keys[start : start + batch_size], counts[start : start + batch_size]
            )
        return [self]

    def subtrees(self) -> Iterator[KeyCounts]:
        keys, counts = self._held()
        order = np.lexsort(keys.T[self._depth :][::-1])
        yield keys.take(order, axis=0), counts[order]

    def _held(self) -> KeyCounts:
        occupied_slots = np.flatnonzero(self._counts)
        return self._keys.take(occupied_slots, axis=0), self._counts[occupied_slots]

    def _insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        hashes = np.zeros(len(keys), np.uint64)
        for ids in keys.T[self._depth :]:
            hashes = (hashes + ids) * _HASH_MULTIPLIER
        slots = (hashes >> np.uint64(64 - self._limit.bit_length())).astype(np.intp)
        table = _rows_as_bytes(self._keys)
        keys = _rows_as_bytes(keys)
        while len(keys):
            # When keys collide on a free slot, one write wins and the other keys keep probing.
            is_free = self._counts[slots] == 0
            table[slots[is_free]] = keys[is_free]
            found = table[slots] == keys
            np.add.at(self._counts, slots[found], counts[found])
            keys = keys[~found]
            counts = counts[~found]
            slots = (slots[~found] + 1) % len(table)

    def _burst(self, keys: np.ndarray, counts: np.ndarray) -> list[_Node | _Container]:
        keys, counts = map(np.concatenate, zip(self._held(), (keys, counts)))
        is_pure = self._high == self.low + 1
        depth = self._depth + is_pure
        bounds = [0, _ID_UPPER_BOUND] if is_pure else [self.low, self._high]
        ids = np.sort(keys[:, depth]).astype(np.int64)
        step = self._limit // 2
        split_ids = ids[step::step]
        # An id frequent enough to fill half a container gets a dedicated container.
        hot_ids = split_ids[split_ids == ids[:-step:step]]
        boundaries = np.unique(
            np.concatenate([bounds, split_ids, hot_ids + 1])
        ).tolist()
        container_args = (depth, keys.shape[1], self._limit)
        node = _Node(
            self.low,
            depth,
            [_Container(*bounds, *container_args) for bounds in pairwise(boundaries)],
        )
        node.add(keys, counts)
        return [node] if is_pure else node.children


def _rows_as_bytes(keys: np.ndarray) -> np.ndarray:
    """View each row as one byte string, which NumPy copies and compares much faster than a row."""
    return np.ascontiguousarray(keys).view(f"S{keys.itemsize * keys.shape[1]}")[:, 0]
