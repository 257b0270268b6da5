"""An array-backed frequent-pattern tree (FP-tree; Han et al., 2000), built level by level."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ROOT = -1


class PatternTree(NamedTuple):
    """Parallel arrays of each node's ``parent``, ``item`` and ``weight`` (support count)."""

    parent: np.ndarray
    item: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, offsets: np.ndarray, multiplicities: np.ndarray
    ) -> PatternTree:
        """Build a tree from flattened rows of item ids. Rows with a common prefix share a path."""
        levels = [np.empty((3, 0), np.int64)]
        num_nodes = 0
        positions = offsets[:-1]
        ends = offsets[1:]
        nodes = np.full(len(multiplicities), _ROOT)
        while (is_active := positions < ends).any():
            positions = positions[is_active]
            ends = ends[is_active]
            nodes = nodes[is_active]
            multiplicities = multiplicities[is_active]
            edges, edge_indices = np.unique(
                nodes << 32 | items[positions], return_inverse=True
            )
            weights = np.zeros(len(edges), np.int64)
            np.add.at(weights, edge_indices, multiplicities)
            levels.append(np.stack([edges >> 32, edges & 0xFFFFFFFF, weights]))
            positions = positions + 1
            nodes = num_nodes + edge_indices
            num_nodes = num_nodes + len(edges)
        return cls(*np.concatenate(levels, axis=1))

    def with_ancestors(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of node item, ancestor item and node weight for all node-ancestor pairs.

        Pairs are batched by distance (parents, then grandparents, and so on), so no array is
        longer than the number of nodes.
        """
        nodes = np.arange(len(self.parent))
        ancestors = self.parent
        while (has_ancestor := ancestors != _ROOT).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield self.item[nodes], self.item[ancestors], self.weight[nodes]
            ancestors = self.parent[ancestors]
