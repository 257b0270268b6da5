"""Hamming-distance matching of 64-bit fingerprints, using an inverted index of positional bytes.

Fingerprints within ``d`` bits of each other agree in at least ``8 - d`` of their eight bytes. The
index has one posting list per (position, byte). Pairs that share at least that many posting lists
become candidates, which are then verified by their exact Hamming distance.

A single index would have only 2,048 posting lists, each growing with the corpus, so it is
partitioned into buckets by *anchor* bytes: one half of a close pair differs in at most ``d // 2``
bytes, so the pair shares the bucket keyed by that half's other bytes. A bucket that is oversized
because of near-duplicates is split again on the bits that vary within it: when those are divided
into ``d + 1`` parts, any close pair agrees on at least one part. No step causes false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.expressions import named
from holdfast.llm.arrays import concat_ranges
from holdfast.llm.tasks import Batches, TaskOutput, map_partitions, slice_by_weight
from holdfast.operators.rows import union_by_name
from holdfast.operators.skew import join_skewed
from holdfast.sources.scratch import broadcast_if_small, materialize

MAX_BUCKET_SIZE = 256

_FINGERPRINT_BYTES = 8
_BYTE_INDEX_HALVES = (range(4), range(4, 8))
_BUCKET_KEY_COLUMNS = ("anchor", "mask", "bits")
_PAIRS_PER_BATCH = 1 << 19


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges from a ``node`` to a smaller ``parent`` that connect all close fingerprints.

    ``fingerprints`` must be unique on ``fingerprint``. The edges have the same connected components
    as all pairs within ``max_distance`` bits, but each task emits only a spanning forest of its
    pairs.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            f"the distance must be between 0 and 6 bits, not {max_distance}"
        )
    if max_bucket_size < 2**max_distance:
        raise ValueError(
            f"cells of {max_bucket_size} fingerprints vary in too few bits to be split"
        )

    def generate_edges(batches: Batches) -> Iterator[TaskOutput]:
        for batch in batches:
            anchors = batch["anchor"].to_numpy()
            members = batch["members"]
            sizes = members.value_lengths().to_numpy().astype(np.int64)
            for chunk in slice_by_weight(sizes**2 // 2, _PAIRS_PER_BATCH):
                chunk_fingerprints = members[chunk].flatten().to_numpy()
                pairs = find_close_pairs(
                    chunk_fingerprints, sizes[chunk], anchors[chunk], max_distance
                )
                yield dict(zip(("node", "parent"), _spanning_forest(*pairs)))

    buckets = union_by_name(
        _build_bounded_buckets(fingerprints, max_distance, max_bucket_size)
    )
    return map_partitions(buckets, generate_edges, "node bigint, parent bigint")


def find_close_pairs(
    fingerprints: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in each bucket that are within ``max_distance`` bits of each other.

    ``fingerprints`` holds the concatenated buckets. ``sizes`` and ``anchors`` give each bucket's
    size and anchor mask.
    """
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    byte_values = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    is_anchor_byte = (
        anchors.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[bucket_ids] > 0
    )
    encoded_pairs = []
    for position in range(_FINGERPRINT_BYTES):
        rows = np.flatnonzero(~is_anchor_byte[:, position])
        posting_keys = bucket_ids[rows] * 256 + byte_values[rows, position]
        order = np.argsort(posting_keys, kind="stable")
        rows = rows[order]
        posting_keys = posting_keys[order]
        match_starts = np.arange(1, len(order) + 1)
        match_counts = (
            np.searchsorted(posting_keys, posting_keys, "right") - match_starts
        )
        right_rows = rows[concat_ranges(match_starts, match_counts)]
        encoded_pairs.append(
            np.repeat(rows, match_counts) * len(fingerprints) + right_rows
        )
    pairs, shared_byte_counts = np.unique(
        np.concatenate(encoded_pairs), return_counts=True
    )
    left_rows, right_rows = np.divmod(pairs, len(fingerprints))
    is_candidate = (
        shared_byte_counts + is_anchor_byte.sum(axis=1)[left_rows]
        >= _FINGERPRINT_BYTES - max_distance
    )
    left = fingerprints[left_rows[is_candidate]]
    right = fingerprints[right_rows[is_candidate]]
    is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return left[is_close], right[is_close]


def _build_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of buckets, each with an ``anchor`` and 2 to ``max_size`` ``members``."""
    masks = ", ".join(f"{mask}L" for mask in _build_anchor_masks(max_distance))
    entries = fingerprints.selectExpr(
        "fingerprint", f"explode(array({masks})) AS anchor"
    )
    entries = entries.selectExpr("*", "anchor AS mask")
    bucket_aggs = {
        "size": "count(*)",
        "varying": "bit_or(fingerprint) ^ bit_and(fingerprint)",
    }
    while True:
        entries = entries.selectExpr("*", "fingerprint & mask AS bits")
        oversized_buckets = broadcast_if_small(
            entries.groupBy(*_BUCKET_KEY_COLUMNS)
            .agg(*named(bucket_aggs))
            .filter(f"size > {max_size:d}")
            .selectExpr(
                *_BUCKET_KEY_COLUMNS,
                f"{_split_bits_round_robin('varying', max_distance + 1)} AS parts",
            )
        )
        if oversized_buckets.isEmpty():
            yield _group_into_buckets(entries)
            return
        yield _group_into_buckets(
            join_skewed(entries, oversized_buckets, _BUCKET_KEY_COLUMNS, "left_anti")
        )
        entries = materialize(
            join_skewed(entries, oversized_buckets, _BUCKET_KEY_COLUMNS, "inner")
            .selectExpr("fingerprint", "anchor", "mask", "explode(parts) AS part")
            .selectExpr("fingerprint", "anchor", "mask | part AS mask")
            .distinct()
        )


def _group_into_buckets(entries: DataFrame) -> DataFrame:
    buckets = entries.groupBy(*_BUCKET_KEY_COLUMNS).agg(
        expr("collect_list(fingerprint) AS members")
    )
    return buckets.filter("size(members) > 1").select("anchor", "members")


def _build_anchor_masks(max_distance: int) -> list[int]:
    return [
        int.from_bytes(
            bytes(
                255 * (position in anchor_positions)
                for position in range(_FINGERPRINT_BYTES)
            ),
            signed=True,
        )
        for half in _BYTE_INDEX_HALVES
        for anchor_positions in combinations(half, len(half) - max_distance // 2)
    ]


def _split_bits_round_robin(bits: str, num_parts: int) -> str:
    """Return SQL that distributes the set bits round-robin over an array of ``num_parts`` masks."""
    set_positions = f"filter(sequence(0, 63), place -> getbit({bits}, place) = 1)"
    part_positions = (
        f"filter({set_positions}, (place, turn) -> turn % {num_parts} = part)"
    )
    mask = f"aggregate({part_positions}, 0L, (so_far, place) -> so_far | shiftleft(1L, place))"
    return f"transform(sequence(0, {num_parts - 1}), part -> {mask})"


def _spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce pairs to one edge from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]
