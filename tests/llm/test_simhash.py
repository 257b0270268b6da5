"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import itertools
import random

import pytest
import xxhash

from holdfast.llm import simhash
from holdfast.llm.hamming import build_hamming_edges
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    make_edge_case_documents,
    collect_sorted_tuples,
    generate_text,
)
from tests.support import LARGE_DATA_CONF, settings


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(*shingles):
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    )


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parent[larger] = smaller
    return {node: find_root(node) for node in nodes}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        (" \n", []),
        ("One", ["one"]),
        ("ÉTÉ\x0b x", ["ÉtÉ  x"]),
        ("a B\tc\r\nd", ["a b c", "b c d"]),
        ("a a a a b\x1cc", ["a a a", "a a a", "a a b\x1cc"]),
    ],
)
def test_fingerprint_is_strict_bitwise_majority_of_shingle_hashes(text, shingles):
    assert simhash.fingerprint(text) == reference_simhash(*shingles)


def test_fingerprint_counts_every_shingle_of_long_text():
    assert simhash.fingerprint("a " * 70_000 + "b " * 70_010) == reference_simhash(
        "b b b"
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_limit"), [(0, 8), (3, 256), (3, 24), (5, 256)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, cell_limit
):
    rng = random.Random(max_distance)

    def flip_random_bits(bits, count, positions=range(64)):
        return bits ^ sum(1 << bit for bit in rng.sample(positions, count))

    centres = [rng.getrandbits(64) for _ in range(150)]
    sparse_neighbours = [
        flip_random_bits(centre, n % 8) for n, centre in enumerate(centres * 3)
    ]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(2, 6), range(0, 64, 3))
        for _ in range(400)
    ]
    chain = itertools.accumulate(
        range(30), lambda bits, _: flip_random_bits(bits, 3), initial=0
    )
    fingerprints = {
        to_signed_int64(bits)
        for bits in (*centres, *sparse_neighbours, *dense_cluster, *chain)
    }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    edges = build_hamming_edges(fingerprints_df, max_distance, cell_limit).collect()
    reference_edges = (
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, reference_edges
    )


def test_keeps_one_document_per_near_duplicate_group(spark):
    base_text = generate_text("original", 600)
    texts = [generate_text(n) for n in range(40)] + [generate_text(3).upper()] * 50
    texts += [f"{base_text} {generate_text(n, n % 9)}" for n in range(60)]
    fingerprints = [simhash.fingerprint(text) for text in texts]
    all_pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in all_pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = find_component_roots(range(len(texts)), edges)
    assert 40 < len(set(expected.values())) < 70
    with settings(spark, LARGE_DATA_CONF):
        groups_df = simhash.near_duplicate_groups(documents(spark, texts))
        assert (
            dict(collect_sorted_tuples(groups_df, "doc_id", "component_id")) == expected
        )
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, texts))
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_null_safe(
        (n, texts[n]) for n in set(expected.values())
    )


def test_groups_edge_case_rows_by_text(spark):
    edge_case_df = make_edge_case_documents(spark)
    components = [1, 1, 1, 4, -7, -7, 6, 6, None, 1, -7, 2**63 - 1]
    expected = sort_null_safe(
        (doc_id, component)
        for (doc_id, _), component in zip(EDGE_CASE_ROWS, components)
    )
    assert (
        collect_sorted_tuples(
            simhash.near_duplicate_groups(edge_case_df), "doc_id", "component_id"
        )
        == expected
    )

    deduplicated_df = simhash.drop_near_duplicates(
        edge_case_df.filter("doc_id IS DISTINCT FROM -7")
    )
    assert deduplicated_df.columns == edge_case_df.columns
    expected_rows = [
        (1, None),
        (4, LONG_TEXT),
        *EDGE_CASE_ROWS[5:9],
        EDGE_CASE_ROWS[-1],
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_null_safe(
        expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
