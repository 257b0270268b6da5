"""Tests that sharding balances bytes, tokens and rows, and co-locates duplicate texts."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from holdfast.llm import sharding
from holdfast.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    reference_token_ids,
    make_edge_case_documents,
    collect_sorted_tuples,
    generate_text,
)
from tests.support import LARGE_DATA_CONF, settings


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def load_imbalance(shards, metric):
    loads = [sum(map(metric, rows)) for rows in shards.values()]
    return (max(loads) - min(loads)) / np.mean(loads)


def count_shards_containing(shards, text):
    return sum(any(row.text == text for row in rows) for rows in shards.values())


def test_assigns_group_to_shard_with_highest_capacity_dot_product():
    capacity = np.array([[1.0, 0.2, 1.0], [0.9, 1.0, 0.2]])
    token_heavy = [0.1, 0.5, 0.0]
    row_heavy = [0.1, 0.0, 0.4]
    assert sharding.assign_groups_to_shards(
        np.array([token_heavy, row_heavy]), capacity
    ).tolist() == [1, 0]


def test_byte_capacity_takes_precedence_over_dot_product():
    capacity = np.array([[0.1, 1.0, 1.0], [0.3, 0.0, 0.0]])
    assert sharding.assign_groups_to_shards(
        np.array([[0.2, 0.2, 0.2]]), capacity
    ).tolist() == [1]
    assert sharding.assign_groups_to_shards(
        np.array([[0.5, 0.2, 0.2]]), capacity
    ).tolist() == [1]


@pytest.fixture(scope="module")
def mixed_texts():
    """Return texts with low and high token-to-byte ratios, plus small groups of duplicates."""
    texts = [generate_text(n, 3 + n % 90) for n in range(1500)]
    texts += [f"{n} " + "😀" * (n % 60) for n in range(700)]
    return (
        texts
        + [f"{n} " + "information " * (n % 50) for n in range(700)]
        + texts[:20] * 5
    )


def test_lanes_balance_bytes_tokens_and_rows_regardless_of_partitioning(
    spark, mixed_texts
):
    def run_sharding(num_partitions):
        docs_df = documents(spark, mixed_texts, num_partitions)
        return sharding.shard_documents(
            docs_df, resolve_tokenizer_path(), 8, groups_per_lane=1000
        )

    sharded_df = run_sharding(1)
    shards = group_by_shard(sharded_df)
    assert sorted(shards) == list(range(8))
    assert load_imbalance(shards, lambda row: row.size) < 0.01
    assert load_imbalance(shards, lambda row: row.tokens) < 0.05
    assert load_imbalance(shards, lambda row: 1) < 0.05
    assert all(count_shards_containing(shards, text) == 1 for text in mixed_texts[:20])
    for row in shards[0]:
        assert (row.size, row.tokens) == (
            len(row.text.encode()) + 16,
            len(reference_token_ids(row.text)),
        )
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_tuples(
            run_sharding(4), *sharded_df.columns
        ) == collect_sorted_tuples(sharded_df, *sharded_df.columns)


def test_splits_only_groups_larger_than_a_shard(spark, tmp_path):
    oversized_group_text = generate_text("hot", 30)
    large_group_text = generate_text("heavy", 30)
    texts = (
        [generate_text(n, 5 + n % 50) for n in range(900)]
        + [oversized_group_text] * 500
        + [large_group_text] * 100
    )
    sharded_df = sharding.shard_documents(
        documents(spark, texts), resolve_tokenizer_path(), 8
    )
    shards = group_by_shard(sharded_df)
    assert load_imbalance(shards, lambda row: row.size) < 0.01
    assert (
        count_shards_containing(shards, oversized_group_text) > 2
        and count_shards_containing(shards, large_group_text) == 1
    )

    sharding.write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        written_df, *sharded_df.columns
    ) == collect_sorted_tuples(sharded_df, *sharded_df.columns)
    first_part_df = spark.read.parquet(str(tmp_path / "shards/shard=3/shard_part=0"))
    assert [row.slot for row in first_part_df.collect()] == list(range(100))


def test_distributes_heavily_duplicated_row_across_shards(spark):
    hot_text = generate_text("hot", 30)
    rows = [(n, generate_text(n, 5 + n % 50)) for n in range(1, 1001)] + [
        (0, hot_text)
    ] * 500

    def run_sharding(num_partitions):
        docs_df = documents(
            spark, rows, num_partitions, source=[str(n) for n in range(len(rows))]
        )
        return sharding.shard_documents(docs_df, resolve_tokenizer_path(), 8)

    sharded_df = run_sharding(1)
    shards = group_by_shard(sharded_df)
    assert (
        load_imbalance(shards, lambda row: row.size) < 0.01
        and count_shards_containing(shards, hot_text) > 2
    )
    assert sorted(
        int(r.source) for shard_rows in shards.values() for r in shard_rows
    ) == list(range(1500))
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_tuples(
            run_sharding(4), *sharded_df.columns
        ) == collect_sorted_tuples(sharded_df, *sharded_df.columns)


def test_edge_case_rows_get_slots_and_preserve_extra_columns(spark):
    sharded_df = sharding.shard_documents(
        make_edge_case_documents(spark), resolve_tokenizer_path(), 3
    )
    rows = [row for rows in group_by_shard(sharded_df).values() for row in rows]
    assert sort_null_safe((row.doc_id, row.text) for row in rows) == sort_null_safe(
        EDGE_CASE_ROWS
    )
    assert {row.size for row in rows if not row.text} == {16}
    assert {(row.key, row.row, row.digest) for row in rows} == {("theirs",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.shard_documents(
            documents(spark, []), resolve_tokenizer_path(), 40
        ).collect()
        == []
    )


def test_lane_balance_is_close_to_single_pass_greedy_baseline(spark, mixed_texts):
    metrics = (lambda row: row["size"], lambda row: row.tokens, lambda row: 1)
    demands = np.array(
        [
            (
                count * (len(text.encode()) + 16),
                count * len(reference_token_ids(text)),
                count,
            )
            for text, count in Counter(mixed_texts).items()
        ]
    )

    def compute_baseline_imbalances(min_capacity_ratio):
        capacity = np.ones((6, 3))
        for demand in sorted(6 * demands / demands.sum(axis=0), key=sum, reverse=True):
            max_capacity = max(capacity[:, 0])
            required_capacity = (
                min(max_capacity, max(demand[0], min_capacity_ratio * max_capacity))
                if min_capacity_ratio
                else -np.inf
            )
            best_shard = max(
                (shard for shard in capacity if shard[0] >= required_capacity),
                key=demand.dot,
            )
            best_shard -= demand
        return np.ptp(capacity, axis=0)

    docs_df = documents(spark, mixed_texts)
    shards = group_by_shard(
        sharding.shard_documents(
            docs_df, resolve_tokenizer_path(), 6, groups_per_lane=800
        )
    )
    imbalances = np.array([load_imbalance(shards, metric) for metric in metrics])
    assert (imbalances <= compute_baseline_imbalances(0.75) + 0.03).all()
    # Using only the dot product would balance row counts better, at the expense of byte balance.
    assert imbalances[0] < compute_baseline_imbalances(None)[0]
