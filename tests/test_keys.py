"""Key filtering returns the same rows under every join strategy and avoids partition skew."""

import pytest

from holdfast.operators import bloom
from holdfast.operators.bloom import BloomFilter
from holdfast.operators.keys import MAX_INLINE_KEYS_SETTING, KeySet
from holdfast.operators.rows import replace_rows, rows_with, rows_without
from holdfast.sources.scratch import BROADCAST_ROWS_SETTING
from tests.support import LARGE_DATA_CONF, settings

NO_SKEW_JOIN_CONF = LARGE_DATA_CONF | {
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
CONF_BY_JOIN_STRATEGY = {
    "listed": {},
    "broadcast": {MAX_INLINE_KEYS_SETTING: "0"},
    "shuffled": LARGE_DATA_CONF,
}


def ids(df):
    return sorted(row.id for row in df.collect())


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage") or name == "AdaptiveSparkPlan":
            return sum_shuffle_records(
                node.plan() if name.endswith("Stage") else node.executedPlan()
            )
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("size", CONF_BY_JOIN_STRATEGY)
@pytest.mark.parametrize("columns", [("party",), ("party", "part")])
def test_pick_and_drop_are_consistent_across_join_strategies(spark, size, columns):
    df = spark.range(300).selectExpr(
        "id", "nullif(string(id % 20), '0') party", "id % 3 AS part"
    )
    with settings(spark, CONF_BY_JOIN_STRATEGY[size]):
        keys = KeySet(df.filter("id < 8 OR id = 61"), *columns)
        matched_df = keys.pick(df)
        unmatched_df = keys.drop(df)
        expected = [
            n for n in range(300) if 0 < n % (60 if "part" in columns else 20) < 8
        ]
        assert (keys.count(), matched_df.columns, unmatched_df.columns) == (
            7,
            df.columns,
            df.columns,
        )
        assert ids(matched_df) == expected
        assert ids(unmatched_df) == sorted(set(range(300)) - set(expected))


def test_empty_key_set_matches_and_removes_no_rows(spark):
    df = spark.range(3)
    assert ids(rows_with(df, df.limit(0))) == []
    assert ids(replace_rows(df, df.limit(0), df.limit(0))) == [0, 1, 2]


@pytest.mark.parametrize("join", [rows_with, rows_without])
def test_hot_key_and_unmatched_rows_are_not_shuffled(spark, join):
    df = spark.range(60_000).selectExpr(
        "id", "string(IF(id % 3 = 0, 0, id % 5000)) AS party_id"
    )
    keys_df = spark.range(500).selectExpr("string(id) AS party_id")
    with settings(spark, NO_SKEW_JOIN_CONF):
        result_df = join(df, keys_df)
        assert 0 < count_shuffled_rows(result_df) < 60_000 / 12
        assert result_df.count() == (24_000 if join is rows_with else 36_000)


def test_no_shuffle_when_bloom_filter_has_few_false_positives(spark, monkeypatch):
    # A single-block filter is saturated, so every non-member key, even null, is a false positive.
    monkeypatch.setattr(bloom, "MOST_BLOCKS", 1)
    df = spark.range(3_000).selectExpr(
        "id", "nullif(string(id % 1000), '999') AS party_id"
    )
    with settings(spark, LARGE_DATA_CONF | {BROADCAST_ROWS_SETTING: "100"}):
        keys = KeySet(df.filter("id < 900"), "party_id")
        matched_df = keys.pick(df)
        unmatched_df = keys.drop(df)
        assert count_shuffled_rows(matched_df) == count_shuffled_rows(unmatched_df) == 0
        assert ids(matched_df) == [n for n in range(3_000) if n % 1000 < 900]
        assert ids(unmatched_df) == [n for n in range(3_000) if n % 1000 >= 900]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    marked_df = BloomFilter(spark.range(20_000), 20_000).mark(
        spark.range(120_000), "passes"
    )
    true_positives, positives = (
        marked_df.filter("passes")
        .selectExpr("count_if(id < 20000)", "count(*)")
        .first()
    )
    assert true_positives == 20_000 and positives - true_positives < 100_000 * 0.003
