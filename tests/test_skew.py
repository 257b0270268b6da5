"""Skew-aware operators match standard window functions and split hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    desc,
    desc_nulls_last,
    expr,
    last,
    lit,
    row_number,
    spark_partition_id,
)

from holdfast.operators import skew
from holdfast.sources import scratch
from tests.support import assert_same_rows, get_final_plan, collect_dicts, settings

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def rows(spark):
    """Return skewed rows: half share one key, a quarter have a null key, and most values are null."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 101) END AS key",
        "nullif(hash(id) % 9, 0) AS priority",
        "IF(hash(id, 1) % 300 = 0 OR id % 8 = 1, id, NULL) AS value",
    )


@pytest.fixture(params=["100", "1000000"], ids=["sliced", "whole"])
def either_path(spark, request):
    with settings(
        spark,
        {**NO_BROADCAST_OR_COALESCE_CONF, skew.HOT_GROUP_ROWS_SETTING: request.param},
    ):
        yield


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_group_row_number_matches_standard_window(rows, either_path):
    order = [desc_nulls_last("priority"), "id"]
    expected_df = rows.withColumn(
        "no", row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert_same_rows(
        collect_dicts(skew.with_group_row_number(rows, ["key"], order, "no")),
        collect_dicts(expected_df),
    )


def test_forward_fill_matches_standard_window(rows, either_path):
    order = [desc("priority"), "id"]
    window = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn("last", last("value", ignorenulls=True).over(window))
    filled_df = skew.forward_fill(rows, ["key"], order, "value", "last")
    assert_same_rows(collect_dicts(filled_df), collect_dicts(expected_df))


def test_preceding_count_matches_standard_window(rows, either_path):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.withColumn(
        "total", coalesce(F.sum("value").over(window), lit(0))
    )
    totals_df = skew.with_preceding_count(rows, ["key"], ["id"], "value", "total")
    assert_same_rows(collect_dicts(totals_df), collect_dicts(expected_df))


def test_global_row_number_matches_standard_window_without_single_partition(
    spark, rows
):
    order = [asc_nulls_last("priority"), desc("id")]
    expected_df = rows.withColumn("no", row_number().over(Window.orderBy(*order)))
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        numbered_df = skew.with_global_row_number(rows, order, "no")
        assert_same_rows(collect_dicts(numbered_df), collect_dicts(expected_df))
        assert max_partition_size(numbered_df) < 3000 / 4


def test_group_of_duplicate_rows_is_split_across_partitions(spark):
    duplicates_df = spark.range(2000).selectExpr("'hot' AS key", "0 AS priority")
    with settings(
        spark, {**NO_BROADCAST_OR_COALESCE_CONF, skew.HOT_GROUP_ROWS_SETTING: "100"}
    ):
        numbered_df = skew.with_group_row_number(
            duplicates_df, ["key"], ["priority"], "no"
        )
        assert sorted(row["no"] for row in collect_dicts(numbered_df)) == list(
            range(1, 2001)
        )
        assert max_partition_size(numbered_df) < 2000 / 4


def test_small_group_with_large_weights_is_split_across_partitions(spark):
    weighted_df = spark.range(800).selectExpr("'hot' AS key", "id", "1000 AS copies")
    totals_df = skew.with_preceding_count(
        weighted_df, ["key"], ["id"], "copies", "total"
    )
    assert max_partition_size(totals_df.filter("total = 1000 * id")) < 800 / 4


def test_empty_input_returns_empty_output(rows):
    empty_df = rows.filter("id < 0")
    assert skew.with_global_row_number(empty_df, ["id"], "no").isEmpty()
    assert skew.with_group_row_number(empty_df, ["key"], ["id"], "no").isEmpty()


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    facts_df = spark.range(60_000).selectExpr(
        "id % 2 * id AS key", "sha(string(id)) AS text"
    )
    totals_df = spark.range(60_000).groupBy(expr("id % 1000 AS key")).count()
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF | small_partition_conf):
        joins = (
            facts_df.join(totals_df, "key"),
            skew.join_skewed(facts_df, totals_df, ["key"], "inner"),
        )
        plans = [
            get_final_plan(joined_df.groupBy("key").agg(F.max("text"), F.sum("count")))
            for joined_df in joins
        ]
    assert ["skew=true" in plan for plan in plans] == [False, True]


def test_group_limit_is_applied_before_shuffle(rows):
    plan = get_final_plan(skew.top_per_group(rows, ["key"], ["id"], 30, "no"))
    assert "30, Partial" in plan


def test_broadcast_if_small_respects_row_limit(spark, rows):
    with settings(spark, {scratch.BROADCAST_ROWS_SETTING: "10"}):
        for row_count, expect_broadcast in ((10, True), (11, False)):
            joined_df = rows.join(
                scratch.broadcast_if_small(spark.range(row_count)), "id", "left_semi"
            )
            assert (
                "BroadcastHashJoin" in get_final_plan(joined_df)
            ) == expect_broadcast


def test_broadcast_if_small_respects_byte_limit(spark, rows):
    with settings(spark, {scratch.BROADCAST_BYTES_SETTING: "1000"}):
        for length, expect_broadcast in ((2, True), (16, False)):
            wide_df = spark.range(10).selectExpr(
                "id", f"struct(array_repeat(0.5D, {length})) AS s"
            )
            joined_df = rows.join(scratch.broadcast_if_small(wide_df), "id")
            assert (
                "BroadcastHashJoin" in get_final_plan(joined_df)
            ) == expect_broadcast


def test_mismatched_join_key_types_raise_type_error(spark):
    int_keys_df = spark.range(5).selectExpr("CAST(id AS int)")
    with pytest.raises(TypeError, match="int and bigint"):
        skew.join_skewed(int_keys_df, spark.range(5), ["id"], "inner")
