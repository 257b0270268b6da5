"""Test that bucketed row numbering matches a row_number window, with or without skew."""

import pytest

from holdfast.llm.numbering import add_bucketed_row_number
from holdfast.operators.skew import HOT_GROUP_ROWS_SETTING
from tests.llm.corpus import collect_sorted_tuples
from tests.support import get_final_plan, settings


@pytest.mark.parametrize(("lane", "sliced"), [("id DIV 50", False), ("0", True)])
def test_bucketed_row_number_matches_window_and_splits_skewed_buckets(
    spark, lane, sliced
):
    df = spark.range(900).selectExpr("id", "IF(id % 3 = 0, NULL, id % 20) AS key")
    window_expr = "row_number() OVER (PARTITION BY key ORDER BY id) - 1"
    expected_df = df.selectExpr("id", f"{window_expr} AS place")
    with settings(spark, {HOT_GROUP_ROWS_SETTING: "100"}):
        numbered_df = add_bucketed_row_number(df, ["key"], lane, ["id"], "place")
    assert numbered_df.columns == ["id", "key", "place"]
    assert collect_sorted_tuples(numbered_df, "id", "place") == collect_sorted_tuples(
        expected_df, "id", "place"
    )
    assert ("_digest" in get_final_plan(numbered_df)) == sliced
