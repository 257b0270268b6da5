"""Row numbering within arbitrarily large groups, using a single shuffle of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from holdfast.operators.skew import (
    SortOrder,
    get_hot_group_threshold,
    join_skewed,
    with_group_row_number,
    with_preceding_count,
)

_ROWS_PER_BUCKET = 128


def hash_bucket(columns: Sequence[str], group_size_expr: str) -> str:
    """Return SQL that hashes a group's rows into small buckets, given its approximate size."""
    return f"pmod(xxhash64({', '.join(columns)}), {group_size_expr} DIV {_ROWS_PER_BUCKET} + 1)"


def add_bucketed_row_number(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: str,
    order: SortOrder,
    output_col: str,
) -> DataFrame:
    """Number each group's rows consecutively from 0, ordered by ``bucket_expr`` and then ``order``.

    A task sorts one bucket, never a whole group, and bucket offsets come from cumulative counts.
    If a bucket is still skewed, it is split into sorted slices. The input is read twice. Null keys
    are grouped like any other value.
    """
    df = df.selectExpr(
        "*", f"struct({', '.join(keys)}, {bucket_expr} AS lane) AS _lane"
    )
    bucket_sizes = (
        df.groupBy("_lane")
        .agg(expr("count(*) AS size"))
        .select("_lane", "_lane.*", "size")
    )
    buckets = with_preceding_count(bucket_sizes, keys, ["lane"], "size", "_before_lane")
    bucket_offsets = buckets.select("_lane", "_before_lane")
    if buckets.filter(f"size > {get_hot_group_threshold(df.sparkSession)}").isEmpty():
        bucket_row_number = row_number().over(
            Window.partitionBy("_lane").orderBy(*order)
        )
        numbered_df = df.join(bucket_offsets.hint("merge"), "_lane").withColumn(
            output_col, bucket_row_number
        )
    else:
        bucket_numbered_df = with_group_row_number(df, ["_lane"], order, output_col)
        numbered_df = join_skewed(
            bucket_numbered_df, bucket_offsets, ["_lane"], "inner"
        )
    group_row_number = col("_before_lane") + col(output_col) - 1
    return numbered_df.withColumn(output_col, group_row_number).drop(
        "_lane", "_before_lane"
    )
