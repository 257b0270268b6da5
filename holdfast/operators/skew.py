"""Skew-resistant joins and window functions.

A fleet account can have a third of all interactions. Aggregations handle this through map-side
partial aggregation, but a standard window sorts all rows for a key in a single task. These
functions range-partition hot groups into ordered slices, process each slice independently, and
propagate one summary per slice to the subsequent slices. Results match the standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, last, lit

from holdfast.functions.expressions import is_in
from holdfast.sources.scratch import materialize

# Session config key that overrides the row count above which a group is split into slices.
HOT_GROUP_ROWS_SETTING = "spark.holdfast.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000

# Number of most frequent rows considered for deduplication before a shuffle.
_MAX_REPLICATED_ROWS = 1_000

SortOrder = Sequence[Column | str]


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is too large for one task."""
    return int(spark.conf.get(HOT_GROUP_ROWS_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys.

    AQE splits a skewed join only if both sides read directly from the join's own shuffle and no
    downstream operator relies on that partitioning. Aggregating by the join key before or after
    the join silently disables the optimization. Adding a hash of the keys as an extra join key
    gives the join a partitioning that no other operator shares.
    """
    require_same_types(left, right, keys)
    hash_expr = f"hash({', '.join(keys)}) AS _digest"
    joined = left.selectExpr("*", hash_expr).join(
        right.selectExpr("*", hash_expr), [*keys, "_digest"], how
    )
    return joined.drop("_digest")


def require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``TypeError`` if join key types differ, since equal values would hash differently."""
    for key in keys:
        types = [df.schema[key].dataType.simpleString() for df in (left, right)]
        if types[0] != types[1]:
            raise TypeError(
                f"cast the join key {key} to one type; it is {' and '.join(types)}"
            )


def find_largest_groups(
    df: DataFrame, keys: Sequence[str], size_expr: str = "count(*)"
) -> DataFrame:
    """Return the keys and ``_size`` of the top N groups, where N is the shuffle partition count.

    Every other group is smaller than the average partition.
    """
    group_sizes = df.groupBy(*keys).agg(F.expr(f"{size_expr} AS _size"))
    return group_sizes.orderBy(desc("_size"), *keys).limit(_num_shuffle_partitions(df))


def repartition_distinct(df: DataFrame, rows_per_partition: int) -> DataFrame:
    """Deduplicate ``df`` into partitions of at most roughly ``rows_per_partition`` rows.

    Counts the rows eagerly. An explicit repartition has no map-side deduplication, so the same
    pass estimates which rows are frequent enough to fill a partition. These are deduplicated first.
    """
    hash_expr = "xxhash64(*)"
    top_k_expr = f"approx_top_k({hash_expr}, {_MAX_REPLICATED_ROWS})"
    row_count, top_hashes = df.selectExpr("count(*)", top_k_expr).first()
    if row_count <= rows_per_partition:
        return df.distinct()
    if hot_hashes := [
        row_hash for row_hash, count in top_hashes if count > rows_per_partition
    ]:
        flagged = df.selectExpr("*", f"{is_in(hash_expr, hot_hashes)} AS _hot")
        df = (
            flagged.filter("_hot")
            .distinct()
            .union(flagged.filter("NOT _hot"))
            .drop("_hot")
        )
    num_partitions = max(
        row_count // rows_per_partition + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *df.columns).distinct()


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, output_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``output_col``.

    Spark also applies limits below ``spark.sql.optimizer.windowGroupLimitThreshold`` before the
    shuffle, so each map task emits at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(f"{output_col} <= {limit:d}")


def with_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add a global 1-based row number by ``order`` without moving all rows to one partition."""
    return _number_rows_across_slices(
        _with_slice_positions(df.repartitionByRange(*order), order), [], output_col
    )


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number by ``order`` within each group, like ``row_number``."""
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
    )
    return _apply_by_group_size(
        df,
        keys,
        order,
        whole=lambda groups: groups.withColumn(output_col, row_number),
        sliced=lambda slices: _number_rows_across_slices(slices, keys, output_col),
    )


def with_preceding_count(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``count_col`` within each group, excluding the current row.

    Each row represents ``count_col`` rows, so group sizes are weighted by that column too.
    """
    return _apply_running_aggregates(
        df, keys, order, {output_col: _running_sum(count_col)}, f"sum({count_col})"
    )


def with_preceding_sums(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value_exprs: Mapping[str, str]
) -> DataFrame:
    """Add a per-group running sum for each ``{name: expression}``, excluding the current row."""
    running_sums = {name: _running_sum(expr) for name, expr in value_exprs.items()}
    return _apply_running_aggregates(df, keys, order, running_sums)


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value_expr`` from the preceding rows of each group."""
    last_non_null = _RunningAggregate(
        value=value_expr,
        summary=f"max_by({value_expr}, _position) FILTER (WHERE {value_expr} IS NOT NULL)",
        over=lambda column, window: last(column, ignorenulls=True).over(window),
        combine=lambda prefix, local: coalesce(local, prefix),
    )
    return _apply_running_aggregates(df, keys, order, {output_col: last_non_null})


@dataclass(frozen=True)
class _RunningAggregate:
    """A window aggregate ``over`` preceding rows that can be computed per slice.

    ``summary`` reduces a slice to one value. ``combine`` merges the prefix (the aggregate of the
    preceding slices' summaries) with the aggregate over the preceding rows of the current slice.
    """

    value: str
    summary: str
    over: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _running_sum(value_expr: str) -> _RunningAggregate:
    return _RunningAggregate(
        value=value_expr,
        summary=f"sum({value_expr})",
        over=lambda column, window: coalesce(F.sum(column).over(window), lit(0)),
        combine=lambda prefix, local: prefix + local,
    )


def _apply_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    aggregates: Mapping[str, _RunningAggregate],
    size_expr: str = "count(*)",
) -> DataFrame:
    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg.over(F.expr(agg.value), window)
            for name, agg in aggregates.items()
        }

    def aggregate_groups(groups: DataFrame) -> DataFrame:
        return groups.withColumns(
            build_window_columns(_preceding_rows_window(keys, order))
        )

    def aggregate_slices(slices: DataFrame) -> DataFrame:
        slices = slices.selectExpr("*", _group_key_expr(keys))
        prefix_window = _preceding_rows_window(["_group"], ["_slice"])
        prefix_columns = {
            name: agg.over(col(name), prefix_window) for name, agg in aggregates.items()
        }
        slice_prefixes = (
            slices.groupBy("_group", "_slice")
            .agg(*(F.expr(agg.summary).alias(name) for name, agg in aggregates.items()))
            .withColumns(prefix_columns)
        )
        local_columns = build_window_columns(
            _preceding_rows_window([*keys, "_slice"], ["_position"])
        )
        combined_columns = {
            name: agg.combine(col(name), local_columns[name])
            for name, agg in aggregates.items()
        }
        return (
            _join_slice_summaries(slices, slice_prefixes)
            .repartitionById(_num_shuffle_partitions(df), "_slice")
            .withColumns(combined_columns)
            .drop("_group", "_slice", "_position")
        )

    return _apply_by_group_size(
        df, keys, order, aggregate_groups, aggregate_slices, size_expr
    )


def _apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    whole: Callable[[DataFrame], DataFrame],
    sliced: Callable[[DataFrame], DataFrame],
    size_expr: str = "count(*)",
) -> DataFrame:
    """Apply ``whole`` to regular groups and ``sliced`` to range-partitioned hot groups."""
    hot_threshold = get_hot_group_threshold(df.sparkSession)
    num_partitions = _num_shuffle_partitions(df)

    # Materialize to keep the row ID stable across retries. It lets identical rows span slices.
    df = materialize(df.selectExpr("*", "monotonically_increasing_id() AS _row"))
    hot_groups = find_largest_groups(df, keys, size_expr).filter(
        f"_size > {hot_threshold}"
    )
    if hot_groups.isEmpty():
        return whole(df.drop("_row"))

    hot_groups = broadcast(materialize(hot_groups.selectExpr(_group_key_expr(keys))))
    df = df.selectExpr("*", _group_key_expr(keys))
    regular_df = df.join(hot_groups, "_group", "left_anti").drop("_group", "_row")
    hot_df = df.join(hot_groups, "_group", "left_semi").drop("_group")
    total_order = [*keys, *order, "_row"]
    slices = _with_slice_positions(
        hot_df.repartitionByRange(num_partitions, *total_order), total_order
    )
    return whole(regular_df).unionByName(sliced(slices.drop("_row")))


def _with_slice_positions(partitioned_df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort each range partition and add its ID as ``_slice`` and a consecutive ``_position``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    sorted_df = partitioned_df.sortWithinPartitions(*order)
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )
    )


def _number_rows_across_slices(
    slices: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    slices = slices.selectExpr("*", _group_key_expr(keys))
    preceding_count = coalesce(
        F.sum("_rows").over(_preceding_rows_window(["_group"], ["_slice"])), lit(0)
    )
    offsets = (
        slices.groupBy("_group", "_slice")
        .agg(F.expr("count(*) AS _rows"), F.expr("min(_position) AS _start"))
        .select("_group", "_slice", "_start", preceding_count.alias("_before"))
    )
    numbered = _join_slice_summaries(slices, offsets).selectExpr(
        "*", f"_before + _position - _start + 1 AS {output_col}"
    )
    return numbered.drop("_group", "_slice", "_position", "_start", "_before")


def _join_slice_summaries(slices: DataFrame, summaries: DataFrame) -> DataFrame:
    # Safe to broadcast: sorted groups are contiguous, so there are fewer summaries than hot groups
    # plus slices. That is at most twice the shuffle partition count, regardless of data size.
    return slices.join(broadcast(summaries), ["_group", "_slice"])


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _group_key_expr(keys: Sequence[str]) -> str:
    """Wrap the keys in a struct for use as a null-safe join key."""
    return f"struct({', '.join(keys) or '0'}) AS _group"


def _preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
