"""Assign documents to shards balanced by bytes, tokens and row count.

Uses the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
Documents with identical text form a group, whose demand vector is its share of each of the three
metrics. In descending order of demand, each group is assigned to the shard whose remaining capacity
has the highest dot product with that demand, among the shards with enough byte capacity.

The few heavy groups are assigned first, in a single task. The rest are hash-partitioned into lanes.
Each lane fills its own slice of the remaining capacity, so lanes can run in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from holdfast.functions.expressions import any_of, named
from holdfast.llm.documents import document_key, select_texts
from holdfast.llm.numbering import hash_bucket, add_bucketed_row_number
from holdfast.llm.tasks import Batches, map_partitions
from holdfast.llm.tokens import TEXT_BYTES_PER_BATCH, encoder_for
from holdfast.operators.rows import rows_with, rows_without
from holdfast.operators.skew import SortOrder, join_skewed, with_group_row_number
from holdfast.sources.scratch import broadcast_if_small, materialize

ROW_OVERHEAD_BYTES = 16

_MEASURES = {"size": "sum(size)", "tokens": "sum(tokens)", "rows": "sum(rows)"}
# A group is heavy if it exceeds a quarter of one lane's contribution to a shard. The threshold is
# at least 1/1024 of a shard, which caps heavy groups at 3 * 1024 per shard for any corpus size.
_MAX_HEAVY_GROUP_DIVISOR = 1024
# Skip a shard while its remaining byte capacity is below this fraction of the emptiest shard's.
# Otherwise it could fill up early and receive none of the small groups that balance row counts.
_ELIGIBLE_CAPACITY_RATIO = 0.75
# Minimum number of groups per shard that a lane needs to balance the shards.
_MIN_GROUPS_PER_SLICE = 64


def shard_documents(
    documents: DataFrame,
    tokenizer_path: str,
    num_shards: int,
    groups_per_lane: int = 8192,
) -> DataFrame:
    """Add ``size``, ``tokens``, ``shard`` and ``slot`` (position in the shard) to each document.

    ``size`` is the text's UTF-8 byte length plus 16. Shards and slots are zero-based. Slots are
    contiguous and ordered by hash, giving a pseudo-random order within each shard. Identical texts
    are colocated unless their combined bytes exceed the target shard size, in which case their rows
    are assigned individually.

    Null texts are treated as empty, and texts are never split. Every row gets its own slot,
    including rows with null or duplicate ids and exact duplicate rows. Ties are broken by content
    hash, so the result is independent of the input partitioning. Other columns are preserved, but
    existing columns with one of the four new names are replaced. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    sizes_df = materialize(_compute_document_sizes(documents, tokenizer_path))
    sizes_df = sizes_df.selectExpr("struct(doc_id, digest) AS key", *_MEASURES)
    duplicate_keys_df = broadcast_if_small(
        sizes_df.groupBy("key").count().filter("count > 1").select("key")
    )
    layout_df = _layout(
        _with_copy_numbers(sizes_df, duplicate_keys_df, ["size"]),
        num_shards,
        groups_per_lane,
    )

    added_columns = ("size", "tokens", "shard", "slot")
    documents = documents.drop(*added_columns)
    keyed_df = documents.select(
        document_key(documents).alias("key"), struct("*").alias("row")
    )
    keyed_df = _with_copy_numbers(
        keyed_df, duplicate_keys_df, [xxhash64(col("row").cast("string"))]
    )
    return keyed_df.join(layout_df.hint("merge"), ["key", "copy"]).select(
        "row.*", *added_columns
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet partitioned by shard, with one file per range of consecutive slots.

    Ranges are numbered by the ``shard_part`` partition column, which replaces any existing column
    of that name.
    """
    parts_df = sharded_df.withColumn("shard_part", expr(f"slot DIV {rows_per_file:d}"))
    partition_columns = ["shard", "shard_part"]
    sorted_df = parts_df.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, "slot"
    )
    sorted_df.write.partitionBy(*partition_columns).parquet(path)


def assign_groups_to_shards(
    demands: np.ndarray, free_capacity: np.ndarray
) -> np.ndarray:
    """Return each group's shard, given one row of metrics per group and per shard, bytes first."""
    free_capacity = free_capacity.copy()
    assignments = np.empty(len(demands), np.int32)
    for group in np.argsort(-demands.sum(axis=1), kind="stable"):
        demand = demands[group]
        max_free_bytes = free_capacity[:, 0].max()
        eligible = free_capacity[:, 0] >= min(
            max_free_bytes, max(demand[0], _ELIGIBLE_CAPACITY_RATIO * max_free_bytes)
        )
        shard = np.where(eligible, free_capacity @ demand, -np.inf).argmax()
        free_capacity[shard] -= demand
        assignments[group] = shard
    return assignments


def _compute_document_sizes(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    def count_tokens(batches: Batches) -> Batches:
        for batch in batches:
            _, offsets = encoder_for(tokenizer_path).encode(batch["text"])
            yield batch.drop_columns(["text"]).append_column(
                "tokens", pa.array(np.diff(offsets))
            )

    size_expr = f"octet_length(text) + {ROW_OVERHEAD_BYTES}L AS size"
    schema = "doc_id bigint, digest bigint, size bigint, tokens bigint"
    texts_df = select_texts(documents).selectExpr("*", size_expr)
    return map_partitions(
        texts_df, count_tokens, schema, TEXT_BYTES_PER_BATCH
    ).selectExpr("*", "1L AS rows")


def _with_copy_numbers(
    df: DataFrame, duplicate_keys_df: DataFrame, order: SortOrder
) -> DataFrame:
    """Add a ``copy`` row number within each ``key``. Only rows with duplicate keys are sorted."""
    if duplicate_keys_df.isEmpty():
        return df.selectExpr("*", "1L AS copy")
    duplicates_df = with_group_row_number(
        rows_with(df, duplicate_keys_df), ["key"], order, "copy"
    )
    return (
        rows_without(df, duplicate_keys_df)
        .selectExpr("*", "1L AS copy")
        .unionByName(duplicates_df)
    )


def _layout(sizes_df: DataFrame, num_shards: int, groups_per_lane: int) -> DataFrame:
    sums = sizes_df.agg(*named(_MEASURES)).first()
    totals = {name: sums[name] or 1 for name in _MEASURES}
    sizes_df = sizes_df.selectExpr("*", "key.digest")
    # Fewer than num_shards groups can exceed the target shard size, so this is safe to broadcast.
    oversized_df = (
        sizes_df.groupBy("digest")
        .agg(expr(f"sum(size) > {totals['size'] // num_shards} AS split"))
        .filter("split")
    )
    members_df = sizes_df.join(
        broadcast(materialize(oversized_df)), "digest", "left"
    ).selectExpr(
        "* EXCEPT (digest, split)", "IF(split, xxhash64(key, copy), digest) AS group"
    )
    groups_df = materialize(members_df.groupBy("group").agg(*named(_MEASURES)))
    num_lanes = (
        groups_df.count() // max(groups_per_lane, _MIN_GROUPS_PER_SLICE * num_shards)
        + 1
    )
    assigned_df = join_skewed(
        members_df,
        _assign_all_groups(groups_df, totals, num_shards, num_lanes),
        ["group"],
        "inner",
    )
    order = ["key", "copy"]
    bucket = hash_bucket(order, str(totals["rows"] // num_shards))
    assigned_df = materialize(assigned_df.drop("group", "rows"))
    return add_bucketed_row_number(assigned_df, ["shard"], bucket, order, "slot")


def _assign_all_groups(
    groups_df: DataFrame, totals: dict[str, int], num_shards: int, num_lanes: int
) -> DataFrame:
    shard_capacity = np.array(list(totals.values())) / num_shards
    heavy_divisor = num_shards * min(4 * num_lanes, _MAX_HEAVY_GROUP_DIVISOR)
    is_heavy = any_of(
        f"{name} > {total // heavy_divisor}" for name, total in totals.items()
    )
    free_capacity = np.ones((num_shards, len(totals)))
    heavy_df = materialize(
        _assign_groups_by_lane(
            groups_df.filter(is_heavy), 1, shard_capacity, free_capacity, shared=False
        )
    )
    for shard, *load in heavy_df.groupBy("shard").agg(*named(_MEASURES)).collect():
        free_capacity[shard] -= load / shard_capacity
    light_df = _assign_groups_by_lane(
        groups_df.filter(f"NOT {is_heavy}"),
        num_lanes,
        shard_capacity,
        free_capacity,
        shared=True,
    )
    return heavy_df.unionByName(light_df).select("group", "shard")


def _assign_groups_by_lane(
    groups_df: DataFrame,
    num_lanes: int,
    shard_capacity: np.ndarray,
    free_capacity: np.ndarray,
    shared: bool,
) -> DataFrame:
    """Assign groups to shards per lane. If ``shared``, scale free capacity to the lane's demand."""
    free_capacity = np.maximum(free_capacity, np.finfo(float).eps)

    def assign_lane(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        demands = (
            np.column_stack([table[name].to_numpy() for name in _MEASURES])
            / shard_capacity
        )
        lane_capacity = (
            free_capacity * demands.sum(axis=0) / free_capacity.sum(axis=0)
            if shared
            else free_capacity
        )
        # Rotate the tie-breaking order per lane so that the lanes' residual imbalances cancel out.
        shard_order = np.roll(
            np.arange(len(free_capacity), dtype=np.int32), -key[0].as_py()
        )
        assignments = shard_order[
            assign_groups_to_shards(demands, lane_capacity[shard_order])
        ]
        return table.select(["group", *_MEASURES]).append_column(
            "shard", pa.array(assignments)
        )

    grouped_by_lane = groups_df.selectExpr(
        "*", f"pmod(group, {num_lanes}) AS lane"
    ).groupBy("lane")
    schema = "group bigint, size bigint, tokens bigint, rows bigint, shard int"
    return grouped_by_lane.applyInArrow(assign_lane, schema)
