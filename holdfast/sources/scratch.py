"""Intermediate results, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from holdfast.session import is_local

# Session config keys that override the row count and size thresholds for broadcast joins.
BROADCAST_ROWS_SETTING = "spark.holdfast.broadcastRows"
BROADCAST_BYTES_SETTING = "spark.holdfast.broadcastBytes"
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 << 20


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="holdfast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that is read more than once, truncating its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that readers benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow DataFrame, such as ids, to avoid shuffling a wide table.

    The DataFrame is materialized and measured. It is broadcast if it is within both thresholds;
    otherwise it falls back to a sort-merge join.
    """
    df = materialize(df)
    row_count, size_bytes = df.selectExpr(
        "count(*)", f"coalesce(sum({row_size_expr(df)}), 0)"
    ).first()
    return df.hint(
        "broadcast"
        if can_broadcast(df.sparkSession, row_count, size_bytes)
        else "merge"
    )


def can_broadcast(spark: SparkSession, rows: int, size_bytes: int) -> bool:
    """Return whether a row count and total ``row_size_expr`` size fit the broadcast thresholds."""
    max_rows = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))
    max_bytes = int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return rows <= max_rows and size_bytes <= max_bytes


def row_size_expr(rows: DataFrame) -> str:
    """Return a SQL expression that estimates the in-memory size of a row in bytes."""
    return " + ".join(
        _value_size_expr(f"`{field.name}`", field.dataType) for field in rows.schema
    )


def _value_size_expr(value_expr: str, data_type: DataType) -> str:
    """Return SQL that estimates a value's size: an 8-byte slot plus any variable-length data."""
    match data_type:
        case StringType() | BinaryType():
            content_size = f"octet_length({value_expr})"
        case ArrayType():
            element_size = _value_size_expr("element", data_type.elementType)
            content_size = f"aggregate({value_expr}, 0L, (total, element) -> total + {element_size})"
        case StructType():
            content_size = " + ".join(
                _value_size_expr(f"{value_expr}.`{f.name}`", f.dataType)
                for f in data_type
            )
        case MapType():
            content_size = f"octet_length(to_json({value_expr}))"
        case _:
            return "8"
    return f"8 + coalesce({content_size}, 0)"
