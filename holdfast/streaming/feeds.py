"""Input sources for the streaming jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.schemas import get_table_schema
from holdfast.sources.scratch import new_scratch_path


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving anywhere under a directory, using the table's schema."""
    reader = spark.readStream.schema(get_table_schema(table)).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def replay_as_stream(df: DataFrame, table: str, batches: int = 3) -> DataFrame:
    """Replay a stored table in roughly ``batches`` micro-batches, to backfill a streaming job.

    Rows are assigned round-robin without a shuffle, so each batch spans every input partition.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, f"replay-{table}")
    batched_df = df.selectExpr(
        "*", f"pmod(monotonically_increasing_id(), {batches:d}) AS delivery"
    )
    batched_df.write.partitionBy("delivery").parquet(scratch_path)
    file_count = spark.read.format("binaryFile").load(scratch_path).count()
    if not file_count:
        # Emit one batch even for an empty table, so that the job still publishes its tables.
        df.write.parquet(f"{scratch_path}/empty")
    return read_file_stream(spark, scratch_path, table, math.ceil(file_count / batches))
