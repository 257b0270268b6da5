"""Convert between CSV files in the staging directory and the staged lines table.

A file maps to the first raw table whose name prefixes a path segment, and may be compressed::

    claims.csv
    party_north.csv
    2026/claims.csv
    billing/2026-10-03.csv.gz
    target_table=parties/file_name=north.csv/part=0/part-00000.txt

This module writes the last form, which splits a large source file into several parts. A CSV file
that matches no table fails the load, since a table would otherwise be published without that
file's rows. Other unmatched files are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, expr, lit, url_encode

from holdfast.functions.csv_fields import has_unbalanced_quotes
from holdfast.functions.expressions import literal, lookup, named, is_in
from holdfast.sources.csv_export import build_header_line
from holdfast.sources.filesystem import Folder
from holdfast.sources.schemas import TABLE_COLUMNS, RAW_TABLES, get_id_column
from holdfast.sources.scratch import broadcast_if_small, new_scratch_path

# Recognized path prefixes: the table name, or the entity name taken from its id column.
_TABLE_BY_PREFIX = {
    **{table: table for table in RAW_TABLES},
    **{get_id_column(table).removesuffix("_id"): table for table in RAW_TABLES},
}
_TABLE_PREFIX_PATTERN = (
    rf"(?:\A|/)(?:target_table=)?({'|'.join(_TABLE_BY_PREFIX)})(?![a-z])"
)
_FILE_NAME_PATTERN = r"(?<=/file_name=)[^/]+"
_UNKNOWN_TABLE = "none"


def write_staged_files(
    lines: DataFrame,
    folder: str,
    compression: str = "none",
    lines_per_part: int = 250_000,
) -> None:
    """Append the raw tables' staged lines to a staging directory, in order and with headers.

    Large files are split into parts so that no single task has to write or decompress a whole file.
    """
    partition_cols = ["target_table", "file_name", "part"]
    parts_df = lines.filter(is_in("target_table", RAW_TABLES)).withColumns(
        {
            "file_name": url_encode("file_name"),
            "part": expr(f"line_no DIV {lines_per_part:d}"),
        }
    )
    header_expr = lookup(
        "target_table", {table: build_header_line(table) for table in RAW_TABLES}
    )
    headers_df = (
        parts_df.select(*partition_cols)
        .distinct()
        .selectExpr("*", f"{header_expr} AS line_text")
    )
    (
        parts_df.filter("line_no <> 1")
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_id"))
        .select(*partition_cols, "line_text")
        .write.mode("append")
        .partitionBy(*partition_cols)
        .text(folder, compression=compression, lineSep="\r\n")
    )


def read_staged_files(
    spark: SparkSession, folder: str, multiline: bool = False, parts: Sequence[str] = ()
) -> DataFrame:
    """Read a staging directory as staged lines. Arrival order is modification time, then path.

    Files are read once, in parallel blocks, into a scratch table partitioned by target table. This
    keeps line numbers stable and lets many tasks parse each table's lines even if the input was
    compressed. If ``parts`` is given, only those paths within the directory are read.

    With ``multiline``, quoted fields may contain line breaks, as they do in exports, and each
    output line is a full record. An unbalanced quote then corrupts the rest of its file.
    """
    relative_path_expr = (
        f"substr(_metadata.file_path, {len(Folder(spark, folder).uri) + 2})"
    )
    raw_df = (
        spark.read.text(list(parts or [folder]), lineSep="\n", recursiveFileLookup=True)
        .selectExpr(
            "value AS line_text",
            f"{relative_path_expr} AS path",
            f"regexp_extract(lower({relative_path_expr}), {literal(_TABLE_PREFIX_PATTERN)}, 1) AS prefix",
            "_metadata.file_modification_time AS modified",
            "_metadata.file_block_start AS block",
        )
        .filter("prefix <> '' OR lower(path) RLIKE '[.]csv([.][a-z0-9]+)?$'")
        .selectExpr(
            "* EXCEPT (prefix)",
            f"{lookup('prefix', _TABLE_BY_PREFIX | {'': _UNKNOWN_TABLE})} AS target_table",
            "monotonically_increasing_id() AS position",
        )
    )
    if multiline:
        raw_df = _count_odd_quote_lines(raw_df)
    else:
        raw_df = raw_df.selectExpr("*", "0 AS is_odd", "0L AS odd_before_in_task")
    scratch_path = new_scratch_path(spark, "staged-lines")
    raw_df.write.partitionBy("target_table").parquet(scratch_path, compression="zstd")
    scratch_df = spark.read.schema(raw_df.schema).parquet(scratch_path)
    if Folder(spark, scratch_path).exists(f"target_table={_UNKNOWN_TABLE}"):
        unmatched_path = (
            scratch_df.filter(f"target_table = {literal(_UNKNOWN_TABLE)}").first().path
        )
        raise ValueError(
            f"{unmatched_path} in {folder} is not named after any raw table"
        )

    encoded_name_expr = _percent_decode(
        f"regexp_substr({_percent_decode('path')}, {literal(_FILE_NAME_PATTERN)})"
    )
    offsets_df = _compute_block_offsets(scratch_df).selectExpr(
        "*",
        f"coalesce(try_url_decode({encoded_name_expr}), {_percent_decode('path')}) AS file_name",
    )
    lines = scratch_df.join(
        broadcast_if_small(offsets_df), ["path", "block"]
    ).selectExpr(
        "*",
        "lines_before + position - start + 1 AS line_id",
        "lines_before_in_file + position - start + 1 AS line_no",
    )
    strip_cr_expr = r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    records_df = _merge_multiline_records(lines) if multiline else lines
    return records_df.withColumn("line_text", expr(strip_cr_expr)).select(
        *TABLE_COLUMNS["staged_lines"]
    )


def _count_odd_quote_lines(lines: DataFrame) -> DataFrame:
    """Flag lines with an odd number of quotes and add a per-task running count in read order."""

    def add_running_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            is_odd = batch["is_odd"].to_numpy().astype(np.int64)
            preceding_counts = running_total + is_odd.cumsum() - is_odd
            running_total += is_odd.sum()
            yield batch.append_column("odd_before_in_task", pa.array(preceding_counts))

    flagged_df = lines.selectExpr(
        "*", f"int({has_unbalanced_quotes('line_text')}) AS is_odd"
    )
    schema = f"{flagged_df.schema.toNullable().toDDL()}, odd_before_in_task bigint"
    return flagged_df.mapInArrow(add_running_count, schema)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record, including across block boundaries.

    Lines with an odd number of quotes alternately open and close multiline records, so the number
    of them before a line identifies the record it belongs to, if any. Single-line records are not
    shuffled.
    """
    lines = lines.selectExpr(
        "*", "odd_before_block + odd_before_in_task - odd_start AS odd_before"
    )
    is_multiline = "(is_odd = 1 OR odd_before % 2 = 1)"
    aggregations = {
        "line_id": "min(line_id)",
        "line_no": "min(line_no)",
        "line_text": r"array_join(sort_array(collect_list((line_no, line_text))).line_text, '\n')",
    }
    record_keys = {"file_start": "line_id - line_no", "record": "odd_before DIV 2"}
    merged_df = (
        lines.filter(is_multiline)
        .groupBy(*named(record_keys), "target_table", "file_name")
        .agg(*named(aggregations))
        .drop(*record_keys)
    )
    return (
        lines.filter(f"NOT {is_multiline}").select(*merged_df.columns).union(merged_df)
    )


def _compute_block_offsets(df: DataFrame) -> DataFrame:
    """Count the lines preceding each file block. The windows process only one row per block."""

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(column).over(preceding_window), lit(0))

    file_window = Window.partitionBy("path").orderBy("block")
    start_exprs = {"start": "min(position)", "odd_start": "min(odd_before_in_task)"}
    return (
        df.groupBy("modified", "path", "block")
        .agg(*named({"lines": "count(*)", "odd": "sum(is_odd)", **start_exprs}))
        .select(
            "path",
            "block",
            *start_exprs,
            sum_preceding("lines", Window.orderBy("modified", "path", "block")).alias(
                "lines_before"
            ),
            sum_preceding("lines", file_window).alias("lines_before_in_file"),
            sum_preceding("odd", file_window).alias("odd_before_block"),
        )
    )


def _percent_decode(path_expr: str) -> str:
    """Return SQL that percent-decodes a path. Unlike in form data, a plus sign is literal."""
    return f"try_url_decode(replace({path_expr}, '+', '%2B'))"
