"""Queries that load, validate, export and merge the raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import is_in
from holdfast.operators.expectations import check_expectations
from holdfast.operators.reconcile import reconcile_columns
from holdfast.operators.validation import validate_keys
from holdfast.plans.load import export_raw, load_raw, publish_export, restore_raw
from holdfast.plans.merge import merge_extract, build_merge_report, parse_staged_extract
from holdfast.plans.parallel import run_concurrently
from holdfast.queries.inputs import create_warehouse
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.staged_files import read_staged_files, write_staged_files
from holdfast.sources.staging import get_rejected_lines, typed_rows
from holdfast.sources.tables import ParquetTables, read_table


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged lines to CSV files, gzipping the large tables, then load the files."""
    lines = read_table(spark, data_dir, "staged_lines")
    is_large_table = is_in("target_table", ["billing", "interactions"])
    staging_dir = new_scratch_path(spark, "stage")
    lines_by_codec = {
        "gzip": lines.filter(is_large_table),
        "none": lines.filter(f"NOT {is_large_table}"),
    }
    jobs = {
        codec: partial(write_staged_files, df, f"{staging_dir}/{codec}", codec)
        for codec, df in lines_by_codec.items()
    }
    run_concurrently(spark, jobs)
    return load_raw(read_staged_files(spark, staging_dir), create_warehouse(spark))


def staged_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid staged interaction lines into typed rows, keeping ``line_id``."""
    return typed_rows(
        read_table(spark, data_dir, "staged_lines"), "interactions", "line_id"
    )


def staged_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected staged lines with the rejection reason and the failing column."""
    return get_rejected_lines(read_table(spark, data_dir, "staged_lines"))


def raw_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven primary key and ten foreign key checks."""
    return validate_keys(ParquetTables(spark, data_dir))


def customer_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check how closely each party matches the reference profile of an at-risk couple."""
    return check_expectations(ParquetTables(spark, data_dir))


def raw_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables as CSV and return file statistics."""
    return export_raw(ParquetTables(spark, data_dir), create_warehouse(spark))


def raw_export_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw tables, restore them from the files alone, and reconcile every column."""
    tables = ParquetTables(spark, data_dir)
    export_warehouse = create_warehouse(spark)
    publish_export(tables, export_warehouse)
    return reconcile_columns(
        tables, *restore_raw(export_warehouse.folder.root, create_warehouse(spark))
    )


def customer_rows_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged extract into a copy of the raw tables and return change counts."""
    tables = ParquetTables(spark, data_dir)
    extract = parse_staged_extract(tables["staged_lines"])
    return build_merge_report(
        tables, merge_extract(tables, extract, create_warehouse(spark)), extract
    )
