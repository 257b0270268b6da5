"""CSV load, export and restore jobs for the raw tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from holdfast.functions.expressions import literal, named, is_in
from holdfast.operators.rows import union_by_name
from holdfast.plans import layout
from holdfast.plans.parallel import publish_concurrently, run_concurrently
from holdfast.plans.reports import combine_table_counts, measure
from holdfast.sources.csv_export import read_csv, write_csv
from holdfast.sources.schemas import TABLE_COLUMNS, RAW_TABLES
from holdfast.sources.staged_files import read_staged_files
from holdfast.sources.staging import validate_lines, get_rejected_lines, typed_rows
from holdfast.sources.tables import Tables
from holdfast.sources.warehouse import Warehouse


def route_staged_lines(
    lines: DataFrame, parse_rows: Callable[[DataFrame, str], DataFrame] = typed_rows
) -> dict[str, DataFrame]:
    """Split staged lines into the seven raw tables and the quarantine, keyed by warehouse table."""
    lines = validate_lines(lines)
    tables = {layout.raw(table): parse_rows(lines, table) for table in RAW_TABLES}
    return {**tables, layout.QUARANTINE: get_rejected_lines(lines)}


def load_raw(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw tables and the quarantine from staged lines, without deduplicating keys.

    Returns one row per table with counts of files, loaded rows and rejected lines.
    """
    written = publish_concurrently(warehouse, route_staged_lines(lines))

    def aggregate_by_table(df: DataFrame, metrics: dict[str, str]) -> DataFrame:
        return df.groupBy(*named({"table_name": "target_table"})).agg(*named(metrics))

    known_table_lines = lines.filter(is_in("target_table", RAW_TABLES))
    counts = [
        aggregate_by_table(known_table_lines, {"files": "count(DISTINCT file_name)"}),
        *(
            measure(t, written[layout.raw(t)], {"rows_loaded": "count(*)"})
            for t in RAW_TABLES
        ),
        aggregate_by_table(written[layout.QUARANTINE], {"rows_rejected": "count(*)"}),
    ]
    return combine_table_counts(counts).withColumnRenamed("table_name", "target_table")


def publish_export(
    tables: Tables, warehouse: Warehouse, compression: str = "none"
) -> dict[str, str]:
    """Publish each raw table as a directory of CSV files, and return the paths by table."""

    def export_table(table: str, df: DataFrame) -> str:
        write_fn = partial(write_csv, df, table, compression=compression)
        return warehouse.publish_files(layout.export(table), write_fn)

    return run_concurrently(
        warehouse.spark, {t: partial(export_table, t, tables[t]) for t in RAW_TABLES}
    )


def restore_raw(source_dir: str, warehouse: Warehouse) -> tuple[Tables, DataFrame]:
    """Overwrite the raw tables and the quarantine from an export, and return both as written.

    ``source_dir`` is either a warehouse, whose latest export is used, or a staging directory of
    plain or compressed files. Multiline records are supported and quarantined in full if rejected.
    """
    source = Warehouse(warehouse.spark, source_dir)
    exports = list(map(layout.export, RAW_TABLES))
    export_paths = (
        [source.paths(e)[0] for e in exports]
        if any(map(source.exists, exports))
        else []
    )
    records = read_staged_files(
        warehouse.spark, source_dir, multiline=True, parts=export_paths
    )
    written = publish_concurrently(warehouse, route_staged_lines(records))
    return {table: written[layout.raw(table)] for table in RAW_TABLES}, written[
        layout.QUARANTINE
    ]


def export_raw(
    tables: Tables, warehouse: Warehouse, compression: str = "none"
) -> DataFrame:
    """Run ``publish_export``, then read the files back and return per-table statistics."""

    def profile_export(table: str, path: str) -> DataFrame:
        string_cols = [
            name
            for name, data_type in TABLE_COLUMNS[table].items()
            if data_type == "string"
        ]
        null_count_expr = " + ".join(
            f"int({name} IS NULL)" for name in TABLE_COLUMNS[table]
        )
        char_count_expr = " + ".join(
            f"coalesce(length({name}), 0)" for name in string_cols
        )
        metrics = {
            "header": literal(warehouse.spark.read.text(path).first().value),
            "row_count": "count(*)",
            "empty_fields": f"coalesce(sum({null_count_expr}), 0)",
            "text_chars": f"coalesce(sum({char_count_expr}), 0)",
        }
        return measure(table, read_csv(warehouse.spark, table, path), metrics)

    export_paths = publish_export(tables, warehouse, compression)
    jobs = {
        table: partial(profile_export, table, path)
        for table, path in export_paths.items()
    }
    return union_by_name(run_concurrently(warehouse.spark, jobs).values())
