"""Parse staged CSV lines into typed rows, or into rejected records with a reason.

The staged lines table has ``line_id`` (increasing in arrival order), ``target_table``,
``file_name``, ``line_no`` and ``line_text``. Lines are validated independently, so an invalid line
never affects the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.csv_fields import (
    split_fields,
    has_unbalanced_quotes,
    is_malformed,
    cast_field,
)
from holdfast.functions.expressions import (
    alias_expressions,
    evaluate_once,
    case_when,
    literal,
    named,
    is_in,
    record,
)
from holdfast.sources.schemas import (
    TABLE_COLUMNS,
    MAX_LENGTHS,
    RAW_TABLES,
    REQUIRED_KEYS,
    get_id_column,
)
from holdfast.sources.scratch import new_scratch_path

LINE_COLUMNS = tuple(TABLE_COLUMNS["staged_lines"])
REJECT_COLUMNS = {
    **TABLE_COLUMNS["staged_lines"],
    "reason": "string",
    "column_name": "string",
}

_FIELDS_EXPR = split_fields("line_text")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Split and validate all raw tables' data lines once, and store them partitioned by table.

    Valid lines keep their ``fields``; invalid lines keep their text and a ``fault``. The functions
    below accept the result in place of staged lines and then skip validation.
    """
    result_expr = record({"fields": "fields", "fault": _error_by_table_expr()})
    validated_df = (
        _filter_data_lines(lines, RAW_TABLES)
        .selectExpr(*LINE_COLUMNS, f"inline({_bind_fields(result_expr)})")
        .withColumns(
            {
                "fields": expr("IF(fault IS NULL, fields, NULL)"),
                "line_text": expr("IF(fault IS NULL, NULL, line_text)"),
            }
        )
    )
    scratch_path = new_scratch_path(lines.sparkSession, "checked-lines")
    validated_df.write.partitionBy("target_table").parquet(
        scratch_path, compression="zstd"
    )
    return lines.sparkSession.read.schema(validated_df.schema).parquet(scratch_path)


def typed_rows(lines: DataFrame, table: str, *line_columns: str) -> DataFrame:
    """Parse a table's valid lines into its schema, with any ``line_columns`` selected first."""
    cast_exprs = {
        name: cast_field(_field_expr(table, name), data_type)
        for name, data_type in TABLE_COLUMNS[table].items()
    }
    if "fault" in lines.columns:
        valid_df = lines.filter(f"target_table = {literal(table)} AND fault IS NULL")
    else:
        split_df = _filter_data_lines(lines, [table]).selectExpr(
            "*", f"{evaluate_once(_FIELDS_EXPR)} AS fields"
        )
        valid_df = split_df.filter(f"{_first_error_expr(table)} IS NULL")
    return valid_df.selectExpr(*line_columns, *alias_expressions(cast_exprs))


def latest_rows(lines: DataFrame, table: str) -> DataFrame:
    """Deduplicate a table by id, keeping the last valid line to arrive."""
    id_column, *value_columns = TABLE_COLUMNS[table]
    return (
        typed_rows(lines, table, "line_id")
        .groupBy(id_column)
        .agg(*named({"latest": f"max_by(struct({', '.join(value_columns)}), line_id)"}))
        .select(id_column, "latest.*")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid data lines of all raw tables, with the reason and the failing column."""
    if "fault" not in lines.columns:
        error_expr = f"explode({_bind_fields(_error_by_table_expr())}) AS fault"
        lines = _filter_data_lines(lines, RAW_TABLES).selectExpr(
            *LINE_COLUMNS, error_expr
        )
    return lines.filter("fault IS NOT NULL").selectExpr(*LINE_COLUMNS, "fault.*")


def _bind_fields(expression: str) -> str:
    """Return SQL for a single-element array of ``expression`` over the line's ``fields``."""
    # The lambda stops codegen from putting all tables' checks in one method too large to compile.
    return f"transform(array({_FIELDS_EXPR}), fields -> {expression})"


def _error_by_table_expr() -> str:
    return case_when(
        (f"target_table = {literal(t)}", _first_error_expr(t)) for t in RAW_TABLES
    )


def _filter_data_lines(lines: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Return the lines for the given tables, excluding headers and blank lines."""
    return lines.filter(
        f"{is_in('target_table', tables)} AND line_no <> 1 AND trim(line_text) <> ''"
    )


def _field_expr(table: str, column: str) -> str:
    """Return SQL that reads a field by position. Missing fields are null; extras are ignored."""
    return f"get(fields, {list(TABLE_COLUMNS[table]).index(column)})"


def _first_error_expr(table: str) -> str:
    """Return SQL for a struct of the first error's reason and column, or null for a valid line."""
    checks = [(has_unbalanced_quotes("line_text"), "BAD_QUOTING", None)]
    for column, data_type in TABLE_COLUMNS[table].items():
        value_expr = _field_expr(table, column)
        if data_type != "string":
            checks.append((is_malformed(value_expr, data_type), "BAD_VALUE", column))
        elif column in MAX_LENGTHS:
            checks.append(
                (f"length({value_expr}) > {MAX_LENGTHS[column]}", "BAD_VALUE", column)
            )
    for column in (get_id_column(table), *REQUIRED_KEYS.get(table, ())):
        checks.append((f"{_field_expr(table, column)} IS NULL", "MISSING_KEY", column))
    return case_when(
        (
            condition,
            record(
                {"reason": literal(reason), "column_name": f"string({literal(column)})"}
            ),
        )
        for condition, reason, column in checks
    )
