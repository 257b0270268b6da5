"""Column-level reconciliation of restored raw tables against their source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import literal, named, explode_records
from holdfast.operators.rows import union_by_name
from holdfast.sources.schemas import TABLE_COLUMNS, RAW_TABLES
from holdfast.sources.tables import Tables, create_small_table

_COLUMN_KEY_TYPES = {"table_name": "string", "column_name": "string"}
_TABLE_COLUMN_PAIRS = [
    (table, column) for table in RAW_TABLES for column in TABLE_COLUMNS[table]
]
_DIGEST_THRESHOLD_BYTES = 64


def reconcile_columns(
    source: Tables, restored: Tables, rejects: DataFrame
) -> DataFrame:
    """Return one row per raw table column, with the table's loaded and rejected row counts.

    ``null_values`` and ``multiline_values`` are counted on the restored column.
    ``unmatched_values`` counts the source values left after a null-safe, one-to-one match with the
    restored values. To reduce shuffle size, values are pre-aggregated, long values are hashed, and
    columns are identified by index.
    """
    tables_by_flag = {"TRUE": restored, "FALSE": source}
    values = union_by_name(
        _unpivot_values(tables[table], table).selectExpr("*", f"{flag} AS is_restored")
        for flag, tables in tables_by_flag.items()
        for table in RAW_TABLES
    )
    value_counts = values.groupBy("number", "value", "is_multiline").agg(
        *named(
            {"loaded": "count_if(is_restored)", "exported": "count_if(NOT is_restored)"}
        )
    )
    column_records = [
        dict(zip(_COLUMN_KEY_TYPES, pair), number=index)
        for index, pair in enumerate(_TABLE_COLUMN_PAIRS)
    ]
    reject_counts = rejects.groupBy(*named({"table_name": "target_table"})).count()
    columns_df = create_small_table(
        rejects.sparkSession, column_records, {**_COLUMN_KEY_TYPES, "number": "int"}
    )
    metric_exprs = {
        "rows_loaded": "loaded",
        "rows_rejected": "count",
        "null_values": "IF(value IS NULL, loaded, 0)",
        "multiline_values": "IF(is_multiline, loaded, 0)",
        "unmatched_values": "greatest(exported - loaded, 0)",
    }
    agg_exprs = {
        name: f"coalesce(sum({expr}), 0)" for name, expr in metric_exprs.items()
    }
    all_counts = union_by_name(
        [value_counts, columns_df.join(reject_counts, "table_name", "left")]
    )
    column_metrics = all_counts.groupBy("number").agg(*named(agg_exprs))
    return columns_df.join(column_metrics, "number").select(
        *_COLUMN_KEY_TYPES, *agg_exprs
    )


def _unpivot_values(df: DataFrame, table: str) -> DataFrame:
    records = (
        {
            "number": literal(_TABLE_COLUMN_PAIRS.index((table, column))),
            "text": f"string({column})",
        }
        for column in TABLE_COLUMNS[table]
    )
    value_expr = f"IF(octet_length(text) < {_DIGEST_THRESHOLD_BYTES}, binary(text), unhex(sha2(text, 256)))"
    return df.selectExpr(explode_records(records)).selectExpr(
        "number",
        f"{value_expr} AS value",
        r"contains(text, '\n') OR contains(text, '\r') AS is_multiline",
    )
