"""Per-table metrics for job reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from holdfast.functions.expressions import alias_expressions, literal, named
from holdfast.operators.rows import union_by_name


def measure(table_name: str, df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Return a single row with the table name and ``metrics`` aggregated over ``df``."""
    return df.selectExpr(
        f"{literal(table_name)} AS table_name", *alias_expressions(metrics)
    )


def combine_table_counts(counts: Iterable[DataFrame]) -> DataFrame:
    """Sum counts from several sources into one row per ``table_name``. Missing counts become 0."""
    combined_df = union_by_name(counts)
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in combined_df.columns
        if name != "table_name"
    }
    return combined_df.groupBy("table_name").agg(*named(sum_exprs))
