"""Union, filter and replace rows. ``keys`` is a ``KeySet`` or a DataFrame of key columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame

from holdfast.operators.keys import KeySet


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def rows_with(rows: DataFrame, keys: KeySet | DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``."""
    return KeySet.of(keys).pick(rows)


def rows_without(rows: DataFrame, keys: KeySet | DataFrame) -> DataFrame:
    """Return the rows whose key is null or not in ``keys``."""
    return KeySet.of(keys).drop(rows)


def replace_rows(
    rows: DataFrame, keys: KeySet | DataFrame, replacements: DataFrame
) -> DataFrame:
    """Replace rows matching ``keys`` with ``replacements``, deleting keys with no replacement."""
    return rows_without(rows, keys).unionByName(replacements)


def find_missing_rows(
    rows: DataFrame, other_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Return rows missing from ``other_df``. Assumes unique ``join_keys``, so there is no skew."""
    return rows.join(other_df.select(*join_keys), list(join_keys), "left_anti").select(
        *rows.columns
    )
