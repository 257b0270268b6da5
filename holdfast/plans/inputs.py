"""Resolve the input tables of a scheduled job."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from holdfast.operators.keys import KeySet
from holdfast.plans import layout
from holdfast.plans.enrich import read_all_replies
from holdfast.sources.filesystem import Folder
from holdfast.sources.schemas import TABLE_COLUMNS, get_table_schema
from holdfast.sources.tables import KeyedTables, empty_table, read_table
from holdfast.sources.warehouse import MissingTable, Warehouse

# A new book starts without these tables.
_OPTIONAL_TABLES = ("model_replies", "action_log")


class CurrentTables(KeyedTables):
    """The current input tables. Each is read from the warehouse if a job has loaded, merged or
    appended to it, and otherwise from the Parquet table in ``data_dir``."""

    def __init__(self, warehouse: Warehouse, data_dir: str | None = None) -> None:
        self._warehouse = warehouse
        self._data_dir = data_dir

    def __getitem__(self, table: str) -> DataFrame:
        if table == "model_replies":
            return read_all_replies(self._delivered(table), self._warehouse)
        if self._warehouse.exists(_table_path(table)):
            return self._warehouse.read(_table_path(table), get_table_schema(table))
        return self._delivered(table)

    def __contains__(self, table: object) -> bool:
        return table in TABLE_COLUMNS

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_COLUMNS)

    def __len__(self) -> int:
        return len(TABLE_COLUMNS)

    def lookup(self, table: str, keys: KeySet) -> DataFrame:
        """Return the rows matching ``keys``, pruning buckets if the table is bucketed by them."""
        if self._warehouse.exists(_table_path(table)):
            return self._warehouse.lookup(
                _table_path(table), keys, get_table_schema(table)
            )
        return keys.pick(self[table])

    def adopt(self, table: str, buckets: int | None = None) -> None:
        """Copy a raw table or the action log into the warehouse if absent, so appends extend it.
        If ``buckets`` is set, bucket it by ``party_id`` (``household_id`` for households).
        """
        if not self._warehouse.exists(_table_path(table)) and self._is_delivered(table):
            bucket_key = "household_id" if table == "households" else "party_id"
            self._warehouse.publish(
                _table_path(table), self._delivered(table), None, buckets, bucket_key
            )

    def _is_delivered(self, table: str) -> bool:
        spark = self._warehouse.spark
        return bool(self._data_dir) and Folder(spark, self._data_dir).exists(
            f"{table}.parquet"
        )

    def _delivered(self, table: str) -> DataFrame:
        spark = self._warehouse.spark
        if self._is_delivered(table):
            return read_table(spark, self._data_dir, table)
        if table in _OPTIONAL_TABLES:
            return empty_table(spark, get_table_schema(table))
        raise MissingTable(
            f"{table} is neither in the warehouse nor in the data folder"
        )


def _table_path(table: str) -> str:
    return layout.ACTION_LOG if table == "action_log" else layout.raw(table)
