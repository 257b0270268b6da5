"""Input tables stored as Parquet in a single directory."""

from __future__ import annotations

from abc import abstractmethod
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.expressions import literal, explode_records
from holdfast.operators.keys import KeySet
from holdfast.sources.schemas import TABLE_COLUMNS, to_ddl, get_table_schema

Tables = Mapping[str, DataFrame]


class KeyedTables(Tables):
    """Tables that support key lookups without a full scan."""

    @abstractmethod
    def lookup(self, table: str, keys: KeySet) -> DataFrame:
        """Return the table's rows that match the given keys."""


def lookup_by_keys(tables: Tables, table: str, keys: KeySet) -> DataFrame:
    """Return the table's rows that match the given keys, using a key lookup where supported."""
    while isinstance(tables, ChainMap):
        tables = next((layer for layer in tables.maps if table in layer), {})
    if isinstance(tables, KeyedTables):
        return tables.lookup(table, keys)
    return keys.pick(tables[table])


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(get_table_schema(table)).parquet(
        f"{folder}/{table}.parquet"
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from the query plan."""
    return spark.createDataFrame([], schema).limit(0)


def create_small_table(
    spark: SparkSession,
    rows: Sequence[Mapping[str, object]],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Create a DataFrame from a few report or model rows and a ``{column: type}`` mapping."""
    if not rows:
        return empty_table(spark, to_ddl(column_types))
    row_exprs = (
        {
            name: f"CAST({literal(row[name])} AS {data_type})"
            for name, data_type in column_types.items()
        }
        for row in rows
    )
    return spark.range(1, numPartitions=1).selectExpr(explode_records(row_exprs))


class ParquetTables(Tables):
    """The input tables in a directory, keyed by name. Tables are loaded lazily, so only those
    that a job reads have to exist."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = read_table(self._spark, self._folder, table)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_COLUMNS)

    def __len__(self) -> int:
        return len(TABLE_COLUMNS)
