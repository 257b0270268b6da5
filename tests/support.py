"""Test helpers for building small tables and comparing results with reference SQL or each other."""

import io
import itertools
import math
import re
from contextlib import contextmanager, redirect_stdout
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from holdfast.operators.keys import MAX_INLINE_KEYS_SETTING
from holdfast.operators.skew import HOT_GROUP_ROWS_SETTING
from holdfast.queries.inputs import REPORTING_TIME
from holdfast.queries.statements import statement
from holdfast.sources.filesystem import Folder
from holdfast.sources.schemas import TABLE_COLUMNS, get_id_column, get_table_schema
from holdfast.sources.scratch import BROADCAST_ROWS_SETTING
from holdfast.sources.warehouse import Warehouse

NOW = REPORTING_TIME
TODAY = NOW.date()

# Force large-data code paths on small inputs: disable broadcasts and treat most groups as skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    BROADCAST_ROWS_SETTING: "0",
    HOT_GROUP_ROWS_SETTING: "4",
    MAX_INLINE_KEYS_SETTING: "0",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,4)": pa.decimal128(5, 4),
    "array<float>": pa.list_(pa.float32()),
}


def day(offset):
    """Return the date ``offset`` days from ``TODAY``."""
    return TODAY + timedelta(days=offset)


def ago(days=0, **timedelta_kwargs):
    """Return ``NOW`` minus the given duration."""
    return NOW - timedelta(days=days, **timedelta_kwargs)


def make_arrow_table(table_name, rows):
    """Build an Arrow input table, generating missing IDs and leaving other omitted columns null."""
    columns = TABLE_COLUMNS[table_name]
    id_column = get_id_column(table_name)
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert row.keys() <= columns.keys()
        row = {
            id_column: (
                row_number
                if columns[id_column] == "bigint"
                else f"{table_name}-{row_number:04d}"
            ),
            **row,
        }
        decimal_columns = [
            c for c in row if columns[c].startswith("decimal") and row[c] is not None
        ]
        records.append(
            row | {column: Decimal(str(row[column])) for column in decimal_columns}
        )
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
    )
    return pa.Table.from_pylist(records, schema)


def table(spark, table_name, *rows):
    """Build a DataFrame from partial rows using ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), get_table_schema(table_name)
    )


def write_tables(data_dir, **rows):
    """Write every input table as Parquet, leaving tables with no supplied rows empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, ())),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_by_key(df, key, *columns):
    """Map each unique key to a value (one column), a tuple (several) or the full row (none)."""
    rows = collect_dicts(df)
    assert len({row[key] for row in rows}) == len(rows), f"{key} repeats"
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {
        row[key]: tuple(row[c] for c in columns) if columns else row for row in rows
    }


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(sql)
        columns = [description[0] for description in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates, with a tolerance for floats."""

    def sort_key(row):
        return [repr(round(v, 6) if isinstance(v, float) else v) for v in row.values()]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for column, value in expected_row.items():
            if isinstance(value, float) and isinstance(actual_row[column], float):
                assert math.isclose(
                    actual_row[column], value, rel_tol=1e-10, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert actual_row[column] == value, (column, actual_row, expected_row)


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return _get_explain_output(df)


def capture_plans(build_df):
    """Return the physical plans of the DataFrame returned by ``build_df`` and of every
    intermediate DataFrame it checkpoints or collects."""
    captured_dfs = []

    def spy_on(method_name):
        original_method = getattr(ClassicDataFrame, method_name)

        def wrapper(df, *args):
            captured_dfs.append(df)
            return original_method(df, *args)

        return mock.patch.object(ClassicDataFrame, method_name, wrapper)

    with spy_on("checkpoint"), spy_on("collect"):
        build_df().collect()
    return [_get_explain_output(df) for df in captured_dfs]


def _get_explain_output(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("Initial Plan")[0]


def read_latest_commit(warehouse, table_name):
    """Read the rows written by a table's latest commit."""
    commit_pattern = f"{warehouse.version(table_name):08d}-*"
    files = Path(warehouse.folder.path(table_name)).glob(
        f"{commit_pattern}/**/*.parquet"
    )
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def rewrite_statement_as_of(name, as_of):
    """Return the named SQL statement with its date literals rebased from ``NOW`` to ``as_of``."""
    shifted_dates = {
        NOW: as_of,
        TODAY: as_of.date(),
        ago(30): as_of - timedelta(days=30),
    }
    replacements = {f"'{old}'": f"'{new}'" for old, new in shifted_dates.items()}
    replacements[f"{NOW.year} - "] = f"{as_of.year} - "
    return re.sub(
        "|".join(replacements), lambda match: replacements[match[0]], statement(name)
    )


@contextmanager
def opened_files():
    """Capture the input files of every warehouse scan planned within the context."""
    original_scan, files = Warehouse._scan, set()

    def scan_spy(*args):
        df = original_scan(*args)
        files.update(df.inputFiles())
        return df

    with mock.patch.object(Warehouse, "_scan", scan_spy):
        yield files


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(table_name, after=0):
    """Simulate a job failure between writing a table's data files and its commit marker.
    The first ``after`` commits are allowed to succeed."""
    original_create = Folder.create
    commit_counter = itertools.count()

    def create_or_fail(folder, relative_path, text=""):
        if relative_path.startswith(f"{table_name}/") and next(commit_counter) >= after:
            raise Stopped(relative_path)
        original_create(folder, relative_path, text)

    with mock.patch.object(Folder, "create", create_or_fail):
        yield
