"""Read and write the CSV format used to export raw tables to other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.schemas import TABLE_COLUMNS, to_ddl

# UTF-8 with a header, quotes escaped by doubling, whitespace preserved, second-precision timestamps.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def build_header_line(table: str) -> str:
    """Return the CSV header line for a table."""
    return ",".join(_get_csv_columns(table))


def write_csv(
    rows: DataFrame, table: str, path: str, compression: str = "none"
) -> None:
    """Write a raw table to a new directory. Nulls and empty strings both become empty fields."""
    export_df = rows.selectExpr(*TABLE_COLUMNS[table]).toDF(*_get_csv_columns(table))
    export_df.write.options(**_CSV_OPTIONS).csv(path, compression=compression)


def read_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a CSV export, allowing multiline fields. Fails on a header mismatch or malformed value."""
    return (
        spark.read.schema(to_ddl(_get_csv_columns(table)))
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
        .toDF(*TABLE_COLUMNS[table])
    )


def _get_csv_columns(table: str) -> dict[str, str]:
    return {name.upper(): data_type for name, data_type in TABLE_COLUMNS[table].items()}
