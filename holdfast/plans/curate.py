"""Publish the curated layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import any_of
from holdfast.operators.rows import union_by_name
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.plans.parallel import publish_concurrently
from holdfast.plans.reports import measure
from holdfast.sources.warehouse import Warehouse

_CURATED_NAMES = (
    "customers",
    "policies",
    "claims",
    "billing",
    "web_sessions",
    "quotes",
    "interactions",
)
CURATED_TABLES = {name: layout.curated(f"curated_{name}") for name in _CURATED_NAMES}


def publish_curated(book: Book, warehouse: Warehouse) -> Book:
    """Overwrite the seven curated tables and return a book backed by them."""
    tables = {path: getattr(book, name) for name, path in CURATED_TABLES.items()}
    published = publish_concurrently(warehouse, tables)
    return book.using(
        **{name: published[path] for name, path in CURATED_TABLES.items()}
    )


def build_curated_report(book: Book) -> DataFrame:
    """Return the row, distinct party and flagged row counts for each curated table."""

    def build_table_report(name: str) -> DataFrame:
        df = getattr(book, name)
        flag_columns = [
            column for column, data_type in df.dtypes if data_type == "boolean"
        ]
        measures = {
            "row_count": "count(*)",
            "party_count": "count(DISTINCT party_id)",
            "flagged_rows": f"count_if({any_of(flag_columns)})",
        }
        return measure(f"curated_{name}", df, measures)

    return union_by_name(map(build_table_report, CURATED_TABLES))
