"""Rebuild every warehouse layer from staged lines."""

from __future__ import annotations

from collections import ChainMap
from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.operators.validation import validate_keys
from holdfast.plans import layout
from holdfast.plans.act import with_warehouse_action_log
from holdfast.plans.book import Book, BusinessRules
from holdfast.plans.curate import CURATED_TABLES, publish_curated
from holdfast.plans.embed import get_searchable_calls
from holdfast.plans.enrich import replace_enrichment
from holdfast.plans.index import build_vector_index, rebuild_term_index
from holdfast.plans.load import route_staged_lines
from holdfast.plans.parallel import publish_concurrently, run_concurrently
from holdfast.plans.serve import publish_layer
from holdfast.sources.schemas import RAW_TABLES
from holdfast.sources.staging import latest_rows
from holdfast.sources.tables import Tables
from holdfast.sources.warehouse import Warehouse


def rebuild_warehouse(
    lines: DataFrame,
    history_tables: Tables,
    warehouse: Warehouse,
    as_of: datetime,
    rules: BusinessRules = BusinessRules(),
) -> Book:
    """Load, validate, curate, enrich, score and recommend, and return the published book.

    Lines are deduplicated by ID, keeping the last. Key violations are reported but do not fail the
    build. ``history_tables`` supplies the tables that extracts lack: ``model_replies``, and
    ``action_log`` if the warehouse has none yet. All other tables are overwritten, so the job is
    safe to rerun.
    """
    loaded = publish_concurrently(warehouse, route_staged_lines(lines, latest_rows))
    raw_tables = {table: loaded[layout.raw(table)] for table in RAW_TABLES}
    book = Book(
        ChainMap(raw_tables, with_warehouse_action_log(history_tables, warehouse)),
        as_of,
        rules,
    )

    replies = history_tables["model_replies"]
    results = run_concurrently(
        warehouse.spark,
        {
            "validation": lambda: warehouse.publish(
                layout.KEY_VALIDATION, validate_keys(raw_tables)
            ),
            "calls": lambda: replace_enrichment(
                raw_tables["interactions"], replies, warehouse, as_of
            ),
            "book": lambda: publish_curated(book, warehouse),
        },
    )
    if warehouse.exists(layout.TERM_INDEX):
        rebuild_term_index(raw_tables["interactions"], warehouse)
    if warehouse.exists(layout.VECTOR_INDEX):
        build_vector_index(get_searchable_calls(book, warehouse), warehouse)
    book = results["book"].using(enriched_calls=results["calls"])
    return publish_layer(book, warehouse, unchanged=CURATED_TABLES)
