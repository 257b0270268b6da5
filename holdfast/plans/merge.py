"""Merge an incremental extract into the raw tables and refresh downstream tables."""

from __future__ import annotations

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame

from holdfast.learning.embeddings import Embedder
from holdfast.operators.keys import KeySet
from holdfast.operators.merge import Extract
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.plans.embed import get_searchable_calls, sync_vectors
from holdfast.plans.enrich import reenrich_parties
from holdfast.plans.index import reindex_party_vectors, reindex_parties
from holdfast.plans.parallel import run_concurrently
from holdfast.plans.reports import combine_table_counts, measure
from holdfast.plans.serve import published, refresh_parties, expand_to_household_members
from holdfast.sources.schemas import RAW_TABLES, get_table_schema
from holdfast.sources.scratch import materialize
from holdfast.sources.staging import latest_rows
from holdfast.sources.tables import Tables
from holdfast.sources.warehouse import Warehouse


def parse_staged_extract(lines: DataFrame) -> Extract:
    """Parse staged lines into an extract, keeping the last valid line for each ID."""
    return Extract({table: latest_rows(lines, table) for table in RAW_TABLES})


def merge_extract(
    current_tables: Tables, extract: Extract, warehouse: Warehouse
) -> Tables:
    """Merge an extract into the raw tables, and return them overlaid on ``current_tables``.

    For bucketed tables, only the buckets containing the extract's keys are rewritten.
    """

    def merge_table(table: str) -> DataFrame:
        target_table = layout.raw(table)
        if not warehouse.exists(target_table):
            return warehouse.publish(
                target_table, extract.merged_into(current_tables, table)
            )
        warehouse.replace(
            target_table, extract.replaced_keys(table), extract.new_rows(table)
        )
        return warehouse.read(target_table, get_table_schema(table))

    jobs = {table: partial(merge_table, table) for table in RAW_TABLES}
    return ChainMap(run_concurrently(warehouse.spark, jobs), current_tables)


def build_merge_report(before: Tables, after: Tables, extract: Extract) -> DataFrame:
    """Count each raw table's rows before and after a merge, and the rows removed and inserted."""
    counts = []
    for table in RAW_TABLES:
        keys = extract.replaced_keys(table)
        replaced_keys = keys.rows.selectExpr("*", "TRUE AS replaced")
        key_counts = (
            before[table]
            .groupBy(*keys.columns)
            .count()
            .join(replaced_keys, keys.columns, "left")
        )
        before_metrics = {
            "rows_before": "sum(count)",
            "rows_removed": "sum(IF(replaced, count, 0))",
        }
        counts.append(measure(table, key_counts, before_metrics))
        counts.append(measure(table, after[table], {"rows_after": "count(*)"}))
    return combine_table_counts(counts).selectExpr(
        "table_name",
        "rows_before",
        "rows_removed",
        "rows_after - rows_before + rows_removed AS rows_inserted",
        "rows_after",
    )


def refresh_after_merge(
    merged_book: Book,
    extract: Extract,
    warehouse: Warehouse,
    embedder: Embedder | None = None,
) -> KeySet:
    """Incrementally refresh all published downstream tables after a merge.

    Updates the enrichment store and the curated and serving tables, then runs ``refresh_search``.
    Only rows for the affected parties and their previous and current household members are
    replaced, since offers depend on the household's holdings. Returns the affected parties.
    """
    replies = merged_book.tables["model_replies"]
    as_of = merged_book.as_of
    if warehouse.exists(layout.ENRICHED_CALLS):
        enriched_calls = reenrich_parties(
            extract.parties, merged_book.interactions, replies, warehouse, as_of
        )
        merged_book = merged_book.using(enriched_calls=enriched_calls)

    parties = affected_parties = extract.affected_parties(merged_book.tables["parties"])
    if names := published(warehouse):
        if {"customer_360", "recommendations"} <= set(names):
            parties = expand_to_household_members(
                affected_parties, merged_book, warehouse
            )
        refresh_parties(merged_book.restricted_to(parties), parties, warehouse, names)
    refresh_search(merged_book, extract, warehouse, embedder)
    return affected_parties


def refresh_search(
    book: Book, extract: Extract, warehouse: Warehouse, embedder: Embedder | None = None
) -> None:
    """Apply an extract to the full-text index, vector store and vector index, if they exist."""
    parties = extract.parties
    interactions = extract.new_rows("interactions")
    if warehouse.exists(layout.TERM_INDEX):
        reindex_parties(parties, interactions, warehouse)
    if warehouse.exists(layout.CALL_VECTORS):
        sync_vectors(parties, interactions, warehouse, embedder)
    if warehouse.exists(layout.VECTOR_INDEX):
        interactions = materialize(interactions)
        replies = KeySet(interactions, "interaction_id").pick(
            book.tables["model_replies"]
        )
        extract_book = Book(
            {"interactions": interactions, "model_replies": replies}, book.as_of
        )
        reindex_party_vectors(
            parties, get_searchable_calls(extract_book, warehouse, parties), warehouse
        )
