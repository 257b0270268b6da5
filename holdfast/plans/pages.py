"""Serve customer pages from tables bucketed for lookup by party."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.operators.keys import NUM_KEY_BUCKETS, KeySet
from holdfast.operators.pages import page_items
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.plans.serve import publish_layer
from holdfast.plans.worklist import read_worklist
from holdfast.sources.tables import create_small_table
from holdfast.sources.warehouse import Warehouse

PARTIES_PER_BUCKET = 100_000

_MIN_BUCKETS = 16
_PAGE_TABLES = {
    "customers": layout.CUSTOMER_360,
    "worklist": layout.WORKLIST,
    "call_sentiment": layout.CALL_SENTIMENT,
    "timeline": layout.TIMELINE,
    "recommendations": layout.RECOMMENDATIONS,
}


def publish_pages(book: Book, warehouse: Warehouse) -> None:
    """Publish the five customer page tables for the whole book, bucketed by party.

    The bucketing is preserved across nightly runs, merges and compaction.
    """
    estimated_buckets = book.tables["parties"].count() // PARTIES_PER_BUCKET
    num_buckets = min(
        max(1 << estimated_buckets.bit_length(), _MIN_BUCKETS), NUM_KEY_BUCKETS
    )
    # Materialize the parsed replies: scores, blocks, proposals and call sentiment all read them.
    book = book.with_readings_stored()
    publish_layer(
        book, warehouse, ("timeline", "call_sentiment", "worklist"), buckets=num_buckets
    )


def has_page_tables(warehouse: Warehouse) -> bool:
    """Return whether all customer page tables have been published."""
    return all(map(warehouse.exists, _PAGE_TABLES.values()))


def read_published(
    warehouse: Warehouse, table: str, parties: KeySet | None = None
) -> DataFrame:
    """Read a published table, optionally filtered to ``parties``. The worklist includes ranks."""
    if table == layout.WORKLIST:
        return read_worklist(warehouse, parties)
    return warehouse.lookup(table, parties) if parties else warehouse.read(table)


def read_page_tables(
    warehouse: Warehouse, parties: KeySet | None = None
) -> dict[str, DataFrame]:
    """Read the published customer page tables, optionally filtered to ``parties``."""
    return {
        name: read_published(warehouse, table, parties)
        for name, table in _PAGE_TABLES.items()
    }


def read_customer_pages(warehouse: Warehouse, parties: str | DataFrame) -> DataFrame:
    """Return ``page_items`` for one party or each ``party_id`` in a DataFrame, without rescoring.

    Reads are pruned to the parties' buckets and, within those, to the data pages that may match.
    """
    if isinstance(parties, str):
        parties = create_small_table(
            warehouse.spark, [{"party_id": parties}], {"party_id": "string"}
        )
    party_keys = KeySet(parties, "party_id")
    return page_items(party_keys.rows, **read_page_tables(warehouse, party_keys))
