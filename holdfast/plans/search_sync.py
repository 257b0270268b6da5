"""Incrementally sync the search indexes and vector store with the interactions table.

Changes are processed per interaction rather than per party, so the cost of a new call does not
depend on account size. Each table checkpoints the versions at which it was last in sync with its
sources. An interaction is examined if its source or target rows have changed since that checkpoint.
This also covers writes from merges and interrupted runs. Only actual differences are written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.learning.embeddings import Embedder
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import union_by_name
from holdfast.plans import embed, index, layout
from holdfast.plans.book import Book
from holdfast.plans.changes import VersionCheckpoint
from holdfast.plans.enrich import STORE_SCHEMA
from holdfast.plans.follow import RAW_INTERACTIONS
from holdfast.plans.parallel import run_concurrently
from holdfast.search.keyword import DOCUMENT_KEY, INDEX_COLUMNS
from holdfast.sources.schemas import to_ddl, get_table_schema
from holdfast.sources.warehouse import Schema, Warehouse

_ID_SCHEMA = "party_id string, interaction_id string"
_CALL_SCHEMA = f"{_ID_SCHEMA}, channel string, transcript_text string"
_INTERACTION_SCHEMA = get_table_schema("interactions")


class SyncStats(NamedTuple):
    """Counts of interactions ``examined`` and ``changed`` while syncing one table."""

    examined: int
    changed: int


@dataclass(frozen=True)
class _DerivedTable:
    """A ``table`` derived from interactions and maintained incrementally.

    ``watched`` maps the table and its sources to the columns used for change detection. ``renew``
    runs a full refresh. ``update`` refreshes the given keys from their interactions and returns
    the number changed.
    """

    table: str
    watched: Mapping[str, Schema]
    renew: Callable[[DataFrame], object]
    update: Callable[[KeySet, DataFrame], int]

    def catch_up(self, warehouse: Warehouse) -> SyncStats | None:
        checkpoint_location = layout.progress(self.table)
        start_versions = VersionCheckpoint.of(warehouse, self.watched)
        checkpoint = VersionCheckpoint.parse(
            warehouse.last_batch(checkpoint_location) or "", self.watched
        )
        if checkpoint and not start_versions.moved_since(checkpoint):
            return SyncStats(0, 0)
        if checkpoint and checkpoint.is_readable(warehouse):
            keys, interactions = self._changes(
                checkpoint, start_versions.moved_since(checkpoint), warehouse
            )
            stats = SyncStats(
                keys.count(), self.update(keys, interactions) if keys.count() else 0
            )
        else:
            self.renew(warehouse.read(RAW_INTERACTIONS, _INTERACTION_SCHEMA))
            stats = None
        # Concurrent source writes may have been only partly processed. If there were any,
        # checkpoint the start versions so that the next run examines them again.
        end_versions = VersionCheckpoint.of(warehouse, self.watched)
        next_checkpoint = (
            end_versions
            if set(end_versions.moved_since(start_versions)) <= {self.table}
            else start_versions
        )
        warehouse.publish_files(
            checkpoint_location, lambda _: None, str(next_checkpoint)
        )
        return stats

    def _changes(
        self,
        checkpoint: VersionCheckpoint,
        changed_tables: list[str],
        warehouse: Warehouse,
    ) -> tuple[KeySet, DataFrame]:
        """Return the interaction keys changed since the checkpoint, and their current rows."""
        changes = (
            checkpoint.changed_keys(warehouse, t, self.watched[t], *DOCUMENT_KEY)
            for t in changed_tables
        )
        keys = KeySet(union_by_name(changes), *DOCUMENT_KEY)
        appended_df = warehouse.appended_since(
            RAW_INTERACTIONS, checkpoint.versions[RAW_INTERACTIONS], _INTERACTION_SCHEMA
        )
        if appended_df is None:
            return keys, warehouse.lookup(RAW_INTERACTIONS, keys, _INTERACTION_SCHEMA)
        # Redelivered interactions are duplicates, so only look up keys not in the appended rows.
        missing_keys = KeySet(
            keys.rows.subtract(appended_df.select(*DOCUMENT_KEY).distinct())
        )
        if not missing_keys.count():
            return keys, appended_df
        return keys, union_by_name(
            [
                appended_df,
                warehouse.lookup(RAW_INTERACTIONS, missing_keys, _INTERACTION_SCHEMA),
            ]
        )


def sync_indexes(
    book: Book, warehouse: Warehouse, embedder: Embedder | None = None
) -> dict[str, SyncStats | None]:
    """Sync both search indexes with the warehouse's interactions, and return stats per table.

    Handles inserted, updated, reassigned and deleted interactions, whichever job wrote them. A
    late-arriving reply is picked up once its call is in the enrichment store. If a vector store
    exists, changed calls are re-embedded, and new calls are embedded unless their reply has a
    usable vector.

    A table is fully refreshed, and reported as None, on the first run or if directories read by
    the previous run have been deleted. An interrupted run is recovered by the next one.
    """
    warehouse.require(RAW_INTERACTIONS)

    def build_book(interactions: DataFrame, keys: KeySet | None = None) -> Book:
        replies = book.tables["model_replies"]
        if keys:
            replies = KeySet(keys.rows, "interaction_id").pick(replies)
        return Book(
            {"interactions": interactions, "model_replies": replies}, book.as_of
        )

    def reembed(keys: KeySet | None, interactions: DataFrame) -> int:
        return embed.reconcile_vectors(
            build_book(interactions, keys), warehouse, embedder, keys
        )

    def get_call_vectors(
        interactions: DataFrame, keys: KeySet | None = None
    ) -> DataFrame:
        return embed.get_searchable_calls(
            build_book(interactions, keys), warehouse, keys
        )

    term_index = _DerivedTable(
        layout.TERM_INDEX,
        {
            RAW_INTERACTIONS: f"{_ID_SCHEMA}, summary string",
            layout.TERM_INDEX: to_ddl(INDEX_COLUMNS),
        },
        renew=partial(index.rebuild_term_index, warehouse=warehouse),
        update=partial(index.reindex_documents, warehouse=warehouse),
    )
    vector_store = _DerivedTable(
        layout.CALL_VECTORS,
        {
            RAW_INTERACTIONS: f"{_CALL_SCHEMA}, summary string",
            layout.CALL_VECTORS: f"{_ID_SCHEMA}, texts bigint",
        },
        renew=partial(reembed, None),
        update=reembed,
    )
    vector_index = _DerivedTable(
        layout.VECTOR_INDEX,
        {
            RAW_INTERACTIONS: _CALL_SCHEMA,
            layout.ENRICHED_CALLS: STORE_SCHEMA,
            layout.CALL_VECTORS: embed.VECTOR_STORE_SCHEMA,
            layout.VECTOR_INDEX: f"{_ID_SCHEMA}, unit array<double>",
        },
        renew=lambda df: index.build_vector_index(get_call_vectors(df), warehouse),
        update=lambda keys, df: index.reindex_call_vectors(
            keys, get_call_vectors(df, keys), warehouse
        ),
    )

    def sync_sequentially(*tables: _DerivedTable) -> dict[str, SyncStats | None]:
        return {derived.table: derived.catch_up(warehouse) for derived in tables}

    vector_tables = (
        (vector_store, vector_index)
        if warehouse.exists(layout.CALL_VECTORS)
        else (vector_index,)
    )
    jobs = {
        "words": partial(sync_sequentially, term_index),
        "meaning": partial(sync_sequentially, *vector_tables),
    }
    results = run_concurrently(warehouse.spark, jobs)
    return results["words"] | results["meaning"]
