"""Narrow tables, bucketed by key and maintained incrementally from a large history table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.operators.keys import KeySet
from holdfast.operators.rollups import TEXT_COLUMNS, as_activity
from holdfast.operators.rows import union_by_name
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.plans.changes import VersionCheckpoint, fingerprint
from holdfast.sources.schemas import TABLE_COLUMNS, to_ddl, get_table_schema
from holdfast.sources.warehouse import Schema, Warehouse

RAW_INTERACTIONS = layout.raw("interactions")


@dataclass(frozen=True)
class IncrementalView:
    """A ``table`` that materializes ``combine(extract(rows))`` over all rows of its ``source``.

    ``combine`` must process each ``key`` independently and accept its own output unioned with newly
    extracted rows. ``seed`` supplies additional rows stored outside the source. Each write records
    the source version it has processed, so an interrupted job never double-counts rows. When source
    rows are replaced, the changed keys are recomputed from the source. The table is fully rebuilt
    if the source was republished, the clock moved backwards, or ``basis``, which represents all
    other dependencies, has changed.
    """

    table: str
    key: str
    source: str
    schema: Schema
    extract: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    basis: object = None
    seed: Callable[[], list[DataFrame]] = list

    def catch_up(self, warehouse: Warehouse, as_of: datetime) -> None:
        """Apply all source changes since the last refresh."""
        basis_hash = fingerprint(self.basis)
        timestamp = f"{as_of:%Y%m%d%H%M%S%f}"
        checkpoint = VersionCheckpoint.of(warehouse, [self.source])
        last_checkpoint = None
        batch_name = (
            f"{basis_hash}-{timestamp}-{checkpoint}-{warehouse.version(self.table)}"
        )
        if last_batch := warehouse.last_batch(self.table):
            last_basis_hash, last_timestamp, last_checkpoint_text, _ = last_batch.split(
                "-"
            )
            if last_basis_hash == basis_hash and last_timestamp <= timestamp:
                last_checkpoint = VersionCheckpoint.parse(
                    last_checkpoint_text, [self.source]
                )
        if last_checkpoint and not checkpoint.moved_since(last_checkpoint):
            return
        if last_checkpoint and (
            update := self._update_since(last_checkpoint, warehouse)
        ):
            keys, rows = update
            warehouse.replace(self.table, keys, self.combine(rows), batch_name)
        else:
            rows = self.extract(
                union_by_name([warehouse.read(self.source, self.schema), *self.seed()])
            )
            buckets = max(
                map(warehouse.fitting_buckets, (RAW_INTERACTIONS, layout.CUSTOMER_360))
            )
            warehouse.publish(
                self.table, self.combine(rows), batch_name, buckets, self.key
            )

    def _update_since(
        self, checkpoint: VersionCheckpoint, warehouse: Warehouse
    ) -> tuple[KeySet, DataFrame] | None:
        """Return the changed keys and their rows to combine, or None to request a full rebuild."""
        version = checkpoint.versions[self.source]
        if (
            appended := warehouse.appended_since(self.source, version, self.schema)
        ) is not None:
            keys = KeySet(added := self.extract(appended), self.key)
            return keys, union_by_name([warehouse.lookup(self.table, keys), added])
        if warehouse.snapshot_version(
            self.source
        ) > version or not checkpoint.is_readable(warehouse):
            return None
        keys = KeySet(
            checkpoint.changed_keys(warehouse, self.source, self.schema, self.key),
            self.key,
        )
        source_dfs = [
            warehouse.lookup(self.source, keys, self.schema),
            *map(keys.pick, self.seed()),
        ]
        return keys, self.extract(union_by_name(source_dfs))


def follow_activity(book: Book, warehouse: Warehouse) -> None:
    """Incrementally refresh each party's activity rollup from the warehouse's interactions."""
    source_columns = {
        c: data_type
        for c, data_type in TABLE_COLUMNS["interactions"].items()
        if c not in TEXT_COLUMNS
    }
    IncrementalView(
        layout.ACTIVITY,
        "party_id",
        RAW_INTERACTIONS,
        to_ddl(source_columns),
        extract=as_activity,
        combine=book.condense,
        # Use an arbitrary fixed date so the conditions change only when the rules do.
        basis=[
            rule.condition
            for rule in book.rules.on("interactions", datetime(2000, 1, 1))
        ],
    ).catch_up(warehouse, book.as_of)


def is_current_raw_table(df: DataFrame, table: str, warehouse: Warehouse) -> bool:
    """Return whether ``df`` is the warehouse's current raw table, whose changes can be tracked."""
    path = layout.raw(table)
    return warehouse.exists(path) and df.sameSemantics(
        warehouse.read(path, get_table_schema(table))
    )
