"""Detect changes made to a warehouse by any writer since a job last ran.

Data folders are immutable, so two versions of a table can differ only in the folders they do not
share. Only those folders, which hold the appends and the rewritten buckets, are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.expressions import literal, named, is_in
from holdfast.operators.differences import find_changed_keys
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import union_by_name
from holdfast.plans import layout
from holdfast.sources.schemas import RAW_TABLES, get_table_schema
from holdfast.sources.tables import Tables, empty_table, lookup_by_keys
from holdfast.sources.warehouse import Schema, Warehouse

# A party or household to refresh, and the table or other cause that made it stale.
STALE_KEYS_SCHEMA = "party_id string, household_id string, cause string"
HOUSEHOLD_MEMBER_CAUSE = "housemate"

_HOUSEHOLDS, _PARTIES, _POLICIES = map(
    layout.raw, ("households", "parties", "policies")
)
_OWNER_KEY_COLUMNS = {
    _HOUSEHOLDS: ["household_id"],
    _PARTIES: ["party_id", "household_id"],
}


@dataclass(frozen=True)
class VersionCheckpoint:
    """Table ``versions`` at a point in time. The string form can be used in a batch name."""

    versions: Mapping[str, int]
    folders: str

    @classmethod
    def of(cls, warehouse: Warehouse, tables: Collection[str]) -> VersionCheckpoint:
        """Capture the tables' current versions. Call before reading them so no write is missed."""
        versions = {table: warehouse.version(table) for table in tables}
        return cls(versions, _fingerprint_parts(warehouse, versions))

    @classmethod
    def parse(cls, text: str, tables: Collection[str]) -> VersionCheckpoint | None:
        """Parse a serialized checkpoint. Return None if it covers a different number of tables."""
        *versions, folders_hash = text.split("_")
        if len(versions) != len(tables):
            return None
        return cls(dict(zip(tables, map(int, versions))), folders_hash)

    def __str__(self) -> str:
        return "_".join([*map(str, self.versions.values()), self.folders])

    def moved_since(self, previous: VersionCheckpoint) -> list[str]:
        """Return the tables whose version has changed since the ``previous`` checkpoint."""
        return [
            table
            for table in self.versions
            if self.versions[table] != previous.versions[table]
        ]

    def is_readable(self, warehouse: Warehouse) -> bool:
        """Return whether all data folders referenced by this checkpoint still exist."""
        uncached_warehouse = Warehouse(warehouse.spark, warehouse.folder.root)
        return self.folders == _fingerprint_parts(uncached_warehouse, self.versions)

    def changed_keys(
        self, warehouse: Warehouse, table: str, schema: Schema, *keys: str
    ) -> DataFrame:
        """Return the keys changed since this checkpoint, comparing the columns in ``schema``.

        Rows rewritten with the same values, for example by compaction, do not count as changes.
        """
        version = self.versions[table]
        if (appended := warehouse.appended_since(table, version, schema)) is not None:
            return appended.groupBy(*keys).agg(*named({"net_rows": "count(*)"}))
        return find_changed_keys(
            *warehouse.rewritten_since(table, version, schema), *keys
        )


def find_changed_owners(
    checkpoint: VersionCheckpoint, schemas: Mapping[str, Schema], warehouse: Warehouse
) -> DataFrame:
    """Return the parties and households changed in the given tables, in ``STALE_KEYS_SCHEMA``.

    A party that has moved is listed with both its old and its new household.
    """
    changes = (
        checkpoint.changed_keys(
            warehouse, table, schema, *_OWNER_KEY_COLUMNS.get(table, ["party_id"])
        ).selectExpr("* EXCEPT (net_rows)", f"{literal(table)} AS cause")
        for table, schema in schemas.items()
    )
    return union_by_name([empty_table(warehouse.spark, STALE_KEYS_SCHEMA), *changes])


def find_affected_household_members(
    changed_owners: DataFrame, tables: Tables
) -> DataFrame:
    """Return all members of households affected by a household, party or policy change.

    ``changed_owners`` should be the materialized output of ``find_changed_owners``.
    """
    household_changes = changed_owners.filter(
        is_in("cause", (_HOUSEHOLDS, _PARTIES, _POLICIES))
    )
    if household_changes.isEmpty():
        return household_changes
    changed_parties = lookup_by_keys(
        tables, "parties", KeySet(household_changes, "party_id")
    )
    members = KeySet(
        union_by_name([household_changes, changed_parties]), "household_id"
    ).pick(tables["parties"])
    return members.selectExpr(
        "party_id", "household_id", f"{literal(HOUSEHOLD_MEMBER_CAUSE)} AS cause"
    )


def summarize_raw_changes(
    checkpoint: VersionCheckpoint, warehouse: Warehouse
) -> DataFrame:
    """Return the changed parties or households in each raw table, with their ``net_rows``."""

    def summarize_table(table: str) -> DataFrame:
        owner_column = "household_id" if table == "households" else "party_id"
        changed = checkpoint.changed_keys(
            warehouse, layout.raw(table), get_table_schema(table), owner_column
        )
        return changed.select(
            *named({"table_name": literal(table), "owner_id": owner_column}), "net_rows"
        )

    return union_by_name(map(summarize_table, RAW_TABLES))


def fingerprint(value: object) -> str:
    """Return a short checksum of a value's ``repr``, for use in batch names."""
    return f"{zlib.crc32(repr(value).encode()):08x}"


def _fingerprint_parts(warehouse: Warehouse, versions: Mapping[str, int]) -> str:
    return fingerprint(
        [sorted(warehouse.parts(*table_version)) for table_version in versions.items()]
    )
