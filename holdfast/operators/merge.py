"""Merge an incremental customer extract into the raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from holdfast.operators.keys import KeySet
from holdfast.operators.rows import replace_rows, union_by_name
from holdfast.sources.schemas import CHILD_TABLES
from holdfast.sources.tables import Tables


class Extract:
    """An incremental extract of households and parties, including all child rows of those parties.

    Households and parties are upserted by ID. A party's child rows are fully replaced, so a policy
    missing from the extract is deleted. Child rows of parties not in the extract are ignored.
    """

    def __init__(self, tables: Tables) -> None:
        self._tables = tables
        self.parties = KeySet(tables["parties"], "party_id")

    @cached_property
    def households(self) -> KeySet:
        """The household IDs in the extract."""
        return KeySet(self._tables["households"], "household_id")

    def new_rows(self, table: str) -> DataFrame:
        """Return the rows that the merge inserts into ``table``."""
        df = self._tables[table]
        return self.parties.pick(df) if table in CHILD_TABLES else df

    def replaced_keys(self, table: str) -> KeySet:
        """Return the keys whose existing rows the merge deletes from ``table``."""
        return self.households if table == "households" else self.parties

    def merged_into(self, current_tables: Tables, table: str) -> DataFrame:
        """Return the raw table with the extract merged in. The merge is idempotent."""
        return replace_rows(
            current_tables[table], self.replaced_keys(table), self.new_rows(table)
        )

    def affected_parties(self, merged_parties: DataFrame) -> KeySet:
        """Return the IDs of the extract's parties and of all members of its households."""
        return KeySet(
            union_by_name([self.households.pick(merged_parties), self.parties.rows]),
            "party_id",
        )
