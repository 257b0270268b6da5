"""Per-party state (the standing table): all scoring and rule inputs other than interactions.

The table holds each customer's profile, their policy, claim, billing and quote rollups, household
bundle gaps, actions in cooldown, and the rows that match at least one rule. It is bucketed by
party, so rescoring a party reads a single bucket directory and scans no raw tables.
"""

from __future__ import annotations

from collections import ChainMap
from datetime import datetime, time

from pyspark.sql import DataFrame

from holdfast.functions.expressions import any_of
from holdfast.operators.households import bundle_gaps_from_members
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import union_by_name
from holdfast.operators.skew import join_skewed
from holdfast.operators.suppression import filter_in_cooldown
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.plans.changes import (
    VersionCheckpoint,
    find_changed_owners,
    fingerprint,
    find_affected_household_members,
)
from holdfast.sources.schemas import RAW_TABLES, get_table_schema
from holdfast.sources.scratch import materialize
from holdfast.sources.warehouse import Warehouse

# Book tables that are filtered to the rows matching at least one rule condition.
_EVIDENCE_TABLES = ("policies", "renewals", "claims", "billing", "quotes")
_SOURCE_SCHEMAS = {
    **{
        layout.raw(table): get_table_schema(table)
        for table in RAW_TABLES
        if table != "interactions"
    },
    layout.ACTION_LOG: get_table_schema("action_log"),
}


def renew_standing(book: Book, warehouse: Warehouse) -> None:
    """Refresh the standing table from the current warehouse tables.

    After appends or merges, only changed parties and their household members are rewritten. A full
    refresh runs once a day, when the rules change, and after a full refresh of the customer table.
    Nothing is written if the only change is an append to the action log.
    """
    baseline_fingerprint = fingerprint(
        (
            book.as_of.date(),
            book.rules.exact_age,
            [_evidence_condition(book, table) for table in _EVIDENCE_TABLES],
            warehouse.snapshot_version(layout.CUSTOMER_360),
        )
    )
    checkpoint = VersionCheckpoint.of(warehouse, _SOURCE_SCHEMAS)
    batch_label = (
        f"{baseline_fingerprint}-{warehouse.version(layout.STANDING)}-{checkpoint}"
    )
    is_same_baseline = (warehouse.last_batch(layout.STANDING) or "").startswith(
        baseline_fingerprint
    )
    if is_same_baseline and (last_checkpoint := _read_checkpoint(warehouse)):
        changed_tables = {
            table: _SOURCE_SCHEMAS[table]
            for table in checkpoint.moved_since(last_checkpoint)
        }
        if (
            changed_tables.keys() <= {layout.ACTION_LOG}
            and _read_new_log_rows(warehouse) is not None
        ):
            return
        # A table new to the warehouse may be missing rows from the source table it supersedes.
        if last_checkpoint.is_readable(warehouse) and all(
            map(last_checkpoint.versions.get, changed_tables)
        ):
            changed_keys = materialize(
                find_changed_owners(last_checkpoint, changed_tables, warehouse)
            )
            party_keys = KeySet(
                changed_keys.union(
                    find_affected_household_members(changed_keys, book.tables)
                ),
                "party_id",
            )
            warehouse.replace(
                layout.STANDING,
                party_keys,
                _build_standing_rows(book.narrowed_to(party_keys)),
                batch_label,
            )
            return
    num_buckets = warehouse.fitting_buckets(layout.CUSTOMER_360)
    warehouse.publish(
        layout.STANDING, _build_standing_rows(book), batch_label, num_buckets
    )


def load_party_book(party_keys: KeySet, book: Book, warehouse: Warehouse) -> Book:
    """Build a book for the given parties from their standing, activity and call buckets."""
    standing = warehouse.lookup(layout.STANDING, party_keys)
    # Materializing avoids rereading the files, but downstream reads lose column pruning.
    if not party_keys.has_many:
        standing = materialize(standing)
    tables = {
        name: standing.filter(f"{name} IS NOT NULL").select(f"{name}.*")
        for name in standing.columns[1:]
    }
    action_log = tables.pop("action_log").unionByName(
        party_keys.pick(_read_new_log_rows(warehouse))
    )
    return book.over(ChainMap({"action_log": action_log}, book.tables)).using(
        **tables | {"bundle_gaps": tables["bundle_gaps"].distinct()},
        activity=warehouse.lookup(layout.ACTIVITY, party_keys),
        enriched_calls=warehouse.lookup(layout.ENRICHED_CALLS, party_keys),
    )


def _build_standing_rows(book: Book) -> DataFrame:
    """Build rows of ``party_id`` and one non-null struct column, named after its source table."""
    book = book.using(renewals=materialize(book.renewals))
    accounts = materialize(book.accounts)
    party_households = accounts.select("party_id", "household_id")
    bundle_gaps = join_skewed(
        party_households, bundle_gaps_from_members(accounts), ["household_id"], "inner"
    )
    midnight = datetime.combine(book.as_of.date(), time.min)
    tables = {
        "accounts": accounts,
        "customers": book.customers,
        "action_log": filter_in_cooldown(book.tables["action_log"], midnight),
        **{
            table: getattr(book, table).filter(_evidence_condition(book, table))
            for table in _EVIDENCE_TABLES
        },
    }
    struct_dfs = [
        df.selectExpr("party_id", f"struct(*) AS {name}") for name, df in tables.items()
    ]
    return union_by_name(
        [
            *struct_dfs,
            bundle_gaps.selectExpr(
                "party_id", "struct(* EXCEPT (party_id)) bundle_gaps"
            ),
        ]
    )


def _evidence_condition(book: Book, table: str) -> str:
    return any_of(rule.condition for rule in book.rules.on(table, book.as_of))


def _read_checkpoint(warehouse: Warehouse) -> VersionCheckpoint | None:
    return VersionCheckpoint.parse(
        warehouse.last_batch(layout.STANDING).rpartition("-")[2], _SOURCE_SCHEMAS
    )


def _read_new_log_rows(warehouse: Warehouse) -> DataFrame | None:
    version = _read_checkpoint(warehouse).versions[layout.ACTION_LOG]
    return warehouse.appended_since(
        layout.ACTION_LOG, version, get_table_schema("action_log")
    )
