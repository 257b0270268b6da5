"""Execute agent requests and log actions, writing the audit log before any downstream tables."""

from __future__ import annotations

from collections import ChainMap
from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.functions.expressions import literal
from holdfast.operators.entry_effects import entry_effects
from holdfast.operators.execution import (
    build_alerts,
    to_log_rows,
    decide_requests,
    log_entries,
)
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import find_missing_rows
from holdfast.operators.suppression import filter_in_cooldown
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.plans.serve import ACTION_TABLES, TABLE_PATHS, published, refresh_parties
from holdfast.sources.schemas import get_table_schema
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import Tables
from holdfast.sources.warehouse import Warehouse


def action_log(warehouse: Warehouse) -> DataFrame:
    """Read the current audit log, or return an empty DataFrame if nothing has been logged."""
    return warehouse.read(layout.ACTION_LOG, get_table_schema("action_log"))


def with_warehouse_action_log(tables: Tables, warehouse: Warehouse) -> Tables:
    """Return ``tables`` with the warehouse's action log, seeding it from the input log if missing.

    The initial copy is in time order, like later appends, so reading the last month skips older
    files. An existing warehouse log is never overwritten.
    """
    if not warehouse.exists(layout.ACTION_LOG):
        warehouse.publish(
            layout.ACTION_LOG, tables["action_log"].orderBy("executed_at", "log_id")
        )
    return ChainMap({"action_log": action_log(warehouse)}, tables)


def execute_requests(
    requests: DataFrame,
    recommendations: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
) -> DataFrame:
    """Evaluate the requests, log the approved ones, and record and return every decision.

    Idempotent: rerunning the same requests gives the same decisions and writes no duplicates. Log
    reads are limited to the cooldown window, and reads of past decisions to this batch's ID range.
    """
    filter_to_parties = KeySet(requests, "party_id").pick
    recent_log = materialize(
        filter_to_parties(filter_in_cooldown(action_log(warehouse), as_of))
    )
    decisions = materialize(
        decide_requests(requests, filter_to_parties(recommendations), recent_log, as_of)
    )

    min_id, max_id = map(
        literal, decisions.selectExpr("min(request_id)", "max(request_id)").first()
    )
    existing_decisions = filter_to_parties(
        warehouse.read(layout.REQUEST_DECISIONS, decisions.schema)
    ).filter(f"request_id BETWEEN {min_id} AND {max_id}")
    pending_decisions = find_missing_rows(
        decisions, existing_decisions.filter("success"), "request_id"
    )
    new_entries = find_missing_rows(
        log_entries(pending_decisions, as_of), recent_log, "log_id"
    )
    warehouse.append(layout.ACTION_LOG, new_entries)
    new_decisions = find_missing_rows(decisions, existing_decisions, "request_id")
    warehouse.append(layout.REQUEST_DECISIONS, new_decisions)
    return decisions


def refresh_after_execution(
    book: Book, decisions: DataFrame, warehouse: Warehouse
) -> None:
    """Apply the executed actions' cooldowns to the published suppressions, actions and feed."""
    _refresh_actions(book, KeySet(decisions.filter("success"), "party_id"), warehouse)


def log_actions(actions: DataFrame, warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Log externally executed actions, or holds of type ``*``, without validating them.

    Returns the rows whose ``log_id`` was new. See ``to_log_rows`` for the columns.
    """
    log_rows = materialize(to_log_rows(actions, as_of).dropDuplicates(["log_id"]))
    return _append_new_rows(warehouse, layout.ACTION_LOG, log_rows, "log_id")


def log_actions_and_refresh(
    entries: DataFrame, book: Book, warehouse: Warehouse
) -> DataFrame:
    """Run ``log_actions``, then refresh the published suppressions, recommendations and feed.

    Parties whose entries were already logged are refreshed too, so a retry completes a failed run.
    """
    with_warehouse_action_log(book.tables, warehouse)
    new_entries = log_actions(entries, warehouse, book.as_of)
    _refresh_actions(book, KeySet(entries, "party_id"), warehouse)
    return new_entries


def log_actions_and_report(
    entries: DataFrame, book: Book, warehouse: Warehouse
) -> DataFrame:
    """Run ``log_actions_and_refresh`` and return the new entries' effects on the action tables."""

    def read_action_tables() -> dict[str, DataFrame]:
        return {name: warehouse.read(TABLE_PATHS[name]) for name in ACTION_TABLES}

    tables_before = read_action_tables()
    return entry_effects(
        log_actions_and_refresh(entries, book, warehouse),
        tables_before,
        read_action_tables(),
    )


def queue_alerts(
    decisions: DataFrame, recommendations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Queue an alert for each executed request that lacks one, and return the full outbox.

    Alerts are not sent here. A relay outside Spark can deliver them from the outbox.
    """
    parties = KeySet(decisions.filter("success"), "party_id")
    payloads = materialize(build_alerts(decisions, parties.pick(recommendations)))
    _append_new_rows(warehouse, layout.ALERT_OUTBOX, payloads, "request_id")
    return warehouse.read(layout.ALERT_OUTBOX, payloads.schema)


def _refresh_actions(book: Book, parties: KeySet, warehouse: Warehouse) -> None:
    if published(warehouse, ACTION_TABLES):
        party_book = book.over(
            with_warehouse_action_log(book.tables, warehouse)
        ).restricted_to(parties)
        refresh_parties(party_book, parties, warehouse, ACTION_TABLES)


def _append_new_rows(
    warehouse: Warehouse, table: str, df: DataFrame, key_column: str
) -> DataFrame:
    existing_rows = warehouse.lookup(table, KeySet(df, key_column), df.schema)
    return warehouse.append(table, find_missing_rows(df, existing_rows, key_column))
