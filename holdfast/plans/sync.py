"""Incremental sync of the published tables with input changes and expiring time windows.

The job is designed to run every few minutes alongside the load, merge, enrichment and logging jobs.
It detects stale parties itself: those with changed rows in any input, their household members, and
those whose call, contact or cooldown window has expired. Expiries come from an index of each
party's next window change. Only stale parties are recomputed and only their buckets are rewritten.
Append-only changes are appended directly to the detail tables, so a new visit from a very large
account does not rewrite its history.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection, Container, Iterable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.expressions import literal, is_in
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import union_by_name
from holdfast.operators.windows import has_window, compute_next_window_expiry
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.plans.changes import (
    HOUSEHOLD_MEMBER_CAUSE,
    STALE_KEYS_SCHEMA,
    VersionCheckpoint,
    find_changed_owners,
    fingerprint,
    find_affected_household_members,
)
from holdfast.plans.enrich import (
    STORE_SCHEMA,
    read_enrichment_store,
    refresh_enrichment,
)
from holdfast.plans.follow import follow_activity
from holdfast.plans.inputs import CurrentTables
from holdfast.plans.nightly import with_stored_activity
from holdfast.plans.parallel import run_concurrently
from holdfast.plans.serve import (
    TABLE_PATHS,
    SCORED_TABLES,
    TIME_INDEPENDENT_TABLES,
    publish_layer,
    publish_serving,
    published,
    replace_parties,
)
from holdfast.plans.standing import load_party_book, renew_standing
from holdfast.sources.schemas import CHILD_TABLES, RAW_TABLES, get_table_schema
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import empty_table
from holdfast.sources.warehouse import Warehouse

CLOCK_CAUSE = "clock"

_INPUT_SCHEMAS = {
    **{layout.raw(table): get_table_schema(table) for table in RAW_TABLES},
    layout.ACTION_LOG: get_table_schema("action_log"),
    layout.ENRICHED_CALLS: STORE_SCHEMA,
}
_QUOTES, _INTERACTIONS = map(layout.raw, ("premium_quotes", "interactions"))

# Maps each per-party detail table to the causes that invalidate it.
_DETAIL_TABLE_DEPENDENCIES = {
    "customers": (layout.raw("parties"), HOUSEHOLD_MEMBER_CAUSE),
    "policies": (layout.raw("policies"), _QUOTES),
    "claims": (layout.raw("claims"),),
    "billing": (layout.raw("billing"),),
    "quotes": (_QUOTES,),
    "interactions": (_INTERACTIONS,),
    "web_sessions": (_INTERACTIONS,),
    "call_sentiment": (_INTERACTIONS, layout.ENRICHED_CALLS),
    "timeline": tuple(map(layout.raw, CHILD_TABLES)),
}
# Inputs that a detail table transforms row by row, independently of any other rows.
_ROW_LEVEL_DEPENDENCIES = {
    **{
        name: _DETAIL_TABLE_DEPENDENCIES[name]
        for name in ("claims", "billing", "quotes")
    },
    **{name: (_INTERACTIONS,) for name in ("interactions", "web_sessions")},
    "timeline": (layout.raw("claims"), layout.raw("billing"), _INTERACTIONS),
}
_TIME_FORMAT = "%Y%m%d%H%M%S%f"


class SyncReport(NamedTuple):
    """Summary of a sync run: the fully ``republished`` tables and stale row counts by cause."""

    republished: list[str]
    stale: dict[str, int]


class _LastRun(NamedTuple):
    mark: VersionCheckpoint
    is_same_day: bool
    wrote_listings_last: bool


def sync_published(book: Book, warehouse: Warehouse) -> SyncReport:
    """Sync the customers, recommendations and all other published tables with the book.

    The book's raw tables must come from the warehouse. Calls are included once they reach the
    enrichment store. Afterwards every table matches a full rebuild, except that a suppression's
    ``suppressed_at`` remains the time at which its party was last stale.

    Ages and day counts change at midnight, so the first run of each day republishes the tables that
    contain them. All tables are republished on the initial run, and after a rule change, a clock
    rollback, a full refresh by another job, or the deletion of directories read by the last run.
    The next run recovers from an interrupted run and picks up any rows that arrived mid-run.
    """
    for table in RAW_TABLES:
        warehouse.require(layout.raw(table))
    if not warehouse.exists(layout.ENRICHED_CALLS):
        refresh_enrichment(
            book.interactions, book.tables["model_replies"], warehouse, book.as_of
        )
    checkpoint = VersionCheckpoint.of(warehouse, _INPUT_SCHEMAS)
    last_run = _get_last_run(book, warehouse)
    initial_versions = _get_snapshot_versions(warehouse)
    causes = {}
    # Detail tables must exclude rows past the checkpoint, or the next run would append duplicates.
    pinned_warehouse = warehouse.at(checkpoint.versions)
    unpinned_tables = {
        table: book.tables[table] for table in ("model_replies", "action_log")
    }
    pinned_book = book.over(ChainMap(unpinned_tables, CurrentTables(pinned_warehouse)))

    if last_run is None:
        _republish(pinned_book, warehouse, unchanged=())
    else:
        stale = _record_stale_keys(last_run, checkpoint, book, warehouse)
        causes = dict(sorted(stale.groupBy("cause").count().collect()))
        build_detail_jobs = partial(
            _build_detail_refresh_jobs,
            stale,
            causes,
            _read_appended_rows(last_run, pinned_warehouse),
            pinned_book,
            warehouse,
        )
        if last_run.is_same_day:
            jobs = build_detail_jobs(_DETAIL_TABLE_DEPENDENCIES)
            if causes:
                jobs["scores"] = partial(_rescore, stale, book, warehouse)
            run_concurrently(warehouse.spark, jobs)
        else:
            incremental_tables = [
                name
                for name in TIME_INDEPENDENT_TABLES
                if name in _DETAIL_TABLE_DEPENDENCIES
            ]
            run_concurrently(warehouse.spark, build_detail_jobs(incremental_tables))
            _republish(pinned_book, warehouse, unchanged=incremental_tables)

    output_versions = f"{warehouse.version(layout.STALE_PARTIES)}_{_fingerprint_detail_versions(warehouse)}"
    timestamp = book.as_of.strftime(_TIME_FORMAT)
    batch_label = f"{_fingerprint_baseline(book, warehouse)}-{_fingerprint_day(book)}-{timestamp}-{checkpoint}-{output_versions}"
    warehouse.publish(
        layout.STALE_PARTIES,
        empty_table(warehouse.spark, STALE_KEYS_SCHEMA),
        batch_label,
    )
    republished = [
        name
        for name, version in _get_snapshot_versions(warehouse).items()
        if version != initial_versions[name]
    ]
    return SyncReport(republished, causes)


def _get_last_run(book: Book, warehouse: Warehouse) -> _LastRun | None:
    """Return the last completed run, or None if an incremental sync cannot resume from it."""
    if (
        not (batch_label := warehouse.last_batch(layout.STALE_PARTIES))
        or not book.can_condense
    ):
        return None
    (
        baseline_fingerprint,
        day_fingerprint,
        timestamp,
        serialized_checkpoint,
        output_versions,
    ) = batch_label.split("-")
    if baseline_fingerprint != _fingerprint_baseline(
        book, warehouse
    ) or timestamp > book.as_of.strftime(_TIME_FORMAT):
        return None
    checkpoint = VersionCheckpoint.parse(serialized_checkpoint, _INPUT_SCHEMAS)
    if not checkpoint or not checkpoint.is_readable(warehouse):
        return None
    return _LastRun(
        checkpoint,
        day_fingerprint == _fingerprint_day(book),
        output_versions.endswith(f"_{_fingerprint_detail_versions(warehouse)}"),
    )


def _read_appended_rows(
    last_run: _LastRun, pinned_warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Return the new rows of inputs with only appends, unless a detail table may already have them."""
    if not last_run.wrote_listings_last:
        return {}
    previous_versions = {
        table: version
        for table, version in last_run.mark.versions.items()
        if pinned_warehouse.version(table) != version
    }
    appended = {
        table: pinned_warehouse.appended_since(table, version, _INPUT_SCHEMAS[table])
        for table, version in previous_versions.items()
    }
    return {table: df for table, df in appended.items() if df is not None}


def _record_stale_keys(
    last_run: _LastRun, checkpoint: VersionCheckpoint, book: Book, warehouse: Warehouse
) -> DataFrame:
    """Persist newly stale keys and return them along with any left by an interrupted run."""
    changed_tables = {
        table: _INPUT_SCHEMAS[table] for table in checkpoint.moved_since(last_run.mark)
    }
    changed_keys = materialize(
        find_changed_owners(last_run.mark, changed_tables, warehouse)
    )
    stale_dfs = [
        changed_keys,
        find_affected_household_members(changed_keys, book.tables),
    ]
    if last_run.is_same_day:
        expired_windows = warehouse.read(layout.WINDOW_ENDS).filter(
            f"holds_until < {literal(book.as_of)}"
        )
        stale_dfs.append(
            expired_windows.selectExpr("party_id", f"{literal(CLOCK_CAUSE)} AS cause")
        )
    warehouse.append(layout.STALE_PARTIES, union_by_name(stale_dfs))
    return warehouse.read(layout.STALE_PARTIES, STALE_KEYS_SCHEMA)


def _build_detail_refresh_jobs(
    stale: DataFrame,
    causes: Container[str],
    arrivals: Mapping[str, DataFrame],
    book: Book,
    warehouse: Warehouse,
    names: Iterable[str],
) -> dict[str, partial]:
    """Build a refresh job for each named detail table that is published and affected by ``causes``."""

    def refresh_table(name: str) -> None:
        # Skip the append path when compaction is due, since a replace also compacts the table.
        row_level_inputs = (
            ()
            if warehouse.is_due(TABLE_PATHS[name])
            else _ROW_LEVEL_DEPENDENCIES.get(name, ())
        )
        appended = {
            table: arrivals[table] for table in row_level_inputs if table in arrivals
        }
        if appended:
            empty_tables = {
                table: empty_table(warehouse.spark, get_table_schema(table))
                for table in CHILD_TABLES
            }
            incremental_inputs = {
                table: appended.get(layout.raw(table), empty_df)
                for table, empty_df in empty_tables.items()
            }
            warehouse.append(
                TABLE_PATHS[name],
                getattr(Book(incremental_inputs, book.as_of, book.rules), name),
            )
        if remaining_causes := [
            cause
            for cause in _DETAIL_TABLE_DEPENDENCIES[name]
            if cause in causes and cause not in appended
        ]:
            replace_stale_rows(name, stale.filter(is_in("cause", remaining_causes)))

    def replace_stale_rows(name: str, stale_keys: DataFrame) -> None:
        if name == "quotes" and not stale_keys.filter("party_id IS NULL").isEmpty():
            # Anonymous quotes have no party_id to replace by, so republish the whole table.
            publish_serving(book, warehouse, name)
            return
        party_keys = KeySet(stale_keys, "party_id")
        calls = warehouse.lookup(layout.ENRICHED_CALLS, party_keys, STORE_SCHEMA)
        party_book = book.narrowed_to(party_keys).using(enriched_calls=calls)
        replace_parties(party_book, party_keys, warehouse, [name])

    affected_tables = (
        name
        for name in names
        if any(cause in causes for cause in _DETAIL_TABLE_DEPENDENCIES[name])
    )
    return {
        name: partial(refresh_table, name)
        for name in published(warehouse, affected_tables)
    }


def _rescore(stale: DataFrame, book: Book, warehouse: Warehouse) -> None:
    """Refresh stale scores, actions, bundle gaps and window ends from the stored lookup tables."""
    jobs = {
        "parties": partial(KeySet, stale, "party_id"),
        "homes": partial(KeySet, stale, "household_id"),
        "activity": partial(follow_activity, book, warehouse),
        "standing": partial(renew_standing, book, warehouse),
    }
    party_keys, household_keys, *_ = run_concurrently(warehouse.spark, jobs).values()
    party_book = load_party_book(party_keys, book, warehouse)
    replace_window_ends = partial(
        warehouse.replace, layout.WINDOW_ENDS, order=["holds_until"]
    )
    jobs = {
        "scores": partial(
            replace_parties, party_book, party_keys, warehouse, SCORED_TABLES
        ),
        "ends": partial(
            replace_window_ends, party_keys, _build_window_ends(party_book)
        ),
    }
    if warehouse.exists(layout.BUNDLE_GAPS) and household_keys.count():
        bundle_gaps = household_keys.pick(party_book.bundle_gaps)
        jobs["gaps"] = partial(
            warehouse.replace, layout.BUNDLE_GAPS, household_keys, bundle_gaps
        )
    run_concurrently(warehouse.spark, jobs)


def _republish(book: Book, warehouse: Warehouse, unchanged: Collection[str]) -> None:
    book = with_stored_activity(
        book.using(enriched_calls=read_enrichment_store(warehouse)), warehouse
    )
    publish_layer(book, warehouse, names=(), unchanged=unchanged)
    num_buckets = warehouse.fitting_buckets(layout.CUSTOMER_360)
    # Sort by expiry so that expired windows are in the first data pages of each bucket.
    warehouse.publish(
        layout.WINDOW_ENDS,
        _build_window_ends(book),
        None,
        num_buckets,
        order=["holds_until"],
    )


def _build_window_ends(book: Book) -> DataFrame:
    rules = book.rules.conduct(book.as_of)
    return compute_next_window_expiry(
        book.activity, book.tables["action_log"], rules, book.as_of
    )


def _get_snapshot_versions(warehouse: Warehouse) -> dict[str, int]:
    return {
        name: warehouse.snapshot_version(path) for name, path in TABLE_PATHS.items()
    }


def _fingerprint_detail_versions(warehouse: Warehouse) -> str:
    return fingerprint(
        [warehouse.version(TABLE_PATHS[name]) for name in _ROW_LEVEL_DEPENDENCIES]
    )


def _fingerprint_baseline(book: Book, warehouse: Warehouse) -> str:
    """Hash the rules, independent of the as-of time, and each table's last full refresh version."""
    rules = book.rules
    rule_config = (
        rules.churn_model,
        rules.eligibility,
        rules.exact_age,
        rules.feed_only,
    )
    return fingerprint(
        (
            rule_config,
            rules.conduct(datetime(2000, 1, 1)),
            _get_snapshot_versions(warehouse),
        )
    )


def _fingerprint_day(book: Book) -> str:
    """Hash the date and anything else that can change every party's rows without new input."""
    non_windowed_rules = [
        rule for rule in book.rules.conduct(book.as_of) if not has_window(rule)
    ]
    moratorium_state = book.rules.moratoriums
    if moratorium_state is not None:
        (moratorium_state,) = (
            moratorium_state.distinct()
            .selectExpr("bit_xor(xxhash64(to_json(struct(*))))")
            .first()
        )
    return fingerprint((book.as_of.date(), non_windowed_rules, moratorium_state))
