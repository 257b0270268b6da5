"""Streaming counterparts of the batch jobs. See ``start_stream`` for ``trigger_interval``."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.expressions import literal, named
from holdfast.operators import suppression
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import union_by_name
from holdfast.plans import layout
from holdfast.plans.act import execute_requests
from holdfast.plans.arrivals import ingest_interactions, ingest_page_updates
from holdfast.plans.book import Book
from holdfast.plans.enrich import enrich_batch
from holdfast.plans.load import route_staged_lines
from holdfast.plans.parallel import run_concurrently
from holdfast.sources.schemas import RAW_TABLES, to_ddl
from holdfast.sources.scratch import materialize
from holdfast.sources.staging import REJECT_COLUMNS, typed_rows
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.runner import start_stream


def load_staged_lines(
    lines: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to their raw tables with their ``file_name``, and quarantine the rest."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        dfs_by_table = route_staged_lines(
            batch_df, lambda df, table: typed_rows(df, table, "file_name")
        )
        jobs = {
            name: partial(warehouse.append, name, df, batch_label)
            for name, df in dfs_by_table.items()
        }
        run_concurrently(warehouse.spark, jobs)

    return start_stream(
        "staged_load", lines, warehouse, process_batch, trigger_interval
    )


def summarize_load_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count the lines that ``load_staged_lines`` loaded or rejected, by file and reject reason."""
    outcome_dfs = [
        warehouse.read(layout.raw(table), "file_name string").selectExpr(
            f"{literal(table)} AS target_table", "file_name", "'LOADED' AS outcome"
        )
        for table in RAW_TABLES
    ]
    rejected_df = warehouse.read(layout.QUARANTINE, to_ddl(REJECT_COLUMNS))
    outcome_dfs.append(
        rejected_df.selectExpr("target_table", "file_name", "reason AS outcome")
    )
    group_keys = ("target_table", "file_name", "outcome")
    return (
        union_by_name(outcome_dfs)
        .groupBy(*group_keys)
        .agg(*named({"line_count": "count(*)"}))
    )


def enrich_calls(
    interactions: DataFrame,
    get_current_book: Callable[[], Book],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Add incoming calls to the enrichment store, using the book's model replies and as-of time.

    Calls are deduplicated against the store itself, so redeliveries are detected after any delay
    without streaming state. A call whose reply arrives after its micro-batch is left to the
    nightly job.
    """

    def process_batch(batch_df: DataFrame, _: str) -> None:
        book = get_current_book()
        enrich_batch(batch_df, book.tables["model_replies"], warehouse, book.as_of)
        if warehouse.is_due(layout.ENRICHED_CALLS):
            warehouse.compact(layout.ENRICHED_CALLS)

    return start_stream(
        "enrichment", interactions, warehouse, process_batch, trigger_interval
    )


def refresh_serving(
    interactions: DataFrame,
    get_current_book: Callable[[], Book],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append incoming interactions to the raw table and incrementally refresh published tables.

    ``get_current_book`` supplies the other tables and the as-of time for each micro-batch. A batch
    rescores only its own parties, from their stored state and aggregated activity. Time-based
    updates for all other parties are left to the nightly job.
    """

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        ingest_interactions(batch_df, get_current_book(), warehouse, batch_label)

    return start_stream(
        "serving_refresh", interactions, warehouse, process_batch, trigger_interval
    )


def refresh_pages(
    interactions: DataFrame,
    replies: DataFrame,
    get_current_book: Callable[[], Book],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like ``refresh_serving``, but also consume replies and refresh every customer page section.

    Both streams feed a single query, so each table has one writer. Unmatched calls and replies are
    buffered in tables rather than in streaming state, so they can be joined after any delay.
    """
    streams = {"interaction": interactions, "reply": replies}

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        source_dfs = (
            batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in streams
        )
        ingest_page_updates(*source_dfs, get_current_book(), warehouse, batch_label)

    combined_df = union_by_name(
        df.selectExpr(f"struct(*) AS {name}") for name, df in streams.items()
    )
    return start_stream(
        "customer_pages", combined_df, warehouse, process_batch, trigger_interval
    )


def block_contacts(
    interactions: DataFrame,
    get_current_book: Callable[[], Book],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the table of parties blocked by interaction-based suppression rules.

    Each micro-batch inserts newly blocked parties, updates existing counts and deletes expired
    blocks, leaving other parties' rows unchanged. To do so, the job stores rule trigger counts by
    expiry time. A running count in Spark's state store could only increase, and would block a
    party permanently.
    """

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        book = get_current_book()
        rules = [
            rule
            for rule in book.rules.conduct(book.as_of)
            if rule.table == "interactions"
        ]
        stored_counts_df = warehouse.read(
            layout.BLOCKING_CONTACTS, suppression.TRIGGER_COUNTS_SCHEMA
        )
        expired_df = stored_counts_df.filter(suppression.is_expired_expr(book.as_of))
        party_keys = KeySet(
            union_by_name([suppression.match_rules(batch_df, rules), expired_df]),
            "party_id",
        )
        stored_counts_df = warehouse.lookup(
            layout.BLOCKING_CONTACTS, party_keys, suppression.TRIGGER_COUNTS_SCHEMA
        )
        counts_df = materialize(
            suppression.update_trigger_counts(
                stored_counts_df, batch_df, rules, book.as_of
            )
        )
        totals_df = counts_df.groupBy("party_id", "rule_id").agg(
            *named(suppression.TRIGGER_AGGREGATES)
        )
        blocked_df = suppression.filter_fired_rules(
            totals_df, party_keys.pick(book.customers), rules
        )
        # Commit the counts last, so that a retry after a partial failure reads the same counts.
        for table, df in (
            (layout.BLOCKED_PARTIES, blocked_df),
            (layout.BLOCKING_CONTACTS, counts_df),
        ):
            warehouse.replace(table, party_keys, df, batch_label)

    return start_stream(
        "contact_blocks", interactions, warehouse, upsert_batch, trigger_interval
    )


def read_blocked_parties(warehouse: Warehouse) -> DataFrame:
    """Read the table maintained by ``block_contacts``: one row per party and blocking rule."""
    return warehouse.read(layout.BLOCKED_PARTIES, suppression.FIRED_RULES_SCHEMA)


def execute_actions(
    requests: DataFrame,
    get_current_recommendations: Callable[[], DataFrame],
    clock: Callable[[], datetime],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Execute requests as they arrive, using the action log to deduplicate across batches."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        execute_requests(batch_df, get_current_recommendations(), warehouse, clock())

    return start_stream(
        "action_execution", requests, warehouse, process_batch, trigger_interval
    )
