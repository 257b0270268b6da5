"""Incrementally ingest batches of interactions and model replies into the published tables.

A batch reads and writes only the buckets containing its calls and parties. Every step is
idempotent, so a batch replayed with the same ``label`` after a failure is applied exactly once.
"""

from __future__ import annotations

from collections import ChainMap
from functools import partial

from pyspark.sql import DataFrame

from holdfast.operators.call_insights import select_parsed_calls
from holdfast.operators.curated import curate_interactions, curate_web_sessions
from holdfast.operators.enrichment import (
    deduplicate_calls,
    get_earliest_replies,
    parse_replies,
)
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import find_missing_rows, union_by_name
from holdfast.operators.timeline import interaction_events
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.plans.enrich import (
    read_all_replies,
    read_enrichment_store,
    refresh_enrichment,
    store_readings,
)
from holdfast.plans.follow import RAW_INTERACTIONS, IncrementalView, follow_activity
from holdfast.plans.pages import has_page_tables, publish_pages
from holdfast.plans.parallel import run_concurrently
from holdfast.plans.serve import (
    TABLE_PATHS,
    SCORED_TABLES,
    publish_layer,
    published,
    replace_parties,
)
from holdfast.plans.standing import load_party_book, renew_standing
from holdfast.sources.schemas import get_table_schema
from holdfast.sources.scratch import materialize
from holdfast.sources.warehouse import Warehouse

# Book tables that interactions only append to, mapped to the transform that builds the new rows.
_APPEND_ONLY_TRANSFORMS = {
    "timeline": interaction_events,
    "interactions": curate_interactions,
    "web_sessions": curate_web_sessions,
}


def ingest_interactions(
    interactions: DataFrame, book: Book, warehouse: Warehouse, label: str
) -> None:
    """Append a batch of interactions to the raw table and update the published tables.

    Calls are joined to the book's replies as of the last full publish of the customer table, plus
    all replies stored in the warehouse. Later replies are left to the nightly job.
    """
    is_replay = warehouse.has_written(RAW_INTERACTIONS, label)
    batch_df = warehouse.append(RAW_INTERACTIONS, interactions, label)
    if not all(map(warehouse.exists, (layout.CUSTOMER_360, layout.RECOMMENDATIONS))):
        _enrich_history(book, warehouse)
        publish_layer(_build_full_book(book, warehouse), warehouse, names=())
        return

    def enrich_batch() -> DataFrame:
        _sync_first_replies(
            book, warehouse, basis=warehouse.snapshot_version(layout.CUSTOMER_360)
        )
        calls = deduplicate_calls(batch_df, "interaction_date")
        return _enrich_answered_calls(
            calls, KeySet(calls, "interaction_id"), book, warehouse
        )

    jobs = {"readings": enrich_batch, "parties": partial(KeySet, batch_df, "party_id")}
    parties = run_concurrently(
        warehouse.spark, jobs | _build_setup_jobs(book, warehouse)
    )["parties"]
    _refresh(parties, batch_df, is_replay, book, warehouse)


def ingest_page_updates(
    interactions: DataFrame,
    replies: DataFrame,
    book: Book,
    warehouse: Warehouse,
    label: str,
) -> None:
    """Ingest a batch of interactions and model replies, and update the customer page tables.

    Like ``ingest_interactions``, but replies also arrive in batches. A call is matched to its reply
    regardless of arrival order or delay, and is re-enriched if a reply with a lower ID arrives late.
    """
    is_replay = warehouse.has_written(RAW_INTERACTIONS, label)
    batch_df = warehouse.append(RAW_INTERACTIONS, interactions, label)
    replies = warehouse.append(layout.MODEL_REPLIES, replies, label)
    jobs = {
        "calls": partial(_sync_known_calls, book, warehouse),
        "replies": partial(_sync_first_replies, book, warehouse),
    }
    pages_exist = has_page_tables(warehouse)
    if not pages_exist and not warehouse.exists(layout.ENRICHED_CALLS):
        # A new store is backfilled from the full history, which already covers this batch's calls.
        run_concurrently(
            warehouse.spark, jobs | {"store": partial(_enrich_history, book, warehouse)}
        )
        publish_pages(_build_full_book(book, warehouse), warehouse)
        return
    jobs["ids"] = partial(
        KeySet, union_by_name([deduplicate_calls(batch_df), replies]), "interaction_id"
    )
    if pages_exist:
        jobs |= _build_setup_jobs(book, warehouse)
    ids = run_concurrently(warehouse.spark, jobs)["ids"]
    enriched_calls = _enrich_answered_calls(
        warehouse.lookup(layout.KNOWN_CALLS, ids), ids, book, warehouse
    )
    if pages_exist:
        parties = KeySet(union_by_name([batch_df, enriched_calls]), "party_id")
        _refresh(parties, batch_df, is_replay, book, warehouse)
    else:
        publish_pages(_build_full_book(book, warehouse), warehouse)


def read_unanswered_calls(warehouse: Warehouse) -> DataFrame:
    """Return the calls ingested by ``ingest_page_updates`` that have no model reply yet."""
    calls, replies = map(warehouse.read, (layout.KNOWN_CALLS, layout.FIRST_REPLIES))
    return find_missing_rows(calls, replies, "interaction_id")


def _build_setup_jobs(book: Book, warehouse: Warehouse) -> dict[str, partial]:
    jobs = {"activity": follow_activity, "standing": renew_standing}
    return {name: partial(job, book, warehouse) for name, job in jobs.items()}


def _enrich_answered_calls(
    calls: DataFrame, ids: KeySet, book: Book, warehouse: Warehouse
) -> DataFrame:
    """Enrich the calls that have a model reply, then store and return the results."""
    if not warehouse.exists(layout.ENRICHED_CALLS):
        _enrich_history(book, warehouse)
    calls_with_replies = calls.join(
        warehouse.lookup(layout.FIRST_REPLIES, ids), "interaction_id"
    )
    enriched_calls = materialize(parse_replies(calls_with_replies))
    enriched_keys = KeySet(enriched_calls, "party_id", "interaction_id")
    jobs = {
        "store": partial(
            store_readings, enriched_keys, enriched_calls, warehouse, book.as_of
        )
    }
    if warehouse.exists(layout.CALL_SENTIMENT):
        sentiment = select_parsed_calls(enriched_calls)
        jobs["moods"] = partial(
            warehouse.replace, layout.CALL_SENTIMENT, enriched_keys, sentiment
        )
    run_concurrently(warehouse.spark, jobs)
    return enriched_calls


def _refresh(
    parties: KeySet,
    batch_df: DataFrame,
    is_replay: bool,
    book: Book,
    warehouse: Warehouse,
) -> None:
    def apply_batch(name: str) -> None:
        if is_replay:
            # Another job may have published the batch's rows between the failure and this replay.
            party_book = _build_full_book(book, warehouse).restricted_to(parties)
            warehouse.replace(TABLE_PATHS[name], parties, getattr(party_book, name))
        else:
            warehouse.append(TABLE_PATHS[name], _APPEND_ONLY_TRANSFORMS[name](batch_df))
        if warehouse.is_due(TABLE_PATHS[name]):
            warehouse.compact(TABLE_PATHS[name])

    def rescore() -> None:
        replace_parties(
            load_party_book(parties, book, warehouse), parties, warehouse, SCORED_TABLES
        )

    jobs = {
        name: partial(apply_batch, name)
        for name in published(warehouse, _APPEND_ONLY_TRANSFORMS)
    }
    run_concurrently(warehouse.spark, jobs | {"scores": rescore})


def _sync_known_calls(book: Book, warehouse: Warehouse) -> None:
    IncrementalView(
        layout.KNOWN_CALLS,
        "interaction_id",
        RAW_INTERACTIONS,
        get_table_schema("interactions"),
        extract=lambda interactions: deduplicate_calls(
            interactions, "interaction_date"
        ),
        combine=lambda calls: calls.distinct(),
    ).catch_up(warehouse, book.as_of)


def _sync_first_replies(
    book: Book, warehouse: Warehouse, basis: int | None = None
) -> None:
    schema = get_table_schema("model_replies")
    reply_columns = ("reply_id", "raw_response")
    IncrementalView(
        layout.FIRST_REPLIES,
        "interaction_id",
        layout.MODEL_REPLIES,
        schema,
        extract=lambda replies: replies.select("interaction_id", *reply_columns),
        combine=lambda replies: get_earliest_replies(replies, *reply_columns),
        basis=basis,
        seed=lambda: [book.tables["model_replies"]],
    ).catch_up(warehouse, book.as_of)


def _enrich_history(book: Book, warehouse: Warehouse) -> None:
    replies = read_all_replies(book.tables["model_replies"], warehouse)
    refresh_enrichment(
        _read_interaction_history(warehouse), replies, warehouse, book.as_of
    )


def _build_full_book(book: Book, warehouse: Warehouse) -> Book:
    tables = ChainMap(
        {"interactions": _read_interaction_history(warehouse)}, book.tables
    )
    return book.over(tables).using(enriched_calls=read_enrichment_store(warehouse))


def _read_interaction_history(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(RAW_INTERACTIONS, get_table_schema("interactions"))
