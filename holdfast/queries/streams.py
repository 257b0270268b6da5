"""Queries that run the streaming jobs to completion on stored tables replayed in micro-batches."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.execution import DECISION_COLUMNS
from holdfast.operators.pages import page_overviews
from holdfast.operators.recommendations import action_offers
from holdfast.plans import layout
from holdfast.plans.act import action_log, with_warehouse_action_log
from holdfast.plans.arrivals import read_unanswered_calls
from holdfast.plans.enrich import read_enrichment_store
from holdfast.plans.pages import read_page_tables
from holdfast.queries.inputs import (
    RECOMMENDATION_SUMMARY_COLUMNS,
    create_warehouse,
    load_book,
)
from holdfast.sources.schemas import to_ddl, get_table_schema
from holdfast.sources.scratch import materialize
from holdfast.sources.tables import empty_table, read_table
from holdfast.streaming import jobs
from holdfast.streaming.feeds import replay_as_stream


def stream_staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged lines as a stream and count the load outcomes per file."""
    warehouse = create_warehouse(spark)
    jobs.load_staged_lines(
        _replay_table(spark, data_dir, "staged_lines"), warehouse
    ).awaitTermination()
    return jobs.summarize_load_outcomes(warehouse)


def stream_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich calls as they arrive and return the enrichment store."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    interactions = _replay_table(spark, data_dir, "interactions")
    jobs.enrich_calls(interactions, lambda: book, warehouse).awaitTermination()
    return read_enrichment_store(warehouse).drop("processed_at")


def stream_serving_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh customers and recommendations as interactions arrive; return final recommendations."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    interactions = _replay_table(spark, data_dir, "interactions")
    jobs.refresh_serving(interactions, lambda: book, warehouse).awaitTermination()
    return warehouse.read(layout.RECOMMENDATIONS).select(
        *RECOMMENDATION_SUMMARY_COLUMNS
    )


def stream_customer_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh customer pages from separate interaction and reply streams; return page overviews."""
    book, warehouse = load_book(spark, data_dir), create_warehouse(spark)
    table_overrides = {
        "model_replies": empty_table(spark, get_table_schema("model_replies"))
    }
    book = book.over(ChainMap(table_overrides, book.tables))
    streams = [
        _replay_table(spark, data_dir, table)
        for table in ("interactions", "model_replies")
    ]
    jobs.refresh_pages(*streams, lambda: book, warehouse).awaitTermination()
    return page_overviews(
        **read_page_tables(warehouse), waiting_calls=read_unanswered_calls(warehouse)
    )


def stream_contact_suppressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the contact rules as interactions arrive and return the blocked parties."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    interactions = _replay_table(spark, data_dir, "interactions")
    jobs.block_contacts(interactions, lambda: book, warehouse).awaitTermination()
    return jobs.read_blocked_parties(warehouse)


def stream_action_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute requests as they arrive and return the rows appended to the action log."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    with_warehouse_action_log(book.tables, warehouse)
    requests = _replay_table(spark, data_dir, "action_requests")
    offers = materialize(action_offers(book.counted_actions))
    jobs.execute_actions(
        requests, lambda: offers, lambda: book.as_of, warehouse
    ).awaitTermination()
    approved_requests = warehouse.read(
        layout.REQUEST_DECISIONS, to_ddl(DECISION_COLUMNS)
    ).filter("success")
    log_entries = action_log(warehouse).join(
        approved_requests.select("log_id", "request_id"), "log_id"
    )
    return log_entries.select(
        "party_id",
        "action_type",
        "channel",
        "executed_at",
        "request_id",
        "executed_by",
        "log_id",
    )


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_as_stream(read_table(spark, data_dir, table), table)
