"""Queries for call enrichment and analysis of the enriched calls."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import call_insights, enrichment, keyword_signals
from holdfast.plans.book import Book
from holdfast.plans.enrich import (
    EnrichmentRun,
    fetch_model_replies,
    read_enrichment_store,
    refresh_enrichment,
)
from holdfast.queries.inputs import create_warehouse, load_book, until_last_week
from holdfast.sources.tables import read_table, create_small_table

_RUN_COLUMNS = {
    "run_no": "int",
    "new_transcripts": "bigint",
    "parse_failures": "bigint",
    "status": "string",
    "stored_rows": "bigint",
}


def pending_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls that have no language model reply yet, with their prompts."""
    book = load_book(spark, data_dir)
    return enrichment.pending_transcripts(
        book.interactions, book.tables["model_replies"]
    )


def transcript_model_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run extraction on each pending call, store the replies and return them parsed.

    This query uses the built-in keyword lists. ``fetch_model_replies`` also accepts a real model.
    """
    book = load_book(spark, data_dir)
    existing_replies = book.tables["model_replies"]
    stored_replies = fetch_model_replies(
        book.interactions, existing_replies, create_warehouse(spark), book.as_of
    )
    return enrichment.parse_replies(
        stored_replies.select("interaction_id", "raw_response")
    )


def call_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call that has a model reply, with the reply parsed into typed fields."""
    book = load_book(spark, data_dir)
    calls = enrichment.deduplicate_calls(book.interactions)
    return enrichment.enrich_calls(calls, book.tables["model_replies"])


def enrichment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on three refreshes of a new store: last week's data, current data and a no-op rerun."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    runs = []
    for interactions in (until_last_week(book), book.interactions, book.interactions):
        new_calls = refresh_enrichment(
            interactions, book.tables["model_replies"], warehouse, book.as_of
        )
        run_stats = {
            "run_no": len(runs) + 1,
            "stored_rows": read_enrichment_store(warehouse).count(),
        }
        runs.append(run_stats | asdict(EnrichmentRun.of(new_calls)))
    return create_small_table(spark, runs, _RUN_COLUMNS)


def keyword_call_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract signals from each call by keyword matching, without a language model."""
    return keyword_signals.keyword_call_signals(
        read_table(spark, data_dir, "interactions")
    )


def ai_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each party has ever expressed churn intent or mentioned a competitor."""
    return enrichment.ai_signals(load_book(spark, data_dir).enriched_calls)


def transcript_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and a preview of each transcript."""
    return enrichment.transcript_previews(read_table(spark, data_dir, "interactions"))


def enrichment_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse rate and signal counts for the enriched calls."""
    return call_insights.enrichment_qa(load_book(spark, data_dir).enriched_calls)


def intent_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of caller intents, most frequent first."""
    return call_insights.intent_distribution(load_book(spark, data_dir).enriched_calls)


def sentiment_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's calls in chronological order, with the model's assessment of each."""
    return call_insights.sentiment_trajectory(
        _get_dated_enriched_calls(load_book(spark, data_dir))
    )


def callback_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when each promised callback was made."""
    book = load_book(spark, data_dir)
    return call_insights.callback_follow_up(
        _get_dated_enriched_calls(book), book.interactions, book.as_of
    )


def competitor_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer and premium exposure for each competitor mentioned on calls."""
    book = load_book(spark, data_dir).with_calls_stored("ai_competitor_mentioned")
    return call_insights.competitor_exposure(book.enriched_calls, book.customer_360)


def _get_dated_enriched_calls(book: Book) -> DataFrame:
    calls = enrichment.deduplicate_calls(book.interactions, "interaction_date")
    return enrichment.join_reply_fields(calls, book.tables["model_replies"])
