"""Queries for the customer 360 table, its inputs and related serving tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import churn, households, rollups, situation, timeline
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.plans.merge import (
    merge_extract,
    refresh_after_merge,
    parse_staged_extract,
)
from holdfast.plans.pages import read_customer_pages, publish_pages
from holdfast.plans.parallel import run_concurrently
from holdfast.plans.serve import publish_serving
from holdfast.queries.inputs import create_warehouse, load_book
from holdfast.sources.scratch import materialize


def policy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate in-force policies by party."""
    return rollups.policy_rollup(load_book(spark, data_dir).policies)


def claim_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by party."""
    return rollups.claim_rollup(load_book(spark, data_dir).claims)


def billing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bills and payment distress by party."""
    return rollups.billing_rollup(load_book(spark, data_dir).billing)


def web_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate web sessions and recent risk page views by party."""
    book = load_book(spark, data_dir)
    return rollups.web_rollup(book.interactions, book.as_of)


def call_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call sentiment by party for the last 30 days and the prior 30 days."""
    book = load_book(spark, data_dir)
    return rollups.call_sentiment_rollup(book.interactions, book.as_of)


def quote_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known party's quotes."""
    return rollups.quote_rollup(load_book(spark, data_dir).quotes)


def churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine churn signals for each customer."""
    signal_columns = [signal.column for signal in churn.CHURN_MODEL.signals]
    return load_book(spark, data_dir).customer_360.select("party_id", *signal_columns)


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's churn risk score and reason codes."""
    return load_book(spark, data_dir).customer_360.select(
        "party_id", "tenure_dampener", "churn_risk_score", "churn_reason_codes"
    )


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the customer 360 table."""
    book = load_book(spark, data_dir)
    return publish_serving(book, create_warehouse(spark), "customer_360").customer_360


def churn_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose churn risk will have changed in one week, assuming no new data."""
    current_book = load_book(spark, data_dir).with_calls_stored()
    next_week_book = Book(current_book.tables, current_book.as_of + timedelta(weeks=1))
    next_week_book = next_week_book.using(enriched_calls=current_book.enriched_calls)
    return churn.score_changes(current_book.customer_360, next_week_book.customer_360)


def incremental_customer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customers, merge the staged extract and recompute only the affected customers."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    extract = parse_staged_extract(book.tables["staged_lines"])
    jobs = {
        "first_snapshot": lambda: publish_serving(book, warehouse, "customer_360"),
        "merged": lambda: merge_extract(book.tables, extract, warehouse),
    }
    merged_tables = run_concurrently(spark, jobs)["merged"]
    affected_keys = refresh_after_merge(book.over(merged_tables), extract, warehouse)
    customers = warehouse.read(layout.CUSTOMER_360)
    affected_flags = affected_keys.rows.selectExpr("party_id", "TRUE AS affected")
    return customers.join(affected_flags, "party_id", "left").selectExpr(
        "party_id",
        "household_id",
        "household_member_count",
        "phone",
        "policy_count",
        "total_premium",
        "open_claims",
        "distressed_bills",
        "total_calls",
        "quote_count",
        "churn_risk_score",
        "churn_reason_codes",
        "affected IS TRUE AS refreshed",
    )


def customer_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each party's longest-open claim, denied claims and distressed bills."""
    book = load_book(spark, data_dir)
    parties = book.tables["parties"]
    return situation.customer_situation(parties, book.claims, book.billing, book.as_of)


def open_troubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per denied claim or distressed bill."""
    book = load_book(spark, data_dir)
    return situation.open_account_issues(book.claims, book.billing)


def extended_churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight warning flags per customer that are not included in the churn score."""
    book = load_book(spark, data_dir)
    return situation.extended_churn_signals(
        book.customers,
        book.policies,
        book.claims,
        book.billing,
        book.interactions,
        book.quotes,
        book.as_of,
    )


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the full event timeline for all parties."""
    return publish_serving(
        load_book(spark, data_dir), create_warehouse(spark), "timeline"
    ).timeline


def recent_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 30 events for each party."""
    return timeline.recent_timeline(load_book(spark, data_dir).timeline)


def household_bundle_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of business that each household lacks."""
    return load_book(spark, data_dir).bundle_gaps


def retention_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all at-risk customers renewing within 45 days by expected loss and by churn risk."""
    customers = load_book(spark, data_dir).customer_360
    customers = materialize(customers.select(*households.WORKLIST_INPUTS))
    return households.retention_worklist(
        customers, households.bundle_gaps_from_members(customers)
    )


def customer_page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the book for point lookups and return the page of each party in ``agent_questions``."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    publish_pages(book, warehouse)
    return read_customer_pages(warehouse, book.tables["agent_questions"])
