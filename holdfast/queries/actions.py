"""Queries for generating, suppressing, ranking and executing actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import action_history, recommendations, suppression
from holdfast.operators.execution import status_changes
from holdfast.plans.act import with_warehouse_action_log, execute_requests, queue_alerts
from holdfast.plans.book import Book
from holdfast.plans.serve import publish_serving
from holdfast.queries.inputs import create_warehouse, load_book
from holdfast.sources.scratch import materialize
from holdfast.sources.warehouse import Warehouse

_SUPPRESSION_KEY = ("party_id", "action_type", "rule_id")


def claim_suppressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions suppressed by an open, possibly litigated or recently denied claim."""
    book = load_book(spark, data_dir)
    tables = book.named("customers", "claims")
    rules = suppression.claim_rules(book.as_of)
    return suppression.build_rule_suppressions(tables, rules, book.as_of).select(
        *_SUPPRESSION_KEY
    )


def contact_suppressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions suppressed for cancelling, upset, over-contacted or opted-out parties."""
    book = load_book(spark, data_dir)
    tables = book.named("customers", "interactions")
    rules = suppression.contact_rules(book.as_of)
    return suppression.build_rule_suppressions(tables, rules, book.as_of).select(
        *_SUPPRESSION_KEY
    )


def account_suppressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions suppressed by the collections, underage, rate shock and cooldown rules."""
    book = load_book(spark, data_dir)
    tables = book.named("customers", "policies", "billing")
    rules = suppression.account_rules()
    suppressions = suppression.suppression_list(
        tables, book.tables["action_log"], book.as_of, rules
    )
    return suppressions.select(*_SUPPRESSION_KEY, "expires_at")


def suppression_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every suppressed party and action pair, with its rule and reason."""
    book = load_book(spark, data_dir)
    return publish_serving(book, create_warehouse(spark), "suppressions").suppressions


def action_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions that each customer is eligible for, with evidence and reasons."""
    return load_book(spark, data_dir).candidates


def action_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate action with its expected value and urgency."""
    return load_book(spark, data_dir).scored_actions.selectExpr(
        "party_id",
        "action_type",
        "evidence_ref",
        "action_name",
        "category",
        "channel",
        "needs_supervisor",
        "sla_days",
        "propensity",
        "premium_at_risk",
        "nearest_renewal_days",
        "reason_codes",
        "reason_text",
        "expected_value",
        "urgency",
        "nba_score",
    )


def next_best_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each customer's actions, recommended or suppressed, in rank order."""
    book = load_book(spark, data_dir)
    return publish_serving(
        book, create_warehouse(spark), "recommendations"
    ).recommendations


def recommended_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and recommended action."""
    ranked_actions = load_book(spark, data_dir).recommendations
    return recommendations.recommended_actions(ranked_actions).selectExpr(
        "party_id",
        "action_type",
        "action_name",
        "category",
        "channel",
        "expected_value",
        "urgency",
        "nba_score",
        "needs_supervisor",
        "sla_days",
        "reason_codes",
        "evidence_ref",
        "rank_for_customer",
    )


def suppressed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and suppressed action, with the rules that suppress it."""
    return recommendations.suppressed_actions(
        load_book(spark, data_dir).recommendations
    )


def action_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute agent requests against a copy of the action log and return each decision."""
    book = load_book(spark, data_dir)
    return _execute_book_requests(
        book, book.counted_actions, create_warehouse(spark)
    ).drop("channel")


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute agent requests and return the chat alerts queued for the approved ones."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    offers = materialize(recommendations.action_offers(book.counted_actions))
    return queue_alerts(
        _execute_book_requests(book, offers, warehouse), offers, warehouse
    )


def action_feedback_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommendations before and after execution, which puts executed actions in cooldown."""
    book = load_book(spark, data_dir).with_customers_stored()
    warehouse = create_warehouse(spark)
    initial_offers = materialize(recommendations.action_offers(book.counted_actions))
    decisions = _execute_book_requests(book, initial_offers, warehouse)
    book = book.over(with_warehouse_action_log(book.tables, warehouse))
    action_log = book.tables["action_log"]
    return status_changes(
        initial_offers, book.counted_actions, decisions, action_log, book.as_of
    )


def action_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each executed action with the cooldown and contact rules it violated at the time."""
    book = load_book(spark, data_dir)
    return action_history.action_log_audit(book.tables["action_log"], book.interactions)


def action_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes, cost and premium cancelled soon after execution by action and month."""
    tables = load_book(spark, data_dir).tables
    return action_history.action_outcome_report(
        tables["action_log"], tables["policies"]
    )


def _execute_book_requests(
    book: Book, offers: DataFrame, warehouse: Warehouse
) -> DataFrame:
    with_warehouse_action_log(book.tables, warehouse)
    return execute_requests(
        book.tables["action_requests"], offers, warehouse, book.as_of
    )
