"""Management reports on customers and their recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import action_reports, portfolio
from holdfast.operators.metrics import metric_query
from holdfast.queries.inputs import load_book


def book_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policyholder count, mean churn risk and gross written premium."""
    return portfolio.book_summary(load_book(spark, data_dir).customer_360)


def portfolio_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve summary metrics for the entire customer base."""
    return portfolio.portfolio_stats(load_book(spark, data_dir).customer_360)


def state_premium_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by premium at risk and by mean churn risk."""
    return portfolio.state_premium_at_risk(load_book(spark, data_dir).customer_360)


def state_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return states ordered by mean churn risk."""
    return portfolio.state_churn(load_book(spark, data_dir).customer_360)


def top_expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 at-risk customers by expected loss."""
    return portfolio.top_expected_loss(load_book(spark, data_dir).customer_360)


def high_risk_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-risk customers due for renewal within 45 days."""
    return portfolio.high_risk_renewals(load_book(spark, data_dir).customer_360)


def signal_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 signal combinations with the highest churn risk."""
    return portfolio.signal_combinations(load_book(spark, data_dir).customer_360)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a profile summary for each customer."""
    return portfolio.customer_profiles(load_book(spark, data_dir).customer_360)


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail quantiles of expected loss per state."""
    return portfolio.loss_quantiles(load_book(spark, data_dir).customer_360)


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct party count for each channel, per month and overall."""
    return portfolio.customer_reach(load_book(spark, data_dir).interactions)


def action_value_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row count and expected value by action and status."""
    return action_reports.action_value_by_status(
        load_book(spark, data_dir).counted_actions
    )


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by action and status."""
    return action_reports.action_counts(load_book(spark, data_dir).counted_actions)


def action_value_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total expected action value, split into recommended and suppressed."""
    return action_reports.action_value_split(load_book(spark, data_dir).counted_actions)


def supervisor_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommended actions awaiting supervisor approval."""
    return action_reports.supervisor_queue(load_book(spark, data_dir).counted_actions)


def suppression_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize suppressed actions, affected customers, their risk and forgone value by rule."""
    return action_reports.suppression_audit(load_book(spark, data_dir).counted_actions)


def rule_value_forgone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppression rules ordered by forgone expected value."""
    return action_reports.rule_value_forgone(load_book(spark, data_dir).counted_actions)


def customer_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's ranked actions with their name and churn risk."""
    book = load_book(spark, data_dir).with_customers_stored("first_name", "last_name")
    return action_reports.customer_actions(book.recommendations, book.customer_360)


def semantic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate policyholders' action and customer metrics by state, action category and status."""
    book = load_book(spark, data_dir).with_customers_stored("policy_count")
    return metric_query(
        book.customer_360,
        book.flagged_actions,
        dimensions=["state", "category", "status"],
        where="policy_count > 0",
    )
