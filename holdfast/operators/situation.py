"""Customer context for agents: open account issues and churn signals not included in the score."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.functions.clock import days_since
from holdfast.functions.codes import CANCELLATION_REQUEST, CLAIM_DENIED, PHONE_CALL
from holdfast.functions.expressions import alias_expressions, null_to_false, literal
from holdfast.operators.curated import UNRESOLVED_AFTER_DAYS
from holdfast.operators.rollups import (
    is_recent,
    aggregate_by_party,
    policy_rollup,
    with_rollups,
)
from holdfast.operators.skew import forward_fill

EXTENDED_SIGNALS = {
    "low_tenure": "tenure_years < 2",
    "single_member": "household_member_count = 1",
    "frequent_claims": "claims_this_year >= 2",
    "repeated_negative_calls": "recent_negative_calls >= 2",
    "frequent_calls": "recent_calls >= 3",
    "cancellation_call": "cancellation_calls > 0",
    "payment_downgrade": "downgrades > 0",
    "price_shopping": "arrays_overlap(lobs_held, quoted_lines)",
}


def customer_situation(
    parties: DataFrame,
    curated_claims: DataFrame,
    curated_billing: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each party's tenure, longest-open claim, denied claims and distressed bills.

    The two ID arrays grow with the party's issue count. For very large accounts, use
    ``open_account_issues``, which returns the same IDs one per row.
    """
    oldest_claim_expr = "min(struct(-days_open AS youth, claim_id))"
    oldest_claims = aggregate_by_party(
        curated_claims.filter("days_open > 0"),
        {
            "worst_claim_id": f"{oldest_claim_expr}.claim_id",
            "claim_days": f"-{oldest_claim_expr}.youth",
        },
    )
    # Shuffle duplicates as a count and expand them only in the final array.
    ids_template = "sort_array(flatten(collect_list(array_repeat(item_id, int(deliveries))) FILTER ({})))"
    issues = aggregate_by_party(
        open_account_issues(curated_claims, curated_billing),
        {
            "denied": ids_template.format("WHERE kind = 'DENIED_CLAIM'"),
            "distressed": ids_template.format("WHERE kind = 'DISTRESSED_BILL'"),
        },
    )
    return with_rollups(parties, oldest_claims, issues).selectExpr(
        "party_id",
        f"{days_since('created_at', as_of)} / 365D AS tenure",
        "worst_claim_id",
        "coalesce(claim_days, 0) AS claim_days",
        f"{null_to_false(f'claim_days > {UNRESOLVED_AFTER_DAYS}')} AS claim_frustrated",
        "coalesce(denied, array()) AS denied_claim_ids",
        "coalesce(distressed, array()) AS distressed_bill_ids",
    )


def open_account_issues(
    curated_claims: DataFrame, curated_billing: DataFrame
) -> DataFrame:
    """Return one row per denied claim or distressed bill, with its row count as ``deliveries``."""
    denied = curated_claims.filter(CLAIM_DENIED).selectExpr(
        "party_id", "'DENIED_CLAIM' AS kind", "claim_id AS item_id"
    )
    distressed = curated_billing.filter("payment_distress_flag").selectExpr(
        "party_id", "'DISTRESSED_BILL' AS kind", "billing_id AS item_id"
    )
    issue_counts = (
        denied.unionByName(distressed).groupBy("party_id", "kind", "item_id").count()
    )
    return issue_counts.withColumnRenamed("count", "deliveries")


def payment_downgrades(billing: DataFrame) -> DataFrame:
    """Return bills paid by check where the previous payment on the same policy was by ACH."""
    payments = billing.filter(
        "due_date IS NOT NULL AND payment_method IS NOT NULL"
    ).select("party_id", "policy_id", "due_date", "billing_id", "payment_method")
    history = forward_fill(
        payments,
        ["party_id", "policy_id"],
        ["due_date", "billing_id"],
        "payment_method",
        "previous",
    )
    return history.filter("previous = 'ACH' AND payment_method = 'CHECK'").drop(
        "previous"
    )


def extended_churn_signals(
    customers: DataFrame,
    curated_policies: DataFrame,
    claims: DataFrame,
    billing: DataFrame,
    interactions: DataFrame,
    quotes: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compute eight informational churn flags per customer. They do not affect the score."""
    in_last_12_months = f"report_date >= add_months({literal(as_of.date())}, -12)"
    call_measures = {
        "recent_calls": f"count_if({is_recent(as_of)})",
        "recent_negative_calls": f"count_if({is_recent(as_of)} AND sentiment = 'NEGATIVE')",
        "cancellation_calls": f"count_if({CANCELLATION_REQUEST})",
    }
    features = with_rollups(
        customers,
        policy_rollup(curated_policies),
        aggregate_by_party(
            claims.filter(in_last_12_months), {"claims_this_year": "count(*)"}
        ),
        aggregate_by_party(payment_downgrades(billing), {"downgrades": "count(*)"}),
        aggregate_by_party(interactions.filter(PHONE_CALL), call_measures),
        aggregate_by_party(quotes, {"quoted_lines": "collect_set(line_of_business)"}),
    )
    flags = {
        name: null_to_false(condition) for name, condition in EXTENDED_SIGNALS.items()
    }
    return features.selectExpr("party_id", *alias_expressions(flags))
