"""Reports on the recommendations.

These reports count rows, not distinct actions. An action has one row per piece of evidence,
multiplied by its number of blocks if it is suppressed; ``recommended_actions`` and
``suppressed_actions`` list each action once. Input rows with a ``copies`` column represent that
many rows and are weighted accordingly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from holdfast.functions.codes import RECOMMENDED, SUPPRESSED
from holdfast.functions.expressions import named, round_to_decimal
from holdfast.operators.recommendations import with_copies
from holdfast.operators.skew import join_skewed


def action_value_by_status(recommendations: DataFrame) -> DataFrame:
    """Return the row count and expected value per action and status, highest value first."""
    return _aggregate_value_by(recommendations, "action_name", "status")


def supervisor_queue(recommendations: DataFrame) -> DataFrame:
    """Return the row count and expected value of recommended actions awaiting approval."""
    pending_approval = recommendations.filter(f"{RECOMMENDED} AND needs_supervisor")
    return _aggregate_value_by(pending_approval, "action_name", "category")


def rule_value_forgone(recommendations: DataFrame) -> DataFrame:
    """Return the row count and expected value suppressed by each rule, highest value first."""
    return _aggregate_value_by(
        recommendations.filter(SUPPRESSED), "suppression_rule_name"
    )


def action_counts(recommendations: DataFrame) -> DataFrame:
    """Return the row count per action and status, sorted alphabetically."""
    keys = ("action_name", "status")
    grouped = with_copies(recommendations).groupBy(*keys)
    return grouped.agg(*named({"action_rows": "sum(copies)"})).orderBy(*keys)


def action_value_split(recommendations: DataFrame) -> DataFrame:
    """Return one row with the distinct customer count and the recommended and suppressed value."""
    return with_copies(recommendations).selectExpr(
        "count(DISTINCT party_id) AS customers_with_actions",
        f"coalesce({_total_value_expr(RECOMMENDED)}, 0) AS recommended_ev",
        f"coalesce({_total_value_expr(SUPPRESSED)}, 0) AS suppressed_ev",
    )


def suppression_audit(recommendations: DataFrame) -> DataFrame:
    """Aggregate blocked actions, affected customers, mean churn risk and forgone value per rule."""
    scored_count = "sum(copies) FILTER (WHERE propensity IS NOT NULL)"
    mean_risk = (
        f"try_divide(CAST(sum(copies * propensity) AS decimal(18,4)), {scored_count})"
    )
    measures = {
        "actions_blocked": "sum(copies)",
        "customers_affected": "count(DISTINCT party_id)",
        "expected_value_forgone": _total_value_expr(),
        "avg_churn_risk_blocked": round_to_decimal(mean_risk, 5, 4),
    }
    return (
        with_copies(recommendations)
        .filter(SUPPRESSED)
        .groupBy("suppression_rule_id", "suppression_rule_name")
        .agg(*named(measures))
        .orderBy(desc_nulls_last("expected_value_forgone"), "suppression_rule_id")
    )


def customer_actions(recommendations: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each ranked action, recommended or suppressed, to its customer's name and churn risk."""
    customer_cols = ("first_name", "last_name", "churn_risk_score")
    action_cols = ("action_name", "status", "expected_value", "reason_text")
    joined = join_skewed(
        recommendations,
        customers.select("party_id", *customer_cols),
        ["party_id"],
        "inner",
    )
    return joined.selectExpr(
        "party_id", "rank_for_customer", *customer_cols, *action_cols
    )


def _total_value_expr(condition: str = "TRUE") -> str:
    return f"CAST(sum(IF({condition}, int(copies) * expected_value, NULL)) AS decimal(32,2))"


def _aggregate_value_by(recommendations: DataFrame, *keys: str) -> DataFrame:
    return (
        with_copies(recommendations)
        .groupBy(*keys)
        .agg(*named({"action_rows": "sum(copies)", "total_ev": _total_value_expr()}))
        .orderBy(desc_nulls_last("total_ev"), *keys)
    )
