"""Score candidate actions, apply suppressions, and rank the actions for each customer."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.codes import RECOMMENDED, SUPPRESSED
from holdfast.functions.expressions import (
    alias_expressions,
    case_when,
    literal,
    named,
    round_to_decimal,
)
from holdfast.operators.catalog import CATALOG, Action, attribute_expr
from holdfast.operators.skew import join_skewed, with_preceding_count

ACTION_KEY = ("party_id", "action_type")

# Urgency keyed by maximum days to renewal (inclusive). Overdue renewals also match.
RENEWAL_URGENCY = {14: Decimal("1.0"), 30: Decimal("0.8"), 45: Decimal("0.6")}
BASE_URGENCY = Decimal("0.3")
# Urgency added when a claim has been open for more than the given number of days.
CLAIM_URGENCY = {60: Decimal("0.3"), 30: Decimal("0.15")}

# Maximum duplicate suppressions per row. Bounds the array size when the row is exploded.
_COPIES_PER_ROW = 1_000

_OUTPUT_ATTRIBUTES = (
    "action_name",
    "category",
    "channel",
    "needs_supervisor",
    "supervisor_threshold",
    "sla_days",
)

RECOMMENDATION_COLUMNS = (
    "party_id",
    "action_type",
    "action_name",
    "category",
    "channel",
    "status",
    "propensity",
    "premium_at_risk",
    "expected_value",
    "urgency",
    "nba_score",
    "nearest_renewal_days",
    "needs_supervisor",
    "supervisor_threshold",
    "sla_days",
    "reason_text",
    "reason_codes",
    "evidence_ref",
    "suppression_rule_id",
    "suppression_rule_name",
    "suppression_reason",
    "rank_for_customer",
)


def score_candidates(
    candidates: DataFrame, catalog: Sequence[Action] = CATALOG
) -> DataFrame:
    """Add catalog attributes, ``expected_value``, ``urgency`` and ``nba_score``.

    The score is the unrounded expected value multiplied by the urgency.
    """
    renewal_urgency = case_when(
        (
            (f"nearest_renewal_days <= {days}", literal(u))
            for days, u in RENEWAL_URGENCY.items()
        ),
        otherwise=literal(BASE_URGENCY),
    )
    claim_urgency = case_when(
        (
            (f"max_claim_days_open > {days}", literal(u))
            for days, u in CLAIM_URGENCY.items()
        ),
        otherwise="0",
    )
    urgency = f"CAST({renewal_urgency} + {claim_urgency} AS decimal(3,2))"
    expected_value = _unrounded_value_expr(catalog)
    return candidates.selectExpr(
        "*",
        *alias_expressions(
            {name: attribute_expr(name, catalog) for name in _OUTPUT_ATTRIBUTES}
        ),
        f"{round_to_decimal(expected_value, 22, 2)} AS expected_value",
        f"{urgency} AS urgency",
        f"{round_to_decimal(f'{expected_value} * {urgency}', 22, 2)} AS nba_score",
    )


def apply_suppressions(actions: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Mark each action as recommended, or emit a suppressed row per distinct suppression.

    ``copies`` is the number of duplicate suppressions a row represents. Suppressed actions are
    retained so that audits can report the cost of each rule.
    """
    rule_columns = {
        "suppression_rule_id": "rule_id",
        "suppression_rule_name": "rule_name",
        "suppression_reason": "reason",
    }
    suppression_counts = (
        suppressions.groupBy(*ACTION_KEY, *named(rule_columns))
        .count()
        .selectExpr(
            "*", f"explode(sequence(count, 1, -{_COPIES_PER_ROW})) AS remaining"
        )
        .selectExpr(
            *ACTION_KEY, *rule_columns, f"least(remaining, {_COPIES_PER_ROW}) AS copies"
        )
    )
    return join_skewed(actions, suppression_counts, ACTION_KEY, "left").selectExpr(
        *actions.columns,
        *rule_columns,
        "IF(copies IS NULL, 'RECOMMENDED', 'SUPPRESSED') AS status",
        "coalesce(copies, 1) AS copies",
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Expand each row returned by ``apply_suppressions`` into ``copies`` rows."""
    return df.selectExpr("*", "explode(sequence(1, copies)) AS copy").drop(
        "copies", "copy"
    )


def with_copies(recommendations: DataFrame) -> DataFrame:
    """Ensure a ``copies`` column exists, defaulting to 1 for already exploded rows."""
    if "copies" in recommendations.columns:
        return recommendations
    return recommendations.selectExpr("*", "1L AS copies")


def next_best_actions(
    candidates: DataFrame, suppressions: DataFrame, catalog: Sequence[Action] = CATALOG
) -> DataFrame:
    """Apply suppressions to the candidates, then rank and score them.

    Each customer's recommended actions rank first, by expected value; urgency does not affect rank.
    Rows are exploded and catalog text is added last to keep both out of the shuffles.
    """
    order = [
        expr(SUPPRESSED),
        expr(_unrounded_value_expr(catalog)).desc_nulls_last(),
        "action_type",
        "evidence_ref",
        "suppression_rule_id",
    ]
    flagged = apply_suppressions(candidates, suppressions)
    ranked = with_preceding_count(
        flagged, ["party_id"], order, "copies", "above"
    ).selectExpr(
        "*", "explode(sequence(above + 1, above + copies)) AS rank_for_customer"
    )
    return score_candidates(ranked, catalog).selectExpr(*RECOMMENDATION_COLUMNS)


def recommended_actions(recommendations: DataFrame) -> DataFrame:
    """Return the top-ranked row for each customer and recommended action."""
    detail_columns = [
        column for column in recommendations.columns if column not in ACTION_KEY
    ]
    return (
        recommendations.filter(RECOMMENDED)
        .groupBy(*ACTION_KEY)
        .agg(*named(_top_ranked_exprs(detail_columns)))
    )


def suppressed_actions(recommendations: DataFrame) -> DataFrame:
    """Return the expected value and suppression rules for each customer and suppressed action."""
    rules = (
        "sort_array(collect_set(struct(suppression_rule_id, suppression_rule_name)))"
    )
    measures = {
        **_top_ranked_exprs(["action_name", "expected_value", "rank_for_customer"]),
        "blocked_rows": "count(*)",
        "rule_ids": f"{rules}.suppression_rule_id",
        "rule_names": f"{rules}.suppression_rule_name",
    }
    return recommendations.filter(SUPPRESSED).groupBy(*ACTION_KEY).agg(*named(measures))


def action_offers(recommendations: DataFrame) -> DataFrame:
    """Return one row per customer and action of any status, using the lowest ``evidence_ref``.

    The result has everything needed to execute an action and does not depend on ranking.
    """
    detail_columns = (
        "status",
        "action_name",
        "channel",
        "evidence_ref",
        "reason_codes",
        "reason_text",
    )
    agg_exprs = {
        column: f"min_by({column}, coalesce(evidence_ref, ''))"
        for column in detail_columns
    }
    return recommendations.groupBy(*ACTION_KEY).agg(*named(agg_exprs))


def _unrounded_value_expr(catalog: Sequence[Action]) -> str:
    return f"propensity * {attribute_expr('ev_share_of_premium', catalog)} * premium_at_risk"


def _top_ranked_exprs(columns: Sequence[str]) -> dict[str, str]:
    return {column: f"min_by({column}, rank_for_customer)" for column in columns}
