"""Independent validation that recommendations follow conduct rules and include an explanation.

The checks read claims and billing directly rather than the suppression list, so they also catch a
suppression rule that has stopped firing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.codes import (
    BILL_IN_COLLECTIONS,
    CLAIM_LITIGATION_RISK,
    CLAIM_OPEN,
    RECOMMENDED,
)
from holdfast.functions.expressions import literal, named, explode_records
from holdfast.operators.rollups import aggregate_by_party, with_rollups

# Check name -> (per-party violation count expression, description). Action-claim and action-bill
# pairs are counted by multiplying per-party counts, which avoids a many-to-many join.
GUARDRAILS = {
    "g1_open_claim_cross_sell": (
        "cross_sells * open_claims",
        "cross-sells beside an open claim",
    ),
    "g2_litigation_hold": (
        "actions * litigated_claims",
        "actions beside a litigated claim",
    ),
    "g3_missing_reason_codes": ("without_codes", "actions without reason codes"),
    "g4_missing_reason_text": ("without_text", "actions without a reason text"),
    "g5_collections_cross_sell": (
        "cross_sells * collected_bills",
        "cross-sells beside a debt",
    ),
}


def guardrail_report(
    recommendations: DataFrame, claims: DataFrame, billing: DataFrame
) -> DataFrame:
    """Validate the recommended actions and return one row per guardrail, with its violation count,
    affected customer count, pass/fail flag and failure message."""
    action_counts = aggregate_by_party(
        recommendations.filter(RECOMMENDED),
        {
            "actions": "count(*)",
            "cross_sells": "count_if(category = 'CROSS_SELL')",
            "without_codes": "count_if(coalesce(array_size(reason_codes), 0) = 0)",
            "without_text": "count_if(reason_text IS NULL)",
        },
    )
    claim_counts = aggregate_by_party(
        claims.filter(CLAIM_OPEN),
        {
            "open_claims": "count(*)",
            "litigated_claims": f"count_if({CLAIM_LITIGATION_RISK})",
        },
    )
    bill_counts = aggregate_by_party(
        billing.filter(BILL_IN_COLLECTIONS), {"collected_bills": "count(*)"}
    )

    agg_exprs, checks = {}, []
    for name, (violations_expr, description) in GUARDRAILS.items():
        agg_exprs[name] = f"coalesce(sum({violations_expr}), 0)"
        agg_exprs[f"{name}_customers"] = f"count_if({violations_expr} > 0)"
        checks.append(
            {
                "check_name": literal(name),
                "violations": name,
                "customers": f"{name}_customers",
                "passed": f"{name} = 0",
                "message": f"IF({name} > 0, concat({literal(f'{description}: ')}, {name}), NULL)",
            }
        )
    return (
        with_rollups(action_counts, claim_counts, bill_counts)
        .agg(*named(agg_exprs))
        .selectExpr(explode_records(checks))
    )


def guardrail_drill(
    scored_actions: DataFrame, claims: DataFrame, billing: DataFrame
) -> DataFrame:
    """Run the report with suppression disabled. A check that still passes was not exercised."""
    return guardrail_report(
        scored_actions.selectExpr("*", "'RECOMMENDED' AS status"), claims, billing
    )
