"""Eligibility rules that generate candidate actions per customer, with supporting evidence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    alias_expressions,
    any_of,
    first_matching_label,
    literal,
    explode_records,
)
from holdfast.functions.text import render
from holdfast.operators import catalog
from holdfast.operators.rows import union_by_name
from holdfast.operators.skew import join_skewed
from holdfast.sources.tables import Tables

CUSTOMER_TABLE = "customer_360"


@dataclass(frozen=True)
class EligibilityRule:
    """A rule that generates a candidate ``action`` for each ``table`` row matching ``condition``.

    ``link`` is the join key to the customer table. ``reason``, ``evidence`` and ``claim_days`` are
    SQL expressions on the source row; ``claim_days`` overrides the age of the customer's oldest
    open claim. ``codes`` are prepended to the customer's churn reason codes.
    """

    action: catalog.Action
    table: str
    condition: str
    reason: str
    evidence: str = "NULL"
    claim_days: str = "NULL"
    codes: tuple[str, ...] = ()
    link: str = "party_id"

    @property
    def proposal(self) -> dict[str, str]:
        """Mapping of candidate column names to SQL expressions on the source table."""
        return {
            "eligible": self.condition,
            "action_type": literal(self.action.action_type),
            "evidence_ref": f"CAST({self.evidence} AS string)",
            "claim_days": f"CAST({self.claim_days} AS int)",
            "own_codes": f"CAST({literal(self.codes)} AS array<string>)",
            "reason_text": self.reason,
        }


ELIGIBILITY_RULES = (
    EligibilityRule(
        catalog.LOYALTY_CREDIT,
        table=CUSTOMER_TABLE,
        condition=(
            "churn_risk_score > 0.15 AND total_premium > 0"
            " AND nearest_renewal_days BETWEEN 0 AND 90"
        ),
        reason=render(
            "Renews in {nearest_renewal_days} days at a churn risk of"
            " {round(churn_risk_score, 2)}; warning signs: {size(churn_reason_codes)}."
        ),
    ),
    EligibilityRule(
        catalog.RATE_REVIEW,
        table="policies",
        condition="rate_shock_flag",
        reason=render(
            "A quote undercuts the renewal of {policy_id} by more than 15 percent."
        ),
        evidence="policy_id",
    ),
    EligibilityRule(
        catalog.CLAIM_ESCALATION,
        table="claims",
        condition="unresolved_flag",
        reason=render("The {claim_type} claim {claim_id} has waited {days_open} days."),
        evidence="claim_id",
        claim_days="days_open",
    ),
    EligibilityRule(
        catalog.CALLBACK,
        table="enriched_calls",
        condition="ai_promised_callback",
        reason=render("An agent promised on call {interaction_id} to ring again."),
        evidence="interaction_id",
    ),
    EligibilityRule(
        catalog.HOME_BUNDLE,
        table="bundle_gaps",
        condition="gap_needs_home",
        reason=literal("The household insures a car with us but no home."),
        evidence="household_id",
        codes=("BUNDLE_GAP_HOME", "MULTI_POLICY_DISCOUNT"),
        link="household_id",
    ),
    EligibilityRule(
        catalog.MANDATE_REPAIR,
        table=CUSTOMER_TABLE,
        condition="distressed_bills > 0",
        reason=render("Bills overdue or in collections: {distressed_bills}."),
    ),
    EligibilityRule(
        catalog.WINBACK,
        table=CUSTOMER_TABLE,
        condition="greatest(sig_competitor_mention, sig_churn_language) > 0",
        reason=first_matching_label(
            {
                "The customer named another insurer on a call.": "sig_competitor_mention > 0",
                "The customer spoke of leaving on a call.": "sig_churn_language > 0",
            }
        ),
    ),
)

# Candidate columns derived from the customer table.
_CUSTOMER_COLUMN_MAP = {
    "propensity": "churn_risk_score",
    "premium_at_risk": "total_premium",
    "nearest_renewal_days": "nearest_renewal_days",
    "max_claim_days_open": "coalesce(claim_days, max_claim_days_open)",
    "reason_codes": "concat(own_codes, churn_reason_codes)",
}


def action_candidates(
    sources: Tables, rules: Sequence[EligibilityRule] = ELIGIBILITY_RULES
) -> DataFrame:
    """Return one row per customer, candidate action and evidence record.

    ``sources`` must contain ``customer_360`` and every table referenced by a rule. The customer
    table is scanned once for its own rules and once per join key, so it should be materialized.
    """
    customers = sources[CUSTOMER_TABLE]
    customer_rules = [rule for rule in rules if rule.table == CUSTOMER_TABLE]
    candidate_dfs = (
        [_apply_eligibility_rules(customers, customer_rules, "*")]
        if customer_rules
        else []
    )

    matches_by_join_key: dict[str, list[DataFrame]] = {}
    for rule in rules:
        if rule.table != CUSTOMER_TABLE:
            matches = _apply_eligibility_rules(sources[rule.table], [rule], rule.link)
            matches_by_join_key.setdefault(rule.link, []).append(matches)
    for join_key, match_dfs in matches_by_join_key.items():
        candidate_dfs.append(
            join_skewed(union_by_name(match_dfs), customers, [join_key], "inner")
        )

    columns = (
        "party_id",
        "action_type",
        "evidence_ref",
        *alias_expressions(_CUSTOMER_COLUMN_MAP),
        "reason_text",
    )
    return union_by_name(df.selectExpr(*columns) for df in candidate_dfs)


def _apply_eligibility_rules(
    df: DataFrame, rules: Sequence[EligibilityRule], passthrough_expr: str
) -> DataFrame:
    return (
        df.filter(any_of(rule.condition for rule in rules))
        .selectExpr(passthrough_expr, explode_records(rule.proposal for rule in rules))
        .filter("eligible")
    )
