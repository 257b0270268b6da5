"""Named expectation checks on each party and its household."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from holdfast.functions.codes import PHONE_CALL, WEB_VISIT
from holdfast.functions.expressions import null_to_false, matching_labels, named
from holdfast.operators.rollups import aggregate_by_party, quote_rollup, with_rollups
from holdfast.operators.skew import join_skewed
from holdfast.sources.tables import Tables

# Reference retention scenario: a couple with only auto insurance, an open not-at-fault claim
# and a cheaper quote. Conditions may reference any column of ``party_facts``.
AT_RISK_COUPLE_CHECKS = {
    "TWO_MEMBERS": "household_members = 2",
    "HAS_AUTO": "auto_policies > 0",
    "NO_HOME": "home_policies = 0",
    "ONE_POLICY": "policies = 1",
    "OPEN_CLAIM": "open_claims > 0",
    "NOT_AT_FAULT": "blameless_claims > 0",
    "THREE_CALLS": "calls = 3",
    "FOUR_VISITS": "visits = 4",
    "HAS_QUOTE": "quote_count > 0",
    "CHEAPER_QUOTE": "min_quoted_premium < highest_premium",
    "HOUSEHOLD_NO_HOME": "household_home_policies = 0",
}

_POLICY_COUNTS = {
    "policies": "count(*)",
    "auto_policies": "count_if(line_of_business = 'AUTO')",
    "home_policies": "count_if(line_of_business = 'HOME')",
}
_CLAIM_COUNTS = {
    "open_claims": "count_if(claim_status = 'OPEN')",
    "blameless_claims": "count_if(fault_indicator = 'NOT_AT_FAULT')",
}
_CONTACT_COUNTS = {
    "calls": f"count_if({PHONE_CALL})",
    "visits": f"count_if({WEB_VISIT})",
}


def party_facts(raw_tables: Tables) -> DataFrame:
    """Aggregate counts per party and household. A party with no household is a household of one."""
    policy_stats = aggregate_by_party(
        raw_tables["policies"],
        {**_POLICY_COUNTS, "highest_premium": "max(premium_amount)"},
    )
    members = with_rollups(
        raw_tables["parties"].select("party_id", "household_id"), policy_stats
    )
    household_stats = members.groupBy("household_id").agg(
        *named({"members": "count(*)", "homes": "sum(home_policies)"})
    )
    party_stats = with_rollups(
        members,
        aggregate_by_party(raw_tables["claims"], _CLAIM_COUNTS),
        aggregate_by_party(raw_tables["interactions"], _CONTACT_COUNTS),
        quote_rollup(raw_tables["premium_quotes"]),
    ).fillna(0, [*_POLICY_COUNTS, *_CLAIM_COUNTS, *_CONTACT_COUNTS, "quote_count"])
    return join_skewed(
        party_stats, household_stats, ["household_id"], "left"
    ).selectExpr(
        *party_stats.columns,
        "coalesce(members, 1) AS household_members",
        "coalesce(homes, home_policies) AS household_home_policies",
    )


def check_expectations(
    raw_tables: Tables, checks: Mapping[str, str] = AT_RISK_COUPLE_CHECKS
) -> DataFrame:
    """Return the number of passed checks and the names of the failed checks for each party."""
    failed_checks = matching_labels(
        {name: f"NOT {null_to_false(check)}" for name, check in checks.items()}
    )
    return (
        party_facts(raw_tables)
        .selectExpr("party_id", f"{failed_checks} AS failed_checks")
        .selectExpr(
            "party_id",
            f"{len(checks)} - size(failed_checks) AS checks_passed",
            "failed_checks",
        )
    )
