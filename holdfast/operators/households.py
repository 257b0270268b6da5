"""Household cross-sell gaps and the retention worklist of at-risk renewals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from holdfast.functions.codes import LINES_OF_BUSINESS, POLICY_IN_FORCE
from holdfast.functions.expressions import (
    alias_expressions,
    first_matching_label,
    literal,
    named,
)
from holdfast.operators.churn import EXPECTED_LOSS
from holdfast.operators.rollups import aggregate_by_party, with_rollups
from holdfast.operators.skew import join_skewed, with_global_row_number
from holdfast.sources.scratch import materialize

RENEWAL_HORIZON_DAYS = 45

# Worklist rank column -> the column it sorts by, in descending order.
WORKLIST_RANKS = {
    "rank_expected_loss": "expected_loss",
    "rank_churn_risk": "churn_risk_score",
}

# Customer table columns required to compute the worklist and its bundle gaps.
WORKLIST_INPUTS = (
    "party_id",
    "household_id",
    "first_name",
    "last_name",
    "lobs_held",
    "total_premium",
    "nearest_renewal_days",
    "churn_risk_score",
    "churn_reason_codes",
)

# Gap condition for each line of business, in cross-sell priority order.
BUNDLE_GAPS = {
    "HOME": "has_auto = 1 AND has_home = 0",
    "AUTO": "has_home = 1 AND has_auto = 0",
    "UMBRELLA": "lob_count >= 2 AND has_umbrella = 0",
}


def household_bundle_gap(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Return each household's in-force lines of business, gaps and top cross-sell offer."""
    holdings = aggregate_by_party(
        policies.filter(POLICY_IN_FORCE),
        {
            "lobs_held": "collect_set(line_of_business)",
            "total_premium": "sum(premium_amount)",
        },
    )
    return bundle_gaps_from_members(
        with_rollups(customers.select("party_id", "household_id"), holdings)
    )


def bundle_gaps_from_members(members: DataFrame) -> DataFrame:
    """Compute bundle gaps from customers that already have ``lobs_held`` and ``total_premium``."""
    member_lines = members.selectExpr(
        "household_id",
        "total_premium",
        "posexplode_outer(lobs_held) AS (line_no, line)",
    )
    # The explode yields one row per line held. Use each member's first row to avoid double counting.
    is_first_row = "coalesce(line_no, 0) = 0"
    households = member_lines.groupBy("household_id").agg(
        *named(
            {
                "lobs_held": "sort_array(collect_set(line))",
                "member_count": f"count_if({is_first_row})",
                "household_premium": f"sum(total_premium) FILTER (WHERE {is_first_row})",
            }
        )
    )
    lob_flags = {
        f"has_{lob.lower()}": f"CAST(array_contains(lobs_held, {literal(lob)}) AS int)"
        for lob in LINES_OF_BUSINESS
    }
    gap_flags = {
        f"gap_needs_{lob.lower()}": condition for lob, condition in BUNDLE_GAPS.items()
    }
    return households.selectExpr(
        "household_id",
        "lobs_held",
        "CAST(size(lobs_held) AS bigint) AS lob_count",
        "member_count",
        *alias_expressions(lob_flags),
        "CAST(household_premium AS decimal(22,2)) AS household_premium",
    ).selectExpr(
        "*",
        *alias_expressions(gap_flags),
        f"{first_matching_label(BUNDLE_GAPS)} AS primary_cross_sell_lob",
    )


def retention_worklist(
    customer_360: DataFrame,
    bundle_gaps: DataFrame,
    horizon_days: int = RENEWAL_HORIZON_DAYS,
) -> DataFrame:
    """Return at-risk customers renewing within the horizon, ranked by expected loss and by risk."""
    entries = worklist_entries(customer_360, bundle_gaps, horizon_days)
    return with_worklist_ranks(materialize(entries))


def worklist_entries(
    customer_360: DataFrame,
    bundle_gaps: DataFrame,
    horizon_days: int = RENEWAL_HORIZON_DAYS,
) -> DataFrame:
    """Return the unranked worklist. Each entry depends only on its own household."""
    at_risk = customer_360.filter(
        f"nearest_renewal_days BETWEEN 0 AND {horizon_days:d} AND churn_risk_score > 0"
    )
    offers = bundle_gaps.select("household_id", "primary_cross_sell_lob")
    return join_skewed(at_risk, offers, ["household_id"], "left").selectExpr(
        "party_id",
        "concat(first_name, ' ', last_name) AS customer_name",
        "nearest_renewal_days",
        "churn_risk_score",
        "total_premium",
        f"{EXPECTED_LOSS} AS expected_loss",
        "size(churn_reason_codes) AS num_signals",
        "primary_cross_sell_lob",
    )


def with_worklist_ranks(entries: DataFrame) -> DataFrame:
    """Add rank columns to materialized ``worklist_entries`` using a global sort."""
    for rank_column, sort_column in WORKLIST_RANKS.items():
        entries = with_global_row_number(
            entries, [desc(sort_column), "party_id"], rank_column
        )
    return entries
