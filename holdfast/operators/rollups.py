"""Party-level rollups of the activity tables.

Each rollup is a single aggregation with map-side partial aggregation, so a party with a large
share of the rows does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.functions.clock import timestamp_within_days
from holdfast.functions.codes import (
    CLAIM_DENIED,
    CLAIM_OPEN,
    PHONE_CALL,
    POLICY_IN_FORCE,
    RISK_PAGE,
    WEB_VISIT,
)
from holdfast.functions.expressions import any_of, null_to_false, mean, named

# Length in days of both the recent period and the prior period immediately before it.
RECENT_DAYS = 30
# Period -> (maximum interaction age in days, filter for the interactions to aggregate).
ROLLUP_WINDOWS = {
    "RECENT": (RECENT_DAYS, f"{PHONE_CALL} OR {WEB_VISIT} AND {RISK_PAGE}"),
    "PRIOR": (2 * RECENT_DAYS, PHONE_CALL),
}

TEXT_COLUMNS = ("transcript_text", "summary")

# Target number of parties per task when joining rollups.
PARTIES_PER_TASK = 100_000


def aggregate_by_party(rows: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Group by party and compute the ``{name: aggregate expression}`` measures."""
    return rows.groupBy("party_id").agg(*named(measures))


def with_rollups(
    parties: DataFrame, *rollups: DataFrame, party_count: int = 0
) -> DataFrame:
    """Left join each rollup to ``parties``, leaving nulls for unmatched parties.

    By default, Spark runs the final aggregation and sort of all rollups in the same tasks,
    regardless of partition size. When ``party_count`` exceeds ``PARTIES_PER_TASK``, each rollup is
    aggregated in its own stage and the join's partition count scales with the number of parties.
    """
    if party_count > PARTIES_PER_TASK:
        # Exceed the session default: Spark raises a lower count and skips the shuffle if equal.
        default_partitions = int(
            parties.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = max(party_count // PARTIES_PER_TASK, default_partitions) + 1
        parties, *rollups = (
            df.repartition(num_partitions, "party_id") for df in (parties, *rollups)
        )
    for rollup in rollups:
        # Rollups are already partitioned by party, so a sort-merge join needs no extra shuffle.
        parties = parties.join(rollup.hint("merge"), "party_id", "left")
    return parties


def policy_rollup(curated_policies: DataFrame) -> DataFrame:
    """Aggregate lines of business, premium and next renewal over each party's in-force policies."""
    return aggregate_by_party(
        curated_policies.filter(POLICY_IN_FORCE),
        {
            "policy_count": "count(*)",
            "lob_count": "CAST(size(collect_set(line_of_business)) AS bigint)",
            "lobs_held": "sort_array(collect_set(line_of_business))",
            "total_premium": "sum(premium_amount)",
            "nearest_renewal_days": "min(days_to_renewal)",
            "has_rate_shock": "bool_or(rate_shock_flag)",
        },
    )


def claim_rollup(curated_claims: DataFrame) -> DataFrame:
    """Aggregate claim counts, status flags and costs per party."""
    return aggregate_by_party(
        curated_claims,
        {
            "total_claims": "count(*)",
            "open_claims": f"count_if({CLAIM_OPEN})",
            "has_unresolved_claim": "bool_or(unresolved_flag)",
            "has_denied_claim": f"count_if({CLAIM_DENIED}) > 0",
            "max_claim_days_open": "max(days_open)",
            "total_reserves": "sum(reserve_amount)",
            "total_claim_paid": "sum(paid_amount)",
        },
    )


def billing_rollup(curated_billing: DataFrame) -> DataFrame:
    """Aggregate billed amounts, payments and delinquency metrics per party."""
    return aggregate_by_party(
        curated_billing,
        {
            "distressed_bills": "count_if(payment_distress_flag)",
            "has_payment_distress": "count_if(payment_distress_flag) > 0",
            "max_days_past_due": "max(days_past_due)",
            "total_billed": "sum(amount_due)",
            "total_billing_paid": "sum(amount_paid)",
        },
    )


def quote_rollup(quotes: DataFrame) -> DataFrame:
    """Return the quote count and lowest quoted premium for each non-null ``party_id``."""
    return aggregate_by_party(
        quotes.filter("party_id IS NOT NULL"),
        {"quote_count": "count(*)", "min_quoted_premium": "min(quoted_premium)"},
    )


def web_rollup(interactions: DataFrame, as_of: datetime) -> DataFrame:
    """Count web sessions and recent churn-risk page views per visitor."""
    return aggregate_by_party(interactions.filter(WEB_VISIT), _web_measures(as_of))


def call_sentiment_rollup(interactions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each caller's mean sentiment for the recent and prior periods, plus call counts."""
    return aggregate_by_party(interactions.filter(PHONE_CALL), _call_measures(as_of))


def interaction_rollup(interactions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the web and call rollups in a single scan of interactions, the largest table.

    Also returns the sum and count for each mean so that thresholds can be compared exactly: in
    floating point, 0.4 - 0.3 exceeds 0.1. The output of ``compact_activity`` is also valid input.
    """
    measures = {**_web_measures(as_of), **_call_measures(as_of)}
    if "stands_for" in interactions.columns:
        for name, channel_filter in {
            "web_sessions": WEB_VISIT,
            "total_calls": PHONE_CALL,
        }.items():
            measures[name] = f"sum(IF({channel_filter}, stands_for, 0))"
    for period, score_expr in _period_score_exprs(as_of).items():
        measures[f"{period}_score_sum"] = f"sum({score_expr})"
        measures[f"{period}_scored_calls"] = f"count({score_expr})"
    return aggregate_by_party(
        interactions.filter(f"{WEB_VISIT} OR {PHONE_CALL}"), measures
    )


def as_activity(interactions: DataFrame) -> DataFrame:
    """Drop the text columns and initialize the ``stands_for`` row count to 1."""
    return interactions.drop(*TEXT_COLUMNS).selectExpr("*", "1L AS stands_for")


def compact_activity(
    activity: DataFrame, needed: Iterable[str], as_of: datetime
) -> DataFrame:
    """Compact an ``as_activity`` history of any length to the data that future scoring needs.

    Rows in the recent or prior period, or matching a ``needed`` condition, are retained. The rest
    are aggregated to one row per party and channel, with their total count in ``stands_for``.
    """
    retain_condition = null_to_false(
        any_of(
            [timestamp_within_days("interaction_date", 2 * RECENT_DAYS, as_of), *needed]
        )
    )
    older_groups = activity.filter(f"NOT {retain_condition}").groupBy(
        "party_id", "channel"
    )
    counts = older_groups.agg(*named({"stands_for": "sum(stands_for)"}))
    return activity.filter(retain_condition).unionByName(
        counts, allowMissingColumns=True
    )


def is_recent(as_of: datetime) -> str:
    """Return a SQL predicate matching interactions in the recent period."""
    return timestamp_within_days("interaction_date", RECENT_DAYS, as_of)


def _web_measures(as_of: datetime) -> dict[str, str]:
    recent_visit = f"{WEB_VISIT} AND {is_recent(as_of)}"
    return {
        "web_sessions": f"count_if({WEB_VISIT})",
        "recent_risk_pages": f"count_if({recent_visit} AND {RISK_PAGE})",
        "recent_cancel_pages": f"count_if({recent_visit} AND topic = 'CANCELLATION_PAGE')",
    }


def _call_measures(as_of: datetime) -> dict[str, str]:
    score_exprs = _period_score_exprs(as_of)
    recent_call = f"{PHONE_CALL} AND {is_recent(as_of)}"
    return {
        "recent_30d_sentiment": mean(score_exprs["recent"]),
        "prior_30d_sentiment": mean(score_exprs["prior"]),
        "recent_negative_calls": f"count_if({recent_call} AND sentiment = 'NEGATIVE')",
        "total_calls": f"count_if({PHONE_CALL})",
    }


def _period_score_exprs(as_of: datetime) -> dict[str, str]:
    """Return an expression per period: the sentiment score for calls in that period, else null."""
    recent = is_recent(as_of)
    prior = f"{timestamp_within_days('interaction_date', 2 * RECENT_DAYS, as_of)} AND NOT {recent}"
    return {
        "recent": f"IF({PHONE_CALL} AND {recent}, sentiment_score, NULL)",
        "prior": f"IF({PHONE_CALL} AND {prior}, sentiment_score, NULL)",
    }
