"""Explainable churn model and the customer 360 table (one row per customer).

The score is a weighted sum of named signals, discounted by tenure. Each signal is kept as a column
and reported in the reason codes, so agents can see what drives a customer's score.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    alias_expressions,
    case_when,
    matching_labels,
    literal,
    round_to_decimal,
)
from holdfast.operators.rollups import with_rollups
from holdfast.sources.schemas import SCORE_TYPE


@dataclass(frozen=True)
class Signal:
    """A weighted churn indicator.

    ``levels`` maps SQL conditions on the customer features to strengths from 0 to 1. The first
    matching condition sets the value, which defaults to 0 if none match.
    """

    column: str
    reason_code: str
    weight: Decimal
    levels: Mapping[str, Decimal | int]

    @property
    def strength(self) -> str:
        """SQL expression for the signal's value."""
        branches = (
            (condition, literal(value)) for condition, value in self.levels.items()
        )
        return f"CAST({case_when(branches, otherwise='0')} AS {SCORE_TYPE})"


@dataclass(frozen=True)
class ChurnModel:
    """Churn signals and tenure discount parameters."""

    signals: tuple[Signal, ...]
    discount_per_year: Decimal = Decimal("0.05")
    lowest_dampener: Decimal = Decimal("0.40")


def _recent_mean_below(threshold: str) -> str:
    return f"recent_score_sum < {threshold} * recent_scored_calls"


def _mean_drop_exceeds(threshold: str) -> str:
    adjusted_prior_sum = f"(prior_score_sum - {threshold} * prior_scored_calls)"
    return f"recent_score_sum * prior_scored_calls < {adjusted_prior_sum} * recent_scored_calls"


# Weights are set manually and sum to more than 1, so a few strong signals produce a high score.
CHURN_MODEL = ChurnModel(
    signals=(
        Signal(
            "sig_negative_sentiment",
            "NEGATIVE_SENTIMENT",
            Decimal("0.20"),
            {_recent_mean_below("0.30"): 1, _recent_mean_below("0.45"): Decimal("0.5")},
        ),
        Signal(
            "sig_declining_trajectory",
            "DECLINING_SENTIMENT",
            Decimal("0.15"),
            {_mean_drop_exceeds("0.10"): 1},
        ),
        Signal(
            "sig_churn_language",
            "CHURN_LANGUAGE",
            Decimal("0.20"),
            {"ai_churn_language_score > 0": 1},
        ),
        Signal(
            "sig_competitor_mention",
            "COMPETITOR_MENTION",
            Decimal("0.15"),
            {"ai_competitor_mention_score > 0": 1},
        ),
        Signal(
            "sig_cancellation_pages",
            "CANCELLATION_BROWSING",
            Decimal("0.15"),
            {"recent_cancel_pages > 1": 1, "recent_cancel_pages = 1": Decimal("0.5")},
        ),
        Signal("sig_rate_shock", "RATE_SHOCK", Decimal("0.25"), {"has_rate_shock": 1}),
        Signal(
            "sig_disputed_claims",
            "DISPUTED_CLAIM",
            Decimal("0.20"),
            {"has_unresolved_claim": 1, "has_denied_claim": Decimal("0.8")},
        ),
        Signal(
            "sig_payment_distress",
            "PAYMENT_DISTRESS",
            Decimal("0.15"),
            {"has_payment_distress": 1},
        ),
        Signal(
            "sig_mono_line",
            "MONO_LINE_HOUSEHOLD",
            Decimal("0.10"),
            {"lob_count <= 1": 1},
        ),
    )
)

PROFILE_COLUMNS = (
    "party_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "email",
    "phone",
    "state",
    "household_id",
    "household_member_count",
    "tenure_years",
    "age",
)

# Activity columns of the customer table and their defaults for customers with no such activity.
ACTIVITY_DEFAULTS = {
    "policy_count": 0,
    "lob_count": 0,
    "lobs_held": None,
    "total_premium": 0,
    "nearest_renewal_days": None,
    "total_claims": 0,
    "open_claims": 0,
    "max_claim_days_open": None,
    "distressed_bills": 0,
    "max_days_past_due": None,
    "web_sessions": 0,
    "recent_risk_pages": 0,
    "recent_cancel_pages": 0,
    "recent_30d_sentiment": None,
    "prior_30d_sentiment": None,
    "recent_negative_calls": 0,
    "total_calls": 0,
    "quote_count": 0,
}

# Expected premium lost to churn, at full precision and rounded to cents.
PREMIUM_AT_RISK = "churn_risk_score * total_premium"
EXPECTED_LOSS = round_to_decimal(PREMIUM_AT_RISK, 22, 2)


def customer_features(
    accounts: DataFrame, *rollups: DataFrame, party_count: int = 0
) -> DataFrame:
    """Join the rollups to each customer account, filling missing activity counts with zero.

    ``party_count`` is used to size partitions; see ``with_rollups``.
    """
    joined = with_rollups(accounts, *rollups, party_count=party_count)
    fill_exprs = {
        column: f"coalesce({column}, {default}) AS {column}"
        for column, default in ACTIVITY_DEFAULTS.items()
        if default is not None
    }
    return joined.selectExpr(
        *(fill_exprs.get(column, column) for column in joined.columns)
    )


def with_signals(features: DataFrame, model: ChurnModel = CHURN_MODEL) -> DataFrame:
    """Add one column per signal."""
    return features.selectExpr(
        "*", *alias_expressions({s.column: s.strength for s in model.signals})
    )


def with_churn_score(signals: DataFrame, model: ChurnModel = CHURN_MODEL) -> DataFrame:
    """Add the tenure dampener, churn score and reason codes.

    The weighted sum is dampened and then clamped to [0, 1], using decimal arithmetic throughout.
    A null tenure yields a null score, but the reason codes are still populated.
    """
    tenure_factor = f"1 - {literal(model.discount_per_year)} * tenure_years"
    dampener = round_to_decimal(
        f"greatest({tenure_factor}, {literal(model.lowest_dampener)})", 7, 3
    )
    weighted_sum = " + ".join(
        f"{literal(s.weight)} * {s.column}" for s in model.signals
    )
    score = round_to_decimal(
        f"least(greatest(({weighted_sum}) * tenure_dampener, 0), 1)", 5, 4
    )
    reason_codes = matching_labels(
        {s.reason_code: f"{s.column} > 0" for s in model.signals}
    )
    # greatest and least ignore nulls, so a null tenure must be propagated explicitly.
    with_dampener = signals.selectExpr(
        "*", f"IF(tenure_years IS NULL, NULL, {dampener}) AS tenure_dampener"
    )
    return with_dampener.selectExpr(
        "*",
        f"IF(tenure_years IS NULL, NULL, {score}) AS churn_risk_score",
        f"{reason_codes} AS churn_reason_codes",
    )


def customer_360(features: DataFrame, model: ChurnModel = CHURN_MODEL) -> DataFrame:
    """Build the customer table with profile, activity, signal, score and reason code columns."""
    return with_churn_score(with_signals(features, model), model).selectExpr(
        *PROFILE_COLUMNS,
        *ACTIVITY_DEFAULTS,
        *(signal.column for signal in model.signals),
        "tenure_dampener",
        "churn_risk_score",
        "churn_reason_codes",
    )


def score_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the customers whose score or reason codes differ between two snapshots."""

    def select_scores(customers: DataFrame, suffix: str) -> DataFrame:
        return customers.selectExpr(
            "party_id",
            f"churn_risk_score AS score_{suffix}",
            f"churn_reason_codes AS codes_{suffix}",
        )

    return (
        select_scores(before, "before")
        .join(select_scores(after, "after").hint("merge"), "party_id")
        .filter(
            "score_before IS DISTINCT FROM score_after OR codes_before <> codes_after"
        )
        .selectExpr(
            "party_id",
            "score_before",
            "score_after",
            f"CAST(score_after - score_before AS {SCORE_TYPE}) AS score_change",
            "array_except(codes_after, codes_before) AS codes_added",
            "array_except(codes_before, codes_after) AS codes_removed",
        )
    )
