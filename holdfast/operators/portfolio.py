"""Portfolio reports built on the customer table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    desc_nulls_last,
    expr,
    row_number,
)

from holdfast.functions.expressions import (
    alias_expressions,
    high_precision_mean,
    first_matching_label,
    null_to_false,
    matching_labels,
    mean,
    named,
    round_to_decimal,
)
from holdfast.functions.text import render
from holdfast.operators.churn import EXPECTED_LOSS, PREMIUM_AT_RISK
from holdfast.operators.households import RENEWAL_HORIZON_DAYS

_IS_POLICYHOLDER = "policy_count > 0"
_IS_AT_RISK = "churn_risk_score > 0.3"
_CUSTOMER_SUMMARY_COLUMNS = (
    "party_id",
    "first_name",
    "last_name",
    "churn_risk_score",
    "total_premium",
)

# The colour of a customer's header card, and its warning badges in display order.
RISK_BANDS = {
    "RED": "churn_risk_score >= 0.5",
    "AMBER": "churn_risk_score >= 0.3",
    "GREEN": "TRUE",
}
BADGES = {
    "OPEN_CLAIM": "open_claims > 0",
    "COMPETITOR_SHOPPING": "sig_competitor_mention > 0",
    "CHURN_LANGUAGE": "sig_churn_language > 0",
    "RATE_SHOCK": "sig_rate_shock > 0",
    "CANCELLATION_BROWSING": "recent_cancel_pages > 0",
}

# Customer segments counted in the headline statistics.
HEADLINE_GROUPS = {
    "high_risk": RISK_BANDS["RED"],
    "with_open_claim": BADGES["OPEN_CLAIM"],
    "with_rate_shock": BADGES["RATE_SHOCK"],
    "mentioned_competitor": BADGES["COMPETITOR_SHOPPING"],
    "used_churn_language": BADGES["CHURN_LANGUAGE"],
    "negative_sentiment": "sig_negative_sentiment > 0",
    "payment_distress": "sig_payment_distress > 0",
    "mono_line": "lob_count <= 1",
}


def book_summary(customers: DataFrame) -> DataFrame:
    """Return one row with the policyholder count, mean churn risk and gross written premium."""
    return customers.filter(_IS_POLICYHOLDER).selectExpr(
        "count(*) AS total_policyholders",
        f"{mean('churn_risk_score')} AS avg_churn_risk",
        "sum(total_premium) AS total_gwp",
    )


def portfolio_stats(customers: DataFrame) -> DataFrame:
    """Return one row of headline measures over all customers, with or without policies."""
    measures = {
        "customers": "count(*)",
        "avg_churn_risk": round_to_decimal(
            high_precision_mean("churn_risk_score"), 4, 3
        ),
        **{
            name: f"count_if({condition})"
            for name, condition in HEADLINE_GROUPS.items()
        },
        "total_premium": round_to_decimal("sum(total_premium)", 30, 0),
        "premium_at_risk": round_to_decimal(f"sum({PREMIUM_AT_RISK})", 30, 0),
    }
    return customers.selectExpr(*alias_expressions(measures))


def state_premium_at_risk(customers: DataFrame) -> DataFrame:
    """Aggregate policyholders, risk and premium by state, ranked by expected loss and mean risk."""

    def rank_by(measure: str, alias: str) -> Column:
        # An unpartitioned window is safe here because there is only one row per state.
        window = Window.orderBy(desc_nulls_last(measure), asc_nulls_last("state"))
        return row_number().over(window).cast("bigint").alias(alias)

    return _state_totals(customers).select(
        "state",
        "customers",
        "avg_churn_risk",
        "total_gwp",
        expr("CAST(exact_loss AS double) AS expected_gwp_loss"),
        rank_by("exact_loss", "loss_rank"),
        rank_by("exact_risk", "risk_rank"),
    )


def state_churn(customers: DataFrame) -> DataFrame:
    """Aggregate policyholders, mean risk and premium by state, sorted by descending risk."""
    sorted_totals = _state_totals(customers).orderBy(
        desc("exact_risk"), asc_nulls_last("state")
    )
    return sorted_totals.drop("exact_loss", "exact_risk")


def top_expected_loss(customers: DataFrame, count: int = 10) -> DataFrame:
    """Return the at-risk customers with the highest expected premium loss."""
    return (
        customers.filter(_IS_AT_RISK)
        .selectExpr(*_CUSTOMER_SUMMARY_COLUMNS, f"{EXPECTED_LOSS} AS expected_loss")
        .orderBy(desc("expected_loss"), "party_id")
        .limit(count)
    )


def high_risk_renewals(customers: DataFrame, count: int = 20) -> DataFrame:
    """Return the highest-risk customers with upcoming renewals, with their churn reason codes."""
    return (
        customers.filter(
            f"{_IS_AT_RISK} AND nearest_renewal_days BETWEEN 0 AND {RENEWAL_HORIZON_DAYS}"
        )
        .selectExpr(
            *_CUSTOMER_SUMMARY_COLUMNS, "nearest_renewal_days", "churn_reason_codes"
        )
        .orderBy(desc("churn_risk_score"), "party_id")
        .limit(count)
    )


def signal_combinations(customers: DataFrame, count: int = 10) -> DataFrame:
    """Return the top combinations of rate, claim, sentiment and payment signals by mean risk."""
    signals = (
        "sig_rate_shock",
        "sig_disputed_claims",
        "sig_negative_sentiment",
        "sig_payment_distress",
    )
    measures = {
        "customers": "count(*)",
        "avg_risk": mean("churn_risk_score"),
        "exact_risk": high_precision_mean("churn_risk_score"),
    }
    return (
        customers.filter("churn_risk_score > 0")
        .groupBy(*signals)
        .agg(*named(measures))
        .orderBy(*map(desc, ("exact_risk", *signals)))
        .limit(count)
        .drop("exact_risk")
    )


def customer_profiles(customers: DataFrame) -> DataFrame:
    """Build each customer's header card: label, risk band, warning badges and renewal alert."""
    return customers.selectExpr(
        "party_id",
        f"{render('{first_name} {last_name}  ({party_id})')} AS label",
        "churn_risk_score",
        f"{first_matching_label(RISK_BANDS)} AS risk_band",
        f"{matching_labels(BADGES)} AS badges",
        "nearest_renewal_days",
        f"{null_to_false(f'nearest_renewal_days <= {RENEWAL_HORIZON_DAYS}')} AS renewal_alert",
    )


def loss_quantiles(customers: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of policyholder expected loss per state using mergeable sketches.

    Each quantile is an observed value, with a relative rank error of at most ``1 / accuracy``.
    """
    # The sketch stores doubles, so convert to integer cents to keep the values exact.
    loss_cents = f"CAST({EXPECTED_LOSS} * 100 AS bigint)"
    measures = {
        "customers": "count(*)",
        "cents": f"approx_percentile({loss_cents}, array(0.5, 0.9, 0.99), {accuracy:d})",
    }
    quantiles = {
        name: f"CAST(cents[{index}] * 0.01 AS decimal(22,2))"
        for index, name in enumerate(("p50", "p90", "p99"))
    }
    return (
        customers.filter(f"{_IS_POLICYHOLDER} AND churn_risk_score IS NOT NULL")
        .groupBy("state")
        .agg(*named(measures))
        .selectExpr("state", "customers", *alias_expressions(quantiles))
    )


def customer_reach(interactions: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the distinct parties reached by each channel, per month and over ``ALL`` months.

    The monthly HyperLogLog sketches are merged for the total, so the table is scanned only once.
    At the default sketch size, the standard error is under one percent.
    """
    monthly_sketches = (
        interactions.filter("channel IS NOT NULL AND interaction_date IS NOT NULL")
        .groupBy(
            "channel",
            *named({"month": "trunc(CAST(interaction_date AS date), 'month')"}),
        )
        .agg(
            *named(
                {
                    "rows": "count(*)",
                    "parties": f"hll_sketch_agg(party_id, {sketch_bits:d})",
                }
            )
        )
    )
    measures = {
        "interaction_rows": "sum(rows)",
        "approx_parties": "hll_sketch_estimate(hll_union_agg(parties))",
    }
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'ALL')) AS period"
        )
        .groupBy("channel", "period")
        .agg(*named(measures))
    )


def _state_totals(customers: DataFrame) -> DataFrame:
    measures = {
        "customers": "count(*)",
        "avg_churn_risk": mean("churn_risk_score"),
        "total_gwp": "sum(total_premium)",
        "exact_loss": f"sum({PREMIUM_AT_RISK})",
        "exact_risk": high_precision_mean("churn_risk_score"),
    }
    return customers.filter(_IS_POLICYHOLDER).groupBy("state").agg(*named(measures))
