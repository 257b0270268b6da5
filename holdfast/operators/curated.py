"""Curated tables: raw rows plus the derived ages and flags used by downstream jobs.

Curation preserves source values, including duplicate rows. See ``conform`` for cleansing.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from holdfast.functions.clock import days_since, days_until
from holdfast.functions.codes import (
    BILL_DELINQUENT,
    CLAIM_OPEN,
    PENDING_RENEWAL,
    RISK_PAGE,
    WEB_VISIT,
)
from holdfast.functions.expressions import (
    alias_expressions,
    null_to_false,
    literal,
    named,
    round_to_decimal,
)
from holdfast.operators.skew import join_skewed
from holdfast.sources.schemas import TABLE_COLUMNS

# A pending renewal is flagged as a rate shock when a quote is below this fraction of its premium.
RATE_SHOCK_RATIO = Decimal("0.85")
# Claims open for more than this many days are flagged as unresolved.
UNRESOLVED_AFTER_DAYS = 30


def curate_customers(
    parties: DataFrame, households: DataFrame, as_of: datetime, exact_age: bool = False
) -> DataFrame:
    """Return the parties with a known household, adding household details, tenure and age.

    By default, age is the as-of year minus the birth year. ``exact_age`` counts completed years
    instead, so the rule for minors applies until the customer's eighteenth birthday.
    """
    household_columns = {
        f"household_{column}": column
        for column in ("address", "state", "postal_code", "member_count")
    }
    age = f"{as_of.year} - year(date_of_birth)"
    if exact_age:
        birth_month_day = "100 * month(date_of_birth) + day(date_of_birth)"
        age = f"{age} - IF({birth_month_day} > {100 * as_of.month + as_of.day}, 1, 0)"
    tenure = round_to_decimal(f"{days_since('created_at', as_of)} / 365.25", 6, 1)

    household_details = households.selectExpr(
        "household_id", *alias_expressions(household_columns)
    )
    return join_skewed(
        parties, household_details, ["household_id"], "inner"
    ).selectExpr(
        *parties.columns,
        *household_columns,
        f"{tenure} AS tenure_years",
        f"{age} AS age",
    )


def curate_renewals(policies: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return pending renewals, flagged if the holder has a much cheaper quote on the same line."""
    join_keys = ["party_id", "line_of_business"]
    cheapest_quotes = quotes.groupBy(*join_keys).agg(
        *named({"cheapest_quote": "min(quoted_premium)"})
    )
    is_rate_shock = null_to_false(
        f"cheapest_quote < {literal(RATE_SHOCK_RATIO)} * premium_amount"
    )
    return join_skewed(
        policies.filter(PENDING_RENEWAL), cheapest_quotes, join_keys, "left"
    ).selectExpr(*policies.columns, f"{is_rate_shock} AS rate_shock_flag")


def curate_policies(
    policies: DataFrame, renewals: DataFrame, as_of: datetime
) -> DataFrame:
    """Add days to renewal to all policies. Only ``curate_renewals`` rows can have a rate shock."""
    non_renewals = policies.filter(f"NOT {null_to_false(PENDING_RENEWAL)}")
    return renewals.unionByName(
        non_renewals.selectExpr("*", "FALSE AS rate_shock_flag")
    ).selectExpr(
        *policies.columns,
        f"{days_until('expiration_date', as_of)} AS days_to_renewal",
        "rate_shock_flag",
    )


def curate_claims(claims: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``days_open`` for open claims and flag those exceeding ``UNRESOLVED_AFTER_DAYS``."""
    days_open = f"IF({CLAIM_OPEN}, {days_since('report_date', as_of)}, NULL)"
    is_unresolved = null_to_false(f"{days_open} > {UNRESOLVED_AFTER_DAYS}")
    return claims.selectExpr(
        "*", f"{days_open} AS days_open", f"{is_unresolved} AS unresolved_flag"
    )


def curate_billing(billing: DataFrame, as_of: datetime) -> DataFrame:
    """Add a payment distress flag and the days past due (0 unless the bill is delinquent)."""
    return billing.selectExpr(
        "*",
        f"IF({BILL_DELINQUENT}, {days_since('due_date', as_of)}, 0) AS days_past_due",
        f"{BILL_DELINQUENT} AS payment_distress_flag",
    )


def curate_web_sessions(interactions: DataFrame) -> DataFrame:
    """Return web visits, flagging cancellation and rate comparison pages."""
    return interactions.filter(WEB_VISIT).selectExpr(
        "interaction_id",
        "party_id",
        "interaction_date",
        "duration_seconds",
        "topic",
        "summary",
        f"{RISK_PAGE} AS risk_page_flag",
    )


def curate_quotes(quotes: DataFrame) -> DataFrame:
    """Select the schema columns for all quotes, including anonymous ones."""
    return quotes.selectExpr(*TABLE_COLUMNS["premium_quotes"])


def curate_interactions(interactions: DataFrame) -> DataFrame:
    """Select the schema columns for all interactions, including transcripts."""
    return interactions.selectExpr(*TABLE_COLUMNS["interactions"])
