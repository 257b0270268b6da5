"""Optional cleansing: normalize codes, trim names and add an ``issues`` array to each row.

Invalid values are flagged but never dropped. Null values are not flagged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from holdfast.functions.codes import CHANNELS, LINES_OF_BUSINESS
from holdfast.functions.expressions import (
    alias_expressions,
    null_to_false,
    matching_labels,
    literal,
    is_in,
)
from holdfast.functions.text import blank_to_null, normalize_code

_STATE_PATTERN = r"\A[A-Z]{2}\z"
_EMAIL_PATTERN = r"\A[^ @]+@[^ @][^ @.]*\.[^ @]+\z"


def conform_parties(parties: DataFrame) -> DataFrame:
    """Trim names, normalize the state code, and validate the state and email address."""
    cleansing_exprs = {
        "first_name": blank_to_null("first_name"),
        "last_name": blank_to_null("last_name"),
        "state": normalize_code("state"),
        "email": blank_to_null("email"),
    }
    return _with_issues(
        parties.selectExpr("party_id", *alias_expressions(cleansing_exprs)),
        {
            "BAD_STATE": f"state NOT RLIKE {literal(_STATE_PATTERN)}",
            "BAD_EMAIL": f"email NOT RLIKE {literal(_EMAIL_PATTERN)}",
        },
    )


def conform_households(households: DataFrame, parties: DataFrame) -> DataFrame:
    """Fill null member counts with the number of linked parties, and flag mismatched counts."""
    linked_count = "coalesce(count, 0)"
    member_counts = parties.groupBy("household_id").count()
    return households.join(member_counts, "household_id", "left").selectExpr(
        "household_id",
        f"coalesce(member_count, {linked_count}) AS member_count",
        f"{linked_count} AS linked_parties",
        "member_count IS NULL AS count_derived",
        f"{null_to_false(f'member_count <> {linked_count}')} AS count_mismatch",
    )


def conform_interactions(interactions: DataFrame) -> DataFrame:
    """Deduplicate interactions, normalize the channel, and validate the channel and sentiment."""
    delivery_counts = interactions.groupBy(
        "interaction_id", "party_id", "channel", "interaction_date", "sentiment_score"
    ).count()
    return _with_issues(
        delivery_counts.selectExpr(
            "interaction_id",
            "party_id",
            f"{normalize_code('channel')} AS channel",
            "interaction_date",
            "sentiment_score",
            "count AS deliveries",
        ),
        {
            "BAD_CHANNEL": f"NOT {is_in('channel', CHANNELS)}",
            "BAD_SENTIMENT": "sentiment_score NOT BETWEEN 0 AND 1",
        },
    )


def conform_premiums(policies: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union policies and distinct quotes, validating the normalized line of business and premium."""

    def select_premiums(
        df: DataFrame, record_kind: str, id_column: str, premium_column: str
    ) -> DataFrame:
        return df.selectExpr(
            f"{literal(record_kind)} AS record_kind",
            f"{id_column} AS record_id",
            "party_id",
            f"{normalize_code('line_of_business')} AS line_of_business",
            f"{premium_column} AS premium",
        )

    policy_premiums = select_premiums(policies, "POLICY", "policy_id", "premium_amount")
    quote_premiums = select_premiums(
        quotes, "QUOTE", "quote_id", "quoted_premium"
    ).distinct()
    return _with_issues(
        policy_premiums.unionByName(quote_premiums),
        {
            "BAD_LINE": f"NOT {is_in('line_of_business', LINES_OF_BUSINESS)}",
            "BAD_PREMIUM": "premium <= 0",
        },
    )


def _with_issues(df: DataFrame, issue_conditions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr("*", f"{matching_labels(issue_conditions)} AS issues")
