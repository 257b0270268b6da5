"""Reports on the enriched calls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, asc_nulls_last, desc

from holdfast.functions.codes import OUTBOUND, PHONE_CALL
from holdfast.functions.expressions import (
    alias_expressions,
    first_matching_label,
    literal,
    named,
)
from holdfast.operators.churn import PREMIUM_AT_RISK
from holdfast.operators.enrichment import MENTIONS_COMPETITOR
from holdfast.operators.skew import (
    forward_fill,
    join_skewed,
    with_global_row_number,
    with_group_row_number,
)

CALLBACK_DUE_HOURS = 24

_TRAJECTORY_COLUMNS = (
    "interaction_id",
    "interaction_date",
    "ai_sentiment_score",
    "ai_sentiment_label",
    "ai_summary",
    "ai_key_quote",
    "ai_competitor_mentioned",
)


def enrichment_qa(enriched_calls: DataFrame) -> DataFrame:
    """Return one row with counts of calls, parsed model responses and each detected signal."""
    counts = {
        "total": "count(*)",
        "parsed": "count_if(parse_success)",
        "churn_signals": "count_if(ai_churn_signal)",
        "complaints": "count_if(ai_complaint_flag)",
        "competitor_mentions": f"count_if({MENTIONS_COMPETITOR})",
        "resolved_on_call": "count_if(ai_resolved_on_call)",
    }
    return enriched_calls.selectExpr(*alias_expressions(counts))


def intent_distribution(enriched_calls: DataFrame) -> DataFrame:
    """Rank intents by parsed call count. Intents are free text, so cardinality is unbounded."""
    intents = (
        enriched_calls.filter("parse_success")
        .groupBy(*named({"intent": "ai_primary_intent"}))
        .agg(*named({"calls": "count(*)"}))
    )
    return with_global_row_number(
        intents, [desc("calls"), asc_nulls_last("intent")], "intent_rank"
    )


def with_call_dates(enriched_calls: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add each enriched call's ``interaction_date`` without reading any transcripts."""
    join_keys = ["interaction_id", "party_id"]
    grouped = interactions.filter(PHONE_CALL).groupBy(*join_keys)
    return enriched_calls.join(
        grouped.agg(F.max("interaction_date").alias("interaction_date")), join_keys
    )


def select_parsed_calls(dated_calls: DataFrame) -> DataFrame:
    """Return successfully parsed calls, with only the columns the sentiment trajectory needs."""
    parsed = dated_calls.filter("parse_success")
    return parsed.select("party_id", "parse_success", *_TRAJECTORY_COLUMNS)


def sentiment_trajectory(dated_calls: DataFrame) -> DataFrame:
    """Return each party's parsed calls, numbered chronologically, with the model's output for each.

    ``dated_calls`` are enriched calls with their ``interaction_date``, optionally already filtered
    by ``select_parsed_calls``.
    """
    order = [asc_nulls_last("interaction_date"), "interaction_id"]
    numbered = with_group_row_number(
        select_parsed_calls(dated_calls), ["party_id"], order, "call_no"
    )
    return numbered.select("party_id", "call_no", *_TRAJECTORY_COLUMNS)


def callback_follow_up(
    dated_calls: DataFrame, interactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Match each promised callback to the party's next outbound call and report if it was on time.

    Promises and outbound calls are unioned and forward-filled per party in descending time order,
    which avoids joining every promise to every call.
    """
    promises = dated_calls.filter(
        "ai_promised_callback AND interaction_date IS NOT NULL"
    ).select("interaction_id", "party_id", "interaction_date")
    outbound = interactions.filter(
        f"{PHONE_CALL} AND {OUTBOUND} AND interaction_date <= {literal(as_of)}"
    ).selectExpr("party_id", "interaction_date", "interaction_date AS dialled_at")
    # Promises sort first on ties, so only a strictly later call counts as the callback.
    order = [desc("interaction_date"), asc_nulls_first("dialled_at")]
    events = promises.unionByName(outbound, allowMissingColumns=True)
    filled_events = forward_fill(
        events, ["party_id"], order, "dialled_at", "called_back_at"
    )

    outcome = first_matching_label(
        {
            "KEPT": f"called_back_at <= interaction_date + INTERVAL {CALLBACK_DUE_HOURS} HOURS",
            "LATE": "called_back_at IS NOT NULL",
            "OUTSTANDING": "TRUE",
        }
    )
    return filled_events.filter("dialled_at IS NULL").selectExpr(
        "interaction_id",
        "party_id",
        "interaction_date AS promised_at",
        "called_back_at",
        f"{outcome} AS outcome",
    )


def competitor_exposure(
    enriched_calls: DataFrame, customer_360: DataFrame
) -> DataFrame:
    """Aggregate calls, customers, total premium and expected loss per competitor mentioned."""
    mentions = (
        enriched_calls.selectExpr(
            "party_id", "lower(trim(ai_competitor_mentioned)) AS competitor"
        )
        .filter("competitor <> ''")
        .groupBy("party_id", "competitor")
        .count()
    )
    measures = {
        "calls": "sum(count)",
        "customers": "count(*)",
        "total_premium": "sum(total_premium)",
        "expected_loss": f"CAST(sum({PREMIUM_AT_RISK}) AS double)",
    }
    customer_mentions = join_skewed(mentions, customer_360, ["party_id"], "inner")
    return customer_mentions.groupBy("competitor").agg(*named(measures))
