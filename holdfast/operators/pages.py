"""Customer pages: everything an agent sees about a customer, as a flat list of items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import alias_expressions, literal
from holdfast.operators.call_insights import sentiment_trajectory
from holdfast.operators.households import WORKLIST_RANKS
from holdfast.operators.keys import KeySet
from holdfast.operators.portfolio import customer_profiles
from holdfast.operators.recommendations import recommended_actions, suppressed_actions
from holdfast.operators.rollups import aggregate_by_party, with_rollups
from holdfast.operators.rows import union_by_name
from holdfast.operators.timeline import recent_timeline
from holdfast.sources.schemas import TIMESTAMP_TYPE

_ITEM_COLUMNS = {
    "no": "bigint",
    "ref": "string",
    "ts": TIMESTAMP_TYPE,
    "text": "string",
    "value": "decimal(24,4)",
}


def page_items(
    parties: DataFrame,
    customers: DataFrame,
    worklist: DataFrame,
    call_sentiment: DataFrame,
    timeline: DataFrame,
    recommendations: DataFrame,
) -> DataFrame:
    """Build the page items for the given parties from their rows in the published tables.

    Each customer gets a ``PROFILE`` item, plus items for their ``WORKLIST`` entry with its global
    rank, each ``CALL``, each recent ``EVENT`` and each ``RECOMMENDED`` or ``SUPPRESSED`` action.
    Parties missing from ``customers`` get only a ``NOT_FOUND`` item.
    """
    action_mapping = {
        "no": "rank_for_customer",
        "ref": "action_type",
        "text": "action_name",
        "value": "expected_value",
    }
    sections = [
        _build_section(
            "PROFILE",
            customer_profiles(customers),
            no="1",
            ref="risk_band",
            text="label",
            value="churn_risk_score",
        ),
        _build_section(
            "WORKLIST",
            worklist,
            no="rank_expected_loss",
            ref="primary_cross_sell_lob",
            text="customer_name",
            value="expected_loss",
        ),
        _build_section(
            "CALL",
            sentiment_trajectory(call_sentiment),
            no="call_no",
            ref="interaction_id",
            ts="interaction_date",
            text="ai_summary",
            value="ai_sentiment_score",
        ),
        _build_section(
            "EVENT",
            recent_timeline(timeline),
            no="event_no",
            ref="related_id",
            ts="event_ts",
            text="description",
        ),
        _build_section(
            "RECOMMENDED", recommended_actions(recommendations), **action_mapping
        ),
        _build_section(
            "SUPPRESSED", suppressed_actions(recommendations), **action_mapping
        ),
    ]
    customer_keys = KeySet(customers, "party_id")
    not_found_items = _build_section("NOT_FOUND", customer_keys.drop(parties), no="1")
    return customer_keys.pick(union_by_name(sections)).unionByName(not_found_items)


def page_overviews(
    customers: DataFrame,
    worklist: DataFrame,
    call_sentiment: DataFrame,
    timeline: DataFrame,
    recommendations: DataFrame,
    waiting_calls: DataFrame,
) -> DataFrame:
    """Return one summary row per customer: churn risk, worklist ranks, latest call, parsed and
    pending call counts, recent events, and actions in rank order."""

    def collect_sorted(value_column: str, sort_column: str) -> str:
        return f"sort_array(collect_list(struct({sort_column}, {value_column}))).{value_column}"

    # Null dates sort last, so an undated call counts as the latest.
    call_order = "interaction_date IS NULL, interaction_date, interaction_id"
    call_aggs = {
        "parsed_calls": "count(*)",
        "last_call": f"max(struct({call_order}, ai_sentiment_score))",
    }
    actions_expr = collect_sorted("action_type", "rank_for_customer")
    array_columns = ("event_ids", "recommended", "suppressed")
    return with_rollups(
        customers.select("party_id", "churn_risk_score"),
        worklist.select("party_id", *WORKLIST_RANKS),
        aggregate_by_party(call_sentiment, call_aggs),
        aggregate_by_party(waiting_calls, {"waiting_calls": "count(*)"}),
        aggregate_by_party(
            recent_timeline(timeline),
            {"event_ids": collect_sorted("related_id", "event_no")},
        ),
        aggregate_by_party(
            recommended_actions(recommendations), {"recommended": actions_expr}
        ),
        aggregate_by_party(
            suppressed_actions(recommendations), {"suppressed": actions_expr}
        ),
    ).selectExpr(
        "party_id",
        "churn_risk_score",
        *WORKLIST_RANKS,
        "coalesce(parsed_calls, 0) AS parsed_calls",
        "last_call.interaction_id AS last_call_id",
        "last_call.ai_sentiment_score AS last_call_score",
        "coalesce(waiting_calls, 0) AS waiting_calls",
        *alias_expressions(
            {name: f"coalesce({name}, array())" for name in array_columns}
        ),
    )


def _build_section(name: str, rows: DataFrame, **item_exprs: str) -> DataFrame:
    columns = (
        f"CAST({item_exprs.get(field, 'NULL')} AS {dtype}) AS item_{field}"
        for field, dtype in _ITEM_COLUMNS.items()
    )
    return rows.selectExpr("party_id", f"{literal(name)} AS section", *columns)
