"""Build a single timeline of dated events for each party."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from holdfast.functions.codes import (
    BILL_DELINQUENT,
    BILL_IN_COLLECTIONS,
    POLICY_IN_FORCE,
    RISK_PAGE,
    WEB_VISIT,
)
from holdfast.functions.expressions import (
    alias_expressions,
    case_when,
    literal,
    explode_records,
)
from holdfast.functions.text import render
from holdfast.operators.rows import union_by_name
from holdfast.operators.skew import top_per_group

RATE_SHOCK_TAG = "[RATE SHOCK]"
RISK_PAGE_TAG = "[RISK PAGE]"


@dataclass(frozen=True)
class EventSpec:
    """Mapping from a source row that matches ``condition`` to a timeline event.

    ``remarks`` maps conditions to text; the first match is appended to the description.
    """

    category: str
    time: str
    event_type: str
    description: str
    remarks: Mapping[str, str] = field(default_factory=dict)
    condition: str = "TRUE"

    @property
    def columns(self) -> dict[str, str]:
        """The event's columns as SQL expressions over the source row."""
        remark_expr = case_when(
            (
                (condition, literal(f" {text}"))
                for condition, text in self.remarks.items()
            ),
            "''",
        )
        return {
            "occurred": self.condition,
            "event_ts": f"CAST({self.time} AS timestamp_ntz)",
            "event_type": self.event_type,
            "category": literal(self.category),
            "description": f"concat({self.description}, {remark_expr})",
        }


# Event types and their agent-facing descriptions, grouped by source table.
POLICY_EVENTS = (
    EventSpec(
        category="POLICY",
        time="effective_date",
        event_type="'POLICY_BOUND'",
        description=render(
            "{line_of_business} policy {policy_id} bound, premium {premium_amount}"
        ),
    ),
    EventSpec(
        category="POLICY",
        time="expiration_date",
        event_type="'RENEWAL_DUE'",
        description=render("{line_of_business} policy {policy_id} renewal due"),
        remarks={"rate_shock_flag": RATE_SHOCK_TAG},
        condition=POLICY_IN_FORCE,
    ),
    EventSpec(
        category="POLICY",
        time="cancellation_date",
        event_type="'POLICY_CANCELLED'",
        description=render("{line_of_business} policy {policy_id} cancelled"),
        condition="cancellation_date IS NOT NULL",
    ),
)

CLAIM_EVENTS = (
    EventSpec(
        category="CLAIM",
        time="report_date",
        event_type="'CLAIM_FILED'",
        description=render("{claim_type} claim {claim_id} filed"),
        remarks={"fault_indicator = 'NOT_AT_FAULT'": "(not at fault)"},
    ),
)

BILLING_EVENTS = (
    EventSpec(
        category="BILLING",
        time="due_date",
        event_type=f"IF({BILL_DELINQUENT}, 'PAYMENT_MISSED', 'PAYMENT_DUE')",
        description=render("Payment {billing_id}: {amount_due}"),
        remarks={
            "billing_status = 'PAID'": "(paid)",
            "billing_status = 'PAST_DUE'": "(PAST DUE)",
            BILL_IN_COLLECTIONS: "(COLLECTIONS)",
        },
    ),
)

# A web visit emits two events: an INTERACTION event, and a DIGITAL event that carries any risk tag.
INTERACTION_EVENTS = (
    EventSpec(
        category="INTERACTION",
        time="interaction_date",
        event_type=render("{channel}_{coalesce(topic, 'OTHER')}"),
        description=f"coalesce(summary, {render('{channel} interaction: {topic}')})",
    ),
    EventSpec(
        category="DIGITAL",
        time="interaction_date",
        event_type=render("WEB_{topic}"),
        description="summary",
        remarks={RISK_PAGE: RISK_PAGE_TAG},
        condition=WEB_VISIT,
    ),
)

QUOTE_EVENTS = (
    EventSpec(
        category="QUOTE",
        time="quote_date",
        event_type=render("QUOTE_{quote_status}"),
        description=render(
            "{line_of_business} quote {quote_id}: {quoted_premium} via {source}"
        ),
    ),
)


def customer_timeline(
    curated_policies: DataFrame,
    claims: DataFrame,
    billing: DataFrame,
    interactions: DataFrame,
    quotes: DataFrame,
) -> DataFrame:
    """Return all events, including undated and duplicate ones, scanning each source once."""
    event_dfs = [
        _extract_events(curated_policies, "policy_id", POLICY_EVENTS),
        _extract_events(claims, "claim_id", CLAIM_EVENTS),
        _extract_events(billing, "billing_id", BILLING_EVENTS),
        interaction_events(interactions),
        _extract_events(
            quotes.filter("party_id IS NOT NULL"), "quote_id", QUOTE_EVENTS
        ),
    ]
    return union_by_name(event_dfs)


def interaction_events(interactions: DataFrame) -> DataFrame:
    """Convert interactions to timeline events."""
    return _extract_events(interactions, "interaction_id", INTERACTION_EVENTS)


def recent_timeline(timeline: DataFrame, events: int = 30) -> DataFrame:
    """Return each party's latest events, future-dated first, with risk tags converted to flags."""
    sort_order = [
        desc_nulls_last("event_ts"),
        *map(asc_nulls_last, ("related_id", "category", "event_type")),
    ]
    tags = {"rate_shock": RATE_SHOCK_TAG, "risk_page": RISK_PAGE_TAG}
    text_expr = untagged_expr = "coalesce(description, '')"
    for tag in tags.values():
        untagged_expr = f"replace({untagged_expr}, {literal(f' {tag}')})"
    return top_per_group(
        timeline, ["party_id"], sort_order, events, "event_no"
    ).selectExpr(
        "party_id",
        "event_no",
        "event_ts",
        "event_type",
        "category",
        f"{untagged_expr} AS description",
        "related_id",
        *alias_expressions(
            {
                flag: f"contains({text_expr}, {literal(tag)})"
                for flag, tag in tags.items()
            }
        ),
    )


def _extract_events(
    df: DataFrame, id_column: str, events: Sequence[EventSpec]
) -> DataFrame:
    exploded = df.selectExpr(
        "party_id",
        explode_records(event.columns for event in events),
        f"{id_column} AS related_id",
    )
    return exploded.filter("occurred").drop("occurred")
