"""Catalog of available actions, with their expected value, cost and SLA."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import lookup
from holdfast.sources.schemas import MONEY_TYPE, SCORE_TYPE
from holdfast.sources.tables import create_small_table


@dataclass(frozen=True)
class Action:
    """A catalog entry. Actions with a ``supervisor_threshold`` require approval."""

    action_type: str
    action_name: str
    category: str
    channel: str
    ev_share_of_premium: Decimal
    cost_to_serve: int
    sla_days: int
    description: str
    supervisor_threshold: str | None = None

    @property
    def needs_supervisor(self) -> bool:
        """Whether the action requires supervisor approval."""
        return self.supervisor_threshold is not None


# The seven standard actions, each with its share of the premium at risk, cost to serve and SLA.
LOYALTY_CREDIT = Action(
    action_type="RETENTION_LOYALTY_CREDIT",
    action_name="Retention Loyalty Credit",
    category="RETENTION",
    channel="EMAIL",
    ev_share_of_premium=Decimal("0.08"),
    cost_to_serve=500,
    sla_days=3,
    description="Credit part of the premium ahead of a renewal that is in doubt.",
)
RATE_REVIEW = Action(
    action_type="SUPERVISOR_RATE_REVIEW",
    action_name="Supervisor Rate Review",
    category="RETENTION",
    channel="PHONE",
    ev_share_of_premium=Decimal("0.12"),
    cost_to_serve=200,
    sla_days=2,
    description="Reprice by hand a renewal that a quote undercuts.",
    supervisor_threshold="Any change to a renewal price",
)
CLAIM_ESCALATION = Action(
    action_type="STALLED_CLAIM_ESCALATION",
    action_name="Stalled Claim Escalation",
    category="SERVICE",
    channel="SYSTEM",
    ev_share_of_premium=Decimal("0.06"),
    cost_to_serve=100,
    sla_days=1,
    description="Move a long-open claim to the front of the claims queue.",
)
CALLBACK = Action(
    action_type="HONOUR_CALLBACK",
    action_name="Honour Outstanding Callback",
    category="SERVICE",
    channel="PHONE",
    ev_share_of_premium=Decimal("0.03"),
    cost_to_serve=50,
    sla_days=1,
    description="Make the call that an agent promised.",
)
HOME_BUNDLE = Action(
    action_type="HOME_BUNDLE_CROSS_SELL",
    action_name="Home Bundle Cross-Sell",
    category="CROSS_SELL",
    channel="EMAIL",
    ev_share_of_premium=Decimal("0.15"),
    cost_to_serve=300,
    sla_days=7,
    description="Quote home cover at the multi-policy discount.",
)
MANDATE_REPAIR = Action(
    action_type="BILLING_MANDATE_REPAIR",
    action_name="Billing Mandate Repair",
    category="SERVICE",
    channel="PHONE",
    ev_share_of_premium=Decimal("0.04"),
    cost_to_serve=75,
    sla_days=2,
    description="Agree a working way to pay before the cover ends.",
)
WINBACK = Action(
    action_type="PROACTIVE_WINBACK",
    action_name="Proactive Win-Back Outreach",
    category="RETENTION",
    channel="PHONE",
    ev_share_of_premium=Decimal("0.10"),
    cost_to_serve=400,
    sla_days=5,
    description="Call a customer who is looking elsewhere and make a case for staying.",
    supervisor_threshold="Any counter-offer to a customer who may leave",
)

CATALOG = (
    LOYALTY_CREDIT,
    RATE_REVIEW,
    CLAIM_ESCALATION,
    CALLBACK,
    HOME_BUNDLE,
    MANDATE_REPAIR,
    WINBACK,
)

_ATTRIBUTE_TYPES = {
    "action_name": "string",
    "category": "string",
    "channel": "string",
    "ev_share_of_premium": SCORE_TYPE,
    "cost_to_serve": MONEY_TYPE,
    "needs_supervisor": "boolean",
    "supervisor_threshold": "string",
    "sla_days": "int",
    "description": "string",
}


def get_actions_by_category(*categories: str) -> tuple[Action, ...]:
    """Return the catalog actions in the given categories."""
    return tuple(action for action in CATALOG if action.category in categories)


def attribute_expr(name: str, catalog: Sequence[Action] = CATALOG) -> str:
    """Build a SQL expression that looks up an attribute by ``action_type`` (null if unknown)."""
    values = {action.action_type: getattr(action, name) for action in catalog}
    return f"CAST({lookup('action_type', values)} AS {_ATTRIBUTE_TYPES[name]})"


def action_catalog(
    spark: SparkSession, catalog: Sequence[Action] = CATALOG
) -> DataFrame:
    """Return the action catalog as a DataFrame."""
    schema = {"action_type": "string", **_ATTRIBUTE_TYPES}
    rows = [{name: getattr(action, name) for name in schema} for action in catalog]
    return create_small_table(spark, rows, schema)
