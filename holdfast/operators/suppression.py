"""Conduct rules that determine which actions are suppressed for each party, and why.

Rules are declarative. All rules on a table share a single scan, and matching rows are counted per
party before being joined or exploded into suppressed actions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.functions import codes
from holdfast.functions.clock import date_within_days, timestamp_within_days
from holdfast.functions.expressions import (
    any_of,
    matching_labels,
    literal,
    lookup,
    named,
)
from holdfast.operators.catalog import (
    CATALOG,
    CLAIM_ESCALATION,
    LOYALTY_CREDIT,
    RATE_REVIEW,
    Action,
    get_actions_by_category,
)
from holdfast.operators.rows import union_by_name
from holdfast.operators.skew import join_skewed
from holdfast.sources.schemas import TIMESTAMP_TYPE
from holdfast.sources.tables import Tables

COOLDOWN_DAYS = 30
# Wildcard action type that suppresses every action.
ALL_ACTIONS = "*"

TRIGGER_AGGREGATES = {
    "trigger_rows": "sum(trigger_rows)",
    "last_trigger_at": "max(last_trigger_at)",
}
FIRED_RULES_SCHEMA = f"party_id string, rule_id string, trigger_rows bigint, last_trigger_at {TIMESTAMP_TYPE}"
TRIGGER_COUNTS_SCHEMA = f"{FIRED_RULES_SCHEMA}, lapses_at {TIMESTAMP_TYPE}"


@dataclass(frozen=True)
class Rule:
    """Rule metadata reported in audits."""

    rule_id: str
    name: str
    reason: str


@dataclass(frozen=True)
class TriggeredRule(Rule):
    """Suppresses a party's actions once ``min_rows`` of its rows in ``table`` match ``condition``.

    For rules on interactions, ``within_days`` is the lookback window; ``None`` means unbounded.
    """

    table: str
    condition: str
    blocks: tuple[Action, ...]
    min_rows: int = 1
    customers_only: bool = True
    within_days: int | None = None


MORATORIUM_RULE = Rule(
    "S06", "Regulatory blackout", "The customer's state has frozen renewal offers."
)
COOLDOWN_RULE = Rule(
    "S08", "Duplicate action cooldown", "This action was taken less than a month ago."
)

CONTACT_FREQUENCY_RULE = TriggeredRule(
    "S11",
    "Excessive contact frequency",
    "We have reached out at least three times in two weeks.",
    table="interactions",
    condition=codes.OUTBOUND,
    blocks=tuple(action for action in CATALOG if action != CLAIM_ESCALATION),
    min_rows=3,
    customers_only=False,
    within_days=14,
)
# Interaction rules without a time filter. Opt-outs and contact limits also cover non-customers.
CONTACT_RULES = (
    TriggeredRule(
        "S05",
        "Cancellation in progress",
        "The customer has just asked to cancel.",
        table="interactions",
        condition=codes.CANCELLATION_REQUEST,
        blocks=get_actions_by_category("CROSS_SELL"),
        within_days=14,
    ),
    TriggeredRule(
        "S09",
        "Negative-sentiment active conversation",
        "A grievance from the past week is still open.",
        table="interactions",
        condition="sentiment = 'NEGATIVE' AND resolution IN ('ESCALATED', 'UNRESOLVED')",
        blocks=get_actions_by_category("CROSS_SELL"),
        within_days=7,
    ),
    CONTACT_FREQUENCY_RULE,
    TriggeredRule(
        "S12",
        "Do-not-contact flag",
        "The party asked not to hear from us.",
        table="interactions",
        condition="topic = 'DO_NOT_CONTACT'",
        blocks=CATALOG,
        customers_only=False,
    ),
)


def claim_rules(as_of: datetime) -> tuple[TriggeredRule, ...]:
    """Return the rules for the curated ``claims`` table."""
    return (
        TriggeredRule(
            "S01",
            "Open-claim freeze",
            "Nothing is sold while a claim awaits our decision.",
            table="claims",
            condition=codes.CLAIM_OPEN,
            blocks=get_actions_by_category("CROSS_SELL"),
        ),
        TriggeredRule(
            "S02",
            "Litigation hold",
            "A claim may end in court, so all contact goes through counsel.",
            table="claims",
            condition=codes.CLAIM_LITIGATION_RISK,
            blocks=CATALOG,
        ),
        TriggeredRule(
            "S03",
            "Recent denial cooling-off",
            "We turned down a claim too recently to offer more cover.",
            table="claims",
            condition=f"{codes.CLAIM_DENIED} AND {date_within_days('report_date', 90, as_of)}",
            blocks=get_actions_by_category("CROSS_SELL"),
        ),
    )


def contact_rules(as_of: datetime) -> tuple[TriggeredRule, ...]:
    """Return ``CONTACT_RULES`` with each rule's lookback window applied relative to ``as_of``."""

    def apply_lookback(rule: TriggeredRule) -> TriggeredRule:
        in_window = timestamp_within_days("interaction_date", rule.within_days, as_of)
        return replace(rule, condition=f"{rule.condition} AND {in_window}")

    return tuple(
        apply_lookback(rule) if rule.within_days else rule for rule in CONTACT_RULES
    )


def account_rules() -> tuple[TriggeredRule, ...]:
    """Return the rules for the curated ``billing``, ``customers`` and ``policies`` tables."""
    return (
        TriggeredRule(
            "S04",
            "Collections status",
            "No offers are made while a debt is being collected.",
            table="billing",
            condition=codes.BILL_IN_COLLECTIONS,
            blocks=(*get_actions_by_category("CROSS_SELL"), LOYALTY_CREDIT),
        ),
        TriggeredRule(
            "S07",
            "Minor party",
            "Offers go to adults only.",
            table="customers",
            condition="age < 18",
            blocks=get_actions_by_category("CROSS_SELL", "RETENTION"),
        ),
        TriggeredRule(
            "S10",
            "Premium-shock grace period",
            "A renewal around now is priced well above a quote that the customer holds.",
            table="policies",
            condition="rate_shock_flag AND days_to_renewal BETWEEN -30 AND 45",
            blocks=get_actions_by_category("CROSS_SELL"),
        ),
    )


def conduct_rules(as_of: datetime) -> tuple[TriggeredRule, ...]:
    """Return all rules triggered by a party's own records."""
    return (*claim_rules(as_of), *contact_rules(as_of), *account_rules())


def match_rules(
    df: DataFrame, rules: Sequence[TriggeredRule], *columns: str
) -> DataFrame:
    """Return one row per input row and matching rule."""
    matched_rule_ids = matching_labels({rule.rule_id: rule.condition for rule in rules})
    return df.filter(any_of(rule.condition for rule in rules)).selectExpr(
        "party_id", f"explode({matched_rule_ids}) AS rule_id", *columns
    )


def update_trigger_counts(
    existing_counts: DataFrame,
    new_interactions: DataFrame,
    rules: Sequence[TriggeredRule],
    as_of: datetime,
) -> DataFrame:
    """Merge new interactions into ``existing_counts`` and drop expired triggers.

    The result follows ``TRIGGER_COUNTS_SCHEMA``, with one row per party, rule and expiry time, so
    a rule without a lookback window needs only one row per party.
    """
    lookback_days = lookup(
        "rule_id", {rule.rule_id: rule.within_days for rule in rules}
    )
    new_triggers = match_rules(
        new_interactions,
        rules,
        "interaction_date AS last_trigger_at",
        "1L AS trigger_rows",
    ).selectExpr(
        "*", f"last_trigger_at + make_dt_interval({lookback_days}) AS lapses_at"
    )
    active_triggers = existing_counts.unionByName(new_triggers).filter(
        f"({is_expired_expr(as_of)}) IS NOT TRUE"
    )
    return active_triggers.groupBy("party_id", "rule_id", "lapses_at").agg(
        *named(TRIGGER_AGGREGATES)
    )


def is_expired_expr(as_of: datetime) -> str:
    """Return a SQL predicate matching expired rows from ``update_trigger_counts``."""
    return f"lapses_at < {literal(as_of)}"


def filter_fired_rules(
    counts: DataFrame, customers: DataFrame, rules: Sequence[TriggeredRule]
) -> DataFrame:
    """Keep the per-party counts that satisfy their rule's ``min_rows`` and ``customers_only``."""
    min_rows = lookup("rule_id", {rule.rule_id: rule.min_rows for rule in rules})
    fired = counts.filter(f"trigger_rows >= {min_rows}")
    if not any(rule.customers_only for rule in rules):
        return fired
    applies_to_all_parties = lookup(
        "rule_id", {rule.rule_id: not rule.customers_only for rule in rules}
    )
    customer_flags = customers.selectExpr("party_id", "TRUE AS is_customer")
    return (
        fired.join(customer_flags, "party_id", "left")
        .filter(f"is_customer OR {applies_to_all_parties}")
        .drop("is_customer")
    )


def without_customer_check(rules: Sequence[TriggeredRule]) -> tuple[TriggeredRule, ...]:
    """Return the rules with ``customers_only`` disabled. This avoids a join when the suppressions
    will only be applied to customers' actions anyway."""
    return tuple(replace(rule, customers_only=False) for rule in rules)


def build_rule_suppressions(
    curated: Tables, rules: Sequence[TriggeredRule], as_of: datetime
) -> DataFrame:
    """Return one row per party, fired rule and suppressed action, regardless of trigger count.

    ``curated`` must contain ``customers`` and every table referenced by a rule.
    """
    matches = [
        match_rules(curated[table], [rule for rule in rules if rule.table == table])
        for table in dict.fromkeys(rule.table for rule in rules)
    ]
    counts = (
        union_by_name(matches)
        .groupBy("party_id", "rule_id")
        .agg(*named({"trigger_rows": "count(*)"}))
    )
    suppressed_types = lookup(
        "rule_id", {rule.rule_id: _action_types(rule.blocks) for rule in rules}
    )
    suppressions = filter_fired_rules(counts, curated["customers"], rules).selectExpr(
        "party_id", f"explode({suppressed_types}) AS action_type", "rule_id"
    )
    return _add_rule_details(suppressions, rules, as_of)


def build_cooldown_suppressions(action_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return one suppression per logged action still in cooldown, regardless of its outcome."""
    suppressions = filter_in_cooldown(action_log, as_of).selectExpr(
        "party_id",
        "action_type",
        f"{literal(COOLDOWN_RULE.rule_id)} AS rule_id",
        "executed_at",
    )
    return _add_rule_details(
        suppressions,
        [COOLDOWN_RULE],
        as_of,
        f"executed_at + INTERVAL {COOLDOWN_DAYS} DAYS",
    )


def filter_in_cooldown(action_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the logged actions still within their cooldown period."""
    return action_log.filter(timestamp_within_days("executed_at", COOLDOWN_DAYS, as_of))


def build_moratorium_suppressions(
    customers: DataFrame, moratoriums: DataFrame, as_of: datetime
) -> DataFrame:
    """Suppress renewal offers and rate messages for customers in states with an active moratorium.

    ``moratoriums`` has ``state``, ``start_date`` and ``end_date``; both dates are inclusive. The
    result also includes ``state``.
    """
    active_moratoriums = moratoriums.filter(
        f"{literal(as_of.date())} BETWEEN start_date AND end_date"
    )
    suppressions = customers.join(active_moratoriums, "state", "left_semi").selectExpr(
        "party_id",
        f"explode({literal(_action_types([LOYALTY_CREDIT, RATE_REVIEW]))}) AS action_type",
        f"{literal(MORATORIUM_RULE.rule_id)} AS rule_id",
        "state",
    )
    return _add_rule_details(suppressions, [MORATORIUM_RULE], as_of, extra=["state"])


def suppression_list(
    curated: Tables,
    action_log: DataFrame,
    as_of: datetime,
    rules: Sequence[TriggeredRule] | None = None,
    moratoriums: DataFrame | None = None,
) -> DataFrame:
    """Union the suppressions from rules, cooldowns and, if provided, moratoriums."""
    suppressions = build_rule_suppressions(
        curated, rules or conduct_rules(as_of), as_of
    )
    suppressions = suppressions.unionByName(
        build_cooldown_suppressions(action_log, as_of)
    )
    if moratoriums is None:
        return suppressions
    moratorium_suppressions = build_moratorium_suppressions(
        curated["customers"], moratoriums, as_of
    )
    return suppressions.unionByName(moratorium_suppressions.drop("state"))


def exclude_suppressed(actions: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Filter out suppressed actions. A ``*`` suppression removes all of a party's actions."""
    suppressed_by_party = suppressions.groupBy("party_id").agg(
        *named({"_blocked": "collect_set(action_type)"})
    )
    is_suppressed = (
        f"arrays_overlap(_blocked, array(action_type, {literal(ALL_ACTIONS)}))"
    )
    return (
        join_skewed(actions, suppressed_by_party, ["party_id"], "left")
        .filter(f"{is_suppressed} IS NOT TRUE")
        .selectExpr(*actions.columns)
    )


def _action_types(actions: Sequence[Action]) -> list[str]:
    return [action.action_type for action in actions]


def _add_rule_details(
    suppressions: DataFrame,
    rules: Sequence[Rule],
    as_of: datetime,
    expires_at: str = "NULL",
    extra: Sequence[str] = (),
) -> DataFrame:
    return suppressions.selectExpr(
        "party_id",
        "action_type",
        "rule_id",
        f"{lookup('rule_id', {rule.rule_id: rule.name for rule in rules})} AS rule_name",
        f"{lookup('rule_id', {rule.rule_id: rule.reason for rule in rules})} AS reason",
        f"{literal(as_of)} AS suppressed_at",
        f"CAST({expires_at} AS timestamp_ntz) AS expires_at",
        *extra,
    )
