"""Compliance audit and outcome reporting for the action log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from holdfast.functions.expressions import (
    alias_expressions,
    matching_labels,
    literal,
    lookup,
    named,
    is_in,
    explode_records,
)
from holdfast.operators.catalog import CATALOG, Action, attribute_expr
from holdfast.operators.rows import union_by_name
from holdfast.operators.skew import forward_fill, with_preceding_sums
from holdfast.operators.suppression import (
    ALL_ACTIONS,
    CONTACT_RULES,
    COOLDOWN_RULE,
    COOLDOWN_DAYS,
    CONTACT_FREQUENCY_RULE,
    match_rules,
)

OUTCOMES = ("ACCEPTED", "DECLINED", "FAILED")
# Attribution window: the maximum number of calendar days from an action to a cancellation.
ATTRIBUTION_DAYS = 30

_LOG_COLUMNS = ("log_id", "party_id", "action_type", "executed_at")
_IS_HOLD = f"action_type = {literal(ALL_ACTIONS)}"


def action_log_audit(action_log: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each executed action with the cooldown and contact rules it breached at that time.

    Also adds ``previous_at``, the previous execution of the same action for the party, and
    ``outbound_contacts``, the count for the preceding 14 days. Holds are not audited, and actions
    without a timestamp get nulls.

    Each triggering contact or hold emits a +1 event for its rule when it starts and a -1 event when
    it expires. Actions are checked against the per-party running sums of these events, which avoids
    a range join between actions and contacts.
    """
    log = action_log.select(*_LOG_COLUMNS)
    actions = log.filter(f"NOT {_IS_HOLD}")
    dated = actions.filter("executed_at IS NOT NULL").selectExpr(
        "*", "executed_at AS at"
    )
    dated = forward_fill(
        dated, ["party_id", "action_type"], ["at", "log_id"], "at", "previous_at"
    )
    rule_ids = [COOLDOWN_RULE.rule_id, *(rule.rule_id for rule in CONTACT_RULES)]
    # Log rows sort first on ties, so contacts and expiries at the same instant do not apply yet.
    running_counts = with_preceding_sums(
        union_by_name([dated, _rule_count_deltas(log.filter(_IS_HOLD), interactions)]),
        ["party_id"],
        ["at", asc_nulls_last("log_id")],
        {
            rule_id: f"IF(rule_id = {literal(rule_id)}, change, 0)"
            for rule_id in rule_ids
        },
    )
    breaches = {
        rule.rule_id: f"{rule.rule_id} >= {rule.min_rows}"
        f" AND {is_in('action_type', (action.action_type for action in rule.blocks))}"
        for rule in CONTACT_RULES
    }
    in_cooldown = f"previous_at >= at - INTERVAL {COOLDOWN_DAYS} DAYS"
    breaches[COOLDOWN_RULE.rule_id] = f"{COOLDOWN_RULE.rule_id} > 0 OR {in_cooldown}"
    audit_exprs = {
        "outbound_contacts": CONTACT_FREQUENCY_RULE.rule_id,
        "breached_rules": matching_labels(dict(sorted(breaches.items()))),
    }
    columns = (*_LOG_COLUMNS, "previous_at", *alias_expressions(audit_exprs))
    audited = running_counts.filter("rule_id IS NULL").selectExpr(*columns)
    return union_by_name([audited, actions.filter("executed_at IS NULL")])


def action_outcome_report(
    action_log: DataFrame, policies: DataFrame, catalog: Sequence[Action] = CATALOG
) -> DataFrame:
    """Aggregate outcomes, cost and attributed cancellations per catalog action and month.

    Attribution is last-touch: a cancelled policy counts once, towards its party's latest action in
    the preceding 30 days.
    """
    keys = ["action_type", "action_month"]
    actions = action_log.filter(
        is_in("action_type", (a.action_type for a in catalog))
    ).selectExpr("*", "trunc(CAST(executed_at AS date), 'month') AS action_month")
    measures = {
        "actions": "count(*)",
        "parties": "count(DISTINCT party_id)",
        **{
            outcome.lower(): f"count_if(outcome = {literal(outcome)})"
            for outcome in OUTCOMES
        },
    }
    cost = f"CAST(actions * {attribute_expr('cost_to_serve', catalog)} AS decimal(22,2)) AS total_cost"
    return (
        actions.groupBy(*keys)
        .agg(*named(measures))
        .join(_attribute_policy_losses(actions, policies), keys, "left")
        .selectExpr(
            *keys,
            *measures,
            cost,
            "coalesce(policies, 0) AS policies_lost",
            "CAST(coalesce(premium, 0) AS decimal(22,2)) AS premium_lost",
        )
    )


def _rule_count_deltas(holds: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return the timestamped +1 and -1 changes to each party's count for each rule."""
    contacts = match_rules(interactions, CONTACT_RULES, "interaction_date AS began")
    hold_exprs = {
        "rule_id": literal(COOLDOWN_RULE.rule_id),
        "began": "executed_at",
        "id": "log_id",
    }
    hold_events = holds.selectExpr("party_id", *alias_expressions(hold_exprs))
    window_days = {rule.rule_id: rule.within_days for rule in CONTACT_RULES}
    duration = f"make_dt_interval({lookup('rule_id', window_days | {COOLDOWN_RULE.rule_id: COOLDOWN_DAYS})})"
    deltas = [
        {"at": "began", "log_id": "id", "change": "1"},
        {"at": f"began + {duration}", "log_id": "string(NULL)", "change": "-1"},
    ]
    triggers = union_by_name([contacts, hold_events])
    return triggers.selectExpr("party_id", "rule_id", explode_records(deltas)).filter(
        "at IS NOT NULL"
    )


def _attribute_policy_losses(actions: DataFrame, policies: DataFrame) -> DataFrame:
    """Sum the cancelled policies and premium attributed to each action type and month.

    Both sides are pre-aggregated to one row per party and day, so the join has no hot key.
    """
    latest_per_day = actions.groupBy(
        "party_id", *named({"day": "CAST(executed_at AS date)"})
    ).agg(
        *named({"last": "max(struct(executed_at, log_id, action_type, action_month))"})
    )
    lookback_dates = (
        f"sequence(cancellation_date - {ATTRIBUTION_DAYS}, cancellation_date - 1)"
    )
    cancellations = (
        policies.filter("status = 'CANCELLED'")
        .groupBy("party_id", "cancellation_date")
        .agg(*named({"policies": "count(*)", "premium": "sum(premium_amount)"}))
    )
    return (
        cancellations.selectExpr("*", f"explode({lookback_dates}) AS day")
        .join(latest_per_day, ["party_id", "day"])
        .groupBy(*cancellations.columns)
        .agg(*named({"last": "max(last)"}))
        .groupBy("last.action_type", "last.action_month")
        .agg(*named({"policies": "sum(policies)", "premium": "sum(premium)"}))
    )
