"""Impact of manually logged actions and holds on recommendations and the allowed actions feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import named
from holdfast.operators.recommendations import ACTION_KEY
from holdfast.operators.rows import find_missing_rows
from holdfast.operators.skew import join_skewed
from holdfast.operators.suppression import ALL_ACTIONS, COOLDOWN_RULE, COOLDOWN_DAYS
from holdfast.sources.tables import Tables


def entry_effects(entries: DataFrame, before: Tables, after: Tables) -> DataFrame:
    """Return each log entry with its cooldown expiry and its action's status before and after.

    ``before`` and ``after`` contain ``suppressions``, ``recommendations`` and ``allowed_actions``.
    Each row removed from the feed is attributed to the earliest entry that blocks it, including
    holds, with ties broken by the lowest ID. ``withdrawn_rows`` and ``withdrawn_value`` are the
    count and total expected value of the rows attributed to an entry.
    """
    cooldowns = (
        after["suppressions"]
        .filter(f"rule_id = '{COOLDOWN_RULE.rule_id}'")
        .selectExpr(
            *ACTION_KEY,
            f"expires_at - INTERVAL {COOLDOWN_DAYS} DAYS AS executed_at",
            "expires_at",
        )
    )
    effects = join_skewed(
        entries, cooldowns.distinct(), [*ACTION_KEY, "executed_at"], "left"
    )
    blocking_entries = effects.filter("expires_at IS NOT NULL")
    withdrawals = _attribute_withdrawals(
        blocking_entries, before["allowed_actions"], after["allowed_actions"]
    )
    for status_column, tables in {
        "status_before": before,
        "status_after": after,
    }.items():
        statuses = (
            tables["recommendations"]
            .groupBy(*ACTION_KEY)
            .agg(*named({status_column: "min(status)"}))
        )
        effects = join_skewed(effects, statuses, ACTION_KEY, "left")
    return effects.join(withdrawals, "log_id", "left").selectExpr(
        "log_id",
        *ACTION_KEY,
        *("executed_at", "expires_at", "status_before", "status_after"),
        "coalesce(withdrawn_rows, 0) AS withdrawn_rows",
        "CAST(coalesce(withdrawn_value, 0) AS decimal(32,2)) AS withdrawn_value",
    )


def _attribute_withdrawals(
    entries: DataFrame, allowed_before: DataFrame, allowed_after: DataFrame
) -> DataFrame:
    offer_totals = allowed_before.groupBy(*ACTION_KEY).agg(
        *named({"offers": "count(*)", "value": "sum(expected_value)"})
    )
    withdrawn = find_missing_rows(
        offer_totals, allowed_after.select(*ACTION_KEY).distinct(), *ACTION_KEY
    )
    earliest_entries = entries.groupBy(*ACTION_KEY).agg(
        *named({"entry": "min(struct(executed_at, log_id))"})
    )
    holds = earliest_entries.filter(f"action_type = '{ALL_ACTIONS}'").selectExpr(
        "party_id", "entry AS hold"
    )
    return (
        withdrawn.join(earliest_entries, list(ACTION_KEY), "left")
        .join(holds, "party_id", "left")
        .groupBy(*named({"log_id": "least(entry, hold).log_id"}))
        .agg(*named({"withdrawn_rows": "sum(offers)", "withdrawn_value": "sum(value)"}))
    )
