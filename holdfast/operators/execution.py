"""Action execution: approve or reject agent requests, and build audit log rows and alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.functions.codes import SUPPRESSED
from holdfast.functions.expressions import (
    alias_expressions,
    first_matching_label,
    literal,
    named,
    record,
)
from holdfast.functions.text import render
from holdfast.operators.recommendations import ACTION_KEY, action_offers
from holdfast.operators.skew import join_skewed
from holdfast.operators.suppression import (
    build_cooldown_suppressions,
    filter_in_cooldown,
)
from holdfast.sources.schemas import TABLE_COLUMNS

DECISION_COLUMNS = {
    "request_id": "bigint",
    "party_id": "string",
    "action_type": "string",
    "executed_by": "string",
    "success": "boolean",
    "error": "string",
    "action_name": "string",
    "channel": "string",
    "log_id": "string",
}

ALERT_COLUMNS = {
    "request_id": "bigint",
    "party_id": "string",
    "action_name": "string",
    "reason_codes": "array<string>",
    "evidence_ref": "string",
    "payload": "string",
}


def decide_requests(
    requests: DataFrame,
    recommendations: DataFrame,
    action_log: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Approve or reject each distinct request.

    A request is rejected if the action is not offered to the party, is suppressed, or duplicates
    another request. An already logged request takes precedence, then the one with the lowest ID.
    The log ID is derived from the request, so replays are idempotent: a replayed request matches
    its own log row and is approved again.
    """
    first_requests = requests.groupBy(*ACTION_KEY).agg(
        *named({"first_request": "min(request_id)"})
    )
    logged_actions = (
        filter_in_cooldown(action_log, as_of)
        .groupBy(*ACTION_KEY)
        .agg(*named({"logged": "max(log_id)"}))
    )
    action_state = first_requests
    for lookup_df in (action_offers(recommendations), logged_actions):
        action_state = action_state.join(
            lookup_df.hint("merge"), list(ACTION_KEY), "left"
        )

    request_log_id = _log_id_expr("request_id")
    error = first_matching_label(
        {
            "NOT_FOUND": "status IS NULL",
            "SUPPRESSED": f"{SUPPRESSED} AND logged IS DISTINCT FROM {request_log_id}",
            "DUPLICATE": f"{request_log_id} <> coalesce(logged, {_log_id_expr('first_request')})",
        }
    )
    distinct_requests = requests.select(
        "request_id", *ACTION_KEY, "executed_by"
    ).distinct()
    return (
        join_skewed(distinct_requests, action_state, ACTION_KEY, "inner")
        .selectExpr("*", f"{error} AS error")
        .selectExpr(
            "*",
            "error IS NULL AS success",
            f"IF(error IS NULL, {request_log_id}, NULL) AS log_id",
        )
        .selectExpr(*DECISION_COLUMNS)
    )


def log_entries(decisions: DataFrame, as_of: datetime) -> DataFrame:
    """Build audit log rows for the approved requests."""
    approved = decisions.filter("success").selectExpr(
        "*", "'SENT' AS outcome", f"{render('Request {request_id}')} AS notes"
    )
    return to_log_rows(approved, as_of)


def to_log_rows(actions: DataFrame, as_of: datetime) -> DataFrame:
    """Cast rows with at least ``party_id`` and ``action_type`` to the audit log schema.

    If missing or null, ``executed_at`` defaults to ``as_of`` and ``log_id`` to a hash of the party,
    action and timestamp. Other missing columns are set to null.
    """
    input_columns = {column: column for column in actions.columns}
    input_timestamp = (
        f"CAST({input_columns.get('executed_at', 'NULL')} AS timestamp_ntz)"
    )
    executed_at = f"coalesce({input_timestamp}, {literal(as_of)})"
    log_id = f"coalesce(string({input_columns.get('log_id', 'NULL')}), {_log_id_expr(executed_at)})"
    value_exprs = input_columns | {"executed_at": executed_at, "log_id": log_id}
    columns = {
        name: f"CAST({value_exprs.get(name, 'NULL')} AS {data_type})"
        for name, data_type in TABLE_COLUMNS["action_log"].items()
    }
    return actions.selectExpr(*alias_expressions(columns))


def build_alerts(decisions: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Build one chat payload per approved request, using its action's first evidence record.

    Payloads are sent externally, so they contain only IDs, codes and system-generated text, never
    names, addresses or call content.
    """
    line_templates = (
        "{action_name} was started for {party_id}.",
        "Why: {coalesce(reason_text, 'see the codes and the evidence.')}",
        "Codes: {nullif(array_join(reason_codes, ', '), '')}",
        "Evidence: {evidence_ref}",
    )
    text = f"concat_ws('\\n', {', '.join(map(render, line_templates))})"
    return (
        decisions.filter("success")
        .select("request_id", *ACTION_KEY)
        .join(action_offers(recommendations), list(ACTION_KEY))
        .selectExpr("*", f"to_json({record({'text': text})}) AS payload")
        .selectExpr(*ALERT_COLUMNS)
    )


def status_changes(
    before: DataFrame,
    after: DataFrame,
    decisions: DataFrame,
    action_log: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compare the status of each customer's actions across two recommendation snapshots.

    Also reports whether any of the ``decisions`` executed the action in between, and when its
    cooldown expires according to ``action_log``.
    """
    executed = decisions.groupBy(*ACTION_KEY).agg(
        *named({"executed": "bool_or(success)"})
    )
    cooldowns = (
        build_cooldown_suppressions(action_log, as_of)
        .groupBy(*ACTION_KEY)
        .agg(*named({"cooldown_until": "max(expires_at)"}))
    )
    changes = action_offers(before).selectExpr(*ACTION_KEY, "status AS status_before")
    statuses_after = action_offers(after).selectExpr(
        *ACTION_KEY, "status AS status_after"
    )
    for lookup_df in (executed, statuses_after, cooldowns):
        changes = changes.join(lookup_df.hint("merge"), list(ACTION_KEY), "left")
    return changes.fillna({"executed": False})


def _log_id_expr(event_key: str) -> str:
    return (
        f"sha2(concat_ws('/', CAST({event_key} AS string), party_id, action_type), 256)"
    )
