"""Compute when a lookback window expiry next changes a party's signals or suppressions.

Calls, visits, contacts and logged actions use rolling windows measured in 24-hour periods, so they
can expire at any time of day. All other time-dependent values change at midnight.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.functions.clock import timestamp_within_days
from holdfast.functions.expressions import any_of, literal, record
from holdfast.operators.rollups import ROLLUP_WINDOWS, aggregate_by_party
from holdfast.operators.suppression import COOLDOWN_RULE, COOLDOWN_DAYS, TriggeredRule

# Window name -> (lookback in days, SQL filter condition).
Windows = Mapping[str, tuple[int, str]]


def has_window(rule: TriggeredRule) -> bool:
    """Return whether the rule defines a lookback window over interactions."""
    return rule.table == "interactions" and rule.within_days is not None


def compute_next_window_expiry(
    interactions: DataFrame,
    action_log: DataFrame,
    rules: Sequence[TriggeredRule],
    as_of: datetime,
) -> DataFrame:
    """Return the earliest expiry for each party that has a row in any lookback window.

    ``holds_until`` is the last timestamp before a row expires. ``window_name`` is the rollup window
    or rule it expires from, with ties broken by name. Rows with a null timestamp are ignored.
    ``interactions`` may also be compacted activity.
    """
    rule_windows = {
        r.rule_id: (r.within_days, r.condition) for r in rules if has_window(r)
    }
    expiries = _compute_window_ends(
        interactions, "interaction_date", {**ROLLUP_WINDOWS, **rule_windows}, as_of
    ).union(
        _compute_window_ends(
            action_log,
            "executed_at",
            {COOLDOWN_RULE.rule_id: (COOLDOWN_DAYS, "TRUE")},
            as_of,
        )
    )
    return aggregate_by_party(expiries, {"ending": "min(ending)"}).select(
        "party_id", "ending.*"
    )


def _compute_window_ends(
    df: DataFrame, time_column: str, windows: Windows, as_of: datetime
) -> DataFrame:
    """Return the earliest expiry for each row that falls within at least one window."""
    predicates, expiry_exprs = [], []
    for name, (days, condition) in windows.items():
        predicates.append(
            f"({condition}) AND {timestamp_within_days(time_column, days, as_of)}"
        )
        expiry = {
            "holds_until": f"{time_column} + INTERVAL {days:d} DAYS",
            "window_name": literal(name),
        }
        expiry_exprs.append(f"IF({predicates[-1]}, {record(expiry)}, NULL)")
    earliest_expiry = f"array_min(array({', '.join(expiry_exprs)})) AS ending"
    return df.filter(any_of(predicates)).selectExpr("party_id", earliest_expiry)
