"""Tests for the action log audit and outcome report, using hand-computed expected values."""

from datetime import date

import pytest

from holdfast.operators.action_history import action_log_audit, action_outcome_report
from tests.support import (
    LARGE_DATA_CONF,
    NOW,
    ago,
    day,
    collect_by_key,
    settings,
    table,
)

CROSS_SELL = "HOME_BUNDLE_CROSS_SELL"
ESCALATION = "STALLED_CLAIM_ESCALATION"


def make_action_log(spark, *rows):
    columns = ("log_id", "party_id", "action_type", "executed_at", "outcome")
    return table(spark, "action_log", *(dict(zip(columns, row)) for row in rows))


@pytest.mark.parametrize("scale", [{}, LARGE_DATA_CONF])
def test_audit_evaluates_rules_as_of_execution_time(spark, scale):
    def make_interaction(party_id, timestamp, **columns):
        return {
            "party_id": party_id,
            "interaction_date": timestamp,
            "direction": "OUTBOUND",
            **columns,
        }

    interactions_df = table(
        spark,
        "interactions",
        make_interaction("P", ago(14), topic="CANCELLATION_REQUEST"),
        *[make_interaction("P", ago(7), sentiment="NEGATIVE", resolution="ESCALATED")]
        * 2,
        make_interaction("P", NOW, topic="DO_NOT_CONTACT", direction="INBOUND"),
        make_interaction("Q", None, topic="DO_NOT_CONTACT"),
    )
    one_second_later = ago(seconds=-1)
    action_log_df = make_action_log(
        spark,
        ("on the limits", "P", CROSS_SELL, NOW),
        ("exempt", "P", ESCALATION, NOW),
        ("past the limits", "P", CROSS_SELL, one_second_later),
        ("undated", "P", CROSS_SELL, None),
        ("1 before the hold", "Q", "RETIRED", ago(30)),
        ("2 hold", "Q", "*", ago(30)),
        ("3 held", "Q", CROSS_SELL, ago(30)),
        ("still held", "Q", ESCALATION, NOW),
        ("released", "Q", "RETIRED", one_second_later),
    )
    with settings(spark, scale):
        audit_df = action_log_audit(action_log_df, interactions_df)
        assert collect_by_key(
            audit_df, "log_id", "previous_at", "outbound_contacts", "breached_rules"
        ) == {
            "on the limits": (None, 3, ["S05", "S09", "S11"]),
            "exempt": (None, 3, []),
            "past the limits": (NOW, 2, ["S08", "S12"]),
            "undated": (None, None, None),
            "1 before the hold": (None, 0, []),
            "3 held": (None, 0, ["S08"]),
            "still held": (None, 0, ["S08"]),
            "released": (ago(30), 0, []),
        }


def test_attributes_cancellation_to_latest_action_in_prior_30_days(spark):
    def make_cancelled_policy(party_id, premium, status="CANCELLED"):
        cancellation_fields = {"status": status, "cancellation_date": day(0)}
        return {"party_id": party_id, "premium_amount": premium, **cancellation_fields}

    action_log_df = make_action_log(
        spark,
        ("1", "P", CROSS_SELL, ago(30), "ACCEPTED"),
        ("2", "P", ESCALATION, ago(30), "FAILED"),
        ("3", "P", CROSS_SELL, NOW, "DECLINED"),
        ("4", "P", "RETIRED", ago(1)),
        ("5", "Q", CROSS_SELL, ago(31), "accepted"),
        ("6", "Q", CROSS_SELL, ago(31)),
        ("7", "Q", CROSS_SELL, None),
    )
    cancelled_policies = [
        make_cancelled_policy("P", premium) for premium in (100, -30, None)
    ]
    policies_df = table(
        spark,
        "policies",
        *cancelled_policies,
        make_cancelled_policy("P", 5, "ACTIVE"),
        make_cancelled_policy("Q", 7),
    )
    september = date(2026, 9, 1)
    october = date(2026, 10, 1)
    assert set(action_outcome_report(action_log_df, policies_df).collect()) == {
        (CROSS_SELL, september, 3, 2, 1, 0, 0, 900, 0, 0),
        (CROSS_SELL, october, 1, 1, 0, 1, 0, 300, 0, 0),
        (CROSS_SELL, None, 1, 1, 0, 0, 0, 300, 0, 0),
        (ESCALATION, september, 1, 1, 0, 0, 1, 100, 3, 70),
    }
