"""Tests for suppression thresholds, recommendation output and action execution."""

import json
from decimal import Decimal

import pytest

from holdfast.functions.text import render
from holdfast.operators.candidates import EligibilityRule
from holdfast.operators.catalog import Action, action_catalog
from holdfast.operators.suppression import TriggeredRule
from holdfast.operators.keys import KeySet
from holdfast.plans import layout
from holdfast.plans.act import (
    action_log,
    with_warehouse_action_log,
    execute_requests,
    log_actions,
    queue_alerts,
)
from holdfast.plans.book import Book, BusinessRules
from holdfast.queries.inputs import load_book
from holdfast.sources.scratch import materialize
from tests.books import make_at_risk_couple, customers
from tests.support import (
    LARGE_DATA_CONF,
    NOW,
    ago,
    day,
    collect_by_key,
    collect_dicts,
    settings,
    table,
)


def get_triggered_suppressions(book):
    return {
        (row["party_id"], row["rule_id"]) for row in collect_dicts(book.suppressions)
    }


def test_suppression_rules_respect_threshold_boundaries(book_of):
    def make_party_rows(party_id, offset):
        def make_interaction(days_ago, **columns):
            return {
                "party_id": party_id,
                "interaction_date": ago(days_ago, seconds=offset),
                **columns,
            }

        auto_fields = {"party_id": party_id, "line_of_business": "AUTO"}
        renewal_fields = {
            "status": "PENDING_RENEWAL",
            "expiration_date": day(45 + offset),
        }
        at_fault_fields = {
            "claim_status": "OPEN",
            "fault_indicator": "AT_FAULT",
            "paid_amount": 100,
        }
        return {
            "claims": [
                {
                    "party_id": party_id,
                    **at_fault_fields,
                    "reserve_amount": 201 - offset,
                },
                {
                    "party_id": party_id,
                    "claim_status": "DENIED",
                    "report_date": day(-90 - offset),
                },
            ],
            "interactions": [
                make_interaction(
                    14, topic="CANCELLATION_REQUEST", direction="OUTBOUND"
                ),
                make_interaction(
                    7,
                    sentiment="NEGATIVE",
                    resolution="ESCALATED",
                    direction="OUTBOUND",
                ),
                make_interaction(-1, direction="OUTBOUND"),
            ],
            "policies": [{**auto_fields, **renewal_fields, "premium_amount": 100}],
            "premium_quotes": [{**auto_fields, "quoted_premium": 1}],
            "action_log": [
                {
                    "party_id": party_id,
                    "action_type": "ANY",
                    "executed_at": ago(30, seconds=offset),
                }
            ],
        }

    at_threshold = make_party_rows("on", 0)
    past_threshold = make_party_rows("beyond", 1)
    book = book_of(
        **customers("on", "beyond"),
        **{name: at_threshold[name] + past_threshold[name] for name in at_threshold},
    )
    rule_ids = ("S01", "S02", "S03", "S05", "S08", "S09", "S10", "S11")
    assert get_triggered_suppressions(book) == {
        ("beyond", "S01"),
        *(("on", rule_id) for rule_id in rule_ids),
    }


def test_non_customer_is_suppressed_by_opt_out_but_not_by_cancellation(book_of):
    book = book_of(
        interactions=[
            {"party_id": "stranger", "topic": "DO_NOT_CONTACT"},
            {
                "party_id": "stranger",
                "topic": "CANCELLATION_REQUEST",
                "interaction_date": NOW,
            },
        ]
    )
    assert get_triggered_suppressions(book) == {("stranger", "S12")}


def test_emits_one_row_per_claim_and_suppression_pair(book_of):
    open_claim_fields = {"party_id": "P", "claim_status": "OPEN", "claim_type": "THEFT"}
    book = book_of(
        **customers("P"),
        claims=[
            {"claim_id": "old", "report_date": day(-61), **open_claim_fields},
            {"claim_id": "young", "report_date": day(-60), **open_claim_fields},
        ],
        interactions=[{"party_id": "P", "topic": "DO_NOT_CONTACT"}],
        action_log=[
            {
                "party_id": "P",
                "action_type": "STALLED_CLAIM_ESCALATION",
                "executed_at": NOW,
            }
        ],
    )
    columns = ("rank_for_customer", "evidence_ref", "suppression_rule_id", "urgency")
    assert collect_by_key(book.recommendations, *columns) == {
        1: ("old", "S08", Decimal("0.6")),
        2: ("old", "S12", Decimal("0.6")),
        3: ("young", "S08", Decimal("0.45")),
        4: ("young", "S12", Decimal("0.45")),
    }


def test_thousands_of_duplicate_log_rows_get_distinct_ranks(book_of):
    log_entry = {
        "party_id": "A",
        "action_type": "SUPERVISOR_RATE_REVIEW",
        "executed_at": NOW,
    }
    book = book_of(**make_at_risk_couple(), action_log=[log_entry] * 2001)
    party_a_df = book.recommendations.filter("party_id = 'A'")
    rule_by_rank = collect_by_key(
        party_a_df, "rank_for_customer", "suppression_rule_id"
    )
    assert rule_by_rank == dict(
        enumerate([None] * 3 + ["S01", "S05", "S10"] + ["S08"] * 2001, start=1)
    )
    assert book.flagged_actions.filter("suppression_rule_id = 'S08'").count() == 2001


def test_allowed_actions_respect_moratoriums_and_wildcard_holds(spark, book_of):
    wildcard_hold = {"party_id": "B", "action_type": "*", "executed_at": ago(1)}
    tables = book_of(**make_at_risk_couple(), action_log=[wildcard_hold]).tables

    def get_allowed_actions(*periods):
        rows = [
            {"state": "CA", "start_date": day(start), "end_date": day(end)}
            for start, end in periods
        ]
        book = Book(
            tables,
            NOW,
            BusinessRules(moratoriums=table(spark, "moratoriums", *rows, {})),
        )
        return collect_by_key(book.allowed_actions, "action_type", "party_id")

    assert get_allowed_actions((-9, 0), (0, 9)) == {
        "PROACTIVE_WINBACK": "A",
        "STALLED_CLAIM_ESCALATION": "A",
    }
    assert len(get_allowed_actions((-9, -1), (1, 9))) == 4


def test_supports_custom_actions_and_rules(book_of):
    reminder = Action(
        "REMIND", "Reminder", "SERVICE", "EMAIL", Decimal("0.01"), 1, 1, "Remind."
    )
    eligibility_rule = EligibilityRule(
        reminder,
        "billing",
        "billing_status = 'GRACE'",
        render("{amount_due} due"),
        "billing_id",
    )
    suppression_rule = TriggeredRule(
        "X1", "Shopping", "Has a quote.", "quotes", "TRUE", (reminder,)
    )
    rules = BusinessRules(
        eligibility=[eligibility_rule], conduct=lambda as_of: [suppression_rule]
    )
    book = Book(book_of(**make_at_risk_couple()).tables, NOW, rules)
    columns = ("action_name", "reason_text", "expected_value", "suppression_rule_name")
    assert collect_by_key(book.recommendations, "party_id", *columns) == {
        "A": ("Reminder", "11475.00 due", Decimal("243.27"), "Shopping")
    }


def test_catalog_lists_costs_and_supervisor_thresholds(spark):
    catalog = collect_dicts(action_catalog(spark))
    assert [row["cost_to_serve"] for row in catalog] == [
        500,
        200,
        100,
        50,
        300,
        75,
        400,
    ]
    assert [row["action_type"] for row in catalog if row["supervisor_threshold"]] == [
        "SUPERVISOR_RATE_REVIEW",
        "PROACTIVE_WINBACK",
    ]


@pytest.fixture(scope="module")
def recommendations(spark, couple_data):
    return materialize(load_book(spark, couple_data).recommendations)


def make_requests_for_party_a(spark, *requests):
    rows = [
        {"request_id": request_id, "party_id": "A", "action_type": action_type}
        for request_id, action_type in requests
    ]
    return table(spark, "action_requests", *rows)


def test_request_decisions_and_logging_are_idempotent(
    spark, warehouse, recommendations
):
    existing_entry = {
        "log_id": "earlier",
        "party_id": "A",
        "action_type": "PROACTIVE_WINBACK",
    }
    with_warehouse_action_log(
        {"action_log": table(spark, "action_log", existing_entry)}, warehouse
    )
    requests_df = make_requests_for_party_a(
        spark,
        (6, "PROACTIVE_WINBACK"),
        (5, "PROACTIVE_WINBACK"),
        (5, "PROACTIVE_WINBACK"),
        (7, "HOME_BUNDLE_CROSS_SELL"),
        (8, "HONOUR_CALLBACK"),
    )
    for _ in range(2):
        decisions_df = execute_requests(requests_df, recommendations, warehouse, NOW)
        errors = collect_by_key(decisions_df, "request_id", "error")
        assert errors == {5: None, 6: "DUPLICATE", 7: "SUPPRESSED", 8: "NOT_FOUND"}
    accepted_log_id = collect_by_key(decisions_df, "request_id", "log_id")[5]

    late_request_df = make_requests_for_party_a(spark, (1, "PROACTIVE_WINBACK"))
    late_decisions_df = execute_requests(
        late_request_df, recommendations, warehouse, ago(-1)
    )
    assert collect_by_key(late_decisions_df, "request_id", "error") == {1: "DUPLICATE"}

    with_warehouse_action_log({"action_log": table(spark, "action_log")}, warehouse)
    log_entries = collect_by_key(
        action_log(warehouse), "log_id", "channel", "executed_at"
    )
    assert log_entries == {"earlier": (None, None), accepted_log_id: ("PHONE", NOW)}
    assert warehouse.read(layout.REQUEST_DECISIONS).count() == 5


def test_skewed_party_is_deduplicated_to_one_join_key(
    spark, warehouse, recommendations
):
    requests_df = spark.range(3000).selectExpr(
        "id AS request_id",
        "IF(id % 3 = 0, 'A', string(id)) AS party_id",
        "'PROACTIVE_WINBACK' AS action_type",
        "'agent' AS executed_by",
    )
    with settings(spark, LARGE_DATA_CONF):
        assert KeySet(requests_df, "party_id").count() == 2001
        decisions_df = execute_requests(requests_df, recommendations, warehouse, NOW)
    error_counts = collect_by_key(
        decisions_df.groupBy("error").count(), "error", "count"
    )
    assert error_counts == {None: 1, "DUPLICATE": 999, "NOT_FOUND": 2000}


def test_request_redelivered_after_cooldown_is_not_logged_again(
    spark, warehouse, recommendations
):
    request_df = make_requests_for_party_a(spark, (1, "PROACTIVE_WINBACK"))
    for as_of in (NOW, ago(-40)):
        execute_requests(request_df, recommendations, warehouse, as_of)
    assert action_log(warehouse).count() == 1


def test_external_action_is_logged_once_with_defaults(spark, warehouse):
    hold_df = spark.range(2).selectExpr(
        "'A' AS party_id", "'*' AS action_type", "'Legal' AS notes"
    )
    assert [log_actions(hold_df, warehouse, NOW).count() for _ in range(2)] == [1, 0]
    log_entries = collect_by_key(
        action_log(warehouse), "action_type", "executed_at", "notes", "channel"
    )
    assert log_entries == {"*": (NOW, "Legal", None)}


def test_alerts_are_queued_once_and_contain_no_pii(spark, warehouse, recommendations):
    requests_df = make_requests_for_party_a(
        spark, (1, "STALLED_CLAIM_ESCALATION"), (2, "PROACTIVE_WINBACK")
    )
    decisions_df = execute_requests(requests_df, recommendations, warehouse, NOW)
    queue_alerts(decisions_df, recommendations, warehouse)
    outbox = collect_by_key(
        queue_alerts(decisions_df, recommendations, warehouse), "request_id"
    )
    assert outbox.keys() == {1, 2}
    for alert in outbox.values():
        ((key, text),) = json.loads(alert["payload"]).items()
        expected_values = [
            alert["action_name"],
            alert["evidence_ref"] or "",
            *alert["reason_codes"],
        ]
        assert key == "text" and all(value in text for value in expected_values)
        assert not any(
            pii in text for pii in ("Ysolde", "Quill", "Tolvane", "Where is")
        )
