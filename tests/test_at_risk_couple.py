"""End-to-end tests for one household, from raw rows to ranked actions, with hand-computed results."""

from decimal import Decimal

import pytest

from holdfast.operators.churn import CHURN_MODEL
from holdfast.operators.expectations import check_expectations
from holdfast.operators.guardrails import guardrail_drill, guardrail_report
from holdfast.queries.inputs import load_book
from holdfast.sources.scratch import materialize
from tests.support import collect_by_key, collect_dicts


@pytest.fixture(scope="module")
def book(spark, couple_data):
    book = load_book(spark, couple_data)
    return book.using(customer_360=materialize(book.customer_360))


def test_churn_scores(book):
    customers = collect_by_key(book.customer_360, "party_id")
    a, b = customers["A"], customers["B"]
    assert [a[signal.column] for signal in CHURN_MODEL.signals] == [
        1,
        1,
        1,
        1,
        0.5,
        1,
        1,
        0,
        1,
    ]
    assert (a["recent_30d_sentiment"], a["prior_30d_sentiment"]) == (0.04, 0.18)
    assert (a["tenure_years"], a["tenure_dampener"]) == (
        Decimal("13.2"),
        Decimal("0.4"),
    )
    assert (a["churn_risk_score"], len(a["churn_reason_codes"])) == (Decimal("0.53"), 8)
    assert (b["tenure_dampener"], b["churn_risk_score"]) == (
        Decimal("0.42"),
        Decimal("0.042"),
    )
    assert (b["churn_reason_codes"], b["nearest_renewal_days"]) == (
        ["MONO_LINE_HOUSEHOLD"],
        -262,
    )


def test_ranked_actions(book):
    columns = (
        "party_id",
        "action_type",
        "suppression_rule_id",
        "expected_value",
        "nba_score",
    )
    ranked_rows = collect_dicts(
        book.recommendations.orderBy("party_id", "rank_for_customer")
    )
    assert [
        " ".join(str(row[column]) for column in columns) for row in ranked_rows
    ] == [
        "A SUPERVISOR_RATE_REVIEW None 2919.24 3211.16",
        "A PROACTIVE_WINBACK None 2432.70 2675.97",
        "A RETENTION_LOYALTY_CREDIT None 1946.16 2140.78",
        "A STALLED_CLAIM_ESCALATION None 1459.62 1605.58",
        "A HOME_BUNDLE_CROSS_SELL S01 3649.05 4013.96",
        "A HOME_BUNDLE_CROSS_SELL S05 3649.05 4013.96",
        "A HOME_BUNDLE_CROSS_SELL S10 3649.05 4013.96",
        "B HOME_BUNDLE_CROSS_SELL None 138.60 138.60",
    ]
    assert [row["rank_for_customer"] for row in ranked_rows] == [1, 2, 3, 4, 5, 6, 7, 1]


def test_timeline(book):
    events = collect_dicts(book.timeline.filter("party_id = 'A'"))
    assert len(events) == 18
    assert {
        "AUTO policy policy-A bound, premium 45900.00",
        "AUTO policy policy-A renewal due [RATE SHOCK]",
        "LIABILITY claim claim-A filed (not at fault)",
    } <= {event["description"] for event in events}


def test_only_at_risk_party_passes_all_expectations(book):
    check_results = collect_by_key(
        check_expectations(book.tables), "party_id", "checks_passed", "failed_checks"
    )
    assert check_results["A"] == (11, [])
    assert check_results["B"][1][:2] == ["OPEN_CLAIM", "NOT_AT_FAULT"]


def test_guardrails_pass_only_with_suppression(book):
    report_df = guardrail_report(book.recommendations, book.claims, book.billing)
    assert (
        list(collect_by_key(report_df, "check_name", "passed").values()) == [True] * 5
    )
    drill_failures_df = guardrail_drill(
        book.scored_actions, book.claims, book.billing
    ).filter("NOT passed")
    assert collect_by_key(drill_failures_df, "check_name", "message") == {
        "g1_open_claim_cross_sell": "cross-sells beside an open claim: 1"
    }


def test_guardrails_detect_missing_reason_codes_and_text(book):
    missing_reasons_df = book.recommendations.selectExpr(
        "party_id",
        "status",
        "category",
        "IF(party_id = 'A', slice(reason_codes, 1, 0), NULL) AS reason_codes",
        "IF(party_id = 'A', NULL, reason_text) AS reason_text",
    )
    failed_checks_df = guardrail_report(
        missing_reasons_df, book.claims, book.billing
    ).filter("NOT passed")
    assert collect_by_key(
        failed_checks_df, "check_name", "violations", "customers"
    ) == {
        "g3_missing_reason_codes": (5, 2),
        "g4_missing_reason_text": (4, 1),
    }
