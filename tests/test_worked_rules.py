"""Tests for curation, rollups and business rules on a few raw rows, with hand-computed results."""

import json
from datetime import date
from decimal import Decimal as D

from holdfast.operators import call_insights, conform, rollups, situation
from holdfast.plans.curate import build_curated_report
from tests.books import customers
from tests.support import NOW, ago, day, collect_by_key, table

CREDIT = "RETENTION_LOYALTY_CREDIT"
REVIEW = "SUPERVISOR_RATE_REVIEW"
CROSS_SELL = "HOME_BUNDLE_CROSS_SELL"
WINBACK = "PROACTIVE_WINBACK"


def rows(columns, *values, **shared):
    return [dict(zip(columns.split(), row, strict=True)) | shared for row in values]


def test_billing_and_claim_aging_rollups_and_open_issues(book_of):
    book = book_of(
        **customers("P", created_at=ago(730)),
        billing=rows(
            "billing_id billing_status due_date amount_due amount_paid",
            *[("late", "PAST_DUE", day(-10), 100, 0)] * 2,
            ("early", "COLLECTIONS", day(3), 50, -20),
            ("grace", "GRACE", day(-40), 25, 25),
            ("unknown", None, day(-50), None, None),
            party_id="P",
        ),
        claims=rows(
            "claim_id claim_status report_date reserve_amount paid_amount",
            ("b", "OPEN", day(-31), 500, 0),
            ("a", "REOPENED", day(-31), None, 70),
            ("c", "DENIED", day(-900), 30, None),
            party_id="P",
        ),
    )
    bills_df = book.billing.select(
        "billing_id", "days_past_due", "payment_distress_flag"
    )
    expected_aging = {
        ("late", 10, True),
        ("early", -3, True),
        ("grace", 0, False),
        ("unknown", 0, None),
    }
    assert set(bills_df.collect()) == expected_aging
    assert rollups.billing_rollup(book.billing).collect() == [
        ("P", 3, True, 10, 275, 5)
    ]
    assert rollups.claim_rollup(book.claims).collect() == [
        ("P", 3, 2, True, True, 31, 530, 70)
    ]
    situation_df = situation.customer_situation(
        book.tables["parties"], book.claims, book.billing, NOW
    )
    assert situation_df.collect() == [
        ("P", 2.0, "a", 31, True, ["c"], ["early", "late", "late"])
    ]
    issues_df = situation.open_account_issues(book.claims, book.billing)
    assert collect_by_key(issues_df, "item_id", "deliveries") == {
        "c": 1,
        "early": 1,
        "late": 2,
    }


def test_web_visits_and_quotes_are_flagged_and_counted(book_of):
    book = book_of(
        interactions=rows(
            "channel topic interaction_date",
            ("WEB", "CANCELLATION_PAGE", ago(30)),
            ("WEB", "CANCELLATION_PAGE", ago(30, seconds=1)),
            ("WEB", "RATE_COMPARISON", ago(-1)),
            ("WEB", "FAQ", NOW),
            ("web", "CANCELLATION_PAGE", NOW),
            party_id="P",
        ),
        premium_quotes=rows(
            "party_id quoted_premium", ("P", 90), ("P", 80), ("P", None), (None, 1)
        ),
    )
    flags = collect_by_key(book.web_sessions, "interaction_id", "risk_page_flag")
    assert [flags[interaction_id] for interaction_id in sorted(flags)] == [
        True,
        True,
        True,
        False,
    ]
    assert rollups.web_rollup(book.interactions, NOW).collect() == [("P", 4, 2, 1)]
    assert rollups.quote_rollup(book.quotes).collect() == [("P", 3, 80)]
    counts = collect_by_key(
        build_curated_report(book), "table_name", "row_count", "party_count"
    )
    assert (counts["curated_quotes"], counts["curated_interactions"]) == (
        (4, 1),
        (5, 1),
    )


def test_conforms_households_interactions_and_premiums(spark):
    households = rows(
        "household_id member_count", ("blank", None), ("stale", 3), ("empty", 0)
    )
    members = rows("household_id", ["blank"], ["blank"], ["stale"])
    households_df = conform.conform_households(
        table(spark, "households", *households), table(spark, "parties", *members)
    )
    assert sorted(households_df.collect()) == [
        ("blank", 2, 2, True, False),
        ("empty", 0, 0, False, False),
        ("stale", 3, 1, False, True),
    ]
    raw_values = [("a", " web", 1), ("a", " web", 1), ("b", "x", 2)]
    interactions = rows("interaction_id channel sentiment_score", *raw_values)
    interactions_df = conform.conform_interactions(
        table(spark, "interactions", *interactions)
    )
    assert collect_by_key(interactions_df, "channel", "deliveries", "issues") == {
        "WEB": (2, []),
        "X": (1, ["BAD_CHANNEL", "BAD_SENTIMENT"]),
    }
    policy = {"line_of_business": "auto ", "premium_amount": 0}
    quote = {"quote_id": "q", "line_of_business": "BOAT", "quoted_premium": "0.01"}
    premiums_df = conform.conform_premiums(
        table(spark, "policies", policy), table(spark, "premium_quotes", quote, quote)
    )
    issues = collect_by_key(premiums_df, "line_of_business", "issues")
    assert issues == {"AUTO": ["BAD_PREMIUM"], "BOAT": ["BAD_LINE"]}


def test_collections_and_underage_rules_suppress_applicable_actions(book_of):
    customer_tables = customers("debtor", "late payer", "turns 17", "turns 18")
    for party, birth_year in zip(customer_tables["parties"][2:], (2009, 2008)):
        party["date_of_birth"] = date(birth_year, 12, 31)
    debts = (
        ("debtor", "COLLECTIONS"),
        ("late payer", "PAST_DUE"),
        ("stranger", "COLLECTIONS"),
    )
    suppressions_df = book_of(
        **customer_tables, billing=rows("party_id billing_status", *debts)
    ).suppressions
    assert sorted(
        suppressions_df.select("party_id", "rule_id", "action_type").collect()
    ) == [
        *(("debtor", "S04", action) for action in (CROSS_SELL, CREDIT)),
        *(
            ("turns 17", "S07", action)
            for action in (CROSS_SELL, WINBACK, CREDIT, REVIEW)
        ),
    ]


def test_creates_one_callback_per_promise_and_one_billing_repair_per_customer(book_of):
    call_dates = {
        "kept": ago(5),
        "late": ago(5, seconds=1),
        "open": ago(4),
        "none": ago(9),
    }
    call = {"party_id": "P", "channel": "PHONE"}
    replies = [
        (call_id, json.dumps({"promised_callback": call_id != "none"}))
        for call_id in call_dates
    ]
    book = book_of(
        **customers("P"),
        policies=[{"party_id": "P", "status": "ACTIVE", "premium_amount": 1000}],
        billing=rows("billing_status", ["PAST_DUE"], ["COLLECTIONS"], party_id="P"),
        interactions=[
            *rows(
                "interaction_id interaction_date",
                *call_dates.items(),
                transcript_text="",
                **call,
            ),
            *rows(
                "interaction_date", [ago(4)], [ago(-1)], direction="OUTBOUND", **call
            ),
        ],
        model_replies=rows("interaction_id raw_response", *replies),
    )
    # Payment distress plus a single line of business gives a churn risk score of 0.25.
    assert collect_by_key(
        book.scored_actions, "evidence_ref", "action_type", "expected_value"
    ) == {
        **dict.fromkeys(("kept", "late", "open"), ("HONOUR_CALLBACK", D("7.50"))),
        None: ("BILLING_MANDATE_REPAIR", 10),
    }
    dated_calls_df = call_insights.with_call_dates(
        book.enriched_calls, book.interactions
    )
    follow_up_df = call_insights.callback_follow_up(
        dated_calls_df, book.interactions, NOW
    )
    assert collect_by_key(
        follow_up_df, "interaction_id", "called_back_at", "outcome"
    ) == {
        "kept": (ago(4), "KEPT"),
        "late": (ago(4), "LATE"),
        "open": (None, "OUTSTANDING"),
    }


def test_payment_downgrade_is_check_directly_after_ach_on_same_policy(spark):
    payment_histories = {
        "past an unpaid bill": [("p", "ACH"), ("p", None), ("p", "CHECK")],
        "by way of a card": [("p", "ACH"), ("p", "CARD"), ("p", "CHECK")],
        "on another policy": [("p", "ACH"), ("q", "CHECK")],
        "upwards": [("p", "CHECK"), ("p", "ACH")],
    }
    bills = [
        {
            "party_id": party_id,
            "policy_id": policy_id,
            "due_date": day(offset),
            "payment_method": method,
        }
        for party_id, payments in payment_histories.items()
        for offset, (policy_id, method) in enumerate(payments)
    ]
    downgrades_df = situation.payment_downgrades(table(spark, "billing", *bills))
    assert collect_by_key(downgrades_df, "party_id", "due_date") == {
        "past an unpaid bill": day(2)
    }
