"""Tests for the curated flag and churn model thresholds."""

from datetime import date
from decimal import Decimal

import pytest

from holdfast.operators.churn import ChurnModel, Signal
from holdfast.plans.book import Book, BusinessRules
from holdfast.queries.customers import churn_score_changes
from holdfast.queries.statements import statement
from tests.books import make_at_risk_couple, customers
from tests.support import ago, day, collect_by_key


def test_rate_shock_requires_quote_below_85_percent_on_same_line(book_of):
    cases = {
        "below": ("PENDING_RENEWAL", "below", "AUTO", "849.99"),
        "equal": ("PENDING_RENEWAL", "equal", "AUTO", "850.00"),
        "other line": ("PENDING_RENEWAL", "other line", "HOME", 1),
        "anonymous": ("PENDING_RENEWAL", None, "AUTO", 1),
        "not renewing": ("ACTIVE", "not renewing", "AUTO", 1),
        "no status": (None, "no status", "AUTO", 1),
    }
    book = book_of(
        policies=[
            {
                "party_id": party_id,
                "status": status,
                "line_of_business": "AUTO",
                "premium_amount": 1e3,
            }
            for party_id, (status, *_) in cases.items()
        ],
        premium_quotes=[
            {"party_id": party_id, "line_of_business": line, "quoted_premium": premium}
            for _, party_id, line, premium in cases.values()
        ],
    )
    assert collect_by_key(book.policies, "party_id", "rate_shock_flag") == {
        c: c == "below" for c in cases
    }


def test_claim_is_flagged_unresolved_after_30_days(book_of):
    book = book_of(
        claims=[
            {"claim_id": "30", "claim_status": "OPEN", "report_date": day(-30)},
            {"claim_id": "31", "claim_status": "REOPENED", "report_date": day(-31)},
            {"claim_id": "closed", "claim_status": "CLOSED", "report_date": day(-99)},
            {"claim_id": "undated", "claim_status": "OPEN"},
        ]
    )
    assert collect_by_key(book.claims, "claim_id", "days_open", "unresolved_flag") == {
        "30": (30, False),
        "31": (31, True),
        "closed": (None, False),
        "undated": (None, False),
    }


def test_exact_age_increments_on_birthday(book_of):
    book = book_of(**customers("teen", date_of_birth=date(2008, 10, 5)))
    exact_age_rules = BusinessRules(exact_age=True)
    assert collect_by_key(book.customers, "party_id", "age") == {"teen": 18}
    assert collect_by_key(
        Book(book.tables, ago(0), exact_age_rules).customers, "party_id", "age"
    ) == {"teen": 17}
    assert collect_by_key(
        Book(book.tables, ago(-1), exact_age_rules).customers, "party_id", "age"
    ) == {"teen": 18}


def test_sentiment_thresholds_are_exact(book_of):
    calls_by_party = {
        "fell by 0.10": [(ago(60), "0.4"), (ago(30), "0.3")],
        "fell by more": [(ago(30, seconds=1), "0.4"), (ago(-1), "0.2999")],
        "mean is 0.45": [(ago(1), "0.15"), (ago(2), "0.35"), (ago(3), "0.85")],
        "prior too old": [(ago(60, seconds=1), "1"), (ago(1), "0.5")],
        "undated": [(None, "0")],
    }
    book = book_of(
        **customers(*calls_by_party),
        interactions=[
            {
                "party_id": party_id,
                "channel": "PHONE",
                "interaction_date": timestamp,
                "sentiment_score": sentiment,
            }
            for party_id in calls_by_party
            for timestamp, sentiment in calls_by_party[party_id]
        ],
    )
    signal_columns = ("sig_negative_sentiment", "sig_declining_trajectory")
    assert collect_by_key(book.customer_360, "party_id", *signal_columns) == {
        "fell by 0.10": (0.5, 0),
        "fell by more": (1, 1),
        "mean is 0.45": (0, 0),
        "prior too old": (0, 0),
        "undated": (0, 0),
    }


def test_score_is_clamped_for_new_customer_and_null_for_unknown_tenure(book_of):
    rows = make_at_risk_couple()
    rows["parties"][0]["created_at"], rows["parties"][1]["created_at"] = ago(0), None
    scored = collect_by_key(book_of(**rows).customer_360, "party_id")
    assert scored["A"]["churn_risk_score"] == 1
    assert (scored["B"]["tenure_dampener"], scored["B"]["churn_risk_score"]) == (
        None,
        None,
    )
    assert scored["B"]["churn_reason_codes"] == ["MONO_LINE_HOUSEHOLD"]


def test_supports_custom_churn_model(book_of):
    book = book_of(**make_at_risk_couple())
    custom_signal = Signal(
        "sig_talkative", "TALKATIVE", Decimal("0.5"), {"total_calls >= 3": 1}
    )
    rules = BusinessRules(
        churn_model=ChurnModel((custom_signal,), lowest_dampener=Decimal("0.9"))
    )
    scored_df = Book(book.tables, book.as_of, rules).customer_360
    assert collect_by_key(
        scored_df, "party_id", "churn_risk_score", "churn_reason_codes"
    ) == {
        "A": (Decimal("0.45"), ["TALKATIVE"]),
        "B": (0, []),
    }


def test_book_rejects_unknown_table_override(book_of):
    book = book_of()
    with pytest.raises(ValueError, match="customer360"):
        book.using(customer360=book.claims)
