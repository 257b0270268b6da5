"""Tests for each report on a small set of customers and actions, with hand-computed results."""

from datetime import datetime
from decimal import Decimal as D

import pytest
from pytest import approx

from holdfast.operators import action_reports, call_insights, portfolio, recommendations
from holdfast.operators.guardrails import guardrail_report
from holdfast.operators.households import bundle_gaps_from_members, retention_worklist
from holdfast.operators.timeline import recent_timeline
from tests.support import collect_by_key, table

# The names are fictional test data.
CUSTOMERS_SQL = """
    SELECT *, 'Roe' AS last_name, size(lobs_held) AS lob_count, size(lobs_held) AS policy_count,
        int(party_id = 'A') AS open_claims, int(party_id = 'A') AS sig_disputed_claims,
        int(party_id < 'D') AS sig_rate_shock, 0 AS sig_negative_sentiment,
        int(party_id = 'D') AS sig_payment_distress, int(party_id = 'B') AS sig_competitor_mention,
        int(party_id < 'C') AS sig_churn_language, int(party_id = 'C') AS recent_cancel_pages
    FROM VALUES
        ('A', 'Ann', 'h1', 'CA', 0.5000, 1000.00, 45, array('AUTO'), array('X', 'Y')),
        ('B', 'Bo', 'h2', 'CA', 0.2500, 2000.00, 0, array('AUTO', 'HOME'), array('X')),
        ('C', 'Cy', 'h3', 'NY', 0.5000, 100.01, 10, array('HOME'), array('X')),
        ('D', NULL, 'h1', 'NY', 0.3000, 0.00, NULL, array(), array('X')),
        ('E', 'Eve', 'h4', NULL, 0.0000, 400.00, 46, array('RENTERS'), array())
        AS (party_id, first_name, household_id, state, churn_risk_score, total_premium,
            nearest_renewal_days, lobs_held, churn_reason_codes)
"""
ACTIONS_SQL = """
    SELECT *, lower(action_type) AS action_name, action_type = 'REVIEW' AS needs_supervisor,
        IF(action_type = 'SELL', 'CROSS_SELL', 'RETENTION') AS category,
        IF(suppression_rule_id IS NULL, 'RECOMMENDED', 'SUPPRESSED') AS status,
        lower(suppression_rule_id) AS suppression_rule_name, array('X') AS reason_codes,
        'why' AS reason_text
    FROM VALUES
        ('A', 1, 'REVIEW', 60.00, 0.5000, NULL), ('A', 2, 'REVIEW', 50.00, 0.5000, NULL),
        ('A', 3, 'SELL', 75.00, 0.5000, 'S01'), ('A', 4, 'SELL', 75.00, 0.5000, 'S08'),
        ('A', 5, 'SELL', 75.00, 0.5000, 'S08'), ('B', 1, 'SELL', 30.00, 0.2500, NULL),
        ('B', 2, 'REVIEW', 20.00, 0.2500, 'S08'), ('C', 1, 'REVIEW', NULL, NULL, 'S08')
        AS (party_id, rank_for_customer, action_type, expected_value, propensity,
            suppression_rule_id)
"""
CALLS_SQL = """
    SELECT *, parse_success AS ai_resolved_on_call, FALSE AS ai_complaint_flag,
        0.5 AS ai_sentiment_score, 'x' AS ai_sentiment_label, 'x' AS ai_summary, 'x' AS ai_key_quote
    FROM VALUES
        ('c1', 'A', NULL, TRUE, 'claim', TRUE, ' Tolvane'),
        ('c3', 'A', TIMESTAMP_NTZ '2026-02-01', TRUE, 'price', FALSE, 'tolvane'),
        ('c2', 'A', TIMESTAMP_NTZ '2026-02-01', TRUE, 'price', NULL, ''),
        ('c4', 'A', TIMESTAMP_NTZ '2026-01-01', FALSE, NULL, NULL, NULL),
        ('c5', 'B', TIMESTAMP_NTZ '2026-03-01', TRUE, NULL, TRUE, 'TOLVANE')
        AS (interaction_id, party_id, interaction_date, parse_success, ai_primary_intent,
            ai_churn_signal, ai_competitor_mentioned)
"""

EXPECTED_CUSTOMER_REPORTS = {
    portfolio.book_summary: [(4, 0.3125, D("3500.01"))],
    portfolio.portfolio_stats: [(5, D("0.310"), 2, 1, 3, 1, 2, 0, 1, 4, 3500, 1050)],
    portfolio.state_churn: [
        ("NY", 1, 0.5, D("100.01")),
        ("CA", 2, 0.375, 3000),
        (None, 1, 0, 400),
    ],
    portfolio.top_expected_loss: [
        ("A", "Ann", "Roe", 0.5, 1000, 500),
        ("C", "Cy", "Roe", 0.5, D("100.01"), D("50.01")),
    ],
    portfolio.high_risk_renewals: [
        ("A", "Ann", "Roe", 0.5, 1000, 45, ["X", "Y"]),
        ("C", "Cy", "Roe", 0.5, D("100.01"), 10, ["X"]),
    ],
    portfolio.signal_combinations: [
        (1, 1, 0, 0, 1, 0.5),
        (1, 0, 0, 0, 2, 0.375),
        (0, 0, 0, 1, 1, 0.3),
    ],
}
EXPECTED_ACTION_REPORTS = {
    action_reports.action_value_by_status: [
        ("sell", "SUPPRESSED", 3, 225),
        ("review", "RECOMMENDED", 2, 110),
        ("sell", "RECOMMENDED", 1, 30),
        ("review", "SUPPRESSED", 2, 20),
    ],
    action_reports.action_counts: [
        ("review", "RECOMMENDED", 2),
        ("review", "SUPPRESSED", 2),
        ("sell", "RECOMMENDED", 1),
        ("sell", "SUPPRESSED", 3),
    ],
    action_reports.rule_value_forgone: [("s08", 4, 170), ("s01", 1, 75)],
    action_reports.supervisor_queue: [("review", "RETENTION", 2, 110)],
    action_reports.action_value_split: [(3, 140, 245)],
    action_reports.suppression_audit: [
        ("S08", "s08", 4, 3, 170, D("0.4167")),
        ("S01", "s01", 1, 1, 75, 0.5),
    ],
}


def name_of(report):
    return report.__name__


@pytest.mark.parametrize("report", EXPECTED_CUSTOMER_REPORTS, ids=name_of)
def test_customer_reports(spark, report):
    assert (
        report(spark.sql(CUSTOMERS_SQL)).collect() == EXPECTED_CUSTOMER_REPORTS[report]
    )


@pytest.mark.parametrize("report", EXPECTED_ACTION_REPORTS, ids=name_of)
def test_action_reports_match_for_row_level_and_preaggregated_input(spark, report):
    actions_df = spark.sql(ACTIONS_SQL).drop("rank_for_customer")
    aggregated_df = (
        actions_df.groupBy(actions_df.columns)
        .count()
        .withColumnRenamed("count", "copies")
    )
    assert (
        report(actions_df).collect()
        == report(aggregated_df).collect()
        == EXPECTED_ACTION_REPORTS[report]
    )


def test_states_rank_differently_by_loss_and_by_risk(spark):
    ranked_df = portfolio.state_premium_at_risk(spark.sql(CUSTOMERS_SQL))
    assert collect_by_key(
        ranked_df, "state", "expected_gwp_loss", "loss_rank", "risk_rank"
    ) == {
        "CA": (1000, 1, 2),
        "NY": (approx(50.005), 2, 1),
        None: (0, 3, 3),
    }


def test_customer_profiles(spark):
    profiles_df = portfolio.customer_profiles(spark.sql(CUSTOMERS_SQL))
    shared_badges = ["CHURN_LANGUAGE", "RATE_SHOCK"]
    assert collect_by_key(
        profiles_df, "party_id", "label", "risk_band", "badges", "renewal_alert"
    ) == {
        "A": ("Ann Roe  (A)", "RED", ["OPEN_CLAIM", *shared_badges], True),
        "B": ("Bo Roe  (B)", "GREEN", ["COMPETITOR_SHOPPING", *shared_badges], True),
        "C": ("Cy Roe  (C)", "RED", ["RATE_SHOCK", "CANCELLATION_BROWSING"], True),
        "D": (None, "AMBER", [], False),
        "E": ("Eve Roe  (E)", "GREEN", [], False),
    }


def test_bundle_gaps_and_worklist_tie_breaking(spark):
    customers_df = spark.sql(CUSTOMERS_SQL)
    gaps_df = bundle_gaps_from_members(customers_df)
    columns = (
        "household_id",
        "member_count",
        "household_premium",
        "primary_cross_sell_lob",
    )
    assert collect_by_key(gaps_df, *columns) == {
        "h1": (2, 1000, "HOME"),
        "h2": (1, 2000, "UMBRELLA"),
        "h3": (1, D("100.01"), "AUTO"),
        "h4": (1, 400, None),
    }
    assert sorted(retention_worklist(customers_df, gaps_df).collect()) == [
        ("A", "Ann Roe", 45, 0.5, 1000, 500, 2, "HOME", 1, 1),
        ("B", "Bo Roe", 0, 0.25, 2000, 500, 1, "UMBRELLA", 2, 3),
        ("C", "Cy Roe", 10, 0.5, D("100.01"), D("50.01"), 1, "AUTO", 3, 2),
    ]


def test_actions_are_deduplicated_per_customer_and_type(spark):
    actions_df = spark.sql(ACTIONS_SQL)
    recommended_df = recommendations.recommended_actions(actions_df)
    columns = ("party_id", "action_type", "expected_value")
    assert collect_by_key(recommended_df, *columns) == {
        "A": ("REVIEW", 60),
        "B": ("SELL", 30),
    }
    assert sorted(recommendations.suppressed_actions(actions_df).collect()) == [
        ("A", "SELL", "sell", 75, 3, 3, ["S01", "S08"], ["s01", "s08"]),
        ("B", "REVIEW", "review", 20, 2, 1, ["S08"], ["s08"]),
        ("C", "REVIEW", "review", None, 1, 1, ["S08"], ["s08"]),
    ]
    customer_actions_df = action_reports.customer_actions(
        actions_df, spark.sql(CUSTOMERS_SQL)
    )
    assert sorted(customer_actions_df.filter("party_id = 'B'").collect()) == [
        ("B", 1, "Bo", "Roe", 0.25, "sell", "RECOMMENDED", 30, "why"),
        ("B", 2, "Bo", "Roe", 0.25, "review", "SUPPRESSED", 20, "why"),
    ]


def test_guardrails_count_violations_per_action_claim_or_action_debt_pair(spark):
    litigation_claim = {
        "claim_status": "OPEN",
        "fault_indicator": "AT_FAULT",
        "paid_amount": 1,
    }
    claims = [
        {"party_id": "A", "reserve_amount": reserve, **litigation_claim}
        for reserve in (2, 3, 4, 5)
    ]
    debts = [
        {"party_id": party_id, "billing_status": "COLLECTIONS"} for party_id in "ABB"
    ]
    tables = table(spark, "claims", *claims), table(spark, "billing", *debts)
    report = sorted(guardrail_report(spark.sql(ACTIONS_SQL), *tables).collect())
    assert [check.violations for check in report] == [0, 6, 0, 0, 2]
    assert [check.passed for check in report] == [True, False, True, True, False]


def test_call_reports(spark):
    calls_df = spark.sql(CALLS_SQL)
    assert call_insights.enrichment_qa(calls_df).collect() == [(5, 4, 2, 0, 3, 4)]
    intents = set(call_insights.intent_distribution(calls_df).collect())
    assert intents == {("price", 2, 1), ("claim", 1, 2), (None, 1, 3)}
    call_numbers = collect_by_key(
        call_insights.sentiment_trajectory(calls_df), "interaction_id", "call_no"
    )
    assert call_numbers == {"c2": 1, "c3": 2, "c1": 3, "c5": 1}
    exposure_df = call_insights.competitor_exposure(calls_df, spark.sql(CUSTOMERS_SQL))
    assert exposure_df.collect() == [("tolvane", 3, 2, 3000, 1000)]


def test_recent_timeline_sorts_future_events_first_and_null_timestamps_last(spark):
    future = datetime(2027, 1, 1)
    today = datetime(2026, 10, 4)
    events = [
        ("P", None, "T", "C", "undated", "a"),
        ("P", today, "T", "C", None, "c"),
        ("P", today, "T", "C", "Rates [RISK PAGE]", "b"),
        ("P", future, "T", "C", "Due [RATE SHOCK]", "d"),
    ]
    columns = [
        "party_id",
        "event_ts",
        "event_type",
        "category",
        "description",
        "related_id",
    ]
    timeline_df = recent_timeline(spark.createDataFrame(events, columns), events=3)
    assert collect_by_key(
        timeline_df, "event_no", "related_id", "description", "rate_shock", "risk_page"
    ) == {
        1: ("d", "Due", True, False),
        2: ("b", "Rates", False, True),
        3: ("c", "", False, False),
    }
