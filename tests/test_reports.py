"""Sketches stay within their error bounds, and metric queries do not double-count customers."""

from collections import defaultdict
from decimal import Decimal

import pytest

from holdfast.operators import portfolio
from holdfast.operators.metrics import MEASURES, Measure, metric_query
from holdfast.queries import analytics
from holdfast.queries.inputs import load_book
from holdfast.queries.statements import statement
from holdfast.sources.scratch import materialize
from tests.support import collect_by_key, read_rows, collect_dicts

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


@pytest.fixture(params=["data", "hostile_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_close_to_exact_distinct_count(spark, folder):
    party_ids_by_group = defaultdict(list)
    for row in read_rows(folder, "interactions"):
        if row["channel"] is not None and row["interaction_date"] is not None:
            for period in (f"{row['interaction_date']:%Y-%m}", "ALL"):
                party_ids_by_group[row["channel"], period].append(row["party_id"])
    for row in collect_dicts(analytics.approx_customer_reach(spark, folder)):
        party_ids = party_ids_by_group.pop((row["channel"], row["period"]))
        assert row["interaction_rows"] == len(party_ids)
        assert row["approx_parties"] == pytest.approx(
            len(set(party_ids)), rel=0.05, abs=2
        )
    assert not party_ids_by_group


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    row_count = 400_000
    df = spark.range(row_count).selectExpr(
        "string(id) AS party_id",
        "'WEB' AS channel",
        "make_timestamp_ntz(2026, 1 + id % 2, 1, 0, 0, 0) AS interaction_date",
        "'CA' AS state",
        "1 AS policy_count",
        "1.0 AS churn_risk_score",
        "CAST(id AS decimal(22,2)) AS total_premium",
    )
    reach = collect_by_key(portfolio.customer_reach(df), "period", "approx_parties")
    exact_counts = {
        "2026-01": row_count / 2,
        "2026-02": row_count / 2,
        "ALL": row_count,
    }
    assert reach == pytest.approx(exact_counts, rel=0.05)
    (state_row,) = collect_dicts(portfolio.loss_quantiles(df))
    for name, quantile in QUANTILES.items():
        assert float(state_row[name]) == pytest.approx(
            quantile * row_count, abs=0.005 * row_count
        )


@pytest.fixture(scope="module")
def served(spark, couple_data):
    book = load_book(spark, couple_data).with_customers_stored()
    return book.customer_360, materialize(book.recommendations)


def test_customer_with_multiple_actions_is_counted_once(served):
    (total,) = collect_dicts(metric_query(*served, dimensions=[]))
    assert (total["action_rows"], total["customers"], total["total_premium"]) == (
        8,
        2,
        67900,
    )
    assert total["avg_churn_risk"] == pytest.approx((0.53 + 0.042) / 2)


def test_metric_query_supports_cross_table_filters_and_custom_measures(served):
    measures = {
        "best": Measure("max", "nba_score"),
        "premium": MEASURES["total_premium"],
    }
    metrics_df = metric_query(
        *served, ["category"], measures, "expected_value > 0.05 * total_premium"
    )
    assert collect_by_key(metrics_df, "category", "best", "premium") == {
        "RETENTION": (Decimal("3211.16"), 45900),
        "CROSS_SELL": (Decimal("4013.96"), 45900),
    }


def test_unknown_dimension_or_aggregation_raises_value_error(served):
    with pytest.raises(ValueError, match="shoe_size"):
        metric_query(*served, ["shoe_size"])
    with pytest.raises(ValueError, match="median"):
        Measure("median", "age")
