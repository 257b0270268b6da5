"""Tests that Python values round-trip through generated SQL expressions."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from holdfast.functions.expressions import matching_labels, literal, lookup
from holdfast.functions.text import render


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(spark):
    strings = [
        "",
        "it's",
        'say "\\n"',
        "a\nb",
        "${spark.master}",
        "100%_\\%",
        "é🙂",
        "' OR TRUE --",
    ]
    numbers = [-7, 2**40, 1e-7, -0.25, Decimal("0.10"), Decimal("1E+3")]
    other_values = [
        None,
        True,
        date(2024, 2, 29),
        datetime(2026, 3, 8, 2, 30, 0, 1),
        ["a", "b"],
    ]
    values = [*strings, *numbers, *other_values]
    assert evaluate(spark, *map(literal, values)) == values


def test_literal_rejects_unsupported_values():
    with pytest.raises(ValueError, match="zone"):
        literal(datetime(2026, 1, 1, tzinfo=timezone.utc))
    with pytest.raises(TypeError, match="set"):
        literal({1})


def test_null_inputs_and_empty_rules(spark):
    assert evaluate(
        spark,
        matching_labels(
            {"yes": "TRUE", "unknown": "id = NULL", "no": "FALSE", "also": "id = 0"}
        ),
        matching_labels({}),
        lookup("id", {1: "one"}),
        render("row {id}: {1.50}"),
        render("row {NULL}"),
    ) == [["yes", "also"], [], None, "row 0: 1.50", None]
