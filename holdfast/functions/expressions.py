"""Helpers for building Spark SQL expression strings.

Business rules in this package are SQL fragments passed to DataFrame methods. Fragments can be
defined without an active Spark session, and numeric literals such as ``0.85`` are parsed as exact
decimals rather than doubles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: object) -> str:
    """Format a Python value as a SQL literal of the matching type."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return str(value)
        case Decimal():
            return f"{value:f}BD"
        case float():
            return f"{value}D"
        case datetime():
            if value.tzinfo is not None:
                raise ValueError(f"times are local and carry no zone, but got {value}")
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # Spark would expand an unescaped ${name} as a configuration variable.
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            )
            return f"'{escaped}'"
        case tuple() | list():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"cannot write {type(value).__name__} as a SQL literal")


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to aliased SQL strings for ``selectExpr``."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Convert ``{name: expression}`` to aliased columns for ``agg`` or ``select``."""
    return [expr(expression) for expression in alias_expressions(expressions)]


def is_in(expression: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate, which is null for null input, or ``FALSE`` without any values."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "FALSE"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``; false if there are none."""
    return f"({' OR '.join(f'({condition})' for condition in conditions) or 'FALSE'})"


def null_to_false(condition: str) -> str:
    """Wrap a condition so that it evaluates to false instead of null."""
    return f"(({condition}) IS TRUE)"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression from ``(condition, result)`` pairs; the first match is used."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Return the first label in ``{label: condition}`` whose condition is true, or null."""
    branches = ((condition, literal(label)) for label, condition in conditions.items())
    return case_when(branches, otherwise="CAST(NULL AS string)")


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels in ``{label: condition}`` whose condition is true, in order."""
    # Unlike array_compact, array_remove supports whole-stage code generation.
    elements = [
        f"IF({condition}, {literal(label)}, '')"
        for label, condition in conditions.items()
    ]
    return f"array_remove(CAST(array({', '.join(elements)}) AS array<string>), '')"


def lookup(key: str, mapping: Mapping[object, object]) -> str:
    """Look up a key in a small static mapping without a join; null if the key is missing."""
    return case_when(
        (f"{key} = {literal(k)}", literal(value)) for k, value in mapping.items()
    )


def record(fields: Mapping[str, str]) -> str:
    """Build a struct from ``{field: expression}``."""
    return f"struct({', '.join(alias_expressions(fields))})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into one row per record, with the record's fields as columns."""
    return f"inline(array({', '.join(map(record, records))}))"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression in a generator so that it is evaluated exactly once per row.

    Predicate pushdown through a projection inlines the projected expression at every reference.
    Spark does not push filters on a generator's output below the generator.
    """
    return f"explode(array({expression}))"


def round_to_decimal(expression: str, precision: int, scale: int) -> str:
    """Round an exact numeric value half away from zero and cast it to a decimal type."""
    return f"CAST(round({expression}, {scale}) AS decimal({precision},{scale}))"


def high_precision_mean(expression: str) -> str:
    """Average a decimal with higher precision than ``avg``; null if there are no values."""
    return f"try_divide(sum({expression}), count({expression}))"


def mean(expression: str) -> str:
    """Average a decimal as a double, summing exactly so the result is independent of row order."""
    return f"try_divide(CAST(sum({expression}) AS double), count({expression}))"
