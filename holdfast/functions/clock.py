"""Date arithmetic relative to an explicit as-of time, which keeps runs reproducible."""

from __future__ import annotations

from datetime import datetime, timedelta

from holdfast.functions.expressions import literal


def days_since(column: str, as_of: datetime) -> str:
    """Count calendar days from ``column`` to the as-of date; negative for future dates."""
    return f"datediff({literal(as_of.date())}, CAST({column} AS date))"


def days_until(column: str, as_of: datetime) -> str:
    """Count calendar days from the as-of date to ``column``; negative for past dates."""
    return f"datediff(CAST({column} AS date), {literal(as_of.date())})"


def timestamp_within_days(column: str, days: int, as_of: datetime) -> str:
    """Check whether a timestamp is at most ``days`` * 24 hours old. Future timestamps match."""
    return f"{column} >= {literal(as_of - timedelta(days=days))}"


def date_within_days(column: str, days: int, as_of: datetime) -> str:
    """Check whether a date is at most ``days`` calendar days old. Future dates match."""
    return f"{column} >= {literal(as_of.date() - timedelta(days=days))}"
