"""Shared inputs and helpers for the predefined queries."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import literal
from holdfast.plans.book import Book
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.tables import ParquetTables
from holdfast.sources.warehouse import Warehouse

REPORTING_TIME = datetime(2026, 10, 4, 12)

# Key and value columns of a recommendation, excluding display text.
RECOMMENDATION_SUMMARY_COLUMNS = (
    "party_id",
    "rank_for_customer",
    "action_type",
    "status",
    "propensity",
    "premium_at_risk",
    "expected_value",
    "nba_score",
    "reason_codes",
    "evidence_ref",
    "suppression_rule_id",
)


def load_book(spark: SparkSession, data_dir: str) -> Book:
    """Load a ``Book`` from the Parquet tables in ``data_dir`` as of the reporting time."""
    return Book(ParquetTables(spark, data_dir), REPORTING_TIME)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse for a single query."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def until_last_week(book: Book) -> DataFrame:
    """Return interactions dated before the start of the day one week before ``book.as_of``."""
    return book.interactions.filter(_before_last_week(book))


def since_last_week(book: Book) -> DataFrame:
    """Return the interactions excluded by ``until_last_week``, including those with a null date."""
    return book.interactions.filter(f"({_before_last_week(book)}) IS NOT TRUE")


def _before_last_week(book: Book) -> str:
    cutoff = datetime.combine(book.as_of.date() - timedelta(weeks=1), time.min)
    return f"interaction_date < {literal(cutoff)}"
