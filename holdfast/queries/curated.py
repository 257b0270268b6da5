"""Queries for the curated tables and optional cleansing of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import conform
from holdfast.operators.identity import identity_clusters
from holdfast.plans.curate import build_curated_report, publish_curated
from holdfast.queries.inputs import create_warehouse, load_book
from holdfast.sources.tables import ParquetTables, read_table


def curated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven curated tables and report counts of the rows written."""
    return build_curated_report(
        publish_curated(load_book(spark, data_dir), create_warehouse(spark))
    )


def curated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parties that have a known household, with household attributes, tenure and age."""
    return load_book(spark, data_dir).customers


def curated_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policies with days to renewal and a rate shock flag."""
    return load_book(spark, data_dir).policies


def curated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with days open and an unresolved flag."""
    return load_book(spark, data_dir).claims


def curated_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills with days past due and a payment distress flag."""
    return load_book(spark, data_dir).billing


def curated_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web sessions with a risk page flag."""
    return load_book(spark, data_dir).web_sessions


def conformed_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parties with trimmed names, standardized states and validated email addresses."""
    return conform.conform_parties(read_table(spark, data_dir, "parties"))


def conformed_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return households with member counts filled in and validated."""
    tables = ParquetTables(spark, data_dir)
    return conform.conform_households(tables["households"], tables["parties"])


def conformed_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated interactions with standardized channels and validated sentiment scores."""
    return conform.conform_interactions(read_table(spark, data_dir, "interactions"))


def conformed_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policies and quotes with standardized lines of business and validated premiums."""
    tables = ParquetTables(spark, data_dir)
    return conform.conform_premiums(tables["policies"], tables["premium_quotes"])


def party_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer record's resolved identity and the number of records that share it."""
    return identity_clusters(read_table(spark, data_dir, "parties"))
