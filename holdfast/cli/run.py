"""Execution context and exceptions shared by the CLI commands."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import is_in
from holdfast.operators.keys import KeySet
from holdfast.plans import layout
from holdfast.plans.book import Book, BusinessRules
from holdfast.plans.enrich import read_enrichment_store
from holdfast.plans.inputs import CurrentTables
from holdfast.plans.pages import read_published
from holdfast.session import start_session
from holdfast.sources.schemas import get_table_schema
from holdfast.sources.staged_files import read_staged_files
from holdfast.sources.tables import create_small_table
from holdfast.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 50


class ChecksFailed(Exception):
    """Raised after a job completes and reports, if checks on its input or output failed."""


class BadOptions(Exception):
    """Raised when options are individually valid but the combination is not."""


class Run:
    """Spark session and parsed options for a single command invocation."""

    def __init__(self, options: Namespace) -> None:
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, started lazily on first access."""
        return start_session(self.options.master)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse the command publishes to."""
        return Warehouse(self.spark, self.options.warehouse)

    @cached_property
    def tables(self) -> CurrentTables:
        """The input tables."""
        return CurrentTables(self.warehouse, self.options.data)

    @cached_property
    def rules(self) -> BusinessRules:
        """The default business rules with command-line overrides applied."""
        moratoriums_df = None
        if self.options.moratoriums:
            reader = self.spark.read.schema(get_table_schema("moratoriums"))
            moratoriums_df = reader.parquet(self.options.moratoriums)
        flags = {
            "exact_age": self.options.exact_age,
            "feed_only": self.options.feed_only,
        }
        return BusinessRules(moratoriums=moratoriums_df, **flags)

    def now(self) -> datetime:
        """Return the ``--as-of`` time, defaulting to the current local time."""
        return self.options.as_of or datetime.now().replace(microsecond=0)

    def book(self) -> Book:
        """Build the current ``Book``, reading calls from the enrichment store if it exists."""
        book = Book(self.tables, self.now(), self.rules)
        if not self.warehouse.exists(layout.ENRICHED_CALLS):
            return book
        return book.using(enriched_calls=read_enrichment_store(self.warehouse))

    def staged_lines(self) -> DataFrame:
        """Read the raw lines of the CSV files in the source directory."""
        return read_staged_files(
            self.spark, self.options.source, self.options.multiline
        )

    def parties(self) -> DataFrame:
        """Return the requested parties from ``--party`` or the ``--parties`` Parquet table."""
        if not self.options.party:
            return self.spark.read.parquet(self.options.parties)
        rows = [{"party_id": party_id} for party_id in self.options.party]
        return create_small_table(self.spark, rows, {"party_id": "string"})

    def entries(self) -> DataFrame:
        """Return action log entries from the ``--source`` Parquet table or a single ``--entry``."""
        if self.options.source:
            return self.spark.read.parquet(self.options.source)
        entry = dict(zip(("party_id", "action_type"), self.options.entry))
        entry |= {"executed_by": self.options.by, "notes": self.options.notes}
        return create_small_table(self.spark, [entry], dict.fromkeys(entry, "string"))

    def of_parties(self, df: DataFrame) -> DataFrame:
        """Filter to the requested parties, or return all rows if none were specified."""
        return (
            df.filter(is_in("party_id", self.options.party))
            if self.options.party
            else df
        )

    def published(self, table: str) -> DataFrame:
        """Read a published table, filtered to any requested parties with bucket pruning."""
        party_keys = KeySet(self.parties()) if self.options.party else None
        return read_published(self.warehouse, table, party_keys)

    def deliver(self, df: DataFrame) -> None:
        """Write the result to ``--output`` as Parquet if set, otherwise print its first rows."""
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            df.show(_MAX_DISPLAY_ROWS, truncate=100)
