"""Nightly job: enrich new calls, refresh customers and recommendations, validate, and report."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial

from holdfast.functions.codes import RECOMMENDED, SUPPRESSED
from holdfast.operators.guardrails import guardrail_report
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.plans.changes import fingerprint
from holdfast.plans.enrich import (
    EnrichmentRun,
    read_enrichment_store,
    refresh_enrichment,
)
from holdfast.plans.follow import follow_activity, is_current_raw_table
from holdfast.plans.parallel import run_concurrently
from holdfast.plans.serve import TIME_INDEPENDENT_TABLES, publish_layer
from holdfast.sources.filesystem import Folder
from holdfast.sources.schemas import RAW_TABLES
from holdfast.sources.scratch import materialize
from holdfast.sources.warehouse import Warehouse

REPORT_FILE = "report.json"


@dataclass(frozen=True)
class NightlyReport:
    """Summary of a nightly run. ``guardrails`` holds the rows of the guardrail report."""

    as_of: datetime
    started_at: datetime
    ended_at: datetime
    enrichment: EnrichmentRun
    customers: int
    recommended_rows: int
    suppressed_rows: int
    guardrails: list[dict]

    @property
    def failed_checks(self) -> list[str]:
        """The names of the guardrails that found violations."""
        return sorted(
            check["check_name"] for check in self.guardrails if not check["passed"]
        )

    @property
    def status(self) -> str:
        """The run status, which indicates whether the recommendations are safe to act on."""
        return "GUARDRAIL_FAILURE" if self.failed_checks else "SUCCESS"

    def to_json(self) -> str:
        """Serialize the report to the JSON stored in the warehouse."""
        payload = {
            "status": self.status,
            "failed_checks": self.failed_checks,
            **asdict(self),
        }
        return json.dumps(payload, indent=2, default=datetime.isoformat)


def run_nightly(book: Book, warehouse: Warehouse) -> NightlyReport:
    """Run the nightly job and publish its report. Guardrail failures are reported, not raised.

    Scores change as activity ages out of the lookback windows, so run the job even on days with
    no new data. All previously published curated and serving tables are refreshed to the same
    as-of time. The job is safe to restart at any point.

    If the interactions come from the warehouse's raw table, enrichment and scoring read only rows
    appended since the last run. If no input has changed, time-independent tables are skipped and
    no interactions are read.
    """
    started_at = datetime.now(timezone.utc)
    interactions = book.tables["interactions"]
    replies = book.tables["model_replies"]
    inputs_unchanged = warehouse.last_batch(layout.RUN_REPORTS) == _fingerprint_inputs(
        book, warehouse
    )
    enrichment_version = warehouse.version(layout.ENRICHED_CALLS)
    input_jobs = {
        "added": partial(
            refresh_enrichment, interactions, replies, warehouse, book.as_of
        ),
        "renewals": partial(materialize, book.renewals),
        "book": partial(with_stored_activity, book, warehouse),
    }
    newly_enriched, renewals, book = run_concurrently(
        warehouse.spark, input_jobs
    ).values()
    if inputs_unchanged:
        appended_df = warehouse.appended_since(
            layout.ENRICHED_CALLS, enrichment_version, newly_enriched.schema
        )
        inputs_unchanged = appended_df is not None and appended_df.isEmpty()
    book = book.using(
        enriched_calls=read_enrichment_store(warehouse), renewals=renewals
    )
    book = publish_layer(
        book,
        warehouse,
        names=(),
        unchanged=TIME_INDEPENDENT_TABLES if inputs_unchanged else (),
    )

    status_counts = book.recommendations.selectExpr(
        f"count_if({RECOMMENDED}) AS recommended_rows",
        f"count_if({SUPPRESSED}) AS suppressed_rows",
    )
    results = run_concurrently(
        warehouse.spark,
        {
            "enrichment": lambda: EnrichmentRun.of(newly_enriched),
            "customers": book.customer_360.count,
            "rows": status_counts.first,
            "checks": guardrail_report(
                book.recommendations, book.claims, book.billing
            ).collect,
        },
    )
    report = NightlyReport(
        as_of=book.as_of,
        started_at=started_at,
        ended_at=datetime.now(timezone.utc),
        enrichment=results["enrichment"],
        customers=results["customers"],
        guardrails=[check.asDict() for check in results["checks"]],
        **results["rows"].asDict(),
    )
    warehouse.publish_files(
        layout.RUN_REPORTS,
        lambda path: Folder(warehouse.spark, path).create(
            REPORT_FILE, report.to_json()
        ),
        note=_fingerprint_inputs(book, warehouse) or "delivered",
    )
    return report


def with_stored_activity(book: Book, warehouse: Warehouse) -> Book:
    """Refresh the pre-aggregated activity table and return a book that scores from it.

    Returns the book unchanged if its interactions are not the warehouse's current raw table or
    cannot be pre-aggregated.
    """
    if (
        not is_current_raw_table(book.tables["interactions"], "interactions", warehouse)
        or not book.can_condense
    ):
        return book
    follow_activity(book, warehouse)
    return book.using(activity=warehouse.read(layout.ACTIVITY))


def _fingerprint_inputs(book: Book, warehouse: Warehouse) -> str:
    """Fingerprint the versions of the raw tables and enriched calls.

    Returns an empty string if an input change could go undetected.
    """
    if not all(
        is_current_raw_table(book.tables[table], table, warehouse)
        for table in RAW_TABLES
    ):
        return ""
    input_tables = (*map(layout.raw, RAW_TABLES), layout.ENRICHED_CALLS)
    return fingerprint([warehouse.version(input_table) for input_table in input_tables])
