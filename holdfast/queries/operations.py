"""Queries that run the end-to-end jobs and their guardrail checks."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.codes import RECOMMENDED, SUPPRESSED
from holdfast.functions.expressions import alias_expressions, null_to_false, literal
from holdfast.operators import guardrails
from holdfast.operators.rollups import aggregate_by_party, with_rollups
from holdfast.operators.skew import join_skewed
from holdfast.operators.windows import compute_next_window_expiry
from holdfast.plans import layout
from holdfast.plans.act import (
    with_warehouse_action_log,
    execute_requests,
    refresh_after_execution,
)
from holdfast.plans.book import Book
from holdfast.plans.changes import VersionCheckpoint, summarize_raw_changes
from holdfast.plans.enrich import read_enrichment_store, refresh_enrichment
from holdfast.plans.inputs import CurrentTables
from holdfast.plans.merge import (
    merge_extract,
    refresh_after_merge,
    parse_staged_extract,
)
from holdfast.plans.nightly import run_nightly
from holdfast.plans.parallel import run_concurrently
from holdfast.plans.rebuild import rebuild_warehouse
from holdfast.plans.rollover import (
    run_rollover,
    build_rollover_report,
    snapshot_monitored_tables,
)
from holdfast.plans.serve import publish_guardrails, publish_layer
from holdfast.plans.sync import sync_published
from holdfast.queries.inputs import (
    RECOMMENDATION_SUMMARY_COLUMNS,
    REPORTING_TIME,
    create_warehouse,
    load_book,
    since_last_week,
    until_last_week,
)
from holdfast.sources.schemas import RAW_TABLES
from holdfast.sources.tables import ParquetTables, create_small_table
from holdfast.sources.warehouse import Warehouse

# The reporting time, the next two nightly runs, and the first nightly run after a long gap.
ROLLOVER_TIMES = (
    REPORTING_TIME,
    datetime(2026, 10, 5, 2),
    datetime(2026, 10, 6, 2),
    datetime(2027, 1, 1, 2),
)

# Tables that receive new rows daily, mapped to the column that gives a row's arrival date.
_ARRIVAL_DATE_COLUMNS = {
    "policies": "bind_date",
    "claims": "report_date",
    "billing": "due_date",
    "premium_quotes": "quote_date",
    "interactions": "interaction_date",
}

_NIGHTLY_COLUMNS = {
    "new_transcripts": "bigint",
    "parse_failures": "bigint",
    "enrichment_status": "string",
    "customers": "bigint",
    "recommended_rows": "bigint",
    "suppressed_rows": "bigint",
    "failed_checks": "array<string>",
    "total_failures": "bigint",
    "status": "string",
}


def guardrail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the recommended actions against the five conduct guardrails."""
    book = load_book(spark, data_dir)
    report = guardrails.guardrail_report(
        book.counted_actions, book.claims, book.billing
    )
    return report.select("check_name", "violations", "passed")


def guardrail_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the guardrails with suppression disabled to verify that they can fail."""
    book = load_book(spark, data_dir)
    report = guardrails.guardrail_drill(book.scored_actions, book.claims, book.billing)
    return report.drop("message")


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on a week-old enrichment store and return a run summary."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    refresh_enrichment(
        until_last_week(book), book.tables["model_replies"], warehouse, book.as_of
    )
    report = run_nightly(book, warehouse)
    summary = {
        "new_transcripts": report.enrichment.new_transcripts,
        "parse_failures": report.enrichment.parse_failures,
        "enrichment_status": report.enrichment.status,
        "customers": report.customers,
        "recommended_rows": report.recommended_rows,
        "suppressed_rows": report.suppressed_rows,
        "failed_checks": report.failed_checks,
        "total_failures": len(report.failed_checks),
        "status": report.status,
    }
    return create_small_table(spark, [summary], _NIGHTLY_COLUMNS)


def incremental_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job as of a week ago, then incrementally on the interactions appended since.

    Returns the recommendations, which match those of a full build.
    """
    source_book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    last_week = source_book.as_of - timedelta(weeks=1)
    for as_of, get_batch in (
        (last_week, until_last_week),
        (source_book.as_of, since_last_week),
    ):
        warehouse.append(layout.raw("interactions"), get_batch(source_book))
        run_nightly(Book(CurrentTables(warehouse, data_dir), as_of), warehouse)
    return warehouse.read(layout.RECOMMENDATIONS).select(
        *RECOMMENDATION_SUMMARY_COLUMNS
    )


def intraday_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync at midnight, after appending the last week's rows to five tables, then with no new data.

    Only the first run scores all customers. Returns the recommendations, which match a full build.
    """
    source_book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    tables = CurrentTables(warehouse, data_dir)
    last_week = source_book.as_of - timedelta(weeks=1)

    def append_batch(table: str, recent: bool) -> None:
        is_recent = null_to_false(
            f"{_ARRIVAL_DATE_COLUMNS[table]} >= {literal(last_week)}"
        )
        warehouse.append(
            layout.raw(table),
            source_book.tables[table].filter(f"({is_recent}) = {recent}"),
        )

    static_tables = [
        table
        for table in (*RAW_TABLES, "action_log")
        if table not in _ARRIVAL_DATE_COLUMNS
    ]
    run_concurrently(
        spark, {table: partial(tables.adopt, table) for table in static_tables}
    )
    for hour, recent in ((0, False), (9, True)):
        as_of = source_book.as_of.replace(hour=hour)
        run_concurrently(
            spark,
            {
                table: partial(append_batch, table, recent)
                for table in _ARRIVAL_DATE_COLUMNS
            },
        )
        refresh_enrichment(
            tables["interactions"], tables["model_replies"], warehouse, as_of
        )
        sync_published(Book(tables, as_of), warehouse)
    sync_published(Book(tables, source_book.as_of), warehouse)
    return warehouse.read(layout.RECOMMENDATIONS).select(
        *RECOMMENDATION_SUMMARY_COLUMNS
    )


def next_window_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next time a call, contact or cooldown window expires for each party."""
    book = load_book(spark, data_dir)
    rules = book.rules.conduct(book.as_of)
    return compute_next_window_expiry(
        book.interactions, book.tables["action_log"], rules, book.as_of
    )


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged extract and detect the changed parties from warehouse versions alone."""
    warehouse = create_warehouse(spark)
    tables = CurrentTables(warehouse, data_dir)
    run_concurrently(
        spark, {table: partial(tables.adopt, table) for table in RAW_TABLES}
    )
    checkpoint = VersionCheckpoint.of(
        warehouse, [layout.raw(table) for table in RAW_TABLES]
    )
    merge_extract(tables, parse_staged_extract(tables["staged_lines"]), warehouse)
    return summarize_raw_changes(checkpoint, warehouse)


def clock_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish eight tables, roll them over three times without new data, and report each change."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    snapshots = []
    refresh_enrichment(
        book.interactions, book.tables["model_replies"], warehouse, book.as_of
    )
    for as_of in ROLLOVER_TIMES:
        run_rollover(Book(book.tables, as_of), warehouse)
        snapshots.append(snapshot_monitored_tables(warehouse))
    return build_rollover_report(snapshots).selectExpr(
        "run_no",
        "table_name",
        f"{literal(ROLLOVER_TIMES)}[run_no] AS as_of",
        *("row_count", "total", "parties_changed"),
    )


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full warehouse from the staged lines and return its recommendations."""
    tables = ParquetTables(spark, data_dir)
    book = rebuild_warehouse(
        tables["staged_lines"], tables, create_warehouse(spark), REPORTING_TIME
    )
    return book.recommendations.select(*RECOMMENDATION_SUMMARY_COLUMNS)


def serving_layer_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the serving tables, then refresh them after a merge and after agent requests run.

    Returns each customer's final row counts in those tables, along with the actions that are
    still recommended, were blocked by the merge, or were executed.
    """
    book, warehouse = load_book(spark, data_dir), create_warehouse(spark)
    book = book.over(with_warehouse_action_log(book.tables, warehouse))
    refresh_enrichment(
        book.interactions, book.tables["model_replies"], warehouse, book.as_of
    )
    enriched_book = book.using(enriched_calls=read_enrichment_store(warehouse))
    extract = parse_staged_extract(book.tables["staged_lines"])
    jobs = {
        "first": lambda: publish_layer(
            enriched_book.with_shared_inputs_stored(), warehouse
        ),
        "merged": lambda: book.over(merge_extract(book.tables, extract, warehouse)),
    }
    initial_book, merged_book = run_concurrently(spark, jobs).values()

    refresh_after_merge(merged_book, extract, warehouse)
    recommendations = warehouse.read(layout.RECOMMENDATIONS)
    decisions = execute_requests(
        book.tables["action_requests"], recommendations, warehouse, book.as_of
    )
    merged_book = merged_book.using(enriched_calls=read_enrichment_store(warehouse))
    refresh_after_execution(merged_book, decisions, warehouse)
    publish_guardrails(merged_book, warehouse)
    return _summarize_served_customers(
        warehouse, initial_book.recommendations, recommendations, decisions
    )


def _summarize_served_customers(
    warehouse: Warehouse,
    before_merge: DataFrame,
    after_merge: DataFrame,
    decisions: DataFrame,
) -> DataFrame:
    def action_types_expr(condition: str) -> str:
        return f"sort_array(collect_set(action_type) FILTER (WHERE {condition}))"

    final_aggregates = {
        "action_rows": "count(*)",
        "recommended_value": f"sum(expected_value) FILTER (WHERE {RECOMMENDED})",
        "recommended": action_types_expr(RECOMMENDED),
    }
    array_exprs = {
        "recommended": "recommended",
        "blocked_by_merge": "array_intersect(open_before, blocked_after)",
        "executed": "executed",
    }
    count_columns = ("timeline_rows", "suppression_rows", "action_rows")
    customers, bundle_gaps = map(
        warehouse.read, (layout.CUSTOMER_360, layout.BUNDLE_GAPS)
    )
    return with_rollups(
        join_skewed(customers, bundle_gaps, ["household_id"], "left"),
        aggregate_by_party(
            warehouse.read(layout.TIMELINE), {"timeline_rows": "count(*)"}
        ),
        aggregate_by_party(
            warehouse.read(layout.SUPPRESSIONS), {"suppression_rows": "count(*)"}
        ),
        aggregate_by_party(warehouse.read(layout.RECOMMENDATIONS), final_aggregates),
        aggregate_by_party(
            before_merge, {"open_before": action_types_expr(RECOMMENDED)}
        ),
        aggregate_by_party(
            after_merge, {"blocked_after": action_types_expr(SUPPRESSED)}
        ),
        aggregate_by_party(decisions, {"executed": action_types_expr("success")}),
    ).selectExpr(
        "party_id",
        "churn_risk_score",
        "primary_cross_sell_lob",
        *alias_expressions({name: f"coalesce({name}, 0)" for name in count_columns}),
        "recommended_value",
        *alias_expressions(
            {name: f"coalesce({expr}, array())" for name, expr in array_exprs.items()}
        ),
    )
