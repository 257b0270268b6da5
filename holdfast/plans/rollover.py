"""Advance the published tables to a later as-of time without new data, and report the changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.codes import RECOMMENDED
from holdfast.functions.expressions import literal, named, explode_records
from holdfast.operators.rollups import aggregate_by_party
from holdfast.operators.rows import union_by_name
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.plans.enrich import read_enrichment_store
from holdfast.plans.nightly import with_stored_activity
from holdfast.plans.serve import (
    TABLE_PATHS,
    TIME_INDEPENDENT_TABLES,
    publish_guardrails,
    publish_layer,
    published,
)
from holdfast.sources.warehouse import Warehouse

# Maps each time-dependent book table to its report name and the metric expression to monitor.
MONITORED_METRICS = {
    "customers": ("curated_customers", "tenure_years"),
    "policies": ("curated_policies", "days_to_renewal"),
    "claims": ("curated_claims", "days_open"),
    "billing": ("curated_billing", "days_past_due"),
    "customer_360": ("customer_360", "churn_risk_score"),
    "worklist": ("retention_worklist", "expected_loss"),
    "suppressions": ("suppression_list", "1"),
    "recommendations": ("next_best_actions", f"IF({RECOMMENDED}, nba_score, NULL)"),
}

# Point-in-time snapshots of some or all monitored tables, keyed by name.
TableSnapshots = Mapping[str, DataFrame]


def run_rollover(book: Book, warehouse: Warehouse) -> None:
    """Publish all time-dependent tables as of ``book.as_of``, then the guardrail report.

    Each layer is built on the previous one. No calls are enriched, and the raw tables, action log
    and time-independent tables are not modified. An interrupted run is safe to retry.
    """
    if warehouse.exists(layout.ENRICHED_CALLS):
        book = book.using(enriched_calls=read_enrichment_store(warehouse))
    book = publish_layer(
        with_stored_activity(book, warehouse),
        warehouse,
        MONITORED_METRICS,
        TIME_INDEPENDENT_TABLES,
    )
    publish_guardrails(book, warehouse)


def snapshot_monitored_tables(warehouse: Warehouse) -> TableSnapshots:
    """Snapshot the published monitored tables. Later writes do not affect the result."""
    return {
        name: warehouse.read(TABLE_PATHS[name])
        for name in published(warehouse, MONITORED_METRICS)
    }


def build_rollover_report(snapshots: Sequence[TableSnapshots]) -> DataFrame:
    """Return each table's ``row_count`` and metric ``total`` per zero-based ``run_no``.

    ``parties_changed`` counts parties whose row count or total differs from the previous snapshot,
    including added and removed parties. It is null for the first snapshot.
    """
    names = dict.fromkeys(name for tables in snapshots for name in tables)
    runs_by_table = {
        n: {
            run_no: snapshot[n]
            for run_no, snapshot in enumerate(snapshots)
            if n in snapshot
        }
        for n in names
    }
    return union_by_name(
        _build_table_report(runs, *MONITORED_METRICS[name])
        for name, runs in runs_by_table.items()
    )


def _build_table_report(
    runs: Mapping[int, DataFrame], table_name: str, metric_expr: str
) -> DataFrame:
    """Build the report rows for one table, aggregating all runs by party in a single shuffle."""
    party_aggs = {}
    table_aggs = {}
    report_records = []
    for run_no in runs:
        party_aggs[f"rows_{run_no}"] = f"count_if(run_no = {run_no})"
        party_aggs[f"total_{run_no}"] = (
            f"coalesce(sum(watched) FILTER (WHERE run_no = {run_no}), 0)"
        )
        differs_from_previous = f"rows_{run_no} <> rows_{run_no - 1} OR total_{run_no} <> total_{run_no - 1}"
        change_condition = (
            differs_from_previous if run_no - 1 in runs else f"rows_{run_no} > 0"
        )
        run_metrics = {
            "row_count": f"coalesce(sum(rows_{run_no}), 0)",
            "total": f"CAST(coalesce(sum(total_{run_no}), 0) AS decimal(32,4))",
            "parties_changed": f"IF({run_no} > 0, count_if({change_condition}), NULL)",
        }
        table_aggs |= {f"{name}_{run_no}": expr for name, expr in run_metrics.items()}
        key_exprs = {"run_no": literal(run_no), "table_name": literal(table_name)}
        report_records.append(
            key_exprs | {name: f"{name}_{run_no}" for name in run_metrics}
        )
    all_runs_df = union_by_name(
        df.selectExpr("party_id", f"{run_no} AS run_no", f"{metric_expr} AS watched")
        for run_no, df in runs.items()
    )
    return (
        aggregate_by_party(all_runs_df, party_aggs)
        .agg(*named(table_aggs))
        .selectExpr(explode_records(report_records))
    )
