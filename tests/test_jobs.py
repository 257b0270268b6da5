"""Tests that end-to-end jobs match the reference SQL, including when rerun after interruption."""

import json
import shutil
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from holdfast.plans import layout, serve
from holdfast.plans.act import (
    with_warehouse_action_log,
    execute_requests,
    refresh_after_execution,
)
from holdfast.plans.enrich import read_enrichment_store, refresh_enrichment
from holdfast.plans.index import refresh_term_index, read_term_index
from holdfast.plans.inputs import CurrentTables
from holdfast.plans.merge import (
    merge_extract,
    refresh_after_merge,
    parse_staged_extract,
)
from holdfast.plans.rebuild import rebuild_warehouse
from holdfast.queries import customers
from holdfast.queries.inputs import load_book
from holdfast.queries.statements import statement
from holdfast.search.keyword import documents, build_postings
from holdfast.sources.schemas import CHILD_TABLES, TABLE_COLUMNS, RAW_TABLES
from holdfast.sources.tables import ParquetTables
from tests.support import (
    NOW,
    Stopped,
    assert_same_rows,
    collect_by_key,
    read_rows,
    collect_dicts,
    run_sql,
    stop_before_commit,
    table,
    write_tables,
)

_PARSERS = {
    "string": str,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "bigint": lambda text: int(Decimal(text).quantize(Decimal(1), ROUND_HALF_UP)),
    "decimal(12,2)": lambda text: Decimal(text).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    ),
    "decimal(5,4)": lambda text: Decimal(text).quantize(
        Decimal("0.0001"), ROUND_HALF_UP
    ),
}

SERVING_TABLES = {
    layout.CUSTOMER_360: "customer_360",
    layout.TIMELINE: "customer_timeline",
    layout.BUNDLE_GAPS: "household_bundle_gap",
    layout.SUPPRESSIONS: "suppression_list",
    layout.RECOMMENDATIONS: "next_best_actions",
}


@pytest.fixture(params=["data", "hostile_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def reference_extract(data_dir):
    latest_rows = {name: {} for name in RAW_TABLES}
    for line in run_sql(data_dir, f"{statement('loadable_lines')} ORDER BY line_id"):
        fields = zip(TABLE_COLUMNS[line["target_table"]].items(), line["field"])
        row = {
            column: text and _PARSERS[data_type](text)
            for (column, data_type), text in fields
        }
        latest_rows[line["target_table"]][line["field"][0]] = row
    return {name: list(rows.values()) for name, rows in latest_rows.items()}


def reference_merge(data_dir):
    extract, merged = reference_extract(data_dir), {}
    for name in RAW_TABLES:
        merge_key = "household_id" if name == "households" else "party_id"
        replaced_keys = {
            row[merge_key]
            for row in extract["parties" if name in CHILD_TABLES else name]
        }
        unchanged_rows = [
            row
            for row in read_rows(data_dir, name)
            if row[merge_key] not in replaced_keys
        ]
        merged[name] = unchanged_rows + [
            row for row in extract[name] if row.get(merge_key) in replaced_keys
        ]
    return merged


def read_history_tables(data_dir):
    return {name: read_rows(data_dir, name) for name in ("model_replies", "action_log")}


def test_interrupted_rebuild_can_be_rerun_and_preserves_action_log(
    spark, tiny_data, warehouse
):
    tables = ParquetTables(spark, tiny_data)
    warehouse.publish(
        layout.ACTION_LOG, table(spark, "action_log", {"log_id": "precious"})
    )
    with stop_before_commit(layout.ENRICHED_CALLS), pytest.raises(Stopped):
        rebuild_warehouse(tables["staged_lines"], tables, warehouse, NOW)
    book = rebuild_warehouse(tables["staged_lines"], tables, warehouse, NOW)

    assert list(collect_by_key(warehouse.read(layout.ACTION_LOG), "log_id")) == [
        "precious"
    ]
    assert not book.recommendations.isEmpty()
    commit_markers = Path(warehouse.folder.root).glob("*/*/_committed")
    layers = [marker.parent.parent.name for marker in commit_markers]
    table_counts = {layer: layers.count(layer) for layer in layers}
    assert table_counts == {
        "raw": 9,
        "curated": 7,
        "enriched": 1,
        "serving": 6,
        "app": 1,
    }


def test_merge_interrupted_between_tables_recovers_on_rerun(
    warehouse, hostile_data, tmp_path
):
    current_tables = CurrentTables(warehouse, hostile_data)
    extract = parse_staged_extract(current_tables["staged_lines"])
    with stop_before_commit(layout.raw("claims")), pytest.raises(Stopped):
        merge_extract(current_tables, extract, warehouse)
    merge_extract(current_tables, extract, warehouse)

    expected_dir = write_tables(tmp_path / "expected", **reference_merge(hostile_data))
    for name in RAW_TABLES:
        assert_same_rows(
            collect_dicts(current_tables[name]), read_rows(expected_dir, name)
        )


def test_merge_deletes_propagate_to_enrichment_store(
    spark, hostile_data, warehouse, tmp_path
):
    book = load_book(spark, hostile_data)
    refresh_enrichment(book.interactions, book.tables["model_replies"], warehouse, NOW)
    extract = parse_staged_extract(book.tables["staged_lines"])
    merged_book = book.over(merge_extract(book.tables, extract, warehouse))
    refresh_after_merge(merged_book, extract, warehouse)

    expected_dir = write_tables(
        tmp_path, **reference_merge(hostile_data), **read_history_tables(hostile_data)
    )
    stored_rows = collect_dicts(read_enrichment_store(warehouse).drop("processed_at"))
    assert_same_rows(stored_rows, run_sql(expected_dir, statement("call_enrichment")))
