"""Tables round-trip through export and restore, even when records span lines and file splits."""

import random

import pytest

from holdfast.cli import main
from holdfast.plans import layout
from holdfast.plans.load import publish_export, restore_raw
from holdfast.sources.staged_files import read_staged_files
from holdfast.sources.tables import ParquetTables
from holdfast.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_by_key,
    read_rows,
    collect_dicts,
    settings,
    stop_before_commit,
    write_tables,
)
from tests.test_keys import count_shuffled_rows


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory):
    """Write tables with synthetic transcripts made up mostly of quotes, commas and line breaks."""
    rng = random.Random(8)
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", "\n\n", '",', "😀", "\\", "#", " "]
    texts = [
        f"<{''.join(rng.choices(tokens, k=rng.randint(0, 30)))}" for _ in range(200)
    ]
    texts = [text.rstrip(" ") for text in texts] + ["a\n" * 3000, "\n", "\r"]
    rows = [
        {"party_id": "P", "transcript_text": t, "related_claim_id": t[::-1]}
        for t in texts
    ]
    households = [
        {"address": "Two\nlines", "state": "Texas"},
        {"address": " NULL ", "state": "TX"},
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"), interactions=rows, households=households
    )


def test_records_spanning_file_splits_are_restored_intact(
    spark, awkward_data, warehouse, tmp_path
):
    source_warehouse = Warehouse(spark, str(tmp_path / "exporter"))
    for _ in range(2):
        publish_export(ParquetTables(spark, awkward_data), source_warehouse)
    with stop_before_commit(layout.raw("claims")), pytest.raises(Stopped):
        restore_raw(source_warehouse.folder.root, warehouse)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        restored, rejects_df = restore_raw(source_warehouse.folder.root, warehouse)
    assert_same_rows(
        collect_dicts(restored["interactions"]), read_rows(awkward_data, "interactions")
    )
    reject_reasons = collect_by_key(rejects_df, "line_text", "reason", "column_name")
    assert reject_reasons == {
        'households-0001,"Two\nlines",Texas,,': ("BAD_VALUE", "state")
    }


def test_compressed_export_is_restored_and_reconciled(spark, awkward_data, tmp_path):
    source, target, report = (
        str(tmp_path / name) for name in ("source", "target", "report")
    )
    main(
        [
            "export",
            "--warehouse",
            source,
            "--data",
            awkward_data,
            "--compression",
            "gzip",
        ]
    )
    path_args = ["--source", source, "--warehouse", target]
    assert (
        main(["restore", *path_args, "--against", awkward_data, "--output", report])
        == 0
    )
    mismatches_df = spark.read.parquet(report).filter("unmatched_values > 0")
    assert {row.table_name for row in mismatches_df.collect()} == {"households"}
    metric_columns = ("rows_loaded", "rows_rejected", "null_values", "unmatched_values")
    assert collect_by_key(mismatches_df, "column_name", *metric_columns)["address"] == (
        1,
        1,
        1,
        2,
    )


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    records = [
        f'{n},"two\nlines"' if n % 100 == 1 else f"{n},one line" for n in range(1_000)
    ]
    (tmp_path / "households.csv").write_text("\n".join(records))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        lines_df = read_staged_files(spark, str(tmp_path), multiline=True)
    assert count_shuffled_rows(lines_df) == 10
    assert [row.line_text for row in lines_df.orderBy("line_no").collect()] == records
