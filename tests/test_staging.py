"""Tests for line parsing, staged files and CSV export. Malformed lines are synthetic test data."""

import csv
import gzip
import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from holdfast.plans import layout
from holdfast.plans.load import export_raw, load_raw
from holdfast.sources.csv_export import read_csv, write_csv
from holdfast.sources.schemas import TABLE_COLUMNS, RAW_TABLES
from holdfast.sources.staged_files import read_staged_files, write_staged_files
from holdfast.sources.staging import latest_rows, get_rejected_lines, typed_rows
from holdfast.sources.tables import ParquetTables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_rows,
    collect_dicts,
    settings,
    table,
)


def make_staged_lines(spark, target_table, *texts):
    lines = [
        {
            "target_table": target_table,
            "file_name": "é/f %41.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(["HEADER", *texts], start=1)
    ]
    return table(spark, "staged_lines", *lines)


def test_fields_are_split_unquoted_and_trimmed(spark):
    expected = {
        'h,"1 Elm, Unit ""B""",CA': ('1 Elm, Unit "B"', "CA"),
        'h,  " padded, twice "  , CA ': ("padded, twice", "CA"),
        'h,the 6" by ""9" sign,CA': ('the 6" by ""9" sign', "CA"),
        'h,"one" or "two",CA': ('"one" or "two"', "CA"),
        'h,"""",é🙂': ('"', "é🙂"),
        'h,NULL,"null"': (None, None),
        'h,Null,""': ("Null", None),
        "h,\ttab\\": ("\ttab\\", None),
        "h": (None, None),
        "h,long,CA,1,2,surplus,more": ("long", "CA"),
        'h,"' + 'a,""b' * 30_000 + '",CA': ('a,"b' * 30_000, "CA"),
    }
    parsed_df = typed_rows(
        make_staged_lines(spark, "households", *expected, "", "   "),
        "households",
        "line_text",
    )
    assert collect_by_key(parsed_df, "line_text", "address", "state") == expected


def test_numbers_round_half_away_from_zero(spark):
    lines_df = make_staged_lines(
        spark, "policies", "p,c,,,2024-02-29,,-1.005,+007,9999999999.994,,,2.5"
    )
    (row,) = collect_dicts(typed_rows(lines_df, "policies"))
    assert row["effective_date"] == date(2024, 2, 29)
    assert (row["premium_amount"], row["deductible"]) == (Decimal("-1.01"), 7)
    assert (row["coverage_limit"], row["renewal_count"]) == (
        Decimal("9999999999.99"),
        3,
    )


def test_rejected_line_reports_first_reason_and_leftmost_column(spark):
    cases = {
        "policies": {
            ',,"cut,,never': ("BAD_QUOTING", None),
            ",,,,2026-02-30,,x": ("BAD_VALUE", "effective_date"),
            "p,c,,,2026-2-3": ("BAD_VALUE", "effective_date"),
            "p,c,,,0000-01-01": ("BAD_VALUE", "effective_date"),
            "p,c,,,,,1e3": ("BAD_VALUE", "premium_amount"),
            "p,c,,,,,9999999999.995": ("BAD_VALUE", "premium_amount"),
            "p,c,,,,,,,,,,9223372036854775808": ("BAD_VALUE", "renewal_count"),
            "NULL,": ("MISSING_KEY", "policy_id"),
            "p": ("MISSING_KEY", "party_id"),
        },
        "interactions": {
            "i,c,,,2026-01-01": ("BAD_VALUE", "interaction_date"),
            "i,c,,,2026-01-01 24:00:00": ("BAD_VALUE", "interaction_date"),
            "i,c,,,,,,,,,10": ("BAD_VALUE", "sentiment_score"),
        },
        "households": {
            "h,,Cal": ("BAD_VALUE", "state"),
            "h,,CA,12345-67890": ("BAD_VALUE", "postal_code"),
        },
    }
    lines_df = make_staged_lines(spark, "premium_quotes", "anonymous").union(
        make_staged_lines(spark, "weather", '"')
    )
    for target_table, table_cases in cases.items():
        lines_df = lines_df.union(make_staged_lines(spark, target_table, *table_cases))
    expected = {
        text: error
        for table_cases in cases.values()
        for text, error in table_cases.items()
    }
    assert (
        collect_by_key(
            get_rejected_lines(lines_df), "line_text", "reason", "column_name"
        )
        == expected
    )
    assert typed_rows(lines_df, "policies").isEmpty()


def test_deduplication_keeps_latest_valid_row_including_nulls(spark):
    lines_df = make_staged_lines(
        spark, "households", "h,first,CA", "h,second", "h,third,Calif"
    )
    latest = collect_by_key(
        latest_rows(lines_df, "households"), "household_id", "address", "state"
    )
    assert latest == {"h": ("second", None)}


def test_line_numbers_are_preserved_across_splits_and_files(spark, tmp_path):
    staging_dir = tmp_path / "my stage"
    (staging_dir / "billing").mkdir(parents=True)
    households = ["HEADER", *(f"h{i},é" if i % 7 else "" for i in range(2, 400))]
    (staging_dir / "household.csv").write_bytes(
        "".join(f"{line}\r\n" for line in households).encode()
    )
    (staging_dir / "billing" / "a b+c.csv.gz").write_bytes(
        gzip.compress(b"HEADER\nb,p,c\n")
    )
    (staging_dir / "notes.txt").write_text("not a table")
    os.utime(staging_dir / "household.csv", (1, 1))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = collect_dicts(
            read_staged_files(spark, str(staging_dir)).orderBy("line_id")
        )
    assert [tuple(line.values()) for line in lines] == [
        *(
            (i, "households", "household.csv", i, text)
            for i, text in enumerate(households, 1)
        ),
        (400, "billing", "billing/a b+c.csv.gz", 1, "HEADER"),
        (401, "billing", "billing/a b+c.csv.gz", 2, "b,p,c"),
    ]


def test_reads_subdirectories_and_rejects_csv_for_unknown_table(spark, tmp_path):
    (tmp_path / "2026").mkdir()
    (tmp_path / "2026" / "claims.csv").write_text("HEADER\nc,p,a\n")
    lines = read_staged_files(spark, str(tmp_path)).collect()
    assert [line.target_table for line in lines] == ["claims"] * 2
    (tmp_path / "2026" / "cliams.csv").write_text("HEADER\nd,p,a\n")
    with pytest.raises(ValueError, match="2026/cliams.csv"):
        read_staged_files(spark, str(tmp_path))


def test_large_file_is_staged_in_parts_and_reload_overwrites(
    spark, tmp_path, warehouse
):
    staging_dir = tmp_path / "stage"
    lines_df = make_staged_lines(
        spark, "households", *(f"h{i % 20}" for i in range(25)), '"'
    )
    write_staged_files(
        lines_df, str(staging_dir), compression="gzip", lines_per_part=10
    )
    assert len(list(staging_dir.rglob("*.gz"))) == 3

    load_raw(make_staged_lines(spark, "households", "stale", '"', '"'), warehouse)
    report_df = load_raw(read_staged_files(spark, str(staging_dir)), warehouse)
    counts = collect_by_key(
        report_df, "target_table", "files", "rows_loaded", "rows_rejected"
    )
    assert counts == {**dict.fromkeys(RAW_TABLES, (0, 0, 0)), "households": (1, 25, 1)}
    assert warehouse.read(layout.raw("households")).count() == 25
    quarantine_df = warehouse.read(layout.QUARANTINE)
    assert collect_by_key(quarantine_df, "file_name", "line_text") == {
        "é/f %41.csv": '"'
    }


def test_csv_export_round_trips_exactly(spark, tmp_path):
    texts = [
        " pad ",
        "a,b",
        '"',
        '""x',
        "a\nb",
        "a\rb",
        "a\r\nb\n",
        "\\",
        '\\"',
        "#",
        "NULL",
        "🙂",
    ]
    timestamp = datetime(2026, 3, 8, 2, 30, 59)
    source_df = table(
        spark,
        "interactions",
        *(
            {"interaction_id": t, "interaction_date": timestamp, "related_claim_id": t}
            for t in texts
        ),
        {"transcript_text": "long, " * 40_000, "sentiment_score": 0},
    )
    export_dir = tmp_path / "export"
    write_csv(source_df, "interactions", str(export_dir))
    assert_same_rows(
        collect_dicts(read_csv(spark, "interactions", str(export_dir))),
        collect_dicts(source_df),
    )


def test_multiline_export_round_trips_through_staging(spark, tmp_path):
    call = {
        "party_id": "P",
        "interaction_date": datetime(2026, 1, 2, 3),
        "sentiment_score": 0.5,
    }
    texts = ['One,\n"two"\n\nthree', "windows\r\nline", "plain", None]
    source_df = table(
        spark, "interactions", *(call | {"transcript_text": text} for text in texts)
    )
    write_csv(source_df, "interactions", str(tmp_path / "interactions"))
    lines_df = read_staged_files(spark, str(tmp_path), multiline=True)
    assert_same_rows(
        collect_dicts(typed_rows(lines_df, "interactions")), collect_dicts(source_df)
    )


def test_export_report_and_stdlib_csv_reader_match_source(
    spark, hostile_data, warehouse
):
    report = collect_by_key(
        export_raw(ParquetTables(spark, hostile_data), warehouse), "table_name"
    )
    for table_name in RAW_TABLES:
        source_rows = read_rows(hostile_data, table_name)
        values = [value for row in source_rows for value in row.values()]
        assert report[table_name] == {
            "table_name": table_name,
            "header": ",".join(TABLE_COLUMNS[table_name]).upper(),
            "row_count": len(source_rows),
            "empty_fields": sum(value in (None, "") for value in values),
            "text_chars": sum(len(value) for value in values if isinstance(value, str)),
        }
        exported = []
        for path in Path(*warehouse.paths(layout.export(table_name))).glob("*.csv"):
            with path.open(newline="", encoding="utf-8") as file:
                exported += list(csv.reader(file))[1:]
        expected = [
            ["" if value is None else str(value) for value in r.values()]
            for r in source_rows
        ]
        assert sorted(exported) == sorted(expected)
