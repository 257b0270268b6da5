"""End-to-end CLI tests that invoke commands as a scheduler would."""

import json
from collections import Counter

import pytest

from holdfast.cli import main
from holdfast.cli.commands import REPORTS, STREAM_INPUTS
from holdfast.plans import layout
from holdfast.plans.pages import read_customer_pages
from holdfast.sources.csv_export import build_header_line
from holdfast.sources.schemas import RAW_TABLES
from holdfast.sources.tables import read_table
from holdfast.sources.warehouse import Warehouse
from tests.books import make_at_risk_couple
from tests.support import (
    NOW,
    make_arrow_table,
    collect_by_key,
    read_rows,
    table,
    write_tables,
)

AS_OF_ARGS = ("--as-of", NOW.isoformat())


def holdfast(command, warehouse, *options):
    return main(
        [*command.split(), "--warehouse", warehouse.folder.root, *map(str, options)]
    )


def write_staging_files(staging_dir, rows_by_table):
    staging_dir.mkdir()
    for name in RAW_TABLES:
        rows = make_arrow_table(name, rows_by_table.get(name, [])).to_pylist()
        lines = [
            ",".join("" if v is None else str(v) for v in row.values()) for row in rows
        ]
        (staging_dir / f"{name}.csv").write_text(
            "\n".join([build_header_line(name), *lines])
        )
    return staging_dir


@pytest.fixture(scope="module")
def served(spark, tiny_data, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("served")))
    for command in ("curate", "enrich", "customers", "recommend"):
        assert holdfast(command, warehouse, "--data", tiny_data, *AS_OF_ARGS) == 0
    return warehouse


def test_pipeline_from_csv_to_action_execution_and_cooldown(
    spark, warehouse, tmp_path, capsys
):
    couple = make_at_risk_couple()
    request = {"party_id": "A", "action_type": "SUPERVISOR_RATE_REVIEW"}
    data_dir = write_tables(tmp_path / "data", action_requests=[request])
    assert (
        holdfast(
            "rebuild",
            warehouse,
            "--source",
            write_staging_files(tmp_path / "in", couple),
            *AS_OF_ARGS,
        )
        == 0
    )
    assert holdfast("validate", warehouse) == 0
    assert holdfast("execute", warehouse, "--data", data_dir, *AS_OF_ARGS) == 0
    assert holdfast("ask-model", warehouse, *AS_OF_ARGS) == 0

    capsys.readouterr()
    assert holdfast("nightly", warehouse, *AS_OF_ARGS) == 0
    report = json.loads(capsys.readouterr().out)
    assert (report["status"], report["enrichment"]["new_transcripts"]) == ("SUCCESS", 3)
    cooldown_df = warehouse.read(layout.RECOMMENDATIONS).filter(
        "suppression_rule_id = 'S08'"
    )
    assert collect_by_key(cooldown_df, "party_id", "action_type") == {
        "A": "SUPERVISOR_RATE_REVIEW"
    }
    assert warehouse.read(layout.ALERT_OUTBOX).count() == 1


def test_merge_and_stream_update_published_tables(spark, warehouse, tmp_path):
    couple = make_at_risk_couple()
    assert (
        holdfast(
            "load", warehouse, "--source", write_staging_files(tmp_path / "in", couple)
        )
        == 0
    )
    assert holdfast("recommend", warehouse, *AS_OF_ARGS) == 0

    source_dir = tmp_path / "inbox"
    opt_out = {"interaction_id": "new", "party_id": "B", "topic": "DO_NOT_CONTACT"}
    table(spark, "interactions", opt_out).write.parquet(str(source_dir))
    assert holdfast("stream serve", warehouse, "--source", source_dir, *AS_OF_ARGS) == 0
    top_ranked_df = warehouse.read(layout.RECOMMENDATIONS).filter(
        "rank_for_customer = 1"
    )
    assert collect_by_key(top_ranked_df, "party_id", "suppression_rule_id") == {
        "A": None,
        "B": "S12",
    }

    extract_dir = write_staging_files(
        tmp_path / "newer", {"parties": [{"party_id": "B"}]}
    )
    assert holdfast("merge", warehouse, "--source", extract_dir, *AS_OF_ARGS) == 0
    assert list(collect_by_key(warehouse.read(layout.CUSTOMER_360), "party_id")) == [
        "A"
    ]
    assert holdfast("compact raw/interactions", warehouse) == 0
    assert holdfast("export", warehouse) == 0


def test_logging_hold_preserves_source_action_log(
    spark, warehouse, hostile_data, tmp_path
):
    holds_dir = str(tmp_path / "holds")
    spark.sql("SELECT 'P' AS party_id, '*' AS action_type").write.parquet(holds_dir)
    assert (
        holdfast("log", warehouse, "--source", holds_dir, "--data", hostile_data) == 0
    )
    source_rows = read_rows(hostile_data, "action_log")
    assert warehouse.read(layout.ACTION_LOG).count() == len(source_rows) + 1


def test_failed_checks_are_reported_before_command_fails(
    warehouse, hostile_data, capsys
):
    assert holdfast("validate", warehouse, "--data", hostile_data) == 1
    assert "premium_quotes.party_id" in capsys.readouterr().out
    assert holdfast("nightly", warehouse, "--data", hostile_data, *AS_OF_ARGS) == 1
    assert json.loads(capsys.readouterr().out)["status"] == "GUARDRAIL_FAILURE"
    assert holdfast("guardrails", warehouse, "--data", hostile_data) == 0


def test_missing_table_error_includes_table_name(warehouse, capsys):
    assert holdfast("execute", warehouse) == 2
    assert layout.RECOMMENDATIONS in capsys.readouterr().err


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_on_published_tables(spark, served, tmp_path, name):
    assert holdfast(f"report {name}", served, "--output", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).columns


def test_show_filters_by_party(spark, served, tmp_path):
    party_id = served.read(layout.CUSTOMER_360).first().party_id
    output_dir = tmp_path / "out"
    options = ("--party", party_id, "--party", "o'nobody", "--output", output_dir)
    assert holdfast(f"show {layout.CUSTOMER_360}", served, *options) == 0
    assert list(collect_by_key(spark.read.parquet(str(output_dir)), "party_id")) == [
        party_id
    ]


def test_worklist_party_filter_preserves_global_ranks(spark, served, tmp_path):
    assert (
        holdfast("report retention_worklist", served, "--output", tmp_path / "all") == 0
    )
    (third_ranked,) = (
        spark.read.parquet(str(tmp_path / "all"))
        .filter("rank_expected_loss = 3")
        .collect()
    )
    options = ("--party", third_ranked.party_id, "--output", tmp_path / "one")
    assert holdfast("report retention_worklist", served, *options) == 0
    assert spark.read.parquet(str(tmp_path / "one")).collect() == [third_ranked]


def test_page_reads_one_bucket_per_table_and_refreshes_after_merge(
    warehouse, couple_data, tmp_path, capsys
):
    assert holdfast("pages", warehouse, "--data", couple_data, *AS_OF_ARGS) == 0
    page_df = read_customer_pages(warehouse, "A")
    section_counts = {
        "PROFILE": 1,
        "WORKLIST": 1,
        "CALL": 1,
        "EVENT": 18,
        "RECOMMENDED": 4,
    }
    assert Counter(row.section for row in page_df.collect()) == section_counts | {
        "SUPPRESSED": 1
    }
    for df, expected_buckets in ((page_df, 1), (warehouse.read(layout.TIMELINE), 2)):
        bucket_dirs = {file.split("/")[-2] for file in df.inputFiles()}
        assert len(bucket_dirs - {"cell_bucket_of_1=0"}) == expected_buckets

    extract_dir = write_staging_files(
        tmp_path / "newer", {"parties": [{"party_id": "A"}]}
    )
    assert (
        holdfast(
            "merge",
            warehouse,
            "--source",
            extract_dir,
            "--data",
            couple_data,
            *AS_OF_ARGS,
        )
        == 0
    )
    capsys.readouterr()
    assert holdfast("page", warehouse, "--party", "A") == 0
    assert "NOT_FOUND" in capsys.readouterr().out
    assert warehouse.read(layout.WORKLIST).isEmpty()
    assert holdfast(f"superseded {layout.WORKLIST}", warehouse) == 0
    assert "/00000001-snapshot/party_id_bucket_of_16=" in capsys.readouterr().out


def test_publishes_serving_layer_and_audits_action_log(warehouse, tiny_data, capsys):
    assert holdfast("serve", warehouse, "--data", tiny_data, *AS_OF_ARGS) == 0
    assert warehouse.read(layout.GUARDRAIL_REPORT).count() == 5
    for audit_type, column in (
        ("conduct", "breached_rules"),
        ("outcomes", "premium_lost"),
    ):
        assert holdfast(f"audit {audit_type}", warehouse, "--data", tiny_data) == 0
        assert column in capsys.readouterr().out


def test_metric_request_matches_ad_hoc_sql(spark, served, tmp_path):
    options = (
        "--by",
        "status",
        "--measure",
        "customers",
        "--output",
        tmp_path / "metric",
    )
    count_query = "SELECT status, count(DISTINCT party_id) customers FROM recommendations GROUP BY ALL"
    assert holdfast("metrics", served, *options) == 0
    assert holdfast("sql", served, count_query, "--output", tmp_path / "sql") == 0
    metric_df, sql_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("metric", "sql")
    )
    assert collect_by_key(metric_df, "status") == collect_by_key(sql_df, "status") != {}


def test_searches_and_answers_questions_from_indexes(served, tiny_data, capsys):
    assert holdfast("train embeddings", served, "--data", tiny_data, *AS_OF_ARGS) == 0
    assert holdfast("embed", served, "--data", tiny_data) == 0
    for command in (
        "index",
        "search approximate",
        "answer",
        "train themes",
        "predict themes",
    ):
        assert holdfast(command, served, "--data", tiny_data) == 0
    assert "hit_rank" in capsys.readouterr().out
    assert not served.read(layout.ANSWERS).filter("size(cited_ids) > 0").isEmpty()


def test_loaded_note_is_searchable_after_next_sync(spark, warehouse, tmp_path, capsys):
    # The notes and the question are synthetic test data.
    initial_tables = {
        "interactions": [{"party_id": "A", "summary": "Asked about a bill"}]
    }
    data_dir = write_tables(
        tmp_path / "data", agent_questions=[{"question": "hail"}], **initial_tables
    )
    assert holdfast("sync-search", warehouse, "--data", data_dir) == 0
    note = {
        "interaction_id": "late note",
        "party_id": "A",
        "summary": "Hail broke the skylight",
    }
    warehouse.append(layout.raw("interactions"), table(spark, "interactions", note))
    for command in ("sync-search", "search keyword"):
        assert holdfast(command, warehouse, "--data", data_dir) == 0
    stdout = capsys.readouterr().out
    assert "examined=1, changed=1" in stdout and "late note" in stdout


@pytest.mark.parametrize(
    ("job", "written"),
    [
        ("load", layout.QUARANTINE),
        ("enrich", layout.ENRICHED_CALLS),
        ("block-contacts", layout.BLOCKED_PARTIES),
        ("execute", layout.REQUEST_DECISIONS),
    ],
)
def test_stream_processes_available_files(
    spark, served, tiny_data, warehouse, tmp_path, job, written
):
    source_dir = tmp_path / "inbox"
    read_table(spark, tiny_data, STREAM_INPUTS[job]).write.parquet(str(source_dir))
    warehouse.publish(layout.RECOMMENDATIONS, served.read(layout.RECOMMENDATIONS))
    assert (
        holdfast(
            f"stream {job}",
            warehouse,
            "--source",
            source_dir,
            "--data",
            tiny_data,
            *AS_OF_ARGS,
        )
        == 0
    )
    assert not warehouse.read(written).isEmpty()


def test_builtin_query_runs_without_warehouse(spark, couple_data, capsys):
    assert main(["queries"]) == 0
    assert "Each known party's quotes." in capsys.readouterr().out
    assert main(["query", "quote_rollup", "--data", couple_data]) == 0
    assert "32900.00" in capsys.readouterr().out
