"""Tests that each streaming job matches its batch equivalent after a mid-batch crash and restart."""

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.plans import layout
from holdfast.plans.act import with_warehouse_action_log
from holdfast.plans.book import Book
from holdfast.plans.enrich import read_enrichment_store
from holdfast.plans.serve import publish_layer
from holdfast.queries.inputs import load_book
from holdfast.queries.statements import statement
from holdfast.streaming import jobs
from holdfast.streaming.feeds import read_file_stream, replay_as_stream
from tests.support import (
    NOW,
    ago,
    assert_same_rows,
    collect_by_key,
    read_latest_commit,
    collect_dicts,
    run_sql,
    stop_before_commit,
    table,
)


@pytest.fixture
def book(spark, hostile_data):
    return load_book(spark, hostile_data)


def run_with_crash_and_restart(start_query, table_name):
    """Fail the stream just before its second micro-batch commits to the table, then restart it."""
    with stop_before_commit(table_name, after=1):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def expected_granted_pairs(data_dir):
    decisions = run_sql(data_dir, statement("action_execution"))
    return sorted(
        (row["party_id"], row["action_type"]) for row in decisions if row["success"]
    )


def test_staged_lines_are_loaded_exactly_once(book, warehouse, hostile_data):
    stream = replay_as_stream(book.tables["staged_lines"], "staged_lines")
    run_with_crash_and_restart(
        lambda: jobs.load_staged_lines(stream, warehouse), layout.raw("billing")
    )
    expected = run_sql(hostile_data, statement("stream_staged_load"))
    assert_same_rows(collect_dicts(jobs.summarize_load_outcomes(warehouse)), expected)


def test_enriched_calls_are_stored_exactly_once(book, warehouse, hostile_data):
    stream = replay_as_stream(book.interactions, "interactions", batches=4)
    run_with_crash_and_restart(
        lambda: jobs.enrich_calls(stream, lambda: book, warehouse),
        layout.ENRICHED_CALLS,
    )
    assert len(warehouse.paths(layout.ENRICHED_CALLS)) == 4
    stored_rows = collect_dicts(read_enrichment_store(warehouse).drop("processed_at"))
    assert_same_rows(stored_rows, run_sql(hostile_data, statement("call_enrichment")))


def test_serving_refresh_preserves_signals_from_historical_calls(
    spark, couple_data, warehouse
):
    book = load_book(spark, couple_data)
    warehouse.publish(layout.raw("interactions"), book.interactions)
    new_interaction_df = table(
        spark, "interactions", {"interaction_id": "new", "party_id": "A"}
    )
    stream = replay_as_stream(new_interaction_df, "interactions", batches=1)
    jobs.refresh_serving(stream, lambda: book, warehouse).awaitTermination()
    signals = collect_by_key(
        warehouse.read(layout.CUSTOMER_360), "party_id", "sig_churn_language"
    )
    assert signals == {"A": 1, "B": 0}


def test_contacts_are_counted_exactly_once(book, warehouse, hostile_data, monkeypatch):
    monkeypatch.setattr("holdfast.sources.warehouse.COMMITS_PER_FOLD", 2)
    stream = replay_as_stream(book.interactions, "interactions", batches=4)
    run_with_crash_and_restart(
        lambda: jobs.block_contacts(stream, lambda: book, warehouse),
        layout.BLOCKED_PARTIES,
    )
    expected = run_sql(hostile_data, statement("contact_triggers"))
    assert_same_rows(collect_dicts(jobs.read_blocked_parties(warehouse)), expected)
    assert len(warehouse.paths(layout.BLOCKING_CONTACTS)) == 1


def test_contacts_accumulate_across_batches_and_expire(
    spark, book, warehouse, tmp_path
):
    input_dir = str(tmp_path / "inbox")

    def ingest_and_get_blocks(as_of, *rows):
        table(spark, "interactions", *rows).write.mode("append").parquet(input_dir)
        stream = read_file_stream(spark, input_dir, "interactions")
        current_book = Book(book.tables, as_of)
        jobs.block_contacts(stream, lambda: current_book, warehouse).awaitTermination()
        return collect_by_key(
            jobs.read_blocked_parties(warehouse), "rule_id", "trigger_rows"
        )

    contact = {"party_id": "P", "direction": "OUTBOUND", "interaction_date": ago(13)}
    assert ingest_and_get_blocks(NOW, contact, contact) == {}
    assert ingest_and_get_blocks(NOW, contact | {"topic": "DO_NOT_CONTACT"}) == {
        "S11": 3,
        "S12": 1,
    }
    assert ingest_and_get_blocks(ago(-2), {"party_id": "someone else"}) == {"S12": 1}

    opt_outs = [
        {"party_id": "P", "topic": "DO_NOT_CONTACT", "interaction_date": ago(9)}
    ] * 2
    assert ingest_and_get_blocks(ago(-2), *opt_outs) == {"S12": 3}
    assert len(read_latest_commit(warehouse, layout.BLOCKING_CONTACTS)) == 1
    assert ingest_and_get_blocks(ago(-2), {"party_id": "someone else"}) == {"S12": 3}
    assert read_latest_commit(warehouse, layout.BLOCKING_CONTACTS) == []
