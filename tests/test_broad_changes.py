"""Tests that bulk updates across many parties limit data movement. All rows are synthetic."""

from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter

from holdfast.operators.keys import KeySet
from holdfast.plans import arrivals, layout, standing
from holdfast.sources.warehouse import Warehouse
from tests.books import make_at_risk_couple
from tests.support import get_final_plan, collect_by_key, collect_dicts, table


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written to Parquet within the context."""
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, path):
        plans.append(get_final_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", write_spy):
        yield plans


def make_scores(spark, num_parties, score):
    return spark.range(num_parties).selectExpr(
        "string(id) AS party_id", f"{score} AS score"
    )


def read_stored_scores(warehouse):
    return collect_by_key(
        Warehouse(warehouse.spark, warehouse.folder.root).read("t"), "party_id", "score"
    )


def test_replace_does_not_shuffle_unchanged_bucketed_rows(spark, warehouse):
    warehouse.publish("t", make_scores(spark, 3_000, 0), buckets=4)
    with written_plans() as plans:
        warehouse.replace(
            "t",
            make_scores(spark, 2_000, 1).select("party_id"),
            make_scores(spark, 1_500, 1),
        )
    plan_above_scan, scan, _ = plans[0].partition("FileScan")
    assert scan and "Exchange" not in plan_above_scan
    expected = {str(n): int(n < 1_500) for n in range(3_000) if not 1_500 <= n < 2_000}
    assert read_stored_scores(warehouse) == expected

    warehouse.replace(
        "t", make_scores(spark, 1, 2).select("party_id"), make_scores(spark, 1, 2)
    )
    assert read_stored_scores(warehouse) == expected | {"0": 2}


def test_first_page_update_batch_writes_enriched_calls_once(spark, warehouse, book_of):
    call = {
        "interaction_id": "I",
        "party_id": "A",
        "channel": "PHONE",
        "transcript_text": "Hello",
    }
    reply = {"interaction_id": "I", "raw_response": '{"churn_signal": true}'}
    batch = table(spark, "interactions", call), table(spark, "model_replies", reply)
    with mock.patch.object(arrivals, "publish_pages") as mock_publish:
        arrivals.ingest_page_updates(*batch, book_of(), warehouse, "first")
    published_book, _ = mock_publish.call_args.args
    assert collect_by_key(
        published_book.enriched_calls, "interaction_id", "ai_churn_signal"
    ) == {"I": True}
    assert warehouse.version(layout.ENRICHED_CALLS) == 1


def test_unbucketed_table_is_bucketed_only_when_update_benefits(spark, warehouse):
    warehouse.publish("t", make_scores(spark, 3_000, 0))
    with written_plans() as plans:
        warehouse.replace(
            "t",
            make_scores(spark, 2_000, 1).select("party_id"),
            make_scores(spark, 1_500, 1),
        )
    assert "Exchange hashpartitioning" not in plans[0] and "Sort" not in plans[0]
    expected = {str(n): int(n < 1_500) for n in range(3_000) if not 1_500 <= n < 2_000}
    assert read_stored_scores(warehouse) == expected
    removed_df, added_df = warehouse.rewritten_since("t", 1, "party_id string")
    assert (removed_df.count(), added_df.count(), warehouse.snapshot_version("t")) == (
        3_000,
        2_500,
        1,
    )

    warehouse.replace(
        "t", make_scores(spark, 1, 2).select("party_id"), make_scores(spark, 1, 2)
    )
    assert read_stored_scores(warehouse) == expected | {"0": 2}
    assert all("party_id_bucket_of_" in part for part in warehouse.parts("t"))


def test_bulk_rescoring_prunes_unused_columns(spark, warehouse, book_of):
    book = book_of(**make_at_risk_couple())
    standing.renew_standing(book, warehouse)
    for unused_table in (layout.ACTIVITY, layout.ENRICHED_CALLS):
        warehouse.publish(unused_table, make_scores(spark, 1, 0))
    party_keys = KeySet(
        spark.range(2_000).selectExpr("IF(id = 0, 'A', string(id)) AS party_id")
    )
    accounts_df = standing.load_party_book(party_keys, book, warehouse).accounts
    (scan,) = [
        line for line in get_final_plan(accounts_df).splitlines() if "FileScan" in line
    ]
    assert "accounts#" in scan and "customers#" not in scan
    assert collect_dicts(accounts_df) == collect_dicts(
        book.accounts.filter("party_id = 'A'")
    )
