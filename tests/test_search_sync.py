"""The search indexes stay in sync with source changes. Calls and their vectors are synthetic."""

from datetime import datetime
from unittest import mock

import numpy as np
import pytest

from holdfast.operators.keys import KeySet
from holdfast.plans import embed, index, layout
from holdfast.plans.book import Book
from holdfast.plans.changes import VersionCheckpoint
from holdfast.plans.enrich import refresh_enrichment
from holdfast.plans.follow import RAW_INTERACTIONS
from holdfast.plans.search_sync import sync_indexes
from holdfast.search import keyword
from tests.support import (
    LARGE_DATA_CONF,
    NOW,
    Stopped,
    assert_same_rows,
    collect_by_key,
    read_latest_commit,
    opened_files,
    collect_dicts,
    settings,
    stop_before_commit,
    table,
)

TERMS = layout.TERM_INDEX
STORE = layout.CALL_VECTORS
CELLS = layout.VECTOR_INDEX
VECTORS = np.random.default_rng(0).normal(size=(40, 16)).astype(np.float32).tolist()


def make_call(number, party_id="fleet", summary=None):
    call_fields = {"party_id": party_id, "channel": "PHONE", "transcript_text": "Hello"}
    return {
        "interaction_id": f"call {number}",
        "summary": summary or f"about {number}",
        **call_fields,
    }


class InteractionHarness:
    """Writes interactions to a warehouse and tracks the expected rows in an in-memory list."""

    def __init__(self, warehouse, rows, answered=range(40)):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.rows, self.answered = [], set(answered)
        self.append(*rows)

    def append(self, *rows):
        self.rows += rows
        self.warehouse.append(
            RAW_INTERACTIONS, table(self.spark, "interactions", *rows)
        )

    def replace(self, party_ids, *rows):
        self.rows = [
            row for row in self.rows if row["party_id"] not in party_ids
        ] + list(rows)
        keys = KeySet(
            table(self.spark, "parties", *({"party_id": p} for p in party_ids)),
            "party_id",
        )
        self.warehouse.replace(
            RAW_INTERACTIONS, keys, table(self.spark, "interactions", *rows)
        )

    def book(self):
        reply_fields = {"raw_response": "{}", "replied_at": datetime(2026, 1, 1)}
        replies = (
            {
                "interaction_id": f"call {n}",
                "summary_vector": VECTORS[n],
                **reply_fields,
            }
            for n in sorted(self.answered)
        )
        replies = table(self.spark, "model_replies", *replies)
        return Book(
            {
                "interactions": self.warehouse.read(RAW_INTERACTIONS),
                "model_replies": replies,
            },
            NOW,
        )

    def sync(self, embedder=None):
        return sync_indexes(self.book(), self.warehouse, embedder)

    def assert_current(self):
        expected_postings = {
            (
                term,
                row["interaction_id"],
                row["party_id"],
                len(words),
                max(words.count(term), 1),
            )
            for row in self.rows
            if row["summary"] is not None
            for words in [row["summary"].split()]
            for term in ["", *words]
        }
        postings_df = index.read_term_index(self.warehouse)
        assert sorted(postings_df.collect()) == sorted(expected_postings)
        profiles_df = index.read_term_profiles(self.warehouse)
        assert_same_rows(
            collect_dicts(profiles_df),
            collect_dicts(keyword.term_profiles(postings_df)),
        )

        expected_vectors = {
            f"call {n}": VECTORS[n] / np.linalg.norm(VECTORS[n]) for n in self.answered
        }
        party_by_call = {
            r["interaction_id"]: r["party_id"]
            for r in self.rows
            if r["channel"] == "PHONE"
        }
        indexed = collect_by_key(
            index.read_vector_index(self.warehouse)[0],
            "interaction_id",
            "party_id",
            "unit",
        )
        assert indexed.keys() == party_by_call.keys() & expected_vectors.keys()
        for call_id, (party_id, unit_vector) in indexed.items():
            assert party_id == party_by_call[call_id] and np.allclose(
                unit_vector, expected_vectors[call_id]
            )


def test_new_interactions_are_indexed_without_reading_party_history(warehouse):
    harness = InteractionHarness(warehouse, [make_call(number) for number in range(30)])
    assert harness.sync() == {TERMS: None, CELLS: None}
    history_files = set(warehouse.read(RAW_INTERACTIONS).inputFiles())

    harness.append(
        make_call(30),
        make_call(30),
        make_call(7),
        {**make_call(31), "channel": "WEB", "summary": None},
    )
    book = harness.book()
    with opened_files() as opened:
        assert sync_indexes(book, warehouse) == {TERMS: (3, 1), CELLS: (3, 1)}
    assert not opened & history_files
    assert {row["interaction_id"] for row in read_latest_commit(warehouse, TERMS)} == {
        "call 30"
    }
    harness.assert_current()

    with opened_files() as opened:
        assert sync_indexes(book, warehouse) == {TERMS: (0, 0), CELLS: (0, 0)}
    assert not opened
    warehouse.compact(RAW_INTERACTIONS)
    assert harness.sync() == {TERMS: (0, 0), CELLS: (0, 0)}


@pytest.mark.parametrize("limits", [{}, LARGE_DATA_CONF], ids=["small", "as if large"])
def test_updated_reassigned_and_deleted_interactions_are_synced(
    spark, warehouse, limits
):
    unchanged = [make_call(number) for number in range(10)]
    harness = InteractionHarness(
        warehouse,
        [
            *unchanged,
            make_call(10),
            make_call(11),
            make_call(12),
            make_call(13),
            make_call(14, "gone"),
        ],
    )
    harness.sync()
    updated = [
        make_call(10, summary="hail hail roof"),
        make_call(11, "heir"),
        make_call(12) | {"channel": "CHAT"},
    ]
    harness.replace(
        ["fleet", "heir", "gone"],
        *unchanged,
        *updated,
        make_call(13) | {"summary": None},
    )
    with settings(spark, limits):
        assert harness.sync() == {TERMS: (5, 5), CELLS: (4, 4)}
    harness.assert_current()


def test_late_arriving_reply_makes_call_searchable(warehouse):
    harness = InteractionHarness(
        warehouse, [make_call(number) for number in range(6)], answered=range(5)
    )
    for answered in (range(5), range(6)):
        harness.answered = set(answered)
        book = harness.book()
        refresh_enrichment(
            book.interactions, book.tables["model_replies"], warehouse, NOW
        )
        report = harness.sync()
    assert report == {TERMS: (0, 0), CELLS: (1, 1)}
    harness.assert_current()


def test_change_reverted_after_interrupted_sync_leaves_no_stale_entries(warehouse):
    harness = InteractionHarness(warehouse, [make_call(0), make_call(1, "P")])
    harness.sync()
    harness.replace(["P"], make_call(1, "P", "entered by mistake"))
    with pytest.raises(Stopped), stop_before_commit(layout.TERM_PROFILES):
        harness.sync()
    harness.replace(["P"], make_call(1, "P"))
    assert harness.sync()[TERMS] == (1, 1)
    harness.assert_current()


def test_sync_handles_empty_history_and_rebuilds_on_unreadable_checkpoint(warehouse):
    harness = InteractionHarness(warehouse, [])
    harness.sync()
    harness.append(make_call(0))
    assert harness.sync() == {TERMS: (1, 1), CELLS: (1, 1)}
    harness.replace(["fleet"], make_call(1))
    with mock.patch.object(VersionCheckpoint, "is_readable", return_value=False):
        assert harness.sync() == {TERMS: None, CELLS: None}
    harness.assert_current()


def test_embeds_only_changed_calls_and_new_calls_without_replies(warehouse):
    def first_model(summaries, transcripts):
        return [[1.0] + [0.0] * 15 for _ in transcripts]

    def second_model(summaries, transcripts):
        return [[0.0] * 15 + [1.0] for _ in transcripts]

    harness = InteractionHarness(
        warehouse, [make_call(number) for number in range(4)], answered=[0, 1, 4]
    )
    embed.backfill_vectors(harness.book(), warehouse, first_model)
    assert harness.sync(second_model) == {TERMS: None, STORE: None, CELLS: None}
    harness.replace(
        ["fleet"],
        make_call(0),
        make_call(1, summary="corrected"),
        make_call(2),
        make_call(4),
        make_call(5),
    )
    assert harness.sync(second_model) == {TERMS: (4, 4), STORE: (4, 4), CELLS: (4, 4)}

    assert collect_by_key(
        embed.read_vector_store(warehouse), "interaction_id", "model"
    ) == {
        "call 0": embed.DELIVERED_MODEL_NAME,
        "call 1": "second_model",
        "call 2": "first_model",
        "call 4": embed.DELIVERED_MODEL_NAME,
        "call 5": "second_model",
    }
    indexed_df, _ = index.read_vector_index(warehouse)
    stored_df = embed.read_vector_store(warehouse)
    assert collect_by_key(indexed_df, "interaction_id", "unit") == collect_by_key(
        stored_df, "interaction_id", "unit"
    )
