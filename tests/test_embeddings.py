"""Tests for backfilling missing embeddings to make calls searchable. All calls are synthetic."""

import numpy as np
import pytest

from holdfast.plans import embed, layout
from holdfast.queries import search
from holdfast.queries.statements import statement
from holdfast.search.semantic import search_exact
from tests.support import (
    NOW,
    Stopped,
    collect_by_key,
    read_rows,
    collect_dicts,
    run_sql,
    stop_before_commit,
    table,
)


def basis_vector(index):
    return np.eye(16)[index].tolist()


def normalize(vectors):
    vectors = np.array(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.fixture
def book(book_of):
    def make_call(call_id, text, timestamp=None):
        call_fields = {
            "channel": "PHONE",
            "transcript_text": text,
            "interaction_date": timestamp,
        }
        return {"interaction_id": call_id, "party_id": "P", **call_fields}

    vectors = {
        f"{word} {n}": basis_vector(k)
        for k, word in enumerate(["roof", "bill"])
        for n in range(20)
    }
    calls = [make_call(call_id, call_id.split()[0]) for call_id in vectors] + [
        make_call("held out", "roof", NOW)
    ]
    vectors |= {"held out": basis_vector(5), "zero": [0.0] * 16}
    calls += [
        make_call("zero", "my bill"),
        make_call("silent", ""),
        *[make_call("new", "Roof!")] * 2,
    ]
    replies = [
        {"interaction_id": call_id, "summary_vector": v}
        for call_id, v in vectors.items()
    ]
    return book_of(interactions=calls, model_replies=replies)


def test_held_out_embeddings_are_accurate_and_all_calls_are_searchable(spark, data):
    rows = collect_dicts(search.call_embedding_backfill(spark, data))
    calls = run_sql(data, statement("transcribed_calls"))
    assert sorted(r["interaction_id"] for r in rows) == sorted(
        c["interaction_id"] for c in calls
    )
    replies = sorted(
        read_rows(data, "model_replies"), key=lambda reply: -reply["reply_id"]
    )
    vectors_by_id = {
        reply["interaction_id"]: reply["summary_vector"] for reply in replies
    }
    train, test = (
        [row for row in rows if row["data_split"] == s] for s in ("TRAIN", "TEST")
    )
    targets = normalize([vectors_by_id[row["interaction_id"]] for row in test])
    train_centroid = normalize(
        normalize([vectors_by_id[row["interaction_id"]] for row in train]).mean(axis=0)
    )
    error = (
        1 - (targets * normalize([row["embedding"] for row in test])).sum(axis=1).mean()
    )
    assert len(train) >= 1000 and error <= 0.3 * (1 - (targets @ train_centroid).mean())

    new_mask = [row["data_split"] == "NEW" for row in rows]
    vectors_by_id |= {
        row["interaction_id"]: row["embedding"]
        for row, is_new in zip(rows, new_mask)
        if is_new
    }
    vectors = normalize([vectors_by_id[row["interaction_id"]] for row in rows])
    for question in read_rows(data, "agent_questions"):
        if question["party_id"] is None and any(question["question_vector"]):
            similarities = vectors @ normalize(question["question_vector"])
            hit_mask = [question["question_id"] in row["found_by"] for row in rows]
            assert sorted(similarities[hit_mask]) == pytest.approx(
                sorted(similarities)[-8:], abs=2e-6
            )
    assert any(row["found_by"] for row, is_new in zip(rows, new_mask) if is_new)


def test_saved_model_backfills_only_missing_vectors_exactly_once(book, warehouse):
    predictions = collect_by_key(
        embed.learn_embedder(book, warehouse), "interaction_id"
    )
    assert [predictions[call_id]["data_split"] for call_id in ("held out", "zero")] == [
        "TEST",
        "NEW",
    ]
    assert predictions["held out"]["embedding"] == predictions["new"]["embedding"]
    with stop_before_commit(layout.CALL_VECTORS, after=1), pytest.raises(Stopped):
        embed.backfill_vectors(book, warehouse)
    embed.backfill_vectors(book, warehouse)
    store = collect_by_key(embed.backfill_vectors(book, warehouse), "interaction_id")
    assert store.keys() == predictions.keys() and store["held out"][
        "unit"
    ] == basis_vector(5)
    backfilled = {
        call_id: row["unit"]
        for call_id, row in store.items()
        if row["model"] == embed.LEARNED_MODEL_NAME
    }
    assert backfilled.keys() == {"new", "zero", "silent"}
    assert (
        backfilled["new"][0] > 0.99
        and backfilled["zero"][1] > 0.99
        and backfilled["new"][5] == 0
    )


def test_custom_model_makes_new_calls_searchable(spark, book, warehouse):
    def own_model(summaries, transcripts):
        return [[0.0] * 15 + [float(len(text))] for text in transcripts]

    backfilled_df = embed.backfill_vectors(book, warehouse, own_model).filter(
        "model = 'own_model'"
    )
    assert collect_by_key(backfilled_df, "interaction_id", "unit") == {
        "new": basis_vector(15),
        "zero": basis_vector(15),
    }
    question_df = table(spark, "agent_questions", {"question_vector": basis_vector(15)})
    hits_df = search_exact(
        embed.get_searchable_calls(book, warehouse), question_df
    ).filter("similarity = 1")
    assert collect_by_key(hits_df, "hit_rank", "interaction_id") == {
        1: "new",
        2: "zero",
    }


def test_embedder_learns_less_frequent_words(book, warehouse, monkeypatch):
    monkeypatch.setattr("holdfast.learning.embeddings.OWN_WEIGHTS", 1)
    predictions = collect_by_key(
        embed.learn_embedder(book, warehouse), "interaction_id", "embedding"
    )
    assert predictions["new"][0] > 0.99 and predictions["zero"][1] > 0.99


def test_calls_get_default_embedding_without_training_data(book_of, warehouse):
    book = book_of(
        interactions=[{"party_id": "P", "channel": "PHONE", "transcript_text": ""}]
    )
    (call,) = embed.learn_embedder(book, warehouse).collect()
    assert call.embedding == [0.25] * 16
