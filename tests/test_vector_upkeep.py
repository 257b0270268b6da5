"""Tests for vector and keyword index maintenance after a merge. Calls and vectors are synthetic."""

import random
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest

from holdfast.learning.embeddings import CALL
from holdfast.operators.keys import KeySet
from holdfast.operators.merge import Extract
from holdfast.plans import embed, index, layout
from holdfast.plans.embed import get_searchable_calls
from holdfast.plans.merge import refresh_after_merge
from holdfast.queries.search import vector_index_sync
from holdfast.search import keyword
from holdfast.search.vector_index import search_approximate
from holdfast.sources.schemas import RAW_TABLES
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_by_key,
    read_rows,
    collect_dicts,
    stop_before_commit,
    table,
)
from tests.test_jobs import reference_merge

VECTORS = np.random.default_rng(0).normal(size=(120, 16)).tolist()
REPLIES = [
    {"interaction_id": f"call {n}", "summary_vector": v} for n, v in enumerate(VECTORS)
]


def calls(party_id, numbers):
    base_call = {"party_id": party_id, "channel": "PHONE", "transcript_text": "Hello"}
    return [{"interaction_id": f"call {number}", **base_call} for number in numbers]


def merge_calls(book, warehouse, party_ids, interactions, embedder=None):
    rows = {
        "parties": [{"party_id": party_id} for party_id in party_ids],
        "interactions": interactions,
    }
    extract = Extract(
        {t: table(warehouse.spark, t, *rows.get(t, ())) for t in RAW_TABLES}
    )
    merged_tables = {
        name: extract.merged_into(book.tables, name) for name in RAW_TABLES
    }
    refresh_after_merge(
        book.over({**book.tables, **merged_tables}), extract, warehouse, embedder
    )


def test_merge_reindexes_affected_parties_and_search_stays_exact(
    spark, book_of, warehouse
):
    initial_calls = (
        calls("kept", range(60))
        + calls("changed", range(60, 90))
        + calls("gone", [90, 91])
    )
    book = book_of(interactions=initial_calls, model_replies=REPLIES)
    index.build_vector_index(get_searchable_calls(book, warehouse), warehouse)
    before = collect_by_key(
        index.read_vector_index(warehouse)[0], "interaction_id", "cell"
    )
    for _ in range(2):
        merge_calls(
            book,
            warehouse,
            ["changed", "gone"],
            calls("changed", [60, *range(100, 120)]),
        )

    indexed_df, cells_df = index.read_vector_index(warehouse)
    after = collect_by_key(indexed_df, "interaction_id", "cell")
    assert after.keys() == {
        f"call {number}" for number in (*range(61), *range(100, 120))
    }
    assert all(
        after[call_id] == before[call_id] for call_id in after.keys() & before.keys()
    )
    parent_by_cell = collect_by_key(cells_df, "cell", "parent")
    expected_counts = Counter(
        node for cell in after.values() for node in (cell, parent_by_cell[cell])
    )
    assert Counter(collect_by_key(cells_df, "cell", "calls")) == expected_counts

    questions_df = table(
        spark, "agent_questions", *({"question_vector": VECTORS[n]} for n in (90, 110))
    )
    hit_columns = ("question_id", "hit_rank", "interaction_id")
    hits = sorted(
        search_approximate(indexed_df, cells_df, questions_df, reach=1)
        .select(*hit_columns)
        .collect()
    )
    assert hits == sorted(
        index.search_meaning(questions_df, warehouse).select(*hit_columns).collect()
    )
    assert (2, 1, "call 110") in hits


def test_merge_populates_empty_index(book_of, warehouse):
    book = book_of(model_replies=REPLIES)
    index.build_vector_index(get_searchable_calls(book, warehouse), warehouse)
    merge_calls(book, warehouse, ["new"], calls("new", range(3)))
    assert len(collect_dicts(index.read_vector_index(warehouse)[0])) == 3


def test_cells_stay_small_and_recall_high_when_skewed_merge_doubles_index(
    spark, book_of, warehouse
):
    rng = np.random.default_rng(1)
    vectors = np.vstack(
        [rng.normal(size=(1000, 16)), rng.normal(1, 0.3, size=(1000, 16))]
    )
    replies = [
        {"interaction_id": f"call {n}", "summary_vector": v}
        for n, v in enumerate(vectors.tolist())
    ]
    book = book_of(interactions=calls("old", range(1000)), model_replies=replies)
    index.build_vector_index(get_searchable_calls(book, warehouse), warehouse)
    merge_calls(book, warehouse, ["new"], calls("new", range(1000, 2000)))

    indexed_df, cells_df = index.read_vector_index(warehouse)
    cell_sizes = Counter(collect_by_key(indexed_df, "interaction_id", "cell").values())
    assert cell_sizes == Counter(
        collect_by_key(cells_df.filter("parent > 0"), "cell", "calls")
    )
    assert cell_sizes.total() == 2000 and max(cell_sizes.values()) <= 5 * 2000 ** (
        1 / 3
    )

    query_vectors = (vectors[::40] + rng.normal(0, 0.2, size=(50, 16))).tolist()
    questions_df = table(
        spark,
        "agent_questions",
        *({"question_vector": vector} for vector in query_vectors),
    )
    approximate_hits, exact_hits = (
        set(
            search(questions_df, warehouse)
            .select("question_id", "interaction_id")
            .collect()
        )
        for search in (index.search_meaning_approximately, index.search_meaning)
    )
    assert len(approximate_hits & exact_hits) >= 0.9 * len(exact_hits)


def test_embeds_only_new_and_changed_calls_exactly_once(book_of, warehouse):
    def own_model(summaries, transcripts):
        return [[1.0] + [0.0] * 15 for _ in transcripts]

    def unreachable_model(summaries, transcripts):
        raise ConnectionError

    book = book_of(
        interactions=calls("P", range(4)) + calls("Q", [4]), model_replies=REPLIES
    )
    index.build_vector_index(
        embed.backfill_vectors(book, warehouse, own_model), warehouse
    )
    unchanged, text_changed, summary_changed, added = calls("P", [0, 1, 2, 5])
    extract = [
        unchanged,
        text_changed | {"transcript_text": "Hello "},
        summary_changed | {"summary": ""},
        added,
    ]
    with stop_before_commit(layout.VECTOR_INDEX), pytest.raises(Stopped):
        merge_calls(book, warehouse, ["P"], extract, own_model)
    merge_calls(book, warehouse, ["P"], extract, unreachable_model)

    store_df, (indexed_df, _) = embed.read_vector_store(
        warehouse
    ), index.read_vector_index(warehouse)
    models = dict.fromkeys([0, 4], embed.DELIVERED_MODEL_NAME) | dict.fromkeys(
        [1, 2, 5], "own_model"
    )
    assert collect_by_key(store_df, "interaction_id", "model") == {
        f"call {n}": m for n, m in models.items()
    }
    assert collect_by_key(indexed_df, "interaction_id", "unit") == collect_by_key(
        store_df, "interaction_id", "unit"
    )


def test_vector_sync_reports_change_kind_and_matching_questions_per_call(spark, data):
    def get_texts_by_call(rows):
        transcribed_calls = (
            r
            for r in rows
            if r["channel"] == "PHONE" and r["transcript_text"] is not None
        )
        get_key = itemgetter(*CALL)
        get_texts = itemgetter("summary", "transcript_text")
        return {get_key(row): get_texts(row) for row in transcribed_calls}

    before = get_texts_by_call(read_rows(data, "interactions"))
    after = get_texts_by_call(reference_merge(data)["interactions"])
    change_kinds = dict.fromkeys(before, "REMOVED") | dict.fromkeys(after, "ADDED")
    change_kinds |= {
        k: "KEPT" if before[k] == after[k] else "CHANGED" for k in before.keys() & after
    }
    report = collect_dicts(vector_index_sync(spark, data))
    assert len(report) == len(change_kinds) and {"REMOVED", "ADDED", "KEPT"} <= set(
        change_kinds.values()
    )
    for row in report:
        assert row["change_kind"] == (
            change_kind := change_kinds[row["interaction_id"], row["party_id"]]
        )
        assert (row["vector_before"] is None) == (change_kind == "ADDED")
        assert (
            (row["vector_after"] is None)
            == (row["origin"] is None)
            == (change_kind == "REMOVED")
        )
        assert change_kind != "KEPT" or row["vector_after"] == row["vector_before"]
        assert change_kind not in ("ADDED", "CHANGED") or row["origin"] == "MODEL"

    indexed_rows = [row for row in report if row["origin"]]
    vectors = np.array([row["vector_after"] for row in indexed_rows])
    for question in read_rows(data, "agent_questions"):
        if question["party_id"] is None and any(question["question_vector"]):
            query_vector = question["question_vector"] / np.linalg.norm(
                question["question_vector"]
            )
            similarities = vectors @ query_vector / np.linalg.norm(vectors, axis=1)
            hit_mask = [
                question["question_id"] in row["found_by"] for row in indexed_rows
            ]
            assert sorted(similarities[hit_mask]) == pytest.approx(
                sorted(similarities)[-8:], abs=2e-6
            )


def test_pruned_keyword_search_matches_full_scan_and_limits_common_term_candidates(
    spark, warehouse
):
    rng = random.Random(4)
    words = ["the"] * 30 + ["bill"] * 6 + [f"w{number}" for number in range(60)]

    def make_interactions(party_id, numbers):
        texts = {
            f"n{n}": " ".join(rng.choices(words, k=rng.randint(0, 9))) for n in numbers
        }
        return [
            {"interaction_id": n, "party_id": party_id, "summary": t}
            for n, t in texts.items()
        ]

    def assert_profiles_match_index():
        postings_df = index.read_term_index(warehouse)
        expected_profiles = collect_dicts(keyword.term_profiles(postings_df))
        assert_same_rows(
            collect_dicts(index.read_term_profiles(warehouse)), expected_profiles
        )
        return postings_df

    initial_df = table(
        spark,
        "interactions",
        *make_interactions("P", range(900)),
        *make_interactions("Q", range(900, 1000)),
    )
    index.refresh_term_index(initial_df, warehouse)
    updates_df = table(spark, "interactions", *make_interactions("Q", range(950, 1100)))
    with stop_before_commit(layout.TERM_PROFILES), pytest.raises(Stopped):
        index.reindex_parties(
            KeySet(updates_df, "party_id"), updates_df.limit(9), warehouse
        )
    assert_profiles_match_index()
    index.reindex_parties(KeySet(updates_df, "party_id"), updates_df, warehouse)
    postings_df = assert_profiles_match_index()

    questions = [
        {"question": " ".join(rng.choices(words, k=rng.randint(1, 5)))}
        for _ in range(30)
    ]
    questions += [
        {"question": "the w1", "party_id": "Q"},
        {"question": "unheard of"},
        {"question": ""},
    ]
    questions_df = table(spark, "agent_questions", *questions)
    for batch_df in (questions_df, questions_df.filter("question_id % 11 = 1")):
        expected = collect_dicts(keyword.keyword_hits(postings_df, batch_df))
        assert_same_rows(
            collect_dicts(index.search_keywords(batch_df, warehouse)), expected
        )

    common_term_questions_df = table(
        spark, "agent_questions", {"question": "the w7"}, {"question": "the"}
    )
    candidates_df = keyword.find_candidate_documents(
        postings_df, index.read_term_profiles(warehouse), common_term_questions_df
    )
    assert candidates_df.count() < postings_df.filter("term = 'the'").count() / 10
