"""Tests for the search indexes and grounded prompts. Summaries and questions are synthetic."""

import numpy as np
import pytest

from holdfast.plans import index, layout
from holdfast.queries import search
from holdfast.queries.inputs import load_book
from holdfast.queries.statements import statement
from holdfast.search.answers import answer_questions
from holdfast.search.extractive import NO_ANSWER_MESSAGE
from holdfast.search.keyword import compute_term_statistics
from holdfast.search.ranking import fuse_rankings
from holdfast.search.semantic import build_call_vectors, search_exact
from holdfast.search.vector_index import PROBE_RADIUS, search_approximate
from holdfast.sources.scratch import materialize
from tests.books import make_at_risk_couple, make_calls_with_vectors
from tests.support import (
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

HIT_COLUMNS = ("question_id", "hit_rank", "interaction_id", "party_id", "similarity")


def check_hits_and_get_recall(hits, data_dir):
    """Verify the hits' cosine similarities and ranks, and return recall@8, allowing for ties."""
    ranking = [
        row
        for row in run_sql(data_dir, statement("semantic_ranking"))
        if row["depth"] == 8
    ]
    similarities = {
        (row["question_id"], row["interaction_id"]): row["similarity"]
        for row in ranking
    }
    thresholds = {
        row["question_id"]: row["similarity"] for row in ranking if row["hit_rank"] == 8
    }
    assert len(hits) == 8 * len(thresholds)
    for question_id in thresholds:
        question_hits = [hit for hit in hits if hit["question_id"] == question_id]
        question_hits.sort(
            key=lambda hit: (-round(hit["similarity"], 6), hit["interaction_id"])
        )
        assert [hit["hit_rank"] for hit in question_hits] == list(range(1, 9))
        for hit in question_hits:
            expected_similarity = similarities.pop((question_id, hit["interaction_id"]))
            assert hit["similarity"] == pytest.approx(expected_similarity)
    return np.mean(
        [hit["similarity"] >= thresholds[hit["question_id"]] - 1e-6 for hit in hits]
    )


def test_interrupted_refresh_does_not_duplicate_documents(spark, warehouse):
    rows = [
        {"interaction_id": "1", "party_id": "P", "summary": "Roof, roof; ROOF café"},
        {"interaction_id": "2", "party_id": "P", "summary": "?!"},
        {"interaction_id": "3", "party_id": "Q", "summary": "roof_2"},
        {"interaction_id": "4", "party_id": "Q"},
    ]
    interactions_df = table(spark, "interactions", *rows, *rows)
    index.refresh_term_index(table(spark, "interactions", *rows[:2]), warehouse)
    with stop_before_commit(layout.TERM_INDEX), pytest.raises(Stopped):
        index.refresh_term_index(interactions_df, warehouse)
    for _ in range(2):
        refreshed_df = index.refresh_term_index(interactions_df, warehouse)

    counts = collect_by_key(
        compute_term_statistics(refreshed_df), "term", "doc_count", "occurrences"
    )
    assert counts == {"roof": (2, 4), "café": (1, 1), "2": (1, 1)}
    assert collect_by_key(
        refreshed_df.filter("term = ''"), "interaction_id", "length"
    ) == dict(zip("123", (4, 0, 2)))


def test_bm25_scores_match_hand_computed_values_after_party_reindex(spark, warehouse):
    def make_interactions(*rows):
        columns = ("interaction_id", "party_id", "summary")
        return table(spark, "interactions", *(dict(zip(columns, row)) for row in rows))

    initial_df = make_interactions(
        ("1", "P", "Roof roof leak"), ("2", "Q", "roof"), ("3", "Q", "gone for good")
    )
    index.refresh_term_index(initial_df, warehouse)
    updated_df = make_interactions(
        ("2", "Q", "leak"), ("4", "Q", "roof tile"), ("5", "Q", "other words")
    )
    for _ in range(2):
        index.reindex_parties(
            spark.sql("SELECT 'Q' AS party_id"), updated_df, warehouse
        )
    questions_df = table(spark, "agent_questions", {"question": "ROOF leak, roof?"})
    hits = collect_by_key(
        index.search_keywords(questions_df, warehouse),
        "interaction_id",
        "hit_rank",
        "score",
    )
    # Four documents of mean length 2. Each query term appears in two of them, so its IDF is ln 2.
    assert hits == {
        "1": (1, pytest.approx(np.log(2) * (4.4 / 3.65 + 2.2 / 2.65))),
        "2": (2, pytest.approx(np.log(2) * 2.2 / 1.75)),
        "4": (3, pytest.approx(np.log(2))),
    }


def test_reciprocal_rank_fusion_matches_hand_computed_scores(spark):
    def make_ranking(ids):
        rows = [
            (1, True, interaction_id, rank)
            for rank, interaction_id in enumerate(ids, start=1)
        ]
        columns = ["question_id", "book_wide", "interaction_id", "hit_rank"]
        return spark.createDataFrame(rows, columns)

    result_columns = (
        "hit_rank",
        "interaction_id",
        "keyword_rank",
        "semantic_rank",
        "fused_score",
    )
    assert collect_by_key(
        fuse_rankings(make_ranking("zb"), make_ranking("acb")), *result_columns
    ) == {
        1: ("b", 2, 3, pytest.approx(1 / 62 + 1 / 63)),
        2: ("a", None, 1, 1 / 61),
        3: ("z", 1, None, 1 / 61),
        4: ("c", None, 2, 1 / 62),
    }


def test_hybrid_search_on_stored_indexes_matches_reference_sql(
    spark, tiny_data, warehouse
):
    book = load_book(spark, tiny_data)
    index.refresh_term_index(book.interactions, warehouse)
    vectors_df = build_call_vectors(book.interactions, book.tables["model_replies"])
    index.build_vector_index(vectors_df, warehouse)
    hits_df = index.search_both(book.tables["agent_questions"], warehouse)
    assert_same_rows(
        collect_dicts(hits_df), run_sql(tiny_data, statement("hybrid_search"))
    )


def test_blockwise_search_handles_too_many_questions_to_broadcast(spark, hostile_data):
    book = load_book(spark, hostile_data)
    vectors_df = materialize(
        build_call_vectors(book.interactions, book.tables["model_replies"])
    )
    questions_df = book.tables["agent_questions"]
    hits_df = search_exact(
        vectors_df, questions_df, questions_per_block=1, calls_per_block=20
    )
    expected = run_sql(hostile_data, statement("semantic_search"))
    assert_same_rows(collect_dicts(hits_df.select(*HIT_COLUMNS)), expected)


@pytest.mark.parametrize("book", ["data", "hostile_data"])
def test_approximate_search_recall_is_at_least_90_percent(spark, request, book):
    data_dir = request.getfixturevalue(book)
    hits = collect_dicts(search.approx_semantic_search(spark, data_dir))
    assert check_hits_and_get_recall(hits, data_dir) >= 0.9


def test_approximate_search_handles_unclustered_vectors(spark, tmp_path, warehouse):
    rng = np.random.default_rng(3)
    questions = [{"question_vector": v} for v in rng.normal(size=(20, 16)).tolist()]
    calls = make_calls_with_vectors(rng.normal(size=(12_000, 16)).tolist())
    data_dir = write_tables(tmp_path / "tables", **calls, agent_questions=questions)
    book = load_book(spark, data_dir)
    vectors_df = build_call_vectors(book.interactions, book.tables["model_replies"])
    index.build_vector_index(vectors_df, warehouse)

    def measure_recall(probe_radius):
        stored_index = index.read_vector_index(warehouse)
        questions_df = book.tables["agent_questions"]
        hits_df = search_approximate(*stored_index, questions_df, reach=probe_radius)
        return check_hits_and_get_recall(collect_dicts(hits_df), data_dir)

    assert measure_recall(0.0) < 0.9 <= measure_recall(PROBE_RADIUS)
    assert measure_recall(1.0) == 1
    cells = collect_dicts(index.read_vector_index(warehouse)[1].filter("parent > 0"))
    assert len(cells) == 23 * 23 and sum(cell["calls"] for cell in cells) == 12_000


def test_extractive_answer_cites_only_relevant_sources(spark, tmp_path):
    summaries = {
        "roof": "Roof claim is stuck.",
        "hail": "Hail claim paid.",
        "app": "What is the app?",
    }
    questions = [
        ("What is the roof claim?", "A"),
        ("Will they leave?", None),
        ("What is it?", "A"),
    ]
    tables = make_at_risk_couple() | {
        "interactions": [
            {"interaction_id": key, "party_id": "A", "summary": summaries[key]}
            for key in summaries
        ],
        "agent_questions": [
            {"question": text, "party_id": party} for text, party in questions
        ],
    }
    answers_df = search.question_answering(spark, write_tables(tmp_path, **tables))
    claim_row, churn_row, vague_row = sorted(
        collect_dicts(answers_df), key=lambda row: row["question_id"]
    )
    assert (sorted(claim_row["source_ids"]), claim_row["cited_ids"]) == (
        sorted(summaries),
        ["roof"],
    )
    assert claim_row["answer"].splitlines() == [
        "Roof claim is stuck. [roof]",
        "Open claims: 1. [PROFILE]",
        "Days of the oldest open claim: 73. [PROFILE]",
    ]
    assert (
        churn_row["answer"]
        == "High risk: 0. [PORTFOLIO]\nUsed churn language: 0. [PORTFOLIO]"
    )
    assert vague_row["source_ids"] and (
        vague_row["answer"],
        vague_row["cited_ids"],
    ) == (NO_ANSWER_MESSAGE, [])


def test_every_sample_question_gets_an_answer(spark, tiny_data):
    answers = collect_dicts(search.question_answering(spark, tiny_data))
    assert len(answers) == len(read_rows(tiny_data, "agent_questions"))
    assert all(
        row["answer"] and set(row["cited_ids"]) <= set(row["source_ids"])
        for row in answers
    )
    assert any(0 < len(row["cited_ids"]) < len(row["source_ids"]) for row in answers)


def test_model_citations_are_limited_to_retrieved_sources(spark):
    context_df = spark.sql(
        "SELECT 1L AS question_id, 'P' AS party_id, 'Why?' AS question, 'Say why.' AS prompt,"
        " array('i-1', 'i-2') AS source_ids"
    )
    answers_df = answer_questions(
        context_df, lambda prompts: [f"{p} [i-2] [i-9]" for p in prompts]
    )
    assert collect_by_key(answers_df, "answer", "cited_ids") == {
        "Say why. [i-2] [i-9]": ["i-2"]
    }
