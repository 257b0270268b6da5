"""Queries that retrieve interactions relevant to agent questions and answer those questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import named
from holdfast.learning.embeddings import CALL
from holdfast.plans.book import Book
from holdfast.plans.embed import (
    backfill_vectors,
    learn_embedder,
    read_embeddings,
    diff_embeddings,
    read_vector_store,
)
from holdfast.plans.follow import RAW_INTERACTIONS
from holdfast.plans.index import (
    build_vector_index,
    refresh_term_index,
    reindex_parties,
    search_both,
    search_keywords,
    search_meaning_approximately,
)
from holdfast.plans.merge import refresh_search, parse_staged_extract
from holdfast.plans.parallel import run_concurrently
from holdfast.plans.search_sync import sync_indexes
from holdfast.queries.inputs import (
    create_warehouse,
    load_book,
    since_last_week,
    until_last_week,
)
from holdfast.search import answers
from holdfast.search.keyword import (
    documents,
    build_postings,
    keyword_hits,
    compute_term_changes,
    compute_term_statistics,
)
from holdfast.search.ranking import ANSWER_TOP_K, FUSION_TOP_K, TopK, fuse_rankings
from holdfast.search.semantic import build_call_vectors, search_exact
from holdfast.sources.scratch import materialize

_HIT_COLUMNS = ("question_id", "hit_rank", "interaction_id")
_HIT_DETAIL_COLUMNS = (
    *_HIT_COLUMNS,
    *("score", "party_id", "topic", "summary"),
    *("ai_sentiment_label", "ai_key_quote", "ai_competitor_mentioned"),
)


def search_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the summaries as of last week, add newer ones incrementally, and return term counts."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    refresh_term_index(until_last_week(book), warehouse)
    return compute_term_statistics(refresh_term_index(book.interactions, warehouse))


def search_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the summaries, reindex the parties in the staged extract, and count term changes."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    old_index = refresh_term_index(book.interactions, warehouse)
    extract = parse_staged_extract(book.tables["staged_lines"])
    parties = extract.parties
    new_index = reindex_parties(parties, extract.new_rows("interactions"), warehouse)
    return compute_term_changes(
        new_index, removed=parties.pick(old_index), added=parties.pick(new_index)
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactions whose summaries best match each question's keywords."""
    return _get_hits_with_details(load_book(spark, data_dir)).select(
        *_HIT_DETAIL_COLUMNS
    )


def indexed_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run keyword search on a stored index built in two batches, scoring only top-k candidates."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    for interactions in (until_last_week(book), book.interactions):
        refresh_term_index(interactions, warehouse)
    hits = search_keywords(book.tables["agent_questions"], warehouse)
    hits = answers.add_hit_details(
        hits, book.interactions, book.tables["model_replies"]
    )
    return hits.select(*_HIT_DETAIL_COLUMNS)


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top calls for each question by embedding similarity."""
    hits = _run_semantic_search(load_book(spark, data_dir), ANSWER_TOP_K)
    return hits.select(*_HIT_COLUMNS, "party_id", "similarity")


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse the keyword and semantic hits into a single ranking per question."""
    book = load_book(spark, data_dir)
    search_jobs = {
        "keyword_hits": lambda: _run_keyword_search(book, FUSION_TOP_K),
        "semantic_hits": lambda: _run_semantic_search(book, FUSION_TOP_K),
    }
    return fuse_rankings(**run_concurrently(spark, search_jobs))


def synced_hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hybrid search on stored indexes incrementally synced with the last week's interactions."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    for interactions in (until_last_week(book), since_last_week(book)):
        warehouse.append(RAW_INTERACTIONS, interactions)
        sync_indexes(book, warehouse)
    return search_both(book.tables["agent_questions"], warehouse)


def approx_semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vector index and run approximate nearest neighbour search for book-wide questions."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    build_vector_index(
        build_call_vectors(book.interactions, book.tables["model_replies"]), warehouse
    )
    hits = search_meaning_approximately(book.tables["agent_questions"], warehouse)
    return hits.select(*_HIT_COLUMNS, "similarity")


def call_embedding_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedder, backfill missing call vectors, and list the questions that retrieve each."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    estimates = learn_embedder(book, warehouse)
    return _add_matching_questions(estimates, backfill_vectors(book, warehouse), book)


def vector_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the vector store and its index with the staged extract and return the changes."""
    book = load_book(spark, data_dir)
    warehouse = create_warehouse(spark)
    learn_embedder(book, warehouse)
    build_vector_index(backfill_vectors(book, warehouse), warehouse)
    old_embeddings = read_embeddings(warehouse)
    refresh_search(book, parse_staged_extract(book.tables["staged_lines"]), warehouse)
    changes = diff_embeddings(old_embeddings, read_embeddings(warehouse))
    return _add_matching_questions(changes, read_vector_store(warehouse), book)


def answer_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one grounded prompt per question."""
    context = _build_answer_context(spark, load_book(spark, data_dir))
    return context.drop("question", "source_evidence", "figure_evidence")


def question_answering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an answer with citations for each question.

    Answers are extractive. To use a language model instead, pass one to ``answer_questions``.
    """
    return answers.answer_questions(
        _build_answer_context(spark, load_book(spark, data_dir))
    )


def _add_matching_questions(
    calls: DataFrame, store: DataFrame, book: Book
) -> DataFrame:
    questions_by_call = (
        search_exact(store.drop("model"), book.tables["agent_questions"])
        .groupBy(*CALL)
        .agg(*named({"finders": "sort_array(collect_list(question_id))"}))
    )
    joined = calls.join(questions_by_call, CALL, "left")
    return joined.selectExpr(*calls.columns, "coalesce(finders, array()) AS found_by")


def _run_keyword_search(book: Book, top_k: TopK) -> DataFrame:
    index = build_postings(documents(book.interactions))
    return keyword_hits(index, book.tables["agent_questions"], top_k)


def _run_semantic_search(book: Book, top_k: TopK) -> DataFrame:
    call_vectors = materialize(
        build_call_vectors(book.interactions, book.tables["model_replies"])
    )
    return search_exact(call_vectors, book.tables["agent_questions"], top_k)


def _get_hits_with_details(book: Book) -> DataFrame:
    hits = _run_keyword_search(book, ANSWER_TOP_K)
    return answers.add_hit_details(
        hits, book.interactions, book.tables["model_replies"]
    )


def _build_answer_context(spark: SparkSession, book: Book) -> DataFrame:
    results = run_concurrently(
        spark,
        {
            "hits": lambda: _get_hits_with_details(book),
            "book": lambda: book.with_customers_stored(*answers.CUSTOMER_COLUMNS),
        },
    )
    scored_book = results["book"]
    return answers.answer_context(
        book.tables["agent_questions"],
        results["hits"],
        scored_book.customer_360,
        scored_book.counted_actions,
    )
