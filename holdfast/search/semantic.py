"""Exact nearest-neighbour search over call embeddings by cosine similarity.

Customer-scoped questions are joined to that customer's calls only. Book-wide questions must be
compared with every call. Those comparisons run as matrix multiplications on the executors, and
only each block's top-k candidates are emitted as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.expressions import evaluate_once
from holdfast.functions.vectors import DIMENSIONS, divide_by_scalar, dot, norm
from holdfast.operators.enrichment import deduplicate_calls, get_earliest_replies
from holdfast.operators.skew import join_skewed
from holdfast.search.ranking import ANSWER_TOP_K, TopK, select_top_hits

# Limits on the number of questions and calls a task holds in memory at once.
QUESTIONS_PER_BLOCK = 1_024
CALLS_PER_BLOCK = 500_000

_MATCH_SCHEMA = (
    "question_id bigint, interaction_id string, party_id string, similarity double"
)

Block = pa.Table | pa.RecordBatch


def normalize_vectors(
    df: DataFrame, column: str, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Replace a vector column with its L2-normalized form, ``unit``. Drop rows whose vector has
    the wrong length, is all zeros, or contains a null, infinite or NaN element."""
    other_columns = [name for name in df.columns if name != column]
    return (
        df.filter(f"array_size({column}) = {dimensions:d}")
        .selectExpr("*", f"{evaluate_once(norm(column, dimensions))} AS _norm")
        .filter("_norm > 0 AND _norm < double('infinity')")
        .selectExpr(
            *other_columns, f"{divide_by_scalar(column, '_norm', dimensions)} AS unit"
        )
    )


def build_call_vectors(
    interactions: DataFrame, model_replies: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Join each call to the ``unit`` vector of its earliest model reply, dropping calls with none."""
    replies = get_earliest_replies(model_replies, "summary_vector")
    calls_with_replies = deduplicate_calls(interactions).join(replies, "interaction_id")
    return normalize_vectors(calls_with_replies, "summary_vector", dimensions)


def build_question_vectors(
    questions: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return each question's ID, party ID and ``unit`` vector."""
    vectors = questions.select("question_id", "party_id", "question_vector")
    return normalize_vectors(vectors, "question_vector", dimensions)


def search_exact(
    calls: DataFrame,
    questions: DataFrame,
    depth: TopK = ANSWER_TOP_K,
    dimensions: int = DIMENSIONS,
    questions_per_block: int = QUESTIONS_PER_BLOCK,
    calls_per_block: int = CALLS_PER_BLOCK,
) -> DataFrame:
    """Return the calls most similar to each question, restricted to its party if it has one.

    ``calls`` is the output of ``build_call_vectors``. It is scanned twice, so pass a stored table.
    """
    question_vectors = build_question_vectors(questions, dimensions)

    customer_questions = question_vectors.filter(
        "party_id IS NOT NULL"
    ).withColumnRenamed("unit", "wanted")
    customer_matches = join_skewed(
        calls, customer_questions, ["party_id"], "inner"
    ).selectExpr(
        "question_id",
        "interaction_id",
        "party_id",
        f"{dot('wanted', 'unit', dimensions)} AS similarity",
        "FALSE AS book_wide",
    )

    book_questions = question_vectors.filter("party_id IS NULL").drop("party_id")
    top_k_fn = _make_block_top_k_fn(depth.book)
    first_block = book_questions.limit(questions_per_block + 1).toArrow()
    if len(first_block) <= questions_per_block:
        book_matches = _score_by_broadcast(calls, first_block, top_k_fn)
    else:
        book_matches = _score_by_block_pairs(
            calls,
            book_questions,
            top_k_fn,
            call_blocks=max(1, math.ceil(calls.count() / calls_per_block)),
            question_blocks=math.ceil(book_questions.count() / questions_per_block),
        )
    matches = customer_matches.unionByName(
        book_matches.selectExpr("*", "TRUE AS book_wide")
    )
    return select_top_hits(matches, "similarity", depth)


def _score_by_broadcast(
    calls: DataFrame, questions: pa.Table, top_k_fn: Callable
) -> DataFrame:
    """Score one block of questions against every partition of calls, without a shuffle."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from top_k_fn(questions, batch).to_batches()

    return calls.mapInArrow(score_batches, _MATCH_SCHEMA)


def _score_by_block_pairs(
    calls: DataFrame,
    questions: DataFrame,
    top_k_fn: Callable,
    call_blocks: int,
    question_blocks: int,
) -> DataFrame:
    """Score by block matrix multiplication, with one cogroup per (question block, call block)."""
    tile_keys = ("question_block", "call_block")
    question_tiles = questions.selectExpr(
        "*",
        f"pmod(hash(question_id), {question_blocks}) AS question_block",
        f"explode(sequence(0, {call_blocks - 1})) AS call_block",
    )
    call_tiles = calls.selectExpr(
        "*",
        f"explode(sequence(0, {question_blocks - 1})) AS question_block",
        f"pmod(hash(interaction_id), {call_blocks}) AS call_block",
    )
    tiles = question_tiles.groupBy(*tile_keys).cogroup(call_tiles.groupBy(*tile_keys))
    return tiles.applyInArrow(top_k_fn, _MATCH_SCHEMA)


def _make_block_top_k_fn(k: int) -> Callable[[Block, Block], pa.Table]:
    """Build a function that returns each question's top-k candidates from a block of calls.

    Calls within rounding tolerance of the k-th score are also kept; Spark breaks those ties later.
    The function is a closure so that executors do not need this package installed.
    """
    batch_size = 10_000
    tie_tolerance = 2e-6

    def to_matrix(block: Block) -> np.ndarray:
        vectors = pa.chunked_array(block["unit"]).combine_chunks()
        return vectors.flatten().to_numpy().reshape(len(block), -1)

    def select_top_k(questions: Block, calls: Block) -> pa.Table:
        question_indices = [np.empty(0, int)]
        call_indices = [np.empty(0, int)]
        similarities = [np.empty(0)]
        for start in range(0, len(calls) if len(questions) else 0, batch_size):
            cosines = to_matrix(questions) @ to_matrix(calls.slice(start, batch_size)).T
            kth_index = max(cosines.shape[1] - k, 0)
            kth_scores = np.partition(cosines, kth_index, axis=1)[:, [kth_index]]
            rows, columns = np.nonzero(cosines >= kth_scores - tie_tolerance)
            question_indices.append(rows)
            call_indices.append(columns + start)
            similarities.append(cosines[rows, columns])
        return pa.table(
            {
                "question_id": questions["question_id"].take(
                    np.concatenate(question_indices)
                ),
                "interaction_id": calls["interaction_id"].take(
                    np.concatenate(call_indices)
                ),
                "party_id": calls["party_id"].take(np.concatenate(call_indices)),
                "similarity": np.concatenate(similarities),
            }
        )

    return select_top_k
