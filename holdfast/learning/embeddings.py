"""Impute missing call embeddings from the call text.

The model is a ridge regression from summary and transcript terms to the normalized stored
embedding. No terms are dropped: the most frequent get dedicated weights, and the rest share weights
through feature hashing (Weinberger et al., 2009). Each task accumulates the normal equations for
its partition, so fitting takes a single pass over the calls and solves a fixed-size linear system.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from holdfast.functions.clock import timestamp_within_days
from holdfast.functions.expressions import first_matching_label
from holdfast.functions.text import words
from holdfast.functions.vectors import DIMENSIONS
from holdfast.learning.transcripts import HOLDOUT_DAYS
from holdfast.operators.enrichment import transcribed_calls

# Maps a batch of summaries and transcripts to one embedding per call, in input order.
Embedder = Callable[[list[str | None], list[str]], Sequence[Sequence[float]]]

CALL = ["interaction_id", "party_id"]
CALL_EMBEDDING_SCHEMA = "interaction_id string, party_id string, embedding array<float>"
MODEL_SCHEMA = "term string, weights array<double>"

OWN_WEIGHTS = 768
NUM_HASH_BUCKETS = 256
RIDGE_PENALTY = 2.0

# Each term's hash bucket, used as a fallback when the term is out of vocabulary.
_HASHED_TERMS_EXPR = (
    f"transform(terms, term -> '~' || pmod(hash(term), {NUM_HASH_BUCKETS})) AS shared"
)


def build_embedding_examples(
    interactions: DataFrame, vectors: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each transcribed call with its ``terms`` and its ``unit`` vector from ``vectors``.

    ``data_split`` is ``NEW`` for calls with no vector, ``TEST`` for calls in the holdout window and
    ``TRAIN`` otherwise.
    """
    is_holdout = timestamp_within_days("interaction_date", HOLDOUT_DAYS, as_of)
    split = first_matching_label(
        {"NEW": "unit IS NULL", "TEST": is_holdout, "TRAIN": "TRUE"}
    )
    calls = extract_call_terms(interactions, "interaction_date").join(
        vectors, CALL, "left"
    )
    return calls.selectExpr(*CALL, f"{split} AS data_split", "terms", "unit")


def extract_call_terms(interactions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate transcribed calls and extract distinct terms from the full summary and transcript.

    Summary terms are prefixed with ``#``. Every call also gets an empty-string term, which acts as
    the model's intercept.
    """
    summary_terms = (
        f"transform({words('coalesce(summary, space(1))')}, word -> '#' || word)"
    )
    terms = f"array_distinct(concat(array(''), {summary_terms}, {words('transcript_text')})) AS terms"
    # Tokenize after the shuffle because raw text is smaller than its token arrays.
    unique_calls = transcribed_calls(interactions).dropDuplicates(CALL)
    return unique_calls.selectExpr(*CALL, *columns, terms)


def fit_embedder(examples: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Fit per-term ``weights`` on all ``TRAIN`` examples.

    If the training set is empty, the model predicts the same vector for every call.
    """
    train_df = examples.filter("data_split = 'TRAIN'").selectExpr(
        "terms", _HASHED_TERMS_EXPR, "unit"
    )
    term_counts = train_df.selectExpr("explode(terms) AS term").groupBy("term").count()
    top_terms = term_counts.orderBy(desc("count"), "term").limit(OWN_WEIGHTS)
    vocabulary = [row.term for row in top_terms.collect()]
    if vocabulary:
        vocabulary += [f"~{bucket}" for bucket in range(NUM_HASH_BUCKETS)]
        equations = _compute_normal_equations(train_df, vocabulary, dimensions)
        gram, moments = np.hsplit(equations, [len(vocabulary)])
        weights = np.linalg.solve(gram + RIDGE_PENALTY * np.eye(len(gram)), moments)
    else:
        vocabulary = [""]
        weights = np.ones((1, dimensions))
    model = pa.table({"term": vocabulary, "weights": weights.tolist()})
    return examples.sparkSession.createDataFrame(model).coalesce(1)


def embed_terms(calls: DataFrame, model: DataFrame) -> DataFrame:
    """Replace the ``terms`` column with the unit-length ``embedding`` predicted by the model."""
    model_table = model.toArrow()
    featurize = _make_featurizer(model_table["term"].to_pylist())
    weights = np.array(model_table["weights"].to_pylist())

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, term_indices = featurize(batch)
            sums = np.column_stack(
                [
                    np.bincount(row_indices, w[term_indices], len(batch))
                    for w in weights.T
                ]
            )
            sums[~sums.any(axis=1), 0] = 1
            unit_vectors = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
                np.float32
            )
            vectors = pa.array(list(unit_vectors), pa.list_(pa.float32()))
            yield batch.drop_columns(["terms", "shared"]).append_column(
                "embedding", vectors
            )

    schema = f"{calls.drop('terms').schema.toDDL()}, embedding array<float>"
    return calls.selectExpr("*", _HASHED_TERMS_EXPR).mapInArrow(embed_batches, schema)


def apply_embedder(
    calls: DataFrame, embedder: Embedder, batch_size: int = 64
) -> DataFrame:
    """Compute each call's ``embedding`` by running a user-supplied model on the executors."""

    def embed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                rows = batch.slice(start, batch_size)
                embeddings = embedder(
                    rows["summary"].to_pylist(), rows["transcript_text"].to_pylist()
                )
                vectors = pa.array(list(embeddings), pa.list_(pa.float32()))
                if len(vectors) != len(rows):
                    raise ValueError(
                        f"{len(vectors)} vectors came back for {len(rows)} calls"
                    )
                yield rows.select(CALL).append_column("embedding", vectors)

    unique_calls = calls.select(*CALL, "summary", "transcript_text").dropDuplicates(
        CALL
    )
    return unique_calls.mapInArrow(embed_batches, CALL_EMBEDDING_SCHEMA)


def _make_featurizer(
    vocabulary: list[str],
) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
    """Build an executor-side function that maps a batch's terms to row and vocabulary indices."""

    def featurize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        term_arrays = (batch[column].flatten() for column in ("terms", "shared"))
        term_indices = pc.coalesce(
            *(pc.index_in(terms, pa.array(vocabulary)) for terms in term_arrays)
        )
        row_indices = pc.list_parent_indices(batch["terms"]).filter(
            term_indices.is_valid()
        )
        return row_indices.to_numpy(), term_indices.drop_null().to_numpy()

    return featurize


def _compute_normal_equations(
    train_df: DataFrame, vocabulary: list[str], dimensions: int
) -> np.ndarray:
    """Return ``[X'X | X'Y]``, where X is the document-term matrix and Y holds the target vectors."""
    vocab_size = len(vocabulary)
    featurize = _make_featurizer(vocabulary)

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((vocab_size, vocab_size + dimensions))
        for batch in batches:
            term_matrix = np.zeros((len(batch), vocab_size), np.float32)
            np.add.at(term_matrix, featurize(batch), np.float32(1))
            sums[:, :vocab_size] += term_matrix.T @ term_matrix
            targets = batch["unit"].flatten().to_numpy().reshape(-1, dimensions)
            sums[:, vocab_size:] += term_matrix.T @ targets
        yield pa.record_batch({"row": np.arange(vocab_size), "sums": list(sums)})

    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    rows = (
        train_df.mapInArrow(accumulate_partition, "row bigint, sums array<double>")
        .groupBy("row")
        .agg(vector_sum)
    )
    sorted_rows = rows.toArrow().sort_by("row")["sums"].combine_chunks()
    return sorted_rows.flatten().to_numpy().reshape(vocab_size, -1)
