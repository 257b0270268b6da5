"""Maintain a vector store with one searchable embedding per transcribed call."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import first_matching_label, literal, named
from holdfast.learning import embeddings
from holdfast.learning.embeddings import (
    CALL,
    CALL_EMBEDDING_SCHEMA,
    MODEL_SCHEMA,
    Embedder,
)
from holdfast.operators.enrichment import (
    deduplicate_calls,
    get_earliest_replies,
    transcribed_calls,
)
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import find_missing_rows, union_by_name
from holdfast.plans import layout
from holdfast.plans.book import Book
from holdfast.search.keyword import DOCUMENT_KEY
from holdfast.search.semantic import build_call_vectors, normalize_vectors
from holdfast.sources.scratch import materialize
from holdfast.sources.warehouse import Warehouse

# Values of the ``model`` column for vectors delivered with a reply or predicted by the regression.
DELIVERED_MODEL_NAME = "delivered"
LEARNED_MODEL_NAME = "word regression"

VECTOR_STORE_SCHEMA = (
    f"{CALL_EMBEDDING_SCHEMA}, texts bigint, model string, replaces_reply boolean"
)


def read_embeddings(warehouse: Warehouse, parties: KeySet | None = None) -> DataFrame:
    """Read each stored call's raw ``embedding``, optionally filtered to the given parties.

    ``texts`` is a digest of the embedded summary and transcript. ``replaces_reply`` marks a vector
    computed after a merge that the call's reply does not reflect.
    """
    if parties:
        return warehouse.lookup(layout.CALL_VECTORS, parties, VECTOR_STORE_SCHEMA)
    return warehouse.read(layout.CALL_VECTORS, VECTOR_STORE_SCHEMA)


def read_vector_store(warehouse: Warehouse) -> DataFrame:
    """Read each stored call's ``unit`` vector and source ``model``. Empty before a backfill."""
    normalized = normalize_vectors(read_embeddings(warehouse), "embedding")
    return normalized.select(*CALL, "unit", "model")


def get_searchable_calls(
    book: Book, warehouse: Warehouse, parties: KeySet | None = None
) -> DataFrame:
    """Return the book's calls that have a vector, preferring post-merge, then reply, then
    backfilled vectors. Pass ``parties`` if the book covers only a few parties."""
    delivered = build_call_vectors(book.interactions, book.tables["model_replies"])
    if not warehouse.exists(layout.CALL_VECTORS):
        return delivered
    stored = read_embeddings(warehouse, parties).join(
        deduplicate_calls(book.interactions), CALL
    )
    candidates = [
        normalize_vectors(stored, "embedding").selectExpr(
            "*", "IF(replaces_reply, 1, 3) AS choice"
        ),
        delivered.selectExpr("*", "2 AS choice"),
    ]
    return (
        union_by_name(candidates)
        .groupBy(*CALL)
        .agg(*named({"unit": "min_by(unit, choice)"}))
    )


def learn_embedder(book: Book, warehouse: Warehouse) -> DataFrame:
    """Fit and publish the word regression. Return each call's ``data_split`` and ``embedding``."""
    vectors = build_call_vectors(book.interactions, book.tables["model_replies"])
    examples = materialize(
        embeddings.build_embedding_examples(book.interactions, vectors, book.as_of)
    )
    model = warehouse.publish(layout.EMBEDDING_MODEL, embeddings.fit_embedder(examples))
    return embeddings.embed_terms(examples.drop("unit"), model)


def predict_embeddings(book: Book, warehouse: Warehouse) -> DataFrame:
    """Embed every transcribed call with the published word regression."""
    return _embed_with_learned_model(book.interactions, warehouse)


def backfill_vectors(
    book: Book, warehouse: Warehouse, embedder: Embedder | None = None
) -> DataFrame:
    """Add vectors for calls missing from the store, and return the full store.

    A call uses the vector from its reply if that is valid. Other calls are embedded by
    ``embedder``, or by the published word regression if none is given. Calls for which the embedder
    returns no valid vector are retried on the next run.
    """
    calls = _compute_text_digests(book.interactions)
    missing_calls = materialize(
        find_missing_rows(calls, read_embeddings(warehouse), *CALL)
    )
    _build_missing_vectors(missing_calls, book, warehouse, embedder)
    return read_vector_store(warehouse)


def reconcile_vectors(
    book: Book,
    warehouse: Warehouse,
    embedder: Embedder | None = None,
    keys: KeySet | None = None,
) -> int:
    """Sync the store with the book's calls, optionally only for ``keys``. Return the change count.

    Deleted calls are removed, changed calls are re-embedded, and new calls are backfilled.
    """
    calls = materialize(_compute_text_digests(book.interactions))
    stored = materialize(read_embeddings(warehouse, keys).select(*calls.columns))
    stale_keys = KeySet(find_missing_rows(stored, calls, *calls.columns), *DOCUMENT_KEY)
    if stale_keys.count():
        sync_vectors(
            stale_keys, stale_keys.pick(book.interactions), warehouse, embedder
        )
    missing_calls = materialize(find_missing_rows(calls, stored, *CALL))
    added_count = (
        0
        if missing_calls.isEmpty()
        else _build_missing_vectors(missing_calls, book, warehouse, embedder).count()
    )
    if warehouse.is_due(layout.CALL_VECTORS):
        warehouse.compact(
            layout.CALL_VECTORS, warehouse.fitting_buckets(layout.CALL_VECTORS)
        )
    return stale_keys.count() + added_count


def sync_vectors(
    parties: KeySet,
    interactions: DataFrame,
    warehouse: Warehouse,
    embedder: Embedder | None = None,
) -> None:
    """Replace the stored vectors of ``parties`` with those of the calls in ``interactions``.

    Calls with unchanged text keep their vectors. New or changed calls are embedded as in
    ``backfill_vectors``, except that reply vectors are ignored. The operation is idempotent.
    """
    interactions = materialize(transcribed_calls(interactions))
    calls = _compute_text_digests(interactions)
    unchanged = materialize(
        read_embeddings(warehouse, parties).join(calls, calls.columns)
    )
    embedded = _embed_calls(
        find_missing_rows(calls, unchanged, *CALL), interactions, warehouse, embedder
    )
    new_rows = _to_store_rows(embedded, _get_embedder_name(embedder), True)
    warehouse.replace(
        layout.CALL_VECTORS, parties, union_by_name([new_rows, unchanged])
    )


def diff_embeddings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two ``read_embeddings`` snapshots. Return each call's old and new vectors, its text's
    ``change_kind``, and the new vector's ``origin`` (``REPLY`` or ``MODEL``)."""
    change_kind = first_matching_label(
        {
            "REMOVED": "model IS NULL",
            "ADDED": "vector_before IS NULL",
            "CHANGED": "texts <> texts_before",
            "KEPT": "TRUE",
        }
    )
    origin = first_matching_label(
        {
            "REPLY": f"model = {literal(DELIVERED_MODEL_NAME)}",
            "MODEL": "model IS NOT NULL",
        }
    )
    previous = before.selectExpr(
        *CALL, "embedding AS vector_before", "texts AS texts_before"
    )
    return previous.join(after, CALL, "full").selectExpr(
        *CALL,
        f"{change_kind} AS change_kind",
        f"{origin} AS origin",
        "vector_before",
        "embedding AS vector_after",
    )


def _build_missing_vectors(
    missing_calls: DataFrame,
    book: Book,
    warehouse: Warehouse,
    embedder: Embedder | None,
) -> DataFrame:
    replies = get_earliest_replies(book.tables["model_replies"], "summary_vector")
    reply_vectors = missing_calls.join(
        replies.toDF("interaction_id", "embedding"), "interaction_id"
    )
    delivered = warehouse.append(
        layout.CALL_VECTORS, _to_store_rows(reply_vectors, DELIVERED_MODEL_NAME, False)
    )
    missing_calls = find_missing_rows(missing_calls, delivered, *CALL)
    embedded = _embed_calls(missing_calls, book.interactions, warehouse, embedder)
    embedded = warehouse.append(
        layout.CALL_VECTORS,
        _to_store_rows(embedded, _get_embedder_name(embedder), False),
    )
    return union_by_name([delivered, embedded])


def _compute_text_digests(interactions: DataFrame) -> DataFrame:
    digest = "xxhash64(summary IS NULL, summary, transcript_text) AS texts"
    return (
        transcribed_calls(interactions).selectExpr(*CALL, digest).dropDuplicates(CALL)
    )


def _embed_calls(
    calls: DataFrame,
    interactions: DataFrame,
    warehouse: Warehouse,
    embedder: Embedder | None,
) -> DataFrame:
    calls = materialize(calls)
    transcripts = KeySet(calls, *CALL).pick(transcribed_calls(interactions))
    if embedder is None:
        return calls.join(_embed_with_learned_model(transcripts, warehouse), CALL)
    return calls.join(embeddings.apply_embedder(transcripts, embedder), CALL)


def _embed_with_learned_model(
    interactions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    warehouse.require(layout.EMBEDDING_MODEL)
    model = warehouse.read(layout.EMBEDDING_MODEL, MODEL_SCHEMA)
    return embeddings.embed_terms(embeddings.extract_call_terms(interactions), model)


def _get_embedder_name(embedder: Embedder | None) -> str:
    return (
        LEARNED_MODEL_NAME
        if embedder is None
        else getattr(embedder, "__name__", type(embedder).__name__)
    )


def _to_store_rows(
    calls: DataFrame, model_name: str, replaces_reply: bool
) -> DataFrame:
    valid_vectors = normalize_vectors(
        calls.selectExpr("*", "embedding AS checked"), "checked"
    )
    metadata_exprs = (
        f"{literal(model_name)} AS model",
        f"{literal(replaces_reply)} AS replaces_reply",
    )
    return valid_vectors.selectExpr(*CALL, "embedding", "texts", *metadata_exprs)
