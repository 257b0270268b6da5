"""Keep the store of enriched calls up to date, using one model request per transcript."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.functions.expressions import literal
from holdfast.operators.enrichment import (
    ENRICHED_COLUMNS,
    FALLBACK_REPLY_ID,
    deduplicate_calls,
    enrich_calls,
    enrich_call_subset,
    filter_llm_replies,
    pending_transcripts,
)
from holdfast.operators.keys import KeySet
from holdfast.operators.keyword_signals import keyword_replies
from holdfast.operators.language_model import LanguageModel, complete_prompts
from holdfast.operators.rows import find_missing_rows, union_by_name
from holdfast.plans import layout
from holdfast.plans.follow import RAW_INTERACTIONS, is_current_raw_table
from holdfast.sources.filesystem import Folder
from holdfast.sources.schemas import TIMESTAMP_TYPE, to_ddl, get_table_schema
from holdfast.sources.scratch import materialize, new_scratch_path
from holdfast.sources.warehouse import Warehouse

STORE_SCHEMA = to_ddl({**ENRICHED_COLUMNS, "processed_at": TIMESTAMP_TYPE})

CALLS_PER_COMMIT = 100_000
_CALLS_PER_TASK = 256


@dataclass(frozen=True)
class EnrichmentRun:
    """Summary of the rows that one refresh added to the store."""

    new_transcripts: int
    parse_failures: int
    status: str

    @classmethod
    def of(cls, added: DataFrame) -> EnrichmentRun:
        """Summarize the output of ``refresh_enrichment``. Any parse failure sets ``WARNING``."""
        new_count, failure_count = added.selectExpr(
            "count(*)", "count_if(NOT parse_success)"
        ).first()
        return cls(new_count, failure_count, "WARNING" if failure_count else "OK")


def read_enrichment_store(warehouse: Warehouse) -> DataFrame:
    """Read all enriched calls. Empty before the first refresh."""
    return warehouse.read(layout.ENRICHED_CALLS, STORE_SCHEMA)


def refresh_enrichment(
    interactions: DataFrame,
    model_replies: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
) -> DataFrame:
    """Enrich and append calls that have a reply but are not yet stored. Return the appended rows.

    Parse failures are stored too, so they are not retried. A call enriched from a keyword fallback
    reply is re-enriched once a model reply is available.

    If ``interactions`` is the warehouse's current raw table, only the rows appended since the last
    refresh are read, along with the list of calls that were still awaiting a reply at that time.
    """
    is_incremental = is_current_raw_table(interactions, "interactions", warehouse)
    calls = (
        _get_candidate_calls(interactions, warehouse)
        if is_incremental
        else deduplicate_calls(interactions)
    )
    if not warehouse.exists(layout.ENRICHED_CALLS):
        added = replace_enrichment(interactions, model_replies, warehouse, as_of)
    else:
        if warehouse.exists(layout.WORD_LIST_REPLIES):
            _replace_fallback_replies(interactions, model_replies, warehouse, as_of)
        stored = read_enrichment_store(warehouse)
        if is_incremental:
            stored = KeySet(calls, "interaction_id").pick(stored)
        calls = materialize(find_missing_rows(calls, stored, *calls.columns))
        added = _enrich_and_append(
            calls, KeySet(calls, "interaction_id"), model_replies, warehouse, as_of
        )
    if is_incremental:
        batch_name = f"{warehouse.version(RAW_INTERACTIONS)}-{warehouse.version(layout.WAITING_CALLS)}"
        warehouse.publish(
            layout.WAITING_CALLS,
            find_missing_rows(calls, added, *calls.columns),
            batch_name,
        )
    return added


def enrich_batch(
    new_interactions: DataFrame,
    model_replies: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
) -> DataFrame:
    """Enrich a batch that is small relative to the store, as in ``refresh_enrichment``.

    The store and the replies are filtered to the batch's calls on read to avoid shuffling them.
    """
    calls = materialize(deduplicate_calls(new_interactions))
    interaction_ids = KeySet(calls, "interaction_id")
    calls = find_missing_rows(
        calls, interaction_ids.pick(read_enrichment_store(warehouse)), *calls.columns
    )
    return _enrich_and_append(calls, interaction_ids, model_replies, warehouse, as_of)


def store_readings(
    keys: KeySet, readings: DataFrame, warehouse: Warehouse, as_of: datetime
) -> None:
    """Replace the stored rows for the party or call ``keys`` with the given enriched calls."""
    timestamped = _add_processed_at(readings.select(*ENRICHED_COLUMNS), as_of)
    warehouse.replace(layout.ENRICHED_CALLS, keys, timestamped)


def replace_enrichment(
    interactions: DataFrame,
    model_replies: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
) -> DataFrame:
    """Rebuild the store from all calls that have a reply, and return it."""
    calls = enrich_calls(deduplicate_calls(interactions), model_replies)
    return warehouse.publish(layout.ENRICHED_CALLS, _add_processed_at(calls, as_of))


def reenrich_parties(
    parties: KeySet,
    interactions: DataFrame,
    model_replies: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
) -> DataFrame:
    """Re-enrich the calls of parties whose interactions were replaced. Return the full store."""
    calls = enrich_call_subset(
        deduplicate_calls(parties.pick(interactions)), model_replies
    )
    store_readings(parties, calls, warehouse, as_of)
    return read_enrichment_store(warehouse)


def read_all_replies(model_replies: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Union delivered replies with those stored by ``fetch_model_replies``, including fallbacks."""
    reply_tables = (layout.MODEL_REPLIES, layout.WORD_LIST_REPLIES)
    return union_by_name(
        [
            model_replies,
            *(_read_stored_replies(warehouse, table) for table in reply_tables),
        ]
    )


def fetch_model_replies(
    interactions: DataFrame,
    model_replies: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    model: LanguageModel | None = None,
    calls_per_commit: int = CALLS_PER_COMMIT,
) -> DataFrame:
    """Fetch, store and return one unparsed reply for each call that has no model reply.

    Replies are committed in chunks until every call has one, so retrying a failed job repeats the
    model requests of at most one chunk.

    Without a ``model``, fall back to the word lists in ``keyword_signals``. Fallback replies are
    stored separately: they apply only until a model reply arrives and never block a model request.
    """
    known_replies = read_all_replies(model_replies, warehouse)
    if model is None:
        replies = keyword_replies(pending_transcripts(interactions, known_replies))
        fallback_replies = _to_reply_rows(replies, literal(FALLBACK_REPLY_ID), as_of)
        return warehouse.append(layout.WORD_LIST_REPLIES, fallback_replies)

    known_replies = filter_llm_replies(known_replies)
    committed_chunks = [known_replies.limit(0)]
    for prompts in _iter_chunks(
        pending_transcripts(interactions, known_replies), calls_per_commit
    ):
        (last_id,) = known_replies.selectExpr("coalesce(max(reply_id), 0)").first()
        # Inference is slow per row: use all cores even for small chunks, and keep tasks short.
        num_cores = warehouse.spark.sparkContext.defaultParallelism
        num_partitions = max(num_cores, prompts.count() // _CALLS_PER_TASK)
        repartitioned = prompts.repartition(num_partitions, "interaction_id")
        next_id = f"{last_id}L + 1 + monotonically_increasing_id()"
        replies = _to_reply_rows(
            complete_prompts(repartitioned, model, "raw_response"), next_id, as_of
        )
        committed_chunks.append(
            known_replies := warehouse.append(layout.MODEL_REPLIES, replies)
        )
    return union_by_name(committed_chunks)


def _get_candidate_calls(interactions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return pending and newly appended calls, or all calls if no incremental read is possible."""
    if last_batch := warehouse.last_batch(layout.WAITING_CALLS):
        appended = warehouse.appended_since(
            RAW_INTERACTIONS, int(last_batch.partition("-")[0]), interactions.schema
        )
        if appended is not None:
            return (
                deduplicate_calls(appended)
                .union(warehouse.read(layout.WAITING_CALLS))
                .distinct()
            )
    return materialize(deduplicate_calls(interactions))


def _enrich_and_append(
    calls: DataFrame,
    interaction_ids: KeySet,
    model_replies: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
) -> DataFrame:
    enriched = enrich_calls(calls, interaction_ids.pick(model_replies))
    return warehouse.append(layout.ENRICHED_CALLS, _add_processed_at(enriched, as_of))


def _iter_chunks(pending: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Write the prompts to scratch partitions of about ``chunk_size`` rows and yield each one."""
    spark = pending.sparkSession
    prompts = pending.select("interaction_id", "prompt")
    num_chunks = prompts.count() // chunk_size + 1
    folder = Folder(spark, new_scratch_path(spark, "prompts"))
    chunked = prompts.selectExpr(
        "*", f"pmod(xxhash64(interaction_id), {num_chunks}) AS chunk"
    )
    chunked.hint("rebalance", "chunk").write.partitionBy("chunk").parquet(folder.root)
    for name in folder.names("."):
        if name.startswith("chunk="):
            yield spark.read.schema(prompts.schema).parquet(folder.path(name))


def _to_reply_rows(
    replies: DataFrame, reply_id_expr: str, as_of: datetime
) -> DataFrame:
    return replies.selectExpr(
        f"{reply_id_expr} AS reply_id",
        "interaction_id",
        "raw_response",
        "CAST(NULL AS array<float>) AS summary_vector",
        f"{literal(as_of)} AS replied_at",
    )


def _read_stored_replies(warehouse: Warehouse, table: str) -> DataFrame:
    return warehouse.read(table, get_table_schema("model_replies"))


def _replace_fallback_replies(
    interactions: DataFrame,
    model_replies: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
) -> None:
    fallback_replies = _read_stored_replies(warehouse, layout.WORD_LIST_REPLIES)
    llm_replies = KeySet(fallback_replies, "interaction_id").pick(
        filter_llm_replies(model_replies)
    )
    superseded_replies = KeySet(llm_replies, "interaction_id").pick(fallback_replies)
    stale_calls = KeySet(superseded_replies, "interaction_id", "raw_response").pick(
        read_enrichment_store(warehouse)
    )
    if (parties := KeySet(stale_calls, "party_id")).count():
        reenrich_parties(parties, interactions, model_replies, warehouse, as_of)


def _add_processed_at(enriched_calls: DataFrame, as_of: datetime) -> DataFrame:
    return enriched_calls.selectExpr("*", f"{literal(as_of)} AS processed_at")
