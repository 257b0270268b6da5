"""Build, update and query the published search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.operators.differences import find_changed_keys
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import (
    find_missing_rows,
    replace_rows,
    rows_with,
    union_by_name,
)
from holdfast.plans import layout
from holdfast.search import keyword
from holdfast.search.ranking import ANSWER_TOP_K, FUSION_TOP_K, TopK, fuse_rankings
from holdfast.search.semantic import search_exact
from holdfast.search.vector_index import (
    CELLS_SCHEMA,
    INDEXED_CALLS_SCHEMA,
    search_approximate,
    find_cells_to_recluster,
    file_calls,
    assign_to_cells,
    needs_rebuild,
    update_cell_counts,
    recluster_cells,
    count_indexed_calls,
)
from holdfast.sources.buckets import choose_bucket_count
from holdfast.sources.schemas import to_ddl
from holdfast.sources.scratch import materialize
from holdfast.sources.warehouse import Warehouse

# Sorting by term enables data skipping in searches and in the next refresh.
_TERM_SORT_ORDER = ("term",)
# The cell directory is stored in the calls table under this ID so both are committed atomically.
_DIRECTORY_CELL_ID = -1
_BYTES_PER_CALL = 150


def read_term_index(warehouse: Warehouse) -> DataFrame:
    """Read the current full-text index. Empty before the first refresh."""
    return warehouse.read(layout.TERM_INDEX, to_ddl(keyword.INDEX_COLUMNS))


def read_term_profiles(warehouse: Warehouse) -> DataFrame:
    """Read the stored term profiles, or recompute them if a job stopped before saving them."""
    if warehouse.last_batch(layout.TERM_PROFILES) == _index_version_label(warehouse):
        return warehouse.read(layout.TERM_PROFILES)
    return keyword.term_profiles(read_term_index(warehouse))


def refresh_term_index(interactions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Index the summaries that are not yet indexed, and return the full index."""
    if warehouse.exists(layout.TERM_INDEX):
        key_columns = ("interaction_id", "party_id")
        indexed = read_term_index(warehouse).filter(keyword.IS_DOCUMENT_ROW)
        document_keys = (
            interactions.filter("summary IS NOT NULL").select(*key_columns).distinct()
        )
        interactions = rows_with(
            interactions, find_missing_rows(document_keys, indexed, *key_columns)
        )
    _add_postings(_build_postings(interactions), warehouse)
    return read_term_index(warehouse)


def rebuild_term_index(interactions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the full index. Required after a full reload of the interactions."""
    index = warehouse.publish(
        layout.TERM_INDEX, _build_postings(interactions), order=_TERM_SORT_ORDER
    )
    _save_profiles(keyword.term_profiles(index), warehouse)
    return index


def reindex_parties(
    parties: KeySet | DataFrame, interactions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Replace the postings of ``parties`` with those of ``interactions``. Return the full index.

    Postings of changed and deleted documents are removed. Other parties are not reindexed.
    """
    parties = KeySet.of(parties)
    removed = warehouse.lookup(
        layout.TERM_INDEX, parties, to_ddl(keyword.INDEX_COLUMNS)
    )
    profiles = read_term_profiles(warehouse)
    added = materialize(_build_postings(interactions))
    warehouse.replace(layout.TERM_INDEX, parties, added, order=_TERM_SORT_ORDER)
    _save_profiles(keyword.update_term_profiles(profiles, added, removed), warehouse)
    return read_term_index(warehouse)


def reindex_documents(
    documents: KeySet, interactions: DataFrame, warehouse: Warehouse
) -> int:
    """Sync the postings of ``documents`` with ``interactions``. Return the changed document count.

    If no postings need removal and compaction is not due, append without rewriting any bucket.
    """
    summaries = materialize(keyword.documents(interactions))
    stored = materialize(
        warehouse.lookup(layout.TERM_INDEX, documents, to_ddl(keyword.INDEX_COLUMNS))
    )
    changed_keys = _find_changed_documents(stored, _build_postings(summaries))
    if not changed_keys.count():
        return 0
    if changed_keys.pick(stored).isEmpty() and not warehouse.is_due(layout.TERM_INDEX):
        _add_postings(_build_postings(changed_keys.pick(summaries)), warehouse)
    else:
        reindex_parties(changed_keys, changed_keys.pick(summaries), warehouse)
    return changed_keys.count()


def build_vector_index(call_vectors: DataFrame, warehouse: Warehouse) -> None:
    """Build and publish the vector index, replacing any existing one."""
    calls, cells = file_calls(call_vectors)
    buckets = choose_bucket_count(
        count_indexed_calls(cells := materialize(cells)) * _BYTES_PER_CALL
    )
    warehouse.publish(
        layout.VECTOR_INDEX,
        _union_calls_and_cells(calls, cells),
        buckets=buckets,
        key="cell",
    )


def reindex_party_vectors(
    parties: KeySet, call_vectors: DataFrame, warehouse: Warehouse
) -> None:
    """Replace the indexed vectors of ``parties`` with ``call_vectors``.

    Only cells that gain or lose calls are rewritten. A region with an oversized cell is
    reclustered, and an index that has outgrown its regions is fully rebuilt.
    """
    indexed_calls, cells = read_vector_index(warehouse)
    cells = materialize(cells)
    call_vectors = materialize(call_vectors)
    if needs_rebuild(cells, call_vectors.count()):
        build_vector_index(
            replace_rows(indexed_calls.drop("cell"), parties, call_vectors), warehouse
        )
        return
    added = materialize(assign_to_cells(call_vectors, cells))
    removed = materialize(parties.pick(indexed_calls).select("cell"))
    cells = materialize(update_cell_counts(cells, added, removed))
    cells_to_recluster = materialize(find_cells_to_recluster(cells))
    affected_cells = KeySet(union_by_name([added, removed, cells_to_recluster]), "cell")
    calls = warehouse.lookup(layout.VECTOR_INDEX, affected_cells, INDEXED_CALLS_SCHEMA)
    calls = replace_rows(calls, parties, added)
    if not cells_to_recluster.isEmpty():
        calls, cells = recluster_cells(materialize(calls), cells, cells_to_recluster)
    rows = materialize(_union_calls_and_cells(calls, cells))
    warehouse.replace(
        layout.VECTOR_INDEX,
        KeySet(union_by_name([affected_cells.rows, rows]), "cell"),
        rows,
    )


def reindex_call_vectors(
    call_keys: KeySet, call_vectors: DataFrame, warehouse: Warehouse
) -> int:
    """Sync the given calls' indexed vectors with ``call_vectors``. Return the number changed."""
    cell_keys = KeySet(call_keys.pick(read_vector_index(warehouse)[0]), "cell")
    stored = call_keys.pick(
        warehouse.lookup(layout.VECTOR_INDEX, cell_keys, INDEXED_CALLS_SCHEMA)
    )
    call_vectors = materialize(call_vectors)
    changed_keys = _find_changed_documents(stored, call_vectors)
    if changed_keys.count():
        reindex_party_vectors(changed_keys, changed_keys.pick(call_vectors), warehouse)
    return changed_keys.count()


def read_vector_index(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the indexed calls and the cell directory from the published vector index."""
    warehouse.require(layout.VECTOR_INDEX)
    rows = warehouse.read(
        layout.VECTOR_INDEX, f"{INDEXED_CALLS_SCHEMA}, entry struct<{CELLS_SCHEMA}>"
    )
    directory = rows.filter(f"cell = {_DIRECTORY_CELL_ID}").select("entry.*")
    return rows.filter(f"cell > {_DIRECTORY_CELL_ID}").drop("entry"), directory


def search_keywords(
    questions: DataFrame, warehouse: Warehouse, depth: TopK = ANSWER_TOP_K
) -> DataFrame:
    """Return each question's top matches in the full-text index."""
    warehouse.require(layout.TERM_INDEX)
    return keyword.search_with_pruning(
        read_term_index(warehouse), read_term_profiles(warehouse), questions, depth
    )


def search_meaning(
    questions: DataFrame, warehouse: Warehouse, depth: TopK = ANSWER_TOP_K
) -> DataFrame:
    """Return each question's most similar calls by exact search over the full vector index."""
    calls, _ = read_vector_index(warehouse)
    return search_exact(calls.drop("cell"), questions, depth)


def search_meaning_approximately(
    questions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return each book-wide question's most similar calls, probing only the nearest index cells."""
    return search_approximate(*read_vector_index(warehouse), questions)


def search_both(questions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run a hybrid search, fusing the keyword and semantic rankings for each question."""
    return fuse_rankings(
        search_keywords(questions, warehouse, FUSION_TOP_K),
        search_meaning(questions, warehouse, FUSION_TOP_K),
    )


def _build_postings(interactions: DataFrame) -> DataFrame:
    return keyword.build_postings(keyword.documents(interactions))


def _add_postings(postings: DataFrame, warehouse: Warehouse) -> None:
    profiles = read_term_profiles(warehouse)
    added = warehouse.append(layout.TERM_INDEX, postings, order=_TERM_SORT_ORDER)
    _save_profiles(keyword.update_term_profiles(profiles, added), warehouse)


def _find_changed_documents(stored: DataFrame, expected: DataFrame) -> KeySet:
    return KeySet(
        find_changed_keys(stored, expected, *keyword.DOCUMENT_KEY),
        *keyword.DOCUMENT_KEY,
    )


def _save_profiles(profiles: DataFrame, warehouse: Warehouse) -> None:
    warehouse.publish(
        layout.TERM_PROFILES,
        profiles,
        _index_version_label(warehouse),
        order=_TERM_SORT_ORDER,
    )


def _index_version_label(warehouse: Warehouse) -> str:
    return f"of-{warehouse.version(layout.TERM_INDEX)}"


def _union_calls_and_cells(calls: DataFrame, cells: DataFrame) -> DataFrame:
    return union_by_name(
        [
            calls,
            cells.selectExpr(f"{_DIRECTORY_CELL_ID}L AS cell", "struct(*) AS entry"),
        ]
    )
