"""Group near-duplicate documents by SimHash fingerprint (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from holdfast.functions.expressions import named
from holdfast.llm.documents import (
    semi_join_documents,
    anti_join_documents,
    document_key,
    select_texts,
)
from holdfast.llm.hamming import MAX_BUCKET_SIZE, build_hamming_edges
from holdfast.llm.tasks import flat_map_rows
from holdfast.operators.identity import connected_components
from holdfast.operators.skew import join_skewed, top_per_group
from holdfast.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    once per occurrence. A text with fewer than ``shingle_words`` words forms a single shingle, and
    a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, text ``digest``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are joined by an edge. ``component_id`` is
    the smallest ``doc_id`` in the connected component, and ``is_leader`` flags that document.
    Fingerprints are deduplicated before the search. ``max_bucket_size`` limits the work per task
    and does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched like any other; long texts are
    not truncated. Every input row produces one output row. A null id is the leader only if its
    component has no non-null ids, in which case ``component_id`` is null. Ties on id are broken by
    the smaller digest. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle must have at least one word, not {shingle_words}")
    fingerprints_df = materialize(
        flat_map_rows(
            select_texts(documents),
            lambda doc_id, digest, text: [
                (doc_id, digest, fingerprint(text, shingle_words))
            ],
            "doc_id bigint, digest bigint, fingerprint bigint",
        )
    )
    leader_expr = expr(
        "min(struct(doc_id IS NULL AS nameless, doc_id, digest)) AS leader"
    )
    distinct_df = materialize(fingerprints_df.groupBy("fingerprint").agg(leader_expr))
    edges_df = build_hamming_edges(
        distinct_df.select("fingerprint"), max_distance, max_bucket_size
    )
    parents_df = connected_components(edges_df).selectExpr(
        "node AS fingerprint", "parent"
    )
    components_df = distinct_df.join(parents_df, "fingerprint", "left").selectExpr(
        "fingerprint", "leader", "coalesce(parent, fingerprint) AS root"
    )
    leaders_df = components_df.groupBy("root").agg(expr("min(leader) AS leader"))
    leader_lookup_df = join_skewed(
        components_df.drop("leader"), leaders_df, ["root"], "inner"
    )
    return join_skewed(
        fingerprints_df, leader_lookup_df, ["fingerprint"], "inner"
    ).selectExpr(
        "doc_id",
        "digest",
        "fingerprint",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AND digest = leader.digest AS is_leader",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one leader row, with all its columns, per group from ``near_duplicate_groups``."""
    aggregations = {"is_leader": "bool_or(is_leader)", "copies": "count(*)"}
    duplicate_keys_df = materialize(
        near_duplicate_groups(documents, shingle_words, max_distance)
        .groupBy("doc_id", "digest")
        .agg(*named(aggregations))
        .filter("copies > 1 OR NOT is_leader")
    )
    unique_df = anti_join_documents(documents, duplicate_keys_df)
    duplicate_leaders_df = duplicate_keys_df.filter("is_leader")
    if duplicate_leaders_df.isEmpty():
        return unique_df
    leader_rows_df = semi_join_documents(documents, duplicate_leaders_df)
    keyed_df = leader_rows_df.select(
        document_key(leader_rows_df).alias("key"), struct("*").alias("row")
    )
    order = [xxhash64(col("row").cast("string"))]
    return unique_df.union(
        top_per_group(keyed_df, ["key"], order, 1, "copy").select("row.*")
    )
