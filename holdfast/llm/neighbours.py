"""Batch approximate nearest-neighbour search over embeddings by cosine similarity.

The index stores a one-bit quantized code with each vector. Each query block is compared with each
index block in a task of bounded size. The codes give an estimate and an error bound for every pair,
and only vectors whose upper bound reaches the top scores so far are reranked exactly. A task emits
only its top-k results, so duplicate vectors, however many, never expand into pairs in a shuffle.
Within a task, only the few duplicates that can win a tie-break are estimated and scored at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from holdfast.functions.expressions import named
from holdfast.llm.arrays import from_binary, to_binary
from holdfast.llm.bit_codes import (
    Codes,
    InnerProductEstimator,
    QuantizedQueries,
    encode,
    prepare,
)
from holdfast.llm.tasks import Batches, TaskOutput, map_partitions
from holdfast.operators.rows import union_by_name
from holdfast.operators.skew import join_skewed, top_per_group
from holdfast.sources.scratch import broadcast_if_small, materialize

NUM_NEIGHBOURS = 5
# Error bound width in standard deviations. About 1 in 160 estimates is too low by more than this.
CONFIDENCE_MULTIPLIER = 2.5
BLOCK_COMPONENTS = 1 << 21

# Number of top estimates per neighbour that are scored exactly first, to set the pruning threshold.
_INITIAL_RERANK_FACTOR = 4
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

Coded = TypeVar("Coded", Codes, QuantizedQueries)


class CodeIndex(NamedTuple):
    """Valid vectors with their codes, plus the vector count and centroid per dimensionality."""

    vectors: DataFrame
    centres: DataFrame

    def write(self, path: str) -> None:
        """Write the index to a new directory as Parquet."""
        for name, df in self._asdict().items():
            df.write.parquet(f"{path}/{name}")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> CodeIndex:
        """Load an index saved by ``write``."""
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))


def index_embeddings(embeddings: DataFrame, seed: int = 0) -> CodeIndex:
    """Index ``vec_id`` and ``embedding`` rows. Only the centroid is fitted, without sampling."""
    vectors = _filter_valid_embeddings(embeddings)
    centroids = materialize(_compute_centroids(vectors, seed))
    return CodeIndex(
        _add_quantized_columns(vectors, centroids, encode, Codes), centroids
    )


def extend_index(index: CodeIndex, embeddings: DataFrame, seed: int = 0) -> CodeIndex:
    """Return the index with new rows appended. Only those are quantized; existing codes are kept.

    A dimensionality already in the index keeps its centroid and seed. The error bounds hold for
    any centroid, so rows far from it need more exact scoring but do not reduce recall.
    """
    vectors = _filter_valid_embeddings(embeddings)
    centroid_versions = (index.centres, _compute_centroids(vectors, seed))
    earliest_aggs = {name: f"min_by({name}, age)" for name in ("centre", "seed")}
    centroids = materialize(
        union_by_name(
            df.withColumn("age", lit(version))
            for version, df in enumerate(centroid_versions)
        )
        .groupBy("dimensions")
        .agg(*named({"vectors": "sum(vectors)", **earliest_aggs}))
    )
    return CodeIndex(
        index.vectors.unionByName(
            _add_quantized_columns(vectors, centroids, encode, Codes)
        ),
        centroids,
    )


def nearest_neighbours(
    index: CodeIndex,
    queries: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    confidence: float = CONFIDENCE_MULTIPLIER,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the nearest vectors found for each
    row of ``queries``. The score is the exact cosine similarity, and ties go to the smaller id.

    A query is compared with all vectors of the same dimensionality except those with its own id,
    and returns all of them if there are fewer than ``neighbours``. Rows with a null id, or with a
    vector that is null, empty, zero or has a null or non-finite component, are excluded on both
    sides. Duplicate index rows are separate candidates, duplicate query rows are deduplicated, and
    queries with the same id share one ranking. Other columns are ignored, and an empty input on
    either side returns no rows.

    A higher ``confidence`` reranks more vectors and improves recall. A task holds about
    ``block_components`` vector components from each side.
    """
    quantized_queries = materialize(
        _add_quantized_columns(
            _filter_valid_embeddings(queries).distinct(),
            index.centres,
            prepare,
            QuantizedQueries,
        )
    )
    rows_per_block = f"({block_components:d} DIV greatest(dimensions, 64) + 1)"
    block_counts = broadcast_if_small(
        quantized_queries.groupBy("dimensions")
        .count()
        .join(index.centres, "dimensions")
        .selectExpr(
            "dimensions",
            f"vectors DIV {rows_per_block} + 1 AS vector_blocks",
            f"count DIV {rows_per_block} + 1 AS query_blocks",
        )
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return join_skewed(df, block_counts, ["dimensions"], "inner").selectExpr(
            *df.columns,
            f"pmod(xxhash64(vec_id, embedding), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )

    def search(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _search_tile(vector_table, query_table, neighbours, confidence)

    tile_keys = ("dimensions", "vector_block", "query_block")
    # Tiles are small but CPU-heavy, so fix the partition count regardless of the shuffle size.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_vectors, grouped_queries = (
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (
            assign_tiles(index.vectors, "vector", "query"),
            assign_tiles(quantized_queries, "query", "vector"),
        )
    )
    candidates = grouped_vectors.cogroup(grouped_queries).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    ranked = top_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], neighbours, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: CodeIndex,
    queries: DataFrame,
    neighbours: int = NUM_NEIGHBOURS,
    confidence: float = CONFIDENCE_MULTIPLIER,
) -> DataFrame:
    """Count the true neighbours (``has``) and those retrieved (``found``) for each ``query_id``.

    The ground truth is an exhaustive search that scores every vector. A vector that ties with the
    last true neighbour counts as a hit. Queries with no candidates are omitted.
    """
    ground_truth_aggs = {"has": "count(*)", "last_score": "min(score)"}
    ground_truth = nearest_neighbours(index, queries, neighbours, np.inf).groupBy(
        "query_id"
    )
    return (
        nearest_neighbours(index, queries, neighbours, confidence)
        .join(ground_truth.agg(*named(ground_truth_aggs)), "query_id")
        .groupBy("query_id", "has")
        .agg(*named({"found": "count_if(score >= last_score)"}))
    )


def select_candidates(
    estimates: np.ndarray,
    error_bounds: np.ndarray,
    score_exact: Callable[[np.ndarray], np.ndarray],
    neighbours: int,
) -> np.ndarray:
    """Return the indices of vectors that could be in the top k, assuming the error bounds hold."""
    shortlist_size = _INITIAL_RERANK_FACTOR * neighbours
    if len(estimates) <= shortlist_size:
        return np.arange(len(estimates))
    shortlist = np.argpartition(estimates, -shortlist_size)[-shortlist_size:]
    meets_threshold = (
        estimates + error_bounds >= np.sort(score_exact(shortlist))[-neighbours]
    )
    # Duplicates share an estimate, so they are kept or pruned together and ties break correctly.
    return np.flatnonzero(meets_threshold | (estimates >= estimates[shortlist].min()))


def _search_tile(
    vector_table: pa.Table, query_table: pa.Table, neighbours: int, confidence: float
) -> pa.Table:
    if not len(vector_table) or not len(query_table):
        return _RESULT_SCHEMA.empty_table()
    vector_table = _drop_excess_duplicates(vector_table, neighbours)
    estimator = InnerProductEstimator(_unpack_quantized(vector_table, Codes))
    ids = vector_table["vec_id"].to_numpy()
    matrix = _to_scaled_matrix(vector_table["embedding"].combine_chunks())
    norms = np.sqrt((matrix**2).sum(axis=1))

    def find_top_k(
        query_id: int, query: np.ndarray, quantized_query: QuantizedQueries
    ) -> tuple[np.ndarray, ...]:
        query_norm = np.sqrt((query**2).sum())

        def score_exact(indices: np.ndarray) -> np.ndarray:
            cosines = (matrix[indices] * query).sum(axis=1) / (
                norms[indices] * query_norm
            )
            return np.where(ids[indices] == query_id, -np.inf, cosines)

        estimates, errors = estimator(quantized_query)
        candidates = select_candidates(
            estimates, confidence * errors, score_exact, neighbours
        )
        candidates = candidates[ids[candidates] != query_id]
        scores = score_exact(candidates)
        top_k = np.lexsort([ids[candidates], -scores])[:neighbours]
        return np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k]

    quantized_queries = map(
        QuantizedQueries._make, zip(*_unpack_quantized(query_table, QuantizedQueries))
    )
    query_matrix = _to_scaled_matrix(query_table["embedding"].combine_chunks())
    results = map(
        find_top_k, query_table["vec_id"].to_numpy(), query_matrix, quantized_queries
    )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], _RESULT_SCHEMA
    )


def _drop_excess_duplicates(vectors: pa.Table, neighbours: int) -> pa.Table:
    """Drop duplicate vectors that would lose the tie-break for every query.

    Ties go to the smallest ids, and a query excludes its own id. Keeping ``neighbours`` duplicates
    per id and twice that many per vector therefore retains every row a query could return.
    """
    components = vectors["embedding"].combine_chunks().flatten().to_numpy()
    serialized = to_binary(
        components, np.arange(len(vectors) + 1) * (len(components) // len(vectors))
    )
    group_ids = serialized.dictionary_encode().indices.to_numpy()
    ids = vectors["vec_id"].to_numpy()
    indices = np.lexsort([ids, group_ids])
    for keys, limit in (((group_ids, ids), neighbours), ((group_ids,), 2 * neighbours)):
        is_excess = np.all(
            [key[indices[limit:]] == key[indices[:-limit]] for key in keys], axis=0
        )
        indices = np.delete(indices, limit + np.flatnonzero(is_excess))
    return vectors.take(indices)


def _compute_centroids(vectors: DataFrame, seed: int) -> DataFrame:
    def compute_partial_sums(batches: Batches) -> Iterator[TaskOutput]:
        for batch, matrix in _group_by_dimensions(batches):
            yield [
                (
                    matrix.shape[1],
                    len(batch),
                    _normalize_rows(matrix).sum(axis=0).tolist(),
                )
            ]

    return (
        map_partitions(
            vectors,
            compute_partial_sums,
            "dimensions int, vectors bigint, sums array<double>",
        )
        .selectExpr("dimensions", "vectors", "posexplode(sums) AS (place, sum)")
        .groupBy("dimensions", "place")
        .agg(*named({"vectors": "sum(vectors)", "mean": "sum(sum) / sum(vectors)"}))
        .groupBy("dimensions", "vectors")
        .agg(expr("sort_array(collect_list(struct(place, mean))).mean AS centre"))
        .selectExpr("*", f"{seed:d}L AS seed")
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    typed_df = embeddings.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id",
        f"CAST(embedding AS array<{'float' if is_float32 else 'double'}>) AS embedding",
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = "forall(embedding, component -> abs(component) < double('infinity'))"
    is_nonzero = "exists(embedding, component -> component <> 0)"
    valid_df = typed_df.filter(f"vec_id IS NOT NULL AND {is_nonzero} AND {is_finite}")
    return valid_df.selectExpr("*", "size(embedding) AS dimensions")


def _add_quantized_columns(
    vectors: DataFrame,
    centroids: DataFrame,
    quantize: Callable[[np.ndarray, np.ndarray, int], Coded],
    quantized_type: type[Coded],
) -> DataFrame:
    """Quantize the vectors and add each field of ``quantized_type`` as a column."""
    (packed_col, *scalar_cols), input_cols = quantized_type._fields, vectors.columns

    def quantize_partition(batches: Batches) -> Iterator[TaskOutput]:
        for batch, matrix in _group_by_dimensions(batches):
            centroid = batch["centre"][0].values.to_numpy()
            seed = batch["seed"][0].as_py()
            words, *corrections = quantize(_normalize_rows(matrix), centroid, seed)
            yield {
                **{name: batch[name] for name in input_cols},
                packed_col: to_binary(
                    words.ravel(), np.arange(len(words) + 1) * words.shape[1]
                ),
                **dict(zip(scalar_cols, corrections)),
            }

    quantizer_params = broadcast_if_small(
        centroids.select("dimensions", "centre", "seed")
    )
    new_fields = [(packed_col, "binary"), *((name, "double") for name in scalar_cols)]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in vectors.dtypes + new_fields
    )
    return map_partitions(
        join_skewed(vectors, quantizer_params, ["dimensions"], "inner"),
        quantize_partition,
        schema,
    )


def _unpack_quantized(table: pa.Table, quantized_type: type[Coded]) -> Coded:
    packed_col, *scalar_cols = quantized_type._fields
    words, _ = from_binary(table[packed_col].combine_chunks(), "<u8")
    return quantized_type(
        words.reshape(len(table), -1), *(table[name].to_numpy() for name in scalar_cols)
    )


def _group_by_dimensions(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        dimensions = batch["dimensions"].to_numpy()
        for dim in np.unique(dimensions):
            group = batch.filter(dimensions == dim)
            yield group, _to_scaled_matrix(group["embedding"])


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaled so that squaring cannot overflow.

    Each row is scaled by a power of two, which leaves cosine similarities exactly unchanged.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
