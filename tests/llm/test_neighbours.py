"""Test one-bit quantization error bounds and nearest-neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.bit_codes import (
    InnerProductEstimator,
    QuantizedQueries,
    encode,
    prepare,
    rotate,
)
from holdfast.llm.cli import main
from holdfast.llm.neighbours import (
    CodeIndex,
    extend_index,
    index_embeddings,
    measure_recall,
    nearest_neighbours,
    select_candidates,
)
from holdfast.llm.queries import embedding_neighbours
from holdfast.llm.statements import EXACT_NEIGHBOURS_SQL
from tests.llm.corpus import collect_sorted_tuples
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    collect_dicts,
    run_sql,
    settings,
)

CLASHING_COLUMNS = (
    "dimensions",
    "centre",
    "signs",
    "scale",
    "score",
    "query_id",
    "rank",
    "a.b",
)


def make_clustered_vectors(count, dimensions, seed=0):
    """Generate clustered unit vectors with a nonzero mean and unequal variance across dimensions."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(1, 1, (5, dimensions))
    vectors = centres[rng.integers(5, size=count)] + rng.normal(
        size=(count, dimensions)
    )
    vectors *= np.geomspace(4, 1, dimensions)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def embeddings(spark, rows, element_type=pa.float32()):
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = pa.array(
        [None if v is None else list(v) for _, v in rows], pa.list_(element_type)
    )
    extra_columns = dict.fromkeys(
        CLASHING_COLUMNS, pa.array(["theirs"] * len(rows), pa.string())
    )
    table = pa.table({"vec_id": ids, "embedding": vectors, **extra_columns})
    return spark.createDataFrame(table).repartition(3)


def brute_force_search(vectors, query_ids):
    stored_vectors = vectors.astype(np.float32).astype(np.float64)
    norms = np.sqrt((stored_vectors**2).sum(axis=1))
    results = {}
    for query_id in query_ids:
        scores = (stored_vectors * stored_vectors[query_id]).sum(axis=1) / (
            norms * norms[query_id]
        )
        nearest = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        results |= {
            (query_id, rank, vec_id): scores[vec_id]
            for rank, vec_id in enumerate(nearest[:5], 1)
        }
    return results


def run_search(df, query_filter="TRUE", **options):
    neighbours_df = nearest_neighbours(
        index_embeddings(df), df.filter(query_filter), **options
    )
    return {
        (row.query_id, row.rank, row.vec_id): row.score
        for row in neighbours_df.collect()
    }


def compute_estimates(vectors, queries):
    centroid = vectors.mean(axis=0)
    estimator = InnerProductEstimator(encode(vectors, centroid, 3))
    return map(
        estimator, map(QuantizedQueries._make, zip(*prepare(queries, centroid, 3)))
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 64), (64, 64), (65, 128), (384, 512)]
)
def test_rotation_preserves_inner_products_and_codes_use_one_bit_per_padded_dimension(
    dimensions, bits
):
    vectors = make_clustered_vectors(20, dimensions)
    rotated = rotate(vectors, 7)
    assert rotated @ rotated.T == pytest.approx(vectors @ vectors.T)
    assert encode(vectors, vectors.mean(axis=0), 7).signs.nbytes == 20 * bits // 8


@pytest.mark.parametrize("dimensions", [48, 256])
def test_estimates_are_unbiased_and_within_error_bounds(dimensions):
    vectors = make_clustered_vectors(3000, dimensions)
    estimates, deviations = map(
        np.array, zip(*compute_estimates(vectors, vectors[:40]))
    )
    errors = (estimates - vectors[:40] @ vectors.T) / deviations
    assert abs(errors.mean()) < 0.1 and 0.6 < errors.std() < 1.1
    assert (np.abs(errors) > 2.5).mean() < 0.0125


def test_error_bounds_prune_candidates_to_under_a_fifth_of_vectors():
    vectors = make_clustered_vectors(20_000, 256)
    for query, (estimates, deviations) in zip(
        vectors, compute_estimates(vectors, vectors[:10])
    ):
        exact_scores = vectors @ query
        candidates = select_candidates(
            estimates, 2.5 * deviations, exact_scores.take, 5
        )
        assert len(candidates) < len(vectors) / 5
        assert set(np.argsort(-exact_scores)[:5]) <= set(candidates)


@pytest.mark.parametrize(
    ("components", "overrides"), [(1 << 21, {}), (64 * 90, LARGE_DATA_CONF)]
)
def test_search_has_high_recall_and_exact_scores_across_block_sizes(
    spark, components, overrides
):
    vectors = make_clustered_vectors(1500, 40)
    df = embeddings(spark, list(enumerate(vectors)))
    with settings(spark, overrides):
        actual = run_search(df, "vec_id % 7 = 0", block_components=components)
    expected = brute_force_search(vectors, range(0, 1500, 7))
    common_keys = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(common_keys) >= 0.98 * len(expected)
    assert all(
        actual[key] == pytest.approx(expected[key], abs=1e-14) for key in common_keys
    )


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    vectors = make_clustered_vectors(900, 16)
    vectors[::3] = vectors[0]
    results = run_search(
        embeddings(spark, list(enumerate(vectors))), block_components=64 * 400
    )
    duplicate_results = {key for key in results if key[0] % 3 == 0}
    assert duplicate_results == brute_force_search(vectors, range(0, 900, 3)).keys()


def test_search_excludes_all_rows_with_the_query_id(spark):
    rows = [(0, [1, 2])] * 30 + [(1, [1, 2])] * 3 + [(n, [1, 2]) for n in range(2, 40)]
    results = sorted(run_search(embeddings(spark, rows), "vec_id < 2"))
    assert [vec_id for _, _, vec_id in results] == [1, 1, 1, 2, 3, 0, 0, 0, 0, 0]


def test_extended_index_preserves_codes_and_finds_vectors_far_from_centroid(spark):
    vectors = np.vstack(
        [make_clustered_vectors(400, 24), -make_clustered_vectors(400, 24, seed=1)]
    )
    df = embeddings(spark, [*enumerate(vectors), (801, [1, 0]), (802, [1, 1])])
    base_index = index_embeddings(df.filter("vec_id < 400"), seed=9)
    index = extend_index(base_index, df.filter("vec_id >= 400"))
    assert base_index.vectors.exceptAll(index.vectors).isEmpty()
    assert collect_sorted_tuples(index.centres, "dimensions", "vectors", "seed") == [
        (2, 2, 0),
        (24, 800, 9),
    ]
    actual = nearest_neighbours(index, df.filter("vec_id % 9 = 0"))
    actual = set(collect_sorted_tuples(actual, "query_id", "rank", "vec_id"))
    expected = brute_force_search(vectors, range(0, 800, 9)).keys()
    assert (801, 1, 802) in actual and len(actual & expected) >= 0.98 * len(expected)


def test_measure_recall_matches_recall_against_brute_force(spark):
    vectors = make_clustered_vectors(1500, 40)
    df = embeddings(spark, list(enumerate(vectors)))
    retrieved = {
        (query_id, vec_id)
        for query_id, _, vec_id in run_search(df, "vec_id < 60", confidence=0)
    }
    hits = len(
        retrieved
        & {
            (query_id, vec_id)
            for query_id, _, vec_id in brute_force_search(vectors, range(60))
        }
    )
    recall = measure_recall(
        index_embeddings(df), df.filter("vec_id < 60"), confidence=0
    )
    assert tuple(recall.selectExpr("sum(found)", "sum(has)").first()) == (hits, 300)
    assert hits < 300


def test_search_skips_invalid_vectors_and_only_compares_equal_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1, 0]),
        (-1, [3e200, 4e200]),
        (2, [0, 1e-200]),
        *[(3, [-1, 0])] * 2,
        (4, [1, 2, 3]),
        *((vec_id, np.ones(5000)) for vec_id in (5, 6)),
    ]
    assert run_search(embeddings(spark, rows, pa.float64())) == pytest.approx(
        {
            **{(-1, 1, 2): 0.8, (-1, 2, 3): -0.6, (-1, 3, 3): -0.6},
            **{(2, 1, -1): 0.8, (2, 2, 3): 0, (2, 3, 3): 0},
            **{(3, 1, 2): 0, (3, 2, -1): -0.6, (5, 1, 6): 1, (6, 1, 5): 1},
        }
    )


def test_empty_input_returns_no_neighbours(spark):
    assert run_search(embeddings(spark, [])) == {}


def test_saved_index_serves_new_queries_without_cross_join(spark, tmp_path):
    vectors = make_clustered_vectors(200, 24)
    index_embeddings(embeddings(spark, list(enumerate(vectors))), seed=9).write(
        str(tmp_path / "i")
    )
    queries_df = embeddings(spark, [(1000 + i, 3 * vectors[i]) for i in range(4)])
    neighbours_df = nearest_neighbours(
        CodeIndex.read(spark, str(tmp_path / "i")), queries_df, neighbours=1
    )
    assert collect_sorted_tuples(neighbours_df, "query_id", "vec_id") == [
        (1000 + i, i) for i in range(4)
    ]
    assert not any(
        join in get_final_plan(neighbours_df) for join in ("Cartesian", "NestedLoop")
    )


def test_report_has_high_recall_against_exact_sql(spark, data):
    def get_scores_by_pair(rows):
        return {(row["query_id"], row["vec_id"]): row["score"] for row in rows}

    actual = get_scores_by_pair(collect_dicts(embedding_neighbours(spark, data)))
    expected = get_scores_by_pair(run_sql(data, EXACT_NEIGHBOURS_SQL))
    common_keys = actual.keys() & expected.keys()
    assert len(actual) == len(expected) > 0 and len(common_keys) >= 0.98 * len(expected)
    assert all(
        actual[key] == pytest.approx(expected[key], abs=1e-12) for key in common_keys
    )


def test_cli_extends_saved_index_and_reports_recall(spark, tmp_path):
    rows = list(enumerate(make_clustered_vectors(4, 8)))
    old_path, new_path, base_index_path, extended_index_path, recall_path = (
        str(tmp_path / name) for name in "abcde"
    )
    embeddings(spark, rows[:3]).write.parquet(old_path)
    embeddings(spark, rows[3:]).write.parquet(new_path)
    main(["index-vectors", old_path, base_index_path])
    main(["index-vectors", new_path, extended_index_path, "--index", base_index_path])
    main(
        [
            "find-neighbours",
            old_path,
            recall_path,
            "--index",
            extended_index_path,
            "--recall",
        ]
    )
    actual = collect_sorted_tuples(
        spark.read.parquet(recall_path), "query_id", "has", "found"
    )
    assert actual == [(query_id, 3, 3) for query_id in range(3)]
