"""Approximate book-wide search using a two-level inverted file (IVF) index of call vectors.

k-means clusters all calls into regions, and each region's calls into cells. For ``n`` calls, the
number of regions, cells per region and calls per cell are each ``n ** (1/3)``, so no call or task
is compared with more than that many centroids at a time.

A query first probes its nearest cells to estimate the distance to its k-th hit. It then also
probes every region, and every cell in it, whose boundary is well within that distance. The number
of cells probed adapts to the data: few where calls are tightly clustered, more where they are
not.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.functions.expressions import evaluate_once, literal, named
from holdfast.functions.vectors import DIMENSIONS, dot, mean_vector, squared_distance
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import find_missing_rows
from holdfast.operators.skew import join_skewed
from holdfast.search.ranking import ANSWER_TOP_K, TopK, select_top_hits
from holdfast.search.semantic import build_question_vectors
from holdfast.sources.scratch import broadcast_if_small, materialize

INDEXED_CALLS_SCHEMA = (
    "interaction_id string, party_id string, unit array<double>, cell bigint"
)
# Regions are stored as cells whose parent is the root, 0. ``fitted`` is the number of calls a cell
# had when its centroid was fitted.
CELLS_SCHEMA = (
    "parent bigint, cell bigint, calls bigint, centre array<double>, fitted bigint"
)

# Probe cells whose boundary is within this fraction of the k-th hit's distance. At 1 the search is
# exact. In high dimensions, very few neighbours are even half that far along any given direction.
PROBE_RADIUS = 0.5

_CALLS_PER_TASK = 100_000
_KMEANS_ITERATIONS = 2
# Maximum growth factors for a cell and for the whole index, relative to their size when fitted.
_MAX_CELL_GROWTH = 1.5
_MAX_INDEX_GROWTH = 4


def file_calls(
    calls: DataFrame, dimensions: int = DIMENSIONS
) -> tuple[DataFrame, DataFrame]:
    """Build the index by assigning each call vector a ``cell``. Return the calls and the cells.

    Centroids are fitted on all calls, without sampling.
    """
    indexed_calls = materialize(
        calls.selectExpr("interaction_id", "party_id", "unit", "0L AS cell")
    )
    num_clusters = _target_cell_size(indexed_calls.count())
    indexed_calls, regions = _split_cells(indexed_calls, num_clusters, dimensions)
    indexed_calls, cells = _split_cells(indexed_calls, num_clusters, dimensions)
    return indexed_calls, regions.unionByName(cells)


def assign_to_cells(calls: DataFrame, cells: DataFrame) -> DataFrame:
    """Assign new call vectors to the nearest ``cell`` in their nearest region.

    Centroids are not updated, so existing cell assignments remain valid.
    """

    def assign_to_children(df: DataFrame) -> DataFrame:
        members = _assign_blocks(materialize(df))
        parents = members.select("parent", "blocks").distinct()
        centroids = join_skewed(cells, parents, ["parent"], "inner")
        return _assign_nearest_centroid(
            members, materialize(centroids), members.count()
        ).select(*df.columns)

    unassigned = calls.selectExpr("interaction_id", "party_id", "unit", "0L AS cell")
    return assign_to_children(assign_to_children(unassigned))


def count_indexed_calls(cells: DataFrame, column: str = "calls") -> int:
    """Count the calls in the index, or those it was fitted on if ``column`` is ``fitted``."""
    return (
        cells.filter("parent = 0").selectExpr(f"coalesce(sum({column}), 0)").first()[0]
    )


def needs_rebuild(cells: DataFrame, num_new_calls: int) -> bool:
    """Return whether adding ``num_new_calls`` would take the index to its growth limit."""
    return count_indexed_calls(
        cells
    ) + num_new_calls >= _MAX_INDEX_GROWTH * count_indexed_calls(cells, "fitted")


def update_cell_counts(
    cells: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Update the ``calls`` count of each cell and region for added and removed calls."""
    deltas = added.selectExpr("cell", "1 AS change").union(
        removed.selectExpr("cell", "-1")
    )
    net_change = named({"change": "sum(change)"})
    cell_deltas = cells.join(deltas.groupBy("cell").agg(*net_change), "cell")
    all_deltas = cell_deltas.selectExpr(
        "explode(array(parent, cell)) AS cell", "change"
    )
    return cells.join(
        all_deltas.groupBy("cell").agg(*net_change), "cell", "left"
    ).selectExpr(
        "parent", "cell", "calls + coalesce(change, 0) AS calls", "centre", "fitted"
    )


def find_cells_to_recluster(cells: DataFrame) -> DataFrame:
    """Return all cells in regions where any cell has grown by more than 50% since it was fitted.

    Growth is measured against the larger of the fitted size and twice the target size. This avoids
    repeatedly retrying a cell that started large and cannot be split, e.g. identical vectors.
    """
    max_size = f"{_MAX_CELL_GROWTH} * greatest(fitted, {2 * _target_cell_size(count_indexed_calls(cells))})"
    regions = cells.filter(f"parent > 0 AND calls > {max_size}").select("parent")
    return cells.join(regions, "parent", "left_semi")


def recluster_cells(
    indexed_calls: DataFrame,
    cells: DataFrame,
    stale_cells: DataFrame,
    dimensions: int = DIMENSIONS,
) -> tuple[DataFrame, DataFrame]:
    """Recluster the cells from ``find_cells_to_recluster``. Return the updated calls and cells.

    ``indexed_calls`` must include every call in ``stale_cells``. The whole region is reclustered,
    not just its oversized cell, so that every call stays assigned to its nearest centroid. Search
    relies on this invariant to prune cells.
    """
    target_size = _target_cell_size(count_indexed_calls(cells))
    (max_region_size,) = (
        stale_cells.groupBy("parent")
        .sum("calls")
        .selectExpr("max(`sum(calls)`)")
        .first()
    )
    (max_cell_id,) = cells.selectExpr("max(cell)").first()
    with_parent = join_skewed(
        indexed_calls, stale_cells.select("cell", "parent"), ["cell"], "left"
    )
    members = with_parent.filter("parent IS NOT NULL").withColumn(
        "cell", with_parent["parent"]
    )
    members = materialize(members.select(*indexed_calls.columns))
    reassigned, new_cells = _split_cells(
        members,
        max_region_size // target_size + 1,
        dimensions,
        max_cell_id,
        target_size,
    )
    unchanged = with_parent.filter("parent IS NULL").select(*indexed_calls.columns)
    return unchanged.union(reassigned), find_missing_rows(
        cells, stale_cells, "cell"
    ).union(new_cells)


def search_approximate(
    indexed_calls: DataFrame,
    cells: DataFrame,
    questions: DataFrame,
    depth: TopK = ANSWER_TOP_K,
    reach: float = PROBE_RADIUS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Return the most similar calls in the probed cells for each book-wide question."""
    children_by_parent = cells.groupBy("parent").agg(
        *named({"directory": "collect_list(struct(cell, calls, centre))"})
    )

    def probe_and_rank(queries: DataFrame) -> DataFrame:
        regions = _probe_child_cells(
            queries.selectExpr("*", "0L AS cell"),
            children_by_parent,
            depth.book,
            dimensions,
        )
        probes = _probe_child_cells(regions, children_by_parent, depth.book, dimensions)
        return select_top_hits(
            _score_probed_cells(indexed_calls, probes, dimensions), "similarity", depth
        )

    book_questions = build_question_vectors(questions, dimensions).filter(
        "party_id IS NULL"
    )
    queries = book_questions.selectExpr("question_id", "unit AS wanted")
    radius = f"{literal(reach)} * sqrt(greatest(2 - 2 * min(similarity), 0))"
    initial_hits = probe_and_rank(queries.selectExpr("*", "-1D AS within"))
    radii = initial_hits.groupBy("question_id").agg(*named({"within": radius}))
    return probe_and_rank(queries.join(radii, "question_id"))


def _target_cell_size(num_calls: int) -> int:
    return max(1, round(math.cbrt(num_calls)))


def _split_cells(
    indexed_calls: DataFrame,
    max_clusters: int,
    dimensions: int,
    max_cell_id: int = 0,
    target_size: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Split all cells in parallel into at most ``max_clusters`` each, using Lloyd's k-means.

    A large cell's calls are hashed into blocks, and its centroids are replicated to each block.
    """
    members = _assign_blocks(indexed_calls)
    num_calls = indexed_calls.count()
    initial_cluster = f"pmod(draw, least(size DIV {target_size} + 1, {max_clusters}))"
    assigned = members.selectExpr(
        "*", f"{max_cell_id}L + parent * {max_clusters} + 1 + {initial_cluster} AS cell"
    )
    centroid_expr = "min_by(unit, draw)"
    for _ in range(_KMEANS_ITERATIONS + 1):
        centroids = assigned.groupBy("parent", "blocks", "cell").agg(
            *named({"centre": centroid_expr})
        )
        centroids = materialize(centroids)
        centroid_expr = mean_vector("unit", dimensions)
        assigned = _assign_nearest_centroid(members, centroids, num_calls)
    indexed_calls = materialize(assigned.select(*indexed_calls.columns))
    sizes = indexed_calls.groupBy("cell").agg(*named({"calls": "count(*)"}))
    cells = centroids.join(sizes, "cell")
    return indexed_calls, cells.selectExpr(
        "parent", "cell", "calls", "centre", "calls AS fitted"
    )


def _assign_blocks(indexed_calls: DataFrame) -> DataFrame:
    """Rename ``cell`` to ``parent`` and hash each call into one of that parent's ``blocks``."""
    aggregations = {"size": "count(*)", "blocks": f"count(*) DIV {_CALLS_PER_TASK} + 1"}
    # Broadcast the sizes, which have at most one row per region. Shuffling by cell would send a
    # whole region's calls (initially all calls) to a single task.
    cell_sizes = (
        indexed_calls.groupBy("cell").agg(*named(aggregations)).hint("broadcast")
    )
    return materialize(
        indexed_calls.join(cell_sizes, "cell")
        .withColumnRenamed("cell", "parent")
        .selectExpr("*", "xxhash64(interaction_id, party_id, parent) AS draw")
        .selectExpr("*", "pmod(hash(draw), blocks) AS block")
    )


def _assign_nearest_centroid(
    members: DataFrame, centroids: DataFrame, num_members: int
) -> DataFrame:
    """Assign each member the ``cell`` with the nearest centroid within its parent."""
    batch_size = 4_096

    def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
        return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)

    def assign(calls: pa.Table, cells: pa.Table) -> pa.Table:
        nearest = [np.empty(0, int)]
        if len(calls):
            cells = cells.sort_by("cell")
            points = to_matrix(calls["unit"])
            means = to_matrix(cells["centre"])
            for start in range(0, len(points), batch_size):
                dot_products = points[start : start + batch_size] @ means.T
                nearest.append(
                    ((means**2).sum(axis=1) - 2 * dot_products).argmin(axis=1)
                )
        return calls.append_column("cell", cells["cell"].take(np.concatenate(nearest)))

    replicated_centroids = centroids.selectExpr(
        "parent AS home", "explode(sequence(0, blocks - 1)) AS place", "cell", "centre"
    )
    # Spark coalesces small partitions but never splits these, so large inputs need more partitions.
    num_partitions = math.ceil(num_members / _CALLS_PER_TASK)
    if num_partitions > int(
        members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        members = members.repartition(num_partitions, "parent", "block")
        replicated_centroids = replicated_centroids.repartition(
            num_partitions, "home", "place"
        )
    tiles = members.groupBy("parent", "block").cogroup(
        replicated_centroids.groupBy("home", "place")
    )
    return tiles.applyInArrow(
        assign, f"{members.schema.toNullable().toDDL()}, cell bigint"
    )


def _probe_child_cells(
    queries: DataFrame, children_by_parent: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Expand each query's ``cell`` into the child cells to probe: the nearest ones that together
    hold at least ``k`` calls, plus any that could hold a call inside the ``within`` radius.
    """
    sq_distance = squared_distance("wanted", "c.centre", dimensions)
    nearest_first = f"sort_array(transform(directory, c -> struct({sq_distance} AS far, c AS entry)))"
    min_probes = f"""
        aggregate(
            nearest.entry.calls,
            struct(0L AS calls, 0 AS cells),
            (seen, more) -> IF(
                seen.calls < {k:d},
                struct(seen.calls + more AS calls, seen.cells + 1 AS cells),
                seen
            )
        ).cells"""
    # A cell lies entirely beyond the hyperplane bisecting its centroid and the nearest centroid.
    centroid_distance = f"sqrt({squared_distance('n.entry.centre', 'nearest[0].entry.centre', dimensions)})"
    boundary_distance = (
        f"coalesce(try_divide(n.far - nearest[0].far, 2 * {centroid_distance}), 0)"
    )
    cells_in_radius = f"filter(nearest, n -> {boundary_distance} <= within).entry.cell"
    query_columns = ("question_id", "wanted", "within")
    return (
        join_skewed(
            queries.withColumnRenamed("cell", "parent"),
            children_by_parent,
            ["parent"],
            "inner",
        )
        .selectExpr(*query_columns, f"{evaluate_once(nearest_first)} AS nearest")
        .selectExpr(
            *query_columns,
            f"explode(array_union(slice(nearest.entry.cell, 1, {min_probes}), {cells_in_radius})) AS cell",
        )
    )


def _score_probed_cells(
    indexed_calls: DataFrame, probes: DataFrame, dimensions: int
) -> DataFrame:
    """Compute the cosine similarity between each question and every call in its probed cells."""
    probes = broadcast_if_small(probes)
    candidates = KeySet(probes, "cell").pick(indexed_calls)
    return join_skewed(candidates, probes, ["cell"], "inner").selectExpr(
        "question_id",
        "TRUE AS book_wide",
        "interaction_id",
        f"{dot('wanted', 'unit', dimensions)} AS similarity",
    )
