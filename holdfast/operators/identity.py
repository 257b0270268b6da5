"""Identity resolution: cluster the customer records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import literal, named, explode_records
from holdfast.operators.skew import join_skewed
from holdfast.sources.scratch import materialize

# Records match if they share a date of birth and any of these normalized contact values.
CONTACT_POINTS = {
    "email": "lower(trim(email))",
    "phone": "regexp_replace(phone, '[^0-9]', '')",
}


def identity_clusters(parties: DataFrame) -> DataFrame:
    """Assign each party a ``person_id``: the minimum party ID among its transitive matches."""
    roots = connected_components(_match_links(parties)).selectExpr(
        "node AS party_id", "parent"
    )
    records = parties.join(roots, "party_id", "left").selectExpr(
        "party_id", "coalesce(parent, party_id) AS person_id", "household_id"
    )
    size_exprs = {
        "record_count": "count(*)",
        "household_count": "count(DISTINCT household_id)",
    }
    cluster_sizes = records.groupBy("person_id").agg(*named(size_exprs))
    return join_skewed(records, cluster_sizes, ["person_id"], "inner").select(
        "party_id", "person_id", *size_exprs
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its connected component.

    ``edges`` and the result have the columns ``node`` and ``parent``, with ``parent < node``.
    Root nodes have no row of their own. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): long paths halve with each iteration,
    and the number of edges never grows.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _match_links(parties: DataFrame) -> DataFrame:
    """Link each record to the minimum party ID per match key, rather than building all pairs."""
    match_keys = ["date_of_birth", "kind", "contact"]
    contact_exprs = (
        {"kind": literal(kind), "contact": expr}
        for kind, expr in CONTACT_POINTS.items()
    )
    contacts = (
        parties.filter("date_of_birth IS NOT NULL")
        .selectExpr("party_id AS node", "date_of_birth", explode_records(contact_exprs))
        .filter("contact <> ''")
    )
    shared_contacts = (
        contacts.groupBy(*match_keys)
        .agg(*named({"parent": "min(node)", "records": "count(*)"}))
        .filter("records > 1")
    )
    matched = join_skewed(contacts, shared_contacts, match_keys, "inner")
    return matched.filter("node <> parent").select("node", "parent")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    return join_skewed(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    return (
        join_skewed(edges, _min_parent_per_node(edges), ["node"], "inner")
        .selectExpr("IF(parent = smallest, node, parent) AS node", "smallest AS parent")
        .distinct()
    )


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named({"smallest": "min(parent)"}))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a parent appears in exactly one edge."""
    endpoints = [
        {"id": "node", "is_child": "TRUE"},
        {"id": "parent", "is_child": "FALSE"},
    ]
    return (
        edges.selectExpr(explode_records(endpoints))
        .groupBy("id")
        .agg(*named({"unsettled": "bool_or(is_child) AND count(*) > 1"}))
        .filter("unsettled")
        .isEmpty()
    )
