"""Topologically sort a conversation's tool calls using only Spark SQL.

A call's sort key (``place``) consists of its message (``turn``, ``role``, ``digest``), its
topological level (``wave``), its original message if it was relocated, and its ``index`` within the
original message.

Each message's calls are first sorted into levels within a single row. That is sufficient unless a
call depends on one in a later message. Such a call is relocated after that message, along with any
dependents that are not already later. Relocated calls are then sorted with iterative joins, one
level at a time, so a whole conversation is never collected into a single task.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from holdfast.functions.expressions import named, record
from holdfast.operators.rows import find_missing_rows, union_by_name
from holdfast.operators.skew import join_skewed
from holdfast.sources.scratch import materialize

# Sentinel level for calls that are part of a cycle or depend on one.
MAX_POSITION = 2**63 - 1

_MESSAGE_KEY_FIELDS = ("turn", "role", "digest")
# Higher than any level that a message's own calls can reach.
_FIRST_RELOCATED_LEVEL = 2**32


def build_sort_key(level: str = "0L", index: str = "0") -> str:
    """Build the sort key for conversation rows. A message sorts before all of its calls."""
    message_key = {
        "turn": f"coalesce(turn, {MAX_POSITION})",
        "role": "role_rank",
        "digest": "digest",
    }
    return record(
        {
            **message_key,
            "wave": level,
            "from_turn": "0L",
            "from_digest": "0L",
            "index": index,
        }
    )


def topological_levels(call_ids: str, dependencies: str) -> str:
    """Compute the topological level of each call in a message using Kahn's algorithm.

    A call is assigned the first level at which none of its dependencies is still pending. The sort
    stops at the first empty level, so calls in a cycle and their dependents get null.
    """
    pending_ids = f"filter({call_ids}, (id, i) -> waves[i] IS NULL)"
    level_if_ready = (
        f"IF(size(array_intersect({dependencies}[i], waiting)) = 0, wave, NULL)"
    )
    updated_levels = f"transform(waves, (w, i) -> coalesce(w, {level_if_ready}))"
    step = f"transform(array({pending_ids}), waiting -> {updated_levels})"
    should_continue = "exists(waves, w -> w IS NULL) AND (wave = 1 OR array_contains(waves, wave - 1))"
    return (
        f"aggregate(sequence(1L, size({call_ids})), transform({call_ids}, id -> CAST(NULL AS bigint)),"
        f" (waves, wave) -> IF({should_continue}, {step}[0], waves))"
    )


def relocate_calls(edges: DataFrame) -> DataFrame:
    """Return each ``caller`` that must be relocated, with its new sort key as ``moved_to``.

    ``edges`` is a materialized edge list from each ``caller`` to a ``source`` it depends on. Both
    columns are structs of ``conv_id`` and ``place``.
    """
    pending = _find_target_messages(edges)
    blocking_edges = join_skewed(edges, pending, ["caller"], "inner")
    # A call is blocked by dependencies relocated to the same message, and permanently blocked by
    # a dependency on a cycle within that message.
    relocated_sources = pending.selectExpr("caller AS source", "host", "TRUE AS moves")
    depends_on_cycle = (
        f"source.place.wave = {MAX_POSITION} AND {_message_key('source')} = host"
    )
    blocking_edges = join_skewed(
        blocking_edges, relocated_sources, ["source", "host"], "left"
    ).filter(f"moves OR {depends_on_cycle}")
    assignments = []
    for level in itertools.count(_FIRST_RELOCATED_LEVEL):
        blocking_edges = materialize(blocking_edges.select("caller", "source"))
        ready = materialize(
            find_missing_rows(
                pending, blocking_edges.select("caller").distinct(), "caller"
            )
        )
        if ready.isEmpty():
            return union_by_name(
                [*assignments, _assign_target_positions(pending, MAX_POSITION)]
            )
        assignments.append(_assign_target_positions(ready, level))
        pending = materialize(find_missing_rows(pending, ready, "caller"))
        resolved_sources = ready.selectExpr("caller AS source")
        blocking_edges = join_skewed(
            blocking_edges, resolved_sources, ["source"], "left_anti"
        )


def _find_target_messages(edges: DataFrame) -> DataFrame:
    """Return each call to relocate with its ``host``, the latest message it transitively depends on."""
    max_host = named({"host": "max(host)"})
    forward_refs = edges.selectExpr("caller", f"{_message_key('source')} AS host")
    forward_refs = (
        forward_refs.filter(f"host > {_message_key('caller')}")
        .groupBy("caller")
        .agg(*max_host)
    )
    targets = frontier = materialize(forward_refs)
    while not frontier.isEmpty():
        propagated = join_skewed(
            edges, frontier.toDF("source", "host"), ["source"], "inner"
        )
        propagated = (
            propagated.filter(f"host >= {_message_key('caller')}")
            .groupBy("caller")
            .agg(*max_host)
        )
        candidates = propagated.join(targets.toDF("caller", "known"), "caller", "left")
        frontier = materialize(
            candidates.filter("known IS NULL OR host > known").drop("known")
        )
        targets = materialize(targets.union(frontier).groupBy("caller").agg(*max_host))
    return targets


def _message_key(call: str) -> str:
    return record({field: f"{call}.place.{field}" for field in _MESSAGE_KEY_FIELDS})


def _assign_target_positions(calls: DataFrame, level: int) -> DataFrame:
    message_key = {field: f"host.{field}" for field in _MESSAGE_KEY_FIELDS}
    origin = {f"from_{field}": f"caller.place.{field}" for field in ("turn", "digest")}
    sort_key = record(
        {**message_key, "wave": f"{level}L", **origin, "index": "caller.place.index"}
    )
    return calls.selectExpr("caller", f"{sort_key} AS moved_to")
