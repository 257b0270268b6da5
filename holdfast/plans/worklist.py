"""The published retention worklist, with incrementally maintained global ranks.

Entries are stored without ranks, keyed by party. Two auxiliary tables hold their positions in the
two rankings, keyed by cell (a range of the sort order), and the size of each cell. Cell sizes are
written last and labeled with the version of the entries they count. If a job fails between writes,
readers fall back to ranking the entries directly, and the next update rebuilds the cells.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.operators.households import WORKLIST_RANKS, with_worklist_ranks
from holdfast.operators.keys import KeySet
from holdfast.operators.ranks import RankBuckets
from holdfast.plans import layout
from holdfast.plans.parallel import run_concurrently
from holdfast.sources.scratch import materialize
from holdfast.sources.warehouse import Warehouse

_EMPTY_RANK_CELLS = RankBuckets("party_id", WORKLIST_RANKS)


def publish_worklist(
    entries: DataFrame, warehouse: Warehouse, buckets: int | None = None
) -> None:
    """Overwrite the worklist with the given ``worklist_entries`` output."""
    warehouse.publish(layout.WORKLIST, entries, buckets=buckets)
    _rebuild_rank_cells(warehouse)


def update_worklist(
    party_keys: KeySet, entries: DataFrame, warehouse: Warehouse
) -> None:
    """Replace all entries for the given parties, rewriting only their buckets and cells."""
    if (cells := _read_current_cells(warehouse)) is None:
        warehouse.replace(layout.WORKLIST, party_keys, entries)
        _rebuild_rank_cells(warehouse)
        return
    entries = materialize(entries)
    new_positions, old_positions = map(
        cells.places, (entries, warehouse.lookup(layout.WORKLIST, party_keys))
    )

    def update_positions() -> None:
        affected_keys = KeySet(new_positions.union(old_positions), "cell", "party_id")
        warehouse.replace(layout.WORKLIST_PLACES, affected_keys, new_positions)

    jobs = {
        "entries": partial(warehouse.replace, layout.WORKLIST, party_keys, entries),
        "places": update_positions,
        "cells": partial(cells.after, new_positions, old_positions),
    }
    cells = run_concurrently(warehouse.spark, jobs)["cells"]
    if cells.is_lopsided:
        _rebuild_rank_cells(warehouse)
    else:
        _save_rank_cells(cells, warehouse)


def read_worklist(warehouse: Warehouse, party_keys: KeySet | None = None) -> DataFrame:
    """Read the worklist with global ranks. If ``party_keys`` is given, scan only their cells."""
    cells = _read_current_cells(warehouse)
    if cells is None:
        ranked = with_worklist_ranks(warehouse.read(layout.WORKLIST))
        return party_keys.pick(ranked) if party_keys else ranked
    if party_keys:
        entries = warehouse.lookup(layout.WORKLIST, party_keys)
        positions = warehouse.lookup(
            layout.WORKLIST_PLACES, KeySet(cells.places(entries), "cell")
        )
    else:
        entries, positions = map(
            warehouse.read, (layout.WORKLIST, layout.WORKLIST_PLACES)
        )
    return entries.join(cells.ranks(positions), "party_id")


def _rebuild_rank_cells(warehouse: Warehouse) -> None:
    entries = warehouse.read(layout.WORKLIST)
    cells = _EMPTY_RANK_CELLS.cut_for(entries)
    num_buckets = 1 << (len(cells.starts) // 8).bit_length()
    positions = cells.places(entries)
    positions = warehouse.publish(
        layout.WORKLIST_PLACES, positions, buckets=num_buckets, key="cell"
    )
    _save_rank_cells(cells.after(positions), warehouse)


def _save_rank_cells(cells: RankBuckets, warehouse: Warehouse) -> None:
    cells_df = warehouse.spark.createDataFrame(
        pa.table({"start": cells.starts, "size": cells.sizes})
    )
    warehouse.publish(
        layout.WORKLIST_CELLS, cells_df.coalesce(1), _version_label(warehouse)
    )


def _read_current_cells(warehouse: Warehouse) -> RankBuckets | None:
    if warehouse.last_batch(layout.WORKLIST_CELLS) != _version_label(warehouse):
        return None
    starts, sizes = zip(*sorted(warehouse.read(layout.WORKLIST_CELLS).collect()))
    return replace(_EMPTY_RANK_CELLS, starts=starts, sizes=sizes)


def _version_label(warehouse: Warehouse) -> str:
    return f"of-{warehouse.version(layout.WORKLIST)}-{warehouse.version(layout.WORKLIST_PLACES)}"
