"""Temporary views over the published tables for ad hoc SQL."""

from __future__ import annotations

from holdfast.plans import layout
from holdfast.plans.pages import read_published
from holdfast.sources.warehouse import Warehouse

_LAYERS = ("raw", "curated", "enriched", "serving", "app")


def register_views(warehouse: Warehouse) -> list[str]:
    """Register each published table as a temp view without its layer prefix and return the names."""
    view_names = []
    for layer in _LAYERS:
        for name in warehouse.tables(layer):
            if f"{layer}/{name}" != layout.RUN_REPORTS:
                read_published(warehouse, f"{layer}/{name}").createOrReplaceTempView(
                    name
                )
                view_names.append(name)
    return view_names
