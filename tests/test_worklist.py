"""Tests that worklist ranks match a full sort after incremental updates to a few parties."""

import random
from decimal import Decimal

import pytest

from holdfast.operators.keys import KeySet
from holdfast.plans import layout
from holdfast.plans.worklist import publish_worklist, read_worklist, update_worklist
from holdfast.sources.tables import create_small_table
from tests.support import (
    Stopped,
    collect_by_key,
    read_latest_commit,
    stop_before_commit,
)

ENTRY_COLUMNS = {
    "party_id": "string",
    "expected_loss": "decimal(22,2)",
    "churn_risk_score": "decimal(5,4)",
}
RANK_COLUMNS = ("rank_expected_loss", "rank_churn_risk")


class WorklistHarness:
    """A published worklist and an in-memory reference copy, with ties, nulls and extreme values."""

    def __init__(self, warehouse, size):
        self.warehouse = warehouse
        self.draw = random.Random(size)
        self.values = {f"P{i}": self.drawn() for i in range(size)}
        publish_worklist(self.entries(self.values), warehouse, buckets=16)

    def drawn(self):
        loss = self.draw.choice(
            [None, "0", "-0.01", "9" * 20, self.draw.randint(-500, 5000)]
        )
        return None if loss is None else Decimal(loss), Decimal(
            self.draw.choice("1125")
        ) / 10

    def entries(self, values):
        rows = [
            dict(zip(ENTRY_COLUMNS, (party, *metrics)))
            for party, metrics in values.items()
            if metrics
        ]
        return create_small_table(self.warehouse.spark, rows, ENTRY_COLUMNS)

    def parties(self, party_ids):
        return KeySet(self.entries(dict.fromkeys(party_ids, (None, None))), "party_id")

    def change(self, changes):
        self.values = {
            party: metrics
            for party, metrics in (self.values | changes).items()
            if metrics
        }
        update_worklist(self.parties(changes), self.entries(changes), self.warehouse)

    def expected(self):
        def compute_ranks(metric_index):
            scores = {
                party: metrics[metric_index] for party, metrics in self.values.items()
            }
            sorted_parties = sorted(
                scores,
                key=lambda party: (scores[party] is None, -(scores[party] or 0), party),
            )
            return {party: rank for rank, party in enumerate(sorted_parties, 1)}

        loss_ranks = compute_ranks(0)
        risk_ranks = compute_ranks(1)
        return {party: (loss_ranks[party], risk_ranks[party]) for party in self.values}

    def read(self):
        return collect_by_key(read_worklist(self.warehouse), "party_id", *RANK_COLUMNS)


@pytest.fixture(autouse=True)
def small_cells(monkeypatch):
    monkeypatch.setattr("holdfast.operators.ranks.PLACES_PER_CELL", 4)


def test_ranks_update_incrementally_and_lookups_prune_files(warehouse):
    worklist = WorklistHarness(warehouse, 300)
    worklist.change(
        {"P1": None, "P2": worklist.drawn(), "é": worklist.drawn(), "absent": None}
    )
    worklist.change({"P7": (Decimal("1234.56"), Decimal("0.9999"))})
    assert worklist.read() == worklist.expected()
    assert len(read_latest_commit(warehouse, layout.WORKLIST)) < 300 / 4
    assert len(read_latest_commit(warehouse, layout.WORKLIST_PLACES)) < 600 / 3

    single_party_df = read_worklist(warehouse, worklist.parties(["P42"]))
    assert collect_by_key(single_party_df, "party_id", *RANK_COLUMNS) == {
        "P42": worklist.expected()["P42"]
    }
    assert len(single_party_df.inputFiles()) <= 3


@pytest.mark.parametrize("table", [layout.WORKLIST_PLACES, layout.WORKLIST_CELLS])
def test_ranks_are_correct_after_interrupted_update_and_recovery(warehouse, table):
    worklist = WorklistHarness(warehouse, 20)
    with stop_before_commit(table), pytest.raises(Stopped):
        worklist.change({"P3": (Decimal(7000), Decimal(1))})
    assert worklist.read() == worklist.expected()
    worklist.change({"P3": (Decimal(-7000), Decimal("0.0001"))})
    assert worklist.read() == worklist.expected()


def test_oversized_cell_triggers_rebalance(warehouse):
    worklist = WorklistHarness(warehouse, 0)
    worklist.change({f"N{i}": (Decimal(5), Decimal("0.5")) for i in range(150)})
    assert worklist.read() == worklist.expected()
    assert (
        max(row["size"] for row in read_latest_commit(warehouse, layout.WORKLIST_CELLS))
        < 50
    )
