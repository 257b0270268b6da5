"""Change detection reads only a table's changed folders, and incremental views stay in sync."""

import random
from collections import Counter
from unittest import mock

import pytest

from holdfast.operators.differences import find_changed_keys
from holdfast.operators.keys import KeySet
from holdfast.plans.changes import VersionCheckpoint
from holdfast.plans.follow import IncrementalView
from holdfast.plans.merge import parse_staged_extract
from holdfast.queries.operations import merge_changes
from holdfast.sources.filesystem import Folder
from holdfast.sources.schemas import RAW_TABLES
from holdfast.sources.tables import ParquetTables, create_small_table
from tests.support import NOW, get_final_plan, collect_by_key, opened_files

COLUMNS = {"party_id": "string", "a": "string", "b": "string"}


def make_df(spark, rows):
    return create_small_table(spark, [dict(zip(COLUMNS, row)) for row in rows], COLUMNS)


def reference_changes(before, after, key=0):
    row_deltas = Counter(after)
    row_deltas.subtract(before)
    net_rows = Counter()
    for row, delta in row_deltas.items():
        if delta:
            net_rows[row[key]] += delta
    return dict(net_rows)


def test_changed_keys_match_multiset_difference(spark):
    rng = random.Random(5)

    def make_random_rows():
        keys = [None, *map(str, range(60))]
        values = [None, "x"]
        return [(rng.choice(keys), *rng.choices(values, k=2)) for _ in range(90)]

    unchanged = [("same", "x", None)] * 2
    before = [
        *make_random_rows(),
        *unchanged,
        ("moved", "x", None),
        *[("pair", "x", "x")] * 2,
    ]
    after = [
        *make_random_rows(),
        *unchanged,
        ("moved", None, "x"),
        *[("pair", "y", "y")] * 2,
    ]
    changes_df = find_changed_keys(
        make_df(spark, before), make_df(spark, after), "party_id"
    )
    assert collect_by_key(changes_df, "party_id", "net_rows") == reference_changes(
        before, after
    )
    assert "partial_sum" in get_final_plan(changes_df) and "Join" not in get_final_plan(
        changes_df
    )


def test_changes_since_each_checkpoint_match_reference(spark, warehouse):
    rows = [(str(n % 12), str(n), None) for n in range(30)]
    checkpoints = []

    def record_checkpoint():
        checkpoints.append(
            (
                VersionCheckpoint.parse(
                    str(VersionCheckpoint.of(warehouse, ["t"])), ["t"]
                ),
                list(rows),
            )
        )

    def replace_party_rows(party_id, new_rows):
        keys = KeySet(make_df(spark, [(party_id, None, None)]), "party_id")
        warehouse.replace("t", keys, make_df(spark, new_rows))
        rows[:] = [row for row in rows if row[0] != party_id] + new_rows
        record_checkpoint()

    checkpoints.append((VersionCheckpoint.of(warehouse, ["t"]), []))
    warehouse.publish("t", make_df(spark, rows), buckets=8)
    record_checkpoint()
    replace_party_rows("1", [])
    replace_party_rows("2", [row for row in rows if row[0] == "2"])
    rows.append(("3", "new", None))
    warehouse.append("t", make_df(spark, rows[-1:]))
    record_checkpoint()
    replace_party_rows("4", [("4", "other", None)] * 3)
    schema = make_df(spark, rows).schema
    for is_compacted in (False, True):
        if is_compacted:
            warehouse.compact("t")
        for checkpoint, checkpoint_rows in checkpoints:
            changes_df = checkpoint.changed_keys(warehouse, "t", schema, "party_id")
            assert checkpoint.is_readable(warehouse)
            assert collect_by_key(
                changes_df, "party_id", "net_rows"
            ) == reference_changes(checkpoint_rows, rows)


@pytest.mark.parametrize("is_cleared", [False, True])
def test_incremental_view_reads_only_replaced_bucket_when_possible(
    spark, warehouse, is_cleared
):
    source_df = spark.range(400).selectExpr("string(id % 100) AS party_id", "id AS n")

    def sum_by_party(df):
        return df.groupBy("party_id").sum("n").toDF("party_id", "n")

    view = IncrementalView(
        "sums", "party_id", "t", source_df.schema, lambda df: df, sum_by_party
    )
    warehouse.publish("t", source_df, buckets=16)
    view.catch_up(warehouse, NOW)
    old_parts = warehouse.parts("t")
    warehouse.replace(
        "t", source_df.filter("id = 7").select("party_id"), source_df.limit(0)
    )
    deleted_parts = old_parts - warehouse.parts("t") if is_cleared else set()
    list_names = Folder.names

    def list_remaining_names(folder, relative):
        return [
            name
            for name in list_names(folder, relative)
            if f"{relative}/{name}" not in deleted_parts
        ]

    with mock.patch.object(
        Folder, "names", list_remaining_names
    ), opened_files() as files:
        view.catch_up(warehouse, NOW)
    assert sum("/warehouse/t/" in file for file in files) == (16 if is_cleared else 2)
    expected = {
        str(party_id): 4 * party_id + 600 for party_id in range(100) if party_id != 7
    }
    assert collect_by_key(warehouse.read("sums"), "party_id", "n") == expected


def test_merge_changes_match_table_diff(spark, tiny_data):
    tables = ParquetTables(spark, tiny_data)
    expected = {}
    extract = parse_staged_extract(tables["staged_lines"])
    for name in RAW_TABLES:
        before, after = (
            tables[name].collect(),
            extract.merged_into(tables, name).collect(),
        )
        merge_key = "household_id" if name == "households" else "party_id"
        expected |= {
            (name, key): net_rows
            for key, net_rows in reference_changes(before, after, merge_key).items()
        }
    actual = {
        (name, key): net_rows
        for name, key, net_rows in merge_changes(spark, tiny_data).collect()
    }
    assert actual == expected
    assert 0 < sum(name == "policies" for name, _ in actual) < extract.parties.count()
