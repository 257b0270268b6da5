"""Tests for warehouse snapshots, appends and table state after an interrupted write."""

import random
from types import SimpleNamespace

import pytest

from holdfast.functions.expressions import literal
from holdfast.operators.keys import KeySet
from holdfast.plans.parallel import run_concurrently
from holdfast.sources.filesystem import Folder
from holdfast.sources.scratch import new_scratch_path, get_scratch_root
from holdfast.sources.warehouse import MissingTable, Warehouse
from tests.support import (
    LARGE_DATA_CONF,
    Stopped,
    get_final_plan,
    read_latest_commit,
    settings,
    stop_before_commit,
)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_folder_lists_names_with_special_characters_in_sorted_order(spark, tmp_path):
    names = ["a, b", "empty", "naïve 100%", "party=1", "two\nlines"]
    for name in reversed(names):
        (tmp_path / name).mkdir()
    folder = Folder(spark, str(tmp_path))
    assert folder.names(".") == names
    assert folder.names("empty") == folder.names("absent") == []


def test_read_returns_latest_snapshot_plus_later_appends(spark, warehouse):
    warehouse.append("t", spark.range(9, 10))
    first_snapshot_df = warehouse.publish("t", spark.range(2))
    assert ids(warehouse.append("t", spark.range(2, 3))) == [2]
    assert ids(warehouse.read("t")) == [0, 1, 2]

    warehouse.publish("t", warehouse.read("t").filter("id > 0"))
    assert ids(warehouse.read("t")) == [1, 2]
    assert ids(first_snapshot_df) == [0, 1]


def test_uncommitted_write_is_invisible_and_does_not_block_retry(spark, warehouse):
    warehouse.publish("t", spark.range(1))
    for write in (warehouse.publish, warehouse.append):
        with stop_before_commit("t"), pytest.raises(Stopped):
            write("t", spark.range(5, 9), "batch-1")
        assert ids(warehouse.read("t")) == [0]
    warehouse.append("t", spark.range(1, 2), "batch-1")
    assert ids(warehouse.read("t")) == [0, 1]


def test_append_with_batch_id_is_idempotent_after_compaction(spark, warehouse):
    warehouse.append("t", spark.range(2), "feed-1")
    warehouse.append("t", spark.range(1), "feed-11")
    warehouse.compact("t")
    warehouse.append("t", spark.range(2), "feed-1")
    assert ids(warehouse.read("t")) == [0, 0, 1]
    assert len(warehouse.paths("t")) == 1


def test_replace_supersedes_only_earlier_rows_with_matching_keys(spark, warehouse):
    def make_df(start, end):
        return spark.range(start, end).selectExpr("nullif(id % 10, 9) AS key", "id")

    warehouse.replace("t", make_df(0, 1).select("key"), make_df(0, 1))
    warehouse.append("t", make_df(1, 10))
    warehouse.replace("t", make_df(0, 8).select("key"), make_df(10, 13), "once")
    warehouse.append("t", make_df(20, 22))
    with stop_before_commit("t"), pytest.raises(Stopped):
        warehouse.replace("t", make_df(0, 10).select("key"), make_df(0, 0))
    warehouse.replace("t", make_df(1, 2).select("key"), make_df(31, 32))
    warehouse.replace("t", make_df(0, 8).select("key"), make_df(10, 13), "once")
    expected = [8, 9, 10, 12, 20, 31]
    assert ids(warehouse.read("t")) == ids(warehouse.read("t", "id bigint")) == expected
    assert len(warehouse.superseded("t")) == 4
    assert ids(warehouse.compact("t")) == expected
    assert len(warehouse.superseded("t")) == 6 and len(warehouse.paths("t")) == 1


def test_writes_preserve_bucketing_and_reads_prune_buckets(spark, warehouse):
    df = spark.range(200).selectExpr("string(id % 50) AS party_id", "id")
    warehouse.publish("t", df, buckets=8)
    warehouse.append("t", df.filter("id = 7"))
    warehouse.compact("t")
    warehouse.replace("t", df.filter("id = 8").select("party_id"), df.filter("id = 8"))
    pruned_df = warehouse.read(
        "t", slots=KeySet(df.filter("id IN (7, 8)"), "party_id").slots
    )
    assert ids(pruned_df.filter("party_id IN ('7', '8')")) == [7, 7, 8, 57, 107, 157]
    assert pruned_df.columns == df.columns
    assert (
        len(
            {file.split("/")[-2] for file in pruned_df.inputFiles() if "_of_8=" in file}
        )
        <= 2
    )


def test_replace_rewrites_only_affected_buckets_and_read_needs_no_shuffle_or_join(
    spark, warehouse
):
    df = spark.range(4000).selectExpr("string(id % 400) AS party_id", "id")
    warehouse.publish("t", df, buckets=16)
    with settings(spark, LARGE_DATA_CONF):
        warehouse.replace(
            "t", df.filter("id < 2").select("party_id"), df.filter("id = 1")
        )
        plan = get_final_plan(warehouse.read("t"))
    assert "Exchange" not in plan and "Join" not in plan
    assert ids(warehouse.read("t")) == [n for n in range(4000) if n % 400 > 1 or n == 1]
    assert len(read_latest_commit(warehouse, "t")) < 4000 / 4


def test_random_writes_match_reference_model_and_replaced_key_stays_in_one_file(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("holdfast.sources.warehouse.COMMITS_PER_FOLD", 5)
    rng, expected = random.Random(3), list(range(40))

    def make_df(row_ids):
        ids_df = spark.range(1).selectExpr(
            f"explode(CAST({literal(row_ids)} AS array<int>)) AS id"
        )
        return ids_df.selectExpr("id % 10 AS home", "id")

    warehouse.publish("t", make_df(expected), buckets=8, key="home")
    for step in range(1, 15):
        keys = rng.sample(range(10), 2)
        new_ids = [100 * step + key for key in keys if rng.random() < 0.6]
        if step % 3 == 1:
            warehouse.append("t", make_df(new_ids))
        else:
            warehouse.replace("t", KeySet(make_df(keys), "home"), make_df(new_ids))
            expected = [row_id for row_id in expected if row_id % 10 not in keys]
            assert (
                len(
                    warehouse.lookup(
                        "t", KeySet(make_df(keys[:1]), "home")
                    ).inputFiles()
                )
                <= 1
            )
        expected += new_ids
    reopened = Warehouse(spark, warehouse.folder.root)
    assert ids(reopened.read("t")) == sorted(expected)
    superseded_dirs = tuple(f"file://{path}/" for path in reopened.superseded("t"))
    assert superseded_dirs and not any(
        f.startswith(superseded_dirs) for f in reopened.read("t").inputFiles()
    )


def test_replace_rejects_rows_that_would_overwrite_unrelated_buckets(spark, warehouse):
    df = spark.range(50).selectExpr("string(id) AS party_id", "id")
    warehouse.publish("t", df, buckets=8)
    with pytest.raises(ValueError, match="none of the keys"):
        warehouse.replace("t", df.filter("id = 0").select("party_id"), df)
    assert ids(warehouse.read("t")) == list(range(50))


def test_incremental_read_supports_only_appends(spark, warehouse):
    warehouse.publish("t", spark.range(2))
    version = warehouse.version("t")
    assert ids(warehouse.appended_since("t", version, "id bigint")) == []
    warehouse.append("t", spark.range(2, 4))
    assert ids(warehouse.appended_since("t", version, "id bigint")) == [2, 3]
    warehouse.replace("t", spark.range(1), spark.range(1))
    assert warehouse.appended_since("t", version, "id bigint") is None


def test_missing_table_reads_as_empty_with_schema_and_raises_without(warehouse):
    assert ids(warehouse.read("t", "id bigint")) == []
    with pytest.raises(MissingTable, match="t has not been published"):
        warehouse.read("t")


def test_failed_job_does_not_cancel_concurrent_jobs(spark, warehouse):
    jobs = {
        "bad": lambda: 1 / 0,
        "good": lambda: warehouse.publish("t", spark.range(1)),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, jobs)
    assert warehouse.exists("t")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "work")
    second = new_scratch_path(spark, "work")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
