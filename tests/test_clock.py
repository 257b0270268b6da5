"""Published tables reflect the as-of time and manual entries; nightly runs read only new data."""

import pytest

from holdfast.cli import main
from holdfast.plans.pages import read_published
from holdfast.plans.rollover import build_rollover_report
from holdfast.plans.serve import TABLE_PATHS, publish_serving
from holdfast.queries.operations import clock_rollover
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    run_sql,
    rewrite_statement_as_of,
    table,
)
from tests.test_keys import count_shuffled_rows


def command(name, warehouse, data_dir, as_of, *options):
    path_args = ["--warehouse", warehouse.folder.root, "--data", data_dir]
    return main([name, *path_args, "--as-of", str(as_of), *options])


def assert_published(warehouse, data_dir, as_of, statements):
    for name, query in statements.items():
        expected = run_sql(data_dir, rewrite_statement_as_of(query, as_of))
        assert_same_rows(
            collect_dicts(read_published(warehouse, TABLE_PATHS[name])), expected
        )


def test_rollover_report_shuffles_each_party_once_per_run(spark):
    def make_suppressions(start, end):
        return {
            "suppressions": spark.range(start, end, 1, 1).selectExpr(
                "string(id) AS party_id"
            )
        }

    report_df = build_rollover_report(
        [
            {},
            make_suppressions(0, 1_000),
            make_suppressions(10, 1_005),
            make_suppressions(0, 0),
        ]
    )
    assert count_shuffled_rows(report_df) < 2_100
    metrics = collect_by_key(
        report_df, "run_no", "row_count", "total", "parties_changed"
    )
    assert metrics == {1: (1_000, 1_000, 1_000), 2: (995, 995, 15), 3: (0, 0, 995)}
