"""Merging the rollups keeps partition sizes bounded. Parties and questions are synthetic."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from holdfast.operators import rollups
from holdfast.queries import search
from holdfast.queries.inputs import load_book
from holdfast.search import answers
from tests.support import assert_same_rows, get_final_plan, collect_dicts, write_tables


def test_question_answering_bounds_customers_per_partition(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        households=[{"household_id": "H"}],
        parties=[
            {"party_id": f"P{number}", "household_id": "H"} for number in range(1_000)
        ],
        interactions=[{"party_id": "P1", "summary": "late claim"}],
        agent_questions=[
            {"question": "claim"},
            {"question": "claim", "party_id": "P1"},
        ],
    )
    expected = collect_dicts(search.question_answering(spark, data_dir))
    monkeypatch.setattr(rollups, "PARTIES_PER_TASK", 50)
    with mock.patch.object(
        answers, "answer_context", wraps=answers.answer_context
    ) as context_spy:
        assert_same_rows(
            collect_dicts(search.question_answering(spark, data_dir)), expected
        )
    _, _, customers_df, _ = context_spy.call_args.args
    sizes = [
        row["count"]
        for row in customers_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 1_000 and max(sizes) < 100


@pytest.mark.parametrize("share", [10, 100])
def test_each_rollup_is_repartitioned_once_with_same_results(
    spark, tiny_data, monkeypatch, share
):
    expected = collect_dicts(load_book(spark, tiny_data).customer_360)
    monkeypatch.setattr(rollups, "PARTIES_PER_TASK", share)
    customers_df = load_book(spark, tiny_data).customer_360
    assert_same_rows(collect_dicts(customers_df), expected)
    plan = get_final_plan(customers_df)
    partition_counts = re.findall(
        r"hashpartitioning\(party_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    # One repartition for the profiles and one for each of the six rollups.
    assert len(partition_counts) == 7 and len(set(partition_counts)) == 1
