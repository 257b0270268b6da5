"""Keyword scoring keeps partition sizes bounded. Summaries and questions are synthetic."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from holdfast.queries import search
from holdfast.search import keyword
from tests.support import capture_plans, assert_same_rows, collect_dicts, write_tables

SCORING_QUERIES = [
    search.hybrid_search,
    search.keyword_search,
    search.answer_context,
    search.question_answering,
]


@pytest.mark.parametrize("query", SCORING_QUERIES)
def test_few_postings_with_high_join_fanout_are_repartitioned(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path,
        interactions=[{"party_id": "P", "summary": "late claim"}] * 1_000,
        agent_questions=[{"question": "late claim"}] * 300,
    )
    plans = "".join(capture_plans(lambda: query(spark, data_dir)))
    partition_counts = re.findall(
        r"hashpartitioning\(interaction_id#\d+, (\d+)\), REPARTITION_BY_NUM", plans
    )
    assert set(partition_counts) == {"3"}


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("query", [search.answer_context, search.question_answering])
def test_ranking_input_partitions_are_bounded(spark, tmp_path, monkeypatch, query):
    data_dir = write_tables(
        tmp_path,
        interactions=[{"party_id": "P", "summary": "late claim"}] * 1_000,
        agent_questions=[{"question": "claim"}],
    )
    expected = collect_dicts(query(spark, data_dir))
    monkeypatch.setattr(keyword, "DOCUMENTS_PER_TASK", 50)
    with mock.patch.object(keyword, "_ranked", wraps=keyword._ranked) as ranked_spy:
        assert_same_rows(collect_dicts(query(spark, data_dir)), expected)
    assert max_partition_size(ranked_spy.call_args.args[0]) < 100


def test_duplicate_documents_are_combined_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(keyword, "DOCUMENTS_PER_TASK", 100)
    numbers_df = spark.range(3_000).selectExpr("IF(id < 1000, 0, id DIV 2) AS number")
    interactions_df = numbers_df.selectExpr(
        "string(number DIV 2) AS interaction_id",
        "IF(number % 3 = 0, NULL, 'P') AS party_id",
        "IF(number % 7 = 1, NULL, concat('claim ', number)) AS summary",
    )
    df_class = type(interactions_df)
    with mock.patch.object(
        df_class, "repartition", autospec=True, side_effect=df_class.repartition
    ) as spy:
        documents_df = keyword.documents(interactions_df)
    expected_df = interactions_df.filter("summary IS NOT NULL").distinct()
    assert_same_rows(collect_dicts(documents_df), collect_dicts(expected_df))
    assert max_partition_size(documents_df) < 100
    assert max_partition_size(df_class.repartition(*spy.call_args.args)) < 200
