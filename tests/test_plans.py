"""Physical plans avoid unnecessary scans and shuffles."""

import re
from collections import Counter
from unittest import mock

import pytest

from holdfast.plans import layout
from holdfast.plans.enrich import read_enrichment_store, refresh_enrichment
from holdfast.plans.pages import publish_pages
from holdfast.queries.inputs import load_book
from holdfast.queries.listing import all_queries
from tests.support import NOW, capture_plans, get_final_plan, settings

QUERIES = all_queries()


@pytest.fixture(autouse=True)
def full_plans_without_broadcasts(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with settings(spark, conf):
        yield


def count_table_scans(plan):
    return Counter(re.findall(r"/(\w+)\.parquet\]", plan))


def find_operators_using(column, plan):
    lines = [line for line in plan.splitlines() if f"{column}#" in line]
    return {re.search(r"[A-Z]\w+", line).group() for line in lines}


@pytest.mark.parametrize(
    "name",
    [
        "churn_scores",
        "recent_timeline",
        "account_suppressions",
        "action_scores",
        "guardrail_report",
        "callback_follow_up",
        "keyword_call_signals",
        "staged_rejects",
        "answer_context",
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, tiny_data, name):
    plan = get_final_plan(QUERIES[name](spark, tiny_data))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InArrow|InPandas", plan
    )


def test_timeline_and_suppressions_scan_each_large_table_once(spark, tiny_data):
    book = load_book(spark, tiny_data)
    for df in (book.timeline, book.suppressions):
        plan = get_final_plan(df)
        assert [
            count_table_scans(plan)[name]
            for name in ("interactions", "billing", "claims")
        ] == [1, 1, 1]
        assert "transcript_text" not in plan


def test_scoring_with_enrichment_store_skips_transcripts_and_replies(
    spark, tiny_data, warehouse
):
    book = load_book(spark, tiny_data)
    refresh_enrichment(book.interactions, book.tables["model_replies"], warehouse, NOW)
    plan = get_final_plan(
        book.using(enriched_calls=read_enrichment_store(warehouse)).customer_360
    )
    assert count_table_scans(plan)["interactions"] == 1
    assert "transcript_text" not in plan and "raw_response" not in plan


def test_customers_are_scored_with_empty_enrichment_store(
    spark, couple_data, warehouse
):
    book = load_book(spark, couple_data).using(
        enriched_calls=read_enrichment_store(warehouse)
    )
    assert [row.sig_churn_language for row in book.customer_360.collect()] == [0, 0]


def test_raw_response_is_parsed_once_and_not_shuffled(spark, tiny_data):
    plan = get_final_plan(QUERIES["ai_signals"](spark, tiny_data))
    assert plan.count("parseJson") == 1
    assert find_operators_using("raw_response", plan) <= {"FileScan", "Project"}


def test_page_tables_share_one_scan_of_model_replies(spark, couple_data, warehouse):
    with mock.patch.object(
        warehouse, "publish", wraps=warehouse.publish
    ) as publish_spy:
        publish_pages(load_book(spark, couple_data), warehouse)
    input_files = {
        call.args[0]: call.args[1].inputFiles() for call in publish_spy.call_args_list
    }
    for table in (layout.CUSTOMER_360, layout.CALL_SENTIMENT):
        assert not any("model_replies" in file for file in input_files[table])


def test_filters_are_pushed_down_to_scan(spark, tiny_data):
    assert "EqualTo(channel,WEB)" in get_final_plan(
        QUERIES["web_rollup"](spark, tiny_data)
    )
    plan = get_final_plan(QUERIES["staged_interactions"](spark, tiny_data))
    assert "EqualTo(target_table,interactions)" in plan
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan


def test_search_reads_transcripts_only_for_phone_hits(spark, tiny_data):
    plans = capture_plans(lambda: QUERIES["keyword_search"](spark, tiny_data))
    lines = [line for plan in plans for line in plan.splitlines()]
    scans = [line for line in lines if "/interactions.parquet]" in line]
    assert any("transcript_text" in line for line in scans)
    for line in scans:
        columns = set(re.findall(r"(\w+):", line.partition("ReadSchema:")[2]))
        if "transcript_text" in columns:
            assert columns == {
                "interaction_id",
                "party_id",
                "channel",
                "transcript_text",
            }
            assert "In(interaction_id" in line and "IsNotNull(channel)" in line
        else:
            assert columns <= {"interaction_id", "party_id", "topic", "summary"}


@pytest.mark.parametrize(
    "name", ["next_best_actions", "suppression_audit", "retention_worklist"]
)
def test_reports_join_quotes_to_policies_once_without_exploding_duplicates(
    spark, tiny_data, name
):
    plans = capture_plans(lambda: QUERIES[name](spark, tiny_data))
    assert sum("cheapest_quote" in plan for plan in plans) == 1
    assert not any("sequence(1, copies" in plan for plan in plans)
