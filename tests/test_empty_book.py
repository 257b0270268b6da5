"""Tests that every query runs on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

from holdfast.queries.listing import all_queries
from tests.support import collect_dicts, write_tables

# Reports that return a fixed number of rows regardless of the input data.
FIXED_ROW_COUNTS = {
    "raw_load": 7,
    "raw_validation": 17,
    "raw_csv_export": 7,
    "raw_export_restore": 68,
    "clock_rollover": 32,
    "customer_rows_replace": 7,
    "curated_refresh": 7,
    "enrichment_refresh": 3,
    "enrichment_qa": 1,
    "guardrail_report": 5,
    "guardrail_drill": 5,
    "nightly_run": 1,
    "book_summary": 1,
    "portfolio_stats": 1,
    "action_value_split": 1,
    "churn_weight_fit": 10,
}


def test_every_query_runs_on_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path)

    def get_row_count_or_error(query):
        try:
            return len(collect_dicts(query(spark, data_dir)))
        except Exception as error:
            return str(error)[:200]

    queries = all_queries()
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = dict(zip(queries, pool.map(get_row_count_or_error, queries.values())))
    assert {
        name: result for name, result in results.items() if result
    } == FIXED_ROW_COUNTS
