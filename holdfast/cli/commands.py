"""CLI command handlers. Each reads its inputs, runs one job and outputs the result."""

from __future__ import annotations

from holdfast.cli.run import BadOptions, ChecksFailed, Run
from holdfast.operators import (
    action_history,
    action_reports,
    call_insights,
    portfolio,
    recommendations,
)
from holdfast.operators.households import retention_worklist
from holdfast.operators.metrics import MEASURES, metric_query
from holdfast.operators.reconcile import reconcile_columns
from holdfast.operators.timeline import recent_timeline
from holdfast.operators.validation import validate_keys
from holdfast.plans import act, layout, learn
from holdfast.plans import embed as embedding
from holdfast.plans import enrich as enrichment
from holdfast.plans import index as indexes
from holdfast.plans import serve as serving
from holdfast.plans.curate import build_curated_report, publish_curated
from holdfast.plans.layout import (
    BUNDLE_GAPS,
    CUSTOMER_360,
    ENRICHED_CALLS,
    RECOMMENDATIONS,
)
from holdfast.plans.load import export_raw, load_raw, restore_raw
from holdfast.plans.merge import (
    merge_extract,
    build_merge_report,
    refresh_after_merge,
    parse_staged_extract,
)
from holdfast.plans.nightly import run_nightly
from holdfast.plans.pages import read_customer_pages, publish_pages
from holdfast.plans.rebuild import rebuild_warehouse
from holdfast.plans.rollover import (
    run_rollover,
    build_rollover_report,
    snapshot_monitored_tables,
)
from holdfast.plans.search_sync import sync_indexes
from holdfast.plans.sync import sync_published
from holdfast.plans.views import register_views
from holdfast.queries.listing import all_queries
from holdfast.search import answers
from holdfast.sources.schemas import RAW_TABLES
from holdfast.sources.tables import ParquetTables
from holdfast.streaming import jobs
from holdfast.streaming.feeds import read_file_stream

SEARCH_METHODS = {
    "keyword": indexes.search_keywords,
    "semantic": indexes.search_meaning,
    "approximate": indexes.search_meaning_approximately,
    "hybrid": indexes.search_both,
}

# Model name -> (training job, inference job that uses the published model).
TRAINERS = {
    "themes": (learn.learn_themes, learn.predict_themes),
    "churn-weights": (learn.learn_churn_weights, learn.predict_cancellations),
    "churn-language": (learn.learn_churn_language, learn.predict_churn_language),
    "sentiment": (learn.learn_sentiment, learn.predict_sentiment),
    "embeddings": (embedding.learn_embedder, embedding.predict_embeddings),
}

STREAM_INPUTS = {
    "load": "staged_lines",
    "enrich": "interactions",
    "serve": "interactions",
    "pages": "interactions",
    "block-contacts": "interactions",
    "execute": "action_requests",
}

# Report name -> (report function, published tables it reads).
REPORTS = {
    report_fn.__name__: (report_fn, tables)
    for report_fn, *tables in (
        (portfolio.book_summary, CUSTOMER_360),
        (portfolio.portfolio_stats, CUSTOMER_360),
        (portfolio.state_premium_at_risk, CUSTOMER_360),
        (portfolio.state_churn, CUSTOMER_360),
        (portfolio.top_expected_loss, CUSTOMER_360),
        (portfolio.high_risk_renewals, CUSTOMER_360),
        (portfolio.signal_combinations, CUSTOMER_360),
        (portfolio.customer_profiles, CUSTOMER_360),
        (portfolio.loss_quantiles, CUSTOMER_360),
        (retention_worklist, CUSTOMER_360, BUNDLE_GAPS),
        (recent_timeline, layout.TIMELINE),
        (recommendations.recommended_actions, RECOMMENDATIONS),
        (recommendations.suppressed_actions, RECOMMENDATIONS),
        (action_reports.action_value_by_status, RECOMMENDATIONS),
        (action_reports.action_counts, RECOMMENDATIONS),
        (action_reports.action_value_split, RECOMMENDATIONS),
        (action_reports.supervisor_queue, RECOMMENDATIONS),
        (action_reports.suppression_audit, RECOMMENDATIONS),
        (action_reports.rule_value_forgone, RECOMMENDATIONS),
        (action_reports.customer_actions, RECOMMENDATIONS, CUSTOMER_360),
        (call_insights.enrichment_qa, ENRICHED_CALLS),
        (call_insights.intent_distribution, ENRICHED_CALLS),
        (call_insights.sentiment_trajectory, layout.CALL_SENTIMENT),
        (call_insights.competitor_exposure, ENRICHED_CALLS, CUSTOMER_360),
    )
}
# These reports rank across all customers, so the party filter must be applied after ranking.
RANKINGS = ("retention_worklist", "top_expected_loss", "high_risk_renewals")

# Audit name -> (audit function, input table the action log is checked against).
AUDITS = {
    "conduct": (action_history.action_log_audit, "interactions"),
    "outcomes": (action_history.action_outcome_report, "policies"),
}


def rebuild(run: Run) -> None:
    """Rebuild all warehouse layers from a directory of staged CSV files."""
    book = rebuild_warehouse(
        run.staged_lines(), run.tables, run.warehouse, run.now(), run.rules
    )
    run.deliver(action_reports.action_counts(book.recommendations))


def nightly(run: Run) -> None:
    """Enrich new calls, refresh customers and actions, and fail if any guardrail check fails."""
    result = run_nightly(run.book(), run.warehouse)
    print(result.to_json())
    if result.failed_checks:
        raise ChecksFailed(f"failed guardrails: {', '.join(result.failed_checks)}")


def sync(run: Run) -> None:
    """Sync all published tables with input table changes and the as-of time."""
    for table in (*RAW_TABLES, "action_log"):
        run.tables.adopt(table)
    print(sync_published(run.book(), run.warehouse))


def rollover(run: Run) -> None:
    """Advance the curated and serving tables to a new as-of time and report time-driven changes."""
    before = snapshot_monitored_tables(run.warehouse)
    run_rollover(run.book(), run.warehouse)
    changes_df = build_rollover_report(
        [before, snapshot_monitored_tables(run.warehouse)]
    )
    run.deliver(changes_df.filter("run_no = 1").drop("run_no"))


def load(run: Run) -> None:
    """Overwrite the raw tables from a directory of staged CSV files."""
    run.deliver(load_raw(run.staged_lines(), run.warehouse))


def merge(run: Run) -> None:
    """Merge a staged extract into the raw tables and refresh the published downstream tables."""
    extract = parse_staged_extract(run.staged_lines())
    before = {table: run.tables[table] for table in RAW_TABLES}
    after = merge_extract(before, extract, run.warehouse)
    refresh_after_merge(run.book(), extract, run.warehouse, run.options.embedder)
    run.deliver(build_merge_report(before, after, extract))


def validate(run: Run) -> None:
    """Validate primary and foreign keys, report the results, then fail if any check failed."""
    checks_df = run.warehouse.publish(layout.KEY_VALIDATION, validate_keys(run.tables))
    run.deliver(checks_df.orderBy("kind", "check_name"))
    if failed_count := checks_df.filter("NOT passed").count():
        raise ChecksFailed(f"failed key checks: {failed_count}")


def export(run: Run) -> None:
    """Export the raw tables as CSV files."""
    run.deliver(export_raw(run.tables, run.warehouse, run.options.compression))


def restore(run: Run) -> None:
    """Restore the raw tables from another warehouse's export or a directory of exported files."""
    restored_tables, rejects_df = restore_raw(run.options.source, run.warehouse)
    if run.options.against:
        original_tables = ParquetTables(run.spark, run.options.against)
        run.deliver(reconcile_columns(original_tables, restored_tables, rejects_df))
    else:
        run.deliver(rejects_df.groupBy("target_table", "reason").count())


def curate(run: Run) -> None:
    """Publish the curated tables."""
    run.deliver(build_curated_report(publish_curated(run.book(), run.warehouse)))


def ask_model(run: Run) -> None:
    """Fetch and store missing model replies for calls, using an LLM or the lexicon fallback."""
    calls_df = run.tables["interactions"]
    existing_replies_df = run.tables["model_replies"]
    replies_df = enrichment.fetch_model_replies(
        calls_df, existing_replies_df, run.warehouse, run.now(), run.options.model
    )
    print(f"replies stored: {replies_df.count()}")


def enrich(run: Run) -> None:
    """Parse the model replies for new calls into the enrichment store."""
    calls_df = run.tables["interactions"]
    replies_df = run.tables["model_replies"]
    added_df = enrichment.refresh_enrichment(
        calls_df, replies_df, run.warehouse, run.now()
    )
    print(enrichment.EnrichmentRun.of(added_df))


def customers(run: Run) -> None:
    """Publish the customer 360, timeline, call sentiment and bundle gap tables."""
    tables = ("customer_360", "timeline", "call_sentiment", "bundle_gaps")
    book = serving.publish_serving(run.book(), run.warehouse, *tables)
    run.deliver(portfolio.portfolio_stats(book.customer_360))


def recommend(run: Run) -> None:
    """Publish the customer 360 table, suppressions and ranked recommendations."""
    book = serving.publish_layer(run.book(), run.warehouse, ["suppressions"])
    run.deliver(action_reports.action_counts(book.recommendations))


def serve(run: Run) -> None:
    """Publish customers, timeline, bundle gaps, suppressions and actions; report the guardrails."""
    feed_tables = ["allowed_actions"] if run.options.feed else []
    book = serving.publish_layer(
        run.book(), run.warehouse, [*serving.SERVING_TABLES, *feed_tables]
    )
    run.deliver(serving.publish_guardrails(book, run.warehouse))


def pages(run: Run) -> None:
    """Publish the customer page tables, optimized for single-customer lookups."""
    publish_pages(run.book(), run.warehouse)


def page(run: Run) -> None:
    """Show the full customer page for parties given by ID or listed in a Parquet table."""
    run.deliver(read_customer_pages(run.warehouse, run.parties()))


def guardrails(run: Run) -> None:
    """Publish and show the guardrail report for the published recommendations."""
    run.deliver(serving.publish_guardrails(run.book(), run.warehouse))


def audit(run: Run) -> None:
    """Audit the action log for conduct rule violations, or for outcomes and cancellations."""
    audit_fn, table = AUDITS[run.options.subject]
    run.deliver(audit_fn(run.tables["action_log"], run.tables[table]))


def execute(run: Run) -> None:
    """Execute action requests, queue alerts, and apply cooldowns to the executed actions."""
    recommendations_df = run.warehouse.read(RECOMMENDATIONS)
    act.with_warehouse_action_log(run.tables, run.warehouse)
    requests_df = run.tables["action_requests"]
    decisions_df = act.execute_requests(
        requests_df, recommendations_df, run.warehouse, run.now()
    )
    act.queue_alerts(decisions_df, recommendations_df, run.warehouse)
    act.refresh_after_execution(run.book(), decisions_df, run.warehouse)
    run.deliver(decisions_df.groupBy("success", "error").count())


def log(run: Run) -> None:
    """Log external actions or holds, then refresh the published suppressions and actions."""
    added_df = act.log_actions_and_refresh(run.entries(), run.book(), run.warehouse)
    print(f"actions logged: {added_df.count()}")


def embed(run: Run) -> None:
    """Backfill missing call embeddings using the given embedding model, or the trained one."""
    vectors_df = embedding.backfill_vectors(
        run.book(), run.warehouse, run.options.embedder
    )
    run.deliver(vectors_df.groupBy("model").count())


def index(run: Run) -> None:
    """Add new summaries to the full-text index and rebuild the vector index."""
    indexes.refresh_term_index(run.tables["interactions"], run.warehouse)
    indexes.build_vector_index(
        embedding.get_searchable_calls(run.book(), run.warehouse), run.warehouse
    )


def sync_search(run: Run) -> None:
    """Sync both search indexes and the stored embeddings with changes to the interactions table."""
    run.tables.adopt("interactions")
    for table, sync_result in sync_indexes(
        run.book(), run.warehouse, run.options.embedder
    ).items():
        print(f"{table}: {sync_result or 'renewed from all interactions'}")


def search(run: Run) -> None:
    """Search the published indexes for the interactions most relevant to each agent question."""
    run.deliver(
        SEARCH_METHODS[run.options.method](run.tables["agent_questions"], run.warehouse)
    )


def answer(run: Run) -> None:
    """Publish an answer with citations for each agent question."""
    questions_df = run.tables["agent_questions"]
    read_table = run.warehouse.read
    hits_df = indexes.search_keywords(questions_df, run.warehouse)
    hits_df = answers.add_hit_details(
        hits_df, run.tables["interactions"], run.tables["model_replies"]
    )
    context_df = answers.answer_context(
        questions_df, hits_df, read_table(CUSTOMER_360), read_table(RECOMMENDATIONS)
    )
    answers_df = answers.answer_questions(context_df, run.options.model)
    run.deliver(run.warehouse.publish(layout.ANSWERS, answers_df))


def train(run: Run) -> None:
    """Train and publish a model."""
    train_fn, _ = TRAINERS[run.options.model_name]
    run.deliver(train_fn(run.book(), run.warehouse))


def predict(run: Run) -> None:
    """Run inference on the book of business with a published model, without retraining."""
    _, predict_fn = TRAINERS[run.options.model_name]
    run.deliver(predict_fn(run.book(), run.warehouse))


def stream(run: Run) -> None:
    """Run a streaming job on Parquet files arriving in a directory, resuming from a checkpoint."""
    options, warehouse = run.options, run.warehouse
    stream_df = read_file_stream(run.spark, options.source, STREAM_INPUTS[options.job])
    match options.job:
        case "load":
            for table in RAW_TABLES:
                run.tables.adopt(table)
            streaming_query = jobs.load_staged_lines(
                stream_df, warehouse, options.every
            )
        case "enrich":
            streaming_query = jobs.enrich_calls(
                stream_df, run.book, warehouse, options.every
            )
        case "serve":
            run.tables.adopt("interactions")
            streaming_query = jobs.refresh_serving(
                stream_df, run.book, warehouse, options.every
            )
        case "pages":
            if not options.replies:
                raise BadOptions("the pages stream needs --replies")
            run.tables.adopt("interactions")
            replies_df = read_file_stream(run.spark, options.replies, "model_replies")
            streaming_query = jobs.refresh_pages(
                stream_df, replies_df, run.book, warehouse, options.every
            )
        case "block-contacts":
            streaming_query = jobs.block_contacts(
                stream_df, run.book, warehouse, options.every
            )
        case _:
            act.with_warehouse_action_log(run.tables, warehouse)
            streaming_query = jobs.execute_actions(
                stream_df,
                lambda: warehouse.read(RECOMMENDATIONS),
                run.now,
                warehouse,
                options.every,
            )
    streaming_query.awaitTermination()


def report(run: Run) -> None:
    """Run a report on the published tables, optionally filtered by party. Ranks remain global."""
    report_fn, tables = REPORTS[run.options.name]
    if run.options.name in RANKINGS:
        run.deliver(run.of_parties(report_fn(*map(run.warehouse.read, tables))))
    else:
        run.deliver(report_fn(*map(run.published, tables)))


def show(run: Run) -> None:
    """Show a published table, optionally filtered by party."""
    run.deliver(run.published(run.options.table))


def metrics(run: Run) -> None:
    """Aggregate the published customers and recommendations by any of their columns."""
    options = run.options
    measures = {name: MEASURES[name] for name in options.measure or MEASURES}
    tables = map(run.warehouse.read, (CUSTOMER_360, RECOMMENDATIONS))
    run.deliver(metric_query(*tables, options.by or [], measures, options.where))


def sql(run: Run) -> None:
    """Run Spark SQL on the published tables, registered as views without the layer prefix."""
    register_views(run.warehouse)
    run.deliver(run.spark.sql(run.options.statement))


def compact(run: Run) -> None:
    """Compact a published table's appends and replacements into a single snapshot."""
    print(
        f"rows: {run.warehouse.compact(run.options.table, run.options.buckets).count()}"
    )


def superseded(run: Run) -> None:
    """List a published table's directories that new readers no longer need and can be deleted."""
    print(
        "".join(f"{path}\n" for path in run.warehouse.superseded(run.options.table)),
        end="",
    )


def queries(_: Run) -> None:
    """List the predefined queries."""
    lines = (
        f"{name:30}{query_fn.__doc__.splitlines()[0]}\n"
        for name, query_fn in all_queries().items()
    )
    print("".join(lines), end="")


def query(run: Run) -> None:
    """Run a predefined query directly on a directory of input tables."""
    run.deliver(all_queries()[run.options.name](run.spark, run.options.data))
