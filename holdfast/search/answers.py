"""Grounded question answering: each question's prompt contains every fact its answer may use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.expressions import literal, named, record
from holdfast.functions.text import render
from holdfast.operators.action_reports import action_counts
from holdfast.operators.churn import CHURN_MODEL
from holdfast.operators.enrichment import deduplicate_calls, enrich_calls
from holdfast.operators.keys import KeySet
from holdfast.operators.language_model import LanguageModel, complete_prompts
from holdfast.operators.portfolio import portfolio_stats
from holdfast.operators.recommendations import with_copies
from holdfast.operators.rollups import aggregate_by_party
from holdfast.operators.skew import join_skewed
from holdfast.search.extractive import (
    figure_evidence_expr,
    source_evidence_expr,
    with_extracted_answer,
)
from holdfast.sources.scratch import materialize

NO_MATCH_MESSAGE = "No interaction matched the question."

# Customer table columns required to build a prompt.
CUSTOMER_COLUMNS = (
    "tenure_years",
    "lob_count",
    "total_premium",
    "nearest_renewal_days",
    "open_claims",
    "max_claim_days_open",
    *(signal.column for signal in CHURN_MODEL.signals),
    "churn_risk_score",
    "churn_reason_codes",
)

_PROMPT_INSTRUCTIONS = (
    "An insurance agent asks the question below. Answer it from the facts that follow it."
    " Do not invent facts; if these do not settle the question, say what is missing."
    " Cite each fact that you use by the label or id in square brackets beside it."
)

_CALL_DETAIL_COLUMNS = ("ai_sentiment_label", "ai_key_quote", "ai_competitor_mentioned")

_PROFILE_FACTS = {
    "tenure in years": "tenure_years",
    "premium": "total_premium",
    "churn risk score": "churn_risk_score",
    "reason codes": "nullif(array_join(churn_reason_codes, ', '), '')",
    "days to renewal": "nearest_renewal_days",
    "open claims": "open_claims",
    "days of the oldest open claim": "max_claim_days_open",
    "lines held": "lob_count",
}

# Customer and portfolio metrics that can answer a question, mapped to their subject.
_PROFILE_SUBJECTS = {
    "premium": "price",
    "days to renewal": "renewal",
    "churn risk score": "leaving",
    "reason codes": "leaving",
    "open claims": "claims",
    "days of the oldest open claim": "claims",
    "actions": "actions",
}
_PORTFOLIO_SUBJECTS = {
    "with_rate_shock": "price",
    "high_risk": "leaving",
    "used_churn_language": "leaving",
    "with_open_claim": "claims",
    "payment_distress": "payment",
    "mentioned_competitor": "competitors",
    "negative_sentiment": "mood",
}

# Templates for the parts of a source line. Parts with a null value are omitted.
_SOURCE_TEMPLATES = (
    "{hit_rank}. [{interaction_id}] {summary}",
    "Party: {party_id}.",
    "Sentiment: {ai_sentiment_label}.",
    'Quote: "{ai_key_quote}"',
    "Competitor: {nullif(ai_competitor_mentioned, '')}.",
)


def add_hit_details(
    hits: DataFrame, interactions: DataFrame, model_replies: DataFrame
) -> DataFrame:
    """Add each hit's topic and summary, plus enrichment columns for calls with a model reply.

    Inputs are filtered to the hits before shuffling rows or parsing replies. Transcripts are read
    only to check whether a phone interaction has one.
    """
    hits = materialize(hits)
    join_keys = ["interaction_id", "party_id"]
    filter_to_hits = KeySet(hits, "interaction_id").pick
    hit_interactions = filter_to_hits(interactions)
    enriched_calls = enrich_calls(
        deduplicate_calls(hit_interactions), filter_to_hits(model_replies)
    )
    details = hit_interactions.select(*join_keys, "topic", "summary").distinct()
    details = details.join(
        enriched_calls.select(*join_keys, *_CALL_DETAIL_COLUMNS), join_keys, "left"
    )
    return join_skewed(hits, details, join_keys, "left")


def answer_context(
    questions: DataFrame,
    described_hits: DataFrame,
    customer_360: DataFrame,
    recommendations: DataFrame,
) -> DataFrame:
    """Return one row per question with its ``prompt`` and the ``source_ids`` in that prompt.

    Also includes evidence columns for ``with_extracted_answer``: the same sources, plus customer
    metrics, or portfolio metrics if the question has no ``party_id``.
    """
    stats = portfolio_stats(customer_360)
    metrics = {name: name for name in stats.columns}
    evidence_expr = figure_evidence_expr("PORTFOLIO", metrics, _PORTFOLIO_SUBJECTS)
    portfolio = stats.selectExpr(
        record({"text": _format_facts(metrics), "evidence": evidence_expr})
    )
    count_text_expr = render("{action_name}, {status}: {action_rows}")
    action_summary = action_counts(recommendations).agg(
        expr(_joined(count_text_expr, "; "))
    )

    with_sources = questions.join(
        _aggregate_sources(described_hits), "question_id", "left"
    )
    profiles = _build_customer_profiles(questions, customer_360, recommendations)
    context = join_skewed(with_sources, profiles, ["party_id"], "left").withColumns(
        {"portfolio": portfolio.scalar(), "counts": action_summary.scalar()}
    )
    sections = (
        f"coalesce(sources, {literal(NO_MATCH_MESSAGE)})",
        render("[PROFILE] {profile}"),
        render("[PORTFOLIO] {portfolio.text}"),
        render("[ACTIONS] {counts}"),
    )
    prompt_expr = render(
        f"{_PROMPT_INSTRUCTIONS}\n\nQuestion: {{question}}\n\n{{facts}}"
    )
    facts_expr = f"concat_ws('\\n\\n', {', '.join(sections)})"
    return context.selectExpr("*", f"{facts_expr} AS facts").selectExpr(
        "question_id",
        "party_id",
        "coalesce(source_ids, array()) AS source_ids",
        "profile IS NOT NULL AS has_profile",
        "churn_risk_score",
        "coalesce(action_rows, 0) AS action_rows",
        f"{prompt_expr} AS prompt",
        "question",
        "coalesce(source_evidence, array()) AS source_evidence",
        "coalesce(IF(party_id IS NULL, portfolio.evidence, figures), array()) AS figure_evidence",
    )


def answer_questions(
    context: DataFrame, model: LanguageModel | None = None
) -> DataFrame:
    """Answer each question from ``answer_context`` and list the sources that the answer cites.

    If no model is given, falls back to an extractive answer built from the relevant facts.
    """
    question_columns = ("question_id", "party_id", "question", "source_ids")
    if model is None:
        answers = with_extracted_answer(context).select(*question_columns, "answer")
    else:
        answers = materialize(
            complete_prompts(
                context.select(*question_columns, "prompt"), model, "answer"
            )
        )
    cited_ids_expr = "filter(source_ids, id -> contains(answer, concat('[', id, ']')))"
    return answers.selectExpr("*", f"{cited_ids_expr} AS cited_ids")


def _aggregate_sources(hits: DataFrame) -> DataFrame:
    line_expr = f"concat_ws(' ', {', '.join(map(render, _SOURCE_TEMPLATES))})"
    evidence_expr = source_evidence_expr(
        "interaction_id", "summary", *_CALL_DETAIL_COLUMNS
    )
    source_struct = f"struct(hit_rank, interaction_id, {line_expr} AS line, {evidence_expr} AS evidence)"
    sorted_sources = f"sort_array(collect_list({source_struct}))"
    aggregates = {
        "source_ids": f"{sorted_sources}.interaction_id",
        "sources": f"array_join({sorted_sources}.line, '\\n')",
        "source_evidence": f"{sorted_sources}.evidence",
    }
    return hits.groupBy("question_id").agg(*named(aggregates))


def _build_customer_profiles(
    questions: DataFrame, customers: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Build a text profile for each customer referenced by a question. Actions are deduplicated
    by name and status."""
    filter_to_parties = KeySet(questions, "party_id").pick
    rule_names_expr = _joined("suppression_rule_name", " and ")
    actions = (
        filter_to_parties(with_copies(recommendations))
        .groupBy("party_id", "action_name", "status")
        .agg(*named({"rows": "sum(copies)", "rules": f"nullif({rule_names_expr}, '')"}))
    )
    action_expr = render("{action_name} ({concat_ws(' by ', status, rules)})")
    actions_by_party = aggregate_by_party(
        actions, {"action_rows": "sum(rows)", "actions": _joined(action_expr, ", ")}
    )
    facts = {"customer": "party_id", **_PROFILE_FACTS, "actions": "actions"}
    return (
        filter_to_parties(customers)
        .join(actions_by_party, "party_id", "left")
        .selectExpr(
            *("party_id", "churn_risk_score", "action_rows"),
            f"{_format_facts(facts)} AS profile",
            f"{figure_evidence_expr('PROFILE', facts, _PROFILE_SUBJECTS)} AS figures",
        )
    )


def _format_facts(facts: dict[str, str]) -> str:
    templates = (
        f"{name}: {{coalesce(string({value}), 'none')}}"
        for name, value in facts.items()
    )
    return render("; ".join(templates))


def _joined(text: str, separator: str) -> str:
    """Build an aggregate expression that concatenates a group's distinct strings in sorted order."""
    return f"array_join(sort_array(collect_set({text})), {literal(separator)})"
