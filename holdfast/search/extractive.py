"""Extractive question answering: select the relevant retrieved facts without a language model.

Each evidence item is a struct of ``label`` (the citation), ``text`` (the display text) and
``about`` (the terms matched against the question).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from holdfast.functions.expressions import evaluate_once, literal, record
from holdfast.functions.text import render, words

NO_ANSWER_MESSAGE = "Nothing on record bears on this question."

# Common words ignored during matching because they do not indicate a question's topic.
STOP_WORDS = """
    a about an and any are at be been by can did do does for from had has have how in is it many may
    much of on or our people that the their there they this to up was we were what when which who
    why with
    """.split()

# Question keywords that select the metrics for each subject.
SUBJECT_KEYWORDS = {
    "price": "price prices premium premiums rate rates discount cost".split(),
    "renewal": "renew renews renewal renewals".split(),
    "leaving": "leave leaving cancel cancellation churn risk".split(),
    "claims": "claim claims payout damage".split(),
    "payment": "payment payments bill bills debit bounced overdue".split(),
    "competitors": "competitor competitors offer offers".split(),
    "mood": "unhappy angry upset complaint complaints sentiment".split(),
    "actions": "action actions recommend recommended next".split(),
}


def source_evidence_expr(label: str, text: str, *extra_texts: str) -> str:
    """Build the evidence struct expression for a search hit, with terms from all its text fields."""
    terms = words(f"concat_ws(' ', {', '.join([text, *extra_texts])})")
    return record({"label": label, "text": text, "about": terms})


def figure_evidence_expr(
    label: str, metrics: Mapping[str, str], subjects: Mapping[str, str]
) -> str:
    """Build an evidence array expression for the ``{name: value}`` metrics that have a subject."""
    evidence_items = (
        {
            "label": literal(label),
            "text": render(
                f"{name.replace('_', ' ').capitalize()}: {{{metrics[name]}}}."
            ),
            "about": literal(SUBJECT_KEYWORDS[subject]),
        }
        for name, subject in subjects.items()
    )
    return f"array({', '.join(map(record, evidence_items))})"


def with_extracted_answer(context: DataFrame) -> DataFrame:
    """Add an ``answer`` to rows with ``question``, ``source_evidence`` and ``figure_evidence``.

    The answer quotes the sources with the highest non-zero term overlap with the question, then
    the metrics for the question's subjects. It cites exactly the evidence it quotes.
    """
    overlap = "size(array_intersect(piece.about, asked))"
    max_overlap = (
        f"greatest(array_max(transform(source_evidence, piece -> {overlap})), 1)"
    )
    top_sources = f"filter(source_evidence, piece -> {overlap} = most)"
    matching_metrics = f"filter(figure_evidence, piece -> {overlap} > 0)"
    lines = f"transform(concat({top_sources}, {matching_metrics}), p -> {render('{p.text} [{p.label}]')})"
    question_terms = f"array_except({words('question')}, {literal(STOP_WORDS)})"
    answer_expr = f"coalesce(nullif(array_join({lines}, '\\n'), ''), {literal(NO_ANSWER_MESSAGE)})"
    return (
        context.selectExpr("*", f"{evaluate_once(question_terms)} AS asked")
        .selectExpr("*", f"{max_overlap} AS most")
        .selectExpr(*context.columns, f"{answer_expr} AS answer")
    )
