"""Keyword-based call signal extraction, for use when no language model is available.

Keyword matching misses irony, negation and paraphrase, so it is only a less accurate fallback.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    alias_expressions,
    any_of,
    first_matching_label,
    record,
)
from holdfast.functions.text import (
    count_phrases,
    first_sentence,
    has_phrase,
    filter_phrase_words,
    truncate_text,
    first_sentence_containing,
    words,
)
from holdfast.operators.enrichment import REPLY_FIELDS, transcribed_calls
from holdfast.sources.schemas import SCORE_TYPE


@dataclass(frozen=True)
class Lexicon:
    """Keywords and phrases for each signal. Single-valued signals use the first listed match."""

    positive: Sequence[str] = ("thanks", "great", "helpful", "pleased", "glad")
    negative: Sequence[str] = ("upset", "awful", "angry", "terrible", "unacceptable")
    intents: Sequence[str] = ("cancel", "renewal", "damage", "instalment", "cover")
    churn: Sequence[str] = ("cancel", "switch", "leaving")
    complaint: Sequence[str] = ("complaint", "unacceptable")
    competitors: Sequence[str] = (
        "brindlewick",
        "tolvane",
        "quorrel",
        "vexmoor",
        "halbrisk",
        "zéphrane",
    )
    life_events: Sequence[str] = ("wedding", "baby", "moving", "retirement")
    callback: Sequence[str] = ("call you back",)
    resolved: Sequence[str] = ("settled",)


LEXICON = Lexicon()

_SENTIMENT_LABELS = {
    "NEGATIVE": "sentiment_score < 0.35",
    "NEUTRAL": "sentiment_score < 0.65",
    "POSITIVE": "TRUE",
}


def keyword_call_signals(
    interactions: DataFrame, lexicon: Lexicon = LEXICON
) -> DataFrame:
    """Extract signals from every transcribed call without shuffling the transcripts."""
    calls = transcribed_calls(interactions).select(
        "interaction_id", "party_id", "transcript_text"
    )
    return _with_keyword_signals(calls, lexicon).drop("transcript_text").distinct()


def keyword_replies(calls: DataFrame, lexicon: Lexicon = LEXICON) -> DataFrame:
    """Build a ``raw_response`` in the model's JSON format from each call's ``transcript_text``."""
    response_fields = {field.key: field.key for field in REPLY_FIELDS}
    response_fields["summary"] = truncate_text("transcript_text", 150)
    return _with_keyword_signals(
        calls.select("interaction_id", "transcript_text"), lexicon
    ).selectExpr(
        "interaction_id",
        f"to_json({record(response_fields)}, map('ignoreNullFields', 'false')) AS raw_response",
    )


def _with_keyword_signals(calls: DataFrame, lexicon: Lexicon) -> DataFrame:
    def contains_any(phrases: Sequence[str]) -> str:
        return any_of(has_phrase("_said", "_known", phrase) for phrase in phrases)

    def first_match(phrases: Sequence[str]) -> str:
        return first_matching_label(
            {phrase: has_phrase("_said", "_known", phrase) for phrase in phrases}
        )

    positive_count = count_phrases("_said", "_known", lexicon.positive)
    negative_count = count_phrases("_said", "_known", lexicon.negative)
    score = f"CAST(least(greatest(0.5 + 0.2 * (({positive_count}) - ({negative_count})), 0), 1) AS {SCORE_TYPE})"
    lexicon_words = filter_phrase_words(
        "_said", (phrase for phrases in astuple(lexicon) for phrase in phrases)
    )
    risk_phrases = [*lexicon.churn, *lexicon.complaint]
    risk_quote = f"IF({contains_any(risk_phrases)}, {first_sentence_containing('transcript_text', risk_phrases)}, NULL)"
    signals = {
        "sentiment_label": first_matching_label(_SENTIMENT_LABELS),
        "primary_intent": first_match(lexicon.intents),
        "churn_signal": contains_any(lexicon.churn),
        "complaint_flag": contains_any(lexicon.complaint),
        "competitor_mentioned": first_match(lexicon.competitors),
        "life_event": first_match(lexicon.life_events),
        "promised_callback": contains_any(lexicon.callback),
        "resolved_on_call": contains_any(lexicon.resolved),
        "key_quote": f"coalesce({risk_quote}, {first_sentence('transcript_text')})",
    }
    return (
        calls.selectExpr("*", f"{words('transcript_text')} AS _said")
        .selectExpr("*", f"{lexicon_words} AS _known")
        .selectExpr("*", f"{score} AS sentiment_score")
        .selectExpr(*calls.columns, "sentiment_score", *alias_expressions(signals))
    )
