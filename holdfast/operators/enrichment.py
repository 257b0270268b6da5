"""Call transcript enrichment: build LLM prompts and parse the replies into typed columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.codes import PHONE_CALL
from holdfast.functions.expressions import (
    alias_expressions,
    evaluate_once,
    null_to_false,
    literal,
    named,
)
from holdfast.functions.json_replies import (
    is_single_json_value,
    json_field,
    parse_with_checksum,
    extract_reply_body,
)
from holdfast.functions.text import truncate_text
from holdfast.operators.rollups import aggregate_by_party
from holdfast.operators.rows import rows_with, union_by_name
from holdfast.sources.schemas import SCORE_TYPE
from holdfast.sources.scratch import materialize


@dataclass(frozen=True)
class ReplyField:
    """A field of the JSON object requested from the model."""

    key: str
    data_type: str
    meaning: str
    # For nullable fields, models often return the string "null" instead of a JSON null.
    optional: bool = False

    @property
    def column(self) -> str:
        """Name of the output column for the parsed value."""
        return f"ai_{self.key}"


# Reply fields, in output column order.
REPLY_FIELDS = (
    ReplyField(
        "sentiment_score", SCORE_TYPE, "a number from 0 (worst mood) to 1 (best)"
    ),
    ReplyField("sentiment_label", "string", "NEGATIVE, NEUTRAL or POSITIVE"),
    ReplyField("primary_intent", "string", "what the caller wanted, in a few words"),
    ReplyField("churn_signal", "boolean", "true if the caller talks of leaving"),
    ReplyField("complaint_flag", "boolean", "true if the caller complains"),
    ReplyField(
        "competitor_mentioned", "string", "another insurer that is named", optional=True
    ),
    ReplyField("life_event", "string", "a change in the caller's life", optional=True),
    ReplyField(
        "promised_callback", "boolean", "true if the agent promises to call again"
    ),
    ReplyField("resolved_on_call", "boolean", "true if the matter was settled"),
    ReplyField("summary", "string", "the call in at most two sentences"),
    ReplyField("key_quote", "string", "the most telling passage, word for word"),
)

ENRICHED_COLUMNS = {
    "interaction_id": "string",
    "party_id": "string",
    "raw_response": "string",
    "parse_success": "boolean",
    **{field.column: field.data_type for field in REPLY_FIELDS},
}

MENTIONS_COMPETITOR = "ai_competitor_mentioned <> ''"

# Sentinel ID for keyword-based fallback replies. It sorts last, so other replies take precedence.
FALLBACK_REPLY_ID = 2**63 - 1

_PROMPT_INSTRUCTIONS = "\n".join(
    [
        "Read this call between an insurer and its customer.",
        "Answer with one JSON object and nothing else. Its keys are:",
        *(
            f"- {field.key}: {field.meaning}{', or null' if field.optional else ''}"
            for field in REPLY_FIELDS
        ),
        "The call:",
        "",
    ]
)


def transcribed_calls(interactions: DataFrame) -> DataFrame:
    """Return the phone calls that have a transcript, including duplicates."""
    return interactions.filter(f"{PHONE_CALL} AND transcript_text IS NOT NULL")


def deduplicate_calls(interactions: DataFrame, *columns: str) -> DataFrame:
    """Return distinct transcribed calls with their interaction ID, party ID and ``columns``."""
    return (
        transcribed_calls(interactions)
        .select("interaction_id", "party_id", *columns)
        .distinct()
    )


def filter_llm_replies(model_replies: DataFrame) -> DataFrame:
    """Return the LLM-generated replies, excluding keyword-based fallbacks."""
    return model_replies.filter(f"reply_id <> {FALLBACK_REPLY_ID}")


def get_earliest_replies(model_replies: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the earliest reply for each call, even if it is malformed."""
    aggregations = {column: f"min_by({column}, reply_id)" for column in columns}
    # The result is already partitioned by call, so a sort-merge join needs no extra shuffle of it.
    return (
        model_replies.groupBy("interaction_id").agg(*named(aggregations)).hint("merge")
    )


def pending_transcripts(interactions: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Return the calls with no reply yet, with their prompts. Malformed replies are not retried."""
    # Compare IDs first to avoid shuffling the transcripts of calls that already have a reply.
    id_dfs = [
        interactions.filter(PHONE_CALL).selectExpr(
            "interaction_id", "FALSE AS is_reply"
        ),
        model_replies.selectExpr("interaction_id", "TRUE AS is_reply"),
    ]
    pending_ids = (
        union_by_name(id_dfs)
        .groupBy("interaction_id")
        .agg(*named({"answered": "bool_or(is_reply)"}))
        .filter("NOT answered")
        .drop("answered")
    )
    calls = transcribed_calls(interactions).select(
        "interaction_id", "party_id", "transcript_text"
    )
    return (
        rows_with(calls, pending_ids)
        .dropDuplicates(["interaction_id"])
        .selectExpr(
            "*", f"concat({literal(_PROMPT_INSTRUCTIONS)}, transcript_text) AS prompt"
        )
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse ``raw_response`` into typed columns and ``parse_success``, keeping rows that fail."""
    field_exprs = {}
    for field in REPLY_FIELDS:
        value = json_field("_reply", field.key, field.data_type)
        value = f"nullif({value}, 'null')" if field.optional else value
        field_exprs[field.column] = f"IF(parse_success, {value}, NULL)"
    return (
        replies.selectExpr("*", f"{extract_reply_body('raw_response')} AS _body")
        .selectExpr("*", f"{evaluate_once(parse_with_checksum('_body'))} AS _reply")
        .selectExpr("*", f"{is_single_json_value('_reply', '_body')} AS parse_success")
        .selectExpr(*replies.columns, "parse_success", *alias_expressions(field_exprs))
    )


def enrich_calls(calls: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Inner join the output of ``deduplicate_calls`` to each call's earliest reply and parse it."""
    return parse_replies(
        calls.join(
            get_earliest_replies(model_replies, "raw_response"), "interaction_id"
        )
    )


def join_reply_fields(calls: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Return the ``enrich_calls`` rows without the raw reply, for jobs that read only a few fields.

    Replies are parsed before the shuffle, so only the fields in use are shuffled. Jobs that read
    only flags select the earliest reply without a sort; ``names_competitor`` is added for them.
    """
    columns = (
        "parse_success",
        *(field.column for field in REPLY_FIELDS),
        "names_competitor",
    )
    parsed_replies = get_earliest_replies(
        _with_competitor_flag(parse_replies(model_replies)), *columns
    )
    return calls.join(parsed_replies, "interaction_id")


def enrich_call_subset(calls: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Run ``enrich_calls`` on a small subset of calls without shuffling unrelated replies."""
    calls = materialize(calls)
    return enrich_calls(calls, rows_with(model_replies, calls.select("interaction_id")))


def ai_signals(enriched_calls: DataFrame) -> DataFrame:
    """Flag churn language and competitor mentions per party, across parsed calls of any age."""
    flags = {
        "ai_churn_language_score": "ai_churn_signal",
        "ai_competitor_mention_score": "names_competitor",
    }
    return aggregate_by_party(
        _with_competitor_flag(enriched_calls).filter("parse_success"),
        {
            name: f"CAST(bool_or({flag}) AS {SCORE_TYPE})"
            for name, flag in flags.items()
        },
    )


def transcript_previews(interactions: DataFrame, width: int = 150) -> DataFrame:
    """Return the length and a truncated preview of each transcript, across all channels."""
    previews = interactions.filter("transcript_text IS NOT NULL").selectExpr(
        "interaction_id",
        "length(transcript_text) AS transcript_chars",
        f"{truncate_text('transcript_text', width)} AS preview",
    )
    return previews.distinct()


def _with_competitor_flag(calls: DataFrame) -> DataFrame:
    if "names_competitor" in calls.columns:
        return calls
    return calls.selectExpr(
        "*", f"{null_to_false(MENTIONS_COMPETITOR)} AS names_competitor"
    )
