"""Tests for fetching and parsing model replies. All calls and replies are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from holdfast.learning.transcripts import build_churn_language_examples
from holdfast.operators import enrichment
from holdfast.operators.keyword_signals import Lexicon, keyword_call_signals
from holdfast.operators.language_model import complete_prompts
from holdfast.plans import layout
from holdfast.plans.enrich import (
    EnrichmentRun,
    read_all_replies,
    fetch_model_replies,
    read_enrichment_store,
    refresh_enrichment,
)
from holdfast.queries import calls
from holdfast.queries.statements import statement
from tests.support import (
    NOW,
    Stopped,
    collect_by_key,
    read_rows,
    collect_dicts,
    run_sql,
    stop_before_commit,
    table,
)


def parse_raw_replies(spark, replies, *columns):
    replies_df = table(
        spark, "model_replies", *({"raw_response": reply} for reply in replies)
    )
    return collect_by_key(
        enrichment.parse_replies(replies_df), "raw_response", *columns
    )


def make_phone_calls(spark, *transcripts):
    rows = [
        {
            "interaction_id": text,
            "party_id": "P",
            "channel": "PHONE",
            "transcript_text": text,
        }
        for text in transcripts
    ]
    return table(spark, "interactions", *rows)


def test_reply_body_must_be_exactly_one_json_value(spark):
    valid_json = '{"summary": "s"}'
    expected = {
        f" \n{valid_json}\t": (True, "s"),
        f"🙂 So:\n```json\n{valid_json}\n```\nDone. ```more```": (True, "s"),
        f"```{valid_json}```": (True, "s"),
        f"```other``` then ```json{valid_json}```": (True, "s"),
        f"[{valid_json}]": (True, None),
        "null": (True, None),
        f"```json {valid_json}": (False, None),
        f"```JSON {valid_json}```": (False, None),
        f"{valid_json} and so on": (False, None),
        f"{valid_json},1": (False, None),
        f"{valid_json}] rest": (False, None),
        valid_json[:-1]: (False, None),
        '{"summary": "s",}': (False, None),
        '{"summary": "s", "deep": {"k": 1, "k": 2}}': (False, None),
        '{"summary": NaN}': (False, None),
        "": (False, None),
        None: (False, None),
    }
    assert parse_raw_replies(spark, expected, "parse_success", "ai_summary") == expected


@pytest.mark.parametrize(
    ("key", "conversions"),
    [
        (
            "sentiment_score",
            [(0.12345, Decimal("0.1235")), ("0.5", 0.5), (1e-9, 0), (1, 1)]
            + [
                (invalid_value, None)
                for invalid_value in (85, 9.99995, "low", True, [1], None)
            ],
        ),
        (
            "churn_signal",
            [(True, True), ("true", True), ("false", False), ("yes", None), (2, None)],
        ),
        (
            "life_event",
            [
                ("null", None),
                ("NULL", "NULL"),
                ("", ""),
                (3, "3"),
                (["a", 1], '["a",1]'),
            ],
        ),
        ("summary", [("null", "null"), (' "é" ', ' "é" '), (False, "false")]),
    ],
)
def test_values_are_cast_or_set_to_null(spark, key, conversions):
    expected = {
        json.dumps({key: raw_value}): parsed_value
        for raw_value, parsed_value in conversions
    }
    assert parse_raw_replies(spark, expected, f"ai_{key}") == expected


def test_prompt_lists_every_key_and_ends_with_full_transcript(spark):
    long_transcript = "word " * 30_000
    replies_df = table(spark, "model_replies", {"interaction_id": "answered"})
    calls_df = make_phone_calls(spark, long_transcript, long_transcript, "", "answered")
    pending_df = enrichment.pending_transcripts(calls_df, replies_df)
    prompts = collect_by_key(pending_df, "transcript_text", "prompt")
    assert prompts.keys() == {long_transcript, ""}
    assert prompts[long_transcript].endswith(long_transcript)
    assert all(field.key in prompts[""] for field in enrichment.REPLY_FIELDS)


def test_model_is_prompted_once_per_call(spark, warehouse):
    prompt_count = spark.sparkContext.accumulator(0)

    def model(prompts):
        prompt_count.add(len(prompts))
        return [
            '{"churn_signal": true}' if p.endswith("leaving") else None for p in prompts
        ]

    calls_df = make_phone_calls(spark, "leaving", "leaving", "mumble")
    source_replies_df = table(spark, "model_replies")
    for _ in range(2):
        fetch_model_replies(calls_df, source_replies_df, warehouse, NOW, model)
    assert prompt_count.value == 2

    replies_df = read_all_replies(source_replies_df, warehouse)
    added_df = refresh_enrichment(calls_df, replies_df, warehouse, NOW)
    assert collect_by_key(
        added_df, "interaction_id", "ai_churn_signal", "processed_at"
    ) == {
        "leaving": (True, NOW),
        "mumble": (None, NOW),
    }
    assert EnrichmentRun.of(added_df) == EnrichmentRun(2, 1, "WARNING")
    rerun_df = refresh_enrichment(calls_df, replies_df, warehouse, NOW)
    assert EnrichmentRun.of(rerun_df) == EnrichmentRun(0, 0, "OK")


def test_retried_task_stores_each_reply_once(spark, warehouse):
    def flaky_model(prompts):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")
        return ["{}"] * len(prompts)

    call_ids = [f"call {i}" for i in range(100)]
    calls_df = make_phone_calls(spark, *call_ids)
    source_replies_df = table(spark, "model_replies")
    stored_df = fetch_model_replies(
        calls_df, source_replies_df, warehouse, NOW, flaky_model
    )
    assert sorted(
        collect_by_key(stored_df, "reply_id", "interaction_id").values()
    ) == sorted(call_ids)


def test_model_replies_supersede_lexicon_fallback(spark, warehouse):
    calls_df = make_phone_calls(spark, "I will cancel", "Hi")
    source_replies_df = table(spark, "model_replies")

    def refresh_and_collect_signals():
        refresh_enrichment(
            calls_df, read_all_replies(source_replies_df, warehouse), warehouse, NOW
        )
        return collect_by_key(
            read_enrichment_store(warehouse), "interaction_id", "ai_churn_signal"
        )

    assert [
        fetch_model_replies(calls_df, source_replies_df, warehouse, NOW).count()
        for _ in range(2)
    ] == [2, 0]
    assert refresh_and_collect_signals() == {"I will cancel": True, "Hi": False}
    replies_df = read_all_replies(source_replies_df, warehouse)
    assert (
        build_churn_language_examples(calls_df, replies_df, NOW)
        .filter("label IS NOT NULL")
        .isEmpty()
    )

    def inverted_model(prompts):
        return [
            json.dumps({"churn_signal": prompt.endswith("Hi")}) for prompt in prompts
        ]

    assert (
        fetch_model_replies(
            calls_df, replies_df, warehouse, NOW, inverted_model
        ).count()
        == 2
    )
    assert refresh_and_collect_signals() == {"I will cancel": False, "Hi": True}


def test_failed_job_preserves_committed_batches(spark, warehouse):
    call_ids = [f"call {i}" for i in range(50)]
    calls_df = make_phone_calls(spark, *call_ids)
    source_replies_df = table(spark, "model_replies")

    def fetch_replies():
        return fetch_model_replies(
            calls_df, source_replies_df, warehouse, NOW, lambda p: ["{}"] * len(p), 20
        )

    with stop_before_commit(layout.MODEL_REPLIES, after=1), pytest.raises(Stopped):
        fetch_replies()
    committed_count = read_all_replies(source_replies_df, warehouse).count()
    assert 0 < committed_count < 30 and fetch_replies().count() == 50 - committed_count
    stored = collect_by_key(
        read_all_replies(source_replies_df, warehouse), "reply_id", "interaction_id"
    )
    assert sorted(stored.values()) == sorted(call_ids)


def test_reply_count_mismatch_fails_job(spark):
    prompts_df = spark.range(3, numPartitions=1).selectExpr("id", "'hello' AS prompt")
    with pytest.raises(PythonException, match="1 replies came back for 3 prompts"):
        complete_prompts(prompts_df, lambda prompts: ["only one"], "reply").collect()


def test_lexicon_fallback_returns_model_format_for_pending_calls(spark, hostile_data):
    pending = run_sql(hostile_data, statement("pending_transcripts"))
    signals = run_sql(hostile_data, statement("keyword_call_signals"))
    signals = {row.pop("interaction_id"): row for row in signals}
    replies = collect_by_key(
        calls.transcript_model_extraction(spark, hostile_data), "interaction_id"
    )
    assert replies and replies.keys() == {call["interaction_id"] for call in pending}
    for call_id, reply in replies.items():
        del signals[call_id]["party_id"]
        assert {key: reply[f"ai_{key}"] for key in signals[call_id]} == signals[call_id]


def test_key_quotes_are_verbatim(spark, hostile_data):
    interactions = read_rows(hostile_data, "interactions")
    transcripts = {
        row["interaction_id"]: row["transcript_text"] for row in interactions
    }
    for row in collect_dicts(calls.keyword_call_signals(spark, hostile_data)):
        assert row["key_quote"] in transcripts[row["interaction_id"]]


def test_detects_and_quotes_signal_at_end_of_long_transcript(spark):
    long_transcript = (
        "on and on " * 20_000 + "about cancellations. So I will CANCEL now! Bye."
    )
    signals_df = keyword_call_signals(
        make_phone_calls(spark, long_transcript, "Hello there. Bye.")
    )
    assert collect_by_key(signals_df, "key_quote", "churn_signal") == {
        "So I will CANCEL now!": True,
        "Hello there.": False,
    }


def test_lexicon_supports_phrases_and_empty_lists(spark):
    lexicon = Lexicon(
        positive=["well done"], negative=[], churn=[], competitors=["O'Dell Mutual"]
    )
    calls_df = make_phone_calls(
        spark, "Well done, well done! Done well? o'dell  mutual"
    )
    columns = ("competitor_mentioned", "sentiment_score", "churn_signal")
    signals = collect_by_key(keyword_call_signals(calls_df, lexicon), *columns)
    assert signals == {"O'Dell Mutual": (Decimal("0.9"), False)}


def test_previews_truncate_at_last_space(spark):
    expected = {
        "ab cd": "ab cd",
        "a b cde": "a b...",
        "🙂\nbcdef": "🙂\nbcd...",
        " abcdef": "...",
    }
    previews_df = enrichment.transcript_previews(
        make_phone_calls(spark, *expected), width=5
    )
    assert collect_by_key(previews_df, "interaction_id", "preview") == expected
