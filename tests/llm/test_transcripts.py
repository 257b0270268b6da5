"""Tests that ``format_conversations`` matches ``link_tool_calls`` plus ``build_transcripts``.

All conversations are synthetic test data.
"""

import pytest

from holdfast.llm.chat import format_conversations, link_tool_calls, build_transcripts
from tests.llm.corpus import LONG_TEXT, sort_null_safe
from tests.llm.test_chat import (
    MESSAGES_SCHEMA,
    TOOLS,
    make_tool_call,
    make_tool_call_message,
    result,
)
from tests.support import LARGE_DATA_CONF, settings

ROWS = [
    make_tool_call_message(
        1, 0, make_tool_call("b", "a"), make_tool_call("a"), (None, None, "{oops")
    ),
    *(
        result(1, turn, call_id)
        for turn, call_id in [(5, "a"), (None, "a"), (1, "b"), (2, "c")]
    ),
    *((None, turn, "user", str(turn), None, None) for turn in range(-3, 4)),
    *[(2, 0, "user", None, None, None)] * 2,
    (2, None, None, "", None, None),
    (2, 0, "assistant", LONG_TEXT, None, None),
    make_tool_call_message(3, 0, make_tool_call("a")),
    result(3, -1, "a"),
]


@pytest.fixture(scope="module")
def messages(spark):
    return spark.createDataFrame(ROWS, MESSAGES_SCHEMA).selectExpr(
        "*", "1 AS conversation", "1 AS part"
    )


@pytest.fixture(scope="module")
def events(messages):
    return link_tool_calls(messages, TOOLS).checkpoint()


@pytest.mark.parametrize(
    ("per_part", "parts", "limits"), [(128, 4, {}), (4, 6, LARGE_DATA_CONF)]
)
def test_short_and_long_conversations_match_transcripts_built_from_events(
    spark, messages, events, per_part, parts, limits
):
    with settings(spark, limits):
        actual = format_conversations(messages, TOOLS, per_part).collect()
    assert sort_null_safe(actual) == sort_null_safe(
        build_transcripts(events, per_part).collect()
    )
    assert len(actual) == parts


@pytest.mark.parametrize(("per_part", "sizes"), [(4, [5, 4, 2]), (None, [11])])
def test_splitting_keeps_tool_call_and_result_in_same_part(spark, per_part, sizes):
    rows = [(1, 0, "user", "Go", None, None)]
    rows += [
        row
        for n in "12345"
        for row in (
            make_tool_call_message(1, int(n), make_tool_call(n)),
            result(1, 9, n),
        )
    ]
    parts = format_conversations(
        spark.createDataFrame(rows, MESSAGES_SCHEMA), TOOLS, per_part
    ).collect()
    assert [part.n_events for part in sorted(parts)] == sizes
    assert all(part.n_calls == part.n_results for part in parts)


def test_empty_input_returns_no_rows(messages):
    assert format_conversations(messages.limit(0), TOOLS).collect() == []
