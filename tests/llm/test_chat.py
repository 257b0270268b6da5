"""Tests for linking, ordering, validating and canonically serializing tool calls and results.

All conversations are synthetic.
"""

import json
import random
from collections import defaultdict

import pytest

from holdfast.llm.chat import link_tool_calls, build_transcripts
from holdfast.llm.json_schema import schema_errors
from tests.llm.corpus import LONG_TEXT
from tests.support import LARGE_DATA_CONF, settings

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    "tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string"
)
TOOLS = {"any": {}, "weather": {"type": "object", "required": ["city"]}}
ORDER_SCHEMA = {
    "type": "object",
    "required": ["count"],
    "additionalProperties": False,
    "properties": {
        "count": {"type": "integer", "minimum": 1, "exclusiveMaximum": 10},
        "code": {"type": ["string", "null"], "pattern": "^[A-Z]+$", "maxLength": 3},
        "unit": {"enum": ["kg", 1, None]},
        "grid": {
            "maxItems": 2,
            "items": {"type": "array", "items": {"type": "boolean"}},
        },
        "o'dd.key": {"additionalProperties": {"type": "number"}},
    },
}
ORDER_CASES = {
    '{"count": 2.0, "code": null, "unit": 1, "grid": [[true], []]}': [],
    "{}": ["$.count: required"],
    "[1]": ["$: type"],
    '{"count": null}': ["$.count: type"],
    '{"count": "3"}': ["$.count: type"],
    '{"count": 0.5}': ["$.count: type", "$.count: minimum"],
    '{"count": 10, "other": 1}': [
        "$: additionalProperties",
        "$.count: exclusiveMaximum",
    ],
    '{"count": 1, "code": "abcd"}': ["$.code: maxLength", "$.code: pattern"],
    '{"count": 1, "unit": "1"}': ["$.unit: enum"],
    '{"count": 1, "grid": [[], [], []]}': ["$.grid: maxItems"],
    '{"count": 1, "grid": [[0], 1]}': ["$.grid[][]: type", "$.grid[]: type"],
    """{"count": 1, "o'dd.key": {"a": 1, "b": "x"}}""": ["$.o'dd.key.*: type"],
}
TRIP_SCHEMA = {
    "$defs": {
        "Place/Stop": {"type": "object", "required": ["city"], "maxProperties": 2}
    },
    "minProperties": 1,
    "properties": {
        "to": {"$ref": "#/$defs/Place~1Stop"},
        "via": {"anyOf": [{"$ref": "#/$defs/Place~1Stop"}, {"type": "null"}]},
        "seats": {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]},
        "fare": {"allOf": [{"multipleOf": 0.01}, {"not": {"const": 0}}]},
        "at": {"prefixItems": [{"type": "number"}, {"const": "N"}], "items": False},
        "tags": {"uniqueItems": True, "items": True},
    },
}
TRIP_CASES = {
    '{"to": {"city": "x"}, "via": null, "seats": 4, "fare": 0.07, "at": [1, "N"]}': [],
    '{"via": {"city": "x"}, "tags": [1, "1", null], "at": []}': [],
    "{}": ["$: minProperties"],
    '{"to": {"a": 1, "b": 2, "c": 3}}': ["$.to: maxProperties", "$.to.city: required"],
    '{"via": {}}': ["$.via: anyOf"],
    '{"seats": 5}': ["$.seats: oneOf"],
    '{"seats": 6}': ["$.seats: oneOf"],
    '{"fare": 0.075}': ["$.fare: multipleOf"],
    '{"fare": 0.0}': ["$.fare: not"],
    '{"at": ["1", "S", 3]}': ["$.at[0]: type", "$.at[1]: const", "$.at[]: not"],
    '{"tags": [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}]}': ["$.tags: uniqueItems"],
}


def make_tool_call(call_id, *deps):
    return call_id, "any", json.dumps({"inputs": [{"$result": dep} for dep in deps]})


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"from {call_id}", None, call_id


def group_by_conversation(events_df):
    events_by_conv = defaultdict(list)
    for event in sorted(events_df.collect(), key=lambda event: event.position):
        assert event.position == len(events_by_conv[event.conv_id])
        events_by_conv[event.conv_id].append(event)
    return events_by_conv


def link_conversations(spark, *rows):
    return group_by_conversation(
        link_tool_calls(spark.createDataFrame(list(rows), MESSAGES_SCHEMA), TOOLS)
    )


def test_schema_errors_report_path_and_keyword(spark):
    input_df = spark.createDataFrame([(text,) for text in ORDER_CASES], "text string")
    errors_df = input_df.selectExpr(
        "text", schema_errors("parse_json(text)", ORDER_SCHEMA)
    )
    assert dict(errors_df.collect()) == ORDER_CASES
    with pytest.raises(ValueError, match="oneOf"):
        schema_errors("value", {"items": {"oneOf": []}})


def test_schema_validation_supports_composition_and_refs(spark):
    input_df = spark.createDataFrame([(text,) for text in TRIP_CASES], "text string")
    errors_df = input_df.selectExpr(
        "text", schema_errors("parse_json(text)", TRIP_SCHEMA)
    )
    assert dict(errors_df.collect()) == TRIP_CASES


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ({"anyOf": [{"contains": {}}]}, "contains"),
        ({"items": {"$ref": "#"}}, "recursive"),
        ({"$ref": "#/$defs/Absent"}, "names nothing"),
        ({"$ref": "other.json#/title", "title": "x"}, "names nothing"),
    ],
)
def test_rejects_unsupported_schema(schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        schema_errors("value", schema)


def test_serializes_conversation_as_canonical_json(spark):
    arguments = '{ "units": {"z": 1.50, "a": [true, null]},\n "city": "Z\\u00fcrich" }'
    rows = [
        result(1, 9, "c1"),
        (1, 2, "assistant", "Sunny.", None, None),
        (1, 1, "assistant", "Checking.", [("c1", "weather", arguments)], None),
        (1, 0, "user", 'Is it "warm"?\n', None, None),
    ]
    (row,) = build_transcripts(
        link_tool_calls(spark.createDataFrame(rows, MESSAGES_SCHEMA), TOOLS)
    ).collect()
    tool_call = {"id": "c1", "name": "weather", "arguments": json.loads(arguments)}
    messages = [
        {"role": "user", "content": 'Is it "warm"?\n'},
        {"role": "assistant", "content": "Checking."},
        {"role": "assistant", "tool_call": tool_call},
        {"role": "tool", "tool_call_id": "c1", "name": "weather", "content": "from c1"},
        {"role": "assistant", "content": "Sunny."},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert row == (
        1,
        0,
        5,
        1,
        1,
        [],
        json.dumps({"messages": messages}, **json_options),
    )


def test_sorts_calls_topologically_in_random_dags(spark):
    rng, rows, deps = random.Random(0), [], {}
    for conv_id in range(30):
        ids = [f'c"{index}' for index in range(rng.randint(1, 9))]
        for index, call_id in enumerate(ids):
            deps[conv_id, call_id] = rng.sample(
                ids[:index], rng.randint(0, min(index, 2))
            )
            rows.append(result(conv_id, rng.randint(0, 500), call_id))
        rng.shuffle(ids)
        rows.append(
            make_tool_call_message(
                conv_id, 7, *(make_tool_call(i, *deps[conv_id, i]) for i in ids)
            )
        )
    for conv_id, events in link_conversations(spark, *rows).items():
        completed = set()
        for call_event, result_event in zip(events[::2], events[1::2], strict=True):
            assert (call_event.kind, result_event.kind) == ("call", "result")
            assert result_event.call_id == call_event.call_id
            assert (
                set(deps.pop((conv_id, call_event.call_id))) <= completed
                and not call_event.problems
            )
            completed.add(call_event.call_id)
    assert not deps


def test_orders_calls_and_flags_cycles_across_rows_and_turns(spark):
    rng, rows, graphs = random.Random(1), [], {}
    for conv_id in range(120):
        ids = [f"c{index}" for index in range(rng.randint(2, 6))]
        candidate_deps = (
            ids if conv_id % 3 == 0 else ids[:index] for index in range(len(ids))
        )
        sampled_deps = (
            rng.sample(pool, rng.randint(0, len(pool[:2]))) for pool in candidate_deps
        )
        deps = dict(zip(ids, sampled_deps))
        message_keys = {
            call_id: (rng.randint(0, 2), rng.randint(0, 1)) for call_id in ids
        }
        for key in set(message_keys.values()):
            calls = (
                make_tool_call(i, *deps[i]) for i in ids[::-1] if message_keys[i] == key
            )
            rows.append(make_tool_call_message(conv_id, 2 * key[0], *calls))
        rows += [result(conv_id, rng.randint(0, 9), call_id) for call_id in ids]
        rows += [(conv_id, turn, "user", "next", None, None) for turn in (1, 3)]
        graphs[conv_id] = deps, message_keys

    for conv_id, events in link_conversations(spark, *rows).items():
        deps, message_keys = graphs.pop(conv_id)
        reachable = {call_id: set(dep_ids) for call_id, dep_ids in deps.items()}
        for _ in deps:
            reachable = {
                i: nodes.union(*(reachable[j] for j in nodes))
                for i, nodes in reachable.items()
            }
        cyclic, completed, turn = {i for i in reachable if i in reachable[i]}, set(), 0
        for event, next_event in zip(events, events[1:]):
            turn += event.kind == "message"
            if event.kind == "call":
                calls = event.call_id
                assert (next_event.kind, next_event.call_id) == ("result", calls)
                assert turn == max(
                    message_keys[i][0] for i in {calls, *reachable[calls]}
                )
                if "dependency_cycle" in event.problems:
                    assert cyclic & reachable[calls]
                else:
                    assert calls not in cyclic and set(deps[calls]) <= completed
                completed.add(calls)
        assert completed == deps.keys()
    assert not graphs


def test_normalizes_numbers_and_preserves_strings(spark):
    arguments = '[1e2, 100, 100.0, 1E+7, 10000000, -2.50e-3, -0.0025, "1e2 \\" 3e4"]'
    (event,) = link_conversations(
        spark, make_tool_call_message(1, 0, ("a", "any", arguments))
    )[1]
    assert '[100,100,100,10000000,10000000,-0.0025,-0.0025,"1e2 \\" 3e4"]' in event.json


def test_reports_all_problems_without_dropping_events(spark):
    conversations = link_conversations(
        spark,
        make_tool_call_message(
            1,
            0,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "later"),
            make_tool_call("d", "nowhere"),
        ),
        *(result(1, 1, call_id) for call_id in ("a", "b", "c", "d", "later", "later")),
        make_tool_call_message(1, 2, make_tool_call("later", "d")),
        make_tool_call_message(
            2, 0, ("a", "weather", "{oops"), ("b", "weather", None), (None, None, "1")
        ),
        *(result(2, 1, call_id) for call_id in ("a", "b", "c")),
        *(make_tool_call_message(3, turn, make_tool_call("a")) for turn in (0, 2)),
        *(result(3, turn, "a") for turn in (1, 3)),
    )
    problems = {
        k: [(e.call_id, *e.problems) for e in events]
        for k, events in conversations.items()
    }
    assert problems[1] == [
        *(("d", "unknown_dependency"), ("d",)),
        *(("a", "dependency_cycle"), ("a",), ("b", "dependency_cycle"), ("b",)),
        *(("later",), ("later", "duplicate_result"), ("later", "duplicate_result")),
        *(("c", "forward_dependency"), ("c",)),
    ]
    assert problems[2] == [
        *(("a", "invalid_json"), ("a",), ("b", "$.city: required"), ("b",)),
        *(
            (None, "missing_call_id", "unknown_tool", "missing_result"),
            ("c", "orphan_result"),
        ),
    ]
    assert json.loads(conversations[2][0].json)["tool_call"]["arguments"] == "{oops"
    assert [(e.turn, *e.problems) for e in conversations[3]] == [
        (n, "duplicate_call_id") for n in range(4)
    ]


def test_flags_long_cycle_without_blocking_independent_calls(spark):
    cycle = [make_tool_call(f"c{i}", f"c{(i + 1) % 1500}") for i in range(1500)]
    first, *others = link_conversations(
        spark, make_tool_call_message(1, 0, *cycle, make_tool_call("free"))
    )[1]
    assert (first.call_id, first.problems) == ("free", ["missing_result"])
    assert [event.problems for event in others] == [
        ["dependency_cycle", "missing_result"]
    ] * 1500


def test_splits_skewed_conversation_into_ordered_parts(spark):
    turns = [(0, turn) for turn in range(-100, 900)] + [(n, 0) for n in range(1, 2000)]
    rows = [(conv_id, turn, "user", str(turn), None, None) for conv_id, turn in turns]
    with settings(spark, LARGE_DATA_CONF):
        events_df = link_tool_calls(spark.createDataFrame(rows, MESSAGES_SCHEMA), {})
        parts = (
            build_transcripts(events_df, 300)
            .filter("conv_id = 0")
            .orderBy("part")
            .collect()
        )
    assert [part.n_events for part in parts] == [300, 300, 300, 100]
    texts = [
        message["content"]
        for part in parts
        for message in json.loads(part.json)["messages"]
    ]
    assert texts == [str(turn) for turn in range(-100, 900)]


def test_assigns_positions_to_edge_case_rows_without_tool_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "assistant", LONG_TEXT),
        *[(1, 0, "user", None)] * 2,
        (None, 1, None, ""),
        (None, 0, "tool", "stray"),
    ]
    clashing_columns = (
        f"1 AS {name}"
        for name in ("json", "place", "link", "kind", "calls", "position")
    )
    df = spark.createDataFrame(
        rows, "conv_id bigint, turn int, role string, text string"
    )
    conversations = group_by_conversation(
        link_tool_calls(df.selectExpr("*", *clashing_columns), TOOLS)
    )
    assert [json.loads(event.json)["content"] for event in conversations[1]] == [
        "",
        "",
        LONG_TEXT,
        "last",
    ]
    assert [event.problems for event in conversations[None]] == [
        ["orphan_result"],
        ["unknown_role"],
    ]
    assert conversations[None][1].json == '{"content":"","role":null}'


def test_empty_input_produces_no_events(spark):
    assert link_conversations(spark) == {}
