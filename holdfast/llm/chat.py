"""Format logged conversations with tool calls as canonical JSON, using only Spark SQL.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may also have ``tool_calls``, a list
of ``(id, name, arguments)`` whose arguments are JSON text. Anywhere in the arguments,
``{"$result": "<id>"}`` references the result of another call. A result is a message with a
``tool_call_id``, or with the role ``tool``.

Logs list calls in arbitrary order and results in arrival order. This module joins calls to results
by id and sorts them topologically: calls follow their message, each call follows the calls whose
results it uses, and each result follows its call. A call logged before one of its dependencies is
moved after that dependency's message.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from holdfast.functions.expressions import (
    evaluate_once,
    case_when,
    matching_labels,
    literal,
    named,
    is_in,
    record,
)
from holdfast.llm.call_order import (
    MAX_POSITION,
    relocate_calls,
    build_sort_key,
    topological_levels,
)
from holdfast.llm.json_schema import NO_ERRORS, Schema, schema_errors
from holdfast.llm.numbering import add_bucketed_row_number
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import union_by_name
from holdfast.operators.skew import join_skewed
from holdfast.sources.scratch import broadcast_if_small, materialize_as_parquet

ROLES = ("system", "user", "assistant", "tool")
EVENTS_PER_PART = 128

_OPTIONAL_COLUMNS = {
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
_RESULT_REFERENCE_PATTERN = r'[{]"[$]result":("(?:[^"\\]++|\\.)*+")[}]'
_EXPONENT_PATTERN = r"-?(?:0|[1-9]\d*+)(?:[.]\d++)?[eE][+-]?\d++"
_JSON_TOKEN_PATTERN = (
    rf'(?s)"(?:[^"\\]++|\\.)*+"?|{_EXPONENT_PATTERN}|[\d.]++|[^"\d.-]++|.'
)
_TURNS_PER_BUCKET = 64
_EVENT_SORT_COLUMNS = ("place", "kind", "turn", "json")


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message, call and result. ``tools`` maps tool names to argument schemas.

    Columns: ``conv_id``, ``position`` (zero-based), the logged ``turn``, ``kind`` (``message``,
    ``call`` or ``result``), ``call_id``, ``json`` and ``problems``. The JSON has sorted keys, no
    whitespace and normalized strings and decimals, including inside the arguments. A message with
    calls but no text does not get its own row.

    Nothing else is dropped; validation errors are listed in ``problems``. A result keeps its logged
    position unless exactly one call has its id. A reference to a duplicated call id resolves to a
    call in the same message, or else to the first one. Calls in a dependency cycle sort last in the
    latest of their messages. Arguments that are invalid JSON are kept as a string, and null
    arguments are treated as ``{}``.

    Null text is written as an empty string, and long text is not truncated. Null turns sort last,
    and all null conversation ids form one conversation. Messages within a turn are ordered by role
    and then by a hash. Duplicate rows are kept as separate messages. Other columns are ignored, and
    empty input returns no rows.
    """
    return _numbered(_build_linked_events(_normalize_messages(messages), tools))


def build_transcripts(
    events: DataFrame, events_per_part: int | None = EVENTS_PER_PART
) -> DataFrame:
    """Aggregate the output of ``link_tool_calls`` into one JSON document per conversation.

    To bound row size, a conversation with more than ``events_per_part`` events is split into parts,
    numbered in ascending order from 0. Results always stay in the same part as their call. Pass
    None to disable splitting. Each part includes its counts and its distinct ``problems``.
    """
    if events_per_part is None:
        return _aggregate_events(events, "0L", ["position"])
    events = materialize_as_parquet(events).selectExpr(
        "*",
        f"position DIV {events_per_part:d} AS part",
        "struct(conv_id, call_id) AS link",
    )
    aggregations = {
        "calls": "count_if(kind = 'call')",
        "first": "min(part)",
        "last": "max(part)",
    }
    part_ranges = (
        events.filter("call_id IS NOT NULL").groupBy("link").agg(*named(aggregations))
    )
    split_calls = broadcast_if_small(
        part_ranges.filter("calls = 1 AND first < last").select("link", "first")
    )
    joined = join_skewed(events, split_calls, ["link"], "left")
    return _aggregate_events(joined, "coalesce(first, part)", ["position"])


def format_conversations(
    messages: DataFrame,
    tools: Mapping[str, Schema],
    events_per_part: int | None = EVENTS_PER_PART,
) -> DataFrame:
    """Build transcripts directly from messages, for callers that do not need the event rows.

    Equivalent to ``link_tool_calls`` followed by ``build_transcripts``, including for edge cases,
    but most text is shuffled once instead of twice: a conversation that fits in one part is sorted
    within its row. Only longer conversations need row numbers.
    """
    messages = _normalize_messages(messages)
    conversation_key = "struct(conv_id) AS conversation"
    events = _build_linked_events(messages, tools).selectExpr("*", conversation_key)
    if events_per_part is None:
        return _aggregate_events(events, "0L", _EVENT_SORT_COLUMNS)
    long_conversations = KeySet(
        messages.groupBy("conv_id")
        .agg(expr("sum(1 + size(calls)) AS most_events"))
        .filter(f"most_events > {events_per_part:d}")
        .selectExpr(conversation_key)
    )
    if not long_conversations.count():
        return _aggregate_events(events, "0L", _EVENT_SORT_COLUMNS)
    long_transcripts = build_transcripts(
        _numbered(materialize_as_parquet(long_conversations.pick(events))),
        events_per_part,
    )
    return _aggregate_events(
        long_conversations.drop(events), "0L", _EVENT_SORT_COLUMNS
    ).union(long_transcripts)


def _build_linked_events(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    calls = materialize_as_parquet(_extract_calls(messages, tools))
    results = messages.filter("is_result").selectExpr(
        "*", "struct(conv_id, call_id) AS link"
    )
    call_lookup = materialize_as_parquet(_build_call_lookup(calls, results))
    resolved_deps = broadcast_if_small(_resolve_dependencies(calls, call_lookup))
    return (
        _build_message_events(messages)
        .unionByName(_build_call_events(calls, call_lookup, resolved_deps))
        .unionByName(_build_result_events(results, call_lookup, resolved_deps))
    )


def _numbered(events: DataFrame) -> DataFrame:
    bucket_expr = f"place.turn DIV {_TURNS_PER_BUCKET}"
    return add_bucketed_row_number(
        events, ["conv_id"], bucket_expr, _EVENT_SORT_COLUMNS, "position"
    ).select("conv_id", "position", "turn", "kind", "call_id", "json", "problems")


def _aggregate_events(
    events: DataFrame, part_expr: str, order: Sequence[str]
) -> DataFrame:
    event_struct = f"struct({', '.join(dict.fromkeys([*order, 'json']))})"
    sorted_json = f"array_join(sort_array(collect_list({event_struct})).json, ',')"
    aggregations = {
        "n_events": "count(*)",
        "n_calls": "count_if(kind = 'call')",
        "n_results": "count_if(kind = 'result')",
        "problems": "array_sort(array_distinct(flatten(collect_set(problems))))",
        "json": f"""'{{"messages":[' || {sorted_json} || ']}}'""",
    }
    return (
        events.withColumn("part", expr(part_expr))
        .groupBy("conv_id", "part")
        .agg(*named(aggregations))
    )


def _to_canonical_json(fields: Mapping[str, str]) -> str:
    return f"to_json({record(dict(sorted(fields.items())))}, map('ignoreNullFields', 'false'))"


def _normalize_messages(messages: DataFrame) -> DataFrame:
    optional_exprs = {
        name: name if name in messages.columns else f"CAST(NULL AS {data_type})"
        for name, data_type in _OPTIONAL_COLUMNS.items()
    }
    return messages.selectExpr(
        "conv_id",
        "CAST(turn AS bigint)",
        "role",
        "coalesce(text, '') AS text",
        f"coalesce({optional_exprs['tool_calls']}, array()) AS calls",
        f"{optional_exprs['tool_call_id']} AS call_id",
    ).selectExpr(
        "*",
        f"array_position({literal(ROLES)}, role) AS role_rank",
        "xxhash64(role, text, calls, call_id) AS digest",
        "call_id IS NOT NULL OR role <=> 'tool' AS is_result",
    )


def _extract_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per call, with its sort key and the problems detectable without a join.

    ``siblings`` holds the sort keys of its dependencies in the same message, and ``others`` holds
    the ids of its remaining dependencies.
    """
    arguments_json = _expand_exponents("coalesce(call.arguments, '{}')")
    parsed = f"transform(calls, call -> try_parse_json({arguments_json}))"
    references = f"regexp_extract_all(coalesce(to_json(given), ''), {literal(_RESULT_REFERENCE_PATTERN)})"
    dependency_ids = f"transform(all_parsed, given -> transform({references}, id -> string(parse_json(id))))"
    argument_errors = case_when(
        [
            ("parsed IS NULL", "array('invalid_json')"),
            *(
                (f"name = {literal(tool)}", schema_errors("parsed", schema))
                for tool, schema in tools.items()
            ),
        ],
        otherwise=NO_ERRORS,
    )
    checks = {
        "missing_call_id": "call_id IS NULL",
        "unknown_tool": f"({is_in('name', tools)}) IS NOT TRUE",
    }
    arguments = "coalesce(parsed, CAST(arguments AS variant))"
    call_struct = record({"arguments": arguments, "id": "call_id", "name": "name"})
    message_columns = ("conv_id", "turn", "role_rank", "digest")
    dependency_indices = (
        "transform(all_needs[i], id -> int(array_position(calls.id, id)) - 1)"
    )
    sibling_sort_key = build_sort_key(f"coalesce(all_wave[at], {MAX_POSITION})", "at")
    call_fields = {
        "index": "i",
        "call_id": "call.id",
        "name": "call.name",
        "arguments": "call.arguments",
        **{name: f"all_{name}[i]" for name in ("parsed", "wave")},
        "siblings": f"transform(array_remove({dependency_indices}, -1), at -> {sibling_sort_key})",
        "others": "array_except(all_needs[i], calls.id)",
    }
    return (
        messages.filter("size(calls) > 0")
        .selectExpr(*message_columns, "calls", f"{evaluate_once(parsed)} AS all_parsed")
        .selectExpr("*", f"{evaluate_once(dependency_ids)} AS all_needs")
        .selectExpr(
            "*",
            f"{evaluate_once(topological_levels('calls.id', 'all_needs'))} AS all_wave",
        )
        .selectExpr(
            *message_columns,
            f"inline(transform(calls, (call, i) -> {record(call_fields)}))",
        )
        .selectExpr(
            *("conv_id", "turn", "call_id", "name", "siblings", "others"),
            f"{build_sort_key(f'coalesce(wave, {MAX_POSITION})', 'index')} AS place",
            "struct(conv_id, call_id) AS link",
            f"{_to_canonical_json({'role': literal('assistant'), 'tool_call': call_struct})} AS json",
            f"concat({matching_labels(checks)}, {argument_errors}) AS problems",
        )
    )


def _expand_exponents(json_expr: str) -> str:
    """Build SQL that rewrites JSON numbers such as ``1e2`` in plain notation if they fit a decimal."""
    decimal = "try_cast(token AS decimal(38,18))"
    fits_decimal = f"token RLIKE {literal(f'^{_EXPONENT_PATTERN}$')} AND double({decimal}) = double(token)"
    expand_token = (
        f"token -> IF({fits_decimal}, to_json(CAST({decimal} AS variant)), token)"
    )
    tokens = f"regexp_extract_all({json_expr}, {literal(_JSON_TOKEN_PATTERN)}, 0)"
    return f"IF({json_expr} RLIKE '[0-9][eE]', array_join(transform({tokens}, {expand_token}), ''), {json_expr})"


def _build_call_lookup(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per conversation and call id, so joins do not fan out when a log reuses ids."""
    calls_and_results = calls.selectExpr(
        "link", "struct(place, name) AS call"
    ).unionByName(results.select("link"), allowMissingColumns=True)
    aggregations = {
        "n_calls": "count(call)",
        "n_results": "count_if(call IS NULL)",
        "first": "min(call)",
    }
    return (
        calls_and_results.filter("link.call_id IS NOT NULL")
        .groupBy("link")
        .agg(*named(aggregations))
    )


def _select_events(
    df: DataFrame, kind: str, json_expr: str, problems_expr: str, sort_key: str
) -> DataFrame:
    event_columns = {
        "kind": literal(kind),
        "json": json_expr,
        "problems": problems_expr,
        "place": sort_key,
    }
    return df.select("conv_id", "turn", "call_id", *named(event_columns))


def _build_message_events(messages: DataFrame) -> DataFrame:
    text_messages = messages.filter("NOT is_result AND (text <> '' OR size(calls) = 0)")
    checks = {"unknown_role": f"({is_in('role', ROLES)}) IS NOT TRUE"}
    json_expr = _to_canonical_json({"role": "role", "content": "text"})
    return _select_events(
        text_messages, "message", json_expr, matching_labels(checks), build_sort_key()
    )


def _resolve_dependencies(calls: DataFrame, call_lookup: DataFrame) -> DataFrame:
    """Return each ``caller`` that has an unknown or forward dependency, or must be relocated.

    ``moved_to`` holds the new sort key of a relocated call.
    """
    callers = calls.selectExpr("*", "struct(conv_id, place) AS caller")
    external_refs = callers.selectExpr(
        "caller", "explode(others) AS call_id"
    ).selectExpr("caller", "struct(caller.conv_id, call_id) AS link")
    external_deps = join_skewed(
        external_refs, call_lookup.hint("shuffle_hash"), ["link"], "left"
    )
    sibling_deps = callers.selectExpr("caller", "explode(siblings) AS place")
    all_deps = sibling_deps.union(external_deps.select("caller", "first.place"))
    edges = materialize_as_parquet(
        all_deps.selectExpr("caller", "struct(caller.conv_id, place) AS source")
    )
    checks = {
        "unknown_dependency": "source.place IS NULL",
        "forward_dependency": "source.place.turn > caller.place.turn",
    }
    flagged = edges.filter(" OR ".join(checks.values())).select(
        "caller", *named(checks)
    )
    aggregations = {
        "moved_to": "max(moved_to)",
        **{name: f"bool_or({name})" for name in checks},
    }
    relocated = relocate_calls(edges.filter("source.place IS NOT NULL"))
    return (
        union_by_name([flagged, relocated]).groupBy("caller").agg(*named(aggregations))
    )


def _apply_resolved_dependencies(
    df: DataFrame, sort_key: str, resolved_deps: DataFrame
) -> DataFrame:
    callers = df.selectExpr("*", f"struct(conv_id, {sort_key} AS place) AS caller")
    joined = join_skewed(callers, resolved_deps, ["caller"], "left")
    return joined.withColumn("place", coalesce("moved_to", "caller.place"))


def _build_call_events(
    calls: DataFrame, call_lookup: DataFrame, resolved_deps: DataFrame
) -> DataFrame:
    # Join only duplicate or unanswered ids. If few enough to broadcast, no call text is shuffled.
    unpaired = broadcast_if_small(
        call_lookup.filter("n_calls > 1 OR n_results = 0").drop("first")
    )
    resolved_calls = _apply_resolved_dependencies(
        join_skewed(calls, unpaired, ["link"], "left"), "place", resolved_deps
    )
    checks = {
        "dependency_cycle": f"place.wave = {MAX_POSITION}",
        "duplicate_call_id": "n_calls > 1",
        "missing_result": "call_id IS NULL OR n_results = 0",
        **{name: name for name in ("unknown_dependency", "forward_dependency")},
    }
    return _select_events(
        resolved_calls,
        "call",
        "json",
        f"concat(problems, {matching_labels(checks)})",
        "place",
    )


def _build_result_events(
    results: DataFrame, call_lookup: DataFrame, resolved_deps: DataFrame
) -> DataFrame:
    checks = {
        "orphan_result": "first IS NULL",
        "duplicate_call_id": "n_calls > 1",
        "duplicate_result": "n_calls = 1 AND n_results > 1",
    }
    tool_name = "IF(n_calls = 1, first.name, NULL)"
    sort_key = f"IF(n_calls = 1, first.place, {build_sort_key()})"
    fields = {
        "role": "'tool'",
        "content": "text",
        "name": tool_name,
        "tool_call_id": "call_id",
    }
    joined = join_skewed(results, call_lookup.hint("shuffle_hash"), ["link"], "left")
    resolved_results = _apply_resolved_dependencies(joined, sort_key, resolved_deps)
    return _select_events(
        resolved_results,
        "result",
        _to_canonical_json(fields),
        matching_labels(checks),
        "place",
    )
