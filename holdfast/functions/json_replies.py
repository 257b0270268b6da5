"""Parse JSON from LLM replies, which may have code fences or extra text, or be truncated."""

from __future__ import annotations

from holdfast.functions.expressions import case_when, literal

_CODE_FENCE = "```"
_JSON_CODE_FENCE = "```json"


def extract_reply_body(reply: str) -> str:
    """Extract the first json-tagged code block, else the first untagged one, else the full reply.

    An unclosed code block yields an empty body.
    """

    def extract_block(opening_fence: str) -> str:
        start = f"(instr({reply}, '{opening_fence}') + {len(opening_fence)})"
        return f"substr({reply}, {start}, locate('{_CODE_FENCE}', {reply}, {start}) - {start})"

    branches = [
        (f"contains({reply}, '{fence}')", extract_block(fence))
        for fence in (_JSON_CODE_FENCE, _CODE_FENCE)
    ]
    return case_when(branches, otherwise=reply)


def parse_with_checksum(body: str) -> str:
    """Parse ``[body, checksum]`` into a variant for ``is_single_json_value`` and ``json_field``.

    Spark's parser stops after the first value and would accept trailing text, as in
    ``{...} and more``. Wrapping the body in an array forces it to end where the checksum begins.
    """
    return f"try_parse_json(concat('[', {body}, ',', CAST(xxhash64({body}) AS string), ']'))"


def is_single_json_value(variant: str, body: str) -> str:
    """Check whether the body is exactly one valid JSON value with no duplicate keys."""
    return f"(try_variant_get({variant}, '$[1]', 'bigint') <=> xxhash64({body}))"


def json_field(variant: str, key: str, data_type: str) -> str:
    """Extract a top-level field of the body as ``data_type``.

    Quoted numbers and booleans are coerced, and values that cannot be cast become null.
    """
    text = f"try_variant_get({variant}, {literal(f'$[0].{key}')}, 'string')"
    if data_type == "boolean":
        return f"CASE {text} WHEN 'false' THEN FALSE WHEN 'true' THEN TRUE END"
    return f"try_cast({text} AS {data_type})"
