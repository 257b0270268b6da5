"""Test that the prefiltered scan matches plain regexes and that checksums reject false positives.

All credentials here are synthetic test data.
"""

import base64
import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import secret_kinds
from holdfast.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    make_edge_case_documents,
    collect_sorted_tuples,
)

SCANNER = SecretScanner()
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secre",
        "secret",
        "token",
        "API_KEY",
        "apikey",
        "ſecret",
        "toKen",
    ),
    *(
        "AKIA",
        "akia",
        "ABCDEFGH",
        "0123456789ab",
        "DEADBEEF0000",
        "xyz",
        "é",
        "😀",
        "\n",
    ),
    *" =:\"'.",
]


def spelled(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(width))
    )


def make_token_with_crc(prefix):
    body = "MadeUpForTheTestOnly" + "Z" * 10
    return prefix + body + spelled(zlib.crc32(body.encode()), secret_kinds.BASE62, 6)


def make_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(73) + b"\1"
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return spelled(int.from_bytes(payload + checksum), secret_kinds.BASE58, 111)


def found_in(text):
    return [(span.kind, text[span.start : span.end]) for span in SCANNER.scan(text)]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(max_examples=2000, deadline=None, database=None)
def test_generic_secret_kinds_match_reference_regexes(text):
    expected = [
        (kind, *match.span(1))
        for kind, pattern, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    assert SCANNER.scan(text) == sorted(expected, key=lambda span: span[1])


def test_spans_use_code_point_offsets_and_break_ties_by_kind_order():
    assert SCANNER.scan(f'😀é token = "{"ab" * 12}"') == [
        ("assign", 12, 36),
        ("hex", 12, 36),
    ]


def test_match_below_min_length_still_consumes_input():
    assert found_in("secret=token: abcdefgh passwd:123456") == [("assign", "123456")]


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", make_token_with_crc("ghp_")),
        ("npm", make_token_with_crc("npm_")),
        ("wallet", make_wallet_key()),
        # Encodes 32 bytes of 0x42.
        ("age", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
    ],
)
def test_changed_character_fails_checksum_validation(kind, secret):
    assert found_in(f"use {secret} here") == [(kind, secret)]
    assert found_in(f"use {secret[:30]}7{secret[31:]} here") == []


def test_structured_secrets_are_matched_in_full():
    def make_jwt(header):
        return f"{base64.urlsafe_b64encode(header).decode().rstrip('=')}.e30.{'s' * 20}"

    pem_block = (
        "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----"
    )
    assert found_in(f"a {pem_block} b") == [("pem", pem_block)]
    assert found_in(make_jwt(b'{"alg":"HS256"}')) == [
        ("jwt", make_jwt(b'{"alg":"HS256"}'))
    ]
    assert found_in(make_jwt(b'{"not":"a header"}')) == []
    assert found_in("db://ann:made-up@host/ http://host:808080/a@b") == [
        ("url", "made-up")
    ]


@pytest.mark.parametrize(
    "unit", ["token", "eyJ", "a", "A", "-----BEGIN PRIVATE KEY-----", "://a:"]
)
def test_repeated_keywords_are_scanned_in_linear_time(unit):
    assert len(SCANNER.scan(unit * 200_000)) <= 1


def test_redaction_merges_overlapping_spans_and_updates_length(spark):
    texts = [
        f'token = "{"ab" * 20}" and AKIA{"Q" * 16}.',
        "clean",
        f"{LONG_TEXT} passwd=hunter22",
    ]
    redacted_df = redact_secrets(
        documents(spark, texts, n_chars=[len(text) for text in texts])
    )
    expected = [
        'token = "[SECRET]" and [SECRET].',
        "clean",
        f"{LONG_TEXT} passwd=[SECRET]",
    ]
    assert collect_sorted_tuples(redacted_df, *redacted_df.columns) == [
        (n, t, len(t)) for n, t in enumerate(expected)
    ]
    assert all(not row.spans for row in find_secrets(redacted_df).collect())


def test_preserves_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark)
    assert collect_sorted_tuples(
        find_secrets(edge_case_df), "doc_id", "spans"
    ) == sort_null_safe((n, []) for n, _ in EDGE_CASE_ROWS)
    assert redact_secrets(edge_case_df).columns == edge_case_df.columns
    assert collect_sorted_tuples(
        redact_secrets(edge_case_df), "doc_id", "text"
    ) == sort_null_safe(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert find_secrets(empty_df).collect() == redact_secrets(empty_df).collect() == []
