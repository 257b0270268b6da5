"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all secret kinds. Each kind's regex runs only at
its own keyword hits, anchored at the hit, and matches are then validated against any checksum the
format embeds. Documents are scanned independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm.documents import select_texts, refresh_char_count
from holdfast.llm.secret_kinds import SECRET_KINDS, SecretKind
from holdfast.llm.tasks import Batches, map_partitions, flat_map_rows

PLACEHOLDER = "[SECRET]"

# Lowercase letters and map every hex digit to 0, so that a run of hex digits can be a keyword too.
_KEYWORD_FOLD_TABLE = bytes.maketrans(
    string.hexdigits.encode(), b"0" * len(string.hexdigits)
).lower()
_SPANS_SCHEMA = (
    "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
)


class Span(NamedTuple):
    """The location of a secret as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


class SecretScanner:
    """Scans text for the given secret kinds using a keyword automaton and per-kind regexes."""

    def __init__(self, kinds: Sequence[SecretKind] = SECRET_KINDS) -> None:
        self._kinds = [(kind, re.compile(kind.pattern, re.ASCII)) for kind in kinds]
        self._keywords = ahocorasick.Automaton()
        for kind_index, kind in enumerate(kinds):
            for keyword in set(map(_normalise_for_keywords, kind.keywords)):
                _, kind_indices = self._keywords.get(keyword, (0, ()))
                self._keywords.add_word(
                    keyword, (len(keyword), (*kind_indices, kind_index))
                )
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[Span]:
        """Return each kind's leftmost non-overlapping matches, dropping any that fail validation.

        Spans are sorted by start offset, then by the order of the kinds.
        """
        findings, resume_at = [], [0] * len(self._kinds)
        for last_index, (length, kind_indices) in self._keywords.iter(
            _normalise_for_keywords(text)
        ):
            start = last_index + 1 - length
            for kind_index in kind_indices:
                kind, pattern = self._kinds[kind_index]
                if start < resume_at[kind_index] or not (
                    match := pattern.match(text, start)
                ):
                    continue
                resume_at[kind_index] = match.end()
                group = pattern.groupindex.get("secret", 0)
                if len(match[group]) >= kind.shortest and kind.check(match[group]):
                    span = Span(
                        kind.name, *match.span(0 if kind.whole_match else group)
                    )
                    findings.append((span.start, kind_index, span))
        return [span for _, _, span in sorted(findings)]


def find_secrets(
    documents: DataFrame, kinds: Sequence[SecretKind] = SECRET_KINDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, the ``(kind, start, end)`` list from ``scan``.

    Null and empty texts have no spans, and long texts are not truncated. Spans of different kinds
    may overlap. Every input row produces one output row, even if its id is null or duplicated.
    Other columns are ignored, and empty input returns no rows.
    """
    scanner = SecretScanner(kinds)
    texts_df = select_texts(documents).drop("digest")
    return flat_map_rows(
        texts_df, lambda doc_id, text: [(doc_id, scanner.scan(text))], _SPANS_SCHEMA
    )


def redact_secrets(
    documents: DataFrame,
    kinds: Sequence[SecretKind] = SECRET_KINDS,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder. Null texts stay null, and ``n_chars`` is
    recomputed from the redacted text.
    """
    scanner = SecretScanner(kinds)
    text_index = documents.columns.index("text")

    def redact_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts, field = batch[text_index].to_pylist(), batch.field(text_index)
            redacted = [
                text and _redact_spans(text, scanner.scan(text), placeholder)
                for text in texts
            ]
            yield batch.set_column(text_index, field, pa.array(redacted, field.type))

    return refresh_char_count(
        map_partitions(documents, redact_batches, documents.schema)
    )


def _normalise_for_keywords(text: str) -> str:
    """Normalise text for keyword matching, preserving character offsets."""
    return (
        text.encode("ascii", "replace").translate(_KEYWORD_FOLD_TABLE).decode("ascii")
    )


def _redact_spans(text: str, spans: Iterable[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
