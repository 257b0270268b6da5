"""Words, phrases and previews of free text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from string import Formatter

from holdfast.functions.expressions import literal, is_in

WORD_CHARACTER = r"[\p{L}\p{N}]"
WORD = rf"{WORD_CHARACTER}+"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
_SENTENCE_CHARACTER = r"[^.!?\n]"


def render(template: str) -> str:
    """Fill each ``{expression}`` of a template. One null placeholder makes the whole text null."""
    pieces = []
    for text, placeholder, _, _ in Formatter().parse(template):
        if text:
            pieces.append(literal(text))
        if placeholder:
            pieces.append(f"CAST({placeholder} AS string)")
    return f"concat({', '.join(pieces)})"


def words(text: str) -> str:
    """The lower-cased runs of letters or digits, in order. Accents stay; nothing is stemmed."""
    return f"regexp_extract_all(lower({text}), {literal(WORD)}, 0)"


def filter_phrase_words(said: str, phrases: Iterable[str]) -> str:
    """Those of the ``words`` of a text that belong to any of the phrases, repeats included.

    Most of a text is none of them, so later questions about it are cheap to ask of this array.
    """
    return _filter_words(
        said, sorted({word for phrase in phrases for word in _tokenize_phrase(phrase)})
    )


def count_phrases(said: str, known: str, phrases: Sequence[str]) -> str:
    """How often any of some words, or runs of consecutive words, occur among a text's ``words``."""
    runs = [_tokenize_phrase(phrase) for phrase in phrases]
    single_words = _filter_words(known, [run[0] for run in runs if len(run) == 1])
    longer = [_count_word_sequence(said, known, run) for run in runs if len(run) > 1]
    return " + ".join([f"size({single_words})", *longer])


def has_phrase(said: str, known: str, phrase: str) -> str:
    """Whether a word, or a run of consecutive words, occurs among a text's ``words``."""
    run = _tokenize_phrase(phrase)
    return (
        _contains_all_words(known, run)
        if len(run) == 1
        else f"{_count_word_sequence(said, known, run)} > 0"
    )


def first_sentence(text: str) -> str:
    """The first sentence, verbatim; empty if the text has none."""
    return (
        f"trim(regexp_extract({text}, {literal(f'{_SENTENCE_CHARACTER}+[.!?]?')}, 0))"
    )


def first_sentence_containing(text: str, phrases: Sequence[str]) -> str:
    """The first sentence that holds one of the phrases, verbatim; null if none does."""
    if not phrases:
        return "CAST(NULL AS string)"
    choices = "|".join(
        _WORD_SEPARATOR.join(_tokenize_phrase(phrase)) for phrase in phrases
    )
    # Matches may only begin where a sentence does, which keeps the search linear in the text.
    pattern = (
        f"(?iu)(?<!{_SENTENCE_CHARACTER}){_SENTENCE_CHARACTER}*?"
        f"(?<!{WORD_CHARACTER})(?:{choices})(?!{WORD_CHARACTER}){_SENTENCE_CHARACTER}*[.!?]?"
    )
    return f"trim(regexp_substr({text}, {literal(pattern)}))"


def truncate_text(text: str, width: int) -> str:
    """The text if it fits; else its start, cut at the last space within ``width``, and '...'."""
    head = f"regexp_replace(left({text}, {width}), r' [^ ]*\\z', '')"
    return f"IF(length({text}) > {width}, concat({head}, '...'), {text})"


def blank_to_null(text: str) -> str:
    """The text without surrounding spaces; null if nothing is left."""
    return f"nullif(trim({text}), '')"


def normalize_code(text: str) -> str:
    """A code trimmed and in upper case; null if it is blank."""
    return f"upper({blank_to_null(text)})"


def _tokenize_phrase(phrase: str) -> list[str]:
    return re.findall(r"[^\W_]+", phrase.lower())


def _filter_words(said: str, wanted: Sequence[str]) -> str:
    return f"filter({said}, word -> {is_in('word', wanted)})"


def _contains_all_words(known: str, run: Sequence[str]) -> str:
    return " AND ".join(f"array_contains({known}, {literal(word)})" for word in run)


def _count_word_sequence(said: str, known: str, run: Sequence[str]) -> str:
    # Each word has spaces of its own, so repeats that follow each other are all found.
    text = f"concat(' ', array_join({said}, '  '), ' ')"
    pattern = "".join(f" {word} " for word in run)
    return f"IF({_contains_all_words(known, run)}, regexp_count({text}, {literal(pattern)}), 0)"
