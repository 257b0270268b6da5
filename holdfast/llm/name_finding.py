"""Learn person names from a corpus and detect their occurrences, using only Spark SQL.

A *cue* is evidence that some words are a name: a title, a label such as "Name:", or a common given
name. Cued words are treated as names throughout the text that contains the cue. They also match in
other texts where the given name and surname appear together, even if the full name is known only
from an email address. A surname also matches on its own, unless the corpus mostly uses the word
for something else.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.expressions import (
    evaluate_once,
    first_matching_label,
    literal,
    named,
    record,
)
from holdfast.llm import person_names as known
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import union_by_name
from holdfast.sources.scratch import materialize

# Scripts in which names are not separated from the surrounding words by spaces.
UNSPACED_SCRIPT_PATTERN = r"[\p{IsHan}\p{IsHangul}]"

# To match on its own, a surname needs at least one cue per this many texts that capitalise it.
_TEXTS_PER_CUE = 10


def _regex_alternation(words: tuple[str, ...] | list[str]) -> str:
    return f"(?:{'|'.join(words)})"


_ALL_TITLES = [title for titles in known.TITLES.values() for title in titles]
_LETTER_PATTERN = r"[\p{L}\p{M}]"
_NAME_WORD_PATTERN = rf"[\p{{Lu}}\p{{Lo}}]{_LETTER_PATTERN}+"
_NAME_PART_PATTERN = (
    rf"(?:{_regex_alternation(known.SURNAME_PARTICLES)} )?(?:\p{{Lu}}(?:\. |'))?"
    rf"(?!{_regex_alternation([*known.SENTENCE_STARTS, *_ALL_TITLES])}(?!\p{{L}}))"
    r"\p{Lu}\p{L}*\p{Ll}(?:-\p{Lu}\p{L}+)?"
)
_NAME_PREFIX_PATTERN = rf"(?:{_regex_alternation(_ALL_TITLES)}\.? ){{1,3}}|(?<!\p{{L}} ){_regex_alternation(known.LABELS)} ?[:：] *"
_CUED_NAME_PATTERN = (
    rf"(?=[\p{{Lu}}\p{{Lo}}])(?<!{_LETTER_PATTERN})(?:(?:{_NAME_PREFIX_PATTERN}){_NAME_PART_PATTERN}(?: {_NAME_PART_PATTERN}){{0,2}}"
    rf"|(?:{_regex_alternation(known.ALL_GIVEN_NAMES)} ){{1,3}}{_NAME_PART_PATTERN}"
    rf"|(?:{_NAME_PREFIX_PATTERN})(?:{UNSPACED_SCRIPT_PATTERN}{{2,4}}|\p{{Lo}}{_LETTER_PATTERN}+(?: \p{{Lo}}{_LETTER_PATTERN}{{2,}})?)"
    rf"|{UNSPACED_SCRIPT_PATTERN}{{2,4}}(?={_regex_alternation(known.TRAILING_TITLES)}))"
)
_EMAIL_NAME_PATTERN = r"(?<![\p{L}.])(\p{L}{2,}+[._]\p{L}{2,}+)\d*@"
_NAME_PAIR_PATTERN = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?=({_NAME_WORD_PATTERN} \p{{Lu}}{_LETTER_PATTERN}+))"
)


class DetectedNames(NamedTuple):
    """``by_text`` holds the lowercase ``names`` per ``digest``, for texts that contain any.

    ``genders`` holds the ``gender`` of each ``identity`` that is mostly used as a given name.
    """

    by_text: DataFrame
    genders: DataFrame


def find_names(texts: DataFrame) -> DetectedNames:
    """Detect names in a DataFrame of ``digest`` and ``text``. Shuffles only names, never texts."""
    cues = materialize(_extract_name_cues(texts))
    terms = f"array_union({_extract_all('text', f'{_LETTER_PATTERN}+')}, {_extract_all('text', _NAME_PAIR_PATTERN, 1)})"
    text_terms = texts.selectExpr("digest", f"explode({terms}) AS written").selectExpr(
        "digest",
        "lower(written) AS term",
        r"written NOT RLIKE '^\\p{Ll}' AS is_capitalised",
    )
    occurrences = materialize(KeySet(cues, "term").pick(text_terms))

    evidence_aggs = {
        "cued": "count_if(role = 'surname')",
        "in_mailboxes": "count_if(role = 'mailbox')",
        "capitalised": "count_if(is_capitalised)",
        "plain": "count_if(NOT is_capitalised)",
    }
    is_surname = (
        f"cued >= greatest(plain - in_mailboxes, capitalised / {_TEXTS_PER_CUE}, 1)"
    )
    term_stats = (
        union_by_name([cues, occurrences]).groupBy("term").agg(*named(evidence_aggs))
    )
    global_names = KeySet(
        term_stats.filter(f"contains(term, ' ') OR {is_surname}"), "term"
    )
    matches = union_by_name(
        [
            cues.filter("role <> 'mailbox'"),
            global_names.pick(occurrences.filter("is_capitalised")),
        ]
    )
    words = matches.selectExpr("digest", "explode(split(term, ' ')) AS word")
    by_text = words.groupBy("digest").agg(
        *named({"names": "sort_array(collect_set(word), FALSE)"})
    )
    return DetectedNames(by_text, _infer_genders(cues))


def _extract_all(text: str, pattern: str, group: int = 0) -> str:
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def _extract_name_cues(texts: DataFrame) -> DataFrame:
    """Return each ``term`` cued as a name in a text, with its ``role`` and title's ``gender``."""

    def tag_with_role(terms: str, role: str) -> str:
        return f"transform({terms}, t -> {record({'term': 'lower(t)', 'role': literal(role)})})"

    email_names = f"IF(contains(text, '@'), {_extract_all('text', _EMAIL_NAME_PATTERN, 1)}, array())"
    email_cues = f"transform({email_names}, m -> '@' || translate(m, '._', '  '))"
    gender_conditions = {
        gender: f"cue RLIKE {literal(f'(?:^| ){_regex_alternation(known.TITLES[gender])}[. ]')}"
        for gender in ("female", "male")
    }
    name = f"regexp_replace(cue, {literal(f'^(?:@|{_NAME_PREFIX_PATTERN})')}, '')"
    first_part = "IF(contains(name, ' '), substring_index(name, ' ', 1), '')"
    pairs = _extract_all("name", _NAME_PAIR_PATTERN, 1)
    terms_by_role = {
        "given": "given",
        "surname": "array_except(words, given)",
        "pair": pairs,
    }
    prose_terms = f"concat({', '.join(tag_with_role(terms, role) for role, terms in terms_by_role.items())})"
    email_terms = tag_with_role("array_append(split(name, ' '), name)", "mailbox")
    return (
        texts.selectExpr(
            "digest",
            f"explode(array_union({_extract_all('text', _CUED_NAME_PATTERN)}, {email_cues})) cue",
        )
        .selectExpr(
            "*",
            f"{evaluate_once(name)} AS name",
            f"{first_matching_label(gender_conditions)} AS gender",
        )
        .selectExpr(
            "*",
            f"{_extract_all('name', _NAME_WORD_PATTERN)} AS words",
            f"{_extract_all(first_part, _NAME_WORD_PATTERN)} AS given",
        )
        .selectExpr(
            "digest",
            "gender",
            f"inline(IF(cue LIKE '@%', {email_terms}, {prose_terms}))",
        )
    )


def _infer_genders(cues: DataFrame) -> DataFrame:
    """Infer each given name's gender by majority vote of its titles, else from its last letter."""
    vote_aggs = {
        "as_given": "count_if(role = 'given') - count_if(role = 'surname')",
        "as_female": "sum(int(gender = 'female') * 2 - 1) FILTER (WHERE role = 'given')",
    }
    has_female_ending = f"term RLIKE '[{known.FEMALE_LAST_LETTERS}]$'"
    gender = f"IF(coalesce(nullif(as_female, 0) > 0, {has_female_ending}), 'female', 'male') AS gender"
    given_names = cues.groupBy("term").agg(*named(vote_aggs)).filter("as_given > 0")
    return given_names.selectExpr("term AS identity", gender)
