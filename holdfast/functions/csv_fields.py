"""Field parsing and validation for staged CSV files.

Spark's CSV reader supports only one null token, parses dates and numbers leniently, and does not
report which column made a record malformed. The loader needs multiple null tokens, strict parsing
and per-column errors, so it applies these expressions to raw text lines instead.
"""

from __future__ import annotations

from holdfast.functions.expressions import literal, is_in

# Strings that the source systems use to represent null.
NULL_TOKENS = ("", "NULL", "null")

# Possessive quantifiers prevent backtracking, avoiding slowdowns and stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf",( *+{_QUOTED_FIELD_PATTERN} *+(?=,|\z)|[^,]*+)"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?"
_DATETIME_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": rf"{_DATE_PATTERN} \d\d:\d\d:\d\d",
}


def has_unbalanced_quotes(line: str) -> str:
    """Check whether a line has an odd number of double quotes, a sign of truncation."""
    return f"""(octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1"""


def split_fields(line: str) -> str:
    """Split a line into an array of unquoted, trimmed fields, converting null tokens to null."""
    is_quoted = f"""startswith(trim(f), '"') AND {_full_match("trim(f)", _QUOTED_FIELD_PATTERN)}"""
    content = """replace(substr(trim(f), 2, length(trim(f)) - 2), '""', '"')"""
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), {literal(_FIELD_PATTERN)}, 1)"
    )
    unquoted_fields = f"transform({raw_fields}, f -> IF({is_quoted}, {content}, f))"
    fields = f"""IF(contains({line}, '"'), {unquoted_fields}, split({line}, ','))"""
    return (
        f"transform({fields}, v -> IF({is_in('trim(v)', NULL_TOKENS)}, NULL, trim(v)))"
    )


def cast_field(value: str, data_type: str) -> str:
    """Cast a field to ``data_type``. Numbers round to the target scale, half away from zero."""
    if data_type == "bigint":
        value = f"try_cast({value} AS decimal(20,0))"
    return f"try_cast({value} AS {data_type})"


def is_malformed(value: str, data_type: str) -> str:
    """Check whether a non-null date, timestamp or numeric field is invalid for ``data_type``."""
    is_well_formed = _full_match(
        value, _DATETIME_PATTERNS.get(data_type, _NUMBER_PATTERN)
    )
    return f"({value} IS NOT NULL AND (NOT {is_well_formed} OR {cast_field(value, data_type)} IS NULL))"


def _full_match(text: str, pattern: str) -> str:
    anchored_pattern = rf"\A{pattern}\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"
