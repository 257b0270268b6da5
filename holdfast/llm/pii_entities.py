"""Spark SQL expression builders for detecting PII and generating format-preserving surrogates.

A *mention* is a matched span of text. Its *identity* is the normalized form shared by all mentions
of the same entity, such as the bare digits of a phone number. A *surrogate* is a synthetic
identity, formatted to match each mention it replaces.
"""

from __future__ import annotations

import hashlib
import hmac

from holdfast.functions.expressions import (
    first_matching_label,
    case_when,
    literal,
    is_in,
)
from holdfast.llm.name_finding import UNSPACED_SCRIPT_PATTERN
from holdfast.llm.person_names import (
    ALL_GIVEN_NAMES,
    ALPHABETS,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    SCRIPT_LETTERS,
)

# After this many collisions, the exact format is considered exhausted and these kinds may relax it.
EXACT_FORMAT_ATTEMPTS = 8
RELAXED_FORMAT_KINDS = ("email", "ip", "ipv6", "name")

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMBER_PATTERNS_BY_KIND = {
    "ip": rf"(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .()-]{0,2}\d){7,13}",
}
_NUMBER_PATTERN = (
    rf"(?=[\d(+])(?<![\p{{Lu}}\p{{Ll}}\d])(?<!\d\.)(?:{'|'.join(_NUMBER_PATTERNS_BY_KIND.values())})"
    r"(?![\p{Lu}\p{Ll}]|\.?\d)"
)
_EMAIL_LOCAL_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}._%+-]"
_EMAIL_PATTERN = rf"(?<!{_EMAIL_LOCAL_CHAR_PATTERN}){_EMAIL_LOCAL_CHAR_PATTERN}++@(?:[\p{{L}}\p{{M}}\p{{N}}-]++\.){{1,8}}\p{{L}}{{2,}}+"
_COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"

# Require a global, unique local or link-local IPv6 prefix to avoid matching code like "add::face".
_IPV6_PREFIX_PATTERN = r"(?:[23]\p{XDigit}{3}|[fF][cdCD]\p{XDigit}{2}|[fF][eE]80):"
_HEXTET_PATTERN = r"\p{XDigit}{1,4}+"
_HEXTET_SEQUENCE_PATTERN = rf"{_HEXTET_PATTERN}(?::{_HEXTET_PATTERN}){{0,5}}"
_IPV6_PATTERN = (
    rf"(?={_IPV6_PREFIX_PATTERN})(?<![\p{{L}}\d])(?:{_HEXTET_PATTERN}(?::{_HEXTET_PATTERN}){{7}}|{_HEXTET_SEQUENCE_PATTERN}::{_HEXTET_SEQUENCE_PATTERN})"
    r"(?![\p{L}\d]|[:.]\p{XDigit})"
)

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT",
    28: "CY HU PL",
    31: "MT",
}
_IBAN_PREFIX_PATTERN = r"[A-Z]{2}\d{2}"
_IBAN_FORMATS_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_IBAN_PATTERN = rf"(?={_IBAN_PREFIX_PATTERN})(?<![\p{{L}}\d])(?:{_IBAN_FORMATS_PATTERN})(?![\p{{L}}\d])"

_KNOWN_GIVEN_NAMES = [name.lower() for name in ALL_GIVEN_NAMES]
# Regex prefix and suffix that wrap an alternation of names to match their capitalized occurrences.
_NAME_START_PATTERN = rf"(?=[\p{{Lu}}\p{{Lo}}])(?:(?<![\p{{L}}\p{{M}}])|(?={UNSPACED_SCRIPT_PATTERN}))(?iu:"
_NAME_END_PATTERN = rf")(?:(?![\p{{L}}\p{{M}}])|(?<={UNSPACED_SCRIPT_PATTERN}))"


def mention_pattern(text: str, names: str) -> str:
    """Build a per-row regex matching all mentions in the text, or an empty string if none can occur.

    ``names`` is the array of name tokens that ``find_names`` detected in the text, or null.
    """
    # Lowercasing U+0130 (dotted capital I) adds a combining dot that no capital would match.
    name_alternation = f"replace(array_join({names}, '|'), 'i\u0307', 'i')"
    patterns = (
        f"IF(contains({text}, '@'), {literal(_EMAIL_PATTERN)}, '')",
        f"IF({text} RLIKE {literal(_IBAN_PREFIX_PATTERN)}, {literal(_IBAN_PATTERN)}, '')",
        f"IF(contains({text}, ':') AND {text} RLIKE {literal(_IPV6_PREFIX_PATTERN)}, {literal(_IPV6_PATTERN)}, '')",
        f"IF({text} RLIKE '[0-9]', {literal(_NUMBER_PATTERN)}, '')",
        f"coalesce({literal(_NAME_START_PATTERN)} || {name_alternation} || {literal(_NAME_END_PATTERN)}, '')",
    )
    return f"array_join(array_remove(array({', '.join(patterns)}), ''), '|')"


def classify_mention(mention: str) -> str:
    """Classify a mention as email, ipv6, iban, ip, card, ssn, phone, listed_name or name.

    Evaluates to null for bare digits that are not a valid card number, such as most order numbers.
    """
    number_checks = {
        kind: f"{mention} RLIKE {literal(f'^(?:{p})$')}"
        for kind, p in _NUMBER_PATTERNS_BY_KIND.items()
    }
    with_check_digit = _append_luhn_digit(f"left({mention}, length({mention}) - 1)")
    is_valid_card = f"{mention} RLIKE '^[2-6]' AND {mention} = {with_check_digit}"
    number_checks["card"] = (
        f"IF({mention} RLIKE '^[0-9]+$', {is_valid_card}, {number_checks['card']})"
    )
    name_checks = {
        "listed_name": is_in(f"lower({mention})", _KNOWN_GIVEN_NAMES),
        "name": _has_unicode_property(mention, "L"),
    }
    is_iban = f"{mention} RLIKE {literal(f'^{_IBAN_PREFIX_PATTERN}')}"
    address_checks = {
        "email": f"contains({mention}, '@')",
        "ipv6": f"contains({mention}, ':')",
    }
    return first_matching_label(
        {**address_checks, "iban": is_iban, **number_checks, **name_checks}
    )


def normalize_mention(kind: str, mention: str) -> str:
    """Normalize a mention by lowercasing it or removing separators, leading zeros or country code."""
    strip_pattern = literal(f"{_COUNTRY_CODE_PATTERN}|[^0-9]")
    return case_when(
        [
            (_is_numeric_kind(kind), f"regexp_replace({mention}, {strip_pattern}, '')"),
            (
                f"{kind} = 'ip'",
                f"regexp_replace({mention}, '(?<![0-9])0+(?=[0-9])', '')",
            ),
            (f"{kind} = 'ipv6'", _expand_ipv6(mention)),
            (f"{kind} = 'iban'", f"lower(replace({mention}, ' '))"),
        ],
        otherwise=f"lower({mention})",
    )


def format_like_mention(kind: str, mention: str, surrogate: str) -> str:
    """Format the surrogate with the mention's country code, separators and capitalization."""

    def fill_template(template: str) -> str:
        append_char = f"(gap, i) -> gap || substr({surrogate}, i + 1, 1)"
        return (
            f"array_join(transform(split({template}, '[0-9A-Z]'), {append_char}), '')"
        )

    country_code = f"regexp_extract({mention}, {literal(_COUNTRY_CODE_PATTERN)}, 0)"
    national_number = f"regexp_replace({mention}, {literal(_COUNTRY_CODE_PATTERN)}, '')"
    match_case = (
        f"(new, old) -> IF({_has_unicode_property('old', 'Lu')}, upper(new), new)"
    )
    cased_chars = (
        f"zip_with(split({surrogate}, ''), split({mention}, ''), {match_case})"
    )
    return case_when(
        [
            (
                _is_numeric_kind(kind),
                f"{country_code} || {fill_template(national_number)}",
            ),
            (f"{kind} = 'iban'", f"upper({fill_template(mention)})"),
            (f"{kind} = 'ipv6'", _format_ipv6_like_mention(mention, surrogate)),
            (f"{mention} = upper({mention})", f"upper({surrogate})"),
        ],
        otherwise=f"array_join({cased_chars}, '')",
    )


def hmac_sha256(key: bytes, message: str) -> str:
    """Build an expression for the hex-encoded HMAC-SHA-256 of ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        f"X'{bytes(byte ^ pad for byte in padded_key).hex()}'" for pad in (0x36, 0x5C)
    )
    return f"sha2({outer_key} || unhex(sha2({inner_key} || CAST({message} AS binary), 256)), 256)"


def generate_surrogate(
    kind: str,
    identity: str,
    gender: str,
    seed: str,
    domain_seed: str,
    key: bytes,
    attempt: int,
) -> str:
    """Generate a synthetic identity of the same kind and format from secret seeds.

    Card numbers keep their first digit and IBANs their country code; both get valid check digits.
    Emails keep their top-level domain and surnames their gendered suffix. A known given name maps to
    another of the same script and gender. Any other name with a ``gender`` becomes a blend of two.
    """
    relax_format = attempt >= EXACT_FORMAT_ATTEMPTS
    padding = max(0, attempt + 1 - EXACT_FORMAT_ATTEMPTS)
    local_part = f"substring_index({identity}, '@', 1) || '{'0' * padding}'"
    domain = f"regexp_extract({identity}, '@.*[.]', 0)"
    suffix_pattern = literal(f"(?<=...)(?:{'|'.join(GENDERED_ENDINGS)})$")
    stem = f"repeat(left({identity}, 2), {padding}) || regexp_replace({identity}, {suffix_pattern}, '')"
    card_digits = _randomize_characters(
        f"substr({identity}, 2, length({identity}) - 2)", seed
    )
    exprs_by_kind = {
        "email": f"{_randomize_characters(local_part, seed)} || {_randomize_characters(domain, domain_seed)}"
        f" || substring_index({identity}, '.', -1)",
        "ip": _generate_ipv4(identity, seed, relax_format),
        "ipv6": _generate_ipv6(identity, seed, relax_format),
        "card": _append_luhn_digit(f"left({identity}, 1) || {card_digits}"),
        "iban": _build_iban(
            f"left({identity}, 2)",
            _randomize_characters(f"substr({identity}, 5)", seed),
        ),
        "listed_name": _next_given_name(identity, key),
        "name": f"coalesce({_generate_blended_name(identity, gender, seed, attempt)},"
        f" {_randomize_characters(stem, seed)} || regexp_extract({identity}, {suffix_pattern}, 0))",
    }
    branches = ((f"{kind} = '{name}'", expr) for name, expr in exprs_by_kind.items())
    return case_when(branches, otherwise=_randomize_characters(identity, seed))


def _is_numeric_kind(kind: str) -> str:
    return is_in(kind, ("card", "ssn", "phone"))


def _has_unicode_property(character: str, *properties: str) -> str:
    pattern = "|".join(rf"\p{{{name}}}" for name in properties)
    return f"{character} RLIKE {literal(pattern)}"


def _randomize_characters(text: str, seed: str) -> str:
    """Replace each letter and digit with a random one from its alphabet, keeping other characters."""
    alphabet = case_when(
        [
            *((f"contains('{letters}', c)", f"'{letters}'") for letters in ALPHABETS),
            *(
                (_has_unicode_property("c", f"Is{script}"), f"'{letters}'")
                for script, letters in SCRIPT_LETTERS.items()
            ),
            (_has_unicode_property("c", "L", "N"), "'abcdefghijklmnopqrstuvwxyz'"),
        ],
        otherwise="c",
    )
    alphabets = f"transform(split({text}, ''), c -> {alphabet})"
    random_char = f"substr(a, 1 + CAST(pmod(xxhash64({seed}, i), greatest(length(a), 1)) AS int), 1)"
    return f"array_join(transform({alphabets}, (a, i) -> {random_char}), '')"


def _generate_ipv4(identity: str, seed: str, relax_format: bool) -> str:
    """Generate an IPv4 address, preserving each octet's digit count unless the format is relaxed."""
    octet_hash = f"xxhash64({seed}, i)"
    same_width_octet = (
        f"CASE length(octet) WHEN 1 THEN pmod({octet_hash}, 10) WHEN 2 THEN 10 + pmod({octet_hash}, 90)"
        f" ELSE 100 + pmod({octet_hash}, 156) END"
    )
    octet = f"pmod({octet_hash}, 256)" if relax_format else same_width_octet
    return f"array_join(transform(split({identity}, '[.]'), (octet, i) -> string({octet})), '.')"


def _expand_ipv6(mention: str) -> str:
    """Expand an IPv6 address to eight lowercase hextets without leading zeros."""
    zeros = f"repeat(':0', 9 - size(split({mention}, ':'))) || ':'"
    return f"regexp_replace(replace(lower({mention}), '::', {zeros}), ':0+(?=[0-9a-f])', ':')"


def _generate_ipv6(identity: str, seed: str, relax_format: bool) -> str:
    """Generate an IPv6 address, preserving the first hextet (the scope) and any zero hextets.

    Other hextets keep their width. In a relaxed format they get four digits, as does the last
    hextet even if it is zero.
    """
    min_value = "4096" if relax_format else "shiftleft(1, 4 * length(part) - 4)"
    is_preserved = "i = 0 OR part = '0'" + (" AND i < 7" if relax_format else "")
    random_hextet = (
        f"lower(hex({min_value} + pmod(xxhash64({seed}, i), 15 * {min_value})))"
    )
    hextets = f"transform(split({identity}, ':'), (part, i) -> IF({is_preserved}, part, {random_hextet}))"
    return f"array_join({hextets}, ':')"


def _format_ipv6_like_mention(mention: str, surrogate: str) -> str:
    """Format an IPv6 surrogate with the mention's ``::`` compression, zero padding and case."""
    old_parts, new_parts = (
        f"split({address}, ':')" for address in (mention, surrogate)
    )
    hextet = f"{new_parts}[IF(i < array_position({old_parts}, ''), i, i + size({new_parts}) - size({old_parts}))]"
    padded = (
        f"IF(part = '', '', repeat('0', length(part) - length({hextet})) || {hextet})"
    )
    formatted = f"array_join(transform({old_parts}, (part, i) -> {padded}), ':')"
    return f"IF({mention} = lower({mention}), {formatted}, upper({formatted}))"


def _append_luhn_digit(digits: str) -> str:
    """Append the Luhn check digit to a string of digits."""
    weighted_digit = "int(IF(i % 2 = 0, translate(d, '123456789', '246813579'), d))"
    weighted_digits = f"transform(split(reverse(body), ''), (d, i) -> {weighted_digit})"
    check_digit = f"pmod(-aggregate({weighted_digits}, 0, (total, d) -> total + d), 10)"
    return f"transform(array({digits}), body -> body || string({check_digit}))[0]"


def _build_iban(country_code: str, account: str) -> str:
    """Build an IBAN from the country code, two computed mod-97 check digits and the account."""
    values = f"transform(split(body || {country_code} || '00', ''), c -> int(conv(c, 36, 10)))"
    remainder = (
        f"aggregate({values}, 0, (rest, v) -> (rest * IF(v > 9, 100, 10) + v) % 97)"
    )
    check_digits = f"lpad(string(98 - {remainder}), 2, '0')"
    return f"transform(array({account}), body -> {country_code} || {check_digits} || body)[0]"


def _generate_blended_name(name: str, gender: str, seed: str, attempt: int) -> str:
    """Combine the prefix of one known given name with the suffix of another.

    Evaluates to null if no name list matches the script and gender. Later attempts insert syllables
    between the parts. If the blend is itself a known name, the original name is returned so that
    the attempt is rejected.
    """
    name_pool = case_when(
        (
            f"{gender} = '{pool_gender}' AND {_has_unicode_property(name, f'Is{script}')}",
            literal(names),
        )
        for (script, pool_gender), names in GIVEN_NAMES.items()
    )
    prefix_name, suffix_name = (
        f"lower(names[int(pmod(xxhash64({seed}, -{n}), size(names)))])" for n in (1, 2)
    )
    infix = _randomize_characters(
        f"repeat(left({suffix_name}, 2), {attempt // 2})", seed
    )
    blend = f"transform(array({name_pool}), names -> left({prefix_name}, 2) || {infix} || substr({suffix_name}, 3))"
    return f"transform({blend}, blend -> IF({is_in('blend', _KNOWN_GIVEN_NAMES)}, {name}, blend))[0]"


def _next_given_name(name: str, key: bytes) -> str:
    """Map a known given name through a keyed cyclic permutation: one-to-one and never to itself."""
    pairs = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names,
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        pairs += [
            f"'{source}', '{target}'"
            for source, target in zip(shuffled, [*shuffled[1:], shuffled[0]])
        ]
    return f"map({', '.join(pairs).lower()})[{name}]"
