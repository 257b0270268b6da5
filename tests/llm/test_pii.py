"""Test that PII surrogates preserve type, format, script and gender and are consistent per entity.

All names, addresses and numbers here are synthetic test data.
"""

import hmac
import random
import re
from ipaddress import IPv6Address

import pytest

from holdfast.llm.person_names import GIVEN_NAMES
from holdfast.llm.pii import assign_surrogates, replace_personal_data
from holdfast.llm.pii_entities import hmac_sha256
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    make_edge_case_documents,
    collect_sorted_tuples,
    generate_text,
)
from tests.support import LARGE_DATA_CONF, settings

KEY = b"a key for the tests"
TEXTS = {
    "email": "ann.lee42@mail.example.com, ANN.LEE42@MAIL.EXAMPLE.COM, bo@mail.example.com.",
    "cyrillic email": "иван7@пример.рф",
    "phone": "+1 (202) 555-0143; 202.555.0143; +44 20 7946 0958",
    "card": "4000 1234 1234 1234; 4000123412341234; 3700-123456-12345",
    "iban": "DE89 3704 0044 0532 0130 00; DE89370400440532013000; GB82 WEST 1234 5698 7654 32",
    "ip": "192.0.2.17; 192.000.002.017.",
    "ipv6": "2001:db8::8a2e:70; 2001:0DB8:0000:0000:0000:0000:8A2E:0070; fe80::1; 2001::0",
    "ssn": "000-12-3456",
    "particles": "Carmen de la Vega wrote to Herr von Arnim. Vega signed.",
    "names": "Maria Kowalska met Dr. John O'Neill-Ray. Kowalska told John; Kowalskas did not.",
    "scripts": "Ольга Петрова и Νίκος Παππάς",
    "elsewhere": "Ms Kowalska: 202-555-0143",
    "clean": "Version 2.0 of 1.2.3.4.5 and 999.1.1.1, 2026-10-04, a1234567890123456, @all, Maria.",
    "long": f"{LONG_TEXT} 000-12-3456",
    "long mention": "Ab" * 50_000 + "@example.com",
}


def replace_pii_in_texts(spark, texts, key):
    return sorted(replace_personal_data(documents(spark, list(texts)), key).collect())


def replace_pii_in_samples(spark, key):
    return dict(zip(TEXTS, replace_pii_in_texts(spark, TEXTS.values(), key)))


@pytest.fixture(scope="module")
def rows(spark):
    return replace_pii_in_samples(spark, KEY)


@pytest.fixture(scope="module")
def texts(rows):
    return {name: row.text for name, row in rows.items()}


def shape(text):
    return re.sub(r"\d", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize(
    "name", ["email", "phone", "card", "iban", "ssn", "long mention"]
)
def test_replaces_every_mention_and_preserves_format(texts, name):
    assert shape(texts[name]) == shape(TEXTS[name])
    assert not any(mention in texts[name] for mention in re.split("[;,] ", TEXTS[name]))


def test_entity_variants_get_the_same_surrogate(texts):
    lower, upper, same_domain = texts["email"].split(", ")
    assert upper == lower.upper() and lower.endswith(".com")
    assert same_domain.partition("@")[2] == lower.partition("@")[2] + "."
    full, dotted, uk_phone = texts["phone"].split("; ")
    assert (
        extract_digits(full)
        == "1" + extract_digits(dotted)
        == "1" + extract_digits(texts["elsewhere"])
    )
    assert uk_phone.startswith("+44 ")
    unpadded, padded = texts["ip"].split("; ")
    assert (
        padded == f"{unpadded}."
        and shape(unpadded) == "999.9.9.99"
        and unpadded != "192.0.2.17"
    )
    assert max(map(int, unpadded.split("."))) < 256
    assert texts["long"] == f"{LONG_TEXT} {texts['ssn']}"


def test_card_surrogates_preserve_network_and_pass_luhn_check(texts):
    cards = [extract_digits(card) for card in texts["card"].split("; ")]
    assert cards[0] == cards[1] and [card[0] for card in cards] == ["4", "4", "3"]
    for card in cards:
        weighted_digits = (
            int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(card))
        )
        assert sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def test_iban_surrogates_preserve_country_and_have_valid_check_digits(texts):
    spaced, compact, uk_iban = texts["iban"].replace(" ", "").split(";")
    assert spaced == compact and (compact[:2], uk_iban[:2]) == ("DE", "GB")
    for iban in (compact, uk_iban):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_ignores_iban_candidates_with_invalid_length_or_country(spark):
    codes = [
        "DE8937040044053201300",
        "DE893704004405320130001",
        "QQ89370400440532013000",
    ]
    assert sorted(
        row.text for row in replace_pii_in_texts(spark, codes, KEY)
    ) == sorted(codes)


def test_ipv6_surrogates_preserve_scope_and_notation(texts):
    compressed, exploded, link_local, prefix_only = texts["ipv6"].split("; ")
    assert re.fullmatch("2001:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{2}", compressed)
    assert (
        exploded == IPv6Address(compressed).exploded.upper()
        and IPv6Address(link_local).is_link_local
    )
    originals = set(map(IPv6Address, TEXTS["ipv6"].split("; ")))
    assert (
        len(set(map(IPv6Address, (compressed, link_local, prefix_only))) - originals)
        == 3
    )


def test_code_and_timestamps_with_colons_are_not_detected_as_ipv6(spark):
    inputs = [
        "face::add",
        "2026:10:04 12:00:00",
        "x2001:db8::1",
        "2001:1:2:3:4:5:6:7:8",
    ]
    assert sorted(
        row.text for row in replace_pii_in_texts(spark, inputs, KEY)
    ) == sorted(inputs)


def test_replaces_surnames_and_preserves_particles(texts):
    pattern = r"(\w+) de la (\w{4}) wrote to Herr von (\w{5})\. \2 signed\."
    names = re.fullmatch(pattern, texts["particles"]).groups()
    assert not set(names) & {"Carmen", "Vega", "Arnim"}


def test_name_surrogates_preserve_gender_and_are_consistent_across_documents(texts):
    pattern = r"(\w+) (\w{5}ska) met Dr\. (\w+) O'(\w{5})-(\w{3})\. \2 told \3; Kowalskas did not\."
    female_name, surname, male_name, *compound_surname = re.fullmatch(
        pattern, texts["names"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"]
        and male_name in GIVEN_NAMES["Latin", "male"]
    )
    assert not {female_name, surname, male_name, *compound_surname} & {
        "Maria",
        "Kowalska",
        "John",
        "Neill",
        "Ray",
    }
    assert surname.istitle() and texts["elsewhere"].startswith(f"Ms {surname}: ")


def test_full_names_detected_from_context_are_replaced_across_documents(spark):
    non_pii_texts = [
        "Thanks Mary The report is here. The end.",
        "Order 4000123412341235 of 2026100412000000 has shipped.",
        "Brown bread is brown. Product Name: Super Widget",
        *(f"a brown {noun}" for noun in ("dog", "hat", "box")),
    ]
    cases = {
        "Dr. Kevin Brown and Mrs. Nancy Wilson": r"Dr\. (?P<k>\w+) (?P<b>\w+)"
        r" and Mrs\. \w+ (?P<w>\w+)",
        "John Smith": r"(?P<j>\w+) (?P<s>\w+)",
        "Smith, JOHN SMITH, Kevin Brown, Wilson": r"(?P=s), (?P=j) (?P=s), (?P=k) (?P=b), (?P=w)",
        "Name: İlkay Okafor": r"Name: \w+ \w+",
        "Ask Ngozi Eze at ngozi.eze@example.com": r"Ask \w+ \w+ at \S+",
        "姓名：欧阳娜娜。欧阳娜娜来了": r"姓名：(?P<h>[一-鿿]{4})。(?P=h)来了",
        "홍길동 씨": "[가-힣]{3} 씨",
        "الاسم: خالد منصور": "الاسم: [ا-ي]+ [ا-ي]+",
        "नाम: विकास गुप्ता": "नाम: [ऀ-ॿ]+ [ऀ-ॿ]+",
    }
    rows = replace_pii_in_texts(spark, [*non_pii_texts, *cases], KEY)
    assert [(row.text, row.n_replaced) for row in rows[:6]] == [
        (text, 0) for text in non_pii_texts
    ]
    joined = "\n".join(row.text for row in rows[6:])
    assert re.fullmatch("\n".join(cases.values()), joined, re.IGNORECASE)
    assert rows[8].text.split(", ")[1].isupper()
    unchanged_words = set(re.findall(r"[\wऀ-ॿ]+", " ".join(cases))) & set(
        re.findall(r"[\wऀ-ॿ]+", joined)
    )
    assert unchanged_words == {
        "Dr",
        "and",
        "Mrs",
        "Name",
        "Ask",
        "at",
        "com",
        "姓名",
        "씨",
        "الاسم",
        "नाम",
    }


def test_out_of_vocabulary_names_are_replaced_one_to_one(spark):
    rng = random.Random(2)
    names = rng.sample(
        sorted({w.title() + "x" for w in re.findall("[a-z]{6}", LONG_TEXT)}), 400
    )
    people = [
        (rng.choice(["Mr.", "Mrs."]), *names[i : i + 2]) for i in range(0, 400, 2)
    ]
    texts = [
        f"{generate_text(n, 20)} {' '.join(person)} agreed."
        for n, person in enumerate(people)
    ]
    texts += [
        f"Then {given_name} {surname} left; {surname} did."
        for _, given_name, surname in people
    ]
    texts += [generate_text(seed) for seed in range(50)]
    changes = {
        (old, new)
        for text, row in zip(texts, replace_pii_in_texts(spark, texts, KEY))
        for old, new in zip(text.split(), row.text.split(), strict=True)
        if old != new or old in names
    }
    surrogate_by_name = dict(changes)
    assert len(changes) == len(set(surrogate_by_name.values()) - set(names)) == 400
    assert surrogate_by_name.keys() == set(names)
    for title, given_name, _ in people:
        known_names = GIVEN_NAMES["Latin", "male" if title == "Mr." else "female"]
        assert surrogate_by_name[given_name].endswith(
            tuple(name[2:] for name in known_names)
        )


def test_surrogates_preserve_script(texts):
    pattern = r"(\w+) [А-ЯЁ][а-яё]{3}ова и (\w+) [Α-Ω][ά-ώ]{5}"
    female_name, male_name = re.fullmatch(pattern, texts["scripts"]).groups()
    assert (
        female_name in GIVEN_NAMES["Cyrillic", "female"]
        and male_name in GIVEN_NAMES["Greek", "male"]
    )
    assert set(texts["scripts"].split()) & set(TEXTS["scripts"].split()) == {"и"}
    assert re.fullmatch(r"[а-яё]{4}\d@(?!пример)[а-яё]{6}\.рф", texts["cyrillic email"])


def test_pii_lookalikes_are_unchanged(rows):
    assert (rows["clean"].text, rows["clean"].n_replaced) == (TEXTS["clean"], 0)
    assert (rows["phone"].n_replaced, rows["names"].n_replaced) == (3, 7)


def test_surrogates_are_deterministic_per_key(spark, rows):
    with settings(spark, LARGE_DATA_CONF):
        assert replace_pii_in_samples(spark, KEY) == rows
    other_key_rows = replace_pii_in_samples(spark, b"another key")
    assert [name for name in TEXTS if other_key_rows[name] == rows[name]] == ["clean"]


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_hmac_sha256_matches_standard_library(spark, key):
    (digest,) = spark.sql(f"SELECT {hmac_sha256(key, repr('é'))}").first()
    assert digest == hmac.digest(key, "é".encode(), "sha256").hex()


def test_surrogates_are_unique_and_disjoint_from_originals_when_format_is_saturated(
    spark,
):
    originals = {consonant + vowel for consonant in "bcdfghjklmnp" for vowel in "aeiou"}
    rows = [("name", name, None) for name in originals] * 2
    entities_df = spark.createDataFrame(
        rows, "kind string, identity string, gender string"
    )
    surrogates = assign_surrogates(entities_df, KEY).collect()
    assert all(row.loosened == (len(row.surrogate) > 2) for row in surrogates)
    surrogate_by_identity = {row.identity: row.surrogate for row in surrogates}
    assert set(surrogate_by_identity) == originals
    assert len(set(surrogate_by_identity.values()) - originals) == len(originals)
    assert {len(surrogate) for surrogate in surrogate_by_identity.values()} == {2, 4}


def test_preserves_edge_case_rows_and_extra_columns(spark):
    edge_case_df = make_edge_case_documents(spark)
    assert collect_sorted_tuples(
        replace_personal_data(edge_case_df, KEY), "doc_id", "text"
    ) == sort_null_safe(EDGE_CASE_ROWS)

    with_name_df = edge_case_df.selectExpr(
        "* EXCEPT (text)", "text || ' Mary Major' AS text"
    )
    result_df = replace_personal_data(with_name_df, KEY)
    assert sorted(result_df.columns) == sorted(edge_case_df.columns)
    rows = [row for row in result_df.collect() if row.text]
    assert len(rows) == 10 and len({tuple(row.text.split()[-2:]) for row in rows}) == 1
    for row in rows:
        assert (row.n_chars, row.n_replaced) == (len(row.text), 2)
        assert row["count"] == row.row == row.pattern == row.number == "theirs"


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), KEY).collect() == []
