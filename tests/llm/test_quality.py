"""Test that the quality rules accept prose and report a rejection reason for low-quality text."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import quality
from holdfast.llm.text_profile import (
    count_character_classes,
    jensen_shannon_distance,
    extract_terms,
    word_counts,
)
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    make_edge_case_documents,
    collect_sorted_tuples,
    generate_text,
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
    )


@given(
    st.lists(st.sampled_from([*"é😀#<\n\n\r\x0b\x1c\xa0", "a ", "a ", "b ", "A "])).map(
        "".join
    )
)
@settings(max_examples=1000, deadline=None, database=None)
def test_word_counts_match_reference_implementation(text):
    assert word_counts(text) == reference_counts(text)


def test_counts_and_distances_match_hand_computed_values():
    assert word_counts("a b c x\na b c\n\n\na b c\n$5 é") == (12, 13, 1, 1, 9)
    assert count_character_classes("Ab 2026, 7 中|").tolist() == [1, 1, 1, 2, 3, 1, 1]
    p = np.array([2, 0])
    q = np.array([0, 5])
    uniform = np.array([3, 3])
    assert (jensen_shannon_distance(p, p), jensen_shannon_distance(p, q)) == (0, 1)
    assert jensen_shannon_distance(p, uniform) == pytest.approx(
        (1.5 - 0.75 * math.log2(3)) ** 0.5
    )


def test_base_rules_at_threshold_boundaries():
    def get_reason(words):
        return quality.assess_text(" ".join(words), "en", quality.QualityRules(), {})[
            "reason"
        ]

    words = [f"w{i}" for i in range(50)]
    assert (get_reason(words), get_reason(words[1:])) == (None, "too_short")
    assert (get_reason(words + ["x"] * 50), get_reason(words + ["x"] * 51)) == (
        None,
        "repetitive",
    )


def test_rejects_low_quality_text_when_a_third_of_corpus_is_duplicate_spam(spark):
    spam = generate_text("flood").upper().replace(" ", "!! ")
    keyword_stuffed = " ".join(
        f"buy {word}" for word in generate_text("stuffed", 20_000).split()
    )
    cases = [
        (generate_text("a") + " Call 555-010-9999 or 4000123412341234.", "en", None),
        (generate_text("b", lang="de"), "de", None),
        (generate_text("c", lang="de"), "en", "common_words"),
        (generate_text("d", 99, lang="de"), "en", None),
        (generate_text("e", lang="de"), None, None),
        (generate_text("f"), "rare", None),
        (generate_text("g").replace(" ", " | "), "en", "character_classes"),
        (generate_text("h").replace(" ", "### "), None, "character_classes"),
        (spam, "en", "character_classes"),
    ]
    cases += [
        (generate_text(n, 50 + 4 * n, lang), lang, None)
        for n in range(40)
        for lang in ("en", "de")
    ]
    rows = cases + [(keyword_stuffed, "en", None)] + [(spam, "en", None)] * 45
    df = documents(spark, [row[0] for row in rows], lang=[row[1] for row in rows])
    profiles = quality.fit_language_profiles(df)
    assert set(profiles) == {"en", "de", None}
    assert {word.decode() for word in profiles["en"].words[:15]} == set(
        COMMON_WORDS["en"]
    )

    verdicts = sorted(quality.assess_quality(df, references=profiles).collect())
    assert [row.reason for row in verdicts[: len(cases)]] == [
        reason for _, _, reason in cases
    ]
    assert [row.word_distance is None for row in verdicts[2:6]] == [
        False,
        True,
        True,
        True,
    ]
    filtered_df = quality.drop_low_quality(df, references=profiles)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        r.doc_id for r in verdicts if r.kept
    ]


def test_duplicated_corpus_yields_same_language_profiles(spark):
    def fit_profile(texts):
        df = documents(spark, texts, lang=["en"] * len(texts))
        return [list(field) for field in quality.fit_language_profiles(df)["en"]]

    texts = [generate_text(n) for n in range(30)]
    assert fit_profile(texts * 2) == fit_profile(texts)


def test_edge_case_rows_fall_back_to_base_rules_when_too_few_to_fit_profile(spark):
    edge_case_df = make_edge_case_documents(spark)
    non_blank_rows = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()]
    expected = sort_null_safe(
        (row[0], row in non_blank_rows, row not in non_blank_rows)
        for row in EDGE_CASE_ROWS
    )
    assert (
        collect_sorted_tuples(
            quality.assess_quality(edge_case_df), "doc_id", "kept", "base_failed"
        )
        == expected
    )
    filtered_df = quality.drop_low_quality(edge_case_df)
    assert filtered_df.columns == edge_case_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sort_null_safe(
        non_blank_rows
    )


def test_empty_input_without_language_column_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert quality.assess_quality(empty_df).collect() == []
    assert quality.drop_low_quality(empty_df).collect() == []


@pytest.mark.parametrize("copies", [2, 900])
def test_profiles_and_verdicts_match_deduplicated_corpus(spark, copies):
    distinct = [generate_text(n, 60 + 5 * n) for n in range(30)] + [
        generate_text("junk").replace(" ", " | ")
    ]
    texts = distinct + distinct[-1:] * copies + [f"note {n}" for n in range(3000)]
    df = documents(spark, texts, lang=["en"] * len(texts))
    rules = quality.QualityRules()
    profiles = quality.fit_language_profiles(df)

    class_shares = np.median(
        [np.rint(count_character_classes(t) * (1000 / len(t))) for t in distinct],
        axis=0,
    )
    term_counts = Counter(word for text in distinct for word in extract_terms(text))
    top_words = sorted(term_counts, key=lambda word: (-term_counts[word], word))[
        : len(profiles["en"].words)
    ]
    assert profiles["en"].class_shares.tolist() == class_shares.tolist()
    assert list(profiles["en"].words) == top_words

    def js_distance(p, q):
        p, q = np.divide(p, sum(p)), np.divide(q, sum(q))
        kl_terms = [
            a * np.log2(2 * a / (a + b)) for a, b in [*zip(p, q), *zip(q, p)] if a
        ]
        return np.sqrt(sum(kl_terms) / 2)

    def to_histogram(counts):
        return [
            *(counts[word] for word in top_words),
            counts.total() - sum(counts[w] for w in top_words),
        ]

    def is_kept(text):
        is_word_outlier = (
            js_distance(
                to_histogram(Counter(extract_terms(text))), to_histogram(term_counts)
            )
            > rules.max_word_distance
        )
        is_class_outlier = (
            js_distance(count_character_classes(text), class_shares)
            > rules.max_class_distance
        )
        return not is_class_outlier and not (
            is_word_outlier and len(text.split()) >= rules.min_words_compared
        )

    verdicts = sorted(quality.assess_quality(df, references=profiles).collect())
    assert (
        [row.kept for row in verdicts[:31]]
        == list(map(is_kept, distinct))
        != [True] * 31
    )
