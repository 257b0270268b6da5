"""Test the source audit against a brute-force sum over all terms for every source pair."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.arrays import sizes_to_offsets
from holdfast.llm.divergence import (
    SourceProfiles,
    audit_sources,
    compute_source_divergences,
)
from holdfast.llm.pattern_tree import PatternTree
from holdfast.llm.queries import source_divergence
from holdfast.llm.statements import SOURCE_DIVERGENCE_SQL
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    collect_sorted_tuples,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_dicts,
    run_sql,
    settings,
)

COLUMNS = ("lang", "source", "part", "item", "value", "rank")


def shares(counts, vocabulary):
    smoothed_total = sum(counts[term] + 1 for term in vocabulary)
    return {
        term: 1 + 10**9 * (counts[term] + 1) // smoothed_total for term in vocabulary
    }


def chi_square_contributions(p, q):
    return {term: (p[term] - q[term]) ** 2 // q[term] for term in p}


def reference_audit(rows, min_documents=3, max_terms=200):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(
            "[a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    report = []
    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        q = shares(sum(sources.values(), Counter()), vocabulary)
        source_shares = {
            source: shares(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in source_shares.items():
            overused = {
                t: v
                for t, v in chi_square_contributions(p, q).items()
                if sources[source][t] and p[t] > q[t]
            }
            divergences = {
                o: sum(chi_square_contributions(p, source_shares[o]).values())
                for o in source_shares
                if o != source
            }
            for part, values, limit in (
                ("pair", divergences, None),
                ("term", overused, max_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda pair: (-pair[1], pair[0].encode())
                )
                report += [
                    (lang, source, part, *v, n) for n, v in enumerate(ranked[:limit], 1)
                ]
    return sorted(report)


def make_corpus(spark, rows):
    langs, sources, texts = (list(column) for column in zip(*rows))
    labels = {
        "lang": pa.array(langs, pa.string()),
        "source": pa.array(sources, pa.string()),
    }
    return documents(spark, texts, **labels)


def make_skewed_rows():
    """Build rows with skewed source sizes, sources without terms, and tiny or empty vocabularies."""
    rng = random.Random(5)
    terms = ["".join(letters) for letters in itertools.product("aBéÉ😀￿", repeat=3)]
    weights = [1 / rank for rank in range(1, len(terms) + 1)]
    rows = [
        (
            rng.choice(["en", "en", "de", None, ""]),
            rng.choice(["hot"] * 6 + ["a", "b", "c", "é", "😀", "￿", None]),
            rng.choice(" 7_\n'").join(
                rng.choices(terms, weights, k=rng.randint(0, 60))
            ),
        )
        for _ in range(150)
    ]
    return rows + [
        ("en", "silent", None),
        ("en", "digits", "123 456"),
        ("bare", "a", "once only"),
        ("bare", "b", "once"),
        *[("single", "a", "same text")] * 3,
    ]


@given(st.lists(st.tuples(st.sets(st.integers(0, 6)), st.integers(1, 9)), max_size=12))
def test_pattern_tree_has_one_node_per_prefix_and_correct_pair_weights(rows):
    paths = [sorted(items) for items, _ in rows]
    tree = PatternTree.of(
        np.array([item for path in paths for item in path], np.int64),
        sizes_to_offsets(np.array([len(path) for path in paths], np.int64)),
        np.array([count for _, count in rows], np.int64),
    )
    assert len(tree.item) == len(
        {tuple(p[: n + 1]) for p in paths for n in range(len(p))}
    )
    actual, expected = Counter(), Counter()
    for item, ancestor, weight in itertools.chain(
        *(zip(*step) for step in tree.with_ancestors())
    ):
        actual[ancestor, item] += weight
    for path, (_, count) in zip(paths, rows):
        expected.update(dict.fromkeys(itertools.combinations(path, 2), count))
    assert actual == expected


@pytest.mark.parametrize(
    ("limits", "overrides"), [((3, 200), {}), ((1, 4), LARGE_DATA_CONF)]
)
def test_audit_matches_reference_implementation(spark, limits, overrides):
    rows = make_skewed_rows()
    with settings(spark, overrides):
        actual = collect_sorted_tuples(
            audit_sources(make_corpus(spark, rows), *limits), *COLUMNS
        )
    assert sorted(actual) == reference_audit(rows, *limits)


def test_shares_are_exact_when_scaled_counts_exceed_int64(spark):
    counts = {
        "a": Counter(x=4 * 10**13 + 1, y=7),
        "b": Counter(x=3, y=10**12, z=10**11),
    }
    term_counts = [
        ("en", source, term, n)
        for source in counts
        for term, n in counts[source].items()
    ]
    term_counts = spark.createDataFrame(
        term_counts, "lang string, source string, term string, count bigint"
    )
    sources = [
        ("en", s, n, counts[s].total() + 3, 3 - len(counts[s]))
        for n, s in enumerate(counts)
    ]
    sources = spark.createDataFrame(
        sources, ["lang", "source", "number", "mass", "absent_terms"]
    )
    spectra = term_counts.selectExpr("lang", "source", "count", "1L AS terms")
    divergences_df = compute_source_divergences(
        SourceProfiles(term_counts, spectra, sources)
    )
    a, b = (shares(source_counts, "xyz") for source_counts in counts.values())
    expected = [
        ("a", sum(chi_square_contributions(a, b).values())),
        ("b", sum(chi_square_contributions(b, a).values())),
    ]
    assert collect_sorted_tuples(divergences_df, "source", "divergence") == expected


def test_each_edge_case_row_counts_as_a_document(spark):
    edge_case_df = make_edge_case_documents(spark).selectExpr(
        "*", "string(abs(doc_id) % 3) AS source"
    )
    rows = [
        (None, None if doc_id is None else str(abs(doc_id) % 3), text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(
        collect_sorted_tuples(audit_sources(edge_case_df), *COLUMNS)
    ) == reference_audit(rows)


def test_empty_input_returns_empty_report(spark):
    report = audit_sources(documents(spark, []))
    assert (tuple(report.columns), report.collect()) == (COLUMNS, [])


def test_report_matches_reference_sql(spark, data):
    expected = run_sql(data, SOURCE_DIVERGENCE_SQL)
    assert expected
    assert_same_rows(collect_dicts(source_divergence(spark, data)), expected)
