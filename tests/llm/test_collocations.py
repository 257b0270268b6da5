"""Test phrase counts and collocations against a naive reference, regardless of partitioning."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from holdfast.llm import phrase_counts
from holdfast.llm.collocations import PhraseRules, find_collocations, rank_phrases
from holdfast.llm.hat_trie import HatTrie
from holdfast.llm.phrase_counts import count_phrases
from holdfast.llm.phrase_runs import SortedRun
from holdfast.llm.queries import phrase_collocations
from holdfast.llm.statements import PHRASE_COLLOCATIONS_SQL
from holdfast.llm.words import split_words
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

COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
COUNTS_SCHEMA = "lang string, words array<string>, count bigint"


def split_into_segments(text):
    lowered = (text or "").encode().lower().decode()
    return [
        re.findall("[^ \t]+", segment) for segment in re.split("[.,;:!?\n-\r]", lowered)
    ]


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for words in split_into_segments(text):
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang, *words[start : start + size]
                    ] += 1
    return counts


def reference_collocations(rows, rules):
    counts = reference_ngram_counts(rows, rules.max_words)
    candidates = {
        key: a for key, a in counts.items() if len(key) > 2 and a >= rules.min_count
    }
    subsumed = {
        subphrase
        for (lang, *words), phrase_count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + (start > 0))
        if 100 * phrase_count
        >= rules.absorbing_percent * counts[subphrase := (lang, *words[start:stop])]
    }
    scored = defaultdict(list)
    for lang, *words in candidates.keys() - subsumed:
        a, n = counts[lang, *words], counts[lang,]
        split_counts = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda split: 1000 * a * n // (split[0] * split[1])
        )
        scored[lang].append(
            (" ".join(words), a, left, right, n, 1000 * a * n // (left * right))
        )
    return {
        (lang, rank, *row)
        for lang, phrases in scored.items()
        for rank, row in enumerate(
            sorted(phrases, key=lambda r: (-r[5], -r[1], r[0].encode())), 1
        )
        if rank <= rules.per_language
    }


def generate_repetitive_texts(seed, num_texts=60):
    """Generate ``(lang, text)`` rows with one very frequent bigram.

    The vocabulary is small so that phrases of every length recur.
    """
    rng = random.Random(seed)
    words = [
        "of the",
        "of the",
        "Of",
        "a",
        "É",
        "é",
        "😀",
        "￿",
        "new york",
        "b\0",
        "en",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\v", "\xa0"]
    return [
        (
            rng.choice(["en", "en", "en", "a b", "", None, "und"]),
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randint(0, 150))
            ),
        )
        for _ in range(num_texts)
    ]


def make_corpus(spark, rows):
    langs = pa.array([lang for lang, _ in rows], pa.string())
    return documents(spark, [text for _, text in rows], lang=langs)


@given(st.lists(st.text("aZ é.\t\n😀\0", max_size=12), min_size=1, max_size=6))
def test_split_words_matches_regex_reference(texts):
    words = split_words(pa.array(["left out", *texts])[1:], b" \t", b".\n")
    actual = defaultdict(list)
    for word, text_id, segment_id in zip(
        words.spelled.to_pylist(), words.text, words.piece
    ):
        actual[text_id, segment_id].append(word.decode())
    expected = [
        (i, segment)
        for i, text in enumerate(texts)
        for segment in split_into_segments(text)
        if segment
    ]
    assert [(text_id, segment) for (text_id, _), segment in actual.items()] == expected


@examples(deadline=None)
@given(
    st.integers(0, 1000), st.sampled_from([2, 4, 64]), st.sampled_from([2, 5, 2**32])
)
def test_trie_counts_and_sorts_keys_across_container_bursts(
    seed, container_keys, vocab_size
):
    rng = np.random.default_rng(seed)
    keys = (rng.zipf(1.3, (400, 3)) % vocab_size).astype(np.uint32)
    trie = HatTrie(3, container_keys)
    for batch in np.array_split(keys, 3):
        trie.add(batch)
    subtrees = list(trie.subtrees())
    actual = [
        (tuple(k), n)
        for subtree_keys, counts in subtrees
        for k, n in zip(subtree_keys.tolist(), counts)
    ]
    assert actual == sorted(Counter(map(tuple, keys.tolist())).items())
    assert max(len(counts) for _, counts in subtrees) < 1.5 * container_keys


def test_run_subset_round_trips_with_pruned_vocabulary():
    keys = np.array([[1, 2, 0], [1, 3, 3], [4, 3, 0]], np.uint32)
    full_run = SortedRun(
        pa.array([b"", b"a", b"b", b"c", b"\xff"]), keys, *np.array([[7, 8, 2**31]] * 2)
    )
    run = SortedRun.unpacked(full_run.part(np.array([1, 2])).packed())
    assert run.words.to_pylist() == [b"", b"a", b"c", b"\xff"]
    assert (run.keys.tolist(), run.counts.tolist()) == (
        [[1, 2, 2], [3, 2, 0]],
        [8, 2**31],
    )


@pytest.mark.parametrize(
    ("partition_bytes", "spill_words"), [(1 << 20, 1 << 20), (700, 97)]
)
def test_counts_are_exact_across_partition_and_spill_sizes(
    spark, partition_bytes, spill_words
):
    rows = generate_repetitive_texts(1)
    actual = count_phrases(
        make_corpus(spark, rows), 4, 3, partition_bytes, spill_words
    ).collect()
    expected = sorted(
        (key, count)
        for key, count in reference_ngram_counts(rows, 4).items()
        if count >= 3
    )
    assert sorted(((lang, *words), count) for lang, words, count in actual) == expected


@pytest.mark.parametrize("runs_per_spill", [3, 8])
def test_counts_are_exact_with_multi_stage_shuffle(spark, runs_per_spill):
    rows = (
        generate_repetitive_texts(3) + [("en", "one text with very many copies")] * 30
    )
    actual = count_phrases(
        make_corpus(spark, rows), 4, 3, 700, 400, runs_per_spill
    ).collect()
    expected = sorted(
        (key, count)
        for key, count in reference_ngram_counts(rows, 4).items()
        if count >= 3
    )
    assert sorted(((lang, *words), count) for lang, words, count in actual) == expected


@given(st.integers(1, 10**8), st.integers(2, 1024))
def test_shuffle_plan_respects_max_runs_per_spill(num_partitions, max_runs):
    spans = phrase_counts._plan_shuffle_spans(num_partitions, max_runs)
    assert spans[-1] == 1 and (
        len(spans) == 1 or max_runs ** (len(spans) - 1) < num_partitions
    )
    assert all(
        prev <= max_runs * span for prev, span in zip([num_partitions, *spans], spans)
    )


def test_splits_spills_to_avoid_uint32_count_overflow():
    chunk = phrase_counts._KeyChunk(None, None, np.array([2**31 - 1], np.uint32))
    assert list(map(len, phrase_counts._batch_for_spill([chunk] * 5, 100))) == [2, 2, 1]


def test_balances_hot_prefix_across_partitions(spark):
    text = " ".join(f"of the w{i}" for i in range(4000))
    batch = pa.record_batch({"lang": [b"en"], "text": [text]})
    hot_prefixes = phrase_counts._find_hot_prefixes(
        spark.createDataFrame(pa.table(batch)), 5, 1 << 20, 20, 3
    )
    runs = phrase_counts._spill_runs(
        list(phrase_counts._iter_key_chunks([batch], 5, 1 << 20)), hot_prefixes, 20
    )
    sizes = [len(SortedRun.unpacked(run).counts) for _, run in runs]
    assert sum(sizes) == 12_000 and max(sizes) < 1.5 * 12_000 / 20


@pytest.mark.parametrize(
    ("rules", "overrides"),
    [(PhraseRules(5, 3, 100, 40), {}), (PhraseRules(3, 5, 30, 2000), LARGE_DATA_CONF)],
)
def test_collocations_match_reference(spark, rules, overrides):
    rows = generate_repetitive_texts(2)
    with settings(spark, overrides):
        actual = collect_sorted_tuples(
            find_collocations(make_corpus(spark, rows), rules), *COLUMNS
        )
    assert len(actual) > 50 and sorted(actual) == sorted(
        reference_collocations(rows, rules)
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n = 9 * 10**15 + 7
    a = 10**12 + 1
    x = 3 * 10**13 + 11
    y = 7 * 10**12 + 3
    phrases = {"": n, "x": x, "y": x, "z": y, "x y": x + 1, "y z": y, "x y z": a}
    counts_df = spark.createDataFrame(
        [("en", p.split(), f) for p, f in phrases.items()], COUNTS_SCHEMA
    )
    assert 1000 * a * n // (x * y) == 1000 * a * n // ((x + 1) * y)
    row = rank_phrases(counts_df).filter("phrase = 'x y z'").first()
    assert (row.score, row.cut, row.l, row.r) == (1000 * a * n // (x * y), 1, x, y)


def test_collocations_match_reference_on_edge_case_rows(spark):
    rules = PhraseRules(min_count=2, per_language=300)
    expected = reference_collocations(
        [(None, text) for _, text in EDGE_CASE_ROWS], rules
    )
    assert (
        set(
            collect_sorted_tuples(
                find_collocations(make_edge_case_documents(spark), rules), *COLUMNS
            )
        )
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None, "", " . "]])
def test_corpus_without_words_has_no_collocations(spark, texts):
    assert find_collocations(documents(spark, texts)).collect() == []


def test_report_matches_reference_sql(spark, data):
    expected = run_sql(data, PHRASE_COLLOCATIONS_SQL)
    assert expected
    assert_same_rows(collect_dicts(phrase_collocations(spark, data)), expected)
