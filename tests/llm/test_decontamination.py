"""Tests that q-gram filtering with banded alignment finds the same matches as full alignment."""

import random

import pytest

from holdfast.llm import qgrams
from holdfast.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from holdfast.llm.qgrams import QGramIndex, MatchTolerance
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_null_safe,
    make_edge_case_documents,
    collect_sorted_tuples,
    generate_text,
)
from tests.support import LARGE_DATA_CONF, capture_plans, settings

BENCHMARK_ITEM = generate_text("item", 36)


def benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance to any substring of the text, using the full DP matrix."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, start=1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != passage_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("hits_at_once", [50, 1 << 18])
@pytest.mark.parametrize(
    ("tolerance", "alphabet"),
    [
        (MatchTolerance(), "abcdeé"),
        (MatchTolerance(), "ab"),
        (MatchTolerance(24, 8, 12, 0.2), "abc"),
    ],
)
def test_qgram_filter_has_no_false_negatives(
    monkeypatch, tolerance, alphabet, hits_at_once
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(alphabet)

    def random_string(min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    passages = [
        random_string(tolerance.shortest_item, tolerance.passage_chars)
        for _ in range(5)
    ]
    texts = [
        random_string(0, n % 2 * 20)
        + apply_random_edits(rng, passages[n % 5], n % 9, alphabet)
        + random_string(0, n % 3 * 9)
        for n in range(60)
    ]
    distances = {
        (text_idx, passage_idx): min_substring_edit_distance(passage, text)
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
    }
    max_edits = [
        int(len(passage) * tolerance.error_rate + 1e-9) for passage in passages
    ]
    matches = QGramIndex(passages, tolerance).search(texts)
    expected = {
        pair: edits for pair, edits in distances.items() if edits <= max_edits[pair[1]]
    }
    assert {occurrence[:2]: occurrence.edits for occurrence in matches} == expected
    assert 20 < len(matches)
    for text_idx, passage_idx, edits, start, end in matches:
        assert (
            min_substring_edit_distance(
                passages[passage_idx], texts[text_idx][start:end]
            )
            == edits
        )


def test_passage_does_not_match_across_text_boundaries():
    passage = "".join(random.Random(1).choices("abcdefgh", k=64))
    assert (
        QGramIndex([passage], MatchTolerance()).search([passage[:32], "", passage[32:]])
        == []
    )


def test_detects_reformatted_mistyped_and_partial_quotations(spark):
    item_with_typos = "".join(
        "x" if pos % 25 == 12 else char for pos, char in enumerate(BENCHMARK_ITEM)
    )
    quotations = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper().replace(" ", ",\n "),
        item_with_typos,
        " ".join(BENCHMARK_ITEM.split()[9:25]),
    ]
    clean_snippets = [
        " ".join(BENCHMARK_ITEM.split()[:6]),
        " ".join(reversed(BENCHMARK_ITEM.split())),
        "",
    ]
    texts = [
        f"😀 {generate_text(n)} {part} {generate_text(-n - 1)}"
        for n, part in enumerate(quotations + clean_snippets)
    ]
    corpus_df = documents(spark, texts)
    benchmark_df = benchmark(
        spark, (7, BENCHMARK_ITEM), (8, generate_text("unused", 30))
    )
    report = {
        row.doc_id: row
        for row in build_contamination_report(corpus_df, benchmark_df).collect()
    }
    assert [report[n].contaminated for n in range(7)] == [True] * 4 + [False] * 3
    assert [report[n].edits for n in range(5)] == [0, 0, 2, 0, None]
    assert (report[0].item_id, report[0].n_items, report[4].n_items) == (7, 1, 0)
    assert texts[0][report[0].start : report[0].end] == BENCHMARK_ITEM.removesuffix(".")
    with settings(spark, LARGE_DATA_CONF):
        assert collect_sorted_tuples(
            drop_contaminated(corpus_df, benchmark_df), "doc_id"
        ) == [(4,), (5,), (6,)]


def test_matches_are_independent_of_benchmark_block_size(spark):
    benchmark_df = benchmark(
        spark, *((n, generate_text(f"item {n}", 25)) for n in range(10))
    )
    corpus_df = documents(
        spark,
        [
            f"{generate_text(n)} {generate_text(f'item {n % 20}', 25)}"
            for n in range(40)
        ],
    )
    single_block_df = find_benchmark_matches(corpus_df, benchmark_df)
    multi_block_df = find_benchmark_matches(
        corpus_df, benchmark_df, passages_per_block=25
    )
    expected_pairs = [(doc_id, doc_id % 20) for doc_id in range(40) if doc_id % 20 < 10]
    assert collect_sorted_tuples(
        single_block_df, "doc_id", "item_id"
    ) == sort_null_safe(expected_pairs)
    assert collect_sorted_tuples(
        multi_block_df, *multi_block_df.columns
    ) == collect_sorted_tuples(single_block_df, *single_block_df.columns)


def test_scans_corpus_once_regardless_of_block_count(spark, tmp_path):
    documents(spark, [BENCHMARK_ITEM]).write.parquet(str(tmp_path / "corpus"))
    corpus_df = spark.read.parquet(str(tmp_path / "corpus"))
    benchmark_df = benchmark(spark, (1, BENCHMARK_ITEM))
    plans = capture_plans(
        lambda: find_benchmark_matches(corpus_df, benchmark_df, passages_per_block=2)
    )
    assert sum(plan.count("FileScan") for plan in plans) == 1


def test_short_items_require_exact_match_and_very_short_items_require_full_text_match(
    spark,
):
    benchmark_df = benchmark(
        spark, (1, "What is the capital of France?"), (2, "Yes, sir")
    )
    texts = [
        "😀 Quiz: what  is the capital of FRANCE",
        "What is the capital of Frances?",
        "What is the capitol of France?",
        " yes sir!",
        "He said yes, sir.",
    ]
    matches_df = find_benchmark_matches(documents(spark, texts), benchmark_df)
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id", "start", "end") == [
        (0, 1, 8, 38),
        (3, 2, 1, 8),
    ]


def test_edge_case_rows_and_items_are_matched_independently_by_text(spark):
    long_text_suffix = LONG_TEXT[-150:]
    duplicate_id_excerpt = generate_text("another of that id")[200:400]
    too_short_items = [(2, None), (3, ""), (4, "the")]
    benchmark_df = benchmark(
        spark,
        (1, long_text_suffix),
        (1, long_text_suffix),
        (None, duplicate_id_excerpt),
        *too_short_items,
    )
    edge_case_df = make_edge_case_documents(spark)
    contaminated_rows = (EDGE_CASE_ROWS[3], EDGE_CASE_ROWS[7])
    expected = sort_null_safe(
        (row[0], int(row in contaminated_rows)) for row in EDGE_CASE_ROWS
    )
    assert (
        collect_sorted_tuples(
            build_contamination_report(edge_case_df, benchmark_df), "doc_id", "n_items"
        )
        == expected
    )
    clean_df = drop_contaminated(edge_case_df, benchmark_df)
    assert clean_df.columns == edge_case_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_null_safe(
        row for row in EDGE_CASE_ROWS if row not in contaminated_rows
    )


def test_empty_tables(spark):
    assert (
        build_contamination_report(
            documents(spark, []), benchmark(spark, (1, BENCHMARK_ITEM))
        ).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, [BENCHMARK_ITEM]), benchmark(spark)).count()
        == 1
    )
