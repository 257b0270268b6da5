"""Test each corpus pipeline stage and the reports on the sample corpus."""

import hashlib
import re
import struct
import zlib

import pytest

import corpus_pipeline
from holdfast.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key, read_rows

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def token_ids_crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_pipeline_packs_only_clean_and_redacted_text(spark, folder):
    clean = [generate_text(i, 150 + 30 * i) for i in range(40)]
    # The password is synthetic test data.
    with_secret, redacted = (
        f"{generate_text('leak')} password={value} x"
        for value in ("hunter22", "[SECRET]")
    )
    dropped = [
        None,
        "short",
        generate_text("junk").replace(" ", "$$$ "),
        f"{generate_text('quoting')} {BENCHMARK_ITEM}",
    ]
    texts = [*clean, with_secret, *dropped, clean[0], clean[39].lower() + " more"]
    df = documents(spark, texts, lang=["en"] * len(texts))
    df.write.parquet(f"{folder}/documents.parquet")
    packed = {}
    for piece in sorted(corpus_pipeline.run(spark, folder).collect()):
        assert piece.ids_crc32 == token_ids_crc32(unpack_token_ids(piece.ids))
        packed.setdefault(piece.doc_id, []).extend(unpack_token_ids(piece.ids))
    assert packed == {
        n: [*reference_token_ids(text), 0] for n, text in enumerate([*clean, redacted])
    }


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(corpus_pipeline.STAGES, (8, 7, 12, 12)))
)
def test_stage_handles_edge_case_documents_and_preserves_schema(
    spark, folder, stage, kept
):
    edge_case_df = make_edge_case_documents(spark)
    result_df = stage[1](spark, edge_case_df, folder)
    assert result_df.dtypes == edge_case_df.dtypes
    rows = [(row.doc_id, row.text) for row in result_df.collect()]
    assert len(rows) == kept and set(rows) <= set(EDGE_CASE_ROWS)


def test_final_stage_packs_edge_case_documents(spark, folder):
    pieces_df = corpus_pipeline.pack(spark, make_edge_case_documents(spark), folder)
    assert pieces_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_failed_run_resumes_after_last_completed_stage_unless_input_changed(
    spark, folder, monkeypatch, capsys
):
    input_counts = []

    def filter_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        return docs.filter("text <> 'junk'")

    def failing_stage(spark, docs, sf_dir):
        return docs.selectExpr("string(raise_error('stopped at ' || text)) AS text")

    def run_pipeline(last_stage, output):
        stages = [("keep", filter_stage), ("best_fit_packing", last_stage)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.main([folder, f"{folder}/{output}", "--work", f"{folder}/work"])
        return sorted(
            unpack_token_ids(spark.read.parquet(f"{folder}/{output}").first().ids)
        )

    documents(spark, ["one", "junk"]).write.parquet(f"{folder}/documents.parquet")
    with pytest.raises(Exception, match="stopped at one"):
        run_pipeline(failing_stage, "first")
    assert run_pipeline(corpus_pipeline.pack, "first") == [
        0,
        *reference_token_ids("one"),
    ] and input_counts == [2]
    assert "documents: 2 rows\nkeep: 1 rows\n" in capsys.readouterr().out

    documents(spark, [(2, "")]).write.parquet(
        f"{folder}/documents.parquet", mode="append"
    )
    assert run_pipeline(corpus_pipeline.pack, "second") == [
        0,
        0,
        *reference_token_ids("one"),
    ] and input_counts == [2, 3]


@pytest.fixture(scope="module")
def sample(tiny_data):
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(tiny_data, "documents")
    }


def test_token_reports_match_reference_tokenizer(spark, tiny_data, sample):
    ids_by_doc = {doc_id: reference_token_ids(text) for doc_id, text in sample.items()}
    contents_df = queries.token_file_contents(spark, tiny_data)
    actual = collect_by_key(contents_df, "doc_id", "n_tokens", "ids_crc32")
    assert actual == {
        doc_id: (len(ids) + 1, token_ids_crc32([*ids, 2]))
        for doc_id, ids in ids_by_doc.items()
    }
    pieces = queries.packed_pieces(spark, tiny_data).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids) + 1 for ids in ids_by_doc.values()
    )
    for piece in pieces:
        assert piece.ids_crc32 == token_ids_crc32(
            [*ids_by_doc[piece.doc_id], 0][piece.start :][: piece.length]
        )


def test_shard_report_has_size_and_checksum_per_document(spark, tiny_data, sample):
    actual = collect_by_key(
        queries.shard_layout(spark, tiny_data), "doc_id", "size", "text_crc32"
    )
    encoded = {doc_id: text.encode() for doc_id, text in sample.items()}
    assert actual == {
        doc_id: (len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded.items()
    }


def test_secret_report_counts_and_hashes_spans(spark, data):
    findings = collect_by_key(queries.secret_findings(spark, data), "doc_id")
    assert len(findings) == len(read_rows(data, "documents"))
    assert any(row["spans"] for row in findings.values())
    for row in findings.values():
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
        assert (row["n_assign"], row["n_hex"]) == tuple(
            map(row["spans"].count, ("assign", "hex"))
        )


def test_secret_report_assignment_spans_start_at_keyword(spark, tmp_path):
    # These credentials are synthetic test data.
    texts = [f'😀 Token = "{"ab" * 12}" apikey:AKIA{"Q" * 16}', "password=short", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    columns = ("n_assign", "n_access", "n_hex", "spans", "base_sha256")
    findings = collect_by_key(
        queries.secret_findings(spark, str(tmp_path)), "doc_id", *columns
    )
    spans = "assign:2:35,hex:11:35,assign:37:64,access:44:64"
    expected_with_secrets = (2, 1, 1, spans, hashlib.sha256(spans.encode()).hexdigest())
    expected_clean = (0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert findings == {0: expected_with_secrets, 1: expected_clean, 2: expected_clean}


def test_contamination_report_flags_only_documents_containing_benchmark_items(
    spark, tiny_data, sample
):
    items = [row["text"].lower() for row in read_rows(tiny_data, "benchmark")]
    actual = collect_by_key(
        queries.benchmark_contamination(spark, tiny_data), "doc_id", "contaminated"
    )
    assert actual == {
        n: any(item in text.lower() for item in items) for n, text in sample.items()
    }


def test_quality_verdicts_agree_with_held_out_labels(spark, data):
    verdicts = collect_by_key(queries.quality_verdicts(spark, data), "doc_id")
    labels = [
        row
        for row in read_rows(data, "labels")
        if verdicts[row["doc_id"]]["n_words"] >= 50
    ]
    n_correct = sum(verdicts[row["doc_id"]]["kept"] == row["quality"] for row in labels)
    assert n_correct / len(labels) > 0.99


def test_duplicate_texts_share_a_simhash_component(spark, tiny_data, sample):
    components = collect_by_key(queries.simhash_components(spark, tiny_data), "doc_id")
    assignments = {
        (sample[n], row["fingerprint"], row["component_id"])
        for n, row in components.items()
    }
    assert len(assignments) == len(set(sample.values())) < len(sample)
    assert {len(fingerprint) for _, fingerprint, _ in assignments} == {16}


def test_sample_pii_is_replaced_and_clean_texts_are_unchanged(spark, tiny_data, sample):
    actual = collect_by_key(queries.surrogate_texts(spark, tiny_data), "doc_id", "text")
    changed_ids = {doc_id for doc_id, text in sample.items() if actual[doc_id] != text}
    pii_pattern = re.compile(r"@|\) 555-|\b\d{16}\b|\d+\.\d+\.\d+\.\d+")
    assert (
        changed_ids
        == {doc_id for doc_id, text in sample.items() if pii_pattern.search(text)}
        != set()
    )
    assert not any(
        "example.com" in text or ") 555-" in text for text in actual.values()
    )
