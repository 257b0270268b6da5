"""Tests that Simple-8b words match the published layout and that token files round-trip."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from holdfast.llm import files, simple8b
from holdfast.llm.tasks import map_partitions
from holdfast.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from holdfast.llm.tokens import resolve_tokenizer_path
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    sort_null_safe,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
)

token_id_strategy = st.sampled_from(
    [0, 1, 2**15 - 2, 2**15 - 1, 2**15, 2**32 - 1]
) | st.integers(0, 2**32 - 1)
run_strategy = st.tuples(
    token_id_strategy | st.integers(0, 300), st.sampled_from([1, 1, 1, 7, 130, 250])
)
block_strategy = st.lists(run_strategy, min_size=1).map(
    lambda runs: [n for n, k in runs for _ in range(k)]
)


def packed(values):
    words, _ = simple8b.pack(np.array(values, np.uint32), np.array([len(values)]))
    return [f"{word:016x}" for word in words.tolist()]


def test_pack_uses_densest_selector_that_fits():
    assert packed([1, 2, 3, 4, 0xFFF]) == ["bfff004003002001"]
    assert packed([1] * 60 + [2**31]) == ["2fffffffffffffff", "f000000080000000"]
    assert packed([0] * 361) == [
        "0000000000000000",
        "1000000000000000",
        "f000000000000000",
    ]


def test_large_id_is_escaped_without_increasing_bit_width():
    ids = np.array([0] * 30 + [2**15 + 4] + [0] * 29, np.uint32)
    words, offsets = simple8b.encode(ids, np.array([60]))
    assert [f"{word:016x}" for word in words.tolist()] == [
        "2fffffffbfffffff",
        "f000000000000005",
    ]
    assert offsets.tolist() == [0, 2]


@given(st.lists(block_strategy, min_size=1, max_size=4))
@settings(max_examples=200, deadline=None, database=None)
def test_blocks_decode_in_batch_and_independently(blocks):
    ids = np.array(sum(blocks, []), np.uint32)
    sizes = np.array([len(block) for block in blocks])
    words, offsets = simple8b.encode(ids, sizes)
    assert simple8b.decode(words, offsets, sizes).tolist() == ids.tolist()
    last_block = simple8b.decode(
        words[offsets[-2] :], offsets[-2:] - offsets[-2], sizes[-1:]
    )
    assert last_block.tolist() == blocks[-1]


def read_in_order(spark, path):
    rows = sorted(
        read_token_files(spark, str(path)).collect(), key=lambda row: row.start
    )
    assert [0, *itertools.accumulate(row.n_tokens for row in rows)][:-1] == [
        r.start for r in rows
    ]
    return [(row.doc_id, unpack_token_ids(row.ids)) for row in rows]


def test_parallel_write_orders_documents_by_id_across_files(spark, tmp_path):
    rows = [(n * 37 % 101, generate_text(n, 10 * n)) for n in range(101)]
    output_dir = tmp_path / "with space"
    with support.settings(spark, support.LARGE_DATA_CONF):
        manifest_df = write_token_files(
            documents(spark, rows), str(output_dir), resolve_tokenizer_path(), 2, 9000
        )
    file_sizes = {row.name: row.bytes for row in manifest_df.collect()}
    assert len(file_sizes) > 9 and file_sizes == {
        f.name: f.stat().st_size for f in output_dir.glob("*.s8b")
    }
    assert read_in_order(spark, output_dir) == [
        (n, [*reference_token_ids(t), 2]) for n, t in sorted(rows)
    ]

    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows), str(output_dir), resolve_tokenizer_path(), 2
        )
    with pytest.raises(ValueError, match="whole token file"):
        TokenFileReader(
            pa.BufferReader((output_dir / min(file_sizes)).read_bytes()[8:])
        )


def test_writes_all_edge_case_rows_with_null_ids_first(spark, tmp_path):
    write_token_files(
        make_edge_case_documents(spark), str(tmp_path), resolve_tokenizer_path(), 2
    )
    actual = read_in_order(spark, tmp_path)
    assert sort_null_safe(actual) == sort_null_safe(
        (n, [*reference_token_ids(text), 2]) for n, text in EDGE_CASE_ROWS
    )
    assert [doc_id for doc_id, _ in actual[:4]] == [None, None, -7, 1]


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), resolve_tokenizer_path(), 2)
    assert read_in_order(spark, tmp_path) == []


def test_task_failure_during_write_leaves_no_partial_file(spark, tmp_path):
    output_dir = files.require_empty_folder(spark, str(tmp_path))

    def write_failing_once(batches):
        with files.new_file(output_dir, files.part_file_name(0, ".txt")) as stream:
            stream.write(b"first half")
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            stream.write(b", second half")
        yield from batches

    assert (
        map_partitions(
            spark.range(1, numPartitions=1), write_failing_once, "id bigint"
        ).count()
        == 1
    )
    assert [file.read_text() for file in tmp_path.glob("part-*")] == [
        "first half, second half"
    ]
