"""Store a tokenised corpus as Simple-8b encoded binary files, in ascending ``doc_id`` order.

A directory contains ``part-*.s8b`` files and a ``_manifest`` table that lists them and is written
last. All integers in a file are 64-bit little-endian::

    words      the encoded blocks; each holds up to ``block_ids`` token ids of one document
    offsets    the start offset of each block in words, followed by the total word count
    documents  per document: its doc_id, a null flag (1 if doc_id is null), and its token count
    footer     the word, block and document counts, ``block_ids``, and the magic ``S8BTOK01``
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import simple8b
from holdfast.llm.arrays import sizes_to_offsets, concat_ranges, to_binary
from holdfast.llm.documents import select_texts
from holdfast.llm.files import new_file, open_file, part_file_name, require_empty_folder
from holdfast.llm.tasks import (
    Batches,
    TaskOutput,
    map_partitions,
    row_values,
    slice_by_weight,
)
from holdfast.llm.tokens import TEXT_BYTES_PER_BATCH, encoder_for
from holdfast.sources.filesystem import Folder

IDS_PER_BLOCK = 512

_MAGIC = b"S8BTOK01"
_FOOTER = struct.Struct("<4q8s")
_MANIFEST_DIR = "_manifest"
_MANIFEST_SCHEMA = "name string, documents bigint, tokens bigint, bytes bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_IDS_PER_READ = 1 << 19


class TokenFileWriter:
    """Encodes documents to an output stream, keeping only their index in memory."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self._offsets = [np.zeros(1, np.int64)]
        self._index = [np.zeros((0, 3), np.int64)]
        self.words = self.documents = self.tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document lengths."""
        words, block_offsets = simple8b.encode(
            token_ids, _block_sizes(lengths, IDS_PER_BLOCK)
        )
        self._stream.write(words)
        self._offsets.append(self.words + block_offsets[1:])
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._index.append(
            np.column_stack([doc_ids.fill_null(0).to_numpy(), is_null, lengths])
        )
        self.words += len(words)
        self.documents += len(lengths)
        self.tokens += len(token_ids)

    def finish(self) -> int:
        """Write the index and footer, and return the file size in bytes."""
        offsets = np.concatenate(self._offsets)
        index = np.concatenate(self._index)
        footer = _FOOTER.pack(
            self.words, len(offsets) - 1, self.documents, IDS_PER_BLOCK, _MAGIC
        )
        trailer = (
            offsets.astype("<i8").tobytes() + index.astype("<i8").tobytes() + footer
        )
        self._stream.write(trailer)
        return 8 * self.words + len(trailer)


class TokenFileReader:
    """Decodes any contiguous range of a file's documents, reading only the blocks it needs."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        body_size = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, body_size)
            if body_size > 0
            else bytes(_FOOTER.size)
        )
        n_words, n_blocks, n_documents, self._block_ids, magic = _FOOTER.unpack(footer)
        if magic != _MAGIC or body_size != 8 * (
            n_words + n_blocks + 1 + 3 * n_documents
        ):
            raise ValueError("this is not a whole token file")
        index = np.frombuffer(file.read_at(body_size - 8 * n_words, 8 * n_words), "<i8")
        self._offsets = index[: n_blocks + 1]
        doc_ids, is_null, self.lengths = index[n_blocks + 1 :].reshape(-1, 3).T
        self.doc_ids = pa.array(doc_ids, mask=is_null.astype(bool))
        self._first_blocks = sizes_to_offsets(-(-self.lengths // self._block_ids))

    def ids(self, doc_slice: slice) -> np.ndarray:
        """Return the concatenated token ids of the documents at these positions in the file."""
        start = self._first_blocks[doc_slice.start]
        stop = self._first_blocks[doc_slice.stop]
        offsets = self._offsets[start : stop + 1]
        encoded = self._file.read_at(8 * (offsets[-1] - offsets[0]), 8 * offsets[0])
        sizes = _block_sizes(self.lengths[doc_slice], self._block_ids)
        return simple8b.decode(
            np.frombuffer(encoded, "<u8"), offsets - offsets[0], sizes
        )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenise documents, write them to a new or empty directory, and return the manifest.

    ``end_id`` is appended to each document. Each task encodes one ``doc_id`` range and rolls over
    to a new file once the current one reaches ``file_bytes``. The manifest lists each file's
    ``name``, ``documents``, ``tokens`` and ``bytes``.

    A null or empty text encodes to just ``end_id``, and a document is never split across files.
    Null ``doc_id`` values sort first. Rows with a duplicate ``doc_id`` are all written, ordered by
    text hash. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    folder = require_empty_folder(spark, path)

    def write_partition(batches: Batches) -> Iterator[TaskOutput]:
        for file_index, first_batch in enumerate(batches):
            name = part_file_name(file_index, ".s8b")
            with new_file(folder, name) as stream:
                writer = TokenFileWriter(stream)
                for batch in itertools.chain([first_batch], batches):
                    token_ids, offsets = encoder_for(tokenizer).encode(
                        batch["text"], end_id
                    )
                    writer.add(batch["doc_id"], token_ids, np.diff(offsets))
                    if 8 * writer.words >= file_bytes:
                        break
                size = writer.finish()
            yield [(name, writer.documents, writer.tokens, size)]

    sorted_df = select_texts(documents).orderBy("doc_id", "digest")
    manifest = map_partitions(
        sorted_df,
        write_partition,
        _MANIFEST_SCHEMA,
        min(TEXT_BYTES_PER_BATCH, file_bytes),
    )
    manifest.write.parquet(f"{path}/{_MANIFEST_DIR}")
    return _read_manifest(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory into rows of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the total token count of all preceding documents; ``ids`` holds little-endian
    unsigned 32-bit integers. A truncated file raises an error.
    """
    folder = Folder(spark, path).uri

    def read_partition(batches: Batches) -> Iterator[TaskOutput]:
        for name, start in itertools.chain.from_iterable(map(row_values, batches)):
            with open_file(f"{folder}/{name}") as file:
                reader = TokenFileReader(file)
                starts = start + sizes_to_offsets(reader.lengths)
                for chunk in slice_by_weight(reader.lengths, _IDS_PER_READ):
                    yield {
                        "doc_id": reader.doc_ids[chunk],
                        "start": starts[chunk],
                        "n_tokens": reader.lengths[chunk],
                        "ids": to_binary(
                            reader.ids(chunk), sizes_to_offsets(reader.lengths[chunk])
                        ),
                    }

    # The unpartitioned window is safe because the manifest has only one row per file.
    files = _read_manifest(spark, path).selectExpr(
        "name", "sum(tokens) OVER (ORDER BY name) - tokens"
    )
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return map_partitions(
        files.toDF("name", "start").repartition(n_partitions),
        read_partition,
        _DOCUMENTS_SCHEMA,
    )


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{path}/{_MANIFEST_DIR}/*.parquet"
    )


def _block_sizes(lengths: np.ndarray, block_size: int) -> np.ndarray:
    counts = -(-lengths // block_size)
    return np.minimum(
        np.repeat(lengths, counts) - concat_ranges(0, counts) * block_size, block_size
    )
