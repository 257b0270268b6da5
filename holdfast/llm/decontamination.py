"""Detect documents that contain benchmark text, including partial and fuzzy matches.

Case, punctuation and whitespace are ignored. With the default tolerance, any 79 consecutive
characters of an item (about 13 words) contain a passage, and each passage matches within five edits.

The corpus is read once and never shuffled. Benchmark passages are stored in blocks of bounded size,
and each task searches a chunk of its documents against one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from holdfast.functions.expressions import named
from holdfast.llm.documents import anti_join_documents, document_key, select_texts
from holdfast.llm.files import new_file, open_file, require_empty_folder
from holdfast.llm.qgrams import ExactIndex, QGramIndex, MatchTolerance
from holdfast.llm.tasks import Batches, TaskOutput, map_partitions, flat_map_rows
from holdfast.operators.skew import join_skewed
from holdfast.sources.scratch import materialize, new_scratch_path

PASSAGES_PER_BLOCK = 50_000

_DEFAULT_TOLERANCE = MatchTolerance()
_BATCHES_PER_CHUNK = 64
_OCCURRENCE_SCHEMA = (
    "doc_id bigint, digest bigint, passage string, edits int, start bigint, end bigint"
)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = _DEFAULT_TOLERANCE,
    passages_per_block: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    Columns: ``doc_id``, the text's ``digest``, ``item_id``, the number of matched ``passages``,
    their minimum ``edits``, and the ``start`` and ``end`` code point offsets that span them. If a
    passage occurs more than once, the occurrence with the fewest edits is used, the first on a tie.
    """
    passages = _passages(benchmark, tolerance)
    occurrences = _find_occurrences(documents, passages, tolerance, passages_per_block)
    aggregations = {
        "passages": "count(*)",
        "edits": "min(edits)",
        "start": "min(start)",
    }
    return (
        join_skewed(occurrences.distinct(), passages, ["passage"], "inner")
        .groupBy("doc_id", "digest", "item_id")
        .agg(*named(aggregations), expr("max(end) AS end"))
    )


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = _DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of matched items, ``n_items``.

    ``item_id``, ``edits``, ``start`` and ``end`` describe the item with the most matched passages,
    with ties broken by the smallest id. They are null for a clean document.

    Null and empty texts are clean, and long texts are searched in full. Null and empty items match
    nothing, and duplicate items count once. Rows with a null or duplicate id each get their own
    output row. Other columns are ignored. An empty corpus returns no rows, and with an empty
    benchmark all documents are clean.
    """
    best_match = "min(struct(-passages AS rank, item_id, edits, start, end))"
    match_summary = (
        find_benchmark_matches(documents, benchmark, tolerance)
        .groupBy(struct("doc_id", "digest").alias("key"))
        .agg(*named({"n_items": "count(*)", "closest": best_match}))
    )
    return (
        documents.select(document_key(documents).alias("key"))
        .join(match_summary, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            *(f"closest.{name}" for name in ("item_id", "edits", "start", "end")),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = _DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the rows that ``build_contamination_report`` marks as clean, with all their columns.

    It does not matter here which items a passage belongs to, so the join to items is skipped.
    """
    passages = _passages(benchmark, tolerance)
    occurrences = _find_occurrences(documents, passages, tolerance, PASSAGES_PER_BLOCK)
    return anti_join_documents(documents, occurrences)


def _passages(benchmark: DataFrame, tolerance: MatchTolerance) -> DataFrame:
    passages = flat_map_rows(
        benchmark.selectExpr("CAST(item_id AS bigint)", "coalesce(text, '') AS text"),
        lambda item_id, text: [
            (item_id, passage) for passage in tolerance.passages(text)
        ],
        "item_id bigint, passage string",
    )
    return materialize(passages.distinct())


def _find_occurrences(
    documents: DataFrame,
    passages: DataFrame,
    tolerance: MatchTolerance,
    passages_per_block: int,
) -> DataFrame:
    blocks = _write_passage_blocks(
        passages.select("passage").distinct(), passages_per_block
    )

    def search_partition(batches: Batches) -> Iterator[TaskOutput]:
        # With a single block the indexes are built only once, so there is no need to buffer batches.
        get_indexes = lru_cache(maxsize=1)(_build_indexes)
        while chunk := list(
            islice(batches, _BATCHES_PER_CHUNK if len(blocks) > 1 else 1)
        ):
            for block in blocks:
                for batch in chunk:
                    doc_ids, digests, texts = (
                        column.to_pylist() for column in batch.columns
                    )
                    yield [
                        (
                            doc_ids[text_idx],
                            digests[text_idx],
                            indexed_passages[passage_idx],
                            *match_fields,
                        )
                        for indexed_passages, index in get_indexes(block, tolerance)
                        for text_idx, passage_idx, *match_fields in index.search(texts)
                    ]

    texts = select_texts(documents) if blocks else select_texts(documents).limit(0)
    return materialize(map_partitions(texts, search_partition, _OCCURRENCE_SCHEMA))


def _write_passage_blocks(passages: DataFrame, passages_per_block: int) -> list[str]:
    """Write shared scratch files of about ``passages_per_block`` passages and return their paths."""
    spark = passages.sparkSession
    num_blocks = passages.count() // passages_per_block + 1
    folder = require_empty_folder(spark, new_scratch_path(spark, "passages"))

    def write_block(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        filename = f"block-{key[0].as_py()}.txt"
        with new_file(folder, filename) as file:
            file.write("\n".join(block["passage"].to_pylist()).encode())
        return pa.table({"file": [f"{folder}/{filename}"]})

    bucketed = passages.selectExpr(
        "passage", f"pmod(xxhash64(passage), {num_blocks}) AS block"
    )
    return [
        row.file
        for row in bucketed.groupBy("block")
        .applyInArrow(write_block, "file string")
        .collect()
    ]


def _build_indexes(
    block: str, tolerance: MatchTolerance
) -> list[tuple[list[str], QGramIndex | ExactIndex]]:
    passages_by_index = {QGramIndex: [], ExactIndex: []}
    with open_file(block) as file:
        for passage in file.read().decode().split("\n"):
            is_short = len(passage) < tolerance.shortest_item
            passages_by_index[ExactIndex if is_short else QGramIndex].append(passage)
    return [
        (passages, index_cls(passages, tolerance))
        for index_cls, passages in passages_by_index.items()
        if passages
    ]
