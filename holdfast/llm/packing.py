"""Pack tokenised documents into training sequences using best-fit decreasing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): split only documents
that are longer than a sequence, process the pieces from longest to shortest, and assign each to the
open sequence with the smallest remaining capacity that fits it. A segment tree over the remaining
capacities finds that sequence in logarithmic time.

Placement depends only on lengths, so one lookup covers a whole run of equal-length pieces and the
packing of any corpus can be planned from its length histogram. Each piece's position then follows
from its rank among pieces of the same length. The result matches a single pass over the whole
corpus: no capacity is wasted at partition boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from holdfast.functions.expressions import literal, named
from holdfast.llm.arrays import sizes_to_offsets, concat_ranges, to_binary
from holdfast.llm.documents import select_texts
from holdfast.llm.numbering import hash_bucket, add_bucketed_row_number
from holdfast.llm.tasks import Batches, TaskOutput, map_partitions
from holdfast.llm.tokens import TEXT_BYTES_PER_BATCH, encoder_for
from holdfast.sources.scratch import materialize_as_parquet

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class PlacementRun(NamedTuple):
    """Placement of equal-length pieces with ranks in [``first_rank``, ``end_rank``). They are
    assigned ``each`` at a time to consecutive sequences already filled up to ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    each: int
    first_sequence: int
    first_offset: int


class OpenSequences:
    """Ranges of sequence ids, indexed by remaining capacity.

    The segment tree has one leaf per possible remaining capacity, and each node stores the maximum
    remaining capacity of any open sequence in its subtree.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._by_room: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, remaining: int, sequence_ids: range) -> None:
        """Add a range of sequences that all have the given remaining capacity."""
        if remaining and sequence_ids:
            self._by_room[remaining].append(sequence_ids)
            self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop the best fit for ``length``, returning its remaining capacity and sequence ids."""
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._first_leaf
        sequence_ids = self._by_room[remaining].pop()
        self._refresh(remaining)
        return remaining, sequence_ids

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        self._most_room[node] = remaining if self._by_room[remaining] else 0
        while node := node // 2:
            self._most_room[node] = max(self._most_room[2 * node : 2 * node + 2])


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise and pack documents by applying ``split_into_pieces`` and then ``place_pieces``.

    A null or empty text produces one piece containing only the EOS token. Rows with a null or
    duplicate id are packed like any other, once per occurrence. Equal-length pieces are ordered by
    a hash of their document id and piece number, so the result does not depend on partitioning.
    Other columns are ignored, and an empty input returns no rows.
    """
    return place_pieces(
        split_into_pieces(documents, tokenizer, capacity, eos_token_id), capacity
    )


def split_into_pieces(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append EOS, and split it so all pieces but the first fill a sequence.

    Columns: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian uint32 token ids).
    """
    if capacity < 1:
        raise ValueError(f"a sequence must hold at least one token, not {capacity}")

    def tokenize_and_split(batches: Batches) -> Iterator[TaskOutput]:
        for batch in batches:
            token_ids, doc_offsets = encoder_for(tokenizer).encode(
                batch["text"], eos_token_id
            )
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(batch)), piece_counts)
            piece_index = concat_ranges(0, piece_counts)
            piece_lengths = np.where(
                piece_index == 0, (doc_lengths[doc_index] - 1) % capacity + 1, capacity
            )
            piece_offsets = sizes_to_offsets(piece_lengths)
            yield {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index,
                "start": piece_offsets[:-1] - doc_offsets[doc_index],
                "length": piece_lengths,
                "ids": to_binary(token_ids, piece_offsets),
            }

    return map_partitions(
        select_texts(documents).drop("digest"),
        tokenize_and_split,
        _PIECE_SCHEMA,
        TEXT_BYTES_PER_BATCH,
    )


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequence ids are consecutive from 0, and each sequence is filled contiguously from offset 0.
    """
    pieces = materialize_as_parquet(pieces.drop("sequence_id", "offset"))
    # Map invalid lengths to 0 so the collected histogram is bounded by the sequence capacity.
    validated_length = expr(f"IF(length BETWEEN 1 AND {capacity:d}, length, 0)")
    length_counts = dict(pieces.groupBy(validated_length).count().collect())
    if 0 in length_counts:
        raise ValueError(
            f"{length_counts[0]} pieces have no length between 1 and {capacity}"
        )

    run_type = pa.struct(dict.fromkeys(PlacementRun._fields, pa.int64()))
    plan = pa.Table.from_struct_array(
        pa.array(plan_placement_runs(length_counts, capacity), run_type)
    )
    counts_literal = literal(
        [length_counts.get(length, 0) for length in range(capacity + 1)]
    )
    bucket_expr = hash_bucket(
        ["row.doc_id", "row.piece"], f"{counts_literal}[int(length)]"
    )
    ranked = add_bucketed_row_number(
        pieces.selectExpr("length", "struct(*) AS row"),
        ["length"],
        bucket_expr,
        ["row.doc_id", "row.piece"],
        "rank",
    )
    return (
        ranked.join(broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def plan_placement_runs(
    length_counts: Mapping[int, int], capacity: int
) -> list[PlacementRun]:
    """Plan a best-fit decreasing packing from a ``{length: number of pieces}`` histogram.

    The plan size is bounded regardless of corpus size. Each length splits at most two sequence
    ranges, and every other run at least halves its range's remaining capacity, which gives
    O(capacity log capacity) runs.
    """
    open_sequences = OpenSequences(capacity)
    open_sequences.add(capacity, range(sum(length_counts.values())))
    runs = []
    for length, count in sorted(length_counts.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            remaining, best_fit_ids = open_sequences.take_tightest(length)
            # Adding a piece makes a sequence an even better fit, so add as many as it can hold.
            pieces_per_sequence = min(remaining // length, count - num_placed)
            used_ids = best_fit_ids[: (count - num_placed) // pieces_per_sequence]
            end_rank = num_placed + pieces_per_sequence * len(used_ids)
            runs.append(
                PlacementRun(
                    length,
                    num_placed,
                    end_rank,
                    pieces_per_sequence,
                    used_ids.start,
                    capacity - remaining,
                )
            )
            open_sequences.add(remaining, best_fit_ids[len(used_ids) :])
            open_sequences.add(remaining - pieces_per_sequence * length, used_ids)
            num_placed = end_rank
    return runs


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``length``, ``ids`` and ``pieces`` (for attention masks)."""
    aggregations = {
        "length": "sum(length)",
        "ids": "listagg(ids) WITHIN GROUP (ORDER BY offset)",
        "pieces": "sort_array(collect_list(struct(offset, length, doc_id, piece)))",
    }
    return placed_pieces.groupBy("sequence_id").agg(*named(aggregations))
