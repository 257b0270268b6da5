"""Exact counts of all frequent phrases (n-grams) in a corpus.

Each word produces one key: its language, the word itself and the next few words. A phrase's count
is the total over all keys with that prefix, so a word is shuffled once rather than once per phrase
length (as in Berberich and Bedathur, "Computing n-Gram Statistics in MapReduce", 2013).

Tasks count keys in a HAT-trie and spill it, a bounded number of words at a time, as one sorted run
per prefix partition. A key is partitioned by its shortest prefix that is not hot. This keeps whole
subtrees together, while keys under a hot prefix such as "of the" are spread over all partitions.

The number of runs per spill is capped, because overhead would dominate very small runs. When there
are more partitions than that, each run covers a range of partitions, and later stages aggregate
each range's runs and split them further, as in a radix sort. The work per word grows only
logarithmically with corpus size: one shuffle handles 4 GB, two handle 4 TB and three 4 PB.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from xxhash import xxh3_64_intdigest

from holdfast.llm.hat_trie import HatTrie
from holdfast.llm.phrase_runs import SortedRun, merge_runs
from holdfast.llm.tasks import Batches, TaskOutput, map_partitions, row_values
from holdfast.llm.words import EMPTY_WORD, build_vocabulary, split_words
from holdfast.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"
PARTITION_BYTES = 4 << 20
SPILL_WORDS = 1 << 20
RUNS_PER_SPILL = 1 << 10

# Bytes that separate words, and bytes that end a phrase.
_WORD_DELIMITERS = b" \t"
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

# A prefix is hot if it covers over half a partition's share of the keys, with the partition count
# capped at this value. Each prefix length therefore has fewer than twice this many hot prefixes.
_PARTITION_HASH_RESOLUTION = 1 << 20
_SAMPLES_PER_PARTITION = 4096
# Approximate partitions' worth of keys per salt bucket (lane) and per task when repartitioning runs.
_PARTITIONS_PER_LANE, _PARTITIONS_PER_TASK = 4, 16
_MAX_OCCURRENCES = (1 << 32) - 1
_RUN_SCHEMA = "partition int, run binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MERGED_SCHEMA = pa.schema({"prefix": pa.list_(pa.binary()), "count": pa.int64()})


class _KeyChunk(NamedTuple):
    """A chunk of keys, stored as rows of indices into ``symbols``, with their occurrence counts."""

    symbols: pa.Array
    positions: np.ndarray
    counts: np.ndarray


def count_phrases(
    documents: DataFrame,
    max_words: int,
    min_count: int,
    partition_bytes: int = PARTITION_BYTES,
    spill_words: int = SPILL_WORDS,
    runs_per_spill: int = RUNS_PER_SPILL,
) -> DataFrame:
    """Return ``lang``, ``words`` and ``count`` for phrases occurring at least ``min_count`` times.

    A phrase has up to ``max_words`` words, with ASCII letters lowercased, and never spans a line
    break or any of ``.,;:!?``. Overlapping occurrences are all counted. The count of the empty
    phrase is the total word count of its language.

    Each partition merges the keys from about ``partition_bytes`` of text, and a task spills after
    about ``spill_words`` words into at most ``runs_per_spill`` runs. These tuning parameters do not
    affect the result.
    """
    if runs_per_spill < 2:
        raise ValueError(
            f"a spill must be cut into two runs or more, not {runs_per_spill}"
        )
    lang_expr = "CAST(lang AS string)" if "lang" in documents.columns else "NULL"
    texts = documents.selectExpr(
        f"CAST(coalesce({lang_expr}, '{UNKNOWN_LANGUAGE}') AS binary) AS lang",
        "coalesce(CAST(text AS string), '') AS text",
    )
    (total_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    num_partitions = total_bytes // partition_bytes + 1
    capped_partitions = min(num_partitions, _PARTITION_HASH_RESOLUTION)
    sample_interval = total_bytes // (capped_partitions * _SAMPLES_PER_PARTITION) + 1
    hot_prefixes = _find_hot_prefixes(
        texts, max_words, spill_words, capped_partitions, sample_interval
    )
    spans = _plan_shuffle_spans(num_partitions, runs_per_spill)

    def spill(batches: Batches) -> Iterator[TaskOutput]:
        for chunks in _batch_for_spill(
            _iter_key_chunks(batches, max_words, spill_words), spill_words
        ):
            yield _spill_runs(chunks, hot_prefixes, num_partitions, spans[0])

    runs_df = map_partitions(texts, spill, _RUN_SCHEMA)
    for span, next_span in pairwise(spans):
        runs_df = _repartition_runs(
            runs_df, hot_prefixes, num_partitions, span, next_span, spill_words
        )

    def merge_partition(table: pa.Table) -> pa.Table:
        runs = [SortedRun.unpacked(run.as_py()) for run in table["run"]]
        merged_batches = [
            pa.record_batch(list(level), _MERGED_SCHEMA)
            for level in merge_runs(runs, min_count)
        ]
        return pa.Table.from_batches(merged_batches, _MERGED_SCHEMA)

    return (
        runs_df.groupBy("partition")
        .applyInArrow(merge_partition, "prefix array<binary>, count bigint")
        .groupBy(col("prefix").cast("array<string>").alias("prefix"))
        .agg(F.sum("count").alias("count"))
        .filter(f"count >= {min_count:d}")
        .selectExpr(
            "prefix[0] AS lang", f"slice(prefix, 2, {max_words:d}) AS words", "count"
        )
    )


def _plan_shuffle_spans(num_partitions: int, max_runs: int) -> list[int]:
    """Return the partitions per run for each shuffle, using the fewest shuffles and even fan-out."""
    num_shuffles = next(n for n in count(1) if max_runs**n >= num_partitions)
    fan_out = next(n for n in count(1) if n**num_shuffles >= num_partitions)
    return [fan_out**remaining for remaining in reversed(range(num_shuffles))]


def _repartition_runs(
    runs_df: DataFrame,
    hot_prefixes: np.ndarray,
    num_partitions: int,
    span: int,
    next_span: int,
    spill_words: int,
) -> DataFrame:
    """Repartition runs covering ``span`` partitions each into runs covering ``next_span``."""

    def respill(batches: Batches) -> Iterator[TaskOutput]:
        rows = (row for batch in batches for row in row_values(batch))
        for _, range_rows in groupby(rows, itemgetter(0)):
            runs = (SortedRun.unpacked(run) for _, run in range_rows)
            key_chunks = (_KeyChunk(run.words, run.keys, run.counts) for run in runs)
            for chunks in _batch_for_spill(key_chunks, spill_words):
                yield _spill_runs(chunks, hot_prefixes, num_partitions, next_span)

    # A retried task may spill at different boundaries, so salt by Spark partition id, not by run.
    salt = spark_partition_id() % (span // _PARTITIONS_PER_LANE + 1)
    num_tasks = num_partitions // _PARTITIONS_PER_TASK + 1
    shuffled_df = (
        runs_df.withColumn("lane", salt)
        .repartition(num_tasks, "partition", "lane")
        .drop("lane")
    )
    return map_partitions(
        shuffled_df.sortWithinPartitions("partition"), respill, _RUN_SCHEMA
    )


def _batch_for_spill(
    chunks: Iterable[_KeyChunk], max_keys: int
) -> Iterator[list[_KeyChunk]]:
    """Group chunks into batches of about ``max_keys`` keys whose total count fits in 32 bits."""
    buffer, num_keys, occurrences = [], 0, 0
    for chunk in chunks:
        chunk_occurrences = int(chunk.counts.sum(dtype=np.int64))
        if buffer and (
            num_keys + len(chunk.counts) > max_keys
            or occurrences + chunk_occurrences > _MAX_OCCURRENCES
        ):
            yield buffer
            buffer, num_keys, occurrences = [], 0, 0
        buffer.append(chunk)
        num_keys = num_keys + len(chunk.counts)
        occurrences = occurrences + chunk_occurrences
    if buffer:
        yield buffer


def _iter_key_chunks(
    batches: Batches, max_words: int, chunk_size: int
) -> Iterator[_KeyChunk]:
    """Yield one key per word, in chunks of at most ``chunk_size`` regardless of text length."""
    for batch in batches:
        words = split_words(batch["text"], _WORD_DELIMITERS, _PHRASE_DELIMITERS)
        segment_ids = np.append(words.piece, np.full(max_words, -1))
        for start in range(0, len(words.text), chunk_size):
            stop = min(start + chunk_size, len(words.text))
            positions = np.empty((1 + max_words, stop - start), np.int32)
            positions[0] = 1 + words.text[start:stop]
            first_word_positions = 1 + len(batch) + np.arange(stop - start)
            for offset in range(max_words):
                in_same_segment = (
                    segment_ids[start + offset : stop + offset]
                    == segment_ids[start:stop]
                )
                positions[1 + offset] = (
                    first_word_positions + offset
                ) * in_same_segment
            symbol_arrays = [
                EMPTY_WORD,
                batch["lang"],
                words.spelled[start : stop + max_words],
            ]
            symbols = pa.concat_arrays(
                [array.cast(pa.binary()) for array in symbol_arrays]
            )
            yield _KeyChunk(symbols, positions.T, np.ones(stop - start, np.uint32))


def _find_hot_prefixes(
    texts: DataFrame,
    max_words: int,
    chunk_size: int,
    num_partitions: int,
    sample_interval: int,
) -> np.ndarray:
    """Return the sorted hashes of prefixes frequent enough to cause partition skew.

    Samples one key in ``sample_interval``. Sampling only affects partitioning, never the counts.
    """

    def sample_prefixes(batches: Batches) -> Iterator[TaskOutput]:
        rng = np.random.default_rng(0)
        for symbols, positions, _ in _iter_key_chunks(batches, max_words, chunk_size):
            sampled_keys = positions[
                rng.integers(sample_interval, size=len(positions)) == 0
            ]
            prefix_hashes = np.zeros(len(sampled_keys), np.uint64)
            for column in sampled_keys.T:
                prefix_hashes = _extend_prefix_hashes(
                    prefix_hashes, _hash_words(symbols.take(column))
                )
                yield {"prefix": prefix_hashes.view(np.int64)}

    samples = map_partitions(texts, sample_prefixes, "prefix bigint")
    prefix_counts = materialize(samples.groupBy("prefix").count())
    (total,) = prefix_counts.selectExpr("coalesce(sum(count), 0)").first()
    hot_prefixes = prefix_counts.filter(
        f"count > {total // (2 * num_partitions * (1 + max_words))}"
    ).select("prefix")
    return np.sort(hot_prefixes.toArrow()["prefix"].to_numpy().view(np.uint64))


def _spill_runs(
    chunks: Sequence[_KeyChunk],
    hot_prefixes: np.ndarray,
    num_partitions: int,
    span: int = 1,
) -> list[tuple]:
    """Count keys in a trie and split its subtrees into one sorted run per ``span`` partitions."""
    vocabulary, id_maps = build_vocabulary([chunk.symbols for chunk in chunks])
    keys, counts = _count_keys(chunks, id_maps)
    word_hashes = _hash_words(vocabulary)
    prefix_hashes = np.zeros(len(keys), np.uint64)
    shared_depths = np.zeros(len(keys), np.uint32)
    active_rows = np.arange(len(keys))
    for column in keys.T:
        prefix_hashes[active_rows] = _extend_prefix_hashes(
            prefix_hashes[active_rows], word_hashes.take(column[active_rows])
        )
        active_rows = active_rows[
            _isin_sorted(prefix_hashes[active_rows], hot_prefixes)
        ]
        shared_depths[active_rows] += 1

    partition_ids = (prefix_hashes % np.uint64(num_partitions)).astype(np.int32) // span
    order = np.argsort(partition_ids, kind="stable")
    boundaries = np.flatnonzero(np.diff(partition_ids[order]))
    full_run = SortedRun(vocabulary, keys, counts, shared_depths)
    return [
        (int(partition_ids[indices[0]]), full_run.part(indices).packed())
        for indices in np.split(order, boundaries + 1)
    ]


def _count_keys(
    chunks: Sequence[_KeyChunk], id_maps: Sequence[np.ndarray]
) -> list[np.ndarray]:
    trie = HatTrie(chunks[0].positions.shape[1])
    for chunk, id_map in zip(chunks, id_maps):
        trie.add(id_map.take(chunk.positions), chunk.counts)
    return [np.concatenate(parts) for parts in zip(*trie.subtrees())]


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )


def _extend_prefix_hashes(
    prefix_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    mixed = (prefix_hashes + word_hashes) * _HASH_MULTIPLIER
    return mixed ^ mixed >> np.uint64(29)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
