"""Measure vocabulary divergence between a language's sources and find their overrepresented terms.

Each source assigns every term of its language a smoothed probability ``p``, in parts per billion.
The chi-square divergence of one source from another, whose probability is ``q``, is the sum of
``(p - q) ** 2 // q`` over all terms.

Most terms occur in few sources, so terms are never cross joined with source pairs. A baseline sum
is first computed as if the two vocabularies were disjoint, which needs only each source's histogram
of term counts. A frequent-pattern tree of the terms' nonzero counts then corrects for shared terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from holdfast.functions.expressions import named, explode_records
from holdfast.llm.arrays import sizes_to_offsets
from holdfast.llm.pattern_tree import PatternTree
from holdfast.llm.tasks import Batches, TaskOutput, map_partitions
from holdfast.llm.words import build_vocabulary, split_words
from holdfast.operators.rows import union_by_name
from holdfast.operators.skew import join_skewed, top_per_group
from holdfast.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_as_parquet,
)

MIN_DOCUMENTS = 3
TERMS_PER_SOURCE = 200

_FIXED_POINT_SCALE = 1_000_000_000
_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_MAX_BUFFERED_COUNTS = 1 << 20
_TERM_COUNT_SCHEMA = (
    "lang binary, term binary, source binary, count bigint, documents bigint"
)


class SourceProfiles(NamedTuple):
    """The corpus statistics needed to compare sources.

    ``counts`` holds each retained ``term``'s nonzero ``count`` by ``lang`` and ``source``, and its
    ``lang_count``. ``spectra`` is a histogram: the number of ``terms`` per source and count.
    ``sources`` holds each source's numeric id (``number``) and the add-one smoothed totals of all
    retained terms for the source (``mass``) and for its language (``lang_mass``).
    """

    counts: DataFrame
    spectra: DataFrame
    sources: DataFrame


def audit_sources(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    terms_per_source: int = TERMS_PER_SOURCE,
) -> DataFrame:
    """Report each source's divergences and top terms as rows of ``item``, ``value`` and ``rank``.

    ``part`` is ``pair`` for rows from ``compute_source_divergences`` and ``term`` for rows from
    ``find_overrepresented_terms``.

    Null text is treated as empty, and long text is not truncated. A null or missing ``lang`` or
    ``source`` is also treated as empty. Duplicate rows count as separate documents. A source with
    no terms is compared like any other, and all values are 0 in a language with no retained terms.
    Ties are broken by the item's byte order. Ids and other columns are ignored, and empty input
    returns no rows.
    """
    profiles = profile_sources(documents, min_documents)
    parts = {
        "pair": compute_source_divergences(profiles),
        "term": find_overrepresented_terms(profiles, terms_per_source),
    }
    return union_by_name(
        df.toDF("lang", "source", "item", "value", "rank").selectExpr(
            "lang", "source", f"'{part}' AS part", "item", "value", "rank"
        )
        for part, df in parts.items()
    )


def profile_sources(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> SourceProfiles:
    """Count the terms that occur in at least ``min_documents`` documents of their language.

    A term is a run of ASCII letters, which are lowercased, and any non-ASCII characters.
    """
    optional_exprs = {
        name: name if name in documents.columns else "NULL"
        for name in ("lang", "source")
    }
    columns = {**optional_exprs, "text": "text"}
    texts = documents.selectExpr(
        *(
            f"coalesce(CAST({expr} AS string), '') AS {name}"
            for name, expr in columns.items()
        )
    )
    term_window = "OVER (PARTITION BY lang, term)"
    counts = materialize_as_parquet(
        map_partitions(texts, _count_partition_terms, _TERM_COUNT_SCHEMA)
        .withColumns(
            {name: col(name).cast("string") for name in ("lang", "term", "source")}
        )
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(*named({"count": "sum(count)", "documents": "sum(documents)"}))
        .selectExpr(
            "*",
            f"sum(count) {term_window} AS lang_count",
            f"sum(documents) {term_window} AS seen",
        )
        .filter(f"seen >= {min_documents:d}")
        .drop("documents", "seen")
    )
    histograms = materialize(
        counts.groupBy("lang", "source", "count").agg(F.expr("count(*) terms"))
    )
    source_totals = histograms.groupBy("lang", "source").agg(
        *named({"occurrences": "sum(count * terms)", "own_terms": "sum(terms)"})
    )
    language_totals = counts.groupBy("lang").agg(
        *named({"lang_occurrences": "sum(count)", "vocabulary": "count(DISTINCT term)"})
    )
    sources = (
        texts.select("lang", "source")
        .distinct()
        .join(source_totals, ["lang", "source"], "left")
        .join(language_totals, "lang", "left")
        .fillna(0)
        .sortWithinPartitions("lang", "source")
        .selectExpr(
            "lang",
            "source",
            "monotonically_increasing_id() AS number",
            "greatest(occurrences + vocabulary, 1) AS mass",
            "lang_occurrences + vocabulary AS lang_mass",
            "vocabulary - own_terms AS absent_terms",
        )
    )
    return SourceProfiles(counts, histograms, broadcast_if_small(sources))


def compute_source_divergences(profiles: SourceProfiles) -> DataFrame:
    """Compute and rank each source's ``divergence`` from every ``other`` source in its language."""
    sources = profiles.sources.select("lang", "source", "number")
    other_sources = sources.selectExpr("source AS other", "number AS other_number")
    totals = (
        union_by_name(
            [
                _compute_disjoint_baseline(profiles),
                _compute_overlap_corrections(profiles),
            ]
        )
        .groupBy("number", "other_number")
        .agg(F.expr("bigint(sum(CAST(value AS decimal(28)))) AS divergence"))
    )
    rank_expr = "row_number() OVER (PARTITION BY number ORDER BY divergence DESC, other) AS rank"
    named_pairs = totals.join(sources, "number").join(other_sources, "other_number")
    return named_pairs.selectExpr("lang", "source", "other", "divergence", rank_expr)


def find_overrepresented_terms(
    profiles: SourceProfiles, terms_per_source: int = TERMS_PER_SOURCE
) -> DataFrame:
    """Return each source's most overrepresented terms, with their ``excess`` over its language."""
    overrepresented = (
        join_skewed(profiles.counts, profiles.sources, ["lang", "source"], "inner")
        .selectExpr(
            "*",
            f"{_smoothed_probability('count')} AS p",
            f"{_smoothed_probability('lang_count', 'lang_mass')} AS q",
        )
        .filter("p > q")
        .selectExpr("lang", "source", "term", f"{_chi_square_term('p', 'q')} AS excess")
    )
    order = [desc("excess"), "term"]
    return top_per_group(
        overrepresented, ["lang", "source"], order, terms_per_source, "rank"
    )


def _smoothed_probability(count: str, total: str = "mass") -> str:
    return (
        f"(1 + ({_FIXED_POINT_SCALE} * CAST({count} + 1 AS decimal(19))) DIV {total})"
    )


def _chi_square_term(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV {q})"


def _compute_disjoint_baseline(profiles: SourceProfiles) -> DataFrame:
    """Compute partial divergence sums for each source pair, assuming the two share no terms."""
    sources = profiles.sources.selectExpr(
        "*", f"{_smoothed_probability('0')} AS absent"
    )
    zero_counts = sources.selectExpr(
        "lang", "source", "0L AS count", "absent_terms AS terms"
    )
    histograms = join_skewed(
        union_by_name([profiles.spectra, zero_counts]),
        sources,
        ["lang", "source"],
        "inner",
    )
    probabilities = histograms.selectExpr(
        "lang", "number", "absent", "terms", f"{_smoothed_probability('count')} AS p"
    )
    other_sources = sources.selectExpr(
        "lang", "number AS other_number", "absent AS other_absent"
    )
    aggregations = {
        "own": f"sum(terms * {_chi_square_term('p', 'other_absent')})",
        "theirs": f"sum(terms * ({_chi_square_term('other_absent', 'p')} - {_chi_square_term('other_absent', 'absent')}))",
    }
    both_directions = [
        {"number": "number", "other_number": "other_number", "value": "own"},
        {"number": "other_number", "other_number": "number", "value": "theirs"},
    ]
    # The join fans out heavily, so set the partition count explicitly rather than by input size.
    num_partitions = int(
        probabilities.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        join_skewed(
            probabilities.repartition(num_partitions, "number"),
            other_sources,
            ["lang"],
            "inner",
        )
        .filter("number <> other_number")
        .groupBy("number", "other_number")
        .agg(*named(aggregations))
        .selectExpr(explode_records(both_directions))
    )


def _compute_overlap_corrections(profiles: SourceProfiles) -> DataFrame:
    item_struct = f"struct(number, count, {_smoothed_probability('count')} AS share, {_smoothed_probability('0')} AS absent)"
    itemsets = (
        join_skewed(profiles.counts, profiles.sources, ["lang", "source"], "inner")
        .groupBy("lang", "term")
        .agg(F.expr(f"sort_array(collect_list({item_struct})) AS items"))
        .filter("size(items) > 1")
        .groupBy("items")
        .count()
        .sortWithinPartitions("items")
    )
    return map_partitions(
        itemsets,
        _compute_partition_corrections,
        "number bigint, other_number bigint, value bigint",
    )


def _compute_partition_corrections(batches: Batches) -> Iterator[TaskOutput]:
    """Build a pattern tree per batch and compute the correction once per node-ancestor pair."""

    def chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    for batch in batches:
        source_ids, counts, probs, absent_probs = (
            field.to_numpy() for field in batch["items"].flatten().flatten()
        )
        unique_source_ids, source_idx = np.unique(source_ids, return_inverse=True)
        item_keys = source_idx << 32 | np.unique(counts, return_inverse=True)[1]
        # An item is a (source, count) pair, identified by the index of its first occurrence.
        _, first_idx, item_idx = np.unique(
            item_keys, return_index=True, return_inverse=True
        )
        offsets = sizes_to_offsets(batch["items"].value_lengths().to_numpy())
        tree = PatternTree.of(first_idx[item_idx], offsets, batch["count"].to_numpy())
        for node, ancestor, num_terms in tree.with_ancestors():
            left = np.append(node, ancestor)
            right = np.append(ancestor, node)
            p, q, p_absent, q_absent = (
                probs[left],
                probs[right],
                absent_probs[left],
                absent_probs[right],
            )
            corrections = (
                chi_square(p, q)
                - chi_square(p, q_absent)
                - chi_square(p_absent, q)
                + chi_square(p_absent, q_absent)
            )
            pair_keys, pair_idx = np.unique(
                source_idx[left] << 32 | source_idx[right], return_inverse=True
            )
            sums = np.zeros(len(pair_keys), np.int64)
            np.add.at(sums, pair_idx, corrections * np.tile(num_terms, 2))
            left_ids = unique_source_ids[pair_keys >> 32]
            right_ids = unique_source_ids[pair_keys & 0xFFFFFFFF]
            yield {"number": left_ids, "other_number": right_ids, "value": sums}


def _count_partition_terms(batches: Batches) -> Iterator[TaskOutput]:
    """Yield partial term and document frequencies by language and source."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        words = split_words(batch["text"], _NON_LETTER_BYTES)
        encoded_terms = words.spelled.dictionary_encode()
        doc_term_keys, counts = np.unique(
            words.text << 32 | encoded_terms.indices.to_numpy(), return_counts=True
        )
        doc_metadata = batch.select(["lang", "source"]).take(doc_term_keys >> 32)
        terms = encoded_terms.dictionary.take(doc_term_keys & 0xFFFFFFFF)
        buffer.append(
            doc_metadata.append_column("term", terms).append_column("count", counts)
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield _aggregate_term_counts(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield _aggregate_term_counts(buffer)


def _aggregate_term_counts(batches: Sequence[pa.RecordBatch]) -> TaskOutput:
    """Sum per-document term counts. The output is sorted by term to compress well in the shuffle."""
    vocabularies, encoded_columns = {}, {}
    for name in ("lang", "term", "source"):
        vocabularies[name], ids = build_vocabulary(
            [batch[name].cast(pa.binary()) for batch in batches]
        )
        encoded_columns[name] = np.concatenate(ids)
    order = np.lexsort(list(encoded_columns.values())[::-1])
    key_changed = [
        np.diff(ids[order].astype(np.int64), prepend=-1) != 0
        for ids in encoded_columns.values()
    ]
    group_starts = np.flatnonzero(np.any(key_changed, axis=0))
    counts = np.concatenate([batch["count"].to_numpy() for batch in batches])[order]
    return {
        **{
            name: vocabularies[name].take(ids[order[group_starts]])
            for name, ids in encoded_columns.items()
        },
        "count": np.add.reduceat(counts, group_starts),
        "documents": np.diff(group_starts, append=len(order)),
    }
