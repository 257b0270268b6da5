"""Filter low-quality documents by their distance from a per-language reference profile.

A document must first pass two base rules: a minimum word count and a maximum repetition rate. Its
character class and common word histograms are then compared with its language's profile using
Jensen-Shannon distance. Profiles are fitted on the corpus itself or on a more trusted reference
corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.llm.tasks import (
    Batches,
    TaskOutput,
    map_partitions,
    flat_map_rows,
    row_values,
)
from holdfast.llm.text_profile import (
    CHARACTER_CLASSES,
    count_character_classes,
    jensen_shannon_distance,
    extract_terms,
    word_counts,
)
from holdfast.operators.bloom import BloomFilter
from holdfast.operators.skew import join_skewed
from holdfast.sources.scratch import materialize

# Exceeds the number of ISO 639-3 codes. Together with ``common_words``, bounds the profiles' size.
MAX_LANGUAGES = 8192

# A common word needs a frequency of at least 1 in N, which caps candidates at N per language.
_MAX_COMMON_WORD_RARITY = 1000
_SHARE_BINS = 1000
_MAX_BUFFERED_TERMS = 400_000
# Feature IDs for term counts. They are negative because character classes are numbered from 0.
_TERM, _ALL_TERMS = -1, -2
_COUNTS_SCHEMA = "lang string, feature int, value string, weight bigint"
_ASSESSMENT_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, reason string, "
    "class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and the minimum sample sizes needed to apply them.

    Common words are compared only for texts with at least ``min_words_compared`` words, since shorter
    texts are too noisy. A language needs ``min_reference_documents`` documents to get a profile.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.17
    max_word_distance: float = 0.35
    min_words_compared: int = 100
    common_words: int = 24
    min_reference_documents: int = 20


class LanguageProfile(NamedTuple):
    """A language's median share of each character class, and the counts of its common words.

    ``word_counts`` has one more entry than ``words``, holding the total count of all other words.
    """

    class_shares: np.ndarray
    words: tuple[bytes, ...] = ()
    word_counts: np.ndarray | None = None


# Keyed by language code. The None entry holds the character class shares across all languages.
LanguageProfiles = Mapping[str | None, LanguageProfile]

_DEFAULT_RULES = QualityRules()


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = _DEFAULT_RULES,
    references: LanguageProfiles | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``WordCounts`` fields, ``base_failed``, ``kept`` and diagnostics.

    ``reason`` is ``too_short``, ``repetitive``, ``character_classes``, ``common_words`` or null.
    ``class_distance`` and ``word_distance`` are null when not computed. A distance equal to its
    threshold passes.

    Null or empty texts are too short, and long texts are evaluated in full. If ``lang`` is missing,
    null or has no profile, only character classes are compared, against the all-language profile. If
    that is also missing, only the base rules apply. Rows with null or duplicate IDs each produce an
    output row. Other columns are ignored, and empty input returns no rows.
    """
    references = (
        fit_language_profiles(documents, rules) if references is None else references
    )
    return flat_map_rows(
        documents.selectExpr(
            "CAST(doc_id AS bigint)", *_assessment_input_exprs(documents)
        ),
        lambda doc_id, text, lang: [
            (doc_id, *assess_text(text, lang, rules, references).values())
        ],
        _ASSESSMENT_SCHEMA,
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = _DEFAULT_RULES,
    references: LanguageProfiles | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns. Filtering shuffles no text."""
    references = (
        fit_language_profiles(documents, rules) if references is None else references
    )

    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            has_lang = "lang" in batch.column_names
            langs = (
                batch["lang"].cast(pa.string()) if has_lang else pa.nulls(len(batch))
            )
            rows = zip(batch["text"].to_pylist(), langs.to_pylist())
            keep_mask = [
                assess_text(text or "", lang, rules, references)["kept"]
                for text, lang in rows
            ]
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    return map_partitions(documents, filter_batches, documents.schema)


def assess_text(
    text: str, lang: str | None, rules: QualityRules, references: LanguageProfiles
) -> dict[str, object]:
    """Compute the ``assess_quality`` columns for a single text."""
    counts = word_counts(text)
    profile = references.get(lang) or references.get(None)
    class_distance = word_distance = None
    failures = {
        "too_short": counts.n_words < max(rules.min_words, 1),
        "repetitive": 100 * counts.n_repeat_words
        > rules.max_repeat_percent * counts.n_words,
    }
    base_failed = any(failures.values())
    if profile and not base_failed:
        class_distance = jensen_shannon_distance(
            count_character_classes(text), profile.class_shares
        )
        failures["character_classes"] = class_distance > rules.max_class_distance
        if profile.words and counts.n_words >= rules.min_words_compared:
            word_distance = _word_distance(extract_terms(text), profile)
            failures["common_words"] = word_distance > rules.max_word_distance
    reason = next((name for name, failed in failures.items() if failed), None)
    return counts._asdict() | {
        "base_failed": base_failed,
        "kept": reason is None,
        "reason": reason,
        "class_distance": class_distance,
        "word_distance": word_distance,
    }


def fit_language_profiles(
    documents: DataFrame, rules: QualityRules = _DEFAULT_RULES
) -> LanguageProfiles:
    """Fit a profile for each language on all of its documents that meet the minimum word count.

    Profiles are robust to low-quality documents: class shares are medians, texts are deduplicated,
    and keyword-stuffed texts, in which a single word makes up over a fifth of all words, are
    excluded.
    """
    texts = documents.selectExpr(*_assessment_input_exprs(documents))
    partial_counts = _count_features(_deduplicate_texts(texts), rules.min_words)
    totals = partial_counts.groupBy("lang", "feature", "value").agg(
        expr("sum(weight) AS weight")
    )
    totals = materialize(totals.filter(f"feature <> {_TERM} OR weight > 1"))
    summaries = _aggregate_by_language(totals, rules).limit(MAX_LANGUAGES + 2).collect()
    if len(summaries) > MAX_LANGUAGES + 1:
        raise ValueError(f"the column lang holds over {MAX_LANGUAGES} languages")
    return {
        row.lang: _build_language_profile(row.shares, row.words, row.all_terms)
        for row in summaries
    }


def _assessment_input_exprs(documents: DataFrame) -> list[str]:
    lang = "lang" if "lang" in documents.columns else "NULL"
    return ["coalesce(text, '') AS text", f"CAST({lang} AS string) AS lang"]


def _word_distance(words: list[bytes], profile: LanguageProfile) -> float:
    if not words:
        return 1.0
    counts = Counter(words)
    common_counts = [counts[word] for word in profile.words]
    histogram = np.array([*common_counts, len(words) - sum(common_counts)])
    return jensen_shannon_distance(histogram, profile.word_counts)


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate rows, using a Bloom filter so that only likely duplicate texts are shuffled."""
    texts = texts.selectExpr("*", "xxhash64(text) AS digest")
    duplicate_digests = materialize(
        texts.groupBy("digest").count().filter("count > 1").select("digest")
    )
    flagged = BloomFilter(duplicate_digests, duplicate_digests.count()).mark(
        texts, "may_repeat"
    )
    deduplicated = flagged.filter("NOT may_repeat").union(
        flagged.filter("may_repeat").distinct()
    )
    return deduplicated.select("text", "lang")


def _count_features(texts: DataFrame, min_words: int) -> DataFrame:
    """Compute partial counts, by language, of terms and of documents in each class share bin."""

    def count_partition(batches: Batches) -> Iterator[TaskOutput]:
        counters: dict[tuple[str | None, int], Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in row_values(batch):
                if len(words := extract_terms(text)) < max(
                    min_words, 1
                ) or _is_keyword_stuffed(words):
                    continue
                share_bins = np.rint(
                    count_character_classes(text) * (_SHARE_BINS / len(text))
                ).tolist()
                for language in {lang, None}:
                    for feature, share_bin in enumerate(share_bins):
                        counters[language, feature][b"%d" % share_bin] += 1
                if lang is not None:
                    counters[lang, _TERM].update(words)
                    counters[lang, _ALL_TERMS][b""] += len(words)
            if sum(map(len, counters.values())) > _MAX_BUFFERED_TERMS:
                yield from _flush_counts(counters)
        yield from _flush_counts(counters)

    return map_partitions(texts, count_partition, _COUNTS_SCHEMA)


def _is_keyword_stuffed(words: list[bytes]) -> bool:
    return 5 * max(Counter(words).values()) > len(words)


def _flush_counts(
    counters: dict[tuple[str | None, int], Counter],
) -> Iterator[TaskOutput]:
    while counters:
        (lang, feature), counts = counters.popitem()
        yield {
            "lang": pa.repeat(pa.scalar(lang, pa.string()), len(counts)),
            "feature": np.full(len(counts), feature),
            "value": list(counts),
            "weight": list(counts.values()),
        }


def _aggregate_by_language(feature_counts: DataFrame, rules: QualityRules) -> DataFrame:
    """Aggregate feature counts into one row per language that has enough documents."""
    class_shares = (
        feature_counts.filter("feature >= 0")
        .groupBy("lang", "feature")
        .agg(
            expr("percentile(CAST(value AS int), 0.5, weight) AS share"),
            expr("sum(weight) AS documents"),
        )
        .filter(f"documents >= {rules.min_reference_documents:d}")
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(feature, share))).share AS shares"))
    )
    term_totals = feature_counts.filter(f"feature = {_ALL_TERMS}").selectExpr(
        "lang", "weight AS all_terms"
    )
    words_by_frequency = (
        "sort_array(collect_list(struct(-weight AS rank, value, weight)))"
    )
    common_words = (
        join_skewed(
            feature_counts.filter(f"feature = {_TERM}"), term_totals, ["lang"], "inner"
        )
        .filter(f"weight * {_MAX_COMMON_WORD_RARITY} >= all_terms")
        .groupBy("lang", "all_terms")
        .agg(expr(f"slice({words_by_frequency}, 1, {rules.common_words:d}) AS words"))
    )
    return class_shares.join(common_words, "lang", "left")


def _build_language_profile(
    shares: list[float], words: list | None, total_terms: int | None
) -> LanguageProfile:
    # Fall back to uniform shares if every median is zero, as can happen with very dissimilar documents.
    class_shares = np.array(shares) if any(shares) else np.ones(len(CHARACTER_CLASSES))
    if not words:
        return LanguageProfile(class_shares)
    counts = [word.weight for word in words]
    encoded_words = tuple(word.value.encode() for word in words)
    return LanguageProfile(
        class_shares, encoded_words, np.array([*counts, total_terms - sum(counts)])
    )
