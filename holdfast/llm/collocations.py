"""Find collocations per language: phrases whose parts co-occur far more often than by chance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from holdfast.llm.phrase_counts import count_phrases
from holdfast.operators.skew import join_skewed, top_per_group
from holdfast.sources.scratch import broadcast_if_small, materialize

# Two-stage top-k: rank a language's candidates within hash buckets, then rank the buckets' top rows.
_NUM_BUCKETS = 256


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds for candidate phrases, and the number of phrases to report per language.

    A candidate is dropped as subsumed if a longer candidate that contains it accounts for at least
    ``absorbing_percent`` of its occurrences.
    """

    max_words: int = 5
    min_count: int = 100
    absorbing_percent: int = 100
    per_language: int = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                f"a candidate needs two words and one occurrence, unlike in {self}"
            )


_DEFAULT_RULES = PhraseRules()


def find_collocations(
    documents: DataFrame, rules: PhraseRules = _DEFAULT_RULES
) -> DataFrame:
    """Return the top ``phrase`` values per ``lang`` with their ``rank``, using exact counts.

    A phrase occurs ``a`` times among its language's ``n`` words. When split after ``cut`` words,
    its two parts occur ``l`` and ``r`` times, and it scores ``1000 * a * n / (l * r)``, rounded
    down. ``score`` is the minimum over all splits, preferring the earliest split on a tie. Rank
    ties are broken by descending frequency, then by the phrase's byte order. See ``count_phrases``
    for the definition of a word.

    Null text is treated as empty, and long text is not truncated. A null or missing ``lang``
    defaults to ``und``. Duplicate rows are each counted, and ids and other columns are ignored.
    Input that is empty or has no candidates returns no rows.
    """
    return rank_phrases(
        count_phrases(documents, rules.max_words, rules.min_count), rules
    )


def rank_phrases(counts: DataFrame, rules: PhraseRules = _DEFAULT_RULES) -> DataFrame:
    """Rank collocations from precomputed ``count_phrases`` output; see ``find_collocations``.

    The counts must have been computed with the same limits as ``rules``, or looser ones.
    """
    counts = materialize(
        counts.filter(
            f"size(words) <= {rules.max_words:d} AND count >= {rules.min_count:d}"
        )
    )
    phrases = counts.selectExpr(
        "lang", "words", "array_join(words, ' ') AS phrase", "count AS a"
    )
    splits = (
        _drop_subsumed_phrases(
            phrases.filter("size(words) >= 2"), rules.absorbing_percent
        )
        .selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
        .selectExpr(
            "* EXCEPT (words)",
            f"{_slice_phrase('1', 'cut')} AS head",
            f"{_slice_phrase('cut + 1', 'size(words)')} AS tail",
        )
    )
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        part_counts = phrases.selectExpr(
            "lang", f"phrase AS {part_col}", f"a AS {count_col}"
        )
        splits = join_skewed(splits, part_counts, ["lang", part_col], "inner")
    word_totals = broadcast_if_small(
        counts.filter("size(words) = 0").selectExpr("lang", "count AS n")
    )
    score_expr = "(1000 * CAST(a AS decimal(19)) * n) DIV (CAST(l AS decimal(19)) * r)"
    scored = (
        join_skewed(splits, word_totals, ["lang"], "inner")
        .groupBy("lang", "phrase", "a", "n")
        .agg(expr(f"min(struct({score_expr} AS score, cut, l, r)) AS weakest"))
        .selectExpr("*", "weakest.*", f"pmod(xxhash64(phrase), {_NUM_BUCKETS}) AS lane")
    )
    order = [desc("score"), desc("a"), "phrase"]
    top_per_bucket = top_per_group(
        scored, ["lang", "lane"], order, rules.per_language, "rank"
    )
    return top_per_group(
        top_per_bucket, ["lang"], order, rules.per_language, "rank"
    ).selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
        "bigint(cut) AS cut",
    )


def _drop_subsumed_phrases(candidates: DataFrame, absorbing_percent: int) -> DataFrame:
    # Checking one-word extensions is enough: extending a phrase further cannot increase its count.
    subphrases = ", ".join(
        _slice_phrase(start, "size(words) - 1") for start in ("1", "2")
    )
    max_extension_counts = (
        candidates.filter("size(words) > 2")
        .selectExpr("lang", f"explode(array({subphrases})) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    return (
        candidates.join(max_extension_counts, ["lang", "phrase"], "left")
        .filter(f"longer IS NULL OR 100 * longer < {absorbing_percent:d} * a")
        .drop("longer")
    )


def _slice_phrase(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"
