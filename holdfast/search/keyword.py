"""Full-text search over interaction summaries: an inverted index and BM25 ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import evaluate_once, literal, named
from holdfast.functions.text import words
from holdfast.operators.keys import KeySet
from holdfast.operators.rows import union_by_name
from holdfast.operators.skew import join_skewed, repartition_distinct
from holdfast.search.ranking import ANSWER_TOP_K, TopK, select_top_hits
from holdfast.sources.scratch import broadcast_if_small, materialize

INDEX_COLUMNS = {
    "term": "string",
    "interaction_id": "string",
    "party_id": "string",
    "length": "int",
    "occurrences": "bigint",
}

# Composite key of a document. party_id comes first because tables are bucketed by it.
DOCUMENT_KEY = ("party_id", "interaction_id")

# Every document also gets a sentinel row with an empty term. These rows list all documents, even
# those with no tokens, and are committed in the same write as the real terms.
IS_DOCUMENT_ROW = "term = ''"

# Standard BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75

# Target number of documents per task when building postings.
DOCUMENTS_PER_TASK = 250_000
# Target number of (question, posting) pairs per task when scoring and ranking.
MATCHES_PER_TASK = 250_000

# A posting's contribution to its document's BM25 score. Needs the columns from ``_compute_idf``.
_LENGTH_NORM = f"{literal(1 - BM25_B)} + {literal(BM25_B)} * length / mean_length"
_POSTING_SCORE = (
    f"rarity * ({literal(BM25_K1)} + 1) * occurrences"
    f" / (occurrences + {literal(BM25_K1)} * ({_LENGTH_NORM}))"
)
_PROFILE_COLUMNS = ("term", "occurrences", "length")
# Scores within this tolerance may tie after rounding.
_TIE_TOLERANCE = 2e-6


def documents(interactions: DataFrame) -> DataFrame:
    """Return the deduplicated interactions that have a summary.

    A task holds the postings of all its documents during a sort or shuffle, so the summaries are
    counted eagerly and the partition count scales with them.
    """
    summaries = interactions.select("interaction_id", "party_id", "summary")
    return repartition_distinct(
        summaries.filter("summary IS NOT NULL"), DOCUMENTS_PER_TASK
    )


def build_postings(documents: DataFrame) -> DataFrame:
    """Build one row per (document, term), with the term frequency and document length.

    Term frequencies are run lengths in each document's sorted term array, which avoids a shuffle.
    """
    run_length = (
        "IF(get(terms, place - 1) = term, place + 2 - array_position(terms, term), 1)"
    )
    terms = f"sort_array(array_append({words('summary')}, ''))"
    return (
        documents.selectExpr(
            "interaction_id", "party_id", f"{evaluate_once(terms)} AS terms"
        )
        .selectExpr("*", "posexplode(terms) AS (place, term)")
        .filter("term IS DISTINCT FROM get(terms, place + 1)")
        .selectExpr(
            "term",
            "interaction_id",
            "party_id",
            "size(terms) - 1 AS length",
            f"{run_length} AS occurrences",
        )
    )


def compute_term_statistics(index: DataFrame) -> DataFrame:
    """Compute the document frequency and total occurrences of each term."""
    aggregations = {"doc_count": "count(*)", "occurrences": "sum(occurrences)"}
    return (
        index.filter(f"NOT {IS_DOCUMENT_ROW}").groupBy("term").agg(*named(aggregations))
    )


def compute_term_changes(
    index: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Compute term statistics for an updated index, plus the postings removed and added per term.
    Unchanged postings do not count as changes. Terms no longer in the index are included.
    """
    changes = union_by_name(
        [removed.selectExpr("*", "-1 AS sign"), added.selectExpr("*", "1 AS sign")]
    )
    change_flags = {
        "postings_removed": "int(max(sign) < 0)",
        "postings_added": "int(min(sign) > 0)",
    }
    deltas = (
        changes.filter(f"NOT {IS_DOCUMENT_ROW}")
        .groupBy("term", "interaction_id", "party_id", "occurrences")
        .agg(*named(change_flags))
        .drop("interaction_id", "party_id", "occurrences")
    )
    counts = union_by_name([compute_term_statistics(index), deltas])
    totals = {name: f"coalesce(sum({name}), 0)" for name in counts.columns[1:]}
    return counts.groupBy("term").agg(*named(totals))


def term_profiles(index: DataFrame) -> DataFrame:
    """Count ``postings`` by term, term frequency and document length.

    This histogram gives the index totals and every score a term can contribute, and it can be
    updated incrementally without losing accuracy.
    """
    return index.groupBy(*_PROFILE_COLUMNS).agg(*named({"postings": "count(*)"}))


def update_term_profiles(
    profiles: DataFrame, added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Incrementally update ``term_profiles`` with added and removed index rows."""
    changes = [profiles, added.selectExpr(*_PROFILE_COLUMNS, "1L AS postings")]
    if removed is not None:
        changes.append(removed.selectExpr(*_PROFILE_COLUMNS, "-1L AS postings"))
    totals = (
        union_by_name(changes)
        .groupBy(*_PROFILE_COLUMNS)
        .agg(*named({"postings": "sum(postings)"}))
    )
    return totals.filter("postings > 0")


def keyword_hits(
    index: DataFrame, questions: DataFrame, depth: TopK = ANSWER_TOP_K
) -> DataFrame:
    """Return each question's top documents by BM25, restricted to its party if it has one.

    IDF and mean document length are always computed over the whole index. The index is scanned
    once, so it need not be materialized. For a stored index, ``search_with_pruning`` is cheaper.
    """
    postings = materialize(_collect_query_terms(questions).pick(index))
    idf = _compute_idf(postings.selectExpr("*", "1L AS postings"))
    return _ranked(postings.filter(f"NOT {IS_DOCUMENT_ROW}"), idf, questions, depth)


def search_with_pruning(
    index: DataFrame,
    profiles: DataFrame,
    questions: DataFrame,
    depth: TopK = ANSWER_TOP_K,
) -> DataFrame:
    """Return the same hits as ``keyword_hits``, materializing and scoring only the candidates."""
    terms = _collect_query_terms(questions)
    profiles = materialize(terms.pick(profiles))
    postings = terms.pick(index.filter(f"NOT {IS_DOCUMENT_ROW}"))
    candidates = materialize(
        find_candidate_documents(postings, profiles, questions, depth).pick(postings)
    )
    return _ranked(candidates, _compute_idf(profiles), questions, depth)


def find_candidate_documents(
    postings: DataFrame,
    profiles: DataFrame,
    questions: DataFrame,
    depth: TopK = ANSWER_TOP_K,
) -> KeySet:
    """Find the documents that could rank in the top k, using MaxScore (Turtle and Flood, 1995).

    Single-term scores from the profiles give a lower bound on each question's k-th best score. With
    terms sorted by maximum score, a document can reach that threshold only if one of its posting
    scores plus the maximum scores of all preceding terms does. Common terms therefore yield few or
    no candidates. Matching documents of a party named in a question are never pruned.
    """
    idf = materialize(_compute_idf(profiles))
    cumulative_count = (
        "sum(postings) OVER (PARTITION BY term ORDER BY score DESC) AS as_good"
    )
    bound_exprs = {
        "most": "max(score)",
        "mark": f"max(IF(as_good >= {depth.book:d}, score, 0))",
    }
    scores = profiles.join(idf, "term").selectExpr("*", f"{_POSTING_SCORE} AS score")
    bounds = (
        scores.selectExpr("*", cumulative_count)
        .groupBy(*idf.columns)
        .agg(*named(bound_exprs))
    )

    prefix_bound = (
        "sum(most) OVER (PARTITION BY question_id ORDER BY most, term) - most"
    )
    min_score = f"max(mark) OVER (PARTITION BY question_id) - ({prefix_bound}) - {literal(_TIE_TOLERANCE)}"
    thresholds = (
        join_skewed(
            _explode_query_terms(questions).filter("book_wide"),
            bounds,
            ["term"],
            "inner",
        )
        .selectExpr("*", f"{min_score} AS needed")
        .filter("needed <= most")
        .groupBy(*idf.columns)
        .agg(*named({"needed": "min(needed)"}))
    )
    with_thresholds = join_skewed(
        postings, broadcast_if_small(thresholds), ["term"], "inner"
    )
    party_postings = KeySet(questions, "party_id").pick(postings)
    qualifying_postings = with_thresholds.filter(f"{_POSTING_SCORE} >= needed")
    return KeySet(
        union_by_name([qualifying_postings, party_postings]), "interaction_id"
    )


def _collect_query_terms(questions: DataFrame) -> KeySet:
    return KeySet(
        questions.selectExpr(f"explode(array_append({words('question')}, '')) AS term")
    )


def _explode_query_terms(questions: DataFrame) -> DataFrame:
    return questions.selectExpr(
        "question_id",
        "party_id IS NULL AS book_wide",
        "coalesce(party_id, '') AS scope",
        f"explode(array_distinct({words('question')})) AS term",
    )


def _compute_idf(profiles: DataFrame) -> DataFrame:
    """Compute each term's IDF (``rarity``) and the mean document length (``mean_length``)."""
    corpus_stats = profiles.filter(IS_DOCUMENT_ROW).selectExpr(
        "struct(sum(postings) AS total, sum(length * postings) / sum(postings) AS length)"
    )
    by_term = profiles.filter(f"NOT {IS_DOCUMENT_ROW}").groupBy("term")
    doc_frequencies = by_term.agg(*named({"holders": "sum(postings)"}))
    return doc_frequencies.withColumn("whole", corpus_stats.scalar()).selectExpr(
        "term",
        "ln(1 + (whole.total - holders + 0.5D) / (holders + 0.5D)) AS rarity",
        "whole.length AS mean_length",
    )


def _ranked(
    postings: DataFrame, rarities: DataFrame, questions: DataFrame, depth: TopK
) -> DataFrame:
    weighted_terms = broadcast_if_small(
        _explode_query_terms(questions).join(rarities, "term")
    )

    def join_query_terms(df: DataFrame) -> DataFrame:
        # Emit each posting once for the book-wide scope and once for its own party, so a
        # customer-scoped question never joins to another party's documents.
        return (
            df.selectExpr("*", "explode(array(TRUE, FALSE)) AS book_wide")
            .selectExpr("*", "IF(book_wide, '', party_id) AS scope")
            .join(weighted_terms, ["term", "book_wide", "scope"])
        )

    # Partition by document so each task can sum scores and apply the top-k filter locally. Spark
    # would size partitions by posting count, but the join fans out to one row per question that
    # contains the term, so size them by match count instead.
    num_partitions = join_query_terms(postings).count() // MATCHES_PER_TASK + 1
    matches = (
        join_query_terms(postings.repartition(num_partitions, "interaction_id"))
        .groupBy("question_id", "book_wide", "interaction_id", "party_id")
        .agg(*named({"score": f"sum({_POSTING_SCORE})"}))
    )
    return select_top_hits(matches, "score", depth)
