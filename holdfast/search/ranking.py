"""Top-k selection and reciprocal rank fusion for search results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.expressions import named
from holdfast.operators.skew import top_per_group


@dataclass(frozen=True)
class TopK:
    """The number of hits to return for customer-scoped and book-wide questions."""

    customer: int
    book: int


ANSWER_TOP_K = TopK(customer=5, book=8)
FUSION_TOP_K = TopK(customer=50, book=50)

# Rank constant for reciprocal rank fusion (Cormack, Clarke and Buettcher, 2009).
RRF_RANK_CONSTANT = 60


def select_top_hits(
    matches: DataFrame, score_column: str, depth: TopK, digits: int = 6
) -> DataFrame:
    """Return the top-k matches for each question, ranked in ``hit_rank``.

    ``matches`` must have ``question_id``, ``book_wide``, ``interaction_id`` and the score column.
    Scores are rounded first so that floating-point summation order cannot change a rank. Ties are
    broken by ``interaction_id``, then by ``party_id`` if present.
    """
    tiebreakers = [
        column for column in ("interaction_id", "party_id") if column in matches.columns
    ]
    order = [expr(f"-round({score_column}, {digits})"), *tiebreakers]
    max_k = max(depth.customer, depth.book)
    return top_per_group(matches, ["question_id"], order, max_k, "hit_rank").filter(
        f"hit_rank <= IF(book_wide, {depth.book:d}, {depth.customer:d})"
    )


def fuse_rankings(
    keyword_hits: DataFrame, semantic_hits: DataFrame, depth: TopK = ANSWER_TOP_K
) -> DataFrame:
    """Merge two rankings with reciprocal rank fusion, since their scores are not comparable."""
    keys = ("question_id", "book_wide", "interaction_id")
    ranks = keyword_hits.selectExpr(
        *keys, "hit_rank", "hit_rank AS keyword_rank"
    ).unionByName(
        semantic_hits.selectExpr(*keys, "hit_rank", "hit_rank AS semantic_rank"),
        allowMissingColumns=True,
    )
    aggregations = {
        "keyword_rank": "min(keyword_rank)",
        "semantic_rank": "min(semantic_rank)",
        "fused_score": f"sum(1D / ({RRF_RANK_CONSTANT} + hit_rank))",
    }
    fused = ranks.groupBy(*keys).agg(*named(aggregations))
    return select_top_hits(fused, "fused_score", depth, digits=9).select(
        "question_id", "hit_rank", "interaction_id", *aggregations
    )
