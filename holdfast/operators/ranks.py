"""Global ranks that can be updated incrementally without re-sorting the whole table.

Each row has a string sort key (``place``) per ranking. Sort keys are range-partitioned into buckets
(``cell``) with fixed boundaries. A row's rank is the total size of the preceding buckets plus its
position within its own bucket, so updating a row affects at most two bucket counts per ranking.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from holdfast.functions.expressions import literal, named

PLACES_PER_CELL = 4_096
# Past this limit, buckets grow in size rather than in number, which bounds driver memory.
MAX_RANK_BUCKETS = 4_096

# Subtracting any value of up to 22 digits from this gives a positive, 24-digit number.
_VALUE_UPPER_BOUND = f"{5 * 10**23}BD"
_BUCKET_OVERFLOW_FACTOR = 32


@dataclass(frozen=True)
class RankBuckets:
    """Range buckets, defined by their ascending lower bounds (``starts``) and their ``sizes``.

    ``rankings`` maps each rank name to a decimal column, sorted descending with nulls last. Ties
    are broken by ``key``, which must be a unique string column.
    """

    key: str
    rankings: Mapping[str, str]
    starts: Sequence[str] = ()
    sizes: Sequence[int] = ()

    def cut_for(self, df: DataFrame) -> RankBuckets:
        """Return empty buckets whose boundaries are a uniform hash sample of the sort keys."""
        bucket_size = _target_bucket_size(df.count() * len(self.rankings))
        sampled = self._places(df).filter(f"pmod(xxhash64(place), {bucket_size}) = 0")
        starts = [
            *self.rankings,
            *(row.place for row in sampled.limit(2 * MAX_RANK_BUCKETS).collect()),
        ]
        return replace(self, starts=sorted(starts), sizes=[0] * len(starts))

    def places(self, df: DataFrame) -> DataFrame:
        """Return each row's ``cell``, key and ``place`` per ranking, bucketing by binary search."""
        steps = [1 << bit for bit in reversed(range(len(self.starts).bit_length()))]
        can_advance = f"get({literal(list(self.starts))}, found + step) <= place"
        bucket_expr = f"aggregate({literal(steps)}, 0, (found, step) -> found + IF({can_advance}, step, 0))"
        return self._places(df).selectExpr(f"{bucket_expr} AS cell", self.key, "place")

    def after(self, added: DataFrame, removed: DataFrame | None = None) -> RankBuckets:
        """Return the buckets with sizes updated for the added and removed ``places`` rows."""
        deltas = added.selectExpr("cell", "1 AS change")
        if removed is not None:
            deltas = deltas.union(removed.selectExpr("cell", "-1"))
        size_deltas = dict(deltas.groupBy("cell").sum("change").collect())
        return replace(
            self,
            sizes=[
                size + size_deltas.get(bucket, 0)
                for bucket, size in enumerate(self.sizes)
            ],
        )

    @property
    def is_lopsided(self) -> bool:
        """Whether the buckets are skewed enough that their boundaries should be recomputed."""
        return max(self.sizes) > _BUCKET_OVERFLOW_FACTOR * _target_bucket_size(
            sum(self.sizes)
        )

    def ranks(self, sort_keys: DataFrame) -> DataFrame:
        """Rank each key from complete buckets of ``places`` rows; null if its bucket is absent."""
        offsets, running_total = [], 0
        for start, size in zip(self.starts, self.sizes):
            offsets.append(
                running_total := 0 if start in self.rankings else running_total
            )
            running_total += size
        position_expr = "row_number() OVER (PARTITION BY cell ORDER BY place)"
        offset_expr = f"bigint(get({literal(offsets)}, cell))"
        ranked = sort_keys.selectExpr("*", f"{offset_expr} + {position_expr} AS rank")
        rank_aggs = {
            name: f"max(rank) FILTER (WHERE startswith(place, '{name} '))"
            for name in self.rankings
        }
        return ranked.groupBy(self.key).agg(*named(rank_aggs))

    def _places(self, df: DataFrame) -> DataFrame:
        sort_key_exprs = (
            f"concat_ws(' ', '{name}', coalesce(string({_VALUE_UPPER_BOUND} - {column}), 'none'), {self.key})"
            for name, column in self.rankings.items()
        )
        return df.selectExpr(
            self.key, f"explode(array({', '.join(sort_key_exprs)})) AS place"
        )


def _target_bucket_size(num_sort_keys: int) -> int:
    return max(PLACES_PER_CELL, num_sort_keys // MAX_RANK_BUCKETS)
