"""Skew-tolerant semi-joins and anti-joins against key sets of any size."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from holdfast.functions.expressions import is_in
from holdfast.operators.bloom import BloomFilter
from holdfast.operators.skew import find_largest_groups, require_same_types
from holdfast.sources.scratch import materialize, can_broadcast, row_size_expr

# Session config that overrides the maximum number of keys inlined in an IN filter.
MAX_INLINE_KEYS_SETTING = "spark.holdfast.listedKeys"
DEFAULT_MAX_INLINE_KEYS = 1_000

# Above this many keys, shuffling their rows costs more than opening additional files.
LARGE_KEY_SET_THRESHOLD = 1_000

# Every table's bucket count divides this, so a key's hash bucket determines its bucket in any table.
NUM_KEY_BUCKETS = 65_536


def key_bucket_expr(column: str) -> str:
    """Return the SQL expression for a key's hash bucket."""
    return f"pmod(xxhash64(CAST({column} AS string)), {NUM_KEY_BUCKETS})"


class _KeyStats(NamedTuple):
    count: int
    size: int
    slots: frozenset[int]
    listed: list[str | int] | None


class KeySet:
    """The distinct, non-null keys in the given columns, materialized eagerly.

    The filtering strategy depends on the size of the set, but the result does not. A few keys are
    inlined in an IN filter, which lets Parquet scans skip files and pages. Larger sets are broadcast
    if they fit. Beyond that, rows are filtered in place with a Bloom filter and a broadcast list of
    its false positives; only key columns are shuffled, to compute that list. If the list is too
    large to broadcast, the rows that pass the Bloom filter are shuffled, except for those of hot
    keys (keys with more rows than one task's share).
    """

    def __init__(self, rows: DataFrame, *columns: str) -> None:
        self.columns = list(columns or rows.columns)
        self._keys = materialize(rows.select(*self.columns).dropna().distinct())

    @classmethod
    def of(cls, keys: KeySet | DataFrame) -> KeySet:
        """Build a key set from a DataFrame of key columns, or return an existing one unchanged."""
        return keys if isinstance(keys, cls) else cls(keys)

    @property
    def rows(self) -> DataFrame:
        """The keys as a DataFrame, hinted for a broadcast join if small, else a sort-merge join."""
        return self._keys.hint("broadcast" if self._is_small else "merge")

    @property
    def slots(self) -> frozenset[int]:
        """The hash buckets of the values in the first key column."""
        return self._measures.slots

    @property
    def has_many(self) -> bool:
        """Whether the key count exceeds ``LARGE_KEY_SET_THRESHOLD``."""
        return self.count() > LARGE_KEY_SET_THRESHOLD

    def count(self) -> int:
        """Return the number of keys."""
        return self._measures.count

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi-join)."""
        if (inline_keys := self._measures.listed) is not None:
            rows = rows.filter(is_in(self.columns[0], inline_keys))
            if len(self.columns) == 1:
                return rows
        return self._joined(rows, "left_semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set (anti-join)."""
        if (inline_keys := self._measures.listed) is not None and len(
            self.columns
        ) == 1:
            return rows.filter(f"({is_in(self.columns[0], inline_keys)}) IS NOT TRUE")
        return self._joined(rows, "left_anti")

    @cached_property
    def _measures(self) -> _KeyStats:
        first_column = self.columns[0]
        size = row_size_expr(self._keys)
        limit = int(
            self._keys.sparkSession.conf.get(
                MAX_INLINE_KEYS_SETTING, str(DEFAULT_MAX_INLINE_KEYS)
            )
        )
        sample = (
            self._keys.selectExpr(first_column, key_bucket_expr(first_column), size)
            .limit(limit + 1)
            .collect()
        )
        if len(sample) <= limit and all(
            isinstance(row[0], (str, int)) for row in sample
        ):
            values, buckets, sizes = zip(*sample) if sample else ((), (), ())
            return _KeyStats(
                len(sample), sum(sizes), frozenset(buckets), sorted(set(values))
            )
        totals = self._keys.selectExpr(
            "count(*)", f"sum({size})", f"collect_set({key_bucket_expr(first_column)})"
        )
        count, size, buckets = totals.first()
        return _KeyStats(count, size, frozenset(buckets), None)

    @property
    def _is_small(self) -> bool:
        return can_broadcast(self._keys.sparkSession, self.count(), self._measures.size)

    @cached_property
    def _filter(self) -> BloomFilter:
        return BloomFilter(self._keys, self.count())

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        input_columns = [f"`{column}`" for column in rows.columns]
        if self._is_small:
            return rows.join(self.rows, self.columns, how).selectExpr(*input_columns)
        require_same_types(rows, self._keys, self.columns)
        bloom_marked = self._filter.mark(rows, "_passes")
        candidate_keys = bloom_marked.filter("_passes").select(*self.columns)
        false_positives = KeySet(
            candidate_keys.distinct().join(self.rows, self.columns, "left_anti")
        )
        if false_positives._is_small:
            false_positive_flags = false_positives.rows.selectExpr(
                "*", "TRUE AS _stray"
            )
            marked = bloom_marked.join(false_positive_flags, self.columns, "left")
            keys_not_null = " AND ".join(
                f"{column} IS NOT NULL" for column in self.columns
            )
            is_member = f"(_passes AND _stray IS NULL AND {keys_not_null})"
            return marked.filter(f"{is_member} = {how == 'left_semi'}").selectExpr(
                *input_columns
            )
        marked = bloom_marked.join(
            self._heavy_keys(candidate_keys), self.columns, "left"
        )
        is_member = "(_passes AND _is_member)"
        resolved = marked.filter(
            is_member if how == "left_semi" else f"NOT {is_member}"
        )
        joined = marked.filter(f"{is_member} IS NULL").join(
            self.rows, self.columns, how
        )
        return resolved.selectExpr(*input_columns).union(
            joined.selectExpr(*input_columns)
        )

    def _heavy_keys(self, rows: DataFrame) -> DataFrame:
        """Return the hot keys from ``find_largest_groups``, each with an ``_is_member`` flag."""
        hot_keys = materialize(
            find_largest_groups(rows, self.columns).select(*self.columns)
        )
        members = self._keys.join(broadcast(hot_keys), self.columns, "left_semi")
        member_flags = broadcast(members.selectExpr("*", "TRUE AS _is_member"))
        return broadcast(
            hot_keys.join(member_flags, self.columns, "left").fillna(
                False, "_is_member"
            )
        )
