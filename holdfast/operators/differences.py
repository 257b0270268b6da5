"""Hash-based change detection between two tables, without a row-level join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.functions.expressions import named


def find_changed_keys(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """Return the keys whose multiset of rows changed, with the row count delta as ``net_rows``.

    Row hashes are added for one table and subtracted for the other, so each task shuffles one
    narrow row per key, regardless of row width or key skew. Null keys are treated like any other.
    The probability of missing a change due to a hash collision is 1 in 2^64.
    """
    # xxhash64 ignores nulls, so include null flags to detect a value moving to an adjacent column.
    hash_inputs = ", ".join(
        f"`{column}`, `{column}` IS NULL" for column in after.columns
    )
    row_hash = f"CAST(xxhash64({hash_inputs}) AS decimal(19)) AS _digest"
    signed_hashes = before.selectExpr(*keys, row_hash, "-1 AS _sign").union(
        after.selectExpr(*keys, row_hash, "1 AS _sign")
    )
    aggregations = {"net_rows": "sum(_sign)", "_digests": "sum(_sign * _digest)"}
    totals = signed_hashes.groupBy(*keys).agg(*named(aggregations))
    return totals.filter("net_rows <> 0 OR _digests <> 0").drop("_digests")
