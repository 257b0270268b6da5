"""Hash bucketing of rows into directories, so accessing a few keys touches only a few buckets."""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.operators.keys import NUM_KEY_BUCKETS, key_bucket_expr
from holdfast.sources.filesystem import Folder
from holdfast.sources.tables import empty_table

_BUCKET_DIR_PATTERN = re.compile(
    r"(?P<key>\w+)_bucket_of_(?P<count>\d+)=(?P<number>\d+)"
)


def choose_bucket_count(size_bytes: int) -> int:
    """Choose a bucket count from the table size: 8 for 4 MB, 1,024 for 100 GB, 32,768 for 100 TB.

    Square-root scaling makes the bucket count and the cost of rewriting one grow at the same rate.
    """
    return min(1 << math.isqrt(size_bytes >> 18).bit_length(), NUM_KEY_BUCKETS)


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` bucket directories, hash-partitioned on the column ``key``."""

    key: str
    count: int

    def __post_init__(self) -> None:
        if NUM_KEY_BUCKETS % self.count:
            raise ValueError(
                f"the buckets must be a power of two up to {NUM_KEY_BUCKETS}: {self.count}"
            )

    @classmethod
    def among(cls, dir_names: Iterable[str]) -> tuple[BucketSpec | None, set[int]]:
        """Parse directory names into a bucket spec (None if none match) and the bucket IDs found."""
        matches = list(filter(None, map(_BUCKET_DIR_PATTERN.fullmatch, dir_names)))
        spec = cls(matches[0]["key"], int(matches[0]["count"])) if matches else None
        return spec, {int(match["number"]) for match in matches}

    def folder(self, bucket_id: int) -> str:
        """Return the directory name for a bucket."""
        return f"{self._column}={bucket_id}"

    def holding(self, key_buckets: Collection[int]) -> set[int]:
        """Map key buckets (see ``key_bucket_expr``) to this layout's bucket IDs."""
        return {key_bucket % self.count for key_bucket in key_buckets}

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket so that ``write`` produces fewer files."""
        # Rebalancing splits a bucket skewed by a very large party across several tasks.
        return self._numbered(df).hint("rebalance", self._column).drop(self._column)

    def write(
        self,
        df: DataFrame,
        target: Folder,
        order: Sequence[str],
        key_buckets: Collection[int] | None,
    ) -> None:
        """Write sorted buckets: exactly those covering ``key_buckets``, or all non-empty ones if None.

        A required bucket with no rows gets an empty file to preserve the schema and layout.
        """
        if key_buckets is not None and not key_buckets:
            return
        sorted_df = self._numbered(df).sortWithinPartitions(
            self._column, *(order or [self.key])
        )
        sorted_df.write.partitionBy(self._column).parquet(target.root)

        _, written = self.among(target.names("."))
        required = (
            (written or {0}) if key_buckets is None else self.holding(key_buckets)
        )
        if written - required:
            raise ValueError(
                f"some rows for {target.root} have none of the keys that they replace"
            )
        empty_df = empty_table(df.sparkSession, df.schema)
        for bucket_id in required - written:
            empty_df.write.parquet(target.path(self.folder(bucket_id)))

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"{key_bucket_expr(self.key)} % {self.count} AS {self._column}"
        )

    @property
    def _column(self) -> str:
        return f"{self.key}_bucket_of_{self.count}"
