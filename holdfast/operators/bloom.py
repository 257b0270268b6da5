"""A Bloom filter stored as a size-bounded DataFrame, built by aggregation and probed by a join.

This is a split block Bloom filter (Putze et al., 2007): each key hashes to one block (a row) and
sets one bit in each of that block's eight words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from holdfast.functions.expressions import null_to_false, named
from holdfast.sources.scratch import materialize

# Caps the filter at 32 MB. The false positive rate is about 0.1% for up to roughly 16 million
# keys and rises beyond that. There are never false negatives.
MOST_BLOCKS = 1 << 19

_KEYS_PER_BLOCK = 32
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]


class BloomFilter:
    """Approximate membership test for the rows of ``keys``, sized for ``count`` keys."""

    def __init__(self, keys: DataFrame, count: int) -> None:
        key_cols = ", ".join(keys.columns)
        self._block = (
            f"pmod(hash({key_cols}), {min(count // _KEYS_PER_BLOCK + 1, MOST_BLOCKS)})"
        )
        self._bits = {
            word: f"shiftleft(1L, int(shiftright(xxhash64({key_cols}), {6 * i}) & 63))"
            for i, word in enumerate(_WORD_COLUMNS)
        }
        words = {word: f"bit_or({bit})" for word, bit in self._bits.items()}
        self._blocks = materialize(
            keys.groupBy(*named({"_block": self._block})).agg(*named(words))
        )

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is false only if the key is definitely absent."""
        might_contain = " AND ".join(
            f"({word} & {bit}) <> 0" for word, bit in self._bits.items()
        )
        return (
            rows.selectExpr("*", f"{self._block} AS _block")
            .join(broadcast(self._blocks), "_block", "left")
            .selectExpr("*", f"{null_to_false(might_contain)} AS {name}")
            .drop("_block", *_WORD_COLUMNS)
        )
