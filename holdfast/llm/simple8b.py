"""Simple-8b encoding of token ids (Anh and Moffat, "Index Compression Using 64-Bit Words", 2010).

The top four bits of each 64-bit word are a selector that gives the number of values in the 60-bit
payload. Ids are encoded in word-aligned blocks, which can be decoded individually or in bulk.

A single large value would widen every slot in its word. To avoid this, an id that needs more than
15 bits is replaced by the escape code 0 and appended to its block. Other ids are stored as id + 1.
"""

from __future__ import annotations

import numpy as np

from holdfast.llm.arrays import sizes_to_offsets

# Values per word and bit width per value, indexed by selector.
VALUES_PER_WORD = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS_PER_VALUE = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
FIRST_ESCAPED_ID = 2**15 - 1

_PAYLOAD_BITS = 60
# Maps the number of values left in a block to the densest selector that packs at most that many.
_DENSEST_SELECTOR_BY_COUNT = np.searchsorted(
    -VALUES_PER_WORD, -np.arange(VALUES_PER_WORD[0] + 1)
).astype(np.uint8)


def encode(ids: np.ndarray, block_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit ids in blocks of the given sizes. Blocks must not be empty.

    Returns the encoded words and the block offsets into them.
    """
    escaped_indices = np.flatnonzero(ids >= FIRST_ESCAPED_ID)
    codes = ids + np.uint32(1)
    codes[escaped_indices] = 0
    block_ends = np.cumsum(block_sizes)
    block_indices = np.searchsorted(block_ends, escaped_indices, "right")
    values = np.insert(
        codes,
        block_ends[block_indices],
        ids[escaped_indices] - np.uint32(FIRST_ESCAPED_ID),
    )
    return pack(
        values, block_sizes + np.bincount(block_indices, minlength=len(block_sizes))
    )


def decode(
    words: np.ndarray, block_offsets: np.ndarray, block_sizes: np.ndarray
) -> np.ndarray:
    """Decode blocks produced by ``encode`` back into token ids."""
    values, value_offsets = unpack(words)
    escape_counts = np.diff(value_offsets[block_offsets]) - block_sizes
    run_lengths = np.column_stack([block_sizes, escape_counts]).ravel()
    is_code = np.repeat(np.tile([True, False], len(block_sizes)), run_lengths)
    codes = values[is_code]
    ids = codes - np.uint32(1)
    ids[codes == 0] = values[~is_code] + np.uint32(FIRST_ESCAPED_ID)
    return ids


def pack(values: np.ndarray, block_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily bit-pack each block's values into words, and return the words and block offsets.

    Each word's start depends on the previous word, so the loop is vectorised across blocks and
    advances all of them by one word per iteration.
    """
    selector_at = _find_densest_selectors(values)
    is_word_start = np.zeros(len(values), bool)
    offsets = sizes_to_offsets(block_sizes)
    position, end = offsets[:-1], offsets[1:]
    while len(position):
        min_selectors = _DENSEST_SELECTOR_BY_COUNT.take(end - position, mode="clip")
        selector_at[position] = chosen_selectors = np.maximum(
            selector_at[position], min_selectors
        )
        is_word_start[position] = True
        position = position + VALUES_PER_WORD[chosen_selectors]
        unfinished = position < end
        position = position[unfinished]
        end = end[unfinished]

    word_starts = np.flatnonzero(is_word_start)
    selectors = selector_at[word_starts]
    words = np.empty(len(word_starts), "<u8")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        packed = np.full(len(word_indices), selector << _PAYLOAD_BITS, np.uint64)
        for slot in range(VALUES_PER_WORD[selector] if BITS_PER_VALUE[selector] else 0):
            packed |= (
                values[slot:].take(starts).astype(np.uint64)
                << slot * BITS_PER_VALUE[selector]
            )
        words[word_indices] = packed
    return words, np.searchsorted(word_starts, offsets)


def unpack(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the words, and return the values and each word's offsets into them."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = sizes_to_offsets(VALUES_PER_WORD[selectors])
    values = np.zeros(offsets[-1], "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        bit_width = BITS_PER_VALUE[selector]
        starts = offsets[word_indices]
        packed = words[word_indices]
        for slot in range(VALUES_PER_WORD[selector] if bit_width else 0):
            values[slot:][starts] = (
                (packed >> slot * bit_width) & (1 << bit_width) - 1
            ).astype(np.uint32)
    return values, offsets


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values starting there."""
    selectors = np.full(len(values), len(BITS_PER_VALUE) - 1, np.uint8)
    # Bitwise OR over a growing lookahead window. If a window fits, every shorter one fits too.
    window_or = values
    for selector in reversed(range(len(BITS_PER_VALUE) - 1)):
        window_growth = VALUES_PER_WORD[selector] - VALUES_PER_WORD[selector + 1]
        window_or = window_or[:-window_growth] | window_or[window_growth:]
        fits = window_or < 1 << BITS_PER_VALUE[selector]
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors
