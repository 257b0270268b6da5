"""Vectorised splitting of a batch of texts into words at ASCII separators.

Multi-byte UTF-8 characters never contain ASCII bytes, so the texts do not need to be decoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import sizes_to_offsets, from_binary, to_binary

EMPTY_WORD = pa.array([b""])


class Words(NamedTuple):
    """The words of a batch of texts, in order.

    For each word, ``spelled`` holds its bytes, ``text`` its text index and ``piece`` its segment
    index.
    """

    spelled: pa.Array
    text: np.ndarray
    piece: np.ndarray


def split_words(texts: pa.Array, separators: bytes, terminators: bytes = b"") -> Words:
    """Split texts into words at ``separators``, lowercasing ASCII letters.

    ``terminators`` act as separators and also end the current segment.
    """
    data, offsets = from_binary(texts, np.uint8)
    content = data.tobytes()
    in_word = ~_byte_mask(content, separators + terminators)
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    is_start = in_word & ~prev_in_word[:-1]

    word_bytes = np.frombuffer(
        content.lower().translate(None, separators + terminators), np.uint8
    )
    words = to_binary(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    starts = np.flatnonzero(is_start)
    text_index = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    terminators_before = np.searchsorted(
        np.flatnonzero(_byte_mask(content, terminators)), starts
    )
    return Words(words, text_index, text_index + terminators_before)


def build_vocabulary(
    word_lists: Sequence[pa.Array],
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared vocabulary sorted in byte order, and each word list encoded as ids into it.

    Id 0 is always the empty word.
    """
    encoded = pa.concat_arrays([EMPTY_WORD, *word_lists]).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary)
    ranks = np.empty(len(order), np.uint32)
    ranks[order.to_numpy()] = np.arange(len(order))
    ids = ranks.take(encoded.indices.to_numpy()[1:])
    split_offsets = sizes_to_offsets(np.array([len(words) for words in word_lists]))[
        1:-1
    ]
    return encoded.dictionary.take(order), np.split(ids, split_offsets)


def _byte_mask(content: bytes, charset: bytes) -> np.ndarray:
    return np.frombuffer(
        content.translate(bytes(byte in charset for byte in range(256))), bool
    )
