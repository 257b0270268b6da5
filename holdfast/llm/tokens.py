"""Encode texts as token ids using a ``tokenizers`` tokenizer file.

A byte-level BPE tokenizer pre-tokenises a text into words and encodes each word independently, and
words repeat heavily within a corpus. Texts are therefore split at guaranteed pre-tokeniser
boundaries, each distinct word is encoded once and cached, and the ids are reassembled with Arrow.
The result is identical to encoding the whole text. Other tokenizer types receive the texts unsplit.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdfast.llm.arrays import from_binary, to_binary
from holdfast.llm.tasks import slice_by_weight

ID_TYPE = np.dtype("<u4")
# Larger batches contain more duplicate words, so dictionary encoding saves more work.
TEXT_BYTES_PER_BATCH = 8 << 20

_REMEMBERED_BYTES = 48 << 20
_BYTES_PER_LIBRARY_CALL = 8 << 10


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(folder, name)


class TextEncoder:
    """Wraps a tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, path: str) -> None:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._by_word = _supports_word_caching(config)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._forget()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and per-text offsets.

        If given, ``end_id`` is appended to each text's ids.
        """
        data, text_offsets = from_binary(texts, np.uint8)
        word_offsets = np.flatnonzero(self._cuts(texts, data, text_offsets))
        words = to_binary(data, word_offsets).dictionary_encode()
        ids, id_offsets = from_binary(
            self._ids_of(words.dictionary).take(words.indices), ID_TYPE
        )
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        split_mask = np.zeros(len(data) + 1, bool)
        if self._by_word:
            split_mask[:-1] = _find_safe_split_offsets(data)
            # Never split at a text's last byte: its lookahead byte belongs to the next text.
            split_mask[offsets[1:] - 1] = False
            for token in self._added_tokens:
                has_token = pc.match_substring_regex(texts, rf"\Q{token}\E")
                for row in pc.indices_nonzero(has_token).to_pylist():
                    split_mask[offsets[row] : offsets[row + 1]] = False
        split_mask[offsets] = True
        return split_mask

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        matches = pc.index_in(self._words, distinct_words)
        slots = np.full(len(distinct_words), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(slots < 0)
        if len(cache_misses):
            slots[cache_misses] = len(self._words) + np.arange(len(cache_misses))
            self._learn(distinct_words.take(cache_misses))
        return self._ids.take(slots)

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids]
        for chunk in slice_by_weight(
            pc.binary_length(words).to_numpy(), _BYTES_PER_LIBRARY_CALL
        ):
            texts = (
                words[chunk].cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids.append(
                pa.array([array("I", e.ids).tobytes() for e in encodings], pa.binary())
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(ids)

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())


@cache
def encoder_for(path: str) -> TextEncoder:
    """Return the per-process cached encoder for ``path``, which all executors must have access to."""
    return TextEncoder(path)


def _supports_word_caching(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )


def _find_safe_split_offsets(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes at which the byte-level regex always starts a new match."""
    is_letter = (data | 0x20) - ord("a") < 26
    is_graphic = data - 0x21 < 0x5E
    is_space = (data == 0x20) | (data - 0x09 < 5)
    # Non-ASCII whitespace characters start with the lead byte C2, E1, E2 or E3.
    is_non_space = is_graphic | ((data > 0xC2) & (data - 0xE1 > 2))
    starts = np.zeros(len(data), bool)
    starts[1:] = (is_letter[:-1] & is_graphic[1:] & ~is_letter[1:]) | (
        is_graphic[:-1] & is_space[1:]
    )
    starts[:-1] |= (data[:-1] == 0x20) & is_non_space[1:]
    return starts
