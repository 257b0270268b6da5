"""Approximate matching of short passages in long texts using q-gram filtering.

A passage of ``m`` characters that matches with at most ``k`` edits shares at least
``m + 1 - q * (k + 1)`` q-grams with the matched span, all on ``k + 1`` adjacent diagonals (Jokinen
and Ukkonen, 1991). Following Rasmussen et al., "Efficient q-Gram Filters for Finding All
Epsilon-Matches over a Given Length" (2006), shared q-grams are counted in overlapping diagonal
bands, and only bands that reach this threshold are aligned. The filter has no false negatives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np

from holdfast.llm.arrays import sizes_to_offsets, to_code_points, concat_ranges
from holdfast.llm.tasks import slice_by_weight

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 18
_BANDS_PER_BATCH = 1 << 12


@dataclass(frozen=True)
class MatchTolerance:
    """Matching thresholds, with lengths measured in characters of normalized text.

    Each item is split into passages of ``passage_chars``, starting every ``stride`` characters; a
    shorter item is a single passage. A match allows up to ``error_rate`` edits per character.

    Items shorter than ``shortest_item`` could match by chance, so they must match exactly on word
    boundaries. Those with fewer than ``fewest_words`` words, such as "yes", must match the whole text.
    """

    passage_chars: int = 64
    stride: int = 16
    shortest_item: int = 32
    error_rate: float = 0.08
    fewest_words: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 <= self.error_rate <= 0.25
            or not 1 <= self.stride <= self.passage_chars
        ):
            raise ValueError(f"the error rate or the stride is out of range in {self}")
        if not 8 <= self.shortest_item <= self.passage_chars:
            raise ValueError(
                f"the shortest item must have from 8 to passage_chars in {self}"
            )

    @property
    def q(self) -> int:
        """The largest q-gram size that gives every passage a threshold of at least three hits."""
        lengths = np.arange(self.shortest_item, self.passage_chars + 1)
        return int(((lengths - 2) // (self.edits(lengths) + 1)).min())

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def passages(self, item: str) -> set[str]:
        """Split an item into normalized passages, with the last one aligned to the item's end."""
        folded, keep_mask = normalise(to_code_points(item))
        text = folded[keep_mask].tobytes().decode("utf-32-le").strip()
        if not text:
            return set()
        last_start = max(0, len(text) - self.passage_chars)
        return {
            text[i : i + self.passage_chars]
            for i in (*range(0, last_start, self.stride), last_start)
        }


class Occurrence(NamedTuple):
    """A match: text index, passage index, edit distance and code point offsets in the text."""

    text: int
    passage: int
    edits: int
    start: int
    end: int


def normalise(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded code points, with non-alphanumerics as spaces, and a mask collapsing spaces."""
    folded = _case_fold_table().take(code_points)
    keep_mask = folded != _SPACE
    keep_mask[1:] |= folded[:-1] != _SPACE
    return folded, keep_mask


class ExactIndex:
    """Aho-Corasick index of passages that are too short for approximate matching."""

    def __init__(self, passages: Sequence[str], tolerance: MatchTolerance) -> None:
        self._automaton = ahocorasick.Automaton()
        for passage_id, passage in enumerate(passages):
            allow_substring = len(passage.split()) >= tolerance.fewest_words
            self._automaton.add_word(
                f" {passage} ", (passage_id, len(passage), allow_substring)
            )
        self._automaton.make_automaton()

    def search(self, texts: Sequence[str]) -> list[Occurrence]:
        """Return the first occurrence of each passage in each text."""
        first_spans: dict[tuple[int, int], tuple[int, int]] = {}
        for text_id, text in enumerate(texts):
            folded, keep_mask = normalise(to_code_points(f" {text} "))
            keep_mask[0] = True
            normalized = folded[keep_mask].tobytes().decode("utf-32-le")
            offset_map = np.flatnonzero(keep_mask) - 1
            for end, (passage_id, length, allow_substring) in self._automaton.iter(
                normalized
            ):
                if allow_substring or length + 2 == len(normalized):
                    first_spans.setdefault(
                        (text_id, passage_id),
                        (int(offset_map[end - length]), int(offset_map[end])),
                    )
        return [Occurrence(*ids, 0, *span) for ids, span in first_spans.items()]


class QGramIndex:
    """Inverted index of hashed q-grams of normalized passages. Collisions only add candidates."""

    def __init__(self, passages: Sequence[str], tolerance: MatchTolerance) -> None:
        self._q = tolerance.q
        self._width = tolerance.passage_chars
        self._lengths = np.array([len(passage) for passage in passages])
        self._budgets = tolerance.edits(self._lengths)
        self._bounds = self._lengths + 1 - self._q * (self._budgets + 1)
        # Bands are two steps wide and overlap by one step, so every alignment fits in some band.
        self._step_bits = int(max(self._budgets.max(), 1) - 1).bit_length()
        self._band = 2 << self._step_bits

        padded = to_code_points(
            "".join(passage.ljust(self._width, "\0") for passage in passages)
        )
        self._passages = padded.reshape(-1, self._width)
        qgram_counts = self._lengths - self._q + 1
        passage_ids = np.repeat(np.arange(len(passages)), qgram_counts)
        offsets = concat_ranges(0, qgram_counts)
        self._hash_bits = min(len(passage_ids).bit_length() + 3, 24)
        buckets = self._hashes(padded)[passage_ids * self._width + offsets]
        self._list_sizes = np.bincount(buckets, minlength=1 << self._hash_bits).astype(
            np.int32
        )
        self._list_starts = sizes_to_offsets(self._list_sizes).astype(np.int32)
        self._is_listed = self._list_sizes > 0
        # Adding a text position to an entry gives the passage ID (high 32 bits) and diagonal (low 32).
        self._entries = ((passage_ids << 32) - offsets)[
            np.argsort(buckets, kind="stable")
        ]

    def search(self, texts: Sequence[str]) -> list[Occurrence]:
        """Return each passage's match with the fewest edits in each text, taking the earliest on ties."""
        # Concatenate the texts with enough padding that no band spans two of them.
        gap = self._width + 2 * self._band
        starts = gap + sizes_to_offsets(np.array([len(text) + gap for text in texts]))
        folded, keep_mask = normalise(
            to_code_points((" " * gap).join(["", *texts, ""]))
        )
        gap_positions = concat_ranges(starts - gap, np.full(len(starts), gap))
        folded[gap_positions], keep_mask[gap_positions] = 0, True
        stream, offset_map = folded[keep_mask], None

        best_matches: dict[tuple[int, int], Occurrence] = {}
        for passages, diagonals in self._candidate_bands(stream):
            for batch_start in range(0, len(passages), _BANDS_PER_BATCH):
                batch = slice(batch_start, batch_start + _BANDS_PER_BATCH)
                matched_ids, edits, first, last = self._align(
                    stream, passages[batch], diagonals[batch]
                )
                if not len(matched_ids):
                    continue
                offset_map = (
                    np.flatnonzero(keep_mask) if offset_map is None else offset_map
                )
                text_ids = (
                    np.searchsorted(starts, offset_map[(first + last) // 2], "right")
                    - 1
                )
                start = (
                    np.maximum(offset_map[first], starts[text_ids]) - starts[text_ids]
                )
                end = (
                    np.minimum(offset_map[last] + 1, starts[text_ids + 1] - gap)
                    - starts[text_ids]
                )
                rows = np.column_stack(
                    [text_ids, matched_ids, edits, start, end]
                ).tolist()
                for occurrence in map(Occurrence._make, rows):
                    best_matches[occurrence[:2]] = min(
                        occurrence, best_matches.get(occurrence[:2], occurrence)
                    )
        return list(best_matches.values())

    def _hashes(self, code_points: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(code_points) - self._q + 1, np.uint32)
        for offset in range(self._q):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> np.uint32(32 - self._hash_bits)

    def _candidate_bands(
        self, stream: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage IDs and starting diagonals of bands that reach the q-gram threshold."""
        buckets = self._hashes(stream)
        positions = np.flatnonzero(self._is_listed.take(buckets))
        buckets = buckets[positions]
        posting_starts = self._list_starts[buckets]
        posting_sizes = self._list_sizes[buckets]
        for batch in slice_by_weight(posting_sizes, _HITS_AT_ONCE):
            # Extend the batch by one passage and one band so an alignment's hits stay together.
            lookahead_end = positions[batch.stop - 1] + self._width + self._band
            batch = slice(batch.start, np.searchsorted(positions, lookahead_end))
            hits = self._entries[
                concat_ranges(posting_starts[batch], posting_sizes[batch])
            ]
            hits += np.repeat(positions[batch], posting_sizes[batch])
            steps, counts = np.unique(hits >> self._step_bits, return_counts=True)
            band_counts = counts + np.append(counts[1:] * (np.diff(steps) == 1), 0)
            thresholds = self._bounds[steps >> 32 - self._step_bits]
            bands = np.union1d(
                steps[band_counts >= thresholds], steps[counts >= thresholds] - 1
            )
            yield np.divmod(bands << self._step_bits, 1 << 32)

    def _align(
        self, stream: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run a vectorized banded alignment that may start and end on any diagonal in the band.

        Returns the IDs of passages within their edit budget, their edit distances, and their first
        and last stream positions.
        """
        band_width = self._band
        lengths = self._lengths[passages]
        band_offsets = np.arange(band_width, dtype=np.int32)[:, None]
        window = stream.take(
            diagonals + np.arange(self._width + band_width)[:, None], mode="clip"
        )
        # Each cell encodes edits * band_width + starting diagonal, so one minimum tracks both.
        row = np.repeat(band_offsets, len(passages), axis=1)
        final_row = row.copy()
        edit_cost = np.int32(band_width)
        insertion_costs = band_offsets * band_width
        for i, passage_chars in enumerate(self._passages[passages].T):
            deletion_costs = row[1:] + edit_cost
            row += (window[i : i + band_width] != passage_chars) * edit_cost
            np.minimum(row[:-1], deletion_costs, out=row[:-1])
            row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
            np.copyto(final_row, row, where=lengths == i + 1)
        edits, start_offsets = np.divmod(final_row.min(axis=0), band_width)
        first = diagonals + start_offsets
        last = diagonals + final_row.argmin(axis=0) + lengths - 1
        is_match = edits <= self._budgets[passages]
        return passages[is_match], edits[is_match], first[is_match], last[is_match]


@cache
def _case_fold_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (_case_fold_char(c) if c.isalnum() else _SPACE for c in characters), "<u4"
    )


def _case_fold_char(character: str) -> int:
    folded = character.casefold()
    return ord(folded if len(folded) == 1 else character.lower()[0])
