"""Per-document text statistics used by the quality rules."""

from __future__ import annotations

import itertools
import string
import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import to_code_points

SYMBOLS = "#*$%&|<>"
# Unicode general categories for each character class. Unlisted categories count as symbols.
CHARACTER_CLASSES = {
    "lower": ("Ll",),
    "upper": ("Lu", "Lt"),
    "uncased": ("Lm", "Lo", "Mn", "Mc", "Me"),
    "digit": ("Nd", "Nl", "No"),
    "space": ("Zs", "Zl", "Zp"),
    "punctuation": ("Pc", "Pd", "Ps", "Pe", "Pi", "Pf", "Po"),
    "symbol": (),
}

_DIGIT_CLASS_INDEX = list(CHARACTER_CLASSES).index("digit")
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class WordCounts(NamedTuple):
    """Word-level statistics for a text split on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a trigram that occurs more than once in the text.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def word_counts(text: str) -> WordCounts:
    """Compute word-level statistics over the full text."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return WordCounts(
        n_words=len(words),
        word_chars=len(text) - _count_occurrences(data, string.whitespace),
        n_symbols=_count_occurrences(data, SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
    )


def extract_terms(text: str) -> list[bytes]:
    """Lowercase the text and split it into UTF-8 terms on ASCII whitespace and punctuation."""
    return text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()


def count_character_classes(text: str) -> np.ndarray:
    """Count the characters in each of the ``CHARACTER_CLASSES``.

    Consecutive digits count as one, so that a few long numbers do not make prose look like a table.
    """
    classes = _character_class_table().take(to_code_points(text))
    counts = np.bincount(classes, minlength=len(CHARACTER_CLASSES))
    is_digit = classes == _DIGIT_CLASS_INDEX
    counts[_DIGIT_CLASS_INDEX] -= np.count_nonzero(is_digit[1:] & is_digit[:-1])
    return counts


def jensen_shannon_distance(counts_a: np.ndarray, counts_b: np.ndarray) -> float:
    """Return the Jensen-Shannon distance of two histograms: 0 if proportional, 1 if disjoint."""
    probs = np.array([counts_a / counts_a.sum(), counts_b / counts_b.sum()])
    ratios = np.divide(
        probs, probs.mean(axis=0), out=np.ones_like(probs), where=probs > 0
    )
    return max(float((probs * np.log2(ratios)).sum()) / 2, 0.0) ** 0.5


def _count_occurrences(data: bytes, characters: str) -> int:
    return len(data) - len(data.translate(None, characters.encode()))


def _count_repeated_words(words: list[bytes]) -> int:
    num_words = len(words)
    if num_words < 3:
        return 0
    word_ids = np.fromiter(
        map({}.setdefault, words, itertools.count()), np.int64, num_words
    )
    _, bigram_ids = np.unique(
        word_ids[:-2] * num_words + word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids = np.unique(
        bigram_ids * num_words + word_ids[2:], return_inverse=True
    )
    is_repeated = np.bincount(trigram_ids)[trigram_ids] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


@cache
def _character_class_table() -> np.ndarray:
    class_names = list(CHARACTER_CLASSES)
    category_to_class = {
        category: class_names.index(name)
        for name in class_names
        for category in CHARACTER_CLASSES[name]
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    default_class = itertools.repeat(class_names.index("symbol"))
    classes = np.fromiter(
        map(category_to_class.get, categories, default_class), np.uint8
    )
    classes[to_code_points(string.whitespace)] = class_names.index("space")
    classes[to_code_points(SYMBOLS)] = class_names.index("symbol")
    return classes
