"""Arithmetic on short embedding vectors.

The terms are spelled out for a known length. That compiles to straight-line code, whereas
``zip_with`` and ``aggregate`` are interpreted element by element.
"""

from __future__ import annotations

from collections.abc import Sequence

DIMENSIONS = 16


def dot(left: str, right: str, dimensions: int = DIMENSIONS) -> str:
    """The dot product in double precision; null if an element is null or missing."""
    return _pairwise_sum(
        [f"{_element(left, i)} * {_element(right, i)}" for i in range(dimensions)]
    )


def squared_distance(left: str, right: str, dimensions: int = DIMENSIONS) -> str:
    """The squared Euclidean distance in double precision."""
    gaps = [f"({_element(left, i)} - {_element(right, i)})" for i in range(dimensions)]
    return _pairwise_sum([f"{gap} * {gap}" for gap in gaps])


def norm(vector: str, dimensions: int = DIMENSIONS) -> str:
    """The Euclidean length."""
    return f"sqrt({dot(vector, vector, dimensions)})"


def divide_by_scalar(vector: str, divisor: str, dimensions: int = DIMENSIONS) -> str:
    """Every element divided by one number, as an array of doubles."""
    return f"array({', '.join(f'{_element(vector, i)} / {divisor}' for i in range(dimensions))})"


def mean_vector(vector: str, dimensions: int = DIMENSIONS) -> str:
    """An aggregate: the element-wise mean of a group's vectors."""
    return (
        f"array({', '.join(f'avg({_element(vector, i)})' for i in range(dimensions))})"
    )


def _element(vector: str, index: int) -> str:
    return f"CAST(get({vector}, {index}) AS double)"


def _pairwise_sum(terms: Sequence[str]) -> str:
    """Add pairwise, so that the expression stays shallow however long the vector is."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_pairwise_sum(terms[:middle])} + {_pairwise_sum(terms[middle:])})"
