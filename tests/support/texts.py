"""Generate reproducible random strings for testing expressions against reference implementations."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random


def generate_random_texts(
    fragments: Sequence[str], count: int, most_pieces: int = 8, seed: int = 1
) -> list[str]:
    """Return ``count`` strings, each concatenating 1 to ``most_pieces`` random fragments."""
    rng = Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, most_pieces)))
        for _ in range(count)
    ]
