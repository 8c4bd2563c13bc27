"""Shared helpers of these tests."""
import random

import pytest

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("", "n", "r", "st")]


@pytest.fixture
def prose():
    """Makes up repeatable prose: prose(seed, words) gives one line without repetition to speak of."""
    def made(seed, words=60):
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) for _ in range(words))
    return made
