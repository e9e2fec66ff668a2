import random

import pytest


@pytest.fixture
def sentences():
    """Made-up prose: a function of (words, seed)."""
    vocabulary = ["river", "stone", "Über", "cloud", "the", "of", "and", "lamp", "été", "green", "walks", "42", "north"]

    def make(words: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(vocabulary) + str(rng.randrange(50)) for _ in range(words))

    return make
