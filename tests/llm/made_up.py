import numpy as np
import pytest


@pytest.fixture
def words():
    """Made-up words, drawn from a fixed seed."""
    rng = np.random.default_rng(5)
    vocabulary = np.array(["".join(rng.choice(list("abcdefgo"), rng.integers(2, 7))) for _ in range(900)])
    return lambda n: [str(w) for w in rng.choice(vocabulary, n)]
