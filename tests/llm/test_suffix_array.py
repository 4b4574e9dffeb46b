"""The suffix array against plain sorting."""

import random

import numpy as np

from cohortlens.llm.suffix_array import suffix_array


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(5)
    texts = [[0], [1, 0], [1] * 50 + [0], [2, 1] * 30 + [0]]
    texts += [[*(rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 60))), 0] for _ in range(500)]
    for text in texts:
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
