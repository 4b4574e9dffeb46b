"""Linked texts against a comparison of all pairs of shingle sets, on texts made up for the tests."""

import random

import numpy as np

from cohortlens.llm.sketch_duplicates import RETAINED, estimated_similarity, sketch_duplicates
from tests.llm.conftest import prose


def plain_shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lower = lower.replace(space, " ")
    words = [w for w in lower.split(" ") if w]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def edited(rng, text, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(["changed", "other", "words"])
    return " ".join(words)


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(9)
    passage = prose(rng, 40)
    texts = [None, "", " \n", "One two", "one  TWO", "one", "É a b", "é a b"]
    for n_words in (8, 9, 12, 20, 45, 50, 60, 150, 600):
        base = prose(rng, n_words)
        texts += [base, *(edited(rng, base, 1 + i * n_words // 250) for i in range(9))]
        texts += [base.upper(), base + " more words here", prose(rng, n_words) + " " + passage]
    # A chain: each text lacks a few more words than the one before, so that only neighbours are alike.
    chain = prose(rng, 300).split(" ")
    texts += [" ".join(chain[i * 12 : i * 12 + 200]) for i in range(8)]
    texts += [prose(rng, 30_000)] * 2
    ids = rng.sample(range(1000), len(texts))
    rows = [(i, t, 1, "x") for i, t in zip(ids, texts, strict=True)]
    rows += [rows[20], rows[1]]
    sets = [plain_shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        return i if root[i] == i else find(root[i])

    links = 0
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and 100 * common >= 85 * len(a | sets[j]):
                root[find(i)], links = find(j), links + 1
    smallest = {}
    for i, row in enumerate(rows):
        smallest[find(i)] = min(smallest.get(find(i), row[0]), row[0])
    want = sorted((r[0], len(s), smallest[find(i)], r[0] == smallest[find(i)]) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))
    assert links > 100
    documents = spark.createDataFrame(rows, "doc_id long, text string, row int, runs string").repartition(4)
    assert sorted(tuple(r) for r in sketch_duplicates(documents).collect()) == want
    assert sketch_duplicates(documents.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (None, "d")], "doc_id long, text string")
    got = {tuple(r) for r in sketch_duplicates(nameless).collect()}
    assert got == {(None, 1, 7, False), (7, 1, 7, True), (None, 1, None, False)}


def test_estimates_are_close():
    rng = np.random.default_rng(1)
    for size in (50, 400, 5000):
        whole = rng.integers(0, 1 << 63, size, np.uint64)
        a, b = np.sort(whole[: size * 9 // 10])[:RETAINED], np.sort(whole[size // 10 :])[:RETAINED]
        assert abs(estimated_similarity(a, b) - 0.8) < 0.15
