"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import random
import re
from collections import Counter

from cohortlens.llm.spelling_variants import near_words, spelling_variants


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 9))) for _ in range(120)} | {"aaaaa", "aaaaaa", "aaaaaaa", "lantern", "Lantern"}
    texts = [" ".join(rng.choice(sorted(words)) + rng.choice(["", " ", "1", "É", "\n", "ß×"]) for _ in range(rng.choice([5, 50, 200]))) for _ in range(40)]
    texts += [None, "", texts[0], "lantern lanterns lanternes " * 4000 + "lanternesk " * 3]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    # Columns whose names the operator uses inside.
    documents = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, word string, n int").repartition(4)
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w for r in [*rows, rows[1]] for w in re.findall("[a-zÀ-ÿ]+", (r[1] or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if differ_by_one(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    want = {w: (w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert sum(f is not None for f in form.values()) > 20
    assert {r.word: tuple(r) for r in spelling_variants(documents).collect()} == want
    assert spelling_variants(documents.limit(0)).count() == 0


def test_pieces_of_words_are_never_gathered_for_a_broadcast(spark):
    words = spark.createDataFrame([("lantern", 9), ("lanterns", 3)], "word string, n long")
    near = near_words(words)
    assert {(r.word, r.near) for r in near.collect()} == {("lantern", "lanterns"), ("lanterns", "lantern")}
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
