"""A small corpus made up for the tests: prose, copies, edited copies, odd white space, missing and empty values."""

import random

import pytest

WORDS = "river stone garden letter window morning paper silver market bridge captain winter orchard lantern harbour".split()


def prose(rng: random.Random, n_words: int) -> str:
    words = [rng.choice(WORDS) + rng.choice(["", "s", "ly", "er", "ing"]) for _ in range(n_words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words)) + "."


@pytest.fixture(scope="session")
def corpus_rows():
    rng = random.Random(3)
    base = [prose(rng, n) for n in (60, 80, 120, 200, 300, 4000)]
    passage = prose(rng, 60)
    texts = [*base, base[1], base[1].replace(" ", "\n"), base[2] + " ", None, None, "", " \t\n", "one two", "one two", "a\n\nb"]
    words = base[4].split(" ")
    texts += [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in (5, 100, 290)]
    texts += [prose(rng, 30) + " " + passage + " " + prose(rng, 30), passage + "é漢字🙂" * 60, "é" * 150 + passage]
    texts += ["x  y <|endoftext|> z", "All rights reserved. Licensed under CC BY-NC 4.0.", "Released under the MIT License.", "tab\there 12½ ² don't"]
    rows = [(i, t, "en", "made up", len(t or ""), "clash", 1) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, base[0], None, None, None, None, None)]


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    """Documents with two more columns whose names the operators use inside."""
    columns = "doc_id long, text string, lang string, source string, n_chars long, row string, `first` int"
    return spark.createDataFrame(corpus_rows, columns).repartition(5)


@pytest.fixture(scope="session")
def no_documents(corpus):
    return corpus.limit(0)
