"""Exact copies, similar texts, repeated passages and recurring lines against plain-Python readings."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from cohortlens.llm import exact_dedup, line_templates, near_duplicates, repeated_passages
from tests.llm.conftest import prose


def as_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_exact_groups(corpus, corpus_rows, no_documents):
    groups = defaultdict(list)
    for row in corpus_rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append((-len(row[1] or ""), row[0] is not None, row[0]))
    want = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(m[2], keep, len(members), m[2] == keep, digest) for m in members]
    assert as_rows(exact_dedup.exact_groups(corpus)) == sorted(want, key=repr)
    assert exact_dedup.exact_groups(no_documents).count() == 0
    kept = exact_dedup.drop_exact_copies(corpus)
    assert kept.columns == corpus.columns
    assert {r[0] for r in kept.collect()} == {w[0] for w in want if w[3]} | {None}


def test_one_row_of_each_text_survives_all_stages(spark):
    """Repeated rows, missing ids and an id shared by different texts; every text has over 200 bytes."""
    rng = random.Random(8)
    repeated, nameless, copied, unique, edited = (prose(rng, 80) for _ in range(5))
    rows = [(1, repeated)] * 3 + [(None, nameless)] * 2 + [(None, nameless + " ")] + [(2, copied), (3, copied), (3, unique)]
    rows += [(None, edited), (None, edited + " Twice."), (4, edited + " Again.")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = [(1, repeated), (2, copied), (3, unique), (4, edited + " Again."), (None, nameless + " ")]
    left = near_duplicates.drop_near_duplicates(exact_dedup.drop_exact_copies(documents))
    assert as_rows(left) == sorted(want, key=repr)
    assert as_rows(repeated_passages.documents_without_repeats(left)) == sorted(want, key=repr)
    # Similar texts alone are told apart in the same way.
    alone = near_duplicates.drop_near_duplicates(documents).collect()
    assert sorted(r.text.strip() for r in alone) == sorted(text.strip() for _, text in want)


def test_similarity_classes(corpus, corpus_rows, no_documents):
    sets = []
    for row in corpus_rows:
        words = (row[1] or "").split()
        span = min(5, len(words))
        sets.append({tuple(words[i : i + span]) for i in range(len(words) - span + 1)} if span else set())
    links = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(len(sets)))
    for _ in sets:
        label = [min([label[i], *(label[j] for j in own)]) for i, own in enumerate(links)]
    ids = [r[0] for r in corpus_rows]
    first = {k: min((i for i, own in zip(ids, label, strict=True) if own == k and i is not None), default=None) for k in label}
    want = [(ids[i], first[label[i]], len(links[i])) for i in range(len(ids))]
    assert as_rows(near_duplicates.similarity_classes(corpus)) == sorted(want, key=repr)
    assert near_duplicates.similarity_classes(no_documents).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(0, 100, 7)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert as_rows(near_duplicates.similarity_classes(documents)) == [(i, 0, len(texts) - 1) for i in sorted(range(len(texts)), key=lambda i: repr((i, 0)))]


def test_prefixes_are_shortened_to_the_target_recall():
    length = near_duplicates.prefix_length(0.8, 20, 0.999)
    assert 1 - (1 - 0.8**length) ** 20 >= 0.999 > 1 - (1 - 0.8 ** (length + 1)) ** 20


def test_repeated_passages(corpus, corpus_rows, no_documents):
    size = repeated_passages.PASSAGE
    texts = [(r[1] or "").encode() for r in corpus_rows]
    starts = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    want = []
    for row, text in zip(corpus_rows, texts, strict=True):
        cut = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if starts[text[i : i + size]] > 1:
                cut[i : i + size] = b"\1" * size
        kept = bytes(b for b, c in zip(text, cut, strict=True) if not c)
        want.append((row[0], len(text), sum(cut), len(re.findall(b"\1+", bytes(cut))), kept))
    found = [(*r[:4], bytes(r[4])) for r in repeated_passages.remove_repeated_passages(corpus).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert repeated_passages.remove_repeated_passages(no_documents).count() == 0
    assert repeated_passages.documents_without_repeats(corpus).columns == corpus.columns


def test_large_groups_around_one_anchor_are_divided():
    """Surroundings made up for the test share the anchor's bytes and, more or less far, what stands on both sides."""
    rng, size, gram, most = random.Random(5), repeated_passages.PASSAGE, repeated_passages.GRAM, repeated_passages.PASSAGE - repeated_passages.GRAM
    anchor, left, right = (bytes(rng.choices(b"abcdef", k=n)) for n in (gram, most, most))
    group = []
    for i in range(700):
        before, after = (rng.choice([0, 10, 60, most]) if rng.random() < 0.2 else most for _ in range(2))
        same_before, same_after = rng.randrange(before + 1), rng.randrange(after + 1)
        own = bytes(rng.choices(b"xyz", k=before - same_before)) + left[most - same_before :] + anchor
        group.append((1, i, 1000, before, own + right[:same_after] + bytes(rng.choices(b"xyz", k=after - same_after))))
    starts = Counter(text[i : i + size] for *_, text in group for i in range(len(text) - size + 1))
    want = {}
    for _, row, _, before, text in group:
        repeated = [i - before for i in range(len(text) - size + 1) if starts[text[i : i + size]] > 1]
        if repeated:
            want[row] = (repeated[0], repeated[-1])
    parts = list(repeated_passages._parts(group))
    assert max(map(len, parts)) < len(group) / 2
    assert all(len(text) <= size + 24 for part in parts for *_, text in part)
    found = {}
    for part in parts:
        _, rows, _, before, texts = zip(*part, strict=True)
        for i, first, last in zip(*repeated_passages._repeated_starts([0] * len(part), before, texts), strict=True):
            low, high = found.get(rows[i], (size, -size))
            found[rows[i]] = (min(low, first - most), max(high, last - most))
    assert want and found == want


def test_recurring_lines(spark, no_documents):
    texts = [f"Order {i} shipped from depot {i % 7} today\nUnique words number{chr(97 + i)} {chr(97 + i) * 3} stay here" for i in range(25)]
    texts += [None, "", "Order forms lie on the desk upstairs"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(documents).collect()}
    for i, text in enumerate(texts[:25]):
        assert (found[i].n_lines, found[i].n_dropped, found[i].kept_text) == (2, 1, text.split("\n")[1])
    assert [(found[i].n_lines, found[i].n_dropped, found[i].kept_text) for i in (25, 26, 27)] == [(0, 0, ""), (0, 0, ""), (1, 0, texts[27])]
    assert line_templates.drop_recurring_lines(no_documents).count() == 0


def test_templates_of_one_leaf_do_not_hide_each_other(spark):
    """Two templates and ordinary lines, all of ten words with the same beginning; some names stand in both."""
    names = [f"{a}{b}" for a in ("Al", "Be", "Cor", "Da", "El") for b in ("na", "rik", "sto", "mi", "va", "len")]
    texts = [f"This article was written by {name} for the travel desk" for name in names]
    texts += [f"This article was translated from {name} with kind permission only" for name in names]
    ordinary = [f"This article was {a}ed near {names[0]} {b}ly {a}{b} {b}{a} {a}" for a in names for b in names[:3]]
    documents = spark.createDataFrame(list(enumerate(texts + ordinary)), "doc_id long, text string")
    found = {r.doc_id: r.n_dropped for r in line_templates.drop_recurring_lines(documents).collect()}
    assert [found[i] for i in range(len(found))] == [1] * len(texts) + [0] * len(ordinary)


def test_numbers_brackets_and_short_lines_are_no_templates(spark):
    """Tables and code made up for the test recur in 25 documents; long sentences are boilerplate in fewer than short ones."""
    long = "Visitors are kindly asked to leave their coats and bags at the desk beside the entrance and to keep " * 3
    short = "Please ask at the desk"
    rows = [(i, f"{i}.5 3.25 {i * 7}\n}}\n| {i} | word{chr(97 + i)} | {i} |\nYes.") for i in range(25)]
    rows += [(100 + i, f"{long}{chr(97 + i)}\n{short}") for i in range(6)]
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].kept_text == text for i, text in rows[:25])
    assert all(found[i].kept_text == short for i, _ in rows[25:])
