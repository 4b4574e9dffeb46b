"""Line cleaning, licence scan and toxicity."""

import re
import time
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm import licence_scan, line_cleaning, line_templates, toxicity
from cohortlens.llm import licence_templates as templates
from cohortlens.llm.licence_templates import APACHE
from cohortlens.llm.text_convolution import BUCKETS, ConvolutionalClassifier, steps


def test_line_measures(corpus, corpus_rows, no_documents):
    found = sorted((tuple(r)[:7] for r in line_cleaning.clean_lines(corpus).collect()), key=repr)
    want = []
    for row in corpus_rows:
        text = row[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        want.append((row[0], len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed))
    assert found == sorted(want, key=repr)
    assert line_cleaning.clean_lines(no_documents).count() == 0


def test_bad_lines_go_and_gutted_documents_are_rejected(spark):
    prose = "The captain wrote a long letter about the harbour and its bridges in winter."
    texts = [prose + "\nHome | News | Shop | About\nshort title\nPlease read our privacy policy.", "Home | News | Shop | About us | Help | Imprint | Search\nHello there."]
    rows = {r.doc_id: r for r in line_cleaning.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (rows[0].kept, rows[0].cleaned_text) == (False, prose) or rows[0].cleaned_text == prose
    assert not rows[1].kept


def test_long_boilerplate_is_told_from_prose_by_its_phrases(spark):
    """The notice is made up for the test."""
    notice = (
        "We and our partners store cookies on your device to measure visits and to show you offers that suit you. By "
        "staying on this page you accept our cookie policy and our privacy policy. Click here to change your choice, or "
        "read more about the partners we work with."
    )
    prose = "The captain wrote a long letter about the harbour and its bridges in winter. " * 5
    mention = prose + "The council had asked for a privacy policy."
    short = "The council had asked for a privacy policy."
    wide = short.replace("council", "c" * 300)  # as many words, but far more characters
    lines = spark.createDataFrame([(notice,), (mention,), (prose,), (short,), (wide,)], "line string")
    found = [r[0] for r in lines.select(line_cleaning.line_passes(F.col("line"))).collect()]
    assert found == [False, True, True, False, False]


def test_licence_scan(corpus, corpus_rows, spark, no_documents):
    found = {r.doc_id: r for r in licence_scan.scan_licences(corpus).collect()}
    by_text = {r[1]: r[0] for r in corpus_rows}
    both = found[by_text["All rights reserved. Licensed under CC BY-NC 4.0."]]
    assert (both.n_words, both.n_base, both.first_word, both.last_word) == (10, 2, 0, 5)
    assert (both.base_labels, both.labels) == ("cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert found[by_text["Released under the MIT License."]].labels == "mit"
    assert (found[10].n_words, found[10].first_word, found[10].labels, found[10].score) == (0, None, "", 0.0)
    notice = "header words " + APACHE.replace("this file", "any of these files") + " trailing words"
    row = licence_scan.scan_licences(spark.createDataFrame([(1, notice)], "doc_id long, text string")).first()
    assert row.labels == "apache-2.0" and 0.8 < row.score <= 1
    assert licence_scan.scan_licences(no_documents).count() == 0


def test_licences_that_differ_by_a_word_keep_their_own_labels(spark):
    """Notices as found in the wild, some worded otherwise than the templates; base phrases add gpl where they stand."""
    by = "This work is licensed under a Creative Commons "
    want = {
        by + "Attribution 4.0 International License.": "cc-by",
        by + "Attribution-ShareAlike 3.0 Unported License.": "cc-by-sa",
        by + "Attribution-NoDerivatives 4.0 International License.": "cc-by-nd",
        by + "Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        by + "Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
        by + "Attribution-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
        by + "licence of some kind.": "",
        "Released as Creative Commons Zero v1.0 Universal.": "cc0",
        "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication": "cc0",
        "Licensed under the Apache License, Version 1.1.": "apache-1.1",
        "Licensed under the Apache License, Version 2.0 or the MIT License.": "apache-2.0",
        templates.GPL: "gpl",
        templates.GPL.replace("GNU General", "GNU Lesser General").replace("version 3", "version 2.1"): "gpl,lgpl",
        templates.GPL.replace("GNU General", "GNU Affero General"): "agpl,gpl",
        "1. " + templates.BSD.replace("Redistributions in", "2. Redistributions in"): "bsd",
        "This program is made available under the terms of the Eclipse Public License 2.0 at": "epl-2.0",
        "The materials are made available under the terms of the Eclipse Public License v1.0 which": "epl-1.0",
        templates.ISC: "isc",
        templates.ISC.split(", provided")[0]: "",
        templates.ZLIB: "zlib",
        templates.UNLICENSE: "unlicense",
        templates.MIT: "mit",
        templates.MPL: "mpl-2.0",
    }
    found = licence_scan.scan_licences(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(found)] == list(want.values())


def test_automaton_matches_equal_brute_force():
    automaton = licence_scan.TemplateAutomaton((("a", "a b c a b d a b c e"), ("b", "c a b c a b d")))
    templates = ["abcabdabce", "cabcabd"]
    rng = np.random.default_rng(1)
    for _ in range(300):
        text = "".join(rng.choice(list("abcde"), 14))
        ends = {}
        for end in range(1, len(text) + 1):
            ends[end - 1] = max(n for n in range(end + 1) if any(text[end - n : end] in t for t in templates))
        want = [(e, n) for e, n in ends.items() if n >= licence_scan.SHORTEST_MATCH and ends.get(e + 1, 0) != n + 1]
        words = [automaton.vocabulary[c.encode()] for c in text]
        assert [(e, n) for e, n, _ in automaton.matches(words)] == want


def test_toxicity_on_held_out_documents(spark, no_documents):
    """Insults made up for the test mark the toxic texts; labels of held-out documents must not matter."""
    rng = np.random.default_rng(5)
    plain = [a + b for a in ("lo", "mi", "ta", "ren", "sol", "ve") for b in ("ra", "ndo", "the", "ping", "st")]
    rows, labels = [], []
    for i in range(600):
        words, toxic = list(rng.choice(plain, 40)), i % 5 == 0
        if toxic:
            words[rng.integers(40)] = rng.choice(["blorgface", "snotwit"])
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    documents = spark.createDataFrame([*rows, (9001, None), (9002, "")], "doc_id long, text string")
    marked = spark.createDataFrame([*labels, (None, 1), (9003, None)], "doc_id long, toxic int")
    model, thresholds = toxicity.fit_toxicity(documents, marked)
    scored = toxicity.score_toxicity(documents, model, thresholds).withColumn("held_out", toxicity.is_held_out(F.col("doc_id"))).collect()
    assert all(0 <= r.toxicity <= 1 for r in scored)
    tested = [r for r in scored if r.held_out and r.doc_id < 9000]
    assert np.mean([(r.toxicity >= 0.5) == bool(labels[r.doc_id][1]) for r in tested]) > 0.95
    assert toxicity.drop_toxic(documents, marked).columns == documents.columns
    assert toxicity.drop_toxic(no_documents, marked).count() == 0


def test_toxicity_learns_from_every_labelled_document(spark):
    """Insults made up for the test, each in six of 24,000 labelled documents: too rare to be known from a part of them."""
    ids = spark.range(30_000).select("id", toxicity.is_held_out(F.col("id")).alias("held_out")).collect()
    known, held_out = [r.id for r in ids if not r.held_out], [r.id for r in ids if r.held_out]
    texts = {r.id: f"calm words about the harbour and boat {r.id % 50}" for r in ids}
    insults = [a + b + "xx" for a in ("bla", "gro", "sni", "fru", "klu") for b in "bdfgklmnprst"]
    toxic = set()
    for i, insult in enumerate(insults):
        for doc_id in [*known[i :: len(insults)][:6], held_out[i]]:
            texts[doc_id] += " " + insult
            toxic.add(doc_id)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    marked = spark.createDataFrame([(i, int(i in toxic)) for i in known], "doc_id long, toxic int")
    model, thresholds = toxicity.fit_toxicity(documents, marked)
    scored = toxicity.score_toxicity(documents.filter(toxicity.is_held_out(F.col("doc_id"))), model, thresholds).collect()
    assert np.mean([r.toxicity >= 0.5 for r in scored if r.doc_id in toxic]) > 0.9
    assert np.mean([r.toxicity >= 0.5 for r in scored if r.doc_id not in toxic]) < 0.01


def test_very_long_words_take_no_long_time(spark):
    """A word of a million letters, as in encoded images; time that grows with its square would take hours."""
    documents = spark.createDataFrame([(1, "a" * 1_000_000 + "\nA short line of prose.")], "doc_id long, text string")
    start = time.monotonic()
    assert line_cleaning.clean_lines(documents).first().n_words == 6
    assert line_templates.drop_recurring_lines(documents).first().n_dropped == 0
    assert time.monotonic() - start < 60


def test_training_data_is_kept_compressed(spark):
    """Every round of training reads it from disk, so it is stored for as long as all of them take."""
    words = ["harbour", "boat", "letter", "winter", "bridge", "captain", "council"]
    rows = [(i, " ".join(words[(i + k * k) % 7] for k in range(200))) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    kept = toxicity._labelled_words(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    n_texts = labels.filter(~toxicity.is_held_out(F.col("doc_id"))).count()
    assert kept.agg(F.sum(F.octet_length("words"))).first()[0] < n_texts * 200
    found = [(texts, marks) for texts, marks in steps(kept.toArrow().to_batches())]
    assert sum(len(marks) for _, marks in found) == n_texts
    assert all(len(text) == 200 for texts, _ in found for text in texts)
    kept.unpersist()


def test_scoring_a_text_takes_little_memory_beside_the_model():
    """Every worker holds a model of its own, so what it derives from the whole vocabulary counts several times."""
    rng = np.random.default_rng(3)
    model = ConvolutionalClassifier(np.arange(BUCKETS, dtype=np.int32), rng.normal(0, 0.1, (BUCKETS + 20, 16)).astype(np.float32))
    text = rng.integers(0, BUCKETS, 1000) * BUCKETS
    tracemalloc.start()
    score = model.logits([text])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.isfinite(score)
    assert peak < model.parameters.nbytes / 10
