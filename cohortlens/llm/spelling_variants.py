"""Grouping words that differ by one letter, so that rare spellings lead to the usual one.

Two words that differ by one inserted, deleted or replaced letter are found through asymmetric chunks: the shorter
word (either, if they are equally long) gives its two halves, which share no letter; the longer one gives all grams
of the same lengths that begin within one place of a half. One edit leaves one of the halves whole and moves it by one
place at most, so every such pair meets. The join then checks the distance itself and only returns true pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import stored

# Letters of a word, after A-Z are lower-cased.
WORD = "[a-zÀ-ÿ]+"
SHORTEST_WORD = 5
LEAST_COUNT = 3
# How many times as frequent as a word its usual form must be.
FORM_RATIO = 2

# Distinct words that a task counts before it hands its counts on.
_COUNTED_WORDS = 300_000


def word_counts(documents: DataFrame) -> DataFrame:
    """Words of SHORTEST_WORD letters or more that occur LEAST_COUNT times or more in all texts: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(WORD).findall, Counter()

        def counted() -> pa.RecordBatch:
            long = [w for w in counts if len(w) >= SHORTEST_WORD]
            columns = [pa.array(long, pa.string()), pa.array([counts[w] for w in long], pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(find(text.lower().decode()))  # of bytes, only A-Z are lower-cased
                if len(counts) >= _COUNTED_WORDS:
                    yield counted()
        yield counted()

    texts = documents.filter(F.col("text").isNotNull()).select(F.col("text").cast("binary"))
    counts = texts.mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def _half(length: Column) -> Column:
    return F.floor(length / 2).cast("int")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one letter, in both directions: word, n, near, near_n."""
    length = F.length("word")
    halves = words.select(
        F.col("word").alias("a"),
        F.col("n").alias("a_n"),
        length.alias("length"),
        F.explode(F.array(F.substring("word", F.lit(1), _half(length)), F.substring("word", _half(length) + 1, length))).alias("chunk"),
    )

    # Grams beside the first half begin at 1 or 2, those beside the second one place before it to one after it.
    of_length = words.withColumn("length", F.explode(F.array(length, length - 1)))
    first, second = _half(F.col("length")), F.col("length") - _half(F.col("length"))
    starts = [(F.lit(1), first), (F.lit(2), first), (first, second), (first + 1, second), (first + 2, second)]
    grams = of_length.select(
        F.col("word").alias("b"),
        F.col("n").alias("b_n"),
        "length",
        F.explode(F.array_distinct(F.array(*[F.substring("word", start, size) for start, size in starts]))).alias("chunk"),
    )
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    # The size of the words says little of that of their pieces, so neither side may be gathered for a broadcast.
    pairs = halves.join(grams.hint("merge"), ["length", "chunk"]).filter(once & (F.levenshtein("a", "b", 1) == 1))
    pairs = pairs.select("a", "a_n", "b", "b_n").distinct()
    ends = [F.struct(F.col(x).alias("word"), F.col(x + "_n").alias("n"), F.col(y).alias("near"), F.col(y + "_n").alias("near_n")) for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*ends)))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form: word, root. Each round doubles the number of steps taken."""
    current = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(current.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling_roots")
        if moved.filter("next is not null").isEmpty():
            return moved.select("word", "root")
        current = moved.select("word", "root")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Each frequent enough word of the texts with its usual spelling.

    Only the column text is read. Words are whole runs of letters (A-Z, lower-cased, and U+00C0 to U+00FF), at least
    SHORTEST_WORD long, found LEAST_COUNT times or more in all texts together. Two words are near if they differ by
    exactly one inserted, deleted or replaced letter.

    Returns word; form, its most frequent near word (of equally frequent ones the first in code-point order), if that
    is FORM_RATIO times as frequent or more, else missing; root, the last word on the way from form to form, or the
    word itself; n, its count; n_near, its number of near words; form_n, the count of form. Missing and empty texts have
    no words; repeated rows count each time; without words the result is empty.
    """
    words = stored(word_counts(documents), "word_counts")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.max("n").alias("own_n"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    usual = -F.col("best.rank") >= FORM_RATIO * F.col("own_n")
    near = stored(
        near.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")), "near_words"
    )
    roots = last_forms(near.filter("form is not null"))
    joined = words.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
