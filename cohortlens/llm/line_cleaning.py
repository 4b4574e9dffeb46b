"""Quality rules that look at lines first: drop bad lines, then reject documents that lose too much text.

Everything is a DataFrame expression over one row at a time, so the operator needs no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.once import evaluated_once

WHITE_SPACE = r"[\x20\x09-\x0D]+"
HAS_A_WORD = r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"

# Words per window in which repetition is measured.
WINDOW = 5

# A short line counts as prose only if it ends with one of these, apart from closing quotes and brackets.
ENDS_A_SENTENCE = r"""[.!?…:;。！？]['"”’»)\]]*\s*$"""
# Ten or more words: running text, even if its last sentence is cut off.
RUNNING_TEXT = r"\A\s*+(?:\S++\s++){9}\S"
# A line is boilerplate if it has a phrase for every so many words; a long one may mention a privacy policy once.
WORDS_PER_PHRASE = 40
# Two or more menu separators.
NAVIGATION = r"[|›»•·→][^|›»•·→]*+[|›»•·→]"
BOILERPLATE = (
    r"(?i)\b(?:cookie policy|privacy policy|terms of (?:use|service)|enable javascript|click here|read more|sign up"
    r"|log ?in|subscribe (?:now|to)|lorem ipsum|skip to content|share this)\b|[{}]"
)
# Share of a line's characters, in percent, that may be symbols.
MOST_SYMBOLS = 10
# Share of a document's characters, in percent, that may lie in dropped lines.
MOST_LOST = 50


def line_passes(line: Column) -> Column:
    """True for a line to keep: it reads like a sentence and is neither a menu, boilerplate nor mostly symbols."""
    n_phrases, n_words = F.regexp_count(line, F.lit(BOILERPLATE)), F.regexp_count(line, F.lit(r"\S++"))
    is_boilerplate = line.rlike(BOILERPLATE) & (n_phrases * WORDS_PER_PHRASE >= n_words)
    return (
        (line.rlike(RUNNING_TEXT) | line.rlike(ENDS_A_SENTENCE))
        & ~line.rlike(NAVIGATION)
        & ~is_boilerplate
        & (F.regexp_count(line, F.lit(SYMBOL)) * 100 <= F.char_length(line) * MOST_SYMBOLS)
    )


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more; windows holds one hash per start position."""
    numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    sorted_once = F.transform(
        F.array(numbered),
        lambda s: F.sort_array(
            F.transform(
                F.filter(
                    s,
                    lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"]),
                ),
                lambda x: x["at"],
            )
        ),
    )[0]
    # Each repeated window adds the words up to the next repeated window, at most its own.
    return F.transform(
        F.array(sorted_once),
        lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
            F.lit(0),
            lambda total, n: total + n,
        ),
    )[0]


def clean_lines(documents: DataFrame) -> DataFrame:
    """Measure whole texts and clean them line by line.

    Returns one row per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal
    an earlier line), n_repeat_words (words in five-word windows found twice or more), base_failed (fewer than 10
    words, or over 20 % repeated words), lost_chars (characters in dropped lines), kept, cleaned_text (the lines
    that pass). Lines without a word are neither judged nor kept. A missing or empty text has no words and fails; a
    text of any length is judged whole. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents.select(
        "doc_id",
        evaluated_once(
            words=F.filter(F.split(text, WHITE_SPACE), lambda w: w != ""),
            n_symbols=F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_A_WORD)),
        ),
    ).select(
        "doc_id",
        "n_symbols",
        "lines",
        evaluated_once(
            hashes=F.transform("words", lambda w: F.xxhash64(w)),
            word_chars=F.char_length(F.array_join("words", "")).cast("long"),
        ),
    )
    n_words = F.size("hashes")
    starts = F.when(n_words >= WINDOW, F.sequence(F.lit(0), n_words - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    measured = split.select(
        "doc_id",
        "n_symbols",
        "word_chars",
        "lines",
        evaluated_once(n_words=n_words.cast("long"), windows=windows, passes=F.transform("lines", line_passes)),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    char_count = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, line: n + F.char_length(line))
    judged = measured.select(
        "doc_id",
        "n_words",
        "n_symbols",
        "word_chars",
        "lines",
        "passes",
        evaluated_once(
            n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            n_repeat_words=F.when(repeats, _repeated_words(F.col("windows"))).otherwise(0).cast("long"),
            all_chars=char_count("lines"),
            lost_chars=char_count(F.filter("lines", lambda line, i: ~F.get("passes", i))),
        ),
    )
    base_failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "lost_chars",
        (~base_failed & (F.col("lost_chars") * 100 <= F.col("all_chars") * MOST_LOST)).alias("kept"),
        F.array_join(F.filter("lines", lambda line, i: F.get("passes", i)), "\n").alias("cleaned_text"),
    )
