"""Line deduplication by templates: lines that differ only in variable fields count as one.

Lines are parsed like log messages, by a tree: the number of words, then the first words lead to a leaf. All lines of
a leaf are compared word by word. A position where one word clearly prevails is fixed, any other is variable; the
fixed words are a template, and a line belongs to it when it has enough of them. Lines that do not are split further
by their most frequent words, so a leaf has as many templates as its lines need. A template that lines of many
documents share is boilerplate, and its lines are dropped everywhere. Rows of numbers, brackets and single words recur in
any corpus without being boilerplate, so a template needs a few fixed words with letters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import stored

# Leading words that lead to a leaf.
DEPTH = 3
# Share of a group's lines, in percent, that must have the same word at a position for it to be fixed.
FIXED = 60
# Share of a line's words, in percent, that must equal the fixed words of the template.
ALIKE = 70
# Fixed words with letters that a template must have, and a line must share with it.
LEAST_FIXED = 3
# Documents that must share a template of up to 12 words before its lines are dropped. The longer a line, the less likely
# it recurs by chance: twice the words need half the documents, down to FEW_DOCUMENTS.
MANY_DOCUMENTS = 20
FEW_DOCUMENTS = 5

# Fields that are variable wherever they stand: words with a digit.
_VARIABLE = r"(?<!\S)[^\s\d]*+\d\S*+"
# White space other than single spaces.
_UNEVEN_SPACE = r"[ \t\x0B\f\r]{2,}+|[\t\x0B\f\r]"
# Most lines have neither, and are their own general form.
_NEEDS_WORK = r"[\d\t\x0B\f\r]|  "
_HAS_LETTER = r"\p{L}"
_WORD_WITH_LETTER = r"(?<!\S)[^\s\p{L}]*+\p{L}"
# From a line's first word to its end.
_LINE_WITH_WORD = r"\S[^\n]*+"


def _general_form(line: Column) -> Column:
    form = F.regexp_replace(F.regexp_replace(line, _VARIABLE, "<*>"), _UNEVEN_SPACE, " ")
    return F.trim(F.when(line.rlike(_NEEDS_WORK), form).otherwise(line))


def _needed_documents(n_words: Column) -> Column:
    """How many documents must share a line or template of so many words."""
    return F.greatest(F.lit(FEW_DOCUMENTS), F.least(F.lit(MANY_DOCUMENTS), F.ceil(12 * MANY_DOCUMENTS / n_words)))


def _document_lines(documents: DataFrame) -> DataFrame:
    """One row per document and distinct general form of its lines, with its number of words and the leaf it leads to.

    Forms with too few words with letters belong to no template and are left out.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    forms = documents.select("row", F.explode(F.array_distinct(F.transform(lines, _general_form))).alias("form"))
    worded = forms.filter(F.regexp_count("form", F.lit(_WORD_WITH_LETTER)) >= LEAST_FIXED)
    n_words = F.octet_length("form") - F.octet_length(F.replace("form", F.lit(" "), F.lit(""))) + 1
    leaf = F.xxhash64(n_words, F.substring_index("form", " ", DEPTH))
    return worded.select("row", leaf.alias("leaf"), "form", n_words.alias("n_words"))


def _crowded(forms: DataFrame) -> DataFrame:
    """The forms of groups that enough lines reach to hold a recurring template, with that number (`n_lines`)."""
    sizes = forms.groupBy("group", "n_words").agg(F.sum("n_documents").alias("n_lines"))
    return forms.join(sizes.filter(F.col("n_lines") >= _needed_documents(F.col("n_words"))), ["group", "n_words"])


def _split_groups(forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One level of the tree below the leaves: the templates found (leaf, template, word), and the forms of the next.

    A group whose prevailing words make up enough of enough lines has a template. Its other forms go on, each with
    those that share its most frequent word that does not prevail. Words too rare for any template are left out.
    """
    words = forms.withColumn("word", F.explode("words")).drop("words")
    counts = words.groupBy("group", "word", "n_words").agg(F.sum("n_documents").alias("n"))
    frequent = counts.filter(F.col("n") * 100 > _needed_documents(F.col("n_words")) * FIXED).drop("n_words")
    shared = (
        words.join(frequent, ["group", "word"])
        .groupBy("leaf", "group", "n_lines", "form_hash", "n_documents", "n_words")
        .agg(F.collect_list(F.struct("n", "word")).alias("shared"))
        .filter(F.size("shared") * 100 >= F.col("n_words") * ALIKE)
    )
    prevails = lambda x: x["n"] * 100 > F.col("n_lines") * FIXED
    n_lettered = F.size(F.filter("fixed", lambda x: x["word"]["word"].rlike(_HAS_LETTER)))
    level = stored(
        shared.withColumn("fixed", F.filter("shared", prevails))
        .withColumn("next", F.array_max(F.filter("shared", lambda x: ~prevails(x)))["word"])
        .withColumn("alike", (F.size("fixed") * 100 >= F.col("n_words") * ALIKE) & (n_lettered >= LEAST_FIXED)),
        "template_levels",
    )
    alike = level.filter("alike")
    sizes = alike.groupBy("group", "n_words").agg(F.sum("n_documents").alias("n_template"))
    found = sizes.filter(F.col("n_template") >= _needed_documents(F.col("n_words"))).drop("n_words")
    templates = alike.join(found, "group").select("leaf", F.col("group").alias("template"), F.explode("fixed.word").alias("word"))
    others = level.join(found, "group", "left").filter("next is not null and not (alike and n_template is not null)")
    below = others.select(
        "leaf", F.xxhash64("group", "next").alias("group"), "form_hash", "n_documents", "n_words", F.col("shared.word").alias("words")
    )
    return stored(templates.distinct(), "line_templates"), stored(_crowded(below), "template_groups")


def recurring_lines(documents: DataFrame) -> DataFrame:
    """Hashes (`form_hash`) of the general forms of all lines whose template occurs in enough documents."""
    forms = stored(
        _document_lines(documents).groupBy("leaf", "form", "n_words").agg(F.count("*").alias("n_documents")), "line_forms"
    ).withColumn("form_hash", F.xxhash64("form"))
    recurring = forms.filter(F.col("n_documents") >= _needed_documents(F.col("n_words"))).select("form_hash")
    # Most leaves hold the single line of one document.
    crowded = stored(_crowded(forms.withColumn("group", F.col("leaf"))), "crowded_leaves")
    words = F.transform(F.split("form", " "), lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    leaves = crowded.withColumn("words", words).drop("form")
    found, groups = [], leaves
    while not groups.isEmpty():
        templates, groups = _split_groups(groups)
        found.append(templates)
    if not found:
        return recurring
    # All lines of a leaf are compared: a field that is frequent in other lines may have led one away from its template.
    matches = (
        leaves.select("leaf", "form_hash", "n_words", F.explode("words").alias("word"))
        .join(reduce(DataFrame.unionByName, found), ["leaf", "word"])
        .groupBy("form_hash", "n_words", "template")
        .agg(F.count("*").alias("n_alike"), F.count_if(F.col("word")["word"].rlike(_HAS_LETTER)).alias("n_lettered"))
        .filter((F.col("n_alike") * 100 >= F.col("n_words") * ALIKE) & (F.col("n_lettered") >= LEAST_FIXED))
    )
    return recurring.unionByName(matches.select("form_hash")).distinct()


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """Remove the lines whose template recurs across documents.

    Returns one row per input row: doc_id, n_lines, n_dropped, kept_text. The order of the other lines stays. Lines
    without a word are neither counted nor dropped; those with fewer than LEAST_FIXED words with letters always stay. A missing or empty text has no lines and an empty kept_text. A
    line repeated within a document counts once for its template, and all its repeats are dropped with it. Repeated
    rows count as documents of their own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    numbered = documents.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    recurring = stored(recurring_lines(numbered), "recurring_lines")
    lines = numbered.select("row", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")).filter(F.col("line").rlike(r"\S"))
    hits = lines.select("row", F.xxhash64("line").alias("line_hash"), F.xxhash64(_general_form(F.col("line"))).alias("form_hash"))
    dropped = hits.join(recurring, "form_hash", "left_semi").groupBy("row").agg(F.collect_set("line_hash").alias("dropped"))
    split = F.when(F.col("dropped").isNotNull(), F.split("text", "\n"))
    kept = F.filter(split, lambda line: ~F.array_contains("dropped", F.xxhash64(line)))
    marked = numbered.join(dropped, "row", "left").select("doc_id", "text", F.size(split).alias("n_split"), kept.alias("kept"))
    return marked.select(
        "doc_id",
        F.regexp_count("text", F.lit(_LINE_WITH_WORD)).cast("long").alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_split") - F.size("kept")).cast("long").alias("n_dropped"),
        F.coalesce(F.array_join("kept", "\n"), "text").alias("kept_text"),
    )
