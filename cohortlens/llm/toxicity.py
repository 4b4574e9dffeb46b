"""Toxicity scores of whole texts by a convolutional classifier with thresholds calibrated by language.

The classifier learns from all labelled documents, in parallel; every text is scored whole. The language is
guessed from common function words of the text itself, never read from a column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.stages import packed_text
from cohortlens.llm.text_convolution import BUCKETS, STEP, ConvolutionalClassifier, WordBuckets, packed_steps, steps, train

# Labelled documents that one partition learns from between two exchanges with the others.
PARTITION_DOCUMENTS = 8000
# Scores are counted in steps of this size to find the thresholds.
SCORE_STEP = 0.01
# Labelled documents of either kind that a language needs for a threshold of its own.
LEAST_FOR_THRESHOLD = 25

# Frequent function words, by language.
FUNCTION_WORDS = {
    "en": "the of and to in is that for was with be by on this are from",
    "de": "der die und das ist nicht von mit den im sich auf ein für dem zu",
    "fr": "le les et des est une du dans qui pour pas sur avec au ce il",
    "es": "el los que en las por con una del se para es al lo como y",
}
LANGUAGES = tuple(FUNCTION_WORDS)


def _language_of_bucket() -> np.ndarray:
    """Language number of each word bucket, or the number of languages for all other words."""
    buckets, language = WordBuckets(), np.full(BUCKETS, len(LANGUAGES), np.int8)
    for number, words in enumerate(FUNCTION_WORDS.values()):
        language[buckets.of(words) // BUCKETS] = number
    return language


def _language(text: np.ndarray, language_of_bucket: np.ndarray) -> int:
    """Number of the language with the most function words in the text; the number of languages if it has none."""
    found = np.bincount(language_of_bucket[text // BUCKETS], minlength=len(LANGUAGES) + 1)[:-1]
    return int(found.argmax()) if found.any() else len(LANGUAGES)


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _best_threshold(steps: np.ndarray, counts: np.ndarray) -> float:
    """The middle of the widest gap between scores at which the most texts are told apart rightly.

    counts has the number of texts without and with label 1 for each of the ascending steps.
    """
    plain, toxic = counts
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(plain[::-1])[::-1], [0]])
    edges = np.concatenate([[steps[0] - 1 / SCORE_STEP], steps, [steps[-1] + 1 / SCORE_STEP]])
    cut = max(np.flatnonzero(wrong == wrong.min()), key=lambda i: edges[i + 1] - edges[i])
    return float((edges[cut] + edges[cut + 1]) / 2 * SCORE_STEP)


def _labelled_words(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Word codes and labels of all labelled documents that are not held out, dealt evenly and kept on disk as steps."""
    usable = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    usable = usable.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    partitions = -(-usable.count() // PARTITION_DOCUMENTS) or 1
    texts = documents.filter(~is_held_out(F.col("doc_id"))).select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, unpack = WordBuckets(), zstandard.ZstdDecompressor().decompress
        rows = (row for batch in batches for row in zip(batch.column(0), batch.column(1).to_pylist(), strict=True))
        yield from packed_steps((buckets.of(unpack(text.as_py()).decode()), toxic) for text, toxic in rows)

    # Labels grow with the documents, so they are never gathered for a broadcast.
    labelled = packed_text(texts).join(usable.hint("merge"), "doc_id").select("packed", "toxic").repartition(partitions)
    in_any_order = labelled.sortWithinPartitions(F.xxhash64("packed"), "toxic")
    return in_any_order.mapInArrow(hashed, STEP).persist(StorageLevel.DISK_ONLY)


def _thresholds(labelled: DataFrame, model: ConvolutionalClassifier) -> np.ndarray:
    common = labelled.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        language_of_bucket = _language_of_bucket()
        for texts, toxic in steps(batches):
            score = np.rint(np.clip(common.value.logits(texts), -30, 30) / SCORE_STEP).astype(np.int64)
            language = np.array([_language(t, language_of_bucket) for t in texts])
            yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(score), pa.array(toxic)], ["language", "score", "toxic"])

    scores = labelled.mapInArrow(scored, "language long, score long, toxic int").groupBy("language", "score")
    table = scores.agg(F.count_if(F.col("toxic") == 0).alias("plain"), F.count_if(F.col("toxic") != 0).alias("toxic")).toArrow()
    common.destroy()
    language, score, *counts = (column.to_numpy() for column in table.columns)

    def best(own: np.ndarray, least: int) -> float | None:
        steps_found, place = np.unique(score[own], return_inverse=True)
        both = np.array([np.bincount(place, n[own], len(steps_found)) for n in counts])
        return _best_threshold(steps_found, both) if both.sum(1).min() >= least else None

    common = best(np.ones(len(score), bool), 1)
    if common is None:
        common = (score.max() * SCORE_STEP if len(score) else model.logits([np.empty(0, np.int64)])[0]) + 1
    own = [best(language == number, LEAST_FOR_THRESHOLD) for number in range(len(LANGUAGES))]
    return np.array([common if t is None else t for t in [*own, common]])


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> tuple[ConvolutionalClassifier, np.ndarray]:
    """The classifier and its thresholds, from all labelled documents that are not held out.

    There is one threshold for each language, and a common one at the end for texts of no known language.

    Held-out documents and rows without a label are never used. Without any labelled text the classifier gives the
    same low score to every text. A language with few examples takes the threshold of all languages together.
    """
    labelled = _labelled_words(documents, labels)
    model = train(labelled)
    thresholds = _thresholds(labelled, model)
    labelled.unpersist()
    return model, thresholds


def toxicity_of(text: Column, model: ConvolutionalClassifier, thresholds: np.ndarray) -> Column:
    """Toxicity of a text, from 0 to 1; 0.5 is the threshold of its language. A missing text counts as empty.

    Only the text goes to Python, and only the score comes back.
    """
    common = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buckets, language_of_bucket = WordBuckets(), _language_of_bucket()
        for batch in batches:
            logits = np.empty(len(batch))
            for i, value in enumerate(batch):
                words = buckets.of(value.as_py())
                logits[i] = common.value.logits([words])[0] - thresholds[_language(words, language_of_bucket)]
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())

    return score(text)


def score_toxicity(documents: DataFrame, model: ConvolutionalClassifier, thresholds: np.ndarray) -> DataFrame:
    """Add to every row `toxicity`, from 0 to 1; 0.5 is the threshold of the text's language.

    Only the text is read. A missing or empty text is scored as a text without words. All columns of the input
    stay; a column of the same name is replaced. Repeated rows get the same score.
    """
    return documents.withColumn("toxicity", toxicity_of(F.col("text"), model, thresholds))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity lies below the threshold of their language, with all their columns."""
    model, thresholds = fit_toxicity(documents, labels)
    return documents.filter(toxicity_of(F.col("text"), model, thresholds) < 0.5)
