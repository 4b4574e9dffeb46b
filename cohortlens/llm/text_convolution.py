"""A small convolutional text classifier in numpy: hashed word embeddings, several filter widths, max pooling.

A filter of width w reads w neighbouring words. As it is linear, the response at a position is the sum of what each of
the w words adds in its place. Each filter keeps its largest response over the whole text, so a text of any length gives
the same number of features.

Training reads every labelled text. Each partition of the texts learns from a copy of the common model, and the
changes are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import prod
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 18
WIDTHS = (1, 2, 3)
FILTERS = 8  # per width
DIMENSIONS = 16
# A word seen in fewer training texts takes the embedding of its first letters instead, if those are frequent enough;
# the others share row 0, which stays zero.
LEAST_TEXTS = 5
FIRST_LETTERS = 5
_PAD = max(WIDTHS) - 1
_PLACES = [(w, k) for w in range(len(WIDTHS)) for k in range(WIDTHS[w])]

# What is learned besides the embeddings, one after the other in the last rows of the parameters.
_SHAPES = {
    "filters": (len(_PLACES), DIMENSIONS, FILTERS),
    "bias": (len(WIDTHS), FILTERS),
    "weights": (len(WIDTHS) * FILTERS,),
    "offset": (1,),
}
_LAST_ROWS = -(-sum(map(prod, _SHAPES.values())) // DIMENSIONS)

ROUNDS = 4
# Texts and words that a step of training reads at most; a longer text is a step of its own.
_STEP_TEXTS = 128
_STEP_WORDS = 400_000
# A row of the training data is one step: the compressed word codes of its texts, their numbers of words, their labels.
STEP = "words binary, lengths array<long>, labels array<int>"
# Changes are averaged as whole multiples of this, so that their order does not matter.
_UNIT = 2.0**-20


class WordBuckets(dict):
    """Hash buckets of words without the signs around them; remembers words, and forgets all at max_words.

    A code holds two buckets: that of the word times BUCKETS, plus that of its first letters.
    """

    def __init__(self, max_words: int = 200_000):
        self.max_words = max_words

    def __missing__(self, word: str) -> int:
        if len(self) >= self.max_words:
            self.clear()
        bare = word.strip(".,;:!?*$%&#()[]\"'")
        bucket = crc32(bare.encode()) % BUCKETS
        start = crc32(b"^" + bare[:FIRST_LETTERS].encode()) % BUCKETS
        code = self[word] = bucket * BUCKETS + start
        return code

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class ConvolutionalClassifier:
    rows: np.ndarray  # embedding row of each bucket
    parameters: np.ndarray  # DIMENSIONS wide: the embeddings, then all else that is learned

    @property
    def embeddings(self) -> np.ndarray:
        return self.parameters[:-_LAST_ROWS]

    def part(self, name: str) -> np.ndarray:
        """A view of one of _SHAPES."""
        return part_of(self.parameters, name)

    def rows_of(self, codes: np.ndarray) -> np.ndarray:
        rows = self.rows[codes // BUCKETS]
        return np.where(rows > 0, rows, self.rows[codes % BUCKETS])

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Positions x widths x FILTERS, from the embeddings of the words of padded texts."""
        n = len(vectors) - _PAD
        out = np.empty((n, len(WIDTHS), FILTERS), np.float32)
        out[:] = self.part("bias")
        for place, (w, k) in enumerate(_PLACES):
            out[:, w] += vectors[k : k + n] @ self.part("filters")[place]
        return out

    def padded(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The embedding rows of all texts with space between them, and the texts' first positions."""
        spaced = [np.concatenate([self.rows_of(t), np.zeros(_PAD + 1, self.rows.dtype)]) for t in texts]
        starts = np.concatenate([[0], np.cumsum([len(t) for t in spaced])[:-1]]).astype(np.int64)
        return np.concatenate([*spaced, np.zeros(_PAD, self.rows.dtype)]), starts

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        padded, starts = self.padded(texts)
        best = np.maximum.reduceat(self.responses(self.embeddings[padded]), starts, axis=0)
        return np.maximum(best, 0).reshape(len(texts), -1) @ self.part("weights") + self.part("offset")[0]


def part_of(parameters: np.ndarray, name: str) -> np.ndarray:
    before = list(_SHAPES)[: list(_SHAPES).index(name)]
    at = sum(prod(_SHAPES[n]) for n in before)
    return parameters[-_LAST_ROWS:].reshape(-1)[at : at + prod(_SHAPES[name])].reshape(_SHAPES[name])


def packed_steps(labelled: Iterable[tuple[np.ndarray, int]]) -> Iterator[pa.RecordBatch]:
    """Put the word codes and labels of texts into rows of STEP, one at a time."""
    compress = zstandard.ZstdCompressor(level=3).compress

    def packed(held: list[np.ndarray], labels: list[int]) -> pa.RecordBatch:
        columns = [compress(np.concatenate(held).tobytes())], [[len(t) for t in held]], [labels]
        types = pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["words", "lengths", "labels"])

    held, labels, n_words = [], [], 0
    for text, label in labelled:
        if held and (len(held) == _STEP_TEXTS or n_words + len(text) > _STEP_WORDS):
            yield packed(held, labels)
            held, labels, n_words = [], [], 0
        held.append(text)
        labels.append(label)
        n_words += len(text)
    if held:
        yield packed(held, labels)


def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Texts and labels of each row of STEP; only one step is unpacked at a time."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for words, lengths, labels in zip(*batch.columns, strict=True):
            codes = np.frombuffer(unpack(words.as_buffer()), np.int64)
            yield np.split(codes, np.cumsum(lengths.values.to_numpy())[:-1]), labels.values.to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and in how many of label 1, each bucket occurs; bucket -1 counts the texts themselves."""
    seen = np.zeros((2, BUCKETS + 1), np.int64)
    for texts, labels in steps(batches):
        for text, label in zip(texts, labels, strict=True):
            buckets = np.append(np.unique([text // BUCKETS, text % BUCKETS]), BUCKETS)
            seen[0, buckets] += 1
            seen[1, buckets] += label
    found = np.flatnonzero(seen[0])
    columns = [np.where(found < BUCKETS, found, -1), *seen[:, found]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "n", "n_positive"])


def _informed_start(labelled: DataFrame) -> ConvolutionalClassifier:
    """Random filters and embeddings, but the first dimension starts as the word's smoothed log-odds of label 1."""
    counts = labelled.mapInArrow(_count_words, "bucket long, n long, n_positive long").groupBy("bucket")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("n_positive").alias("n_positive"))
    table = counts.filter((F.col("n") >= LEAST_TEXTS) | (F.col("bucket") < 0)).toArrow().sort_by("bucket")
    bucket, n, positive = (column.to_numpy() for column in table.columns)
    base = np.clip(positive[0] / n[0], 0.01, 0.99) if len(bucket) else 0.01
    bucket, n, positive = bucket[1:], n[1:], positive[1:]
    rows = np.zeros(BUCKETS, np.int32)
    rows[bucket] = np.arange(1, len(bucket) + 1)
    share = (positive + 4 * base) / (n + 4)
    rng = np.random.default_rng(7)
    model = ConvolutionalClassifier(rows, np.zeros((len(bucket) + 1 + _LAST_ROWS, DIMENSIONS), np.float32))
    model.embeddings[1:] = rng.normal(0, 0.05, (len(bucket), DIMENSIONS))
    model.embeddings[1:, 0] = np.log(share / (1 - share)) - np.log(base / (1 - base))
    model.part("filters")[:] = rng.normal(0, 0.1, _SHAPES["filters"])
    model.part("filters")[:, 0] += 0.5
    model.part("bias")[:] = -0.5
    model.part("weights")[:] = 0.1
    model.part("offset")[:] = -2
    return model


def _gradient(model: ConvolutionalClassifier, texts: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the parameters that the texts' scores depend on, and the gradient of the logistic loss there."""
    padded, starts = model.padded(texts)
    in_use = np.zeros(len(model.embeddings), bool)
    in_use[padded] = True
    known, local = np.flatnonzero(in_use), (np.cumsum(in_use, dtype=np.int32) - 1)[padded]
    used = np.concatenate([known, np.arange(len(model.embeddings), len(model.parameters))])
    filters, weights, embeddings = model.part("filters"), model.part("weights"), model.embeddings[known]
    responses = model.responses(embeddings[local])
    best = np.maximum.reduceat(responses, starts, axis=0)
    features = np.maximum(best, 0).reshape(len(texts), -1)
    error = (1 / (1 + np.exp(-(features @ weights + model.part("offset")[0]))) - labels) / len(texts)
    flow = (error[:, None] * weights).reshape(best.shape) * (best > 0)

    gradient = np.zeros((len(used), DIMENSIONS), np.float32)
    part_of(gradient, "filters")[:] = 1e-5 * filters
    part_of(gradient, "weights")[:] = 1e-4 * weights + features.T @ error
    part_of(gradient, "bias")[:] = flow.sum(0)
    part_of(gradient, "offset")[:] = error.sum()
    text_of = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(responses))))
    position, width, unit = np.nonzero(responses == best[text_of])
    key = (text_of[position] * len(WIDTHS) + width) * FILTERS + unit
    _, first = np.unique(key, return_index=True)  # only the first position of the largest response learns
    position, width, unit = position[first], width[first], unit[first]
    amount = flow[text_of[position], width, unit]
    by_unit = np.zeros((len(position), FILTERS), np.float32)
    by_unit[np.arange(len(position)), unit] = amount
    words, shares = [], []
    for place, (w, k) in enumerate(_PLACES):
        own = width == w
        words.append(local[position[own] + k])
        shares.append(by_unit[own] @ filters[place].T)
        part_of(gradient, "filters")[place] += embeddings[words[-1]].T @ by_unit[own]
    words = np.concatenate(words)
    order = np.argsort(words, kind="stable")
    word, first = np.unique(words[order], return_index=True)
    gradient[word] = np.add.reduceat(np.concatenate(shares)[order], first, axis=0)
    gradient[: len(known)][known == 0] = 0
    # Most words give no filter its largest response; they stay as they are.
    moved = gradient.any(axis=1)
    moved[len(known) :] = True
    return used[moved], gradient[moved]


def _learn(model: ConvolutionalClassifier, batches: Iterator[pa.RecordBatch], rate: float) -> np.ndarray:
    """Change the model by one pass of Adam over the batches; returns which rows of its parameters moved."""
    mean, square = np.zeros_like(model.parameters), np.zeros_like(model.parameters)
    changed = np.zeros(len(model.parameters), bool)
    for step, (texts, labels) in enumerate(steps(batches), 1):
        used, gradient = _gradient(model, texts, labels)
        # The offset follows the plain gradient.
        offset = part_of(gradient, "offset")
        model.part("offset")[:] -= 10 * rate * offset
        offset[:] = 0
        changed[used] = True
        mean[used] += 0.1 * (gradient - mean[used])
        square[used] += 0.001 * (gradient**2 - square[used])
        model.parameters[used] -= rate * mean[used] / (1 - 0.9**step) / (np.sqrt(square[used] / (1 - 0.999**step)) + 1e-8)
    return changed


def _mean_changes(labelled: DataFrame, model: ConvolutionalClassifier, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the parameters that any partition changed when it learned from its texts, and their mean changes."""
    common = labelled.sparkSession.sparkContext.broadcast(model)
    names = [f"change_{i}" for i in range(DIMENSIONS)]

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = common.value.parameters
        own = ConvolutionalClassifier(common.value.rows, before.copy())
        changed = np.flatnonzero(_learn(own, batches, rate))
        units = np.rint((own.parameters[changed] - before[changed]) / _UNIT).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, units.T.copy())], ["row", *names])

    found = labelled.mapInArrow(changes, "row long, " + ", ".join(f"{n} int" for n in names))
    mean = found.groupBy("row").agg(*(F.avg(n).cast("float").alias(n) for n in names)).toArrow()
    common.destroy()  # each round has a model of its own, and executors would keep them all
    row, *columns = (column.to_numpy() for column in mean.columns)
    return row, np.stack(columns, axis=1) * np.float32(_UNIT)


def train(labelled: DataFrame, rate: float = 0.01) -> ConvolutionalClassifier:
    """Fit to all rows of labelled, which are steps as in STEP with labels 0 or 1.

    In each round every partition learns from all of its texts, starting from the common model, which then moves by the
    mean change. An embedding moves by the mean over the partitions that changed it.
    """
    model = _informed_start(labelled)
    for _ in range(ROUNDS):
        row, change = _mean_changes(labelled, model, rate)
        model.parameters[row] += change
    return model
