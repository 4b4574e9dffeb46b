"""Similarity join of texts on the Jaccard similarity of their word n-grams, through MinHash signatures.

Texts with the same set of shingles are taken together first. Each set gets TREES signatures of minimum hashes. One
length of prefix serves all of them: the longest, up to LONGEST_PREFIX, whose expected recall at the threshold reaches
TARGET_RECALL. Sets that share such a prefix in any signature are candidates. The shingle sets of connected candidates are
then compared exactly, in blocks that only report how many partners each set has and which set it is connected to.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohortlens.llm.components import connected_components
from cohortlens.llm.stages import packed_text, row_key, stored, without_copies

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 20
LONGEST_PREFIX = 8
TARGET_RECALL = 0.999

# Sets per block of an exact comparison; larger groups are compared block by block.
BLOCK = 1024
# Columns of shingles that are compared at a time.
_COLUMNS = 4096

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SIGNED = 1 << 63


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES, target: float = TARGET_RECALL) -> int:
    """The longest prefix, shortened from LONGEST_PREFIX, at which enough pairs at the threshold share one."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold**length) ** trees < target:
        length -= 1
    return length


class Shingles(dict):
    """Hashed shingles of texts; remembers the hashes of words, and forgets all at max_words."""

    def __init__(self, max_words: int = 400_000):
        self.max_words = max_words

    def __missing__(self, word: str) -> int:
        if len(self) >= self.max_words:
            self.clear()
        code = self[word] = xxh3_64_intdigest(word)
        return code

    def of(self, text: str) -> np.ndarray:
        """Sorted distinct hashes of runs of SHINGLE_WORDS words; all words as one run if there are fewer."""
        words = text.split()
        codes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        span = min(SHINGLE_WORDS, len(codes))
        n = len(codes) - span + 1 if span else 0
        hashes = np.full(n, np.uint64(span))
        for i in range(span):
            hashes = (hashes ^ hashes >> np.uint64(29)) * _MIX + codes[i : i + n]
        return np.unique((hashes ^ hashes >> np.uint64(32)) * _MIX)


def _signed_sets(documents: DataFrame) -> DataFrame:
    length = prefix_length()
    seeds = np.random.default_rng(11).integers(1, 1 << 63, TREES * length, np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()
        for batch in batches:
            keys, prefixes = [], []
            for text in batch.column(2).to_pylist():
                own = shingles.of(text.decode())
                if not len(own):
                    keys.append(None)
                    prefixes.append([])
                    continue
                keys.append(xxh3_64_intdigest(own.tobytes()) - _SIGNED)
                lowest = np.full(len(seeds), np.iinfo(np.uint64).max)
                for at in range(0, len(own), 2048):
                    mixed = own[at : at + 2048, None] * seeds
                    lowest = np.minimum(lowest, (mixed ^ mixed >> np.uint64(31)).min(axis=0))
                prefixes.append([xxh3_64_intdigest(tree.tobytes(), i) - _SIGNED for i, tree in enumerate(lowest.reshape(TREES, length))])
            columns = [batch.column(0), batch.column(1), pa.array(keys, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "set_key", "prefixes"])

    return documents.mapInArrow(sign, "row long, doc_id long, set_key long, prefixes array<long>")


def _shingle_sets(packed: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, unpack = Shingles(), zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sets = [shingles.of(unpack(text).decode()).tobytes() for text in batch.column(4).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sets, pa.binary())], ["component", "set_key", "n_documents", "n_blocks", "shingles"])

    columns = packed.select("component", "set_key", "n_documents", "n_blocks", "packed")
    return columns.mapInArrow(read, "component long, set_key long, n_documents long, n_blocks int, shingles binary")


def similar_pairs(sets: list[np.ndarray], threshold: float = THRESHOLD) -> np.ndarray:
    """Square matrix of the pairs of different sets whose Jaccard similarity reaches the threshold, exactly."""
    n = len(sets)
    sizes = np.fromiter(map(len, sets), np.int64, n)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    number = np.cumsum(shared) - 1
    owner, kept = np.repeat(np.arange(n), sizes), shared[column]
    owner, column = owner[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        first, end = np.searchsorted(column, [start, start + _COLUMNS])
        cells = np.zeros((n, min(_COLUMNS, int(shared.sum()) - start)), np.float32)
        cells[owner[first:end], column[first:end] - start] = 1
        common += cells @ cells.T
    union = sizes[:, None] + sizes[None, :] - common
    similar = common >= threshold * union - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def _compared(blocks: DataFrame) -> DataFrame:
    """Per set and comparison: documents in sets similar to it, and the smallest set it is connected to there."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

        out: list[tuple[int, int, int]] = []
        for (_, low, high), group in groupby(rows(), key=lambda r: r[:3]):
            _, _, _, block, keys, n_documents, sets = zip(*group, strict=True)
            similar = similar_pairs([np.frombuffer(s, np.uint64) for s in sets])
            if low != high:  # pairs within either block are compared on their own
                similar &= np.not_equal.outer(block, block)
            linked = similar @ np.array(n_documents)
            label = np.array(keys)
            while True:
                lower = np.minimum(label, np.where(similar, label[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (lower == label).all():
                    break
                label = lower
            out += [(keys[i], int(linked[i]), int(label[i])) for i in np.flatnonzero(linked)]
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["set_key", "n_links", "connected"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["set_key", "n_links", "connected"])

    return blocks.mapInArrow(compare, "set_key long, n_links long, connected long")


def _classified(documents: DataFrame) -> DataFrame:
    """Each row's doc_id and row hash, the first row of its class (`first`; none for a text without words), n_links."""
    text = F.coalesce(F.col("text"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    keyed = documents.select(F.xxhash64(doc_id, text).alias("row"), doc_id.alias("doc_id"), text.cast("binary").alias("text"))
    signed = stored(_signed_sets(keyed), "shingle_signatures")
    members = signed.filter("set_key is not null")
    sets = members.groupBy("set_key").agg(
        F.count("*").alias("n_documents"), F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    )
    shared = members.select("set_key", F.explode("prefixes").alias("prefix")).distinct()
    groups = shared.groupBy("prefix").agg(F.min("set_key").alias("first"), F.max("set_key").alias("last")).filter("first < last")
    edges = shared.join(stored(groups, "shared_prefixes"), "prefix").select("set_key", "first").distinct()
    labels = connected_components(edges)
    roots = labels.select(F.col("component").alias("node"), "component").distinct()
    candidates = labels.unionByName(roots).withColumnRenamed("node", "set_key")
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    wanted = stored(
        candidates.join(sizes, "component").join(sets, "set_key").select("first.row", "component", "set_key", "n_documents", "n_blocks"),
        "similar_candidates",
    )
    # Of repeated rows, which share a key, one text is enough.
    texts = _shingle_sets(packed_text(keyed.select("row", "text")).join(wanted.hint("merge"), "row")).dropDuplicates(["set_key"])
    block = F.pmod(F.hash("set_key"), F.col("n_blocks"))
    paired = texts.withColumn("block", block).withColumn("with_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    comparison = ["component", "low", "high"]
    blocks = (
        paired.select(
            "component",
            F.least("block", "with_block").alias("low"),
            F.greatest("block", "with_block").alias("high"),
            "block",
            "set_key",
            "n_documents",
            "shingles",
        )
        .repartition(*comparison)
        .sortWithinPartitions(*comparison)
    )
    links = stored(_compared(blocks), "similar_sets")
    classes = connected_components(links.select("set_key", "connected"))
    n_links = links.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))
    labelled = (
        sets.join(classes.withColumnRenamed("node", "set_key"), "set_key", "left")
        .join(n_links, "set_key", "left")
        .select(
            "set_key",
            F.coalesce("component", "set_key").alias("component"),
            "first",
            (F.coalesce("n_links", F.lit(0)) + F.col("n_documents") - 1).alias("n_links"),
        )
    )
    firsts = labelled.groupBy("component").agg(F.min("first").alias("first"))
    by_set = stored(labelled.drop("first").join(firsts, "component").select("set_key", "first", "n_links"), "similarity_classes")
    return signed.select("doc_id", "row", "set_key").join(by_set, "set_key", "left").drop("set_key")


def similarity_classes(documents: DataFrame) -> DataFrame:
    """Join texts whose word 5-grams have a Jaccard similarity of THRESHOLD or more.

    Returns one row per input row: doc_id, class_id (smallest doc_id among all texts connected to it by such links),
    n_links (other documents that are similar to it, copies included). Words are runs without white space. A text of
    fewer than five words is one shingle. A missing or empty text has no links and is a class of its own. Repeated
    rows are copies of each other. An empty table gives an empty result.
    """
    class_id = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return _classified(documents).select("doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each similarity class, the one with the smallest doc_id, with all its columns.

    Rows with a missing or repeated id are told apart by their text; texts without words all stay.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.col("row").alias("hash"))
    first = F.struct(F.col("first.doc_id").alias("id"), F.col("first.row").alias("hash"))
    copies = _classified(documents).filter("n_links > 0").select(key.alias("row"), (key == first).alias("stays"))
    return without_copies(documents, row_key(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))), copies)
