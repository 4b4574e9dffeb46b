"""Near duplicates through bottom-k sketches: the smallest values of one hash function over each text's shingles.

A text is the set of its hashed word shingles; texts with equal sets are taken together. The RETAINED smallest hashes of
a set are its sketch. Sets that are alike retain nearly the same values, so they also share runs of neighbouring ones:
inverted lists of such runs bring them together, where single values would gather all texts with one common phrase.
For a candidate pair, the part of the two sketches below the smaller of their ends is a sketch of the union, and the
share of common values in it estimates the similarity. Pairs that may reach the threshold are compared on full sets.

Lists are not expanded into all pairs. Edited copies keep most of the runs of their original, but not of each other. So
every set is first compared with the most central one of each of its lists: the one whose runs occur most often. That
connects most groups of copies. Where a list still holds several groups, its sets are compared in blocks, whose tasks
only report what is connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cohortlens.llm.components import connected_components
from cohortlens.llm.near_duplicates import similar_pairs
from cohortlens.llm.stages import stored

SHINGLE_WORDS = 3
# Texts are linked at this similarity, in percent.
THRESHOLD = 85

RETAINED = 96
# Neighbouring retained values in a run. With so many retained values, two sets at the threshold have no long run in
# common once in 500 million pairs. Small sets are retained whole; there, one missing shingle leaves a short run.
LONG_RUN, SHORT_RUN = 5, 3
# Sets with fewer shingles than the first have short runs, with as many as the second or more long ones. A pair at the
# threshold lies on one side at least.
SHORT_BELOW, LONG_FROM = 48, 40
# Smaller sets are only alike if they are equal.
LEAST_SHINGLES = 6
# Candidates must reach this estimate: over five standard errors below the threshold.
LEAST_ESTIMATE = 0.65

# Sets that are compared with one other set, or with each other, at a time.
_PARTNERS, _BLOCK = 2000, 1024
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordCodes(dict):
    """Hashes of words; forgets all at 400,000 words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        code = self[word] = xxh3_64_intdigest(word)
        return code


def _chained(values: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` neighbouring values."""
    n = len(values) - length + 1
    hashes = np.full(max(n, 0), np.uint64(length))
    for i in range(length if n > 0 else 0):
        hashes = (hashes ^ hashes >> np.uint64(29)) * _MIX + values[i : i + n]
    return (hashes ^ hashes >> np.uint64(32)) * _MIX


def shingle_set(text: bytes, codes: _WordCodes) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text in UTF-8; only A-Z are lower-cased."""
    words = text.lower().split()
    values = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    return np.unique(_chained(values, min(SHINGLE_WORDS, len(values)))) if len(values) else values


def _runs(retained: np.ndarray, size: int) -> np.ndarray:
    short = _chained(retained, SHORT_RUN) if LEAST_SHINGLES <= size < SHORT_BELOW else retained[:0]
    return np.concatenate([short, _chained(retained, LONG_RUN)]) if size >= LONG_FROM else short


def _signatures(texts: DataFrame) -> DataFrame:
    """Per row: the number of its shingles, the key of its set, its sketch, and the runs in the sketch."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _WordCodes()
        for batch in batches:
            sizes, keys, sketches, runs = [], [], [], []
            for text in batch.column(2).to_pylist():
                own = shingle_set(text, codes)
                retained = own[:RETAINED]
                sizes.append(len(own))
                keys.append(xxh3_64_intdigest(own.tobytes()) - (1 << 63) if len(own) else None)
                sketches.append(retained.tobytes())
                runs.append(_runs(retained, len(own)).view(np.int64))
            columns = [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())]
            columns.append(pa.array(runs, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_shingles", "set_key", "sketch", "runs"])

    return texts.mapInArrow(sign, "row long, doc_id long, n_shingles long, set_key long, sketch binary, runs array<long>")


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two sets from their sketches: the share of common values below the smaller end of a cut sketch."""
    end = min((s[-1] for s in (a, b) if len(s) == RETAINED), default=np.iinfo(np.uint64).max)
    a, b = a[: np.searchsorted(a, end, "right")], b[: np.searchsorted(b, end, "right")]
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(1, len(a) + len(b) - common)


def _promising(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose estimated similarity reaches LEAST_ESTIMATE."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_a, of_b = (batch.column(i).to_pylist() for i in (2, 3))
            kept = [estimated_similarity(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) >= LEAST_ESTIMATE for x, y in zip(of_a, of_b, strict=True)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    first = sketches.select(F.col("set_key").alias("a"), F.col("sketch").alias("sketch_a"))
    second = sketches.select(F.col("set_key").alias("b"), F.col("sketch").alias("sketch_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "sketch_a", "sketch_b").mapInArrow(estimate, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar. A task holds one set a at a time and reads its partners."""
    counted = pairs.groupBy("a").agg(F.ceil(F.count("*") / _PARTNERS).cast("int").alias("blocks"))
    partners = pairs.join(counted, "a").select("a", F.pmod(F.hash("b"), F.col("blocks")).alias("block"), F.col("b").alias("set_key"))
    owners = counted.select("a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("a").alias("set_key"))
    wanted = partners.unionByName(owners).join(sets, "set_key")
    order = [F.col("a"), F.col("block"), F.col("set_key") != F.col("a")]
    rows = wanted.select("a", "block", "set_key", "shingles").repartition("a", "block").sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for a, _, key, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                other = np.frombuffer(shingles, np.uint64)
                if key == a:
                    own = other
                    continue
                common = len(np.intersect1d(own, other, assume_unique=True))
                if 100 * common >= THRESHOLD * (len(own) + len(other) - common):
                    links.append((a, key))
            columns = zip(*links, strict=True) if links else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def _connected_in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect similar sets of one group: each set with the smallest one that it is connected to.

    members has group, set_key and component; sets of the same component need no further link. Groups are compared block
    by block, so a task holds two blocks of sets.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    dealt = members.join(sizes, "group").withColumn("block", F.pmod(F.hash("set_key"), F.col("blocks")))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    comparison = ["group", "low", "high"]
    rows = (
        paired.select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "component", "set_key")
        .join(sets, "set_key")
        .select(*comparison, "component", "set_key", "shingles")
        .repartition(*comparison)
        .sortWithinPartitions(*comparison)
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of_batches() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        for _, compared in groupby(of_batches(), key=lambda r: r[:3]):
            _, _, _, components, keys, shingles = zip(*compared, strict=True)
            if len(set(components)) == 1:
                continue
            similar = similar_pairs([np.frombuffer(s, np.uint64) for s in shingles], THRESHOLD / 100)
            key, lowest = np.array(keys), np.array(keys)
            while True:
                lower = np.minimum(lowest, np.where(similar, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (lower == lowest).all():
                    break
                lowest = lower
            linked = lowest < key
            yield pa.RecordBatch.from_arrays([pa.array(key[linked]), pa.array(lowest[linked])], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


def _full_sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the wanted sets (row, set_key), read again from one text of each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _WordCodes()
        for batch in batches:
            sets = [shingle_set(text, codes).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["set_key", "shingles"])

    joined = texts.select("row", "text").join(wanted.hint("merge"), "row").select("set_key", "text")
    return joined.mapInArrow(read, "set_key long, shingles binary").dropDuplicates(["set_key"])


def sketch_duplicates(documents: DataFrame) -> DataFrame:
    """Link texts whose sets of three-word shingles are alike by THRESHOLD percent or more, and find what is connected.

    Only doc_id and text are read. Words are separated by ASCII white space, and only A-Z are lower-cased. A text of one
    or two words is a single shingle. A missing text, or one without words, has no shingles and is linked with nothing.

    Returns one row per input row: doc_id; n_shingles; component_id, the smallest doc_id that links lead to, its own
    included; kept, whether that is its own. Repeated rows are linked and have the same result. A row without a doc_id is
    never kept; its component_id is missing if nothing linked to it has one. An empty table gives an empty result.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))
    texts = documents.select(F.xxhash64(doc_id, text).alias("row"), doc_id.alias("doc_id"), text.cast("binary").alias("text"))
    signed = stored(_signatures(texts), "sketches")
    members = signed.filter("set_key is not null")
    sets = stored(members.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.min("row").alias("row"), F.first("sketch").alias("sketch"), F.first("runs").alias("runs")), "sketched_sets")

    entries = sets.select("set_key", F.explode("runs").alias("run"))
    shared = entries.groupBy("run").agg(F.count("*").alias("n")).filter("n > 1")
    lists = stored(entries.join(shared, "run"), "sketch_lists")
    central = stored(lists.groupBy("set_key").agg(F.sum("n").alias("shared")), "shared_runs")
    full = stored(_full_sets(texts, sets.select("row", "set_key").join(central, "set_key")), "shingle_sets")

    centres = lists.join(central, "set_key").groupBy("run").agg(F.max(F.struct("shared", "set_key")).alias("centre"))
    to_centre = lists.join(centres, "run").select(F.col("centre.set_key").alias("a"), F.col("set_key").alias("b")).filter("a != b").distinct()
    links = stored(_linked(stored(_promising(to_centre, sets.select("set_key", "sketch")), "sketch_pairs"), full), "sketch_links")
    found = connected_components(links).withColumnRenamed("node", "set_key")

    # Components that still meet in a list form groups.
    component = F.coalesce("component", "set_key").alias("component")
    grouped = stored(lists.join(found, "set_key", "left").select("run", "set_key", component), "sketch_lists")
    divided = grouped.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    open_lists = stored(grouped.join(divided.select("run", "low"), "run"), "divided_lists")
    groups = connected_components(open_lists.select("component", "low").distinct()).toDF("component", "group")
    members = open_lists.select("set_key", "component").distinct().join(groups, "component", "left")
    members = members.select("set_key", "component", F.coalesce("group", "component").alias("group"))
    more = stored(_connected_in_blocks(members, full), "sketch_links")

    components = connected_components(links.unionByName(more)).withColumnRenamed("node", "set_key")
    labelled = sets.select("set_key", "first_id").join(components, "set_key", "left").select("set_key", "first_id", F.coalesce("component", "set_key").alias("component"))
    firsts = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = labelled.join(firsts, "component").select("set_key", "component_id")
    found = signed.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left")
    component_id = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"), F.coalesce(F.col("doc_id") == component_id, F.lit(False)).alias("kept"))
