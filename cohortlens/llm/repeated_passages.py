"""Removing passages that occur more than once in the corpus, byte for byte.

Every byte that lies in a string of PASSAGE bytes which also starts elsewhere is removed. Comparing all strings of all
texts would move the corpus many times over, so they are found through anchors: in each run of _CHOICES neighbouring
positions, the one whose next 8 bytes hash lowest. Equal passages choose equal anchors, each with GRAM equal bytes
after it, wherever they stand. Anchors are exchanged by a hash of these bytes, with a hash of everything that the
passages choosing them cover:

- equal surroundings occur twice as a whole, so all of their bytes go, without looking at the text again;
- surroundings that share an anchor but differ somewhere are fetched once each, and a suffix array over them shows
  which of their passages occur twice: equal passages make neighbours there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from cohortlens.llm.stages import packed_text, portions, stored
from cohortlens.llm.suffix_array import suffix_array

PASSAGE = 200
GRAM = 104
# Start positions among which a passage chooses its anchor; also the most bytes of it before the anchor, plus one.
_CHOICES = PASSAGE - GRAM + 1
_BEFORE = _CHOICES - 1

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SIGNED = 1 << 63

# An anchor's hash, row and position, how many bytes of its surroundings stand before it, and the surroundings.
Context = tuple[int, int, int, int, bytes]

# Contexts compared at a time, if no single part has more.
_COMPARED = 5_000
# Contexts up to which a group is compared whole, and places of passages that are compared together in larger ones.
_WHOLE = 500
_STEP = 25
# Anchors or contexts that a task holds before it hands them on.
_HELD = 20_000


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest value in every run of `width` neighbours."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - width + size], values[width - size :]) if size < width else values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions that some passage of the text chooses as its anchor, and the first and last start of these passages."""
    if len(text) < PASSAGE:
        return (np.empty(0, np.int64),) * 3
    data = np.frombuffer(text, np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(data, 8)[: len(data) - GRAM + 1].copy().view("<u8").ravel()
    order = ((words ^ words >> np.uint64(31)) * _MIX >> np.uint64(32)).astype(np.uint32)
    lowest = _sliding(np.minimum, order, _CHOICES)
    edge = np.zeros(_CHOICES - 1, np.uint32)
    around = np.concatenate([edge, lowest, edge])  # the lowest hash seen from each start, _BEFORE places further on
    chosen = np.flatnonzero(order == _sliding(np.maximum, around, _CHOICES))
    # The passages that choose an anchor start next to each other, within one run of starts with the same lowest hash.
    runs = np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))
    run = np.searchsorted(runs, chosen, "right") - 1
    pending = np.arange(len(chosen))
    while len(pending):
        pending = pending[lowest[runs[run[pending]]] != order[chosen[pending]]]
        run[pending] -= 1
    first = np.maximum(runs[run], chosen - _BEFORE)
    last = np.minimum(np.append(runs[1:], len(lowest))[run] - 1, chosen)
    return chosen, first, last


def _anchor_rows(documents: DataFrame) -> DataFrame:
    names = ["gram", "context", "row", "at", "before", "after"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, places, firsts, ends, grams, contexts = found = [], [], [], [], [], []

        def taken() -> pa.RecordBatch:
            columns = [pa.array(grams, pa.int64()), pa.array(contexts, pa.int64())]
            columns += [pa.array(np.concatenate(rows)), pa.array(np.concatenate(places), pa.int64())]
            columns += [pa.array(np.concatenate(x).astype(np.int16)) for x in (firsts, ends)]
            for part in found:
                part.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in portions(batches):
            for row, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_py()
                own, first, last = anchors(text)
                end = last + PASSAGE
                view = memoryview(text)
                for at, start, stop in zip(own.tolist(), first.tolist(), end.tolist(), strict=True):
                    grams.append(xxh3_64_intdigest(view[at : at + GRAM]) - _SIGNED)
                    contexts.append(xxh3_64_intdigest(view[start:stop], at - start) - _SIGNED)
                places.append(own)
                firsts.append(own - first)
                ends.append(end - own)
                rows.append(np.full(len(own), row, np.int64))
                if len(grams) >= _HELD:
                    yield taken()
        if grams:
            yield taken()

    return documents.mapInArrow(find, "gram long, context long, row long, at long, before short, after short")


def _common_with_neighbours(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each start, how many symbols its suffix shares with the most similar suffix of another start."""
    order = suffix_array(symbols)
    is_start = np.zeros(len(symbols), bool)
    is_start[starts] = True
    pairs = np.flatnonzero(is_start[order[:-1]] & is_start[order[1:]])
    left, right = order[pairs], order[pairs + 1]
    common = np.zeros(len(symbols), np.int64)
    n = 0
    while len(left):
        same = symbols[left + n] == symbols[right + n]
        common[left] = np.maximum(common[left], n)
        common[right] = np.maximum(common[right], n)
        left, right = left[same], right[same]
        n += 1
    return common[starts]


def _n_shared(a: bytes, b: bytes) -> int:
    """How many bytes a and b share at their beginning."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def _branches(sides: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """Where the sides part from each other, as a tree: the depth and parent of each branch, and each side's deepest.

    A branch stands for the bytes that two or more sides share at their beginning. The root, which is its own parent,
    holds what all of them share.
    """
    order = sorted(range(len(sides)), key=sides.__getitem__)
    shared = [_n_shared(sides[a], sides[b]) for a, b in pairwise(order)]
    depths, parents, deepest = [min(shared, default=0)], [0], [0] * len(sides)
    path = [0]
    for side, depth in zip(order, shared, strict=False):
        before, last = path[-1], -1
        while depths[path[-1]] > depth:
            last = path.pop()
        if depths[path[-1]] < depth:
            depths.append(depth)
            parents.append(path[-1])
            path.append(len(depths) - 1)
            if last >= 0:
                parents[last] = path[-1]
        deepest[side] = before if depths[before] >= depth else path[-1]
    deepest[order[-1]] = path[-1]
    return depths, parents, deepest


def _repeated_starts(groups: list[int], before: list[int], texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which contexts hold a passage that another context of their group holds as well; groups stand together.

    Returns their numbers and the first and last start of such a passage, counted from _BEFORE bytes before the anchor.
    Contexts of a group can only differ from each other where their two sides branch, so the bytes between two branches
    are one symbol of the suffix array, and so is what all of them share around the anchor, the group's core. Bytes that
    no other context shares up to the anchor cannot lie in a repeated passage and are left out.
    """
    # Per symbol: bytes shared before the anchor (up to the core), and beyond it (from the core on).
    symbols, ahead, beyond, context = [], [], [], []
    n_symbols = 1
    for _, members in groupby(range(len(texts)), groups.__getitem__):
        own = list(members)
        left_depths, left_parents, left_ends = _branches([texts[i][: before[i]][::-1] for i in own])
        right_depths, right_parents, right_ends = _branches([texts[i][before[i] + GRAM :] for i in own])
        first_right = n_symbols + len(left_depths)
        for i, left, right in zip(own, left_ends, right_ends, strict=True):
            at = len(symbols)
            while left:
                symbols.append(n_symbols + left)
                ahead.append(left_depths[left])
                beyond.append(-1)
                left = left_parents[left]
            symbols.append(n_symbols)
            ahead.append(left_depths[0])
            beyond.append(right_depths[0])
            nodes = []
            while right:
                nodes.append(right)
                right = right_parents[right]
            for node in reversed(nodes):
                symbols.append(first_right + node)
                ahead.append(-1)
                beyond.append(right_depths[node])
            # A symbol of its own ends each context.
            symbols.append(-i)
            ahead.append(-1)
            beyond.append(-1)
            context += [i] * (len(symbols) - at)
        n_symbols = first_right + len(right_depths)
    symbols.append(-len(texts))
    symbols, ahead, beyond, context = map(np.array, (symbols, ahead, beyond, context))

    # Every start up to the core, with what follows it in another context too.
    starts = np.flatnonzero(ahead >= 0)
    context, ahead = context[starts], ahead[starts]
    common = _common_with_neighbours(symbols + len(texts), starts)
    beyond = np.where(common > 0, beyond[starts + common - 1], -1)
    found = (beyond >= 0) & (ahead + beyond >= _BEFORE)
    # A passage may start as late as what is shared beyond the anchor allows.
    latest = np.maximum(0, _BEFORE - beyond)
    first, last = np.full(len(texts), PASSAGE), np.full(len(texts), -1)
    np.minimum.at(first, context[found], _BEFORE - ahead[found])
    np.maximum.at(last, context[found], _BEFORE - latest[found])
    held = np.flatnonzero(last >= 0)
    return held, first[held], last[held]


def _parts(group: list[Context]) -> Iterator[list[Context]]:
    """Divide a large group of contexts, so that those with a passage in common still meet; a small one stays whole.

    Passages that start at neighbouring places before the anchor have most of their bytes in common, so for each run of
    _STEP places only contexts with the same such bytes can share a passage. They are cut to what these passages cover.
    """
    if len(group) <= _WHOLE:
        yield group
        return
    for nearest in range(0, _CHOICES, _STEP):
        farthest = min(nearest + _STEP - 1, _BEFORE)
        parts = defaultdict(list)
        for gram, row, at, before, text in group:
            first, end = before - nearest, before + PASSAGE - farthest
            if first >= 0 and end <= len(text):
                covered = text[max(0, before - farthest) : before + PASSAGE - nearest]
                parts[text[first:end]].append((gram, row, at, min(before, farthest), covered))
        yield from (part for part in parts.values() if len(part) > 1)


def _compared_contexts(contexts: DataFrame) -> DataFrame:
    """Spans (row, first, end) repeated within groups of contexts that share an anchor but differ somewhere."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(parts: list[list[Context]]) -> pa.RecordBatch:
            numbers = [number for number, part in enumerate(parts) for _ in part]
            _, row, at, before, text = zip(*chain.from_iterable(parts), strict=True)
            found, first, last = _repeated_starts(numbers, before, text)
            origin = np.array(at)[found] - _BEFORE
            columns = [pa.array(np.array(row)[found]), pa.array(origin + first), pa.array(origin + last + PASSAGE)]
            return pa.RecordBatch.from_arrays(columns, ["row", "first", "end"])

        rows = (row for batch in portions(batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held, n_held = [], 0
        for _, group in groupby(rows, itemgetter(0)):
            for part in _parts(list(group)):
                if held and n_held + len(part) > _COMPARED:
                    yield spans(held)
                    held, n_held = [], 0
                held.append(part)
                n_held += len(part)
        if held:
            yield spans(held)

    by_gram = contexts.repartition("gram").sortWithinPartitions("gram")
    return by_gram.mapInArrow(compare, "row long, first long, end long")


def _context_texts(needed: DataFrame, packed: DataFrame) -> DataFrame:
    wanted = needed.groupBy("row").agg(F.collect_list(F.struct("gram", "at", "before", "after")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, out = zstandard.ZstdDecompressor().decompress, []

        def taken() -> pa.RecordBatch:
            kinds = [pa.int64()] * 4 + [pa.binary()]
            arrays = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)]
            out.clear()
            return pa.RecordBatch.from_arrays(arrays, ["gram", "row", "at", "before", "text"])

        for batch in portions(batches):
            for row, packed_text, places in zip(*batch.columns, strict=True):
                text = unpack(packed_text.as_py())
                for place in places.as_py():
                    at, before = place["at"], place["before"]
                    out.append((place["gram"], row.as_py(), at, before, text[at - before : at + place["after"]]))
                if len(out) >= _HELD:
                    yield taken()
        if out:
            yield taken()

    return packed.join(wanted, "row").select("row", "packed", "wanted").mapInArrow(
        cut, "gram long, row long, at long, before long, text binary"
    )


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans (row, first, end) that together cover every repeated passage; documents has row (a key) and text (UTF-8)."""
    by_gram = Window.partitionBy("gram")
    by_context = Window.partitionBy("gram", "context")
    # One sort serves all windows, so a task holds one sorted copy of its anchors.
    found = (
        _anchor_rows(documents)
        .repartition("gram")
        .sortWithinPartitions("gram", "context", "row", "at")
        .withColumn("n_equal", F.count("*").over(by_context))
        .withColumn("number", F.row_number().over(by_context.orderBy("row", "at")))
        .withColumn("differs", F.min("context").over(by_gram) != F.max("context").over(by_gram))
        .filter((F.col("n_equal") > 1) | F.col("differs"))
    )
    found = stored(found, "repeated_anchors")
    whole = found.filter("n_equal > 1").select(
        "row", (F.col("at") - F.col("before")).alias("first"), (F.col("at") + F.col("after")).alias("end")
    )
    needed = found.filter("differs and number = 1").select("gram", "row", "at", "before", "after")
    return whole.unionByName(_compared_contexts(_context_texts(needed, packed_text(documents))))


def _cut(documents: DataFrame, whole_characters: bool) -> DataFrame:
    """The columns of documents but text, as the struct `document`, with n_bytes, n_removed, n_spans and kept."""
    text = F.coalesce(F.col("text"), F.lit(""))
    others = [documents[c] for c in documents.columns if c != "text"]
    keyed = documents.select(F.xxhash64("doc_id", text).alias("row"), F.struct(*others).alias("document"), text.cast("binary").alias("text"))
    spans = repeated_spans(keyed.select("row", "text")).groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in portions(batches):
            out = []
            for packed, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                text = unpack(packed)
                parts, at, n_spans = [], 0, 0
                for first, end in sorted((s["first"], min(s["end"], len(text))) for s in own or []):
                    if first > at or not n_spans:
                        parts.append(text[at:first])
                        n_spans += 1
                    at = max(at, end)
                kept = b"".join([*parts, text[at:]])
                n_removed = len(text) - len(kept)
                out.append((len(text), n_removed, n_spans, kept.decode("utf-8", "ignore").encode() if whole_characters else kept))
            if out:
                kinds = [pa.int64()] * 3 + [pa.binary()]
                arrays = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["document", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = packed_text(keyed).join(spans, "row", "left").select("document", "packed", "spans")
    kinds = {"n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType(), "kept": T.BinaryType()}
    schema = T.StructType([joined.schema["document"], *(T.StructField(name, kind) for name, kind in kinds.items())])
    return joined.mapInArrow(remove, schema)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of PASSAGE bytes that also starts anywhere else in the corpus.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the remaining
    bytes). Strings are judged on the input, overlaps count, and none crosses from one text to the next. A missing
    text counts as empty; texts shorter than PASSAGE stay whole. Of repeated rows nothing is left if they are long
    enough, as all their strings occur twice. An empty table gives an empty result.
    """
    return _cut(documents, whole_characters=False).select("document.doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with all their columns and repeated passages cut out of their text.

    A character whose bytes are cut through is left out whole.
    """
    cut = _cut(documents, whole_characters=True)
    columns = [F.col("kept").cast("string").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns]
    return cut.select(*columns)
