"""Packing documents into training sequences of a fixed length, balanced by attention cost.

Each task packs the documents of its own partition, so no text or token crosses the network. Documents longer than a
sequence fill whole sequences first. The remainders are placed in descending order, each in the sequence with the
lowest estimated cost that still has room, where a document of n tokens costs n + n * n / QUADRATIC_TOKENS: the
linear layers plus attention within the document. A remainder that fits none of the cheapest sequences whole is cut,
so a window of documents leaves less than one sequence of padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.word_tokens import loaded_tokenizer

# Document length at which attention costs as much as the linear layers.
QUADRATIC_TOKENS = 4096

# Cheapest sequences that are tried for a whole document before it is cut.
TRIED = 8

# Tokens that a task holds and packs at a time.
WINDOW_TOKENS = 1 << 24

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def attention_cost(n_tokens: int) -> float:
    return n_tokens + n_tokens * n_tokens / QUADRATIC_TOKENS


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places documents of the given lengths; returns pieces (document, start, length, sequence, offset).

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every token lies in exactly one piece.
    """
    pieces, rest, sequence = [], [], 0
    for document, n in enumerate(lengths):
        whole = n - n % capacity
        for start in range(0, whole, capacity):
            pieces.append((document, start, capacity, sequence, 0))
            sequence += 1
        if n > whole:
            rest.append((n - whole, document, whole))
    n_open = -(-sum(n for n, _, _ in rest) // capacity)
    open_sequences = [(0.0, sequence + i, 0) for i in range(n_open)]  # cost, sequence, tokens so far: a heap
    for n, document, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        while n:
            tried = [heapq.heappop(open_sequences) for _ in range(min(TRIED, len(open_sequences)))]
            chosen = next((x for x in tried if capacity - x[2] >= n), tried[0])
            for x in tried:
                if x is not chosen:
                    heapq.heappush(open_sequences, x)
            cost, number, used = chosen
            length = min(n, capacity - used)
            pieces.append((document, start, length, number, used))
            if used + length < capacity:
                heapq.heappush(open_sequences, (cost + attention_cost(length), number, used + length))
            n, start = n - length, start + length
    return pieces


def _packed(ids: list[int | None], tokens: list[np.ndarray], capacity: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    pieces = pack_lengths([len(t) for t in tokens], capacity)
    document, start, length, sequence, offset = (list(x) for x in zip(*pieces, strict=True))
    columns = {
        "doc_id": pa.array([ids[d] for d in document], pa.int64()),
        "start": pa.array(start, pa.int64()),
        "length": pa.array(length, pa.int64()),
        "doc_tokens": pa.array([len(tokens[d]) for d in document], pa.int64()),
        "sequence_id": pa.array([first_sequence + s for s in sequence], pa.int64()),
        "offset": pa.array(offset, pa.int64()),
        "ids": pa.array([tokens[d][s : s + n].astype("<u4").tobytes() for d, s, n, _, _ in pieces], pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns), max(sequence) + 1


def pack_documents(documents: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Encode whole texts, end each with end_id, and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece of a document: doc_id, start (tokens of the document before it), length, doc_tokens,
    sequence_id, offset in the sequence, ids (little-endian unsigned 32-bit). A missing or empty text is a document
    of one token, end_id. Repeated rows are packed as separate documents; a missing doc_id stays missing. An empty
    table gives no pieces. Sequence numbers are unique over the table, not consecutive.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded_tokenizer(tokenizer_json)
        first_sequence = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = np.frombuffer(tokenizer.encode(text), tokenizer.dtype)
                ids.append(doc_id)
                tokens.append(np.append(own, tokenizer.dtype.type(end_id)))
                held += len(own) + 1
                if held >= WINDOW_TOKENS:
                    packed, n_sequences = _packed(ids, tokens, capacity, first_sequence)
                    yield packed
                    first_sequence, ids, tokens, held = first_sequence + n_sequences, [], [], 0
        if ids:
            yield _packed(ids, tokens, capacity, first_sequence)[0]

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
