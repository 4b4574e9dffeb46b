"""Token files: the ids of a corpus in document order, entropy-coded in independent blocks.

A token file is a folder with two Parquet tables. `frequencies` holds the one table of symbol frequencies that all
blocks share. `blocks` holds one row per block: the encoded ids of consecutive whole documents, the documents' ids
and lengths, checkpoints inside the block, the position of its first token in the corpus, and a checksum. Blocks
decode independently, in any order and in parallel.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.range_coding import EncodedBlock, FrequencyTable, decode, encode
from cohortlens.llm.word_tokens import loaded_tokenizer

# A block ends with the document that brings it to this many tokens.
BLOCK_TOKENS = 1 << 20

BLOCKS = (
    "first_token long, n_tokens long, doc_ids binary, has_id binary, doc_tokens binary, words binary, states binary, "
    "positions binary, steps_between int, checksum long"
)
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def _encoded_documents(documents: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded_tokenizer(tokenizer_json)
        end = np.array([end_id], tokenizer.dtype).tobytes()
        for batch in batches:
            ids = [tokenizer.encode(text) + end for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode_texts, "doc_id long, ids binary")


def _blocks(rows: Iterable[tuple[int | None, bytes]], first_token: int, table: FrequencyTable, dtype: np.dtype) -> Iterator[tuple]:
    held: list[tuple[int | None, np.ndarray]] = []
    n_held = 0

    def block() -> tuple:
        symbols = np.concatenate([ids for _, ids in held])
        coded = encode(symbols, table)
        numbers = np.array([doc_id or 0 for doc_id, _ in held], "<i8")
        return (
            first_token,
            len(symbols),
            numbers.tobytes(),
            np.array([doc_id is not None for doc_id, _ in held], bool).tobytes(),
            np.array([len(ids) for _, ids in held], "<i8").tobytes(),
            coded.words.tobytes(),
            coded.states.astype("<u8").tobytes(),
            coded.positions.astype("<i8").tobytes(),
            coded.steps_between,
            zlib.crc32(symbols.astype("<u4").tobytes()),
        )

    for doc_id, ids in rows:
        held.append((doc_id, np.frombuffer(ids, dtype)))
        n_held += len(held[-1][1])
        if n_held >= BLOCK_TOKENS:
            yield block()
            first_token, held, n_held = first_token + n_held, [], 0
    if held:
        yield block()


def write_token_file(documents: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode whole texts, end each with end_id, and write them to a new token file in ascending doc_id order.

    A missing text counts as empty; a missing doc_id comes first; repeated rows are written as often as they occur,
    in the order of their tokens. Texts are encoded once: the ids are dealt out by ranges of doc_id, and that one
    exchange feeds both the count of symbols and the writing of blocks.
    """
    spark = documents.sparkSession
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n_ranges for i in range(1, n_ranges)]
    bounds = documents.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", shares, 0.1 / n_ranges)
    tokenizer = loaded_tokenizer(tokenizer_json)
    dtype, n_symbols = tokenizer.dtype, max(end_id + 1, tokenizer.tokenizer.get_vocab_size())

    def range_of(doc_id: int | None) -> int:
        return 0 if doc_id is None else bisect_right(bounds, doc_id)

    ranged = _encoded_documents(documents, tokenizer_json, end_id).rdd.map(lambda r: (r[0], bytes(r[1]))).partitionBy(n_ranges, range_of)

    def counted(number: int, rows: Iterator[tuple[int | None, bytes]]) -> Iterator[tuple[dict[int, int], np.ndarray]]:
        counts = np.zeros(n_symbols, np.int64)
        for _, ids in rows:
            symbols = np.frombuffer(ids, dtype)
            if len(symbols) > n_symbols:
                counts += np.bincount(symbols, minlength=n_symbols)
            else:
                np.add.at(counts, symbols, 1)
        yield {number: int(counts.sum())}, counts

    totals, counts = ranged.mapPartitionsWithIndex(counted).treeReduce(lambda a, b: (a[0] | b[0], a[1] + b[1]))
    first_tokens, n_before = {}, 0
    for number in sorted(totals):
        first_tokens[number] = n_before
        n_before += totals[number]
    frequencies = FrequencyTable.from_counts(counts).frequencies

    def written(number: int, rows: Iterator[tuple[int | None, bytes]]) -> Iterator[tuple]:
        ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1]))
        return _blocks(ordered, first_tokens[number], FrequencyTable(frequencies), dtype)

    spark.createDataFrame([(frequencies.astype("<u4").tobytes(),)], "frequencies binary").coalesce(1).write.parquet(os.path.join(path, "frequencies"))
    spark.createDataFrame(ranged.mapPartitionsWithIndex(written), BLOCKS).write.parquet(os.path.join(path, "blocks"))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (tokens of all documents before it), n_tokens, ids (unsigned 32-bit).

    Fails on a block whose ids do not match its checksum.
    """
    row = spark.read.schema("frequencies binary").parquet(os.path.join(path, "frequencies")).first()
    frequencies = np.frombuffer(row["frequencies"], "<u4")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                positions = np.frombuffer(row["positions"], "<i8")
                states = np.frombuffer(row["states"], "<u8").reshape(len(positions), -1)
                words = np.frombuffer(row["words"], "<u4")
                ids = decode(EncodedBlock(row["n_tokens"], words, states, positions, row["steps_between"]), table).astype("<u4")
                if zlib.crc32(ids.tobytes()) != row["checksum"]:
                    raise ValueError("the block at token {} is damaged".format(row["first_token"]))
                lengths = np.frombuffer(row["doc_tokens"], "<i8")
                ends = np.cumsum(lengths)
                missing = ~np.frombuffer(row["has_id"], bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(row["doc_ids"], "<i8"), pa.int64(), mask=missing),
                        pa.array(row["first_token"] + ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, lengths, strict=True)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return spark.read.schema(BLOCKS).parquet(os.path.join(path, "blocks")).mapInArrow(decoded, TOKENS)
