"""Exact deduplication by a tree of merges over sorted digest runs.

Every input partition is a run: its texts reduced to digests, one entry per distinct digest with the best row so far
and a count. Runs are merged in rounds. In each round the runs of FAN_IN neighbours are exchanged by digest, sorted
and merged, so a digest that fills a third of the corpus costs at most FAN_IN entries per merged run, never one task
that sees all its rows. After the last round one entry per distinct text is left, spread over the cluster by digest.
The winners then travel back along the runs to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stages import row_key, stored, without_copies

# Characters that do not count when texts are compared: space, tab, line feed, vertical tab, form feed, return.
IGNORED_CHARACTERS = " \t\n\x0b\x0c\r"

# Runs merged into one per round.
FAN_IN = 8


def _merged(entries: DataFrame, *keys: str) -> DataFrame:
    """One entry per key: the count of rows and the best row, the longest original text, then the smallest id and key.

    The digest is checked by a second hash and the byte length, so entries merge only when all three agree.
    """
    return entries.groupBy(*keys, "digest", "check", "n_bytes").agg(
        F.sum("n_rows").alias("n_rows"), F.min("best").alias("best")
    )


def _signed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    squeezed: Column = F.translate(text, IGNORED_CHARACTERS, "")
    rows = documents.select(
        F.col(id_column).alias("doc_id"),
        F.char_length(text).alias("n_chars"),
        squeezed.alias("squeezed"),
        row_key(F.col(id_column), text).alias("row"),
    )
    return rows.select(
        "doc_id",
        F.unhex(F.sha2("squeezed", 256)).alias("digest"),
        F.xxhash64("squeezed").alias("check"),
        F.octet_length("squeezed").alias("n_bytes"),
        F.struct((-F.col("n_chars")).alias("fewer_chars"), "row").alias("best"),
        F.spark_partition_id().alias("run"),
    )


def _grouped(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The signed rows, each with the key of the row that stays (`keep`) and the size of its group."""
    signed = stored(_signed(documents, id_column, text_column), "text_digests")
    leaves = _merged(signed.withColumn("n_rows", F.lit(1).cast("long")), "run")
    runs = (signed.agg(F.max("run")).first()[0] or 0) + 1
    merged = leaves
    while runs > 1:
        merged = _merged(merged.withColumn("run", F.floor(F.col("run") / FAN_IN)), "run")
        runs = -(-runs // FAN_IN)
    text_key = ["digest", "check", "n_bytes"]
    winners = merged.select(*text_key, F.col("best.row").alias("keep"), F.col("n_rows").alias("group_size"))
    winners_by_run = leaves.select("run", *text_key).join(winners, text_key)
    return signed.join(winners_by_run, ["run", *text_key])


def exact_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts that are equal once IGNORED_CHARACTERS are removed.

    Returns one row per input row: doc_id, keep_id (the row of the group that stays: the most code points, then the
    smallest id), group_size, kept, text_sha256 (of the compared text). A missing text counts as empty, and all
    empty texts form one group. Rows that repeat an id and text are each counted and reported alike; a missing id
    sorts first. An empty table gives an empty result. Other columns of the input are ignored.
    """
    return _grouped(documents, id_column, text_column).select(
        "doc_id",
        F.col("keep.id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep.id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns, also where ids are missing or repeated."""
    grouped = _grouped(documents, "doc_id", "text").filter("group_size > 1")
    copies = grouped.select(F.col("best.row").alias("row"), (F.col("best.row") == F.col("keep")).alias("stays"))
    return without_copies(documents, row_key(F.col("doc_id"), F.coalesce("text", F.lit(""))), copies)
