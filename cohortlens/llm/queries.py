"""The corpus operators applied to a folder of stored tables, each over whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    byte_pairs,
    exact_dedup,
    licence_scan,
    line_cleaning,
    line_templates,
    near_duplicates,
    packing,
    repeated_passages,
    sketch_duplicates,
    token_files,
    toxicity,
)
from cohortlens.llm.stages import new_stage_path, read_documents, read_labels
from cohortlens.llm.word_tokens import read_tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def _tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token file, read it back, and list each document's place, length and checksum."""
    path = new_stage_path(spark, "token_file")
    token_files.write_token_file(read_documents(spark, data_dir), path, _tokenizer(BYTE_TOKENIZER), end_id=0)
    tokens = token_files.read_token_file(spark, path)
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, and the document of the group that stays."""
    return exact_dedup.exact_groups(read_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_documents(spark, data_dir), _tokenizer(WORD_TOKENIZER), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of each document's byte-pair ids and of the text decoded from them."""
    coded = byte_pairs.encode_and_decode(read_documents(spark, data_dir), _tokenizer(BYTE_TOKENIZER))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether it stays after line cleaning."""
    return line_cleaning.clean_lines(read_documents(spark, data_dir)).drop("cleaned_text")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licence_scan.scan_licences(read_documents(spark, data_dir))


def recurring_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to templates shared by many documents, and a checksum of what stays."""
    cleaned = line_templates.drop_recurring_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, by a classifier that never saw the labels of the held-out fifth."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    model, thresholds = toxicity.fit_toxicity(documents, read_labels(spark, data_dir))
    scored = toxicity.score_toxicity(documents, model, thresholds)
    return scored.select(
        "doc_id",
        toxicity.is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses to passages of 200 bytes that also occur elsewhere, and a checksum of what stays."""
    removed = repeated_passages.remove_repeated_passages(read_documents(spark, data_dir))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of similar texts and its number of similar documents."""
    return near_duplicates.similarity_classes(read_documents(spark, data_dir))


def sketched_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of shingles and the smallest document that links of 85 % similarity lead to."""
    return sketch_duplicates.sketch_duplicates(read_documents(spark, data_dir))
