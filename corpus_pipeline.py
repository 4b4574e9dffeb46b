"""From a raw corpus to packed training sequences: filter, deduplicate in three ways, pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. `run` writes every stage's result as Parquet in the
cluster's shared folder and reads it again as the next stage's documents, so a lost executor never repeats an
earlier stage. All stages but the last return the columns of `documents`. Stages that read texts in Python limit the
session's batches, also for what it runs later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm import exact_dedup, near_duplicates, packing, repeated_passages, toxicity
from cohortlens.llm.queries import WORD_TOKENIZER
from cohortlens.llm.stages import limit_batches, read_documents, read_labels, stored
from cohortlens.llm.word_tokens import read_tokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    limit_batches(spark)
    return toxicity.drop_toxic(docs, read_labels(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    limit_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    limit_batches(spark)
    return repeated_passages.documents_without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    limit_batches(spark)
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return packing.pack_documents(docs, tokenizer, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline_" + name)
    return docs
