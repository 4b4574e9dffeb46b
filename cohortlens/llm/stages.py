"""The corpus table, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.store import checkpoint_root, new_version_id
from cohortlens.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of some documents: doc_id, quality, toxic."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def new_stage_path(spark: SparkSession, name: str) -> str:
    """A folder nobody has used yet, under the shared folder named by spark.checkpoint.dir."""
    return os.path.join(checkpoint_root(spark), "cohortlens", "llm", name, new_version_id())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to the shared folder and return the written table.

    This cuts the lineage: what reads the result survives the loss of any executor without repeating the work
    behind df, and several readers share one evaluation of it.
    """
    path = new_stage_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(doc_id: Column, text: Column) -> Column:
    """Names a row by its id and text, also when the id is missing or shared; only repeated rows have the same key."""
    return F.struct(doc_id.alias("id"), F.xxhash64(doc_id, text).alias("hash"))


def without_copies(documents: DataFrame, key: Column, copies: DataFrame) -> DataFrame:
    """The documents without the rows that `copies` rejects, and one row of each set of repeated rows it keeps.

    `copies` has one entry (row, stays) for every row that belongs to a group, `row` being its `key`. Rows of
    documents that are not listed stay.
    """
    rows = stored(copies.groupBy("row").agg(F.max("stays").alias("stays"), F.count("*").alias("n_rows")), "copy_rows")
    repeated = stored(rows.filter("stays and n_rows > 1").select("row"), "repeated_rows")
    keyed = documents.select(F.struct(*documents.columns).alias("document"), key.alias("row"))
    single = keyed.join(rows.filter("not stays or n_rows > 1").select("row"), "row", "left_anti")
    first = keyed.join(repeated, "row", "left_semi").groupBy("row").agg(F.first("document").alias("document"))
    return single.select("document.*").unionByName(first.select("document.*"))


def portions(batches: Iterator[pa.RecordBatch], n_rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts at a time beside the batch itself."""
    for batch in batches:
        for at in range(0, len(batch), n_rows):
            yield batch.slice(at, n_rows)


def limit_batches(spark: SparkSession, n_rows: int = 500) -> None:
    """From now on, the session sends Python at most n_rows rows at a time; a lower limit that is already set stays.

    Executors hold several copies of each batch, so the usual 10,000 rows take much memory when they have whole texts.
    """
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(limit)) <= n_rows:
        spark.conf.set(limit, n_rows)


def packed_text(documents: DataFrame) -> DataFrame:
    """Compress texts for joins that move them: the last column, `text` (UTF-8 bytes), becomes `packed`."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in portions(batches):
            texts = pa.array([compress(t) for t in batch.columns[-1].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "packed"])

    fields = documents.schema.fields
    return documents.mapInArrow(pack, T.StructType([*fields[:-1], T.StructField("packed", T.BinaryType())]))
