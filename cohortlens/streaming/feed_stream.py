"""Structured Streaming over the landing feed: valid lines, cohort cells and last purchases kept current.

Export files land as Parquet files of feed rows in a folder; `feed_stream` reads that folder as a stream, in the
order the files arrived. Late files (old invoice dates) are never dropped: there is no watermark, because a late
file must still change old cells.

- Valid lines and cohort cells are kept by `foreachBatch` sinks that commit through ledgers keyed by the
  micro-batch, so when the stream replays one after a restart nothing is applied twice. Progress is kept by line, not
  by export file: a file may arrive in pieces over several micro-batches, and every piece counts.
- A file sent again under another name is only known as a copy once it is complete, so copies are left out when the
  valid lines are read. Cohort cells need no such check: they rest on distinct sales, which a copy cannot add to.
- Last purchases are a stateful streaming aggregation (max per customer) whose state lives in the checkpoint;
  each micro-batch's updated rows are appended as a part, and the current value is the max over all parts, which a
  replayed micro-batch cannot change.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import ACTIVE, BLANK_CUSTOMER_IDS, CHURNED, as_date
from cohortlens.functions.dates import parse_invoice_ts
from cohortlens.operators.feed_audit import duplicate_feed_files
from cohortlens.plans.incremental import IncrementalCohortCells
from cohortlens.plans.ingest import QUARANTINE_SCHEMA, RAW_FEED_SCHEMA
from cohortlens.sources.feed import load_invoice_csv, parsed_lines
from cohortlens.sources.store import PartTable, new_version_id
from cohortlens.sources.tables import INVOICE_FEED_SCHEMA

STREAM_LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])

LAST_PURCHASE_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType()), T.StructField("last_visit_date", T.TimestampNTZType())]
)


def feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream of feed rows, oldest files first, with an explicit schema."""
    return (
        spark.readStream.schema(INVOICE_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def landed_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Everything landed so far, as a static table; used to look up the lines of earlier files."""
    return spark.read.schema(INVOICE_FEED_SCHEMA).option("recursiveFileLookup", "true").parquet(landing_dir)


def _run_to_end(stream: DataFrame, sink, checkpoint: str) -> None:
    """Process every file available now in micro-batches, then stop; a rerun resumes from the checkpoint."""
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class StreamedLines:
    """Parsed feed lines stored per micro-batch under root: loadable lines and the quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.raw = PartTable(spark, os.path.join(root, "raw"))
        self.quarantine = PartTable(spark, os.path.join(root, "quarantine"))
        self.ledger = PartTable(spark, os.path.join(root, "ledger"))

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's lines, unless the ledger shows that an earlier attempt already did."""
        taken = self.ledger.read_all(STREAM_LEDGER_SCHEMA)
        if taken.filter(F.col("batch_id") == batch_id).limit(1).count():
            return
        part = new_version_id()
        parsed = parsed_lines(batch)
        self.raw.write_part(parsed.filter(F.col("reason").isNull()).select(*RAW_FEED_SCHEMA.fieldNames()), part)
        rejected = parsed.filter(F.col("reason").isNotNull()).withColumnRenamed("text", "line")
        self.quarantine.write_part(rejected.select(*QUARANTINE_SCHEMA.fieldNames()), part)
        self.ledger.write_part(batch.sparkSession.createDataFrame([(batch_id,)], STREAM_LEDGER_SCHEMA).coalesce(1), part)

    def rows(self) -> DataFrame:
        """Loadable lines of all committed micro-batches."""
        return self.raw.read_parts(self.ledger.read_all(STREAM_LEDGER_SCHEMA).select("part"), RAW_FEED_SCHEMA)


def valid_with_lineage(stored: DataFrame) -> DataFrame:
    """The valid-sales rule over stored feed rows, keeping file_name and line_no."""
    customer = F.when(~F.col("customer_id").isin(*BLANK_CUSTOMER_IDS), F.col("customer_id"))
    kept = stored.withColumn("customer_id", customer).filter(
        F.col("customer_id").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    )
    return kept.select(
        "file_name",
        "line_no",
        "invoice_no",
        "stock_code",
        "description",
        F.col("quantity").cast("bigint").alias("quantity"),
        parse_invoice_ts(F.col("invoice_date")).alias("invoice_ts"),
        "unit_price",
        "customer_id",
        "country",
    )


def streaming_feed_to_valid(spark: SparkSession, stream: DataFrame, landing_dir: str, root: str) -> DataFrame:
    """Stream the feed into the stored raw table and return the current valid lines with lineage.

    Copies of earlier files contribute nothing; rejected lines go to the quarantine; a restart resumes from the
    checkpoint and the ledger.
    """
    lines = StreamedLines(spark, os.path.join(root, "lines"))
    _run_to_end(stream, lines.take, os.path.join(root, "checkpoint"))
    copies = duplicate_feed_files(landed_feed(spark, landing_dir)).select("file_name")
    return valid_with_lineage(lines.rows().join(copies, "file_name", "left_anti"))


def streaming_cohort_cells(spark: SparkSession, stream: DataFrame, root: str, cutoff: dt.date | str = dt.date(2011, 12, 1)) -> DataFrame:
    """Stream the feed and keep cohort cells current; late files rewrite the cohorts they change."""
    cells = IncrementalCohortCells(spark, os.path.join(root, "cells"), cutoff)

    def sink(batch: DataFrame, batch_id: int) -> None:
        cells.apply(load_invoice_csv(batch).drop("file_name", "line_no"), source="micro-batch:{}".format(batch_id))

    _run_to_end(stream, sink, os.path.join(root, "checkpoint"))
    return cells.current_cells().orderBy("cohort_month", "month_index")


def streaming_last_purchase(
    spark: SparkSession, stream: DataFrame, root: str, snapshot: dt.date | str = dt.date(2011, 12, 1), days: int = 90
) -> DataFrame:
    """Keep each customer's latest purchase with a stateful streaming max, and classify it at the snapshot.

    A re-sent file repeats lines already seen, so it cannot move a maximum; the aggregation needs no copy check.
    """
    parsed = parsed_lines(stream).filter(F.col("reason").isNull())
    valid = valid_with_lineage(parsed)
    latest = valid.groupBy("customer_id").agg(F.max("invoice_ts").alias("last_visit_date"))
    updates = PartTable(spark, os.path.join(root, "last_purchase"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        updates.write_part(batch.select("customer_id", "last_visit_date"), "{:012d}-{}".format(batch_id, new_version_id()))

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = updates.read_all(LAST_PURCHASE_SCHEMA).groupBy("customer_id").agg(F.max("last_visit_date").alias("last_visit_date"))
    snap = as_date(snapshot)
    since = F.datediff(F.lit(snap), F.to_date("last_visit_date")).cast("int")
    return current.select(
        "customer_id",
        "last_visit_date",
        F.lit(snap).alias("snapshot_date"),
        since.alias("days_since_last_purchase"),
        F.when(since > days, F.lit(CHURNED)).otherwise(F.lit(ACTIVE)).alias("customer_status"),
    )
