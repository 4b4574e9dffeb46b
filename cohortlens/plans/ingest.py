"""Ingesting export files from the landing feed into a stored raw table, and merging them into the line table.

`FeedIngest` appends files in arrival order and can be stopped and restarted at any point. All pending files make one
batch, so the number of passes over the feed does not grow with the number of files; a caller that wants smaller commits
can bound the files of a batch. Per batch it writes the loaded rows and the quarantined lines as parts named by a fresh batch id, then
appends one ledger row per file (loaded, or skipped as a copy of an earlier file). The ledger write is the commit:
readers take only parts whose batch the ledger names, so a batch cut short is never seen and its files are taken
again on restart under a new id. Nothing is overwritten or deleted.

A file may land in pieces. The ledger holds how many of its lines were there, so a file that has grown is taken again:
its new lines are added, and whether it is a copy is decided anew from all of its lines. The newest ledger row of a
file counts.

Copies are recognised against the fingerprints kept in the ledger, and confirmed line by line against the
original's lines in the feed, so only the new batch's files are fingerprinted on each run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import RAW_COLUMNS
from cohortlens.functions.digest import row_digest
from cohortlens.operators.feed_audit import confirm_copies, file_fingerprints
from cohortlens.sources.feed import decoded_lines, parsed_lines
from cohortlens.sources.store import PartTable, StoredTable, new_version_id
from cohortlens.sources.tables import INVOICE_LINES_SCHEMA

LOADED = "loaded"
COPY = "copy"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("first_file_name", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("fp1", T.LongType()),
        T.StructField("fp2", T.LongType()),
    ]
)

RAW_FEED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())] + list(INVOICE_LINES_SCHEMA.fields)
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


class FeedIngest:
    """Restartable, exactly-once loading of feed files into a stored raw table under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw = PartTable(spark, os.path.join(root, "raw"))
        self.quarantine = PartTable(spark, os.path.join(root, "quarantine"))
        self.ledger = PartTable(spark, os.path.join(root, "ledger"))

    # Reading ----------------------------------------------------------------------------------------------------

    def ledger_rows(self) -> DataFrame:
        """One row per file already taken: its status, fingerprint and the batch (`part`) that took it."""
        return self.ledger.read_all(LEDGER_SCHEMA)

    def file_states(self) -> DataFrame:
        """The newest ledger row of each file."""
        newest = self.ledger_rows().groupBy("file_name").agg(F.max_by(F.struct(*LEDGER_SCHEMA.fieldNames()), "part").alias("state"))
        return newest.select("state.*")

    def committed_batches(self) -> DataFrame:
        return self.ledger_rows().select("part").distinct()

    def stored_rows(self) -> DataFrame:
        """The stored raw table: loaded rows of committed batches, with file and line lineage."""
        return self._stored(self.raw, RAW_FEED_SCHEMA)

    def quarantined(self) -> DataFrame:
        return self._stored(self.quarantine, QUARANTINE_SCHEMA)

    def _stored(self, table: PartTable, schema: T.StructType) -> DataFrame:
        # A file loaded in part can turn out to be a copy once it is complete.
        copies = self.file_states().filter(F.col("status") == COPY).select("file_name")
        return table.read_parts(self.committed_batches(), schema).join(copies, "file_name", "left_anti").select(*schema.fieldNames())

    # Writing ----------------------------------------------------------------------------------------------------

    def pending_files(self, feed: DataFrame) -> DataFrame:
        """Files of the feed that are new or have more lines than before, with their arrival time.

        When a file has grown, those that were copies of it are taken again as well.
        """
        files = feed.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"), F.count("*").alias("n_now"))
        states = self.file_states().select("file_name", "status", "first_file_name", "n_lines")
        known = files.join(states, "file_name", "left")
        changed = known.filter(~F.col("n_now").eqNullSafe(F.col("n_lines")))
        grown = changed.filter("n_lines is not null").select(F.col("file_name").alias("first_file_name"))
        unsure = known.filter(F.col("status") == COPY).join(grown, "first_file_name", "left_semi")
        return changed.select("file_name", "arrived_at").unionByName(unsure.select("file_name", "arrived_at")).distinct()

    def _staged(self, df: DataFrame, batch: str, name: str) -> DataFrame:
        """df written once for the batch, so that all steps that read it agree."""
        path = os.path.join(self.root, "staging", batch, name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def next_batch(self, feed: DataFrame, batch: str, files_per_batch: int | None = None) -> DataFrame:
        """Names of all pending files, or of the next files_per_batch in arrival order."""
        pending = self.pending_files(feed)
        if files_per_batch is not None:
            pending = pending.orderBy("arrived_at", "file_name").limit(files_per_batch)
        return self._staged(pending.select("file_name"), batch, "files")

    def load_batch(self, feed: DataFrame, names: DataFrame, batch: str, history: DataFrame | None = None) -> None:
        """Load the files that `names` lists (one column, file_name) and commit them as one batch.

        `history` holds the lines of earlier files, where originals of copies are looked up; it defaults to feed.
        """
        history = feed if history is None else history
        batch_feed = feed.join(names, "file_name", "left_semi")
        lines = decoded_lines(batch_feed).select("file_name", "line_no", "arrived_at", "text")
        prints = self._staged(file_fingerprints(lines), batch, "fingerprints")

        # Candidates: earlier loaded files and earlier files of this batch with the same fingerprint.
        states = self.file_states()
        known = states.filter(F.col("status") == LOADED).join(names, "file_name", "left_anti").select("file_name", "arrived_at", "n_lines", "fp1", "fp2")
        pool = known.withColumn("new", F.lit(False)).unionByName(prints.withColumn("new", F.lit(True)))
        in_set = Window.partitionBy("n_lines", "fp1", "fp2").orderBy("arrived_at", "file_name")
        ranked = pool.withColumn("rank", F.row_number().over(in_set)).withColumn("first_file_name", F.first("file_name").over(in_set))
        candidates = ranked.filter(F.col("new") & (F.col("rank") > 1)).select("file_name", "first_file_name", "n_lines")
        originals = candidates.select(F.col("first_file_name").alias("file_name")).distinct()
        compare_lines = decoded_lines(history.join(originals, "file_name", "left_semi")).select("file_name", "line_no", "text")
        compare_lines = compare_lines.unionByName(lines.select("file_name", "line_no", "text").join(candidates.select("file_name"), "file_name", "left_semi"))
        copies = confirm_copies(candidates, compare_lines)

        status = prints.join(copies, "file_name", "left").select(
            "file_name",
            "arrived_at",
            F.when(F.col("first_file_name").isNotNull(), F.lit(COPY)).otherwise(F.lit(LOADED)).alias("status"),
            "first_file_name",
            F.col("n_lines").cast("bigint").alias("n_lines"),
            "fp1",
            "fp2",
        )
        # The ledger rows decide what is loaded.
        status = self._staged(status, batch, "status")

        loaded_feed = batch_feed.join(status.filter(F.col("status") == LOADED).select("file_name"), "file_name", "left_semi")
        parsed = parsed_lines(self._without_taken_lines(loaded_feed, names))
        self.raw.write_part(parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *RAW_COLUMNS), batch)
        self.quarantine.write_part(
            parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", F.col("text").alias("line")), batch
        )
        self.ledger.write_part(status.coalesce(1), batch)

    def _without_taken_lines(self, feed: DataFrame, names: DataFrame) -> DataFrame:
        """The lines that no committed batch holds yet; only files taken before have any."""
        parts = self.ledger_rows().join(names, "file_name", "left_semi").select("part").distinct()
        if parts.isEmpty():
            return feed
        taken = [t.read_parts(parts, s).select("file_name", "line_no") for t, s in ((self.raw, RAW_FEED_SCHEMA), (self.quarantine, QUARANTINE_SCHEMA))]
        return feed.join(taken[0].unionByName(taken[1]), ["file_name", "line_no"], "left_anti")

    def run(self, feed: DataFrame, files_per_batch: int | None = None, max_batches: int | None = None) -> DataFrame:
        """Take all pending files, and return the stored rows.

        They are one batch, unless files_per_batch asks for smaller ones; each batch reads the feed anew. With
        max_batches, later files are left for the next run.
        """
        done = 0
        while max_batches is None or done < max_batches:
            batch = new_version_id()
            names = self.next_batch(feed, batch, files_per_batch)
            if names.isEmpty():
                break
            self.load_batch(feed, names, batch)
            done += 1
            if files_per_batch is None:
                break
        return self.stored_rows()


def append_feed_files(spark: SparkSession, feed: DataFrame, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Append all pending feed files to the stored raw table under root and return it."""
    return FeedIngest(spark, root).run(feed, files_per_batch)


# Merging into the line table ------------------------------------------------------------------------------------


def merge_surplus(target: DataFrame, source: DataFrame) -> DataFrame:
    """Source rows beyond what the target already holds: per distinct row, max(0, source count - target count).

    Both sides are counted together in one grouping, by a digest of each row, so the target's rows are not moved. Partial
    aggregation counts equal rows before the shuffle, so a row repeated a third of all times travels as one count per
    task. The surplus copies are generated from the counts and the source's distinct rows.
    """
    cols = list(RAW_COLUMNS)
    row = row_digest(cols).alias("__row")
    marked = source.select(row, F.lit(1).alias("__extra")).unionByName(target.select(row, F.lit(-1).alias("__extra")))
    counts = marked.groupBy("__row").agg(F.sum("__extra").alias("__extra")).filter(F.col("__extra") > 0)
    surplus = source.select(*cols).distinct().select(*cols, row).join(counts, "__row")
    return surplus.select(*cols, F.explode(F.sequence(F.lit(1), F.col("__extra").cast("int"))).alias("__copy")).select(*cols)


def merge_feed_into_lines(spark: SparkSession, target: DataFrame, source: DataFrame, table_dir: str) -> DataFrame:
    """Merge source rows into the line table and store the merged table at table_dir, in one commit.

    Each distinct row ends up max(target count, source count) times: lines already present are not added again, new
    lines are, and the target's own repeated rows stay. The target is read as it is now on every run, so later changes
    to it show, and a second merge of the same source stores the same rows.
    """
    merged = target.select(*RAW_COLUMNS).unionByName(merge_surplus(target, source))
    return StoredTable(spark, table_dir).write(merged, note="merge")
