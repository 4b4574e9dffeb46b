"""Keeping the stored cohort cells current as new invoice lines arrive, recomputing only what changed.

State under `root`, all as immutable parts committed by one ledger row per applied batch:

- sales: distinct product sales, partitioned by invoice_month, so deduplicating a new batch reads only the
  months it touches;
- spend: per-batch additions to each customer's monthly spend (spend is additive over distinct sales);
- cells: the cell rows of the cohorts a batch rewrote;
- ledger: per batch, the sources it applied (for example batches of loaded feed files), one row each, and the cohorts
  it rewrote.

A batch finds its genuinely new sales, adds their spend, and works out which cohorts change: the cohorts its
customers belonged to and the cohorts they belong to now (a late first sale moves a customer to an earlier
cohort). Only those cohorts are recomputed and written. Reading takes, per cohort, the rows of the newest batch
that rewrote it.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import as_date
from cohortlens.functions.dates import months_apart
from cohortlens.operators.cleaning import SALE_KEY, product_sales, valid_sales
from cohortlens.sources.store import PartTable, new_version_id

SALES_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("line_total", T.DecimalType(18, 2)),
        T.StructField("invoice_month", T.DateType()),
    ]
)

SPEND_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("invoice_month", T.DateType()),
        T.StructField("spend", T.DecimalType(18, 2)),
    ]
)

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("cohort_month", T.DateType()),
        T.StructField("month_index", T.IntegerType()),
        T.StructField("active_customers", T.LongType()),
        T.StructField("revenue", T.DecimalType(18, 2)),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("cohorts", T.ArrayType(T.DateType())),
    ]
)


class IncrementalCohortCells:
    """Stored cohort cells under root, updated batch by batch of new raw invoice lines."""

    def __init__(self, spark: SparkSession, root: str, cutoff: dt.date | str = dt.date(2011, 12, 1)):
        self.spark = spark
        self.root = root
        self.cutoff = as_date(cutoff)
        self.sales = PartTable(spark, os.path.join(root, "sales"))
        self.spend = PartTable(spark, os.path.join(root, "spend"))
        self.cells = PartTable(spark, os.path.join(root, "cells"))
        self.ledger = PartTable(spark, os.path.join(root, "ledger"))

    # Reading ----------------------------------------------------------------------------------------------------

    def ledger_rows(self) -> DataFrame:
        return self.ledger.read_all(LEDGER_SCHEMA)

    def applied_sources(self) -> DataFrame:
        """Sources already applied (one row each)."""
        return self.ledger_rows().select("source").distinct()

    def _committed(self) -> DataFrame:
        return self.ledger_rows().select("part").distinct()

    def current_spend(self) -> DataFrame:
        """Each customer's spend per month: the sum of all committed additions."""
        parts = self.spend.read_parts(self._committed(), SPEND_SCHEMA)
        return parts.groupBy("customer_id", "invoice_month").agg(F.sum("spend").cast("decimal(18,2)").alias("spend"))

    def current_cells(self) -> DataFrame:
        """Per cohort, the cell rows written by the newest batch that rewrote it."""
        rewrites = self.ledger_rows().select("part", F.explode("cohorts").alias("cohort_month"))
        newest = rewrites.groupBy("cohort_month").agg(F.max("part").alias("part"))
        cells = self.cells.read_all(CELLS_SCHEMA)
        return cells.join(newest, ["part", "cohort_month"]).select(*CELLS_SCHEMA.fieldNames())

    # Applying a batch -------------------------------------------------------------------------------------------

    def _fresh_sales(self, candidates: DataFrame, part: str) -> DataFrame:
        """The candidates that no committed batch holds."""
        if self._committed().isEmpty():
            return candidates
        staged = os.path.join(self.root, "staging", part, "candidates")
        candidates.write.mode("errorifexists").parquet(staged)
        candidates = self.spark.read.schema(SALES_SCHEMA).parquet(staged)
        # Compare with stored sales of the touched months only (partition pruning on invoice_month).
        months = candidates.select("invoice_month").distinct()
        stored = self.sales.read_parts(self._committed(), SALES_SCHEMA).join(F.broadcast(months), "invoice_month", "left_semi")
        return candidates.join(stored, [candidates[c].eqNullSafe(stored[c]) for c in SALE_KEY], "left_anti")

    def apply(self, raw: DataFrame, source: str | Sequence[str]) -> str | None:
        """Apply new raw invoice lines, labelled `source`; a source already in the ledger is skipped.

        Lines of several sources are applied and committed together; then none of them may be in the ledger yet.
        """
        sources = [source] if isinstance(source, str) else list(source)
        if not self.applied_sources().filter(F.col("source").isin(sources)).isEmpty():
            return None
        part = new_version_id()
        candidates = product_sales(valid_sales(raw), self.cutoff).select(*SALES_SCHEMA.fieldNames())
        # The part counts only once the ledger names it, so it can be written first and read back.
        self.sales.write_part(self._fresh_sales(candidates, part), part, partition_by=("invoice_month",))
        fresh = self.sales.read_part(part, SALES_SCHEMA)

        delta = fresh.groupBy("customer_id", "invoice_month").agg(F.sum("line_total").cast("decimal(18,2)").alias("spend"))
        self.spend.write_part(delta, part)
        delta = self.spend.read_part(part, SPEND_SCHEMA)
        before = self.current_spend()
        touched = delta.select("customer_id").distinct()
        old_cohort = before.join(touched, "customer_id", "left_semi").groupBy("customer_id").agg(F.min("invoice_month").alias("cohort_month"))
        after = before.unionByName(delta).groupBy("customer_id", "invoice_month").agg(F.sum("spend").cast("decimal(18,2)").alias("spend"))
        after = after.withColumn("cohort_month", F.min("invoice_month").over(Window.partitionBy("customer_id")))
        new_cohort = after.join(touched, "customer_id", "left_semi").select("customer_id", "cohort_month").distinct()
        affected = old_cohort.select("cohort_month").union(new_cohort.select("cohort_month")).distinct()
        cells = (
            after.join(F.broadcast(affected), "cohort_month", "left_semi")
            .withColumn("month_index", months_apart(F.col("invoice_month"), F.col("cohort_month")))
            .groupBy("cohort_month", "month_index")
            .agg(F.count("*").alias("active_customers"), F.sum("spend").cast("decimal(18,2)").alias("revenue"))
        )

        self.cells.write_part(cells, part)
        cohort_list = affected.agg(F.collect_list("cohort_month").alias("cohorts"))
        names = F.explode(F.array(*[F.lit(s) for s in sources]))
        entry = cohort_list.select(names.alias("source"), F.coalesce("cohorts", F.array().cast("array<date>")).alias("cohorts"))
        self.ledger.write_part(entry.coalesce(1), part)
        return part


def incremental_cohort_refresh(
    spark: SparkSession,
    lines: DataFrame,
    feed: DataFrame,
    root: str,
    cutoff: dt.date | str = dt.date(2011, 12, 1),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stored cohort cells over the stored invoice lines plus every feed file loaded so far.

    The state belongs to one cutoff and one content of the stored lines: when either changes, cells are built anew
    beside the old ones. Within a state the stored lines are applied once; feed files are loaded through `FeedIngest`
    (copies skipped, each file once), and all committed feed batches not yet applied to the cells are applied together.
    Stopping anywhere and running again finishes the work without applying anything twice.
    """
    from cohortlens.plans.ingest import RAW_FEED_SCHEMA, FeedIngest

    content = lines.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)")).alias("h")).first()
    state = "cutoff={}-lines={}-{}".format(as_date(cutoff), content["n"], content["h"])
    cells = IncrementalCohortCells(spark, os.path.join(root, "cells", state), cutoff)
    cells.apply(lines, source="stored-lines")
    ingest = FeedIngest(spark, os.path.join(root, "feed"))
    ingest.run(feed, files_per_batch)
    loaded = ingest.committed_batches()
    pending = loaded.join(
        cells.applied_sources().select(F.regexp_replace("source", "^feed:", "").alias("part")), "part", "left_anti"
    )
    # Batch ids are metadata: one per loaded batch of files.
    parts = [row["part"] for row in pending.orderBy("part").collect()]
    if parts:
        rows = ingest.raw.read_parts(spark.createDataFrame([(part,) for part in parts], "part string"), RAW_FEED_SCHEMA)
        cells.apply(rows.drop("file_name", "line_no"), source=["feed:" + part for part in parts])
    return cells.current_cells().orderBy("cohort_month", "month_index")
