"""Restartable ingestion, merge multiplicities and the incremental cohort cells."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql.functions import concat, expr, lit

from cohortlens.config import RAW_COLUMNS
from cohortlens.operators.cleaning import product_sales, valid_sales
from cohortlens.operators.cohorts import cohort_cells
from cohortlens.operators.feed_audit import duplicate_feed_files
from cohortlens.plans.incremental import IncrementalCohortCells, incremental_cohort_refresh
from cohortlens.plans.ingest import FeedIngest, merge_feed_into_lines, merge_surplus
from cohortlens.sources.tables import INVOICE_FEED_SCHEMA, INVOICE_LINES_SCHEMA, read_invoice_lines
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_keeps_the_larger_multiplicity(spark, tmp_path):
    # Invented rows: 'a' twice in the target and three times in the source, 'b' only in the target, 'c' only in
    # the source, and a row with NULLs on both sides.
    def line(inv, cust=None):
        return (inv, "10001", "MUG", 1, "1/1/2011 8:00", Decimal("1.00"), cust, "UK")

    target = spark.createDataFrame([line("a"), line("a"), line("b"), line("n")], INVOICE_LINES_SCHEMA)
    source = spark.createDataFrame(
        [("f", i, *line(inv)) for i, inv in enumerate(["a", "a", "a", "c", "n"])],
        "file_name string, line_no int, " + ", ".join("{} {}".format(f.name, f.dataType.simpleString()) for f in INVOICE_LINES_SCHEMA),
    )
    table = str(tmp_path / "lines")
    merged = Counter(r.invoice_no for r in merge_feed_into_lines(spark, target, source, table).collect())
    assert merged == {"a": 3, "b": 1, "c": 1, "n": 1}
    again = Counter(r.invoice_no for r in merge_feed_into_lines(spark, target, source, table).collect())
    assert again == merged


def feed_of_many_files(spark):
    """120 made-up files of one sale each; the last one is a copy of the first."""
    files = []
    for i in range(120):
        sale = "{},20001,MUG,2,1/5/2011 8:00,1.50,12345,Malta".format(500000 + i % 119)
        texts = [",".join(RAW_COLUMNS), sale]
        files += [(2 * i + n, "f{:03d}".format(i), dt.datetime(2011, 2, 1 + i // 24, i % 24), n + 1, "UTF-8", t.encode()) for n, t in enumerate(texts)]
    return spark.createDataFrame(files, INVOICE_FEED_SCHEMA)


def test_many_files_are_one_batch(spark, tmp_path):
    ingest = FeedIngest(spark, str(tmp_path / "ingest"))
    assert ingest.run(feed_of_many_files(spark)).count() == 119
    assert ingest.committed_batches().count() == 1 and ingest.ledger_rows().count() == 120


def test_loaded_batches_reach_the_cells_together(spark, tmp_path):
    lines = spark.createDataFrame([], INVOICE_LINES_SCHEMA)
    cells = incremental_cohort_refresh(spark, lines, feed_of_many_files(spark), str(tmp_path), files_per_batch=50)
    assert [tuple(r) for r in cells.collect()] == [(dt.date(2011, 1, 1), 0, 1, Decimal("357.00"))]
    (state,) = (tmp_path / "cells").iterdir()
    ledger = IncrementalCohortCells(spark, str(state)).ledger_rows()
    # The stored lines, then three batches of files at once.
    assert ledger.count() == 4 and ledger.select("part").distinct().count() == 2


def test_merge_moves_no_text_of_the_target(spark):
    lines = read_invoice_lines(spark, data_dir("sf0.001"))
    plan = merge_surplus(lines, lines.limit(5))._jdf.queryExecution().optimizedPlan().toString()
    counted = [line for line in plan.splitlines() if "Aggregate" in line and "sum(" in line]
    assert counted and not any("description" in line for line in counted)
