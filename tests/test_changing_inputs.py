"""Stored state follows its inputs, bad input stops a run, and a large customer is dealt over several tasks."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlens import runs
from cohortlens.config import ReportSettings, as_date
from cohortlens.functions.spread import join_spread
from cohortlens.operators import cleaning, cohorts, profiling
from cohortlens.plans.incremental import incremental_cohort_refresh
from cohortlens.plans.ingest import merge_feed_into_lines
from cohortlens.plans.reports import cohort_report_job
from cohortlens.sources.store import StoredTable
from cohortlens.sources.tables import INVOICE_LINES_SCHEMA, read_invoice_feed
from tests.conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def line(invoice, date="1/5/2011 8:00", customer="12345"):
    """A made-up sale."""
    return (invoice, "20001", "MUG", 2, date, Decimal("1.50"), customer, "Malta")


def test_refresh_and_merge_follow_changed_lines_and_cutoff(spark, tmp_path):
    feed = read_invoice_feed(spark, data_dir("sf0.001")).limit(0)
    before = spark.createDataFrame([line("a")], INVOICE_LINES_SCHEMA)
    after = spark.createDataFrame([line("a"), line("b", "7/1/2011 9:30")], INVOICE_LINES_SCHEMA)
    for lines, cutoff in ((before, "2011-12-01"), (after, "2011-12-01"), (after, "2011-06-01")):
        found = incremental_cohort_refresh(spark, lines, feed, str(tmp_path / "cells"), cutoff)
        assert rows(found) == rows(cohorts.cohort_cells(cleaning.product_sales(cleaning.valid_sales(lines), cutoff)))
    for lines in (before, after):
        assert rows(merge_feed_into_lines(spark, lines, before, str(tmp_path / "lines"))) == rows(lines)


def test_report_without_a_sale_before_the_cutoff_is_empty(spark, tmp_path):
    raw = spark.createDataFrame([line("a")], INVOICE_LINES_SCHEMA)
    early = ReportSettings(cutoff=as_date("2010-01-01"))
    assert cohort_report_job(spark, raw, str(tmp_path), early).count() == 0


def test_violations_stop_the_run(spark):
    valid = cleaning.valid_sales(spark.createDataFrame([line("a")], INVOICE_LINES_SCHEMA))
    assert tuple(profiling.assert_clean(valid).first()) == (0, 0)
    with pytest.raises(profiling.CleaningCheckFailed):
        profiling.assert_clean(valid.withColumn("quantity", F.lit(0)))


def test_loading_stores_the_quarantine(spark):
    path = data_dir("sf0.001")
    runs.load_invoice_csv(spark, path)
    stored = StoredTable(spark, runs.job_dir(spark, path, "feed_quarantine")).read()
    assert rows(stored) == rows(runs.quarantine_feed_lines(spark, path))


def test_job_folder_of_a_uri_does_not_depend_on_the_working_directory(spark, monkeypatch, tmp_path):
    here = runs.job_dir(spark, "s3a://shop/tables", "job")
    monkeypatch.chdir(tmp_path)
    assert runs.job_dir(spark, "s3a://shop/tables", "job") == here


def test_large_customer_is_dealt_over_several_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = spark.range(4000).select(F.lit("one").alias("customer_id"), F.col("id").cast("string").alias("invoice_no"))
        firsts = lines.groupBy("customer_id").agg(F.min("invoice_no").alias("first"))
        joined = join_spread(lines, firsts, "customer_id", ("invoice_no",), lines_per_share=100)
        per_task = joined.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in per_task) == 4000 and len(per_task) >= 6
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_lines_are_not_sorted_to_find_their_customer(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = spark.range(100).select(F.lit("one").alias("customer_id"), F.col("id").cast("string").alias("invoice_no"))
        firsts = lines.groupBy("customer_id").agg(F.min("invoice_no").alias("first"))
        joined = join_spread(lines, firsts, "customer_id", ("invoice_no",))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
