"""Ready-made reports over a folder of stored tables, with the monthly report's default settings.

Each function takes a SparkSession and the folder that holds `invoice_lines.parquet` (and, where needed,
`invoice_feed.parquet` and `report_dates.parquet`) and returns a lazy DataFrame. The operators underneath take
DataFrames and explicit parameters; these functions only wire the stored tables to them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT_SETTINGS as D
from cohortlens.operators import approx, churn, cleaning, cohorts, feed_audit, insights, lifecycle, profiling, returns, revenue
from cohortlens.plans import churn_forecast, customer_jobs, incremental, ingest, reports, restatement
from cohortlens.sources import feed
from cohortlens.sources.store import checkpoint_root, save_stage
from cohortlens.sources.tables import read_invoice_feed, read_invoice_lines, read_report_dates


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_invoice_lines(spark, data_dir)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_sales(_raw(spark, data_dir))


def _sales(spark: SparkSession, data_dir: str, cutoff=D.cutoff) -> DataFrame:
    return cleaning.product_sales(_valid(spark, data_dir), cutoff)


def _cells(spark: SparkSession, data_dir: str, cutoff=D.cutoff) -> DataFrame:
    return cohorts.cohort_cells(_sales(spark, data_dir, cutoff))


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Where a job stores its outputs: under spark.checkpoint.dir, one folder per job and input folder."""
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "cohortlens", job, key)


def _status(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_status(_valid(spark, data_dir), D.snapshot, D.churn_days)


# Cleaning -------------------------------------------------------------------------------------------------------


def nullify_blank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.nullify_blank_customers(_raw(spark, data_dir))


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid stage and return it as stored."""
    return save_stage(spark, _valid(spark, data_dir), job_dir(spark, data_dir, "valid_sales"))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product sales and return them as stored."""
    return save_stage(spark, _sales(spark, data_dir), job_dir(spark, data_dir, "product_sales"))


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.enrich_lines(_sales(spark, data_dir))


def clean_by_length_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_by_length_rules(_raw(spark, data_dir))


# Cohorts --------------------------------------------------------------------------------------------------------


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customer_cohorts(_sales(spark, data_dir))


def cohort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_lines(_sales(spark, data_dir))


def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customer_monthly_spend(_sales(spark, data_dir))


def cohort_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cells(spark, data_dir)


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.first_purchases(_raw(spark, data_dir))


def lines_since_cohort_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.lines_since_cohort_start(_raw(spark, data_dir))


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customer_timeline(_raw(spark, data_dir))


def calendar_month_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.calendar_month_offset(_sales(spark, data_dir))


def retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_counts_from_cells(_cells(spark, data_dir), D.periods)


def retention_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_pct_from_cells(_cells(spark, data_dir), D.periods)


# Revenue --------------------------------------------------------------------------------------------------------


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.cohort_revenue_from_cells(_cells(spark, data_dir))


def revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_matrix_from_cells(_cells(spark, data_dir), D.periods)


def arpu_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.arpu_matrix_from_cells(_cells(spark, data_dir), D.periods)


def nrr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.nrr_matrix_from_cells(_cells(spark, data_dir), D.periods)


# Churn ----------------------------------------------------------------------------------------------------------


def churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _status(spark, data_dir)


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.churn_summary(_status(spark, data_dir))


def cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.cohort_churn(cohorts.customer_cohorts(_sales(spark, data_dir)), _status(spark, data_dir))


def cohort_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.cohort_health(cohort_churn(spark, data_dir), D.snapshot, D.churn_days)


# Insights -------------------------------------------------------------------------------------------------------


def arpu_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.arpu_growth_from_cells(_cells(spark, data_dir))


def revenue_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.revenue_recovery_from_spend(cohorts.customer_monthly_spend(_sales(spark, data_dir)))


def negative_churn_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.negative_churn_months_from_cells(_cells(spark, data_dir), 100)


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.cohort_ltv_from_cells(_cells(spark, data_dir))


def retention_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = _sales(spark, data_dir)
    return insights.retention_vs_peers_from_cells(cohorts.cohort_cells(sales), cohorts.customer_cohorts(sales), D.cutoff)


def refund_adjusted_nrr(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.refund_adjusted_nrr(_sales(spark, data_dir), returns.product_returns(_raw(spark, data_dir), D.cutoff))


# Lifecycle ------------------------------------------------------------------------------------------------------


def customer_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.customer_reactivation(_valid(spark, data_dir), D.cutoff, D.snapshot, D.churn_days)


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.repeat_purchase_curve(_sales(spark, data_dir), D.cutoff)


def entry_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.entry_products(_sales(spark, data_dir), D.cutoff, D.churn_days)


# Approximate ----------------------------------------------------------------------------------------------------


def approx_retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_retention_counts(_valid(spark, data_dir), D.cutoff)


def approx_unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unique_orders(_valid(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_spend_quantiles(cohorts.customer_monthly_spend(_sales(spark, data_dir)))


# Profiling ------------------------------------------------------------------------------------------------------


def cancelled_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cancelled_invoices(_raw(spark, data_dir))


def invoices_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.invoices_containing(_raw(spark, data_dir))


def non_numeric_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.non_numeric_invoices(_raw(spark, data_dir))


def overlong_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.overlong_invoices(_raw(spark, data_dir))


def invoice_hex_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.invoice_hex_preview(_raw(spark, data_dir))


def invoice_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.invoice_length_histogram(_raw(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    valid = cleaning.valid_sales(raw)
    return profiling.stage_row_counts(raw, valid, cleaning.product_sales(valid, D.cutoff))


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unique_orders(_raw(spark, data_dir))


def lines_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.lines_per_invoice(_raw(spark, data_dir))


def duplicate_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_group_count(_raw(spark, data_dir))


def stock_code_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.stock_code_length_histogram(_raw(spark, data_dir))


def distinct_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_product_count(_raw(spark, data_dir))


def conflicting_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.conflicting_descriptions(_raw(spark, data_dir))


def single_char_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.single_char_stock_codes(_raw(spark, data_dir))


def irregular_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.irregular_stock_codes(_raw(spark, data_dir))


def price_quantity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.price_quantity_bounds(_raw(spark, data_dir))


def zero_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.zero_price_lines(_raw(spark, data_dir))


def zero_price_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.zero_price_descriptions(_raw(spark, data_dir))


def bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.bad_records(_raw(spark, data_dir))


def clean_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.clean_record_count(_raw(spark, data_dir))


def least_active_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.least_active_customer(_raw(spark, data_dir))


def min_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.min_customer_id(_raw(spark, data_dir))


def anonymous_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.anonymous_lines(_raw(spark, data_dir))


def invalid_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.invalid_customer_count(_raw(spark, data_dir))


def non_product_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.non_product_codes(_valid(spark, data_dir))


def duplicate_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_line_groups(_valid(spark, data_dir))


def cleaning_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two violation counts; fails when one is not zero."""
    return profiling.assert_clean(_valid(spark, data_dir))


# Feed -----------------------------------------------------------------------------------------------------------


def load_invoice_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loadable lines; the others are stored in the quarantine by the same run."""
    lines = read_invoice_feed(spark, data_dir)
    save_stage(spark, feed.quarantine_feed_lines(lines), job_dir(spark, data_dir, "feed_quarantine"))
    return feed.load_invoice_csv(lines)


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.quarantine_feed_lines(read_invoice_feed(spark, data_dir))


def duplicate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_audit.duplicate_feed_files(read_invoice_feed(spark, data_dir))


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_audit.feed_arrival_lag(read_invoice_feed(spark, data_dir))


# Jobs -----------------------------------------------------------------------------------------------------------


def cohort_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_report_job(spark, _raw(spark, data_dir), job_dir(spark, data_dir, "cohort_report"), D)


def churn_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_report_job(spark, _raw(spark, data_dir), job_dir(spark, data_dir, "churn_report"), D)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.data_quality_report(spark, _raw(spark, data_dir), job_dir(spark, data_dir, "data_quality"), D)


def match_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_jobs.match_returns_job(spark, _raw(spark, data_dir), job_dir(spark, data_dir, "returns"), D.cutoff)


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_jobs.customer_segments_job(spark, _raw(spark, data_dir), job_dir(spark, data_dir, "segments"), D.cutoff)


def churn_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_forecast.churn_forecast_job(spark, _raw(spark, data_dir), job_dir(spark, data_dir, "churn_forecast"), days=D.churn_days)


def report_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored report setting as published at its cutoff and as it is now, with all export files."""
    arrived = feed.parsed_lines(read_invoice_feed(spark, data_dir)).filter("reason is null")
    sales = restatement.known_sales(_raw(spark, data_dir), arrived)
    restated = restatement.restated_cells(sales, read_report_dates(spark, data_dir))
    return save_stage(spark, restated, job_dir(spark, data_dir, "restatement"))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.publish_views(spark, _raw(spark, data_dir), D)


def report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_series(_valid(spark, data_dir), read_report_dates(spark, data_dir))


def churn_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_series(_valid(spark, data_dir), read_report_dates(spark, data_dir))


# Ingestion ------------------------------------------------------------------------------------------------------


def append_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.append_feed_files(spark, read_invoice_feed(spark, data_dir), job_dir(spark, data_dir, "feed_ingest"))


def merge_feed_into_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    loaded = append_feed_files(spark, data_dir)
    table_dir = os.path.join(job_dir(spark, data_dir, "line_table"), "invoice_lines")
    return ingest.merge_feed_into_lines(spark, _raw(spark, data_dir), loaded, table_dir)


def incremental_cohort_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.incremental_cohort_refresh(
        spark, _raw(spark, data_dir), read_invoice_feed(spark, data_dir), job_dir(spark, data_dir, "incremental_cells"), D.cutoff
    )
