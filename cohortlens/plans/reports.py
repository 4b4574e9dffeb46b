"""Report jobs: raw lines to stored stages and stored results, rerunnable and restartable.

Each job writes its stages through `StoredTable`, so a rerun commits new versions and readers never see a half
written output. Stored stages are read back before the next step, which cuts the lineage: a lost executor
recomputes from the last stored stage, not from the raw scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.config import ACTIVE, CHURNED, DEFAULT_SETTINGS, ReportSettings
from cohortlens.functions.dates import months_apart
from cohortlens.functions.exact import percent
from cohortlens.operators import churn, cleaning, cohorts, profiling, revenue
from cohortlens.sources.store import store

# Monthly cohort report ------------------------------------------------------------------------------------------


def cohort_report_long(cells: DataFrame, periods: int) -> DataFrame:
    """The long form behind every matrix: each cohort × every age below `periods`, buyers or not.

    active_customers and retention_pct are 0 and 0.00 on empty cells (100.00 at age 0); revenue, arpu and nrr_pct
    are NULL there.
    """
    grid = (
        cells.filter(F.col("month_index") == 0)
        .select("cohort_month", F.col("active_customers").alias("size"))
        .withColumn("month_index", F.explode(F.sequence(F.lit(0), F.lit(periods - 1))))
    )
    metrics = revenue.with_nrr(revenue.with_arpu(cells.filter(F.col("month_index") < periods)))
    joined = grid.join(metrics.select("cohort_month", "month_index", "active_customers", "revenue", "arpu", "nrr_pct"), ["cohort_month", "month_index"], "left")
    active = F.coalesce(F.col("active_customers"), F.lit(0).cast("bigint"))
    return joined.select(
        "cohort_month",
        "month_index",
        active.alias("active_customers"),
        percent(active, F.col("size")).alias("retention_pct"),
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
        "arpu",
        "nrr_pct",
    ).orderBy("cohort_month", "month_index")


def cohort_report_job(spark: SparkSession, raw: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The monthly cohort report.

    Stores the valid stage, stops on a cleaning violation, stores product sales and the cell table, writes the
    retention, retention percentage, ARPU, revenue and NRR matrices, and returns the stored long form.
    """
    valid = store(spark, out_dir, "valid_sales", cleaning.valid_sales(raw))
    profiling.assert_clean(valid)
    sales = store(spark, out_dir, "product_sales", cleaning.product_sales(valid, settings.cutoff), partition_by=("invoice_month",))
    cells = store(spark, out_dir, "cohort_cells", cohorts.cohort_cells(sales))
    p = settings.periods
    store(spark, out_dir, "retention_counts", cohorts.retention_counts_from_cells(cells, p))
    store(spark, out_dir, "retention_pct", cohorts.retention_pct_from_cells(cells, p))
    store(spark, out_dir, "arpu_matrix", revenue.arpu_matrix_from_cells(cells, p))
    store(spark, out_dir, "revenue_matrix", revenue.revenue_matrix_from_cells(cells, p))
    store(spark, out_dir, "nrr_matrix", revenue.nrr_matrix_from_cells(cells, p))
    return store(spark, out_dir, "cohort_report", cohort_report_long(cells, p)).orderBy("cohort_month", "month_index")


# Churn report ---------------------------------------------------------------------------------------------------


def churn_report_job(spark: SparkSession, raw: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The churn report: stored customer status, overall split, churn by cohort and cohort health."""
    valid = store(spark, out_dir, "valid_sales", cleaning.valid_sales(raw))
    status = store(spark, out_dir, "churn_status", churn.churn_status(valid, settings.snapshot, settings.churn_days))
    store(spark, out_dir, "churn_summary", churn.churn_summary(status))
    by_cohort = churn.cohort_churn(cohorts.customer_cohorts(cleaning.product_sales(valid, settings.cutoff)), status)
    by_cohort = store(spark, out_dir, "cohort_churn", by_cohort)
    store(spark, out_dir, "cohort_health", churn.cohort_health(by_cohort, settings.snapshot, settings.churn_days))
    return status


# Data-quality report --------------------------------------------------------------------------------------------


def _measure(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("value")).select(F.lit(name).alias("measure"), "value")


def quality_measures(raw: DataFrame, valid: DataFrame, sales: DataFrame) -> DataFrame:
    """Named data-quality counts; the row-level ones share a single scan of the raw table."""
    c = profiling.nullify_blank_customers(raw)
    code_len = F.octet_length("stock_code")
    regular = code_len.isin(5, 6)
    row_level = c.agg(
        F.count_if(F.lower(F.col("invoice_no")).startswith("c")).alias("cancelled_lines"),
        F.count_distinct("invoice_no").alias("unique_orders"),
        F.count_if(code_len == 1).alias("single_char_code_lines"),
        F.count_if(F.col("unit_price") == 0).alias("zero_price_lines"),
        F.count_if(
            F.coalesce(F.col("unit_price") == 0, F.lit(False))
            | F.coalesce(F.col("quantity") < 0, F.lit(False))
            | F.coalesce(~regular, F.lit(False))
        ).alias("bad_records"),
        F.count_if(F.col("customer_id").isNull()).alias("anonymous_lines"),
        F.count_if(F.col("customer_id").isNull() | (F.octet_length("customer_id") > 5)).alias("invalid_customers"),
        F.count("*").alias("raw_rows"),
    )
    # Both product measures come from the distinct (code, description) pairs; deriving them from one DataFrame
    # lets Spark shuffle the pairs once and reuse that exchange. The NULL checks are counts over the pairs, not a
    # filter, so no predicate is pushed below the shared distinct to make the two plans differ.
    pairs = raw.select("stock_code", "description").distinct()
    conflicting = (
        pairs.groupBy("stock_code")
        .agg(F.count("description").alias("descriptions"), F.count("stock_code").alias("known"))
        .filter((F.col("descriptions") > 1) & (F.col("known") > 0))
    )
    names = [f.name for f in row_level.schema.fields]
    stacked = row_level.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("value")) for n in names])).alias("m")
    ).select("m.measure", "m.value")
    parts = [
        stacked,
        profiling.duplicate_group_count(raw).select(F.lit("duplicate_groups").alias("measure"), F.col("duplicate_groups").alias("value")),
        _measure("products", pairs),
        _measure("conflicting_codes", conflicting),
        profiling.clean_record_count(raw).select(F.lit("clean_records").alias("measure"), F.col("total_rows").alias("value")),
        _measure("valid_rows", valid),
        _measure("sales_rows", sales),
        _measure("non_product_groups", profiling.non_product_codes(valid)),
        profiling.repeated_group_count(valid, profiling.VALID_DUPLICATE_KEY, "value").select(F.lit("duplicate_line_groups").alias("measure"), "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("measure", F.col("value").cast("bigint").alias("value"))


def data_quality_report(spark: SparkSession, raw: DataFrame, out_dir: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Profiles the raw table into one stored table of named measures; fails on a cleaning violation."""
    valid = store(spark, out_dir, "valid_sales", cleaning.valid_sales(raw))
    profiling.assert_clean(valid)
    sales = cleaning.product_sales(valid, settings.cutoff)
    return store(spark, out_dir, "data_quality", quality_measures(raw, valid, sales))


# Named views ----------------------------------------------------------------------------------------------------

VIEW_NAMES = ("sales", "cohorts", "lines", "status")


def register_views(valid: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """Publish the four stages as temporary views for ad-hoc SQL: sales, cohorts, lines and status."""
    sales = cleaning.product_sales(valid, settings.cutoff)
    views = {
        "sales": sales,
        "cohorts": cohorts.customer_cohorts(sales),
        "lines": cohorts.cohort_lines(sales),
        "status": churn.churn_status(valid, settings.snapshot, settings.churn_days),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def publish_views(spark: SparkSession, raw: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Register the views and report how many rows each returns, through SQL on the registered names."""
    register_views(cleaning.valid_sales(raw), settings)
    sql = " UNION ALL ".join("SELECT '{0}' AS view_name, COUNT(*) AS row_count FROM {0}".format(v) for v in VIEW_NAMES)
    return spark.sql(sql)


# Series over stored settings ------------------------------------------------------------------------------------


def report_series(valid: DataFrame, settings: DataFrame) -> DataFrame:
    """Cohort cells for every stored setting, each with its own cutoff and number of ages.

    Distinct sales do not depend on the cutoff, so they are computed once and reduced to two tables whose size is
    bounded by the calendar, not by lines or customers:

    - activity: customers per (cohort first day, month, first purchase day within that month);
    - spend: revenue per (cohort first day, purchase day).

    Under a cutoff a customer exists when their first day is before it, is active in a month when their first
    purchase of that month is before it, and contributes the spend of the days before it. Each distinct
    cutoff is applied to the two small tables, and the settings then take the cells of their cutoff.
    """
    far = "9999-12-31"
    daily = (
        cleaning.product_sales(valid, far)
        .groupBy("customer_id", F.to_date("invoice_ts").alias("invoice_day"))
        .agg(F.sum("line_total").alias("spend"))
        .withColumn("invoice_month", F.trunc("invoice_day", "month"))
    )
    # Windows over one customer's days: at most one row per calendar day.
    daily = daily.withColumn("first_day", F.min("invoice_day").over(Window.partitionBy("customer_id"))).withColumn(
        "month_first_day", F.min("invoice_day").over(Window.partitionBy("customer_id", "invoice_month"))
    )
    activity = (
        daily.filter(F.col("invoice_day") == F.col("month_first_day"))
        .groupBy("first_day", "invoice_month", "month_first_day")
        .agg(F.count("*").alias("customers"))
    )
    spend = daily.groupBy("first_day", "invoice_month", "invoice_day").agg(F.sum("spend").alias("spend"))
    # Many settings may share a cutoff; distinct cutoff days are bounded by the calendar, however many settings exist.
    cutoffs = F.broadcast(settings.select("cutoff_date").distinct())
    cell = ["cutoff_date", F.trunc("first_day", "month").alias("cohort_month"), months_apart(F.col("invoice_month"), F.trunc("first_day", "month")).alias("month_index")]
    before = F.col("first_day") < F.col("cutoff_date")
    active = activity.join(cutoffs, before & (F.col("month_first_day") < F.col("cutoff_date"))).groupBy(*cell)
    revenue_of = spend.join(cutoffs, before & (F.col("invoice_day") < F.col("cutoff_date"))).groupBy(*cell)
    cells = active.agg(F.sum("customers").cast("bigint").alias("active_customers")).join(
        revenue_of.agg(F.sum("spend").cast("decimal(18,2)").alias("revenue")), ["cutoff_date", "cohort_month", "month_index"]
    )
    return (
        cells.join(settings.select("run_name", "cutoff_date", "periods"), "cutoff_date")
        .filter(F.col("month_index") < F.col("periods"))
        .select("run_name", "cohort_month", "month_index", "active_customers", "revenue")
        .orderBy("run_name", "cohort_month", "month_index")
    )


def churn_series(valid: DataFrame, settings: DataFrame) -> DataFrame:
    """The active/churned split for every stored setting.

    A customer is churned under a setting when their last purchase day is before snapshot − churn_days. So the
    customers are first reduced to a histogram of last purchase days (bounded by the calendar), and each setting's
    churned count is the running total of that histogram below its threshold day: both go into one small table
    ordered by day, with each threshold sorted before the histogram entry of the same day.
    """
    last = valid.groupBy("customer_id").agg(F.to_date(F.max("invoice_ts")).alias("last_day"))
    hist = last.groupBy("last_day").agg(F.count("*").alias("n"))
    thresholds = settings.select("run_name", F.date_sub("snapshot_date", F.col("churn_days")).alias("threshold"))
    marks = hist.select(
        F.col("last_day").alias("day"), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("run_name"), F.col("n")
    ).unionByName(
        thresholds.select(F.col("threshold").alias("day"), F.lit(0).alias("kind"), "run_name", F.lit(0).cast("bigint").alias("n"))
    )
    # One window over calendar-bounded rows: a day per histogram entry plus one row per setting.
    ordered = Window.orderBy(F.col("day").asc_nulls_last(), "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.partitionBy()
    running = marks.select(
        "run_name",
        "kind",
        F.sum(F.when(F.col("day").isNotNull(), F.col("n")).otherwise(F.lit(0))).over(ordered).alias("below"),
        F.sum("n").over(everyone).alias("total"),
    ).filter(F.col("kind") == 0)
    rows = running.select(
        "run_name",
        F.explode(
            F.array(
                F.struct(F.lit(CHURNED).alias("customer_status"), F.col("below").alias("customer_count"), "total"),
                F.struct(F.lit(ACTIVE).alias("customer_status"), (F.col("total") - F.col("below")).alias("customer_count"), "total"),
            )
        ).alias("s"),
    ).select("run_name", "s.customer_status", F.col("s.customer_count").cast("bigint").alias("customer_count"), "s.total")
    return (
        rows.filter(F.col("customer_count") > 0)
        .select("run_name", "customer_status", "customer_count", percent(F.col("customer_count"), F.col("total")).alias("percentage"))
        .orderBy("run_name", "customer_status")
    )
