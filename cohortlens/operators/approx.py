"""Approximate cohort measures for quick looks at full scale.

Distinct counts use HyperLogLog++ sketches (`approx_count_distinct`) and quantiles use Spark's
Greenwald-Khanna summaries (`percentile_approx`). Both merge partial results map-side, so a cell's shuffle carries a
sketch instead of every customer id. Cell keys stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import PRODUCT_CODE_PATTERN, as_date
from cohortlens.functions.dates import month_start, months_apart

# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01

# Accuracy of the quantile summaries: rank error at most 1/ACCURACY of the count.
QUANTILE_ACCURACY = 10000


def approx_retention_counts(valid: DataFrame, cutoff) -> DataFrame:
    """Estimated distinct active customers per non-empty (cohort, age) cell, and the estimated retention.

    Product lines before the cutoff only; duplicate lines do not change a distinct count, so the exact
    deduplication of the sales stage is skipped. The lines are first reduced to distinct (customer, month) pairs,
    which map-side partial aggregation does before any shuffle, so a customer holding a third of all lines sends
    one row per month. Each customer's cohort is an exact minimum over that small table, taken with a window whose
    partitions hold at most one row per month of a customer; no join ever meets the line table.
    """
    cut = as_date(cutoff)
    months = (
        valid.filter(F.col("stock_code").rlike(PRODUCT_CODE_PATTERN) & (F.col("invoice_ts") < F.lit(cut).cast("timestamp_ntz")))
        .select("customer_id", month_start(F.col("invoice_ts")).alias("invoice_month"))
        .distinct()
    )
    by_customer = Window.partitionBy("customer_id")
    tagged = months.withColumn("cohort_month", F.min("invoice_month").over(by_customer)).select(
        "customer_id", "cohort_month", months_apart(F.col("invoice_month"), F.col("cohort_month")).alias("month_index")
    )
    cells = tagged.groupBy("cohort_month", "month_index").agg(
        F.approx_count_distinct("customer_id", SKETCH_RSD).cast("double").alias("approx_active_customers")
    )
    base = cells.filter(F.col("month_index") == 0).select("cohort_month", F.col("approx_active_customers").alias("base"))
    return (
        cells.join(base, "cohort_month")
        .select(
            "cohort_month",
            "month_index",
            "approx_active_customers",
            (F.lit(100.0) * F.col("approx_active_customers") / F.col("base")).alias("approx_retention_pct"),
        )
        .orderBy("cohort_month", "month_index")
    )


def approx_unique_orders(valid: DataFrame) -> DataFrame:
    """Estimated distinct invoices and distinct known customers per invoice month of the valid lines."""
    return (
        valid.filter(F.col("invoice_ts").isNotNull())
        .groupBy(month_start(F.col("invoice_ts")).alias("invoice_month"))
        .agg(
            F.approx_count_distinct("invoice_no", SKETCH_RSD).cast("double").alias("approx_orders"),
            F.approx_count_distinct("customer_id", SKETCH_RSD).cast("double").alias("approx_customers"),
        )
        .orderBy("invoice_month")
    )


def approx_spend_quantiles(spend: DataFrame) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of customer spend per cell, with the exact count and maximum."""
    q = F.percentile_approx(F.col("spend"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = spend.groupBy("cohort_month", "month_index").agg(
        F.count("*").alias("customers"),
        q.alias("q"),
        F.max("spend").cast("decimal(18,2)").alias("max_spend"),
    )
    return agg.select(
        "cohort_month",
        "month_index",
        "customers",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
        "max_spend",
    ).orderBy("cohort_month", "month_index")
