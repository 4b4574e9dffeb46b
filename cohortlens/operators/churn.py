"""Churn: each customer's last purchase against a snapshot day, overall and per cohort.

Churn reads the valid lines, not the product sales: a postage charge keeps a customer active, and purchases after
the snapshot give negative day counts. Customers without a cohort drop out of the per-cohort view only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import ACTIVE, CHURNED, as_date
from cohortlens.functions.exact import percent


def churn_status(valid: DataFrame, snapshot: dt.date | str = dt.date(2011, 12, 1), days: int = 90) -> DataFrame:
    """One row per customer: last purchase, days since it at the snapshot, and Active or Churned.

    Churned when more than `days` calendar days passed (time of day ignored); a customer whose dates never
    parsed is Active.
    """
    snap = as_date(snapshot)
    last = valid.groupBy("customer_id").agg(F.max("invoice_ts").alias("last_visit_date"))
    days_since = F.datediff(F.lit(snap), F.to_date("last_visit_date")).cast("int")
    return last.select(
        "customer_id",
        "last_visit_date",
        F.lit(snap).alias("snapshot_date"),
        days_since.alias("days_since_last_purchase"),
        F.when(days_since > days, F.lit(CHURNED)).otherwise(F.lit(ACTIVE)).alias("customer_status"),
    )


def churn_summary(status: DataFrame) -> DataFrame:
    """Customers per status present, with their share of all customers."""
    counts = status.groupBy("customer_status").agg(F.count("*").alias("customer_count"))
    # At most two rows reach this window.
    total = F.sum("customer_count").over(Window.partitionBy())
    return counts.select("customer_status", "customer_count", percent(F.col("customer_count"), total).alias("percentage"))


def cohort_churn(cohorts: DataFrame, status: DataFrame) -> DataFrame:
    """Active and churned counts and churn rate per cohort month, in cohort order."""
    joined = cohorts.join(status.select("customer_id", "customer_status"), "customer_id")
    agg = joined.groupBy("cohort_month").agg(
        F.count_if(F.col("customer_status") == ACTIVE).alias("active_customers"),
        F.count_if(F.col("customer_status") == CHURNED).alias("churned_customers"),
    )
    rate = percent(F.col("churned_customers"), F.col("active_customers") + F.col("churned_customers"))
    return agg.select("cohort_month", "active_customers", "churned_customers", rate.alias("churn_rate_percentage")).orderBy("cohort_month")


def cohort_health(churn_by_cohort: DataFrame, snapshot: dt.date | str = dt.date(2011, 12, 1), days: int = 90) -> DataFrame:
    """Cohort churn with flags: more churned than active, and too young for the churn rule to have acted."""
    snap = as_date(snapshot)
    immature = F.datediff(F.lit(snap), F.last_day("cohort_month")) <= days
    return churn_by_cohort.select(
        "cohort_month",
        "active_customers",
        "churned_customers",
        "churn_rate_percentage",
        (F.col("churned_customers") > F.col("active_customers")).alias("low_quality"),
        immature.alias("immature"),
    ).orderBy("cohort_month")
