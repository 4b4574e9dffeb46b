"""Analyses built on the cells: ARPU growth, revenue recovery, negative churn and retention against peers.

Every ratio is computed from exact integers (cents and counts) and rounded once, half away from zero.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import as_date
from cohortlens.functions.dates import months_apart
from cohortlens.functions.exact import money_per_count, money_ratio, round_div, unscaled
from cohortlens.operators.cohorts import cells_from_spend, customer_cohorts
from cohortlens.operators.revenue import with_arpu, with_month0_revenue


def arpu_growth_from_cells(cells: DataFrame) -> DataFrame:
    """ARPU per cell and its growth in percent against the same cohort's age-0 ARPU, from unrounded values.

    growth = 100 × (r_k/n_k ÷ r_0/n_0 − 1) = 100 × (r_k·n_0 − n_k·r_0) ÷ (n_k·r_0), all in exact integers.
    """
    base = cells.filter(F.col("month_index") == 0).select(
        "cohort_month", F.col("revenue").alias("r0"), F.col("active_customers").alias("n0")
    )
    joined = with_arpu(cells).join(base, "cohort_month")
    rk, r0 = unscaled("revenue", 2), unscaled("r0", 2)
    nk, n0 = F.col("active_customers").cast("decimal(38,0)"), F.col("n0").cast("decimal(38,0)")
    growth = round_div(rk * n0 - nk * r0, nk * r0, multiplier=100)
    return joined.select("cohort_month", "month_index", "arpu", growth.alias("growth_pct")).orderBy("cohort_month", "month_index")


def revenue_recovery_from_spend(spend: DataFrame) -> DataFrame:
    """Split each cell's revenue into what the cohort started with, lost and expanded.

    lost: age-0 spend of cohort customers absent at this age. expansion: change in spend of those present, which
    can be negative. starting − lost + expansion = revenue. recovery_pct = 100 × expansion ÷ lost, NULL when
    nothing was lost. Each customer's age-0 spend comes from a window over the customer-month table, whose
    partitions hold at most one row per month of a customer.
    """
    by_customer = Window.partitionBy("customer_id")
    s0 = F.max(F.when(F.col("month_index") == 0, F.col("spend"))).over(by_customer)
    with_s0 = spend.withColumn("s0", s0)
    cells = with_s0.groupBy("cohort_month", "month_index").agg(
        F.count("*").alias("active_customers"),
        F.sum("spend").cast("decimal(18,2)").alias("revenue"),
        F.sum("s0").cast("decimal(18,2)").alias("present_start"),
    )
    cells = with_month0_revenue(cells)
    lost = (F.col("starting") - F.col("present_start")).cast("decimal(18,2)")
    expansion = (F.col("revenue") - F.col("present_start")).cast("decimal(18,2)")
    out = cells.select(
        "cohort_month",
        "month_index",
        F.col("starting").cast("decimal(18,2)").alias("starting"),
        lost.alias("lost"),
        expansion.alias("expansion"),
        "revenue",
    )
    recovery = money_ratio(F.col("expansion"), F.col("lost"), multiplier=100)
    return out.withColumn("recovery_pct", recovery).orderBy("cohort_month", "month_index")


def negative_churn_months_from_cells(cells: DataFrame, threshold: float | int | Decimal = 100) -> DataFrame:
    """Cells after month 0 whose revenue reached at least `threshold` percent of the cohort's month-0 revenue."""
    t = Decimal(str(threshold))
    with_base = with_month0_revenue(cells)
    reached = F.col("revenue").cast("decimal(38,2)") * 100 >= F.col("starting").cast("decimal(38,2)") * F.lit(t)
    nrr = money_ratio(F.col("revenue"), F.col("starting"), multiplier=100)
    return (
        with_base.filter((F.col("month_index") >= 1) & reached)
        .select("cohort_month", "month_index", nrr.alias("nrr"))
        .orderBy("cohort_month", "month_index")
    )


def retention_vs_peers_from_cells(cells: DataFrame, cohorts: DataFrame, cutoff: dt.date | str = dt.date(2011, 12, 1)) -> DataFrame:
    """A cohort's retention at each age against the pooled retention of all other cohorts at that age.

    The grid holds every age whose month starts before the cutoff, buyers or not. Pooled figures come from sums
    over all cohorts at an age minus the cohort's own share, through a window on the small grid.
    """
    cut = as_date(cutoff)
    last_month = F.trunc(F.date_sub(F.lit(cut), 1), "month")
    cohort_list = cohorts.select("cohort_month").distinct()
    grid = cohort_list.select(
        "cohort_month",
        F.explode(F.sequence(F.lit(0), months_apart(last_month, F.col("cohort_month")))).alias("month_index"),
    )
    filled = grid.join(cells.select("cohort_month", "month_index", "active_customers"), ["cohort_month", "month_index"], "left")
    filled = filled.withColumn("active", F.coalesce(F.col("active_customers"), F.lit(0).cast("bigint")))
    sizes = cells.filter(F.col("month_index") == 0).select("cohort_month", F.col("active_customers").alias("size"))
    filled = filled.join(sizes, "cohort_month")
    by_age = Window.partitionBy("month_index")
    peer_active = F.sum("active").over(by_age) - F.col("active")
    peer_size = F.sum("size").over(by_age) - F.col("size")
    peers = F.count("*").over(by_age) - 1
    staged = filled.select(
        "cohort_month",
        "month_index",
        F.col("active").cast("decimal(38,0)").alias("a"),
        F.col("size").cast("decimal(38,0)").alias("s"),
        F.when(peers > 0, peer_active).cast("decimal(38,0)").alias("pa"),
        F.when(peers > 0, peer_size).cast("decimal(38,0)").alias("ps"),
    )
    a, s, pa, ps = F.col("a"), F.col("s"), F.col("pa"), F.col("ps")
    return staged.select(
        "cohort_month",
        "month_index",
        round_div(a, s, multiplier=100).alias("retention_pct"),
        round_div(pa, ps, multiplier=100).alias("peer_pct"),
        round_div(a * ps - pa * s, s * ps, multiplier=100).alias("gap"),
    ).orderBy("cohort_month", "month_index")


def retention_vs_peers(sales: DataFrame, spend: DataFrame, cutoff: dt.date | str = dt.date(2011, 12, 1)) -> DataFrame:
    return retention_vs_peers_from_cells(cells_from_spend(spend), customer_cohorts(sales), cutoff)


def cohort_ltv_from_cells(cells: DataFrame) -> DataFrame:
    """Cumulative revenue per original cohort member by age: the lifetime-value curve of each cohort.

    ltv at age k = (revenue of ages 0..k) ÷ customers at age 0, exact and rounded half away from zero. The running
    sum is a window over the small cell table, ordered by age within a cohort.
    """
    by_cohort = Window.partitionBy("cohort_month").orderBy("month_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.max(F.when(F.col("month_index") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    staged = cells.select(
        "cohort_month",
        "month_index",
        F.sum("revenue").over(by_cohort).cast("decimal(18,2)").alias("cumulative_revenue"),
        size.alias("cohort_size"),
    )
    return staged.select(
        "cohort_month",
        "month_index",
        "cohort_size",
        "cumulative_revenue",
        money_per_count(F.col("cumulative_revenue"), F.col("cohort_size")).alias("ltv"),
    ).orderBy("cohort_month", "month_index")
