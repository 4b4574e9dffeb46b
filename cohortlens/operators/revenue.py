"""Revenue per cohort and age: long form, matrix, ARPU and net revenue retention.

All of these are formulas over the cell table; none re-reads lines or joins a table to a slice of itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.exact import money_per_count, money_ratio
from cohortlens.functions.matrix import pivot_ages
from cohortlens.operators.cohorts import cohort_cells


def cohort_revenue_from_cells(cells: DataFrame) -> DataFrame:
    """Revenue per (cohort_month, month_index) at every age, ordered."""
    return cells.select("cohort_month", "month_index", "revenue").orderBy("cohort_month", "month_index")


def cohort_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per cohort and monthly age in long form, with no limit on age."""
    return cohort_revenue_from_cells(cohort_cells(sales))


def revenue_matrix_from_cells(cells: DataFrame, periods: int = 12) -> DataFrame:
    """Cohort revenue as a matrix; a cell without sales is NULL."""
    return pivot_ages(cells, "revenue", periods, lambda k: "revenue_month_{}".format(k)).orderBy("cohort_month")


def revenue_matrix(sales: DataFrame, periods: int = 12) -> DataFrame:
    return revenue_matrix_from_cells(cohort_cells(sales), periods)


def with_arpu(cells: DataFrame) -> DataFrame:
    """Cells plus arpu = revenue ÷ active customers, exact and rounded half away from zero."""
    return cells.withColumn("arpu", money_per_count(F.col("revenue"), F.col("active_customers")))


def arpu_matrix_from_cells(cells: DataFrame, periods: int = 12) -> DataFrame:
    """Average revenue per active customer; customers inactive at an age are not in its denominator."""
    return pivot_ages(with_arpu(cells), "arpu", periods, lambda k: "arpu_month_{}".format(k)).orderBy("cohort_month")


def arpu_matrix(sales: DataFrame, periods: int = 12) -> DataFrame:
    return arpu_matrix_from_cells(cohort_cells(sales), periods)


def with_month0_revenue(cells: DataFrame) -> DataFrame:
    """Cells plus each cohort's age-0 revenue, taken by an aggregate over the small cell table and joined back."""
    base = cells.filter(F.col("month_index") == 0).select("cohort_month", F.col("revenue").alias("starting"))
    return cells.join(base, "cohort_month", "left")


def with_nrr(cells: DataFrame) -> DataFrame:
    """Cells plus nrr_pct = 100 × revenue ÷ age-0 revenue, exact and rounded half away from zero."""
    return with_month0_revenue(cells).withColumn("nrr_pct", money_ratio(F.col("revenue"), F.col("starting"), multiplier=100))


def nrr_matrix_from_cells(cells: DataFrame, periods: int = 12) -> DataFrame:
    """Net revenue retention per cohort and age; month 0 is 100.00 and later months can exceed it."""
    return pivot_ages(with_nrr(cells), "nrr_pct", periods, lambda k: "nrr_month_{}".format(k)).orderBy("cohort_month")


def nrr_matrix(sales: DataFrame, periods: int = 12) -> DataFrame:
    return nrr_matrix_from_cells(cohort_cells(sales), periods)
